"""Backfills of the streaming tables. Each query replays the exported tables as streams and returns the result."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans.defaults import open_archive
from tillbook.streaming import jobs
from tillbook.streaming.feeds import replay
from tillbook.streaming.upkeep import Upkeep
from tillbook.workspace import run_concurrently


def _backfill(
    job: Callable, spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    archive = open_archive(spark, out_dir)
    landing_dir = f"{archive.folder}/landing"
    streams = run_concurrently(
        spark,
        *(
            partial(replay, spark, data_dir, name, landing_dir)
            for name in jobs.JOB_INPUT_TABLES[job]
        ),
    )
    return job(*streams, Upkeep(archive)).read()


def stream_variant_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return daily sales per product, updated incrementally as sale lines arrive."""
    return _backfill(jobs.daily_variant_sales, spark, data_dir, out_dir)


def stream_hourly_takings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return takings per company and hour, updated incrementally as payments arrive."""
    return _backfill(jobs.hourly_takings, spark, data_dir, out_dir)


def stream_stock_balances(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return net stock per product and location, updated incrementally as moves arrive out of order."""
    return _backfill(jobs.stock_balances, spark, data_dir, out_dir)


def stream_customer_deposits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return account payments attributed to customers by joining the payment and order streams."""
    return _backfill(jobs.customer_deposits, spark, data_dir, out_dir)


def stream_unsettled_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return orders not paid in full within an hour, updated incrementally."""
    return _backfill(jobs.unsettled_orders, spark, data_dir, out_dir)


def stream_response_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return current stock with each row's source response, updated incrementally as ERP responses arrive."""
    stock = _backfill(jobs.current_stock, spark, data_dir, out_dir)
    return stock.select(
        "quant_id", "product_id", "location", "quantity", "response_id", "fetched_at"
    )
