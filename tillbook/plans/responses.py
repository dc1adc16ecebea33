"""Queries that build typed tables and reports directly from saved ERP responses."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.functions.times import local_day, timestamp_lit, format_month
from tillbook.operators.shaping import deduplicate
from tillbook.plans.defaults import FETCH_PERIOD, NOW, open_archive
from tillbook.reports import from_responses
from tillbook.retail import catalog
from tillbook.retail.orders import merge_orders
from tillbook.settings import Period
from tillbook.sources import ingest, models
from tillbook.sources.fetch_health import find_outages, find_unfetched_ranges
from tillbook.sources.responses import (
    find_missing_fields,
    read_responses,
    save_responses,
    classify_responses,
)
from tillbook.sources.tables import Tables
from tillbook.workspace import new_checkpoint_path


def triage_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each saved response's status and record count, quarantining failed responses with their body."""
    classified_responses = classify_responses(Tables(spark, data_dir).erp_responses)
    open_archive(spark, out_dir).quarantine("responses").replace_all(
        classified_responses.where(col("status") != "ok")
    )
    return classified_responses.select(
        "response_id", "model", "status", "record_count", "error_message"
    )


def fetch_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which every response for a model failed, with the cause and recovery status."""
    return find_outages(classify_responses(Tables(spark, data_dir).erp_responses))


def records_to_refetch(
    spark: SparkSession, data_dir: str, period: Period = FETCH_PERIOD
) -> DataFrame:
    """Return the ranges of exported orders, payments and moves to refetch because no valid response contains them."""
    return find_unfetched_ranges(Tables(spark, data_dir, period=period), period)


def check_response_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fetched records that are missing a field required by the reports."""
    return find_missing_fields(Tables(spark, data_dir).erp_responses)


def _stored(
    spark: SparkSession, data_dir: str, model: models.Model, out_dir: str | None
) -> DataFrame:
    return ingest.store(
        Tables(spark, data_dir).erp_responses, model, open_archive(spark, out_dir)
    ).read()


def ingest_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest orders into a typed table, staging the saved responses as files in a landing directory."""
    landing_dir = new_checkpoint_path(spark)
    save_responses(
        Tables(spark, data_dir).erp_responses.where(col("model") == models.ORDERS.name),
        landing_dir,
    )
    return ingest.store(
        read_responses(spark, landing_dir), models.ORDERS, open_archive(spark, out_dir)
    ).read()


def ingest_payments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest payments into a typed table."""
    return _stored(spark, data_dir, models.PAYMENTS, out_dir)


def ingest_moves(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest stock moves into a typed table."""
    return _stored(spark, data_dir, models.MOVES, out_dir)


def ingest_quants(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest current stock levels into a typed table."""
    return _stored(spark, data_dir, models.QUANTS, out_dir)


def ingest_variants(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the latest record for each variant into a typed table."""
    return _stored(spark, data_dir, models.VARIANTS, out_dir)


def ingest_attribute_values(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest attribute values (colours and sizes) into a typed table."""
    return _stored(spark, data_dir, models.ATTRIBUTE_VALUES, out_dir)


def ingest_grouped_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest grouped sales into a typed table, with one set of product totals per response."""
    return _stored(spark, data_dir, models.GROUPED_SALES, out_dir)


def category_pick_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories selectable for the inventory list, with their variant counts."""
    tables = Tables(spark, data_dir)
    categories = ingest.ingest_current_records(
        tables.erp_responses, models.CATEGORIES
    ).dropna(subset=["category"])
    return catalog.with_variant_count(categories, tables.product_variants)


def stockable_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product templates that are goods rather than services, with their variants."""
    return catalog.filter_stockable(
        ingest.ingest_current_records(
            Tables(spark, data_dir).erp_responses, models.TEMPLATES
        )
    )


def variant_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the change history of each variant's name, category and list price."""
    variant_snapshots = ingest.filter_valid_records(
        ingest.parse_records(Tables(spark, data_dir).erp_responses, models.VARIANTS)
    )
    history_table = open_archive(spark, out_dir).table("variant_history")
    return history_table.replace_all(catalog.variant_history(variant_snapshots)).read()


def upsert_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert newly fetched orders into the stored table and return all orders with their merge outcome."""
    tables = Tables(spark, data_dir)
    archive = open_archive(spark, out_dir)
    target_table = archive.table("merged_orders", key=["order_id"])
    if not target_table.exists():
        target_table.replace_all(deduplicate(tables.pos_orders, *models.ORDERS.fields))
    ingest_result = ingest.ingest(tables.erp_responses, models.ORDERS).having(
        "ts", "session_id", "amount_total", "state"
    )
    ingest.quarantine(archive, "merged_orders", ingest_result)
    return merge_orders(target_table, ingest_result.table)


def sales_from_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the product section of the sales report for each saved grouped-sales response."""
    return from_responses.product_sales(
        Tables(spark, data_dir).erp_responses, open_archive(spark, out_dir)
    )


def payments_from_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the deposit and takings sections of the sales report from saved payment and order responses."""
    return from_responses.payment_sections(
        Tables(spark, data_dir).erp_responses, open_archive(spark, out_dir)
    )


def inventory_from_responses(
    spark: SparkSession, data_dir: str, now: datetime = NOW, out_dir: str | None = None
) -> DataFrame:
    """Build the inventory list from saved variant, attribute and stock responses."""
    month = format_month(local_day(timestamp_lit(now)))
    return from_responses.inventory_list(
        Tables(spark, data_dir).erp_responses, open_archive(spark, out_dir), month
    )


def ledger_from_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the shop and warehouse stock ledger from saved move and stock responses."""
    return from_responses.stock_ledger(
        Tables(spark, data_dir).erp_responses, open_archive(spark, out_dir)
    )
