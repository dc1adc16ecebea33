"""Approximate and machine learning queries, which have no single exact result."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.learning import categories
from tillbook.learning.forecast import forecast_demand
from tillbook.learning.recommendations import recommend
from tillbook.learning.segments import segment_customers
from tillbook.learning.unusual_sessions import (
    score_sessions,
    compute_session_indicators,
)
from tillbook.plans.defaults import FORECAST_START, NOW, RECOMMEND_AT, open_archive
from tillbook.retail import estimates
from tillbook.sources.tables import Tables


def approx_customer_reach(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct customers per category, monthly and overall, from persisted sketches."""
    tables = Tables(spark, data_dir)
    sketch_table = open_archive(spark, out_dir).table("customer_sketches")
    sketch_table.replace_all(
        estimates.build_monthly_sketches(tables.pos_lines, tables.pos_orders)
    )
    return estimates.estimate_customer_reach(sketch_table.read())


def approx_category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of customers shared by each pair of categories."""
    tables = Tables(spark, data_dir)
    return estimates.estimate_category_overlap(
        estimates.customer_sketches(tables.pos_lines, tables.pos_orders)
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value quantiles per company and month."""
    return estimates.estimate_order_value_quantiles(Tables(spark, data_dir).pos_orders)


def forecast_weekly_demand(
    spark: SparkSession, data_dir: str, first_week: date = FORECAST_START
) -> DataFrame:
    """Forecast each product's demand for the next eight weeks."""
    return forecast_demand(Tables(spark, data_dir).pos_lines, first_week)


def suggest_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every variant, to fill in missing categories and detect incorrect ones."""
    return categories.suggest_categories(Tables(spark, data_dir).product_variants)


def customer_segments(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(Tables(spark, data_dir).pos_orders, now.date())


def recommend_products(
    spark: SparkSession, data_dir: str, now: datetime = RECOMMEND_AT
) -> DataFrame:
    """Return the top ten product recommendations for each customer."""
    tables = Tables(spark, data_dir)
    return recommend(tables.pos_lines, tables.pos_orders, now)


def unusual_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score till sessions for anomalies in refunds, discounts, underpayments and hours."""
    tables = Tables(spark, data_dir)
    return score_sessions(
        compute_session_indicators(
            tables.pos_sessions,
            tables.pos_orders,
            tables.pos_lines,
            tables.pos_payments,
        )
    )
