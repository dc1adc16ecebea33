"""Sales queries."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from tillbook.functions.times import timestamp_lit
from tillbook.plans.defaults import NOW, SEASON, YEAR, open_archive
from tillbook.reports.sales import with_pictures
from tillbook.retail import baskets, catalog, sales, sales_analysis
from tillbook.retail.facts import sales_facts
from tillbook.retail.monthly_sales import write_monthly_sales
from tillbook.retail.sessions import get_current_shift
from tillbook.settings import PACK_RULES, PackRule, Period
from tillbook.sources import ingest
from tillbook.sources.models import VARIANTS
from tillbook.sources.tables import Tables
from tillbook.workspace import checkpoint

_SALES_COLUMNS = [
    *sales.VARIANT_KEY,
    "product",
    "uom",
    "qty",
    "qty_text",
    "unit_price",
    "total_price",
]


def sales_by_variant(
    spark: SparkSession,
    data_dir: str,
    period: Period = SEASON,
    rules: Sequence[PackRule] = PACK_RULES,
) -> DataFrame:
    """Aggregate a period's sales by product variant, with quantities formatted as packs and bundles."""
    tables = Tables(spark, data_dir, period=period)
    return sales.sales_by_variant(
        tables.pos_lines, tables.product_variants, period, rules
    ).select(*_SALES_COLUMNS)


def unreported_sales(
    spark: SparkSession, data_dir: str, period: Period = SEASON
) -> DataFrame:
    """Return sales the report excludes for a null or unknown category, to reconcile it with the till totals."""
    tables = Tables(spark, data_dir, period=period)
    return sales.find_unreported_sales(
        tables.pos_lines, tables.product_variants, period
    )


def gross_margin(
    spark: SparkSession, data_dir: str, period: Period = SEASON
) -> DataFrame:
    """Compute the gross margin per product for a period."""
    tables = Tables(spark, data_dir, period=period)
    return sales_analysis.compute_gross_margin(
        sales.filter_lines_in_period(tables.pos_lines, period), tables.product_variants
    )


def current_shift_sales(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return sales since the start of the latest till session, with each product's picture and link."""
    tables = Tables(spark, data_dir)
    shift_sales = sales_by_variant(
        spark, data_dir, get_current_shift(tables.pos_sessions, now)
    )
    return with_pictures(checkpoint(shift_sales), tables)


def sales_fact_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the sales fact table, partitioned by month, and read it back.

    Each row is a sale line with its till, customer, product and allocated amount per payment method.
    """
    facts = sales_facts(Tables(spark, data_dir)).withColumn(
        "month", trunc("day", "month")
    )
    table = open_archive(spark, out_dir).table("sales_facts", partition_by=["month"])
    return table.replace_all(facts.hint("rebalance", "month")).read().drop("month")


def short_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct sale line label with its short form, split into base name and colour."""
    return sales.with_short_label(
        Tables(spark, data_dir).pos_lines.select("label").distinct()
    )


def monthly_sales_pivot(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Pivot sales per product into one column per month."""
    return sales_analysis.pivot_sales_by_month(Tables(spark, data_dir).pos_lines, year)


def sales_by_base_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales to base products, with the best-selling variant (colour or size) of each."""
    tables = Tables(spark, data_dir)
    variants = catalog.build_variant_catalog(
        tables.product_variants, tables.attribute_values, "template_id"
    )
    return sales_analysis.aggregate_by_base_product(tables.pos_lines, variants)


def top_sellers(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Return the top-selling products per category and month, with their rank in the previous month."""
    return sales_analysis.rank_top_sellers(Tables(spark, data_dir).pos_lines, places)


def abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products by cumulative share of sales: A for the first 80%, B for the next 15%, C for the rest."""
    return sales_analysis.assign_abc_classes(Tables(spark, data_dir).pos_lines)


def discounts_against_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the discount per product against the list price in effect at the time of each sale."""
    tables = Tables(spark, data_dir)
    variant_records = ingest.filter_valid_records(
        ingest.parse_records(tables.erp_responses, VARIANTS)
    )
    return sales_analysis.discounts(
        tables.pos_lines, catalog.get_variant_snapshots(variant_records)
    )


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to the customer's most recent prior purchase of the same product."""
    tables = Tables(spark, data_dir)
    return sales_analysis.match_refunds(tables.pos_lines, tables.pos_orders)


def refile_late_sales(
    spark: SparkSession,
    data_dir: str,
    first_run_at: datetime = datetime(2024, 10, 5),
    out_dir: str | None = None,
) -> DataFrame:
    """Write monthly sales as of `first_run_at`, reprocess months with late-arriving lines and return the result."""
    lines = Tables(spark, data_dir).pos_lines
    archive = open_archive(spark, out_dir)
    write_monthly_sales(
        lines.where(col("synced_at") < timestamp_lit(first_run_at)), archive, run_no=1
    )
    return write_monthly_sales(
        lines, archive, run_no=2, arrived_since=first_run_at
    ).read()


def basket_pairs(spark: SparkSession, data_dir: str, at_least: int = 3) -> DataFrame:
    """Return pairs of products that are bought together, with their lift."""
    return baskets.find_basket_pairs(Tables(spark, data_dir).pos_lines, at_least)


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families, the connected components of the co-purchase graph."""
    return baskets.cluster_product_families(basket_pairs(spark, data_dir))
