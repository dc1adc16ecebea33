"""Queries for formatted reports and report requests. Reports are written to the archive and returned as stored."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.times import local_day, timestamp_lit, format_month
from tillbook.operators.joins import lookup_join
from tillbook.plans.catalog import variant_catalog
from tillbook.plans.defaults import NOW, SEASON_END, SEASON_START, open_archive
from tillbook.reports import inventory, requests, sales
from tillbook.reports.layout import REPORT_PARTITION_COLUMNS, format_sales_report_name
from tillbook.reports.queue import ReportQueue
from tillbook.reports.reprints import find_late_arriving_rows
from tillbook.reports.takings_gap import reconcile_sales_to_takings
from tillbook.retail.payments import aggregate_method_totals_by_period
from tillbook.retail.sales import VARIANT_KEY, aggregate_sales_by_period_and_variant
from tillbook.settings import Period
from tillbook.sources.tables import Tables

REQUESTED_INVENTORY_COLUMNS = "request_id month section_no title row_no product_id product quant_id quantity qty_text".split()


def sales_report(
    spark: SparkSession,
    data_dir: str,
    start: datetime = SEASON_START,
    end: datetime = SEASON_END,
    out_dir: str | None = None,
    companies: Sequence[int] | None = None,
) -> DataFrame:
    """Build the full sales report for a local time range: products with pictures, deposits and takings."""
    cells = sales.build_sales_report(
        Tables(spark, data_dir, companies, Period.from_local(start, end)), start, end
    )
    month = format_month(timestamp_lit(start))
    report_name = format_sales_report_name(timestamp_lit(start), timestamp_lit(end))
    return open_archive(spark, out_dir).file_report(
        requests.SALES, cells, month, report_name
    )


def inventory_report(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    out_dir: str | None = None,
    categories: Sequence[str] | None = None,
    locations: Sequence[str] = tuple(inventory.LOCATION_NAMES),
    companies: Sequence[int] | None = None,
) -> DataFrame:
    """Build the full inventory list: shop and warehouse stock in trade units, with a section per category."""
    quants = Tables(spark, data_dir, companies).stock_quants
    stock_lines = inventory.build_stock_lines(
        variant_catalog(spark, data_dir), quants, locations, categories
    )
    return inventory.write_inventory_list(
        stock_lines,
        open_archive(spark, out_dir),
        format_month(local_day(timestamp_lit(now))),
    )


def movement_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the formatted stock ledger for each movement request, keeping the latest per report name."""
    return (
        ReportQueue(Tables(spark, data_dir), open_archive(spark, out_dir))
        .run_kind(requests.MOVEMENT)
        .read()
    )


def requested_inventory_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build inventory lists for the requested categories and locations, keeping the latest per month."""
    queue = ReportQueue(Tables(spark, data_dir), open_archive(spark, out_dir))
    return (
        queue.run_kind(requests.INVENTORY).read().select(*REQUESTED_INVENTORY_COLUMNS)
    )


def requested_sales_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate product sales for all requested periods in one run, keeping the latest request per report name."""
    tables = Tables(spark, data_dir)
    archive = open_archive(spark, out_dir)
    latest_requests = requests.filed(
        ReportQueue(tables, archive).decide(requests.SALES)
    )
    variant_sales = aggregate_sales_by_period_and_variant(
        tables.pos_lines,
        tables.product_variants,
        requests.get_request_periods(latest_requests),
    )
    report_rows = lookup_join(
        variant_sales,
        latest_requests.select("request_id", *REPORT_PARTITION_COLUMNS),
        ["request_id"],
    ).select(
        "request_id",
        *REPORT_PARTITION_COLUMNS,
        *VARIANT_KEY,
        "product",
        "qty",
        "qty_text",
        "unit_price",
        "total_price"
    )
    return (
        archive.reports("product_sales")
        .replace(report_rows, keys=latest_requests)
        .read()
    )


def requested_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate takings by payment method for each requested sales period."""
    tables = Tables(spark, data_dir)
    sales_requests = requests.with_labels(
        requests.filter_by_kind(tables.report_requests, requests.SALES)
    )
    return aggregate_method_totals_by_period(
        tables.pos_payments, requests.get_request_periods(sales_requests)
    )


def run_report_queue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the requested reports and return each request's outcome, resuming if a previous run was interrupted."""
    return ReportQueue(Tables(spark, data_dir), open_archive(spark, out_dir)).run()


def reports_to_reprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each archived sales and movement report, summarise the late-arriving rows synced after its request."""
    return find_late_arriving_rows(
        ReportQueue(Tables(spark, data_dir), open_archive(spark, None))
    )


def explain_takings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile total product sales to total takings for each archived sales report, itemising the differences."""
    tables = Tables(spark, data_dir)
    latest_requests = requests.filed(
        ReportQueue(tables, open_archive(spark, None)).decide(requests.SALES)
    )
    reconciliation = reconcile_sales_to_takings(
        tables.pos_lines,
        tables.pos_payments,
        tables.product_variants,
        requests.get_request_periods(latest_requests),
    )
    return latest_requests.select("request_id", *REPORT_PARTITION_COLUMNS).join(
        reconciliation, "request_id"
    )


def validate_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's status: `ok`, or the first validation error in its kind, period, selection or product."""
    validated_requests = requests.with_status(
        Tables(spark, data_dir).report_requests, variant_catalog(spark, data_dir)
    )
    return validated_requests.select("request_id", "status")


def request_period_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's UTC bounds, period heading, month partition and report name."""
    labelled_requests = requests.with_labels(Tables(spark, data_dir).report_requests)
    return labelled_requests.select(
        "request_id", "start_utc", "end_utc", "period", *REPORT_PARTITION_COLUMNS
    )
