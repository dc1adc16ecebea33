"""Intermediate steps of the sales report, for tracing a reported figure back to its source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.functions import numbers
from tillbook.functions.times import local_day, format_month
from tillbook.operators.shaping import select_and_rename
from tillbook.plans.defaults import SEASON, open_archive
from tillbook.plans.extracts import scan_orders, scan_payments
from tillbook.plans.payments import customer_deposits, payment_summary, recent_sessions
from tillbook.plans.sales import sales_by_variant, short_labels
from tillbook.reports.layout import assemble_sections, format_sales_report_name
from tillbook.reports.sales import build_deposits_section, build_payments_section
from tillbook.retail import catalog, drive, payments, sales, sessions
from tillbook.retail.orders import exclude_walk_ins, with_customer
from tillbook.settings import METHODS, Period
from tillbook.sources.tables import Tables


def latest_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently opened till session."""
    return recent_sessions(spark, data_dir, count=1).drop("position")


def utc_to_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all till sessions with their start and stop timestamps in both UTC and local time."""
    return sessions.with_local_times(Tables(spark, data_dir).pos_sessions)


def agg_variant_sales(
    spark: SparkSession, data_dir: str, period: Period = SEASON
) -> DataFrame:
    """Aggregate quantity, total and mean price per variant, before any filtering by category."""
    return sales.aggregate_variant_totals(
        sales.filter_lines_in_period(Tables(spark, data_dir).pos_lines, period)
    ).drop("price_text")


def first_uom_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unit of measure used for each category's sales."""
    return catalog.get_category_units(Tables(spark, data_dir).product_variants)


def join_sales_uom(
    spark: SparkSession, data_dir: str, period: Period = SEASON
) -> DataFrame:
    """Join the variant totals to their category's unit of measure."""
    variants = Tables(spark, data_dir).product_variants
    return sales.with_category_unit(
        agg_variant_sales(spark, data_dir, period), variants
    )


def short_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct sale line label with the short form shown in the report."""
    return short_labels(spark, data_dir).select("label", "product")


def split_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct short labels, split into base name and colour."""
    return short_labels(spark, data_dir).drop("label").distinct()


def sort_by_product(
    spark: SparkSession, data_dir: str, period: Period = SEASON
) -> DataFrame:
    """Return sales by variant, sorted in report order."""
    return sales_by_variant(spark, data_dir, period).orderBy(
        "product", *sales.VARIANT_KEY
    )


def rename_columns(
    spark: SparkSession, data_dir: str, period: Period = SEASON
) -> DataFrame:
    """Return sales by variant in report order, with columns renamed to the report headings."""
    headings = {
        "product": "Product",
        "qty_text": "Qty",
        "unit_price": "Unit Price",
        "total_price": "Total Price",
    }
    return select_and_rename(sort_by_product(spark, data_dir, period), headings)


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct categories that have sales."""
    return catalog.get_distinct_categories(Tables(spark, data_dir).pos_lines)


def join_folder_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the contents of the cloud drive folders whose name matches a category with sales."""
    contents = drive.list_folder_contents(
        Tables(spark, data_dir).drive_files, distinct_categories(spark, data_dir)
    )
    return contents.select("folder", "file_id", "name", "url")


def filter_payment_methods(
    spark: SparkSession, data_dir: str, period: Period = SEASON
) -> DataFrame:
    """Filter a period's payments to the payment methods that the report supports."""
    return payments.filter_by_methods(
        scan_payments(spark, data_dir, period), *METHODS.known.values()
    )


def agg_payment_totals(
    spark: SparkSession, data_dir: str, period: Period = SEASON
) -> DataFrame:
    """Aggregate a period's payments into one row with the total per payment method and the total takings."""
    return payments.aggregate_method_totals(
        payments.filter_payments_in_period(Tables(spark, data_dir).pos_payments, period)
    )


def filter_account_payments(
    spark: SparkSession, data_dir: str, period: Period = SEASON
) -> DataFrame:
    """Return a period's customer account payments."""
    return payments.filter_by_methods(
        scan_payments(spark, data_dir, period), METHODS.account
    )


def filter_known_customers(
    spark: SparkSession, data_dir: str, period: Period = SEASON
) -> DataFrame:
    """Filter a period's orders to those that have a customer."""
    return exclude_walk_ins(scan_orders(spark, data_dir, period))


def join_payments_orders(
    spark: SparkSession, data_dir: str, period: Period = SEASON
) -> DataFrame:
    """Join a period's payments to their order's customer, using only orders from the same period."""
    return with_customer(
        scan_payments(spark, data_dir, period),
        scan_orders(spark, data_dir, period),
        "customer",
    )


def split_deposit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all account payments with the amount split into `amount_in` and `amount_out`."""
    return payments.get_account_payments(Tables(spark, data_dir).pos_payments)


def agg_deposit_totals(
    spark: SparkSession, data_dir: str, period: Period = SEASON
) -> DataFrame:
    """Aggregate a period's customer deposits and withdrawals into one row of totals."""
    tables = Tables(spark, data_dir)
    return payments.aggregate_deposit_totals(
        payments.get_deposits(tables.pos_payments, tables.pos_orders, period)
    )


def append_total_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full deposit history with a total row appended."""
    tables = Tables(spark, data_dir)
    return payments.with_total_row(
        payments.get_deposits(tables.pos_payments, tables.pos_orders)
    )


def number_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each payment's amount for display."""
    amounts = (
        Tables(spark, data_dir).pos_payments.select("payment_id", "amount").distinct()
    )
    return amounts.withColumn("amount_text", numbers.number_text("amount"))


def assemble_report(
    spark: SparkSession, data_dir: str, period: Period = SEASON
) -> DataFrame:
    """Assemble only the deposits and payments sections for a period, with one row per report cell."""
    deposit_rows = customer_deposits(spark, data_dir, period)
    summary = payment_summary(spark, data_dir, period)
    return assemble_sections(
        [build_deposits_section(deposit_rows), build_payments_section(summary)]
    )


def sink_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one takings report per local date, archived by month, and read the reports back."""
    day = col("day")
    payments_df = Tables(spark, data_dir).pos_payments.withColumn(
        "day", local_day(col("ts"))
    )
    report_df = payments.unpivot_method_totals(
        payments.aggregate_method_totals(payments_df, "day"), "day"
    ).select(
        format_month(day).alias("month"),
        format_sales_report_name(day, day).alias("report"),
        "position",
        "name",
        "total",
    )
    return (
        open_archive(spark, out_dir).reports("daily_takings").replace(report_df).read()
    )
