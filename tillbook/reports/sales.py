"""Sales report: products with their pictures, customer deposits, and takings."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillbook.functions.numbers import number_text
from tillbook.functions.times import timestamp_lit, format_month
from tillbook.operators.joins import broadcast_if_small, lookup_join
from tillbook.operators.ordered import with_row_number
from tillbook.reports.layout import (
    Section,
    assemble_sections,
    format_period_heading,
    format_sales_report_name,
)
from tillbook.reports.requests import get_request_periods
from tillbook.retail import payments, pictures, sales
from tillbook.settings import (
    LOCAL_ZONE,
    METHODS,
    PACK_RULES,
    PackRule,
    PaymentMethods,
    Period,
    Zone,
)
from tillbook.sources.tables import Tables
from tillbook.workspace import run_concurrently

INPUT_TABLES = (
    "pos_lines",
    "pos_orders",
    "pos_payments",
    "product_variants",
    "picture_files",
)
# Section titles mapped to their column headings, in print order.
SECTION_HEADINGS = {
    "Products": ["Product", "Qty", "Unit Price", "Total Price", "Image"],
    "Customer Deposits": ["Customer", "In", "Out"],
    "Payments": ["Name", "Total"],
}


def _build_section(
    title: str, rows: DataFrame, *text_columns: Column, picture: Column | None = None
) -> Section:
    return Section(
        title,
        rows,
        dict(zip(SECTION_HEADINGS[title], text_columns, strict=True)),
        picture,
    )


def with_pictures(sold: DataFrame, tables: Tables) -> DataFrame:
    """Add each row's picture `path` and `link`. The link is local if there is no drive listing.

    `sold` is evaluated several times, so it should be backed by a checkpoint.
    """
    links = pictures.picture_links(
        pictures.get_products_from_formatted_sales(sold),
        tables.picture_files,
        tables.if_present("drive_files"),
    )
    return lookup_join(sold, links.drop("source"), ["label", "category"], "left")


def build_products_section(
    sold: DataFrame, tables: Tables, *report_keys: str
) -> Section:
    """Build the section of sales by variant with pictures, ordered by short label."""
    sales_with_pictures = with_pictures(
        with_row_number(sold, "row_no", ["product", *sales.VARIANT_KEY], report_keys),
        tables,
    )
    return _build_section_with_pictures(sales_with_pictures)


def _build_section_with_pictures(sales_with_pictures: DataFrame) -> Section:
    text_columns = (
        col("product"),
        col("qty_text"),
        col("price_text"),
        number_text("total_price"),
        col("link"),
    )
    return _build_section(
        "Products", sales_with_pictures, *text_columns, picture=col("path")
    )


def build_deposits_section(deposit_rows: DataFrame, *report_keys: str) -> Section:
    """Build the section of individual account payments, with the total row last."""
    rows = with_row_number(
        deposit_rows, "row_no", ["is_total", "payment_id"], report_keys
    )
    return _build_section(
        "Customer Deposits",
        rows,
        col("customer"),
        number_text("amount_in"),
        number_text("amount_out"),
    )


def build_payments_section(summary: DataFrame) -> Section:
    """Build the section of takings by payment method, with the total row last."""
    return _build_section(
        "Payments",
        summary.withColumnRenamed("position", "row_no"),
        col("name"),
        number_text("total"),
    )


def build_sales_report(
    tables: Tables,
    start: datetime,
    end: datetime,
    zone: Zone = LOCAL_ZONE,
    methods: PaymentMethods = METHODS,
    rules: Sequence[PackRule] = PACK_RULES,
) -> DataFrame:
    """Build the report cells for the period between two local times, with the report's month, name and heading."""
    tables.check(*INPUT_TABLES)
    period = Period.from_local(start, end, zone)

    def build_products() -> Section:
        variant_sales = sales.sales_by_variant(
            tables.pos_lines, tables.product_variants, period, rules
        )
        return build_products_section(variant_sales, tables)

    def build_deposits() -> Section:
        deposits = payments.get_deposits(
            tables.pos_payments, tables.pos_orders, period, methods.account
        )
        return build_deposits_section(payments.with_total_row(deposits))

    def build_payments() -> Section:
        return build_payments_section(
            payments.payment_summary(tables.pos_payments, period, methods)
        )

    sections = run_concurrently(
        tables.spark, build_products, build_deposits, build_payments
    )
    return assemble_sections(sections).select(
        format_month(timestamp_lit(start)).alias("month"),
        format_sales_report_name(timestamp_lit(start), timestamp_lit(end)).alias(
            "report"
        ),
        format_period_heading(timestamp_lit(start), timestamp_lit(end)).alias("period"),
        "*",
    )


def requested_sales_reports(
    tables: Tables,
    requests: DataFrame,
    methods: PaymentMethods = METHODS,
    rules: Sequence[PackRule] = PACK_RULES,
) -> DataFrame:
    """Batch version of `build_sales_report` for labelled sales requests, reading each table once for the batch."""
    periods = get_request_periods(requests)
    request_ids = requests.select("request_id")

    def build_products() -> Section:
        add_pictures = partial(with_pictures, tables=tables)
        variant_sales = sales.aggregate_sales_by_period_and_variant(
            tables.pos_lines, tables.product_variants, periods, rules, add_pictures
        )
        return _build_section_with_pictures(variant_sales)

    def build_deposits() -> Section:
        deposits = payments.get_deposits_by_period(
            tables.pos_payments, tables.pos_orders, periods, methods.account
        )
        return build_deposits_section(
            payments.with_total_row(deposits, request_ids), "request_id"
        )

    def build_payments() -> Section:
        totals = payments.aggregate_method_totals_by_period(
            tables.pos_payments, periods, methods
        )
        return build_payments_section(
            payments.unpivot_method_totals(totals, "request_id", methods=methods)
        )

    sections = run_concurrently(
        tables.spark, build_products, build_deposits, build_payments
    )
    cells = assemble_sections(sections, request_ids)
    label_columns = ["month", "report", "period"]
    labelled_cells = lookup_join(
        cells,
        broadcast_if_small(requests.select("request_id", *label_columns)),
        ["request_id"],
    )
    return labelled_cells.select(*label_columns, *cells.columns)
