"""Reports built directly from saved ERP responses, for shops that have no table exports.

Each function quarantines failed responses and invalid records with a rejection reason.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, row_number, when

from tillbook.operators.joins import lookup_join
from tillbook.operators.shaping import stack
from tillbook.reports import inventory
from tillbook.retail import ledger, payments
from tillbook.retail.catalog import get_category_units, build_variant_catalog
from tillbook.retail.sales import with_display_columns
from tillbook.sources import models
from tillbook.sources.ingest import Ingested, ingest_all, quarantine
from tillbook.sources.store import Archive


def product_sales(responses: DataFrame, archive: Archive) -> DataFrame:
    """Write and return one product sales table per grouped-sales response, with rows numbered in short label order."""
    sales, variants = ingest_all(responses, models.GROUPED_SALES, models.VARIANTS)
    variants = variants.having("uom")
    sales_with_units = lookup_join(
        sales.rows, get_category_units(variants.table), ["category"], "left"
    )
    sales = Ingested(sales.model, sales_with_units, sales.rejects).having(
        "label", "qty", "category", "uom"
    )
    quarantine(archive, "product_sales", sales, variants)

    # Each window partition comes from a single response body, so it fits in one task.
    response_window = Window.partitionBy("response_id").orderBy("product", "position")
    rows = with_display_columns(sales.rows).select(
        "response_id",
        row_number().over(response_window).cast("bigint").alias("row_no"),
        "position",
        "product_id",
        "product",
        "category",
        "uom",
        "qty_text",
        "unit_price",
        "total_price",
    )
    sales_responses = responses.where(col("model") == sales.model.name)
    return (
        archive.table("sales_per_response", key=["response_id"])
        .replace(rows, keys=sales_responses)
        .read()
    )


def payment_sections(responses: DataFrame, archive: Archive) -> DataFrame:
    """Return the `deposit`, `deposit_total` and `takings` sections for all fetched payments."""
    ingested_payments, orders = ingest_all(responses, models.PAYMENTS, models.ORDERS)
    ingested_payments = ingested_payments.having("amount")
    quarantine(archive, "payment_sections", ingested_payments, orders)

    deposit_rows = payments.with_total_row(
        payments.get_deposits(ingested_payments.table, orders.table)
    ).withColumns(
        {
            "section": when(col("is_total"), "deposit_total").otherwise("deposit"),
            "name": col("customer"),
        }
    )
    takings = payments.payment_summary(ingested_payments.table, period=None).withColumn(
        "section", lit("takings")
    )
    return stack(deposit_rows, takings).select(
        "section", "name", "payment_id", "amount_in", "amount_out", "total"
    )


def inventory_list(responses: DataFrame, archive: Archive, month: Column) -> DataFrame:
    """Write the inventory list for `month` to the archive and return it."""
    variants, attribute_values, quants = ingest_all(
        responses, models.VARIANTS, models.ATTRIBUTE_VALUES, models.QUANTS
    )
    variants = variants.having("name", "uom")
    quants = quants.having("quantity")
    quarantine(archive, "inventory_list", variants, attribute_values, quants)
    lines = inventory.build_stock_lines(
        build_variant_catalog(variants.table, attribute_values.table), quants.table
    )
    return inventory.write_inventory_list(lines, archive, month)


def stock_ledger(responses: DataFrame, archive: Archive) -> DataFrame:
    """Build the shop and warehouse stock ledger from all fetched moves."""
    moves, quants = ingest_all(responses, models.MOVES, models.QUANTS)
    moves = moves.having("state", "ts", "product_id", "src", "dst", "qty")
    quants = quants.having("quantity")
    moves = moves.rejecting(when(col("state") != "done", "not_done"))
    quarantine(archive, "stock_ledger", moves, quants)
    return ledger.stock_ledger(moves.table, quants.table)
