"""Intermediate steps of the inventory list and stock ledger, for tracing a reported value back to its source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from tillbook.functions import labels
from tillbook.functions.numbers import QTY_TYPE, number_or_dashes, coalesce_zero
from tillbook.operators.joins import lookup_join
from tillbook.plans.catalog import variant_catalog
from tillbook.plans.extracts import scan_quants
from tillbook.plans.stock import pack_text_long
from tillbook.reports import inventory, requests
from tillbook.retail import catalog, ledger, stock
from tillbook.settings import SHOP, WAREHOUSE
from tillbook.sources.tables import Tables

# Default category filter. The order here determines the order of the report sections.
FABRICS = ("LACE", "ANKARA", "SEGO", "ASO OKE", "3D NET-LACE")

_LINE_COLUMNS = [
    "location",
    "category",
    "product_id",
    "product",
    "quant_id",
    "quantity",
]


def first_attribute_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variant's first attribute value ID, which is used to build its label."""
    return catalog.with_first_value_id(Tables(spark, data_dir).product_variants).select(
        "product_id", "value_id"
    )


def semi_attribute_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attribute values used in at least one variant label."""
    tables = Tables(spark, data_dir)
    return catalog.filter_values_used_in_labels(
        tables.attribute_values, tables.product_variants
    )


def join_variant_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variant's name and the display name of its first attribute value."""
    tables = Tables(spark, data_dir)
    variants_with_attribute = catalog.with_attribute_name(
        tables.product_variants, tables.attribute_values
    )
    return variants_with_attribute.select("product_id", "name", "display_name")


def variant_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variant's name, its attribute and the label built from them."""
    label = labels.variant_label(col("name"), col("display_name"))
    return join_variant_attributes(spark, data_dir).withColumn("product", label)


def validate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the product in each movement request as blank, unknown or found."""
    movement_requests = requests.filter_by_kind(
        Tables(spark, data_dir).report_requests, requests.MOVEMENT
    )
    return catalog.with_product_status(
        movement_requests.select("request_id", "product"),
        variant_catalog(spark, data_dir),
    )


def filter_categories(
    spark: SparkSession, data_dir: str, categories: Sequence[str] | None = FABRICS
) -> DataFrame:
    """Filter internal stock to the given categories, or keep all categories if None."""
    return catalog.filter_by_categories(scan_quants(spark, data_dir), categories)


def filter_location(
    spark: SparkSession, data_dir: str, locations: Sequence[str] = (SHOP, WAREHOUSE)
) -> DataFrame:
    """Filter internal stock to the given locations."""
    return stock.filter_own_stock(Tables(spark, data_dir).stock_quants, locations)


def _build_stock_lines(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return inventory.build_stock_lines(
        variant_catalog(spark, data_dir),
        Tables(spark, data_dir).stock_quants,
        **options
    )


def join_shop_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join variants that have a category to their shop stock rows, defaulting the quantity to 0."""
    return _build_stock_lines(spark, data_dir, locations=[SHOP]).select(*_LINE_COLUMNS)


def join_warehouse_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join variants that have a category to their warehouse stock rows, including zero-quantity rows."""
    return _build_stock_lines(spark, data_dir, locations=[WAREHOUSE]).select(
        *_LINE_COLUMNS
    )


def union_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the shop and warehouse stock lines."""
    return _build_stock_lines(spark, data_dir).select(*_LINE_COLUMNS)


def inventory_sections(
    spark: SparkSession, data_dir: str, categories: Sequence[str] | None = FABRICS
) -> DataFrame:
    """Build the inventory list for the given categories, with sections in the order given."""
    return inventory.inventory_list(
        _build_stock_lines(spark, data_dir, categories=categories)
    )


def inventory_list_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full inventory list with stock joined on label, for comparison with label-based reports."""
    return inventory.inventory_list(
        _build_stock_lines(spark, data_dir, match_on="label")
    )


def section_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the section title for each combination of category and location."""
    categories = catalog.get_distinct_categories(
        Tables(spark, data_dir).product_variants
    )
    category_locations = categories.withColumn(
        "place", explode(lit(list(inventory.LOCATION_NAMES.values())))
    )
    return category_locations.withColumn(
        "title", labels.section_title(col("category"), col("place"))
    )


def split_packs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the whole packs and remainder for each stock row whose product is sold in packs."""
    return pack_text_long(spark, data_dir).drop("qty_text").dropna()


def filter_moves_touching(
    spark: SparkSession, data_dir: str, locations: Sequence[str] = (SHOP, WAREHOUSE)
) -> DataFrame:
    """Return one row per completed move for each given location that is its source or destination."""
    return ledger.get_location_entries(Tables(spark, data_dir).stock_moves, locations)


def split_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each completed move into inbound and outbound quantities per source or destination location."""
    entries = ledger.explode_move_entries(
        ledger.get_done_moves(Tables(spark, data_dir).stock_moves)
    )
    return entries.select("move_id", "location", "qty_in", "qty_out")


def zero_placeholder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format inbound and outbound quantities for display, showing zero as dashes."""
    return split_move(spark, data_dir).withColumns(
        {
            "in_text": number_or_dashes(col("qty_in")),
            "out_text": number_or_dashes(col("qty_out")),
        }
    )


def anchor_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first stock row per product and location, from which ledger balances are computed."""
    return stock.get_first_stock_rows(scan_quants(spark, data_dir))


def join_moves_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join shop and warehouse ledger entries to the current stock quantity used to compute their balances."""
    entries = filter_moves_touching(spark, data_dir)
    entries_with_stock = lookup_join(
        entries, anchor_quantity(spark, data_dir), ["product_id", "location"], "left"
    )
    return entries_with_stock.select(
        "move_id",
        "product_id",
        "location",
        coalesce_zero("quantity", QTY_TYPE).alias("anchor"),
    )


def reverse_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balance after each shop and warehouse move, with no date filter."""
    tables = Tables(spark, data_dir)
    return ledger.stock_ledger(tables.stock_moves, tables.stock_quants)


def stock_ledger_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full shop and warehouse ledger keyed by product label, for comparison with label-based reports."""
    tables = Tables(spark, data_dir)
    return ledger.stock_ledger(
        tables.stock_moves, tables.stock_quants, match_on="label"
    )
