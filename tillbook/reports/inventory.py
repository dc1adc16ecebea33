"""Inventory report: stock in trade units, with one titled section per location and category."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    col,
    element_at,
    explode,
    lit,
    posexplode,
    row_number,
    when,
)

from tillbook.functions.labels import section_title
from tillbook.functions.packs import format_pack_quantity
from tillbook.operators.joins import FanOut, broadcast_if_small, lookup_join
from tillbook.operators.ordered import with_row_number
from tillbook.operators.shaping import stack
from tillbook.reports.layout import INVENTORY_REPORT_NAME
from tillbook.reports.requests import INVENTORY
from tillbook.retail.catalog import get_distinct_categories, filter_by_categories
from tillbook.retail.stock import filter_own_stock, aggregate_stock
from tillbook.settings import PACK_RULES, SHOP, WAREHOUSE, PackRule
from tillbook.sources.store import Archive
from tillbook.workspace import checkpoint

# Supported locations in print order, mapped to the display names used in section titles.
LOCATION_NAMES = {SHOP: "Shop", WAREHOUSE: "Warehouse"}


def _match(variants: DataFrame, stock: DataFrame, join_keys: list[str]) -> DataFrame:
    """Join stock rows to the selected variants, adding a zero-quantity line for each shop variant without stock."""
    stocked = lookup_join(
        stock.select(*join_keys, "quant_id", "quantity"), variants, join_keys
    )
    shop_variants = variants.where(col("location") == SHOP)
    unstocked = lookup_join(
        shop_variants, stock.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    return stack(stocked, unstocked.withColumn("quantity", lit(0)))


def build_stock_lines(
    catalog: DataFrame,
    quants: DataFrame,
    locations: Sequence[str] = tuple(LOCATION_NAMES),
    categories: Sequence[str] | None = None,
    *,
    match_on: Literal["product_id", "label"] = "product_id",
    sum_lots: bool = False,
) -> DataFrame:
    """Build the lines of one inventory list, with each line's category `position` within `categories`.

    The category filter applies to both the catalog and the stock rows. Stock is joined on product id or on `label`
    text; the latter misses stock whose label is formatted differently. Each lot is a line unless `sum_lots` is set.
    """
    join_key = "product" if match_on == "label" else "product_id"
    stock = filter_by_categories(
        filter_own_stock(quants, locations), categories
    ).withColumnRenamed("label", "product")
    if sum_lots:
        stock = aggregate_stock(stock, join_key).withColumn(
            "quant_id", lit(None).cast("bigint")
        )
    selected_categories = lit(list(categories or [])).cast("array<string>")
    variants = (
        filter_by_categories(catalog.dropna(subset=["category"]), categories)
        .withColumn("position", array_position(selected_categories, col("category")))
        .withColumn(
            "location",
            explode(lit(list(dict.fromkeys(locations))).cast("array<string>")),
        )
    )
    return _match(variants, stock, [join_key, "location"])


def assign_sections(
    lines: DataFrame, report_keys: Sequence[str], rules: Sequence[PackRule] = PACK_RULES
) -> DataFrame:
    """Add section numbers, titles, row numbers and formatted quantities to each list identified by `report_keys`."""
    section_keys = [*report_keys, "location", "category"]
    rows = with_row_number(
        lines, "row_no", ["product", "product_id", "quant_id"], keys=section_keys
    )
    location_no = array_position(lit(list(LOCATION_NAMES)), col("location"))
    # This window runs over one row per section rather than over every line.
    section_window = Window.partitionBy(*report_keys).orderBy(
        location_no, "position", "category"
    )
    location_name = element_at(
        lit(list(LOCATION_NAMES.values())), location_no.cast("int")
    )
    sections = (
        rows.select(*section_keys, "position")
        .distinct()
        .select(
            *section_keys,
            row_number().over(section_window).alias("section_no"),
            section_title(col("category"), location_name).alias("title"),
        )
    )
    return lookup_join(
        rows, broadcast_if_small(checkpoint(sections)), section_keys
    ).select(
        *report_keys,
        "section_no",
        "title",
        "row_no",
        "location",
        "category",
        "product_id",
        "product",
        "quant_id",
        "quantity",
        format_pack_quantity("quantity", rules).alias("qty_text"),
    )


def inventory_list(
    lines: DataFrame, rules: Sequence[PackRule] = PACK_RULES
) -> DataFrame:
    """Apply `assign_sections` to the lines of a single inventory list."""
    return assign_sections(
        lines.withColumn("report", lit(INVENTORY_REPORT_NAME)), ["report"], rules
    ).drop("report")


def write_inventory_list(
    lines: DataFrame, archive: Archive, month: Column
) -> DataFrame:
    """Format one inventory list, write it to the archive, overwriting any list for that month, and return it."""
    return archive.file_report(
        INVENTORY, inventory_list(lines), month, lit(INVENTORY_REPORT_NAME)
    )


def _explode_selections(requests: DataFrame) -> DataFrame:
    """Explode requests to one row per selected location and distinct category, with `position` by first occurrence."""
    locations = array_compact(
        array(when(col("shop"), SHOP), when(col("warehouse"), WAREHOUSE))
    )
    categories = array_distinct(array_compact("categories"))
    by_location = requests.select(
        "request_id", "categories", explode(locations).alias("location")
    )
    return by_location.select(
        "request_id", "location", posexplode(categories).alias("position", "category")
    )


def find_non_empty_requests(
    requests: DataFrame, catalog: DataFrame, quants: DataFrame
) -> DataFrame:
    """Return the `request_id` of each inventory request that would produce a non-empty list.

    This depends only on which categories occur in the catalog and its stock rows, so the lists are not built.
    """
    stock = filter_own_stock(quants, [WAREHOUSE]).select(
        "product_id", "location", col("category").alias("filed_as")
    )
    warehouse_categories = lookup_join(
        stock, catalog.select("product_id", "category"), ["product_id"]
    ).drop("product_id")
    shop_categories = get_distinct_categories(catalog).withColumns(
        {"location": lit(SHOP), "filed_as": col("category")}
    )

    selections = _explode_selections(requests)
    candidates = lookup_join(
        selections,
        stack(shop_categories, warehouse_categories.distinct()),
        ["location", "category"],
    )
    stock_selections = selections.select(
        "request_id", "location", col("category").alias("filed_as")
    )
    return (
        candidates.join(stock_selections, stock_selections.columns, "left_semi")
        .select("request_id")
        .distinct()
    )


def build_requested_inventory_lists(
    requests: DataFrame,
    catalog: DataFrame,
    quants: DataFrame,
    rules: Sequence[PackRule] = PACK_RULES,
) -> DataFrame:
    """Build the inventory list for each labelled request, with sections in the request's category order."""
    selections = FanOut.measure(_explode_selections(requests))
    variants = selections.join(catalog, ["category"])
    stock = filter_own_stock(quants, list(LOCATION_NAMES)).select(
        "product_id", "location", "category", "quant_id", "quantity"
    )
    lines = _match(
        variants,
        selections.join(stock, ["location", "category"]),
        ["request_id", "location", "product_id"],
    )
    labels = broadcast_if_small(requests.select("request_id", "month", "report"))
    return lookup_join(
        assign_sections(lines, ["request_id"], rules), labels, ["request_id"]
    )
