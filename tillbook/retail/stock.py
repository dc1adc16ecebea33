"""Current stock. A product can have several stock rows at one location: one per lot, package and owner."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from tillbook.functions.numbers import (
    QTY_SUM_TYPE,
    VALUE_SUM_TYPE,
    coalesce_zero,
    qty_sum,
)
from tillbook.functions.packs import format_pack_quantity
from tillbook.operators.joins import lookup_join
from tillbook.operators.ordered import with_row_number
from tillbook.operators.shaping import stack
from tillbook.settings import PACK_RULES, SHOP, WAREHOUSE, PackRule

# The ERP's stock sort order, ascending with nulls last; `quant_id` is the tiebreaker.
STOCK_SORT_COLUMNS = (
    "location",
    "inventory_date",
    "product_id",
    "package_id",
    "lot_id",
    "owner_id",
    "quant_id",
)


def filter_own_stock(
    quants: DataFrame, locations: Sequence[str] | None = None
) -> DataFrame:
    """Filter stock rows to the retailer's internal locations, optionally restricted to `locations`."""
    internal_stock = quants.where(col("usage") == "internal")
    return (
        internal_stock
        if locations is None
        else internal_stock.where(col("location").isin(list(locations)))
    )


def get_own_locations(quants: DataFrame) -> DataFrame:
    """Return the retailer's distinct internal locations."""
    return filter_own_stock(quants).select("location").distinct()


def get_stock_sort_order() -> list[Column]:
    """Return `STOCK_SORT_COLUMNS` as sort expressions."""
    return [asc_nulls_last(name) for name in STOCK_SORT_COLUMNS]


def get_first_stock_rows(
    stock: DataFrame, product_col: str = "product_id"
) -> DataFrame:
    """Return the `quant_id` and `quantity` of the first stock row per product and location, in ERP sort order."""
    sort_key = struct(
        *(
            field
            for name in STOCK_SORT_COLUMNS[1:]
            for field in (isnull(name), col(name))
        )
    )
    first_row = min_by(struct("quant_id", "quantity"), sort_key)
    return (
        stock.groupBy(product_col, "location")
        .agg(first_row.alias("first"))
        .select(product_col, "location", "first.*")
    )


def aggregate_stock(stock: DataFrame, product_col: str = "product_id") -> DataFrame:
    """Sum `quantity` and count `stock_rows` per product and location."""
    return stock.groupBy(product_col, "location").agg(
        count("*").alias("stock_rows"), F.sum("quantity").alias("quantity")
    )


def with_stock_levels(products: DataFrame, quants: DataFrame) -> DataFrame:
    """Add each product's shop, warehouse, other and total stock quantities, defaulting to 0."""
    location = col("location")
    quantity = col("quantity")
    qty_exprs = {
        "shop_qty": when(location == SHOP, quantity),
        "warehouse_qty": when(location == WAREHOUSE, quantity),
        "other_qty": when(~location.isin(SHOP, WAREHOUSE), quantity),
        "total_qty": quantity,
    }
    levels = (
        filter_own_stock(quants)
        .groupBy("product_id")
        .agg(*(qty_sum(expr).alias(name) for name, expr in qty_exprs.items()))
    )
    return products.join(levels, "product_id", "left").withColumns(
        {name: coalesce_zero(name, QTY_SUM_TYPE) for name in qty_exprs}
    )


def on_hand(
    catalog: DataFrame, quants: DataFrame, rules: Sequence[PackRule] = PACK_RULES
) -> DataFrame:
    """Return one row per variant with its stock levels and the total formatted in trade units."""
    stock_levels = with_stock_levels(catalog, quants)
    return stock_levels.withColumn(
        "total_text", format_pack_quantity("total_qty", rules)
    ).drop("category", "uom")


def compare_stock_by_label_and_id(catalog: DataFrame, quants: DataFrame) -> DataFrame:
    """Compare each variant's shop and warehouse stock when joined by label versus by product id."""
    stock = filter_own_stock(quants, [SHOP, WAREHOUSE]).withColumnRenamed(
        "label", "product"
    )
    comparison = catalog.select(
        "product_id", explode(lit([SHOP, WAREHOUSE])).alias("location"), "product"
    )
    for prefix, join_key in (("label", "product"), ("id", "product_id")):
        stock_cols = {
            f"{prefix}_rows": coalesce_zero("stock_rows"),
            f"{prefix}_qty": coalesce_zero("quantity", QTY_SUM_TYPE),
        }
        comparison = lookup_join(
            comparison, aggregate_stock(stock, join_key), [join_key, "location"], "left"
        )
        comparison = comparison.withColumns(stock_cols).drop("stock_rows", "quantity")
    return comparison


def build_count_sheet(quants: DataFrame) -> DataFrame:
    """Number all internal stock rows in ERP sort order. `is_anchor` flags the rows that ledgers start from."""
    stock = filter_own_stock(quants).select(*STOCK_SORT_COLUMNS, "quantity")
    anchors = get_first_stock_rows(stock).select(
        "quant_id", lit(True).alias("is_anchor")
    )
    flagged_stock = stock.join(anchors, "quant_id", "left").fillna({"is_anchor": False})
    return with_row_number(flagged_stock, "position", get_stock_sort_order()).select(
        "quant_id",
        "position",
        "location",
        "inventory_date",
        "product_id",
        "quantity",
        "is_anchor",
    )


def compute_valuation(quants: DataFrame, variants: DataFrame) -> DataFrame:
    """Value internal stock at cost and at list price, rolled up to each `level`: category, location and overall."""
    stock = filter_own_stock(quants).select("product_id", "location", "quantity")
    priced_stock = lookup_join(
        stock,
        variants.select("product_id", "category", "cost", "list_price"),
        ["product_id"],
        "left",
    )
    per_category = priced_stock.groupBy("location", "category").agg(
        count("*").alias("stock_rows"),
        count_if(col("cost").isNull()).alias("uncosted_rows"),
        F.sum(col("quantity") * col("cost")).alias("cost_value"),
        F.sum(col("quantity") * col("list_price")).alias("retail_value"),
    )
    metric_types = {
        "stock_rows": "bigint",
        "uncosted_rows": "bigint",
        "cost_value": VALUE_SUM_TYPE,
        "retail_value": VALUE_SUM_TYPE,
    }
    sums = [
        coalesce_zero(F.sum(name), dtype).alias(name)
        for name, dtype in metric_types.items()
    ]
    # Unlike a rollup, this produces the grand total row even when there is no stock.
    grouping_sets = {
        "category": ["location", "category"],
        "location": ["location"],
        "all": [],
    }
    subtotals = [
        per_category.groupBy(*group_cols).agg(lit(level).alias("level"), *sums)
        for level, group_cols in grouping_sets.items()
    ]
    return stack(*subtotals).select("level", "location", "category", *metric_types)
