"""Sales per product variant for a period, with quantities formatted in trade units."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tillbook.functions.labels import base_name, colour, short_label
from tillbook.functions.numbers import (
    MONEY_SUM_TYPE,
    QTY_SUM_TYPE,
    mean_text,
    safe_divide,
)
from tillbook.functions.packs import format_pack_quantity
from tillbook.operators.intervals import back_to_bounds, totals_in_periods
from tillbook.operators.joins import lookup_join
from tillbook.operators.ordered import with_row_number
from tillbook.operators.shaping import deduplicate
from tillbook.operators.time_filters import prune_date_partitions, filter_by_period
from tillbook.retail.catalog import get_category_units
from tillbook.settings import PACK_RULES, PackRule, Period
from tillbook.workspace import checkpoint

# A product's label and category can change during a period; each combination is grouped separately.
VARIANT_KEY = ["product_id", "label", "category"]


def filter_lines_in_period(lines: DataFrame, period: Period | None) -> DataFrame:
    """Filter sales lines to the period (start inclusive, end exclusive)."""
    return filter_by_period(lines, period, include_end=False)


def with_short_label(df: DataFrame) -> DataFrame:
    """Add `product`, the short display form of `label`, along with its `base_name` and `colour`."""
    product = col("product")
    return df.withColumn("product", short_label(col("label"))).withColumns(
        {"base_name": base_name(product), "colour": colour(product)}
    )


def _build_line_aggregates() -> dict[str, Column]:
    """Build additive aggregates. The mean price is kept as a sum and a count so it can be re-aggregated."""
    return {
        "qty": F.sum("qty"),
        "total_price": F.sum("price_total"),
        "price_sum": F.sum("unit_price"),
        "priced_lines": count("unit_price"),
    }


def _with_mean_price(totals: DataFrame) -> DataFrame:
    price_sum = col("price_sum").cast(MONEY_SUM_TYPE)
    priced_lines = col("priced_lines")
    return totals.withColumns(
        {
            "qty": col("qty").cast(QTY_SUM_TYPE),
            "total_price": col("total_price").cast(MONEY_SUM_TYPE),
            "unit_price": safe_divide(price_sum, priced_lines),
            "price_text": mean_text(price_sum, priced_lines),
        }
    ).drop("price_sum", "priced_lines")


def aggregate_variant_totals(lines: DataFrame) -> DataFrame:
    """Aggregate signed `qty`, signed `total_price` and mean `unit_price` per variant.

    The mean is unweighted, not the total divided by the quantity. `price_text` is that mean formatted for display.
    """
    deduped_lines = deduplicate(
        lines, "line_id", *VARIANT_KEY, "qty", "unit_price", "price_total"
    )
    totals = deduped_lines.groupBy(*VARIANT_KEY).agg(
        *(agg_expr.alias(name) for name, agg_expr in _build_line_aggregates().items())
    )
    return _with_mean_price(totals)


def with_category_unit(sales: DataFrame, variants: DataFrame) -> DataFrame:
    """Add the `uom` of each row's category. Rows whose category has no variant are dropped."""
    return lookup_join(sales, get_category_units(variants), ["category"])


def with_display_columns(
    sales: DataFrame, rules: Sequence[PackRule] = PACK_RULES
) -> DataFrame:
    """Add the short label as `product` and the quantity formatted in packs as `qty_text`."""
    return sales.withColumns(
        {
            "product": short_label(col("label")),
            "qty_text": format_pack_quantity("qty", rules),
        }
    )


def sales_by_variant(
    lines: DataFrame,
    variants: DataFrame,
    period: Period | None,
    rules: Sequence[PackRule] = PACK_RULES,
) -> DataFrame:
    """Return the variant totals for one period, in trade units. Rows that share a short label are not merged."""
    return with_display_columns(
        with_category_unit(
            aggregate_variant_totals(filter_lines_in_period(lines, period)), variants
        ),
        rules,
    )


def find_unreported_sales(
    lines: DataFrame, variants: DataFrame, period: Period | None
) -> DataFrame:
    """Return the variant totals that `sales_by_variant` drops, with a `reason`. The two results sum to all sales."""
    unmatched = lookup_join(
        aggregate_variant_totals(filter_lines_in_period(lines, period)),
        get_category_units(variants),
        ["category"],
        "left_anti",
    )
    reason = when(col("category").isNull(), "no_category").otherwise(
        "category_not_in_catalog"
    )
    return unmatched.select(*VARIANT_KEY, "qty", "total_price", reason.alias("reason"))


def aggregate_sales_by_period_and_variant(
    lines: DataFrame,
    variants: DataFrame,
    periods: DataFrame,
    rules: Sequence[PackRule] = PACK_RULES,
    enrich_variants: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Compute `sales_by_variant` for each [`start`, `end`) period in `periods`, scanning the lines once.

    `row_no` numbers each period's rows in short-label order. Variant-level attributes are joined before the rows
    fan out across periods: the unit, the sort rank, and any columns that `enrich_variants` adds to the DataFrame
    of sold variants.
    """
    deduped_lines = deduplicate(
        prune_date_partitions(lines, periods),
        "line_id",
        "ts",
        *VARIANT_KEY,
        "qty",
        "unit_price",
        "price_total"
    )
    min_start = periods.agg(F.min("start")).scalar()
    max_end = periods.agg(F.max("end")).scalar()
    binned_lines = back_to_bounds(
        deduped_lines.where((col("ts") >= min_start) & (col("ts") < max_end)), periods
    )
    aggregates = _build_line_aggregates()
    subtotals = checkpoint(
        binned_lines.groupBy("ts", *VARIANT_KEY).agg(
            *(agg_expr.alias(name) for name, agg_expr in aggregates.items())
        )
    )

    sold_variants = with_category_unit(
        subtotals.select(*VARIANT_KEY).distinct(), variants
    )
    ranked = with_row_number(
        sold_variants.withColumn("product", short_label(col("label"))),
        "_rank",
        ["product", *VARIANT_KEY],
    )
    enriched_variants = (enrich_variants(ranked) if enrich_variants else ranked).drop(
        "product"
    )
    enriched_subtotals = checkpoint(
        lookup_join(subtotals, enriched_variants, VARIANT_KEY, match_nulls=True)
    )
    variant_cols = enriched_variants.drop("_rank").columns
    period_totals = totals_in_periods(
        enriched_subtotals,
        periods,
        variant_cols,
        {name: F.sum(name) for name in aggregates},
        rank="_rank",
    )
    return with_display_columns(_with_mean_price(period_totals.drop("_rank")), rules)
