"""Approximate customer counts and order value quantiles using bounded-size sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    percentile_approx,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from tillbook.functions.numbers import coalesce_zero
from tillbook.functions.times import local_month
from tillbook.operators.joins import lookup_join
from tillbook.operators.ordered import with_row_number
from tillbook.operators.shaping import deduplicate, stack
from tillbook.retail.orders import exclude_cancelled, with_customer
from tillbook.settings import LOCAL_ZONE, Zone
from tillbook.workspace import checkpoint

# A theta sketch retains 2**15 hashes (256 KiB). It is exact up to that many customers and has
# a standard error of 0.55% above that.
SKETCH_BITS = 15
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def customer_sketches(
    lines: DataFrame, orders: DataFrame, *group_cols: Column
) -> DataFrame:
    """Build a theta `sketch` of purchasing customers per category and `group_cols`."""
    purchases = lines.where((col("qty") > 0) & col("category").isNotNull()).select(
        "category", *group_cols, "order_id"
    )
    group_keys = purchases.columns[:-1]
    customer_purchases = with_customer(purchases.distinct(), orders)
    return customer_purchases.groupBy(*group_keys).agg(
        theta_sketch_agg("customer_id", SKETCH_BITS).alias("sketch")
    )


def build_monthly_sketches(
    lines: DataFrame, orders: DataFrame, zone: Zone = LOCAL_ZONE
) -> DataFrame:
    """Build `customer_sketches` per local `month`, to be stored and merged later."""
    return customer_sketches(lines, orders, local_month(col("ts"), zone).alias("month"))


def estimate_customer_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct `customers` at each `level` (month, category, all) using only the monthly sketches."""
    customer_count = coalesce_zero(
        theta_sketch_estimate(theta_union_agg("sketch", SKETCH_BITS))
    ).alias("customers")
    grouping_sets = {
        "month": ["category", "month"],
        "category": ["category"],
        "all": [],
    }
    counts = [
        sketches.groupBy(*keys).agg(lit(level).alias("level"), customer_count)
        for level, keys in grouping_sets.items()
    ]
    return stack(*counts).select("level", "category", "month", "customers")


def estimate_category_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate the number of shared customers for each pair of categories, given one sketch per category.

    The self-join produces one pair of sketches per output row, so customer-level rows are never materialized.
    """
    numbered = with_row_number(sketches, "place", ["category"])
    with_preceding_positions = numbered.where(col("place") > 1).withColumn(
        "place", explode(sequence(lit(1), col("place") - 1))
    )
    pairs = numbered.toDF("category_a", "sketch_a", "place").join(
        with_preceding_positions.toDF("category_b", "sketch_b", "place"), "place"
    )
    shared_count = theta_sketch_estimate(theta_intersection("sketch_a", "sketch_b"))
    return pairs.select(
        "category_a", "category_b", shared_count.alias("shared_customers")
    )


def estimate_order_value_quantiles(
    orders: DataFrame, zone: Zone = LOCAL_ZONE
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of positive order totals per company and local month."""
    month = local_month(col("ts"), zone).alias("month")
    billed_orders = exclude_cancelled(orders).where(col("amount_total") > 0)
    unique_orders = deduplicate(
        billed_orders, "order_id", "company_id", month, "amount_total"
    )
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    group_keys = ["company_id", "month"]
    amount_double = col("amount_total").cast("double")
    quantiles = percentile_approx(
        amount_double, list(percentiles.values()), QUANTILE_ACCURACY
    ).alias("quantiles")
    estimates = checkpoint(
        unique_orders.groupBy(*group_keys).agg(
            count("*").alias("order_count"), quantiles
        )
    )
    # The quantile sketch stores doubles, so map each estimate back to an exact amount in its group.
    amounts = lookup_join(
        billed_orders.select("company_id", month, "amount_total").distinct(),
        estimates,
        group_keys,
    )
    exact_amount_aggs = (
        F.min(
            when(amount_double == col("quantiles")[index], col("amount_total"))
        ).alias(name)
        for index, name in enumerate(percentiles)
    )
    return amounts.groupBy(*group_keys, "order_count").agg(*exact_amount_aggs)
