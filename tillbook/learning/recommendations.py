"""Recommend products using association rules mined from customers' consecutive purchases."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    when,
)

from tillbook.functions.times import timestamp_lit
from tillbook.operators.joins import lookup_join
from tillbook.operators.ordered import with_row_number, with_running_values
from tillbook.operators.shaping import deduplicate, stack
from tillbook.operators.time_filters import until
from tillbook.retail.orders import with_customer

# A rule A -> B is kept if the pair accounts for at least this share of all transitions to or from A.
MIN_CONFIDENCE = 0.02
# Pseudocount added to each product's transition total, so rarely seen products do not get inflated confidence.
PRIOR_STEPS = 5


def _mine_association_rules(sequences: DataFrame, min_confidence: float) -> DataFrame:
    """Estimate the probability that a buyer of `product_id` buys `offer` immediately before or after it.

    Only consecutive purchases are paired, so there are fewer pairs than purchases however much one
    customer buys. Each product has at most `1 / min_confidence` rules.
    """
    symmetric_pairs = F.stack(
        lit(2), "product_id", "previous", "previous", "product_id"
    ).alias("product_id", "offer")
    pair_counts = (
        sequences.dropna(subset=["previous"])
        .select(symmetric_pairs)
        .groupBy("product_id", "offer")
        .count()
    )
    totals = pair_counts.groupBy("product_id").agg(F.sum("count").alias("steps"))
    confidence = (col("count") / (col("steps") + PRIOR_STEPS)).cast("decimal(8,7)")
    rules = lookup_join(pair_counts, totals, ["product_id"]).select(
        "product_id", "offer", confidence.alias("confidence")
    )
    return rules.where(col("confidence") >= min_confidence)


def _best_seller_candidates(sequences: DataFrame, top_k: int) -> DataFrame:
    """Return the top `top_k + n` best sellers for each customer, where `n` is the number of products they bought.

    The extra `n` leave room for `top_k` candidates after already purchased products are filtered out.
    """
    buyer_counts = sequences.groupBy(col("product_id").alias("offer")).count()
    ranked_products = with_row_number(
        buyer_counts, "popularity", [desc("count"), "offer"]
    ).drop("count")
    max_rank = col("number") + top_k
    ranks = sequence(when(col("number") == 1, 1).otherwise(max_rank), max_rank)
    return lookup_join(
        sequences.select("customer_id", explode(ranks).alias("popularity")),
        ranked_products,
        ["popularity"],
    )


def recommend(
    lines: DataFrame,
    orders: DataFrame,
    now: datetime,
    top_k: int = 10,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Recommend the `top_k` best products that each customer has not bought, using only purchases before `now`.

    A product's score is the summed confidence of the rules linking the customer's purchases to it.
    Best sellers are used as a fallback when the rules yield fewer than `top_k` products.
    """
    past_sales = until(lines, timestamp_lit(now), include_end=False).where(
        col("qty") > 0
    )
    first_purchases = (
        with_customer(
            deduplicate(past_sales, "line_id", "order_id", "product_id", "ts"), orders
        )
        .groupBy("customer_id", "product_id")
        .agg(F.min("ts").alias("ts"), F.min("line_id").alias("line_id"))
    )
    sequences = with_running_values(
        first_purchases,
        ["customer_id"],
        ["ts", "line_id"],
        sums={"number": lit(1)},
        earlier={"previous": col("product_id")},
    )

    purchases = sequences.select("customer_id", "product_id")
    candidates = stack(
        lookup_join(
            purchases,
            _mine_association_rules(sequences, min_confidence),
            ["product_id"],
        ).drop("product_id"),
        _best_seller_candidates(sequences, top_k),
        purchases.toDF("customer_id", "offer").withColumn("is_owned", lit(True)),
    )
    scored = candidates.groupBy("customer_id", "offer").agg(
        F.sum("confidence").alias("score"),
        F.min("popularity").alias("popularity"),
        bool_or("is_owned").alias("is_owned"),
    )
    # Filtering on the row number lets each task keep only its top k rows per customer before the shuffle.
    rank_window = Window.partitionBy("customer_id").orderBy(
        desc("score"), asc_nulls_last("popularity"), "offer"
    )
    return (
        scored.where(col("is_owned").isNull())
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_k)
        .select("customer_id", "place", col("offer").alias("product_id"))
    )
