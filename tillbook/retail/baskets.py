"""Market basket analysis: products that are frequently bought together."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct

from tillbook.operators.graphs import connected_components
from tillbook.operators.pairs import find_frequent_pairs


def find_basket_pairs(lines: DataFrame, min_support: int = 3) -> DataFrame:
    """Find product pairs that occur together in at least `min_support` orders.

    `lift` is the ratio of observed co-occurrences to those expected by chance.
    """
    purchases = lines.where(col("qty") > 0)
    basket_items = purchases.select(
        col("order_id").alias("group"), col("product_id").alias("item")
    ).distinct()
    total_baskets = purchases.agg(count_distinct("order_id")).scalar()
    lift_denominator = col("groups_a").cast("double") * col("groups_b")
    return find_frequent_pairs(basket_items, min_support).select(
        col("a").alias("product_a"),
        col("b").alias("product_b"),
        "together",
        col("groups_a").alias("baskets_a"),
        col("groups_b").alias("baskets_b"),
        (col("together").cast("double") * total_baskets / lift_denominator).alias(
            "lift"
        ),
    )


def cluster_product_families(
    pairs: DataFrame, min_jaccard_percent: int = 5
) -> DataFrame:
    """Cluster products into families using connected components over the output of `find_basket_pairs`.

    A pair forms an edge if it occurs in at least `min_jaccard_percent` percent of the baskets with either product.
    """
    union_count = col("baskets_a") + col("baskets_b") - col("together")
    edges = pairs.where(
        col("together") * 100 >= union_count * min_jaccard_percent
    ).select("product_a", "product_b")
    return connected_components(edges.toDF("a", "b")).toDF(
        "product_id", "family_id", "family_size"
    )
