"""Exact item co-occurrence counts that avoid enumerating every pair in very large groups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tillbook.operators.joins import lookup_join
from tillbook.operators.shaping import stack
from tillbook.workspace import checkpoint

ITEMS_PER_TILE = 64


def find_frequent_pairs(
    memberships_df: DataFrame, at_least: int, tile_items: int = ITEMS_PER_TILE
) -> DataFrame:
    """Find item pairs `a` < `b` that share `at_least` or more groups, given distinct (`group`, `item`) rows.

    The result includes `together`, the number of shared groups, and `groups_a` and `groups_b`, each item's group count.

    Uses prefix filtering (Bayardo, Ma and Srikant, WWW 2007). Each item is withheld from its `at_least - 1`
    largest groups with more than `tile_items` items. A frequent pair still co-occurs in its smallest shared
    group, so it becomes a candidate there, and the withheld groups only need a membership lookup.
    """
    group_sizes_df = memberships_df.groupBy("group").agg(count("*").alias("size"))
    sized_df = checkpoint(
        lookup_join(
            memberships_df,
            group_sizes_df.where(col("size") > tile_items),
            ["group"],
            "left",
        )
    )
    large_groups_df = sized_df.where(col("size").isNotNull())
    size_desc_window = Window.partitionBy("item").orderBy(desc("size"), "group")
    withheld_df = (
        large_groups_df.withColumn("_place", row_number().over(size_desc_window))
        .where(col("_place") < at_least)
        .groupBy("item")
        .agg(collect_list("group").alias("withheld"))
    )
    frequent_items_df = checkpoint(
        sized_df.groupBy("item")
        .agg(count("*").alias("groups"))
        .where(col("groups") >= at_least)
        .join(withheld_df, "item", "left")
        .withColumn("withheld", coalesce("withheld", array()))
    )

    prefix_df = lookup_join(sized_df, frequent_items_df, ["item"]).where(
        ~array_contains("withheld", col("group"))
    )
    pairs_df = (
        _generate_tiled_pairs(prefix_df, tile_items)
        .groupBy("a", "b")
        .agg(count("*").alias("together"))
    )
    for side in ("a", "b"):
        pairs_df = lookup_join(
            pairs_df,
            frequent_items_df.toDF(side, f"groups_{side}", f"withheld_{side}"),
            [side],
        )
    pair_columns = ["a", "b", "groups_a", "groups_b"]
    candidates_df = checkpoint(
        pairs_df.select(
            *pair_columns,
            "together",
            array_union("withheld_a", "withheld_b").alias("withheld"),
        ).where(col("together") + size("withheld") >= at_least)
    )

    withheld_matches_df = candidates_df.select(
        *pair_columns, explode("withheld").alias("group")
    )
    for side in ("a", "b"):
        side_memberships_df = large_groups_df.select("group", col("item").alias(side))
        withheld_matches_df = lookup_join(
            withheld_matches_df, side_memberships_df, ["group", side], "left_semi"
        )
    return (
        stack(
            candidates_df.drop("withheld"),
            withheld_matches_df.select(*pair_columns, lit(1).alias("together")),
        )
        .groupBy(*pair_columns)
        .agg(F.sum("together").alias("together"))
        .where(col("together") >= at_least)
    )


def _generate_tiled_pairs(prefix_df: DataFrame, tile_items: int) -> DataFrame:
    """Pair the remaining items of each group, splitting large groups into tiles to spread the work across tasks."""
    tile_count = coalesce(ceil(col("size") / tile_items), lit(1))
    tiles_df = prefix_df.groupBy(
        "group", pmod(xxhash64("item"), tile_count).alias("tile")
    ).agg(collect_list("item").alias("items"))
    within_tile_df = tiles_df.select(explode("items").alias("a"), "items").select(
        "a", explode("items").alias("b")
    )
    cross_tile_df = (
        tiles_df.where(col("tile") > 0)
        .withColumn("partner", explode(sequence(lit(0), col("tile") - 1)))
        .join(tiles_df.toDF("group", "partner", "others"), ["group", "partner"])
        .select(explode("items").alias("one"), "others")
        .select("one", explode("others").alias("other"))
        .select(least("one", "other").alias("a"), greatest("one", "other").alias("b"))
    )
    return stack(within_tile_df.where(col("a") < col("b")), cross_tile_df)
