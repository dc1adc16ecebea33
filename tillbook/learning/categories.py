"""Suggest a category for each product variant using naive Bayes.

Variants of a base product share their name and price, so training on one would leak its category to the
others. Because naive Bayes only needs counts, each base product's contribution can be subtracted from the
totals. This gives a leave-one-out model for every base product at the cost of training a single model.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_position,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    element_at,
    exp,
    explode,
    floor,
    greatest,
    lit,
    log,
    log2,
    lower,
    map_entries,
    map_filter,
    map_from_entries,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    transform_values,
    when,
)

from tillbook.operators.joins import lookup_join
from tillbook.workspace import checkpoint

SMOOTHING = 0.05
# A constant feature present on every variant, so its counts give the category sizes (the class priors).
_ANY_FEATURE = "any"


def _extract_features() -> Column:
    """Build a variant's feature array from its name tokens, unit of measure and log2 price bucket."""
    words = regexp_extract_all(lower("name"), lit(r"\p{L}+"), 0)
    price_bucket = floor(log2(greatest(col("list_price").cast("double"), lit(1.0))))
    other_features = array(
        lit(_ANY_FEATURE),
        concat_ws("", lit("unit "), "uom"),
        concat(lit("price "), price_bucket),
    )
    return array_union(
        transform(words, lambda word: concat(lit("word "), word)), other_features
    )


def _leave_one_out_counts(profiles: DataFrame) -> DataFrame:
    """For each profile and feature, count the other base products in each category that have the feature."""
    features = profiles.select(
        "profile", "template_id", "categories", explode("traits").alias("trait")
    )
    examples = features.select(
        "template_id", "trait", explode("categories").alias("category")
    ).distinct()
    own_categories = examples.groupBy("template_id", "trait").agg(
        collect_list("category").alias("own")
    )
    total_counts = (
        examples.groupBy("trait", "category")
        .count()
        .groupBy("trait")
        .agg(
            map_from_entries(
                sort_array(collect_list(struct("category", "count")))
            ).alias("counts")
        )
    )

    def subtract_own_count(category: Column, count: Column) -> Column:
        return when(array_contains("own", category), count - 1).otherwise(count)

    other_counts = map_filter(
        transform_values("counts", subtract_own_count), lambda _, count: count > 0
    )
    joined = lookup_join(
        lookup_join(features, own_categories, ["template_id", "trait"], "left"),
        total_counts,
        ["trait"],
    )
    return joined.select("profile", "trait", map_entries(other_counts).alias("counts"))


def _predict_category(counts: DataFrame) -> DataFrame:
    """Return each profile's most probable category and its posterior probability."""
    is_prior = col("trait") == _ANY_FEATURE
    is_known = F.size("counts") > 0
    # Sort so that the floating-point sums below do not depend on row order.
    evidence = sort_array(collect_list(when(~is_prior & is_known, col("counts"))))
    profile_counts = counts.groupBy("profile").agg(
        F.max(when(is_prior, col("counts"))).alias("sizes"),
        transform(evidence, map_from_entries).alias("evidence"),
    )

    def log_probability(entry: Column) -> Column:
        category, size = entry["key"], entry["value"]

        def add_log_likelihood(acc: Column, feature_counts: Column) -> Column:
            return acc + log(
                (coalesce(feature_counts[category], lit(0)) + SMOOTHING)
                / (size + 2 * SMOOTHING)
            )

        return aggregate("evidence", log(size), add_log_likelihood)

    max_score = array_max("scores")
    softmax_denominator = aggregate(
        "scores", lit(0.0), lambda acc, score: acc + exp(score - max_score)
    )
    scored = profile_counts.where(F.size("sizes") > 0).withColumn(
        "scores", transform("sizes", log_probability)
    )
    return scored.select(
        "profile",
        element_at("sizes.key", array_position("scores", max_score).cast("int")).alias(
            "suggested"
        ),
        (1 / softmax_denominator).alias("confidence"),
    )


def suggest_categories(variants: DataFrame) -> DataFrame:
    """Return each variant's current `category`, the `suggested` category and the model's `confidence`."""
    # Group variants of a base product with identical features into one profile, so they are scored only once.
    profile_keys = ["template_id", "traits"]
    featurized = variants.select(
        "product_id", "category", "template_id", _extract_features().alias("traits")
    )
    profiles = checkpoint(
        featurized.groupBy(*profile_keys).agg(
            F.min("product_id").alias("profile"),
            collect_set("category").alias("categories"),
        )
    )
    suggestions = profiles.join(
        _predict_category(_leave_one_out_counts(profiles)), "profile"
    )
    return lookup_join(featurized, suggestions, profile_keys, "left").select(
        "product_id", "category", "suggested", "confidence"
    )
