"""Mix sources to target weights by upsampling or downsampling their documents."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tillbook.llm.staging import materialize
from tillbook.llm.texts import word_count
from tillbook.operators.ordered import with_row_number

# Takes a DataFrame with one row per `source` and adds a `weight` column.
WeightFunction = Callable[[DataFrame], DataFrame]


def fixed_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> WeightFunction:
    """Return a weight function that looks up sources by name, falling back to `default_weight`."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn(
            "weight", coalesce(*weight_cases, lit(float(default_weight)))
        )

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a weight function that assigns `weights` round-robin to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_row_number(sources, "rank", [asc_nulls_last("source")])
        weight = lit([float(weight) for weight in weights])[
            ((col("rank") - 1) % len(weights)).cast("int")
        ]
        return ranked.withColumn("weight", weight).drop("rank")

    return add_weights


def compute_sampling_rates(
    docs: DataFrame, weight_fn: WeightFunction, budget: float, max_rate: float
) -> DataFrame:
    """Return each `source` with its word count (`source_size`), target word count (`target`) and sampling `rate`.

    A total of `budget` times the corpus word count is allocated by weight. Each target is capped at `max_rate` times
    the source size, and the excess is redistributed among the other sources. Null is treated as a regular source.
    """
    source_sizes = docs.groupBy("source").agg(
        F.sum(word_count("text")).alias("source_size")
    )
    sources = weight_fn(materialize(source_sizes))
    size = col("source_size")
    target = least(
        size * float(max_rate),
        col("weight") * _solve_words_per_weight(sources, budget, max_rate),
    )
    rate = when(size > 0, least(target / size, lit(float(max_rate)))).otherwise(0.0)
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def _solve_words_per_weight(
    sources: DataFrame, budget: float, max_rate: float
) -> float:
    """Increase the words allocated per unit of weight until the uncapped sources absorb the remaining budget."""
    cap = col("source_size") * float(max_rate)
    words_per_weight = 0.0
    while True:
        is_capped = (col("weight") > 0) & (cap <= col("weight") * words_per_weight)
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if not uncapped_weight or (
            next_estimate := (budget * total_words - capped_words) / uncapped_weight
        ) <= words_per_weight * (1 + 1e-12):
            return words_per_weight
        words_per_weight = next_estimate


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget: float = 1.5,
    max_rate: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Add each document's word count (`size`), its source's `source_size` and `target`, and its number of `copies`.

    A document gets floor(rate) copies, plus one more with probability equal to the fractional part of the rate.
    The random draw is a hash of the seed, id and text, so reruns are deterministic. Duplicate rows are all counted
    and get the same draw. Null or empty text has size 0, and long documents are never split.
    A source with no words or zero weight gets no copies.
    """
    rates = compute_sampling_rates(docs, weight_fn, budget, max_rate)
    uniform_draw = shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "text"), 11
    ) / float(1 << 53)
    docs_with_draw = docs.select(
        struct("*").alias("doc"),
        col("source").alias("origin"),
        uniform_draw.alias("lot"),
    )
    base_copies = floor("rate")
    new_columns = {
        "size": word_count("doc.text"),
        "source_size": col("source_size"),
        "target": col("target"),
        "copies": base_copies + (col("lot") < col("rate") - base_copies).cast("long"),
    }
    # The rates come from a materialized table, so Spark broadcasts them if small and otherwise splits skewed partitions.
    return docs_with_draw.join(rates, col("origin").eqNullSafe(col("source"))).select(
        *(
            col("doc")[name].alias(name)
            for name in docs.columns
            if name.lower() not in new_columns
        ),
        *(value.alias(name) for name, value in new_columns.items()),
    )


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget: float = 1.5,
    max_rate: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Explode `plan_mix` into one row per copy, with a zero-based `copy` index. Empty input gives empty output."""
    plan = plan_mix(docs, weight_fn, budget, max_rate, seed)
    copy_indices = when(col("copies") > 0, sequence(lit(0), col("copies") - 1))
    return plan.withColumn("copy", explode(copy_indices))
