"""Prefix, substring and single-edit matching between two tables, each implemented as an equi-join.

Expressed directly as join conditions, all three would require a cross join. Strings are compared
literally, code point by code point; callers should normalize case first for case-insensitive matching.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_set,
    explode,
    left,
    levenshtein,
    lit,
    sequence,
    struct,
    substr,
    xxhash64,
)

from tillbook.operators.joins import FanOut, lookup_join
from tillbook.workspace import checkpoint

# Each search string is indexed by an n-gram of the largest of these lengths that does not exceed its own.
_NGRAM_LENGTHS = (0, 1, 2, 4, 8, 16)


def _explode_lengths(lengths_df: DataFrame) -> Column:
    """Return an expression that generates one row per distinct value in a single-column table of string lengths."""
    return explode(lengths_df.agg(collect_set(lengths_df.columns[0])).scalar())


def join_on_prefix(df: DataFrame, text: Column, prefixes_df: DataFrame) -> DataFrame:
    """Join each row to every distinct, non-empty `prefixes_df.prefix` that its `text` starts with."""
    distinct_prefixes_df = (
        prefixes_df.select("prefix").where(col("prefix") != "").distinct()
    )
    candidates_df = (
        df.withColumn("_text", text)
        .withColumn(
            "_length",
            _explode_lengths(
                distinct_prefixes_df.select(F.length("prefix").alias("length"))
            ),
        )
        .where(col("_length") <= F.length("_text"))
        .select(*df.columns, left("_text", "_length").alias("prefix"))
    )
    return lookup_join(candidates_df, distinct_prefixes_df, ["prefix"], "left_semi")


def _explode_ngrams(df: DataFrame, text_col: str, position_col: str) -> DataFrame:
    """Explode `text_col` into n-grams (`_piece`) of `_length` code points, with start positions in `position_col`."""
    positions = sequence(lit(1), F.length(text_col) - col("_length") + 1)
    exploded_df = df.where(col("_length") <= F.length(text_col)).withColumn(
        position_col, explode(positions)
    )
    return exploded_df.withColumn(
        "_piece", substr(text_col, position_col, "_length")
    ).drop("_length")


def join_on_substring(texts_df: DataFrame, needles_df: DataFrame) -> DataFrame:
    """Join each row of `texts_df` to every distinct `needles_df.needle` that its `text` contains.

    A text that contains a needle also contains all of its n-grams. Each needle is therefore indexed by
    a single n-gram, its rarest across all needles, and a text is checked only against the needles
    indexed by its own n-grams.
    """
    eligible_lengths = F.filter(
        lit(list(_NGRAM_LENGTHS)), lambda length: length <= F.length("needle")
    )
    sized_needles_df = checkpoint(
        needles_df.select("needle")
        .distinct()
        .withColumn("_length", array_max(eligible_lengths))
    )
    needle_ngrams_df = _explode_ngrams(sized_needles_df, "needle", "_in_needle")
    index_df = (
        lookup_join(
            needle_ngrams_df, needle_ngrams_df.groupBy("_piece").count(), ["_piece"]
        )
        .groupBy("needle")
        .agg(F.min(struct("count", "_in_needle", "_piece")).alias("rarest"))
        .select("needle", "rarest._piece", "rarest._in_needle")
    )
    text_ngrams_df = _explode_ngrams(
        texts_df.withColumn(
            "_length", _explode_lengths(sized_needles_df.select("_length"))
        ),
        "text",
        "_in_text",
    )
    # Match only a needle's first occurrence, so that repeated occurrences do not produce duplicate rows.
    is_first_occurrence = (
        F.position("needle", "text") == col("_in_text") - col("_in_needle") + 1
    )
    candidates_df = (
        FanOut.measure(index_df)
        .join(text_ngrams_df, ["_piece"])
        .where(col("_in_text") >= col("_in_needle"))
    )
    return candidates_df.where(is_first_occurrence).select(*texts_df.columns, "needle")


def _explode_wildcard_variants(df: DataFrame, word_col: str) -> DataFrame:
    """Explode each distinct word into hashed variants with a wildcard replacing, before or after each code point."""
    position = col("_at")
    num_skipped = col("_skipped")
    variant_hash = xxhash64(
        position, left(word_col, position), substr(word_col, position + num_skipped + 1)
    )
    return (
        df.select(word_col)
        .distinct()
        .withColumn("_at", explode(sequence(lit(0), F.length(word_col))))
        .withColumn("_skipped", explode(lit([0, 1])))
        .where(position + num_skipped <= F.length(word_col))
        .select(word_col, variant_hash.alias("_gap"))
    )


def find_single_edit_pairs(
    left_df: DataFrame, left_col: str, right_df: DataFrame, right_col: str
) -> DataFrame:
    """Find the distinct word pairs that differ by one inserted, deleted or substituted code point.

    Two different words share a wildcard variant only if they are one edit apart, with the wildcard at
    the edit position, so the join produces almost no false positives.
    """
    candidates_df = _explode_wildcard_variants(left_df, left_col).join(
        _explode_wildcard_variants(right_df, right_col), "_gap"
    )
    matches_df = candidates_df.where(levenshtein(left_col, right_col, 1) == 1)
    return matches_df.select(left_col, right_col).distinct()
