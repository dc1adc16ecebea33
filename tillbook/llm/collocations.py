"""Collocation extraction using merge joins over sorted n-gram counts (based on Heafield et al. 2013).

Every subphrase of a frequent phrase is also frequent. When counts of all lengths are sorted in prefix order, the
last k-word entry before a phrase is therefore its k-word prefix; in suffix order, it is its k-word suffix. Merging
the sorted streams joins each phrase to its subphrases and extensions without a lookup table. Phrases are keyed by
their words, never by hashes, and the streams are range-partitioned, so no word or language causes skew.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    array_remove,
    call_function,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    greatest,
    lit,
    reverse,
    sequence,
    split,
    struct,
    transform,
    translate,
    when,
)

from tillbook.llm.staging import materialize
from tillbook.llm.texts import null_to_empty
from tillbook.operators.ordered import with_row_number, with_running_values
from tillbook.operators.shaping import stack

UNDETERMINED_LANGUAGE = "und"
MAX_SCORE = 1_000_000

# Phrases never span these characters.
_PHRASE_DELIMITERS = ".,;:!?\n\v\f\r"


@dataclass(frozen=True)
class CollocationConfig:
    """Thresholds for candidate phrases, which have 2 to `max_words` words and occur at least `min_count` times.

    A candidate is a fragment if a longer one contains it and accounts for at least `fragment_percent` of its count.
    """

    max_words: int = 3
    min_count: int = 10
    fragment_percent: int = 50

    def __post_init__(self):
        if self.max_words < 2:
            raise ValueError("a phrase has at least two words")


def find_collocations(
    docs: DataFrame,
    config: CollocationConfig = CollocationConfig(),
    top: int | None = None,
) -> DataFrame:
    """Return the non-fragment candidates per `lang` with a 1-based `rank`, optionally limited to the `top` ranks.

    Texts are lowercased (A-Z only), segmented at punctuation and line breaks, and tokenized on spaces and tabs.
    Each two-way split of a `phrase` has a `left_count`, a `right_count` and a `score`: `count` squared divided by
    their product, in integer millionths. The lowest-scoring split is reported, with ties going to the first. Phrases
    are ranked by score, then count, then byte order. `lang_words` is the total word count of the language.

    A null language becomes `und`. Null and empty texts contribute nothing, duplicate rows are each counted, and ids
    and other columns are ignored. Each text is processed whole and must fit in an executor's heap. Empty input
    returns no rows.
    """
    counts = with_neighbour_counts(count_phrases(docs, config), config.max_words)
    count, size = col("count"), F.size("words")
    max_extension_count = greatest("right_extension", "left_extension")
    is_fragment = (max_extension_count > 0) & (
        100 * max_extension_count >= config.fragment_percent * count
    )

    def score_split(split_pos: Column) -> Column:
        left = col("prefix_counts")[split_pos]
        right = col("suffix_counts")[size - split_pos]
        return struct(
            cohesion_score(count, left, right).alias("score"),
            split_pos,
            left.alias("left"),
            right.alias("right"),
        )

    scored = (
        counts.where((size >= 2) & ~is_fragment)
        .withColumn(
            "weakest", array_min(transform(sequence(lit(1), size - 1), score_split))
        )
        .select(
            "lang",
            array_join("words", " ").alias("phrase"),
            "count",
            col("weakest.left").alias("left_count"),
            col("weakest.right").alias("right_count"),
            col("prefix_counts")[0].alias("lang_words"),
            "weakest.score",
        )
    )
    ranked = with_row_number(
        scored, "rank", [desc("score"), desc("count"), "phrase"], keys=["lang"]
    )
    return ranked if top is None else ranked.where(col("rank") <= top)


def cohesion_score(count: Column, left: Column, right: Column) -> Column:
    """Compute floor(`MAX_SCORE` * count * count / (left * right)). Exact for counts below 10 ** 16."""
    count, left, right = (
        value.cast("decimal(19, 0)") for value in (count, left, right)
    )
    return call_function("div", count * count * MAX_SCORE, left * right)


def count_phrases(
    docs: DataFrame, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return `lang`, `words` and `count` for every frequent word and phrase.

    The empty phrase holds the language's total word count. Each phrase length is counted separately, so only one
    shuffle is on disk at a time.
    """
    normalized = translate(
        null_to_empty("text"),
        f"{string.ascii_uppercase}\t{_PHRASE_DELIMITERS}",
        f"{string.ascii_lowercase} {',' * len(_PHRASE_DELIMITERS)}",
    )
    lang = coalesce(col("lang").cast("string"), lit(UNDETERMINED_LANGUAGE)).alias(
        "lang"
    )
    segments = docs.select(lang, explode(split(normalized, ",")).alias("piece"))
    segments = segments.select(
        "lang", array_remove(split("piece", " "), "").alias("words")
    )

    def count_ngrams(length: int) -> DataFrame:
        starts = when(
            F.size("words") >= length, sequence(lit(0), F.size("words") - length)
        )
        phrase = concat_ws(
            " ", *(col("words")[col("start") + offset] for offset in range(length))
        )
        return (
            segments.withColumn("start", explode(starts))
            .groupBy("lang", phrase.alias("phrase"))
            .count()
        )

    is_frequent = col("count") >= config.min_count
    unigram_counts = materialize(count_ngrams(1))
    ngram_counts = (
        materialize(count_ngrams(length).where(is_frequent))
        for length in range(2, config.max_words + 1)
    )
    frequent = stack(unigram_counts.where(is_frequent), *ngram_counts)
    totals = unigram_counts.groupBy("lang").agg(F.sum("count").alias("count"))
    return stack(
        frequent.select("lang", split("phrase", " ").alias("words"), "count"),
        materialize(totals.withColumn("words", array().cast("array<string>"))),
    )


def with_neighbour_counts(counts: DataFrame, max_words: int) -> DataFrame:
    """Add prefix, suffix and one-word extension counts to the output of `count_phrases`.

    Element k of `prefix_counts` is the count of the phrase's first k words, and element k of `suffix_counts` the
    count of its last k. `right_extension` and `left_extension` hold the count of the most frequent extension on
    that side, or 0 if no extension is frequent.
    """
    with_prefix_counts = _merge_join(
        counts, col("words"), max_words, "prefix_counts", "right_extension"
    )
    return _merge_join(
        with_prefix_counts,
        reverse("words"),
        max_words,
        "suffix_counts",
        "left_extension",
    )


def _merge_join(
    counts: DataFrame,
    key: Column,
    max_words: int,
    subphrase_col: str,
    extension_col: str,
) -> DataFrame:
    """Merge the phrases with a copy keyed by context (`key` without its last word), in one pass sorted by `key`.

    A context's extensions sort immediately before it, with the most frequent one last.
    """
    size = F.size("words")
    is_phrase = col("is_phrase")
    phrases = counts.withColumns({"key": key, "is_phrase": lit(True)})
    context = F.slice(key, 1, size - 1).alias("key")
    extensions = counts.where(size > 0).select(
        "lang", "count", context, lit(False).alias("is_phrase")
    )
    # One cursor per phrase length forward-fills the count of the most recent phrase of that length.
    cursors = {
        f"cursor_{length}": when(is_phrase & (size == length), col("count"))
        for length in range(max_words)
    }
    merged = with_running_values(
        stack(phrases, extensions),
        keys=[],
        order=["lang", "key", "is_phrase", "count"],
        earlier={**cursors, extension_col: when(is_phrase, 0).otherwise(col("count"))},
    )
    return merged.where(is_phrase).select(
        *counts.columns,
        F.slice(array(*cursors), 1, size).alias(subphrase_col),
        coalesce(extension_col, lit(0)).alias(extension_col),
    )
