"""Quality rules that flag documents as too short, too repetitive, or perplexity outliers for their language.

Perplexity is measured per word. Low values indicate boilerplate, and high values garbled text, keyword lists or
markup. Outlier bounds come from each language's own quartiles, so a language with only clean text loses very little.
"""

import io
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expm1,
    greatest,
    lit,
    log1p,
    percentile,
    sqrt,
)

from tillbook.llm.kneser_ney import KneserNeyConfig, with_log_probability
from tillbook.llm.staging import materialize
from tillbook.llm.texts import per_text, iter_text_chunks, hash_windows, hash_words
from tillbook.llm.vectors import find, merge_ranges, find_true_runs

_COMPARISON_BATCH_SIZE = 1 << 18
_PUNCTUATION = string.punctuation.encode()
_SYMBOLS = b"#*$%&|<>"
_WHITESPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_METRICS_SCHEMA = "n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long"


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The log10 perplexity bounds lie `fence` interquartile ranges (IQR) beyond the quartiles.

    The IQR is floored at `least_range`. Texts shorter than `steady_words` words have noisier perplexity, so their
    margin is scaled by sqrt(steady_words / n_words). Each language's quartiles are smoothed with `prior_documents`
    pseudo-documents from the corpus-wide distribution, so a rare language's bounds do not rest on its own data alone.
    """

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    fence: float = 3.0
    least_range: float = 0.2
    steady_words: int = 200
    prior_documents: int = 50


def apply_quality_rules(
    docs: DataFrame,
    model: KneserNeyConfig = KneserNeyConfig(),
    rules: QualityRules = QualityRules(),
    train_filter: Column | None = None,
) -> DataFrame:
    """Evaluate the quality rules on the full text of each row in `docs` (`doc_id`, `text`, `lang`).

    The language model is trained on the rows that match `train_filter`, or on all rows by default. Returns `doc_id`,
    `lang`, `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words`, `log_perplexity`, `base_failed`
    (too few words, or too many in repeated windows), the inclusive bounds `band_low` and `band_high`, and `kept`.

    Null text is treated as empty and fails. Null is treated as a regular language. Duplicate rows are each counted
    and returned. Long texts are processed in chunks and need 24 bytes of memory per word. Other columns are ignored,
    and empty input gives empty output.
    """

    def compute_metrics(data: bytes) -> tuple:
        # Exclude standalone punctuation from the word count, since it would understate the perplexity of lists.
        real_words = sum(
            len(chunk.translate(None, _PUNCTUATION).split())
            for chunk in iter_text_chunks(data)
        )
        return *_compute_text_metrics(data, rules.repeat_window), real_words

    metrics = per_text(
        compute_metrics, f"struct<{_METRICS_SCHEMA}, real_words: long>", "text"
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    is_training = lit(True if train_filter is None else train_filter).alias("trained")
    docs_with_metrics = docs.select(
        "doc_id", "lang", "text", is_training, metrics.alias("figures")
    )
    log_perplexity = -col("log_probability") / (col("figures.real_words") + 1)
    scored = (
        with_log_probability(docs_with_metrics, model, col("trained"))
        .select("doc_id", "lang", "figures.*", log_perplexity.alias("log_perplexity"))
        .drop("real_words")
        .withColumn("base_failed", base_failed)
    )

    margin_scale = sqrt(
        greatest(rules.steady_words / greatest(n_words, lit(1)), lit(1.0))
    )
    margin = (
        rules.fence
        * greatest(col("upper") - col("lower"), lit(rules.least_range))
        * margin_scale
    )
    within_bounds = col("log_perplexity").between(col("band_low"), col("band_high"))
    return (
        scored.join(
            _compute_perplexity_quartiles(scored, rules),
            col("lang").eqNullSafe(col("language")),
            "left",
        )
        .select(
            *scored.columns,
            (col("lower") - margin).alias("band_low"),
            (col("upper") + margin).alias("band_high"),
        )
        .withColumn("kept", ~col("base_failed") & coalesce(within_bounds, lit(True)))
    )


def _compute_perplexity_quartiles(scored: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute the `lower` and `upper` quartiles of log10 perplexity per `language` from an unsampled histogram."""
    # Log-scale bins keep the number of bins bounded for any input.
    bin_value = expm1(F.round(log1p("log_perplexity"), 4)).alias("level")
    histogram = (
        scored.where(~col("base_failed"))
        .groupBy(col("lang").alias("language"), bin_value)
        .count()
    )
    histogram = materialize(histogram)
    probabilities = [
        (i + 0.5) / rules.prior_documents for i in range(rules.prior_documents)
    ]
    corpus_quantiles = histogram.agg(
        percentile("level", probabilities, col("count"))
    ).scalar()
    prior = (
        histogram.select("language")
        .distinct()
        .select("language", explode(corpus_quantiles), lit(1))
    )
    return (
        histogram.union(prior)
        .groupBy("language")
        .agg(percentile("level", [0.25, 0.75], col("count")).alias("quartiles"))
        .select(
            "language",
            col("quartiles")[0].alias("lower"),
            col("quartiles")[1].alias("upper"),
        )
    )


def _compute_text_metrics(data: bytes, repeat_window: int) -> tuple[int, ...]:
    line_counts = Counter(
        line.removesuffix(b"\n") for line in io.BytesIO(data) if not line.isspace()
    )
    n_dup_lines = line_counts.total() - len(line_counts)
    del line_counts
    word_hashes = hash_words(data)
    return (
        len(word_hashes),
        len(data.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES)),
        len(data) - len(data.translate(None, _SYMBOLS)),
        n_dup_lines,
        _count_words_in_repeated_windows(
            hash_windows(word_hashes, repeat_window), repeat_window
        ),
    )


def _count_words_in_repeated_windows(
    window_hashes: np.ndarray, window_size: int
) -> int:
    sorted_hashes = np.sort(window_hashes)
    duplicates = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    del sorted_hashes
    if not len(duplicates):
        return 0
    batches = np.array_split(
        window_hashes, len(window_hashes) // _COMPARISON_BATCH_SIZE + 1
    )
    starts, stops = find_true_runs(
        np.concatenate([find(duplicates, batch)[0] for batch in batches])
    )
    starts, stops = merge_ranges(starts, stops + window_size - 1)
    return int((stops - starts).sum())
