"""Benchmark contamination detection using a prefix-filtered join built from native DataFrame operations.

Benchmark items are split into windows, and windows into shingles. A document can contain a window only if it
contains all of the window's shingles, so the prefix filter needs just one join key per window: its rarest shingle
in the corpus. That shingle's position in the document determines where the window would start, and the window must
lie within the document's bounds. Only these candidates are verified by exact comparison. Regardless of benchmark
size, shingles and texts that cannot match are filtered out map-side, before any shuffle.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from tillbook.llm.staging import (
    BROADCAST_ROWS,
    broadcast_keys_if_small,
    apply_bloom_filter,
    materialize,
)
from tillbook.llm.texts import null_to_empty
from tillbook.operators.joins import lookup_join
from tillbook.operators.shaping import stack

_SHINGLE_WORDS = 3
_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())


def tokenize_for_matching(text: Column | str) -> Column:
    """Lowercase A-Z and split the text into words on non-alphanumeric ASCII characters."""
    normalized = translate(
        null_to_empty(text),
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return array_remove(split(normalized, " "), "")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    threshold_percent: int = 5,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Return `doc_id`, `doc_key`, `n_words`, `hit_spans`, `n_hit`, `item_ids` and `contaminated` per document.

    A window is `window_words` consecutive words of a benchmark item (`item_id`, `text`), or the whole item if it is
    shorter. `hit_spans` holds the window matches as 0-based word positions, `n_hit` counts the words they cover and
    `item_ids` lists the matched items. A document is contaminated if it has matches and they cover at least
    `threshold_percent` of its words.

    Null and empty texts have no words, matches or windows, and an empty benchmark matches nothing. Items that share
    an id count once; an item with a null id can match but is not listed. Rows are deduplicated on `doc_id` and
    `text`; `doc_key` holds the id and a hash of the text. Each text is searched whole, so its words must fit in an
    executor's heap. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select("doc_id", _doc_key().alias("doc_key"), "text")
    windows = materialize(_build_benchmark_windows(benchmark, window_words))
    passages = materialize(_find_candidate_passages(texts, windows, broadcast_rows))

    doc_lengths = passages.select("doc_id", "doc_key", "n_words").distinct()
    spans = coalesce("hit_spans", array())
    n_hit = col("n_hit")
    return (
        doc_lengths.join(_verify_candidates(passages, windows), "doc_key", "left")
        .select(
            *doc_lengths.columns,
            spans.alias("hit_spans"),
            _count_covered_words(spans).alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
        )
        .withColumn(
            "contaminated",
            (n_hit > 0) & (100 * n_hit >= threshold_percent * col("n_words")),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    threshold_percent: int = 5,
) -> DataFrame:
    """Drop the rows of `docs` that `find_contamination` flags as contaminated, leaving the rest unchanged."""
    report = find_contamination(docs, benchmark, window_words, threshold_percent)
    contaminated_keys = materialize(report.where("contaminated").select("doc_key"))
    keyed_docs = docs.select(_doc_key().alias("doc_key"), struct("*").alias("doc"))
    return keyed_docs.join(
        broadcast_keys_if_small(contaminated_keys), "doc_key", "left_anti"
    ).select("doc.*")


def _doc_key() -> Column:
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct (`item_id`, `window`) pairs, with each window as a space-separated string."""
    items = benchmark.select(
        "item_id", tokenize_for_matching("text").alias("words")
    ).where(size("words") > 0)
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    window = array_join(F.slice("words", col("start"), window_words), " ")
    return (
        items.withColumn("start", explode(starts))
        .select("item_id", window.alias("window"))
        .distinct()
    )


def _with_shingles(df: DataFrame, widths: Column) -> DataFrame:
    """Explode `words` into a `shingle` hash per width and position `at`. `at` is null if `words` is too short."""
    width, position = col("width"), col("at")
    positions = when(size("words") >= width, sequence(lit(0), size("words") - width))
    shingle = xxhash64(
        *(
            when(width > offset, get("words", position + offset))
            for offset in range(_SHINGLE_WORDS)
        )
    )
    exploded = df.withColumn("width", explode(widths)).withColumn(
        "at", explode_outer(positions)
    )
    return exploded.withColumn("shingle", shingle).drop("width")


def _find_candidate_passages(
    texts: DataFrame, windows: DataFrame, broadcast_rows: int
) -> DataFrame:
    """Return the spans (`start`, `length`) that pass the prefix filter, with the document's words there as `window`.

    Every document gets at least one row, with a null span if necessary, so its `n_words` is always available.
    """
    distinct_windows = (
        windows.select("window").distinct().withColumn("words", split("window", " "))
    )
    shingle_width = least(size("words"), lit(_SHINGLE_WORDS))
    widths = distinct_windows.agg(collect_set(shingle_width)).first()[0] or [
        _SHINGLE_WORDS
    ]
    doc_shingles = _with_shingles(
        texts.withColumn("words", tokenize_for_matching("text")), lit(widths)
    )
    doc_shingles = doc_shingles.withColumnRenamed("at", "position").withColumn(
        "n_words", size("words")
    )
    prefixes = _select_prefix_shingles(
        _with_shingles(distinct_windows, array(shingle_width)), doc_shingles
    )

    start = col("position") - col("at")
    in_bounds = (start >= 0) & (start + col("length") <= col("n_words"))
    if prefixes.count() <= broadcast_rows:
        # A broadcast join does not shuffle the documents, so their words are available without a second join.
        joined = doc_shingles.join(broadcast(prefixes), "shingle", "left")
        candidates = joined.where(
            in_bounds | (coalesce("position", lit(0)) == 0)
        ).withColumn("start", when(in_bounds, start))
    else:
        grouped = (
            apply_bloom_filter(doc_shingles, prefixes, "shingle")
            .join(prefixes, "shingle")
            .where(in_bounds)
            .groupBy("doc_key")
        )
        spans_per_doc = materialize(
            grouped.agg(
                collect_set(struct(start.alias("start"), "length")).alias("places")
            )
        )
        candidate_docs = apply_bloom_filter(texts, spans_per_doc, "doc_key").join(
            spans_per_doc, "doc_key"
        )
        tokenized = stack(texts, candidate_docs).withColumn(
            "words", tokenize_for_matching("text")
        )
        candidates = tokenized.select(
            "doc_id", "doc_key", "words", inline_outer("places")
        )

    passage = array_join(F.slice("words", col("start") + 1, col("length")), " ").alias(
        "window"
    )
    return candidates.select(
        "doc_id",
        "doc_key",
        size("words").cast("long").alias("n_words"),
        "start",
        "length",
        passage,
    )


def _select_prefix_shingles(
    window_shingles: DataFrame, doc_shingles: DataFrame
) -> DataFrame:
    """Return each window's rarest `shingle`, its position `at`, and the window's `length`.

    Windows with a shingle that never occurs in the corpus are dropped.
    """
    frequencies = (
        apply_bloom_filter(doc_shingles, window_shingles, "shingle")
        .groupBy("shingle")
        .agg(count("*").alias("frequency"))
    )
    frequency = coalesce("frequency", lit(0)).alias("frequency")
    length = size("words").alias("length")
    with_frequency = lookup_join(window_shingles, frequencies, ["shingle"], "left")
    rarest = with_frequency.groupBy("window").agg(
        F.min(struct(frequency, "shingle", "at", length)).alias("prefix")
    )
    return materialize(
        rarest.select("prefix.*").where("frequency > 0").drop("frequency").distinct()
    )


def _verify_candidates(passages: DataFrame, windows: DataFrame) -> DataFrame:
    """Return `hit_spans` and `item_ids` per `doc_key` for the passages that exactly match a window."""
    span = struct("start", (col("start") + col("length")).alias("stop"))
    spans_per_window = (
        passages.dropna(subset="window")
        .groupBy("doc_key", "window")
        .agg(collect_set(span).alias("spans"))
    )
    return (
        spans_per_window.join(windows, "window")
        .groupBy("doc_key")
        .agg(
            sort_array(flatten(collect_set(sort_array("spans")))).alias("hit_spans"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of `spans`, which must be sorted by start."""

    def make_state(covered: Column, max_stop: Column) -> Column:
        return struct(covered.cast("long").alias("covered"), max_stop.alias("reach"))

    def merge_span(acc: Column, span: Column) -> Column:
        max_stop = greatest(acc["reach"], span["stop"])
        return make_state(
            acc["covered"] + max_stop - greatest(acc["reach"], span["start"]), max_stop
        )

    return aggregate(
        spans, make_state(lit(0), lit(0)), merge_span, lambda acc: acc["covered"]
    )
