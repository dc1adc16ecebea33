"""Word-level substring deduplication using a compressed FM-index per shard."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from tillbook.llm.fm_index import FmIndex
from tillbook.llm.shards import RepeatSearch, Shard, find_repeats, group_spans_by_text
from tillbook.llm.texts import (
    remove_byte_ranges,
    hashed_words,
    utf8,
    find_word_boundaries,
)
from tillbook.llm.vectors import lengths_to_offsets


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, block_bytes: int = 8 << 20
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once in the corpus.

    All occurrences are removed, including repeats within a document. Windows never cross document boundaries and
    are matched against the original input. Words are compared by 64-bit hash. Adds `n_words`, `n_removed`,
    `removed_spans` (maximal runs, as word positions) and `kept_text`, which preserves the remaining words' whitespace.

    Returns one row per input row regardless of id, so duplicate rows count as repeats of each other. Null and empty
    texts have zero words and an empty `kept_text`. Memory per task scales with the larger of `block_bytes` and the
    longest text. Empty input returns an empty DataFrame.
    """
    search = RepeatSearch(
        window=window,
        earlier_only=False,
        symbol_type=np.uint64,
        bytes_per_symbol=5,
        symbols_of=hashed_words,
        search=_find_repeated_windows,
        report=_build_output_columns,
        added="n_words long, n_removed long, removed_spans array<struct<start: long, stop: long>>, kept_text string",
    )
    return find_repeats(docs, search, block_bytes)


def without_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """`docs` with repeated passages cut out of `text`. Documents that lose all their words go; untouched ones stay."""
    packed_df = docs.select("doc_id", "text", struct("*").alias("doc"))
    packed_df = packed_df.withColumn("doc", col("doc").dropFields("text"))
    is_unchanged = col("n_removed") == 0
    deduped_df = remove_repeated_passages(packed_df, window).where(
        is_unchanged | (col("n_removed") < col("n_words"))
    )
    text = when(is_unchanged, col("text")).otherwise(col("kept_text"))
    return deduped_df.select(
        *(
            (text if name == "text" else col("doc")[name]).alias(name)
            for name in docs.columns
        )
    )


def _find_repeated_windows(shard: Shard, window: int) -> np.ndarray:
    """Query the shard's index with the block's own segments. Each matches itself, so a repeat needs two matches."""
    word_ids = pa.array(shard.symbols).dictionary_encode().indices.to_numpy() + 1
    # Terminate each segment with symbol 0 so that matches cannot cross segment boundaries.
    text = np.insert(word_ids, shard.offsets[1:], 0)
    bounds = shard.offsets + np.arange(len(shard.offsets))
    starts, terminators = bounds[:-1], bounds[1:] - 1
    match_lengths = FmIndex(text).matching_statistics(
        text, starts[shard.own], terminators[shard.own], window, occurrences=2
    )
    return np.delete(match_lengths, terminators) >= window


def _build_output_columns(
    texts: pa.Array, first: np.ndarray, stop: np.ndarray
) -> list[pa.Array]:
    """Build the output columns. A span is removed with its trailing whitespace, or its leading one if it ends a text."""
    data, offsets = utf8(texts)
    word_starts, word_stops, word_offsets = find_word_boundaries(data, offsets)
    text_idx = np.searchsorted(word_offsets, first, "right") - 1
    at_text_start = first == word_offsets[text_idx]
    at_text_end = stop == word_offsets[text_idx + 1]
    byte_starts = np.where(
        at_text_end & ~at_text_start, word_stops[first - 1], word_starts[first]
    )
    byte_stops = np.where(
        at_text_end, word_stops[stop - 1], word_starts.take(stop, mode="clip")
    )
    n_removed = np.diff(
        lengths_to_offsets(stop - first)[np.searchsorted(first, word_offsets)]
    )
    kept_text = remove_byte_ranges(data, offsets, byte_starts, byte_stops).view(
        pa.string()
    )
    return [
        pa.array(np.diff(word_offsets)),
        pa.array(n_removed),
        group_spans_by_text(word_offsets, first, stop),
        kept_text,
    ]
