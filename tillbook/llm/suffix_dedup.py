"""Byte-level substring deduplication that keeps the first occurrence, using a suffix array per shard."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.shards import RepeatSearch, Shard, find_repeats, group_spans_by_text
from tillbook.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tillbook.llm.texts import remove_byte_ranges, utf8
from tillbook.llm.vectors import covered


def remove_repeated_bytes(
    docs: DataFrame, window: int = 100, block_bytes: int = 4 << 20
) -> DataFrame:
    """Remove every substring of `window` bytes that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then by offset. Substrings never cross document boundaries, may overlap,
    and are matched against the original input. Adds `removed_spans` (maximal runs, as byte offsets) and `kept` (the
    remaining bytes). `kept` is binary because a span may end inside a multi-byte character.

    Returns one row per input row. Null and empty texts have an empty `kept` and no removed spans. Null ids sort last,
    and ties on id are broken by read order. Memory per task scales with the larger of `block_bytes` and the longest
    text. Empty input returns an empty DataFrame.
    """
    search = RepeatSearch(
        window=window,
        earlier_only=True,
        symbol_type=np.uint8,
        bytes_per_symbol=1,
        symbols_of=utf8,
        search=_find_repeat_occurrences,
        report=_build_output_columns,
        added="removed_spans array<struct<start: long, stop: long>>, kept binary",
    )
    return find_repeats(docs, search, block_bytes)


def _find_repeat_occurrences(shard: Shard, window: int) -> np.ndarray:
    """Group adjacent suffix array entries that share a `window`-byte prefix and flag all but the earliest in each."""
    size = len(shard.symbols)
    sa = build_suffix_array(shard.symbols, 256)
    matches_previous = (compute_permuted_lcp(shard.symbols, sa, window) >= window)[
        sa[1:]
    ]
    in_group = matches_previous | np.append(matches_previous[1:], False)
    positions = sa[1:][in_group]
    group_starts = np.flatnonzero(~matches_previous[in_group])

    fits_in_segment = covered(shard.offsets[:-1], shard.offsets[1:] - window + 1, size)
    earliest = np.minimum.reduceat(
        np.where(fits_in_segment[positions], positions, size), group_starts
    )
    is_repeat = np.zeros(size, bool)
    is_repeat[positions] = positions > np.repeat(
        earliest, np.diff(group_starts, append=len(positions))
    )
    return is_repeat & fits_in_segment


def _build_output_columns(
    texts: pa.Array, starts: np.ndarray, stops: np.ndarray
) -> list[pa.Array]:
    data, offsets = utf8(texts)
    return [
        group_spans_by_text(offsets, starts, stops),
        remove_byte_ranges(data, offsets, starts, stops),
    ]
