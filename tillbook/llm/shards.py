"""Partition a corpus into bounded shards that can be searched for repeats independently, without missing any.

A per-shard index only finds a repeat if both occurrences are in that shard. Each block of documents is therefore
extended with excerpts from other blocks, so that any window that also occurs elsewhere has a match in the same shard:

1. Each window is anchored at its k-gram with the lowest hash (winnowing: Schleimer et al. 2003).
   Equal windows have equal anchors and adjacent windows usually share one, so few anchors are shuffled.
2. If an anchor occurs in few blocks, those blocks exchange the text around it.
3. If an anchor is a hot key, each block hashes the distinct windows around it and sends each window only to the next
   block that contains it. A block therefore sends and receives a passage once, regardless of skew.

Hashes only determine which text is shuffled; the per-shard index determines whether it is actually repeated.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.llm.parcels import (
    ROWS,
    Exchange,
    Inbox,
    RecordType,
    MessageStream,
    apply_by_address,
    keep,
    serialize_rows,
)
from tillbook.llm.vectors import (
    hash_to_bucket,
    find,
    merge_ranges,
    lengths_to_offsets,
    expand_ranges,
    find_runs,
    mix64,
    find_true_runs,
)
from tillbook.workspace import delete_checkpoints

_ANCHORS = RecordType(
    "anchors",
    key=np.uint64,
    doc_id=np.int64,
    start=np.int32,
    windows=np.int32,
    count=np.int32,
)
_HOT_KEYS = RecordType("crowded", key=np.uint64)
_WINDOW_MESSAGE = RecordType("windows", key=np.uint64, doc_id=np.int64, start=np.int32)
_EXCERPT_REQUEST_MESSAGE = RecordType(
    "orders", start=np.int32, windows=np.int32, destination=np.int64
)

_MAX_BLOCKS_PER_ANCHOR = 3
_RECORDS_PER_BUCKET = 500_000
_HASH_CHUNK_SIZE = 1 << 15
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Shard(NamedTuple):
    """Text segments concatenated in corpus order. `own` is true for local segments and false for received excerpts."""

    symbols: np.ndarray
    offsets: np.ndarray
    own: np.ndarray


@dataclass(frozen=True)
class RepeatSearch:
    """Configuration and callbacks for a repeated-substring search.

    `symbols_of` encodes texts as symbols of `symbol_type` and returns them with the text offsets. `search` flags the
    positions in a shard where a repeated window starts. `report` builds the values of the `added` columns from
    a block's texts and the symbol ranges covered by repeated windows.
    """

    window: int
    earlier_only: bool
    symbol_type: type
    bytes_per_symbol: int
    symbols_of: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    search: Callable[[Shard, int], np.ndarray]
    report: Callable[[pa.Array, np.ndarray, np.ndarray], list[pa.Array]]
    added: str

    @property
    def anchor(self) -> int:
        return max(self.window // 3, 1)

    @property
    def excerpts(self) -> RecordType:
        return RecordType(
            "excerpts", doc_id=np.int64, length=np.int32, symbols=self.symbol_type
        )


def find_repeats(docs: DataFrame, search: RepeatSearch, block_bytes: int) -> DataFrame:
    """Return every row of `docs` with the columns added by `search`. The result does not depend on `block_bytes`."""
    if not 2 <= search.window <= _HASH_CHUNK_SIZE:
        raise ValueError(f"a window must have from 2 to {_HASH_CHUNK_SIZE} symbols")
    added_schema = StructType.fromDDL(search.added)
    input_cols = (docs := docs.drop(*added_schema.names)).columns
    docs = docs.toDF(
        *(
            name if name in ("doc_id", "text") else f"column_{i}"
            for i, name in enumerate(input_cols)
        )
    )
    blocks = Exchange().in_blocks(docs, block_bytes, _pack_block)
    text_bytes = ROWS.total_weight(blocks)
    relay = Exchange.among(text_bytes // block_bytes + 1).relay

    symbols_per_anchor = (search.window - search.anchor + 2) / 2
    n_anchors = int(text_bytes / search.bytes_per_symbol / symbols_per_anchor)
    matches_df = keep(
        relay(
            partial(_match_anchors, search),
            relay(partial(_emit_anchors, search, n_anchors), blocks),
        )
    )
    request_dfs = [matches_df]
    if n_hot_windows := _HOT_KEYS.total_weight(matches_df):
        windows_df = relay(
            partial(_emit_hot_anchor_windows, search, n_hot_windows),
            blocks,
            _HOT_KEYS.of(matches_df),
        )
        request_dfs.append(
            keep(relay(partial(_emit_excerpt_requests, search), windows_df))
        )

    excerpts = keep(
        relay(
            partial(_extract_excerpts, search),
            blocks,
            *map(_EXCERPT_REQUEST_MESSAGE.of, request_dfs),
        )
    )
    delete_checkpoints(*request_dfs)
    schema = StructType([*docs.schema, *added_schema])
    result_df = apply_by_address(
        partial(_search_block, search, to_arrow_schema(schema)),
        schema,
        blocks,
        excerpts,
    )
    return result_df.toDF(*input_cols, *added_schema.names)


def group_spans_by_text(
    offsets: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Group sorted global ranges into one list of (`start`, `stop`) spans per text, relative to that text's start."""
    span_offsets = np.searchsorted(starts, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, stops - text_starts], ["start", "stop"]
    )
    return pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans)


def _pack_block(block: int, rows: pa.RecordBatch) -> MessageStream:
    yield serialize_rows(block, rows.sort_by("doc_id"), weight=rows["text"].nbytes)


class _Block:
    """A block's documents, sorted by id and concatenated into one symbol sequence."""

    def __init__(self, search: RepeatSearch, inbox: Inbox):
        self.rows = inbox.rows()
        self.symbols, self.offsets = search.symbols_of(self.rows["text"])
        self._ids = (
            self.rows["doc_id"]
            .cast(pa.int64())
            .fill_null(np.iinfo(np.int64).max)
            .to_numpy()
        )

    def doc_id_at(self, positions: np.ndarray) -> np.ndarray:
        return self._ids[np.searchsorted(self.offsets, positions, "right") - 1]


def _rolling_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Compute a polynomial hash of every `length` consecutive symbols by repeatedly doubling the width."""
    symbol_hashes = hashes = mix64(symbols)
    width = 1
    for bit in f"{length:b}"[1:]:
        hashes = (
            hashes[:-width] * np.uint64(pow(_HASH_MULTIPLIER, width, 2**64))
            + hashes[width:]
        )
        width *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_HASH_MULTIPLIER) + symbol_hashes[width:]
            width += 1
    return hashes


def _iter_overlapping_chunks(
    symbols: np.ndarray, window: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield overlapping chunks that fit in the CPU cache, with their offsets. Each window is in exactly one chunk."""
    for start in range(0, len(symbols) - window + 1, _HASH_CHUNK_SIZE):
        yield start, symbols[start : start + _HASH_CHUNK_SIZE + window - 1]


def _compute_anchors(
    search: RepeatSearch, symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each anchor's key, the start of the first window it anchors, and the number of windows it anchors."""
    kgrams_per_window = search.window - search.anchor + 1
    chunk_anchors = [
        (np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))
    ]
    for chunk_start, chunk in _iter_overlapping_chunks(symbols, search.window):
        hashes = _rolling_hashes(chunk, search.anchor)
        # Pack the position into the low bits so that the sliding minimum also gives the argmin.
        minima = (hashes >> 48 << 16).astype(np.uint32) | np.arange(
            len(hashes), dtype=np.uint32
        )
        width = 1
        while step := min(width, kgrams_per_window - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        run_starts, _ = find_runs(minima)
        positions = (minima[run_starts] & 0xFFFF).astype(np.int64)
        chunk_anchors.append(
            (hashes[positions], positions + chunk_start, run_starts + chunk_start)
        )

    keys, positions, run_starts = map(np.concatenate, zip(*chunk_anchors))
    unique_idx, _ = find_runs(positions)
    keys = keys[unique_idx]
    positions = positions[unique_idx]
    run_starts = run_starts[unique_idx]
    text_idx = np.searchsorted(offsets, positions, "right") - 1
    starts = np.maximum(run_starts, offsets[text_idx])
    stops = np.minimum(
        np.append(run_starts, len(symbols))[1:],
        offsets[text_idx + 1] - search.window + 1,
    )
    has_windows = starts < stops
    return keys[has_windows], starts[has_windows], (stops - starts)[has_windows]


def _assign_buckets(keys: np.ndarray, expected: int) -> np.ndarray:
    return hash_to_bucket(keys, expected // _RECORDS_PER_BUCKET + 1)


def _emit_anchors(search: RepeatSearch, expected: int, inbox: Inbox) -> MessageStream:
    block = _Block(search, inbox)
    keys, starts, window_counts = _compute_anchors(search, block.symbols, block.offsets)
    order = np.argsort(keys)
    group_starts, counts = find_runs(keys[order])
    first_idx = np.minimum.reduceat(order, group_starts)
    window_counts = np.add.reduceat(window_counts[order], group_starts)
    # Restore text order, in which ids and positions compress well.
    text_order = np.argsort(first_idx)
    keys = keys[first_idx[text_order]]
    starts = starts[first_idx[text_order]]
    columns = (
        keys,
        block.doc_id_at(starts),
        starts,
        window_counts[text_order],
        counts[text_order],
    )
    yield _ANCHORS.scatter(_assign_buckets(keys, expected), *columns)


def _find_cross_block_records(keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return the indices of records whose key occurs in multiple blocks, sorted by key, then id, then block."""
    key_order = np.argsort(keys)
    _, block_counts = find_runs(keys[key_order])
    shared_idx = np.sort(key_order[np.repeat(block_counts > 1, block_counts)])
    return shared_idx[np.lexsort((doc_ids[shared_idx], keys[shared_idx]))]


def _match_anchors(search: RepeatSearch, inbox: Inbox) -> MessageStream:
    """Request excerpts between blocks that share a rare anchor, and notify blocks of their hot anchors."""
    blocks, keys, doc_ids, starts, window_counts, counts = inbox.read_with_senders(
        _ANCHORS
    )
    shared_idx = _find_cross_block_records(keys, doc_ids)
    group_starts, block_counts = find_runs(keys[shared_idx])
    is_hot = np.repeat(
        (block_counts > _MAX_BLOCKS_PER_ANCHOR)
        | (np.maximum.reduceat(counts[shared_idx], group_starts) > 1),
        block_counts,
    )
    hot_idx = shared_idx[is_hot]
    rare_idx = shared_idx[~is_hot]
    yield _HOT_KEYS.scatter(
        blocks[hot_idx], keys[hot_idx], weight=window_counts[hot_idx].sum()
    )

    lags = range(1, _MAX_BLOCKS_PER_ANCHOR)
    source, target = np.concatenate([rare_idx[:-lag] for lag in lags]), np.concatenate(
        [rare_idx[lag:] for lag in lags]
    )
    if not search.earlier_only:
        source, target = np.append(source, target), np.append(target, source)
    source, target = (side[keys[source] == keys[target]] for side in (source, target))
    yield _EXCERPT_REQUEST_MESSAGE.scatter(
        blocks[source], starts[source], window_counts[source], blocks[target]
    )


def _emit_hot_anchor_windows(
    search: RepeatSearch, expected: int, inbox: Inbox
) -> MessageStream:
    """Emit the first occurrence of each distinct window around the block's hot anchors."""
    (hot_keys,) = inbox.read(_HOT_KEYS)
    if len(hot_keys):
        block = _Block(search, inbox)
        keys, starts, window_counts = _compute_anchors(
            search, block.symbols, block.offsets
        )
        is_hot, _ = find(np.sort(hot_keys), keys)
        starts, stops = merge_ranges(starts[is_hot], (starts + window_counts)[is_hot])
        lengths = stops - starts + search.window - 1
        chunks = _iter_overlapping_chunks(
            block.symbols[expand_ranges(starts, lengths)], search.window
        )
        hashes = np.concatenate(
            [_rolling_hashes(chunk, search.window) for _, chunk in chunks]
        )
        hashes = hashes[expand_ranges(lengths_to_offsets(lengths)[:-1], stops - starts)]
        order = np.argsort(hashes)
        first_idx = np.sort(np.minimum.reduceat(order, find_runs(hashes[order])[0]))
        positions = expand_ranges(starts, stops - starts)[first_idx]
        yield _WINDOW_MESSAGE.scatter(
            _assign_buckets(hashes[first_idx], expected),
            hashes[first_idx],
            block.doc_id_at(positions),
            positions,
        )


def _emit_excerpt_requests(search: RepeatSearch, inbox: Inbox) -> MessageStream:
    """Request that each block containing a window send it to the next, wrapping around unless `earlier_only` is set."""
    blocks, keys, doc_ids, starts = inbox.read_with_senders(_WINDOW_MESSAGE)
    shared_idx = _find_cross_block_records(keys, doc_ids)
    group_starts, block_counts = find_runs(keys[shared_idx])
    target = np.full(len(keys), -1)
    target[shared_idx[:-1]] = shared_idx[1:]
    target[shared_idx[group_starts + block_counts - 1]] = (
        -1 if search.earlier_only else shared_idx[group_starts]
    )
    source = np.flatnonzero(target >= 0)
    yield _EXCERPT_REQUEST_MESSAGE.scatter(
        blocks[source], starts[source], np.ones_like(source), blocks[target[source]]
    )


def _extract_excerpts(search: RepeatSearch, inbox: Inbox) -> MessageStream:
    window_starts, window_counts, destinations = inbox.read(_EXCERPT_REQUEST_MESSAGE)
    if len(window_starts):
        block = _Block(search, inbox)
        order = np.argsort(destinations)
        for request_idx in np.split(order, find_runs(destinations[order])[0][1:]):
            starts, stops = merge_ranges(
                window_starts[request_idx],
                window_starts[request_idx] + window_counts[request_idx],
            )
            lengths = stops - starts + search.window - 1
            symbols = block.symbols[expand_ranges(starts, lengths)]
            yield search.excerpts.parcel(
                destinations[request_idx[0]], block.doc_id_at(starts), lengths, symbols
            )


def _search_block(search: RepeatSearch, schema: pa.Schema, inbox: Inbox) -> pa.Table:
    block = _Block(search, inbox)
    shard, source_offsets = _build_shard(search, block, inbox)
    starts = stops = np.empty(0, np.int64)
    if len(shard.symbols):
        run_starts, run_stops = find_true_runs(search.search(shard, search.window))
        segment_idx = np.searchsorted(shard.offsets, run_starts, "right") - 1
        shift = source_offsets[segment_idx] - shard.offsets[segment_idx]
        is_local = shard.own[segment_idx]
        starts = (run_starts + shift)[is_local]
        stops = (run_stops + shift)[is_local] + search.window - 1
        # Temporarily insert a gap of one between texts so that adjacent ranges are merged only within a text.
        text_idx = np.searchsorted(block.offsets, starts, "right") - 1
        starts, stops = merge_ranges(starts + text_idx, stops + text_idx)
        text_idx = (
            np.searchsorted(
                block.offsets + np.arange(len(block.offsets)), starts, "right"
            )
            - 1
        )
        starts = starts - text_idx
        stops = stops - text_idx
    columns = [*block.rows.columns, *search.report(block.rows["text"], starts, stops)]
    # Timestamps arrive with the session time zone, but Spark only accepts them back with the time zone in `schema`.
    return pa.Table.from_arrays(columns, schema=schema)


def _build_shard(
    search: RepeatSearch, block: _Block, inbox: Inbox
) -> tuple[Shard, np.ndarray]:
    """Return the block's shard and the source offset of each segment (its start in the block, if local).

    Text whose anchor occurs neither in an excerpt nor twice in the block cannot be a repeat and is pruned.
    """
    senders, doc_ids, lengths, excerpts = inbox.read_with_senders(search.excerpts)
    excerpt_offsets = lengths_to_offsets(lengths)
    keys, starts, window_counts = _compute_anchors(search, block.symbols, block.offsets)
    all_keys = np.sort(
        np.append(keys, _compute_anchors(search, excerpts, excerpt_offsets)[0])
    )
    may_repeat, _ = find(all_keys[1:][all_keys[1:] == all_keys[:-1]], keys)
    starts, stops = merge_ranges(
        starts[may_repeat], (starts + window_counts)[may_repeat]
    )

    source_blocks = np.append(np.full(len(starts), inbox.address), senders)
    order = np.lexsort((source_blocks, np.append(block.doc_id_at(starts), doc_ids)))
    source_offsets = np.append(starts, len(block.symbols) + excerpt_offsets[:-1])[order]
    lengths = np.append(stops - starts + search.window - 1, lengths)[order]
    symbols = np.append(block.symbols, excerpts)[expand_ranges(source_offsets, lengths)]
    return (
        Shard(symbols, lengths_to_offsets(lengths), order < len(starts)),
        source_offsets,
    )
