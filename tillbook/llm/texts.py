"""Word tokenization and helpers for processing whole texts with bounded memory."""

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    crc32,
    lit,
    regexp_count,
    regexp_extract_all,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillbook.llm.vectors import covered, lengths_to_offsets, segment_positions, mix64

# Words are delimited by ASCII whitespace, matching `bytes.split()` exactly.
WORD = r"[^\x20\x09-\x0D]+"

_BLANK = re.compile(rb"[\x20\x09-\x0D]")
_PIECE_BYTES = 1 << 18
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    return regexp_extract_all(null_to_empty(text), lit(WORD), 0)


def word_count(text: Column | str) -> Column:
    return regexp_count(null_to_empty(text), lit(WORD)).cast("long")


def is_in_fold(doc_id: Column, fold: int, n_folds: int = 5) -> Column:
    """Return whether a document hashes to `fold` out of `n_folds` deterministic folds. Null ids are in no fold."""
    return (crc32(doc_id.cast("string").cast("binary")) % n_folds).eqNullSafe(fold)


def per_text(
    func: Callable[[bytes], object], result_type: str, text: Column | str
) -> Column:
    """Apply `func` to the UTF-8 bytes of each text using an Arrow UDF."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in texts], arrow_type)

    # Marking the UDF nondeterministic stops the optimizer from duplicating it in every filter that uses its result.
    return arrow_udf(apply, spark_type).asNondeterministic()(
        null_to_empty(text).cast("binary")
    )


def iter_text_chunks(data: bytes) -> Iterator[bytes]:
    """Yield chunks of a text, split at word boundaries, to limit the memory its words use as Python objects."""
    start = 0
    while whitespace := _BLANK.search(data, start + _PIECE_BYTES):
        yield data[start : (start := whitespace.start())]
    yield data[start:]


def hash_words(data: bytes) -> np.ndarray:
    """Return a 64-bit hash of each word in a single text."""
    return np.fromiter(
        map(
            xxhash.xxh64_intdigest,
            chain.from_iterable(map(bytes.split, iter_text_chunks(data))),
        ),
        np.uint64,
    )


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash of each sliding window of `width` word hashes from `hash_words`."""
    window_hashes = hashes[width - 1 :].copy()
    for offset in range(width - 1):
        window_hashes *= _GOLDEN_RATIO
        window_hashes += hashes[offset : offset + len(window_hashes)]
    return window_hashes


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the byte offsets of the text boundaries."""
    binary = (texts.fill_null("") if texts.null_count else texts).cast(
        pa.large_binary()
    )
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def remove_byte_ranges(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Remove sorted byte ranges from `utf8` output and return a binary array. Each range must lie within one text."""
    kept_data = data[~covered(starts, stops, len(data))]
    kept_offsets = (
        offsets - lengths_to_offsets(stops - starts)[np.searchsorted(starts, offsets)]
    )
    buffers = [
        None,
        pa.py_buffer(kept_offsets.astype(np.int32)),
        pa.py_buffer(kept_data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def slices(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into evenly sized slices of up to roughly `size` bytes of `text`."""
    for batch in batches:
        if batch.num_rows:
            _, offsets = utf8(batch["text"])
            target_offsets = np.linspace(
                0, offsets[-1], offsets[-1] // size + 1, endpoint=False
            )
            row_bounds = np.unique(
                np.append(np.searchsorted(offsets, target_offsets), batch.num_rows)
            )
            yield from (
                batch.slice(start, stop - start)
                for start, stop in zip(row_bounds, row_bounds[1:])
            )


def find_word_boundaries(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and stop byte of each word in `utf8` output, and the word offsets of the text boundaries."""
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    after_space = np.append(True, is_space)
    before_space = np.append(is_space, True)
    after_space[offsets] = before_space[offsets] = True
    starts = np.flatnonzero(~is_space & after_space[:-1])
    return (
        starts,
        np.flatnonzero(~is_space & before_space[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word in `texts` and the word offsets of the text boundaries."""
    hashes = [np.empty(0, np.uint64)]
    word_counts = [np.empty(0, np.int64)]
    for batch in slices([pa.record_batch({"text": texts})], 1 << 18):
        data, offsets = utf8(batch["text"])
        starts, stops, word_offsets = find_word_boundaries(data, offsets)
        hashes.append(_hash_ranges(data, starts, stops))
        word_counts.append(np.diff(word_offsets))
    return np.concatenate(hashes), lengths_to_offsets(np.concatenate(word_counts))


def _hash_ranges(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash byte ranges eight bytes at a time."""
    uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    chunk_counts = (stops - starts + 7) // 8
    chunk_starts = np.repeat(starts, chunk_counts) + 8 * segment_positions(chunk_counts)
    remaining_bytes = (np.repeat(stops, chunk_counts) - chunk_starts).astype(np.uint64)
    chunks = uint64_view[chunk_starts] << (8 * (8 - np.minimum(remaining_bytes, 8)))
    return np.add.reduceat(
        mix64(mix64(chunks) + remaining_bytes * _GOLDEN_RATIO),
        lengths_to_offsets(chunk_counts)[:-1],
    )
