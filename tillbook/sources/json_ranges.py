"""Executor-side scans of one byte range of a large JSON file: count its quotes and brackets, or extract its records.

No JSON is parsed here. Records are the elements of any array that is not nested in another array.
"""

import sys
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from tillbook.task_files import open_store

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# `brackets[0]` applies if the range starts outside a string, and `brackets[1]` if it starts inside one.
TALLY = """
    _path string, size_bytes long, start long, stop long, quotes long,
    brackets array<struct<lists: long, objects: long, fewest_lists: long, objects_there: long>>"""
PIECES = "_path string, _at long, _outline binary, body binary"
LONGEST_PIECE = 256 << 20

_IS_MARK = bytes(byte in b'"[]{},' for byte in range(256))
_READ_AHEAD = 1 << 16


class _ScanState(NamedTuple):
    """Scanner state at an offset: whether it is in a string, the array depth, and the object depth within arrays."""

    in_string: bool
    lists: int
    objects: int


def tally_range(row: dict) -> Iterator[dict]:
    """Yield the `TALLY` row for a range, first moving its bounds past backslashes to avoid splitting an escape."""
    with _opened(row) as file:
        start, stop = (
            _skip_backslashes(file, row[bound], row["size_bytes"])
            for bound in ("start", "stop")
        )
        _, delimiters, quote_parity, quote_count = _find_delimiters(
            file.read_at(stop - start, start)
        )
    bracket_stats = []
    for in_string in (False, True):
        array_depths, object_depths = _compute_nesting_depths(
            delimiters[quote_parity == in_string]
        )
        min_index = np.flatnonzero(array_depths == array_depths.min())[-1]
        bracket_stats.append(
            (
                array_depths[-1],
                object_depths[-1],
                array_depths[min_index],
                object_depths[min_index],
            )
        )
    yield {
        "start": start,
        "stop": stop,
        "quotes": quote_count,
        "brackets": bracket_stats,
    }


def cut_range(row: dict) -> Iterator[dict]:
    """Split a range into chunks with the `PIECES` schema, given the scanner state at its start.

    The records that start in the range become the `body` of a small response. In the range's fragment of the file's
    `_outline`, their offset `_at` is a placeholder for them. A chunk with neither column set marks an oversized record.
    """
    start = row["start"]
    stop = row["stop"]
    state = _ScanState(*(row[name] for name in _ScanState._fields))
    with _opened(row) as file:
        offsets, delimiters, end_state = _find_record_boundaries(
            data := file.read_at(stop - start, start), state
        )
        if state.lists and not len(offsets):
            return
        end = (
            _find_next_boundary(file, stop, row["size_bytes"], end_state)
            if end_state.lists
            else stop
        )
        if end is None:
            yield {"_at": start}
            return
        data += file.read_at(end - stop, stop)

    outline = bytearray()
    cursor = offsets[0] if state.lists else 0
    for chunk_start, chunk_end in pairwise(
        [*offsets[:1], *offsets[1:][delimiters[1:] != ord(",")], len(data)]
    ):
        if (
            data[chunk_start] != ord("]")
            and (record_bytes := data[chunk_start + 1 : chunk_end]).strip()
        ):
            yield {
                "_at": start + chunk_start,
                "body": b'{"result":[%s]}' % record_bytes,
            }
            outline += b"%s%d" % (data[cursor : chunk_start + 1], start + chunk_start)
            cursor = chunk_end
    yield {"_at": start, "_outline": bytes(outline + data[cursor:])}


def _opened(row: dict) -> pa.NativeFile:
    filesystem, path = open_store(row["_path"])
    return filesystem.open_input_file(path)


def _skip_backslashes(file: pa.NativeFile, offset: int, size: int) -> int:
    while 0 < offset < size and (lookahead := file.read_at(256, offset - 1)).startswith(
        b"\\"
    ):
        offset += len(lookahead) - len(lookahead.lstrip(b"\\"))
    return min(offset, size)


def _find_delimiters(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Return the offset, byte and quote parity (true if odd) at each bracket or comma, plus the total quote count."""
    masked_data = data.replace(b"\\\\", b"  ").replace(b'\\"', b"  ")
    offsets = np.flatnonzero(np.frombuffer(masked_data.translate(_IS_MARK), bool))
    delimiters = np.frombuffer(masked_data, np.uint8)[offsets]
    is_quote = delimiters == ord('"')
    return (
        offsets[~is_quote],
        delimiters[~is_quote],
        np.logical_xor.accumulate(is_quote)[~is_quote],
        int(is_quote.sum()),
    )


def _compute_nesting_depths(delimiters: np.ndarray) -> list[np.ndarray]:
    """Return the relative array and object depths: 0 at the start, then the depth after each delimiter."""
    deltas = (
        (delimiters == opening).astype(np.int8) - (delimiters == closing)
        for opening, closing in (b"[]", b"{}")
    )
    return [np.append(0, np.cumsum(delta)) for delta in deltas]


def _find_record_boundaries(
    data: bytes, state: _ScanState
) -> tuple[np.ndarray, np.ndarray, _ScanState]:
    """Return the offsets and bytes of the brackets and commas that delimit records, and the state after `data`."""
    offsets, delimiters, quote_parity, quote_count = _find_delimiters(data)
    offsets, delimiters = (
        values[quote_parity == state.in_string] for values in (offsets, delimiters)
    )
    array_depths, object_depths = _compute_nesting_depths(delimiters)
    array_depths = state.lists + array_depths
    object_depths = state.objects + object_depths
    is_outer_bracket = array_depths[:-1] + array_depths[1:] == 1
    object_depths[1:] -= np.append(0, object_depths[1:][is_outer_bracket])[
        np.cumsum(is_outer_bracket)
    ]
    is_boundary = is_outer_bracket | (
        (delimiters == ord(",")) & (array_depths[1:] == 1) & (object_depths[1:] == 0)
    )
    return (
        offsets[is_boundary],
        delimiters[is_boundary],
        _ScanState(
            state.in_string != bool(quote_count % 2),
            array_depths[-1],
            object_depths[-1],
        ),
    )


def _find_next_boundary(
    file: pa.NativeFile, start: int, size: int, state: _ScanState
) -> int | None:
    """Return the end offset of the record that spans `start`, or None if not found within `LONGEST_PIECE` bytes."""
    offset = start
    while offset < min(size, start + LONGEST_PIECE):
        stop = _skip_backslashes(file, offset + _READ_AHEAD, size)
        boundaries, _, state = _find_record_boundaries(
            file.read_at(stop - offset, offset), state
        )
        if len(boundaries):
            return offset + int(boundaries[0])
        offset = stop
    return None
