"""Python fallback parser for the few responses that Spark's JSON parser rejects.

Spark rejects a whole body if it has a duplicate key, an oversized key, string or number, or very deep nesting.
This module splits such a body into records that Spark can parse. Values that Spark would have accepted are unchanged.
"""

import json
import re
import sys
from collections.abc import Iterable, Iterator
from decimal import ROUND_DOWN, Context

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTPUT_SCHEMA = "outline string, records array<string>"

# Limits of Spark's JSON parser. Key length is measured in UTF-16 code units.
_MAX_NESTING_DEPTH = 1000
_MAX_KEY_LENGTH = 50_000
_MAX_NUMBER_LENGTH = 38
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|([\[{])|([\]}])', re.DOTALL)
_ENVELOPE_KEYS = {"result", "records", "error", "message"}


class _RawJson(str):
    """A value that is already serialized as JSON."""


def read_again(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append to each response its `records` as JSON strings and its `outline`, the `body` with that list emptied.

    Both are null if the body is not a single JSON object.
    """
    sys.setrecursionlimit(max(sys.getrecursionlimit(), 4 * _MAX_NESTING_DEPTH))
    for batch in batches:
        for response in (batch.slice(i, 1) for i in range(len(batch))):
            envelope, records = _split(
                response["body"][0].as_py(), response["call"][0].as_py()
            )
            response = response.append_column(
                "outline", pa.array([envelope], pa.string())
            )
            yield response.append_column(
                "records", pa.array([records], pa.list_(pa.string()))
            )


def _split(body: str, method: str) -> tuple[str | None, list[str] | None]:
    try:
        response = _parse_json(_truncate_nesting(body))
    except ValueError:
        return None, None
    if not isinstance(response, dict):
        return (
            response
            if isinstance(response, _RawJson) and response.startswith("{")
            else None
        ), None
    parent, key = (
        (response.get("result"), "records")
        if method == "search_read"
        else (response, "result")
    )
    if not isinstance(parent, dict) or not isinstance(parent.get(key), list):
        return _serialize_json(response), None
    records, parent[key] = parent[key], []
    return _serialize_json(response), [_serialize_json(record) for record in records]


def _truncate_nesting(body: str) -> str:
    """Replace values nested deeper than `_MAX_NESTING_DEPTH` with null, after validating that they are JSON."""
    fragment_stack, depth, offset = [[]], 0, 0
    for token in _STRING_OR_BRACKET.finditer(body):
        depth -= bool(token[2])
        if token.lastindex and depth > 0 and depth % _MAX_NESTING_DEPTH == 0:
            boundary = token.start() if token[1] else token.end()
            fragment_stack[-1].append(body[offset:boundary])
            offset = boundary
            if token[1]:
                fragment_stack.append([])
            else:
                _parse_json("".join(fragment_stack.pop()))
                fragment_stack[-1].append(" null ")
        depth += bool(token[1])
    if depth:
        raise ValueError("brackets do not balance")
    return "".join(fragment_stack[0]) + body[offset:]


def _parse_json(text: str) -> object:
    return json.loads(
        text,
        parse_int=_parse_number,
        parse_float=_parse_number,
        parse_constant=_reject_constant,
        object_hook=_object_hook,
    )


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _parse_number(written: str) -> _RawJson:
    """Truncate long numbers instead of rounding them, to avoid double rounding errors downstream."""
    if len(written) <= _MAX_NUMBER_LENGTH:
        return _RawJson(written)
    truncated = Context(prec=30, rounding=ROUND_DOWN, traps=[]).create_decimal(written)
    return _RawJson(truncated if truncated.adjusted() < 309 else "null")


def _object_hook(fields: dict) -> dict | _RawJson:
    """Reserialize records as soon as they are parsed, keeping memory use close to the size of the response."""
    return (
        fields if _ENVELOPE_KEYS & fields.keys() else _RawJson(_serialize_json(fields))
    )


def _serialize_json(value: object) -> str:
    if isinstance(value, dict):
        fields = {
            json.dumps(_truncate_key(key)): _serialize_json(field_value)
            for key, field_value in value.items()
        }
        return "{" + ",".join(map(":".join, fields.items())) + "}"
    if isinstance(value, _RawJson):
        return value
    return (
        "[" + ",".join(map(_serialize_json, value)) + "]"
        if isinstance(value, list)
        else json.dumps(value)
    )


def _truncate_key(key: str) -> str:
    return (
        key
        if len(key.encode("utf-16-le", "surrogatepass")) <= 2 * _MAX_KEY_LENGTH
        else key[: _MAX_KEY_LENGTH // 2]
    )
