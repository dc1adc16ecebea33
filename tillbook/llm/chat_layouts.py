"""Normalise records in any mix of prompt, instruction and message layouts into canonical turns.

A record's schema is fingerprinted by hashing its nested field paths. Each distinct fingerprint is matched once
against the declared layouts, and every record with that fingerprint is converted by the layout's mapping. The
implementation uses only built-in expressions on `variant` values.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    flatten,
    forall,
    is_variant_null,
    lit,
    map_entries,
    nullif,
    posexplode,
    size,
    sort_array,
    struct,
    to_variant_object,
    transform,
    try_divide,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
    VariantType,
)

from tillbook.llm.staging import materialize
from tillbook.llm.texts import null_to_empty

_NULL_SUFFIX = "=null"


def _text(value: Column, name: str) -> Column:
    return null_to_empty(try_variant_get(value, f"$.{name}", "string"))


def _get_array_field(value: Column, name: str) -> Column:
    return try_variant_get(value, f"$.{name}", "array<variant>")


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


@dataclass(frozen=True)
class FixedRoleTurn:
    """A fixed-role turn read from the field `text`. The field `more`, if non-empty, is appended after a blank line."""

    role: str
    text: str
    more: str | None = None
    optional: bool = False

    def needs(self) -> list[str]:
        return [] if self.optional else [self.text]

    def turns(self, record: Column) -> Column:
        extra_text = [nullif(_text(record, self.more), lit(""))] if self.more else []
        turns = array(
            _turn_struct(
                lit(self.role), concat_ws("\n\n", _text(record, self.text), *extra_text)
            )
        )
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class RoleFieldTurn:
    """A turn whose role is read from the field `role`. Its `text` may be an array of parts, each with a `text`."""

    role: str
    text: str
    renamed_roles: Mapping[str, str] = field(default_factory=dict)

    def needs(self) -> list[str]:
        return [self.role, self.text]

    def turns(self, record: Column) -> Column:
        role = _text(record, self.role)
        mapped_roles = (
            when(role == source, target)
            for source, target in self.renamed_roles.items()
        )
        parts_text = array_join(
            transform(
                _get_array_field(record, self.text), lambda part: _text(part, "text")
            ),
            "",
        )
        return array(
            _turn_struct(
                coalesce(*mapped_roles, role),
                coalesce(parts_text, _text(record, self.text)),
            )
        )


@dataclass(frozen=True)
class RepeatedTurns:
    """Turns extracted by applying `parts` to each element of the array field `name`."""

    name: str
    parts: Sequence["Part"]

    def needs(self) -> list[str]:
        return [f"{self.name}[].{path}" for path in _required_paths(self.parts)]

    def turns(self, record: Column) -> Column:
        elements = coalesce(_get_array_field(record, self.name), array())
        return flatten(
            transform(elements, lambda element: _extract_turns(self.parts, element))
        )


Part = FixedRoleTurn | RoleFieldTurn | RepeatedTurns

_SYSTEM_TURN = FixedRoleTurn("system", "system", optional=True)

# A layout matches if the schema has all its required fields; the first match with the lowest null ratio in them is used.
# A typed table of mixed layouts has every field in every row, so only the nulls distinguish its layouts.
LAYOUTS: Mapping[str, Sequence[Part]] = {
    "messages": [
        _SYSTEM_TURN,
        RepeatedTurns("messages", [RoleFieldTurn("role", "content")]),
    ],
    "speakers": [
        _SYSTEM_TURN,
        RepeatedTurns(
            "conversations",
            [RoleFieldTurn("from", "value", {"human": "user", "gpt": "assistant"})],
        ),
    ],
    "exchanges": [
        _SYSTEM_TURN,
        RepeatedTurns(
            "turns",
            [FixedRoleTurn("user", "prompt"), FixedRoleTurn("assistant", "response")],
        ),
    ],
    "instruction_output": [
        _SYSTEM_TURN,
        FixedRoleTurn("user", "instruction", more="input"),
        FixedRoleTurn("assistant", "output"),
    ],
    "instruction_response": [
        _SYSTEM_TURN,
        FixedRoleTurn("user", "instruction", more="context"),
        FixedRoleTurn("assistant", "response"),
    ],
    "prompt_completion": [
        _SYSTEM_TURN,
        FixedRoleTurn("user", "prompt"),
        FixedRoleTurn("assistant", "completion"),
    ],
    "prompt_response": [
        _SYSTEM_TURN,
        FixedRoleTurn("user", "prompt"),
        FixedRoleTurn("assistant", "response"),
    ],
    "question_answer": [
        _SYSTEM_TURN,
        FixedRoleTurn("user", "question", more="context"),
        FixedRoleTurn("assistant", "answer"),
    ],
    "turn_with_text": [RoleFieldTurn("role", "text")],
    "turn_with_content": [RoleFieldTurn("role", "content")],
}


def _required_paths(parts: Sequence[Part]) -> list[str]:
    return [path for part in parts for path in part.needs()]


def _extract_turns(parts: Sequence[Part], record: Column) -> Column:
    return concat(*(part.turns(record) for part in parts))


def table_to_records(
    df: DataFrame,
    conv_id: str = "conv_id",
    position: str | None = None,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Convert the rows of a typed table to variant records. `position` orders the rows of a multi-row conversation.

    Each record contains the columns in `fields`, by default all JSON-compatible columns. Set `fields` explicitly if
    extra columns would cause another layout to match.
    """
    if fields is None:
        fields = [
            column.name for column in df.schema if _is_json_compatible(column.dataType)
        ]
    record = struct(*(struct("*")[name].alias(name) for name in fields))
    return _records(df, conv_id, position, to_variant_object(record))


def _is_json_compatible(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(
            _is_json_compatible(struct_field.dataType) for struct_field in data_type
        )
    if isinstance(data_type, ArrayType):
        return _is_json_compatible(data_type.elementType)
    if isinstance(data_type, MapType):
        return isinstance(data_type.keyType, StringType) and _is_json_compatible(
            data_type.valueType
        )
    return isinstance(data_type, (StringType, NumericType, BooleanType, VariantType))


def parse_json_records(
    df: DataFrame, json_col: str, conv_id: str = "conv_id", position: str | None = None
) -> DataFrame:
    """Parse a column of JSON strings into variant records. Malformed JSON becomes null and matches no layout."""
    return _records(df, conv_id, position, try_parse_json(json_col))


def _records(
    df: DataFrame, conv_id: str, position: str | None, record: Column
) -> DataFrame:
    sort_key = col(position) if position else lit(0)
    return df.select(
        col(conv_id).alias("conv_id"),
        sort_key.alias("position"),
        record.alias("record"),
    )


def _nested_field_paths(value: Column, prefix: Column, depth: int) -> Column:
    """Recursively list an object's field paths up to `depth` levels, e.g. `messages[].role` or `input=null`."""

    def paths_for_field(entry: Column) -> Column:
        is_null = entry["value"].isNull() | is_variant_null(entry["value"])
        path = concat(prefix, entry["key"], when(is_null, _NULL_SUFFIX).otherwise(""))
        if depth == 1:
            return array(path)
        elements = try_variant_get(entry["value"], "$", "array<variant>")
        child_prefix = concat(path, when(elements.isNull(), ".").otherwise("[]."))
        children = coalesce(elements, array(entry["value"]))
        return array_prepend(
            flatten(
                transform(
                    children,
                    lambda child: _nested_field_paths(child, child_prefix, depth - 1),
                )
            ),
            path,
        )

    fields = map_entries(try_variant_get(value, "$", "map<string,variant>"))
    return coalesce(flatten(transform(fields, paths_for_field)), array())


def with_schema_fingerprint(
    records: DataFrame, layouts: Mapping[str, Sequence[Part]] = LAYOUTS
) -> DataFrame:
    """Add each record's sorted field `paths`, up to the maximum layout depth, and their hash as `fingerprint`."""
    depth = 1 + max(
        (
            path.count(".")
            for parts in layouts.values()
            for path in _required_paths(parts)
        ),
        default=0,
    )
    paths = sort_array(
        array_distinct(_nested_field_paths(col("record"), lit(""), depth))
    )
    return records.withColumn("paths", paths).withColumn(
        "fingerprint", xxhash64("paths")
    )


def summarize_schemas(
    records: DataFrame, layouts: Mapping[str, Sequence[Part]] = LAYOUTS
) -> DataFrame:
    """Return each distinct `fingerprint` with its `paths`, `records` count and `layout` (null if none matches)."""

    def score_layout(priority: int, name: str) -> Column:
        required = lit(_required_paths(layouts[name])).cast("array<string>")
        missing_or_null = array_except(required, "paths")
        is_match = forall(
            missing_or_null,
            lambda path: array_contains("paths", concat(path, lit(_NULL_SUFFIX))),
        )
        null_ratio = try_divide(size(missing_or_null), size(required))
        return when(
            is_match,
            struct(
                null_ratio.alias("nulls"),
                lit(priority).alias("place"),
                lit(name).alias("name"),
            ),
        )

    schemas = (
        with_schema_fingerprint(records, layouts)
        .groupBy("fingerprint", "paths")
        .agg(count("*").alias("records"))
    )
    return schemas.withColumn(
        "layout", array_min(array(*starmap(score_layout, enumerate(layouts))))["name"]
    )


def with_layout(
    records: DataFrame, layouts: Mapping[str, Sequence[Part]] = LAYOUTS
) -> DataFrame:
    """Add each record's `fingerprint` and `layout`. Records with a null layout should be quarantined."""
    # Materialize the lookup so Spark can broadcast it if it is small, or otherwise split skewed join partitions.
    layout_lookup = materialize(
        summarize_schemas(records, layouts).select("fingerprint", "layout")
    )
    fingerprinted = with_schema_fingerprint(
        records.select("conv_id", "position", "record"), layouts
    )
    return fingerprinted.drop("paths").join(layout_lookup, "fingerprint")


def to_canonical_turns(
    records: DataFrame, layouts: Mapping[str, Sequence[Part]] = LAYOUTS
) -> DataFrame:
    """Explode records into one row per turn: `conv_id`, `position`, `step` (index in the record), `role` and `text`.

    A null role or text becomes an empty string, and duplicate records produce duplicate turns. Records that match
    no layout are dropped; use `with_layout` or `summarize_schemas` to find them.
    """
    layout_cases = (
        when(col("layout") == name, _extract_turns(parts, col("record")))
        for name, parts in layouts.items()
    )
    turns = with_layout(records, layouts).select(
        "*", posexplode(coalesce(*layout_cases)).alias("step", "turn")
    )
    return turns.select("conv_id", "position", "step", "turn.*")
