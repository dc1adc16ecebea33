"""Classify JSON response bodies and extract their records in a single pass of Spark's native parser."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    from_json,
    get,
    is_valid_utf8,
    length,
    lit,
    octet_length,
    posexplode_outer,
    regexp_replace,
    replace,
    to_variant_object,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tillbook.functions.json_fields import get_json_field, text
from tillbook.sources import second_parse
from tillbook.workspace import checkpoint, checkpoint_with_counts

# This method returns its records under `result.records`. All others return them directly under `result`.
SEARCH_METHOD = "search_read"

# Builds the output columns from one record.
FieldExtractor = Callable[[Column], Sequence[Column]]

_DEFERRED_STATUS = "deferred"
# A number with this many decimal places may exceed Spark's maximum precision of 38 digits.
_LONG_NUMBER_PATTERN = r"\.[0-9]{22}"
_NON_BRACE_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"?|[^"{}]++'
_UNLIMITED_JSON_OPTIONS = {
    "maxStringLen": str(2**31 - 1),
    "maxNestingDepth": str(2**31 - 1),
}


def read_hard_bodies(answers: DataFrame, fields: FieldExtractor) -> DataFrame:
    """Fallback for `parse_bodies`: use Python to split bodies that Spark would reject or round into records."""

    def parse_variant(record: Column) -> Column:
        return get(
            from_json(
                concat(lit("["), record, lit("]")),
                "array<variant>",
                _UNLIMITED_JSON_OPTIONS,
            ),
            0,
        )

    output_schema = f"{answers.schema.toDDL()}, {second_parse.OUTPUT_SCHEMA}"
    split_df = answers.hint("rebalance").mapInArrow(
        second_parse.read_again, output_schema
    )
    parsed_df = split_df.withColumn(
        "_parsed", to_variant_object(array(parse_variant(col("outline"))))
    )
    parse_status = when(col("outline").isNull(), "malformed")
    return _explode_records(
        _classify_responses(
            parsed_df,
            answers.columns,
            parse_status,
            transform("records", parse_variant),
        ),
        fields,
    )


def parse_bodies(
    answers: DataFrame,
    fields: FieldExtractor,
    max_bytes: int | None = None,
    fallback_parser: Callable[
        [DataFrame, FieldExtractor], DataFrame
    ] = read_hard_bodies,
) -> DataFrame:
    """Parse each `body` into one row per record, with its 1-based `position` and its `fields`.

    A body without records still produces one row. Every row has the response's other columns, including `call`, plus
    `status`, `error_message` and `record_count`. The status is `ok`, `empty`, `malformed`, `error` (even if a result
    is also present) or `no_records`. For any status but `ok`, the body is kept as `raw`.

    Bodies are scanned and parsed once, and the result is checkpointed. The same pass counts the deferred bodies:
    those larger than `max_bytes`, and complete ones that Spark rejects or would round. `fallback_parser` runs only on
    those, and is skipped if there are none.
    """
    is_deferred = col("status") == _DEFERRED_STATUS
    parsed_df, deferred_count = checkpoint_with_counts(
        _explode_records(_classify_natively(answers, max_bytes), fields), is_deferred
    )
    if not deferred_count:
        return parsed_df
    deferred_df = (
        parsed_df.where(is_deferred)
        .withColumnRenamed("raw", "body")
        .select(*answers.columns)
    )
    return parsed_df.where(~is_deferred).unionByName(
        checkpoint(fallback_parser(deferred_df, fields))
    )


def _classify_natively(answers: DataFrame, max_bytes: int | None) -> DataFrame:
    body, parsed = col("body"), col("_parsed")
    is_large = lit(False) if max_bytes is None else octet_length(body) > max_bytes
    # The parser ignores anything after the first JSON value. To detect trailing content, wrap the body in an
    # array with its own hash as a sentinel. The body is complete only if that hash is the second element.
    sentinel = xxhash64(body)
    wrapped_body = when(
        ~is_large, concat(lit("["), body, lit(","), sentinel.cast("string"), lit("]"))
    )
    braces = regexp_replace(body, _NON_BRACE_PATTERN, "")
    is_balanced = 2 * length(replace(braces, lit("{"))) == length(braces)
    parse_status = (
        when(is_large, _DEFERRED_STATUS)
        .when(body.isNull() | body.rlike(r"\A[ \t\r\n]*\z"), "empty")
        .when(~body.rlike(r"\A[ \t\r\n]*\{") | ~is_valid_utf8(body), "malformed")
        .when(
            (parsed.isNull() | body.rlike(_LONG_NUMBER_PATTERN)) & is_balanced,
            _DEFERRED_STATUS,
        )
        .when(
            ~try_variant_get(parsed, "$[1]", "bigint").eqNullSafe(sentinel), "malformed"
        )
    )
    return _classify_responses(
        answers.withColumn("_parsed", try_parse_json(wrapped_body)),
        answers.columns,
        parse_status,
        col("_listed"),
    )


def _classify_responses(
    answers: DataFrame,
    input_columns: Sequence[str],
    parse_status: Column,
    records: Column,
) -> DataFrame:
    """Assign each response a status. Each must be parsed as the first element of `_parsed` or have a `parse_status`."""
    parsed = col("_parsed")
    is_ok = col("status") == "ok"
    result_array = when(
        col("call") == SEARCH_METHOD,
        try_variant_get(parsed, "$[0].result.records", "array<variant>"),
    ).otherwise(try_variant_get(parsed, "$[0].result", "array<variant>"))
    status = (
        parse_status.when(get_json_field(parsed, "$[0].error").isNotNull(), "error")
        .when(col("_listed").isNull(), "no_records")
        .otherwise("ok")
    )
    classified_df = answers.withColumn("_listed", result_array).withColumn(
        "status", status
    )
    return classified_df.select(
        *(name for name in input_columns if name != "body"),
        "status",
        when(
            col("status") == "error", text(get_json_field(parsed, "$[0].error.message"))
        ).alias("error_message"),
        when(~is_ok, col("body")).alias("raw"),
        when(is_ok, records).alias("_records"),
    )


def _explode_records(classified_df: DataFrame, fields: FieldExtractor) -> DataFrame:
    counted_df = classified_df.withColumn(
        "record_count", array_size("_records").cast("bigint")
    )
    exploded_df = counted_df.select(
        "*", posexplode_outer("_records").alias("_index", "_record")
    )
    position = (col("_index") + 1).cast("bigint").alias("position")
    return exploded_df.select("*", position, *fields(col("_record"))).drop(
        "_records", "_index", "_record"
    )
