"""Read a large response file in parallel by splitting it into byte ranges.

A range cannot tell on its own whether it starts inside a string or a record. A first pass therefore counts the quotes
and brackets in each range, and prefix sums over those counts give each range its start state. A second pass extracts
the records that start in each range as a chunk, wrapped as a small response. The rest of the file is its outline,
which is classified like any other response and references the chunks that make up its record array. Every byte thus
goes through the same parser as a small response does, in the task that read it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    last,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from tillbook.operators.shaping import repartition_by_workload, stack
from tillbook.sources import json_ranges
from tillbook.sources.bodies import FieldExtractor, parse_bodies
from tillbook.sources.files import flat_map_rows
from tillbook.workspace import checkpoint, checkpoint_with_counts

RANGE_BYTES = 4 << 20
# A response of up to this many ranges is faster to read whole.
MIN_RANGES = 4

_RANGES_PER_TASK = 16


def read_in_ranges(
    files_df: DataFrame, fields: FieldExtractor, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Apply `parse_bodies` to a materialized file list that has `_path` and `size_bytes` instead of a body.

    `raw` is null. A file gets the extra status `too_large` if one record, or all its content outside arrays, exceeds
    256 MiB.
    """
    responses_df = files_df.drop("size_bytes")
    is_outline = col("_outline").isNotNull()
    ranges_df, balanced_count = checkpoint_with_counts(
        _with_start_state(_tally_ranges(files_df, range_bytes)), col("is_balanced")
    )
    repartitioned_df = repartition_by_workload(
        ranges_df.where("is_balanced"), balanced_count, _RANGES_PER_TASK
    )
    chunks_df = flat_map_rows(
        repartitioned_df, json_ranges.cut_range, json_ranges.PIECES
    )
    parsed_df = parse_bodies(
        chunks_df.withColumns(
            {"call": lit("read"), "body": col("body").cast("string")}
        ),
        fields,
    )
    is_first = coalesce("position", lit(1)) == 1
    chunk_metadata_df = checkpoint(
        parsed_df.where(is_first).select(
            "_path", "_at", "_outline", "status", "record_count"
        )
    )

    errors_df = checkpoint(_find_file_errors(ranges_df, chunk_metadata_df))
    sorted_fragments = sort_array(
        collect_list(struct("_at", col("_outline").cast("string").alias("text")))
    )
    valid_fragments_df = chunk_metadata_df.where(is_outline).join(
        errors_df, "_path", "left_anti"
    )
    outlines_df = valid_fragments_df.groupBy("_path").agg(
        array_join(sorted_fragments["text"], "").alias("body")
    )
    parsed_outlines_df = parse_bodies(
        outlines_df.join(responses_df, "_path"),
        lambda offset: [offset.try_cast("bigint").alias("_at")],
    )

    file_window = Window.partitionBy("_path")
    record_count = col("record_count")
    chunk_counts_df = chunk_metadata_df.where(~is_outline).select(
        "_path", "_at", "record_count"
    )
    chunk_positions_df = parsed_outlines_df.select(*responses_df.columns, "_at").join(
        chunk_counts_df, ["_path", "_at"]
    )
    chunk_positions_df = chunk_positions_df.withColumns(
        {
            "_before": F.sum(record_count).over(file_window.orderBy("_at"))
            - record_count,
            "record_count": F.sum(record_count).over(file_window),
        }
    )
    records_df = (
        parsed_df.where(~is_outline)
        .drop("call", "record_count")
        .join(checkpoint(chunk_positions_df), ["_path", "_at"])
    )
    return stack(
        records_df.withColumn("position", col("_before") + col("position")),
        parsed_outlines_df.where(col("position").isNull()).drop("raw"),
        errors_df.join(responses_df, "_path"),
    ).drop("_path", "_at", "_outline", "_before")


def _tally_ranges(files_df: DataFrame, range_bytes: int) -> DataFrame:
    size, start = col("size_bytes"), col("start")
    start_offsets = sequence(lit(0), greatest(size - 1, lit(0)), lit(range_bytes))
    ranges_df = files_df.select(
        "_path", size, explode(start_offsets).alias("start")
    ).withColumn("stop", start + range_bytes)
    return flat_map_rows(
        repartition_by_workload(ranges_df, ranges_df.count(), _RANGES_PER_TASK),
        json_ranges.tally_range,
        json_ranges.TALLY,
    )


def _with_start_state(range_stats_df: DataFrame) -> DataFrame:
    """Add the scanner state at the start of each range, and whether its file has balanced quotes and brackets."""
    file_window = Window.partitionBy("_path")
    preceding_window = file_window.orderBy("start", "stop").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def sum_preceding(column: str) -> Column:
        return coalesce(F.sum(column).over(preceding_window), lit(0))

    depths_df = (
        range_stats_df.withColumn("in_string", sum_preceding("quotes") % 2 == 1)
        .withColumn("own", col("brackets")[col("in_string").cast("int")])
        .withColumns(
            {
                "lists": sum_preceding("own.lists"),
                "all_objects": sum_preceding("own.objects"),
            }
        )
    )
    min_array_depth = col("lists") + col("own.fewest_lists")
    object_depth = col("all_objects")
    outer_object_depth = last(
        when(min_array_depth == 0, object_depth + col("own.objects_there")),
        ignorenulls=True,
    )
    quote_count, net_arrays, net_objects = (
        F.sum(name).over(file_window) for name in ("quotes", "own.lists", "own.objects")
    )
    state_columns = {
        "objects": object_depth
        - coalesce(outer_object_depth.over(preceding_window), lit(0)),
        "is_balanced": (quote_count % 2 == 0)
        & (net_arrays == 0)
        & (net_objects == 0)
        & (F.min(min_array_depth).over(file_window) == 0),
    }
    return depths_df.withColumns(state_columns).select(
        "_path", "size_bytes", "start", "stop", "in_string", "lists", *state_columns
    )


def _find_file_errors(ranges_df: DataFrame, chunk_metadata_df: DataFrame) -> DataFrame:
    """Return the `status` of each file that fails before its outline is assembled."""
    has_oversized_record = bool_or(
        col("_outline").isNull() & (col("status") == "empty")
    )
    is_too_large = has_oversized_record | (
        F.sum(length("_outline")) > json_ranges.LONGEST_PIECE
    )
    status = when(bool_or(col("status") == "malformed"), "malformed").when(
        is_too_large, "too_large"
    )
    unbalanced_df = ranges_df.where(~col("is_balanced")).select(
        "_path", lit("malformed").alias("status")
    )
    return (
        stack(chunk_metadata_df, unbalanced_df)
        .groupBy("_path")
        .agg(status.alias("status"))
        .dropna()
    )
