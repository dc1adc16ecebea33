"""Skew-resistant row numbers, running sums and as-of joins.

A standard window processes each group in one task, which works for all but the few skewed groups that exceed a
task's share of the rows. Those are range-partitioned into slices of roughly equal size. Each slice is computed
independently and then adjusted by the carry-over from the preceding slices. Range boundaries are sampled, so the
sliced rows are checkpointed: the carry-overs and the rows they adjust must use the same boundaries, even after an
executor is lost.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    inline,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tillbook.operators.shaping import stack
from tillbook.workspace import checkpoint

Order = Sequence[Column | str]

_MIN_TASKS_PER_CORE = 4
# A group is skewed if its row count exceeds both this multiple of the average per task and _SMALL_GROUP_ROWS.
_MAX_TASK_LOAD_FACTOR = 2
_SMALL_GROUP_ROWS = 256
_BINS_PER_TASK = 16


def with_running_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    *,
    sums: Mapping[str, Column] | None = None,
    earlier: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running values partitioned by `keys` and sorted by `order`. Empty `keys` treats all rows as one group.

    Each column in `sums` yields a cumulative sum that includes the current row. Each column in `earlier` yields
    its last non-null value before the current row. `order` should have no ties between contributing rows.
    """
    sums, earlier = sums or {}, earlier or {}
    if not keys:
        return _compute_across_slices(df, keys, order, sums, earlier)

    df = checkpoint(df)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Count rows in a fixed number of hash bins. Small groups that share a bin with a skewed one are treated as skewed.
    bin_expr = pmod(xxhash64(*keys), lit(_BINS_PER_TASK * num_partitions))
    bin_sizes = dict(df.groupBy(bin_expr).count().collect())
    skew_threshold = max(
        _MAX_TASK_LOAD_FACTOR * sum(bin_sizes.values()) / num_partitions,
        _SMALL_GROUP_ROWS,
    )
    skewed_bins = [
        bin_id for bin_id, size in bin_sizes.items() if size > skew_threshold
    ]
    is_skewed = bin_expr.isin(skewed_bins)
    result_dfs = (
        [_compute_across_slices(df.where(is_skewed), keys, order, sums, earlier)]
        if skewed_bins
        else []
    )
    if not skewed_bins or len(skewed_bins) < len(bin_sizes):
        result_dfs.append(
            df.where(~is_skewed).withColumns(
                _build_window_columns(
                    Window.partitionBy(*keys).orderBy(*order), sums, earlier
                )
            )
        )
    return stack(*result_dfs)


def _build_window_columns(
    window: WindowSpec, sums: Mapping[str, Column], earlier: Mapping[str, Column]
) -> dict[str, Column]:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return {
        **{
            name: F.sum(coalesce(value, lit(0))).over(cumulative_window)
            for name, value in sums.items()
        },
        **{
            name: last(value, ignorenulls=True).over(preceding_window)
            for name, value in earlier.items()
        },
    }


def _compute_across_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    sums: Mapping[str, Column],
    earlier: Mapping[str, Column],
) -> DataFrame:
    sliced_df = _partition_into_slices(df, [*keys, *order])
    partial_df = checkpoint(
        _compute_within_slices(sliced_df, keys, order, sums, earlier),
        partition_by=["_slice"],
    )
    # A single file means a single slice, so there is no carry-over to apply.
    if len(partial_df.inputFiles()) <= 1:
        return partial_df.drop("_slice", "_closing")

    carries_df = broadcast(
        _compute_slice_carries(partial_df, list(sums), list(earlier))
    )
    carry = col("_carry")
    join_condition = (col("_slice") == col("_into")) & (_group(keys) == carry["_group"])
    adjusted_columns = {
        **{
            name: coalesce(
                (col(name) + carry[name]).cast(partial_df.schema[name].dataType), name
            )
            for name in sums
        },
        **{name: coalesce(name, carry[name]) for name in earlier},
    }
    joined_df = partial_df.drop("_closing").join(carries_df, join_condition, "left")
    return joined_df.withColumns(adjusted_columns).drop("_slice", "_into", "_carry")


def _partition_into_slices(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition the rows and add the partition ID as `_slice`, ready for a window partitioned by it."""
    sliced_df = df.repartitionByRange(*order).withColumn("_slice", spark_partition_id())
    spark = df.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The window would hash-partition the slice IDs, putting several slices in one task. That evens out with many
    # tasks per core; with few, the largest task dominates the runtime, so give each slice its own partition.
    if num_partitions <= _MIN_TASKS_PER_CORE * spark.sparkContext.defaultParallelism:
        return sliced_df.repartitionById(num_partitions, "_slice")
    return sliced_df


def _group(keys: Sequence[str]) -> Column:
    return struct(*keys) if keys else lit(0)


def _compute_within_slices(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order: Order,
    sums: Mapping[str, Column],
    earlier: Mapping[str, Column],
) -> DataFrame:
    """Compute running values per slice, storing each group's final values in `_closing` on its last row."""
    slice_window = Window.partitionBy("_slice", *keys).orderBy(*order)
    is_last = lead(lit(False), default=True).over(slice_window)
    windowed_df = sliced_df.withColumns(
        {**_build_window_columns(slice_window, sums, earlier), "_is_last": is_last}
    )
    latest_values = (
        coalesce(value, name).alias(name) for name, value in earlier.items()
    )
    closing_values = struct(_group(keys).alias("_group"), *sums, *latest_values)
    return windowed_df.withColumn(
        "_closing", when(col("_is_last"), closing_values)
    ).drop("_is_last")


def _compute_slice_carries(
    partial_df: DataFrame, sums: list[str], earlier: list[str]
) -> DataFrame:
    """Compute each slice's carry-over from the preceding slices, at most two rows per shuffle partition.

    Only the first and last groups of a slice can span a slice boundary.
    """
    closing_values = col("_closing")
    group = col("_closing._group")
    boundary_groups_df = (
        partial_df.where(closing_values.isNotNull())
        .groupBy("_slice")
        .agg(
            array_distinct(
                array(min_by(closing_values, group), max_by(closing_values, group))
            ).alias("_ends")
        )
        .select(col("_slice").alias("_into"), inline("_ends"))
        .coalesce(1)
    )
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_into")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = struct(
        "_group",
        *(F.sum(name).over(preceding_window).alias(name) for name in sums),
        *(last(name, True).over(preceding_window).alias(name) for name in earlier),
    )
    return boundary_groups_df.select("_into", carry.alias("_carry"))


def with_row_number(
    df: DataFrame, name: str, order: Order, keys: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number as column `name`, partitioned by `keys` and sorted by `order`."""
    if keys:
        return with_running_values(df, keys, order, sums={name: lit(1)})

    # Without keys no window is needed: IDs are consecutive within a sorted slice, so each only needs an offset.
    id_columns = {"_slice": spark_partition_id(), name: monotonically_increasing_id()}
    sliced_df = checkpoint(df.orderBy(*order).withColumns(id_columns))
    slice_stats = sliced_df.groupBy("_slice").agg(F.min(name), count("*")).collect()
    offsets, next_row_number = {}, 1
    for slice_id, first_id, size in sorted(slice_stats):
        offsets[slice_id], next_row_number = (
            next_row_number - first_id,
            next_row_number + size,
        )
    offset = lit(
        [offsets.get(slice_id, 0) for slice_id in range(max(offsets, default=0) + 1)]
    )[col("_slice")]
    return sliced_df.withColumn(name, col(name) + offset).drop("_slice")


def as_of_join(
    probes_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    *,
    strictly_before: bool = False,
) -> DataFrame:
    """Join each probe row to the latest event with the same keys at or before its timestamp.

    Both inputs hold the timestamp in `ts`. The event's remaining columns are appended, or null if there is no match.
    Timestamp ties resolve to the event with the greatest values in those columns. Null keys never match.
    """
    value_columns = [name for name in events_df.columns if name not in (*keys, "ts")]
    timeline_df = stack(
        probes_df.withColumn("_is_probe", lit(True)),
        events_df.dropna(subset=[*keys, "ts"]).select(
            *keys,
            "ts",
            lit(False).alias("_is_probe"),
            struct(*value_columns).alias("_event"),
        ),
    )
    tiebreaker = desc("_is_probe") if strictly_before else asc("_is_probe")
    # Probes with the same key and timestamp can be in any order; sorting by hash lets them be split across slices.
    order = ["ts", tiebreaker, "_event", F.hash(*probes_df.columns)]
    matched_df = with_running_values(
        timeline_df, keys, order, earlier={"_match": col("_event")}
    )
    return matched_df.where("_is_probe").select(*probes_df.columns, "_match.*")
