"""DataFrame helpers for deduplication, projection, unions, sorting and repartitioning."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct

# Number of report rows that a single task can aggregate and sort in memory.
ROWS_PER_TASK = 150_000

_UNIQUE_METADATA_KEY = "tillbook.no_repeats"


def deduplicate(df: DataFrame, key: str, *columns: Column | str) -> DataFrame:
    """Select `key` and `columns`, removing duplicates caused by overlapping exports.

    Rows that share `key` must be exact duplicates. They then remain equal under any projection, so only
    the selected columns are shuffled, and each task drops its local duplicates before the shuffle.
    Input flagged as unique by `set_unique_flag` is not shuffled at all.
    """
    selected_df = df.select(key, *columns)
    return (
        selected_df
        if df.schema[key].metadata.get(_UNIQUE_METADATA_KEY)
        else selected_df.distinct()
    )


def set_unique_flag(df: DataFrame, key: str, is_unique: bool = True) -> DataFrame:
    """Record in the `key` column's metadata whether the rows are known to be free of duplicates.

    The flag survives a union with overlapping rows, so clear it after any such union.
    """
    return df.withMetadata(key, {_UNIQUE_METADATA_KEY: is_unique})


def top_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order` values for each group of `keys`."""
    non_key_struct = struct(*(name for name in df.columns if name not in keys))
    top_df = df.groupBy(*keys).agg(
        max_by(non_key_struct, struct(*order)).alias("_best")
    )
    return top_df.select(
        *(
            name if name in keys else col("_best")[name].alias(name)
            for name in df.columns
        )
    )


def stack(*parts: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)


def require_columns(
    df: DataFrame, names: Sequence[str], description: str = "the table"
) -> None:
    """Raise ValueError if `df` is missing any of the named columns."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"{description} lacks the column(s) {', '.join(missing)}")


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the named columns in schema order, raising ValueError if any is missing."""
    require_columns(df, names)
    return df.select(*(name for name in df.columns if name in names))


def select_and_rename(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in `column_mapping`, in mapping order."""
    require_columns(df, list(column_mapping))
    return df.select(
        *(col(name).alias(new_name) for name, new_name in column_mapping.items())
    )


def sort_and_limit(
    df: DataFrame, order: Sequence[Column | str], limit: int | None = None
) -> DataFrame:
    """Sort `df` by `order`, keeping only the first `limit` rows if a limit is given."""
    sorted_df = df.orderBy(*order)
    return sorted_df if limit is None else sorted_df.limit(limit)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan with fewer partitions than cores, so that expensive per-row work uses every core."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= num_cores else df.repartition(num_cores)


def repartition_by_workload(
    df: DataFrame, num_items: int, items_per_task: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Spread rows representing `num_items` work items, such as files, over all cores, at most `items_per_task` per task.

    Rows with the same `keys` stay in one partition, in which case `items_per_task` is an average.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(min(num_items, num_cores), math.ceil(num_items / items_per_task), 1), *keys
    )
