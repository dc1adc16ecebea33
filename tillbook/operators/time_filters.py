"""Time range filters that enable partition pruning.

Spark reports a filter on a `timestamp_ntz` column as pushed down, but its Parquet reader does not use it to skip
data. A table can therefore also include `ts_date`, the UTC date of `ts`, usually as its partition column. Every
bound on `ts` is then applied to that column too.
"""

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least

from tillbook.functions.times import timestamp_lit
from tillbook.settings import Period

DAY_COLUMN = "ts_date"


def since(df: DataFrame, start: Column) -> DataFrame:
    """Filter to rows at or after the constant timestamp `start`."""
    if DAY_COLUMN in df.columns:
        df = df.where(col(DAY_COLUMN) >= start.cast("date"))
    return df.where(col("ts") >= start)


def until(df: DataFrame, end: Column, *, include_end: bool) -> DataFrame:
    """Filter to rows up to the constant timestamp `end`."""
    if DAY_COLUMN in df.columns:
        df = df.where(col(DAY_COLUMN) <= end.cast("date"))
    return df.where(col("ts") <= end if include_end else col("ts") < end)


def filter_by_period(
    df: DataFrame, period: Period | None, *, include_end: bool
) -> DataFrame:
    """Filter to rows within `period`, or return all rows if it is None."""
    if period is None:
        return df
    return until(
        since(df, timestamp_lit(period.start)),
        timestamp_lit(period.end),
        include_end=include_end,
    )


def prune_date_partitions(
    df: DataFrame, periods_df: DataFrame, *, open_ended: bool = False
) -> DataFrame:
    """Prune dates before the earliest `start` in `periods_df` and, unless `open_ended`, after the latest `end`.

    This only reduces I/O: rows outside every period may remain, and a table without `ts_date` is returned unchanged.
    """
    if DAY_COLUMN not in df.columns:
        return df
    df = df.where(
        col(DAY_COLUMN) >= periods_df.agg(F.min("start").cast("date")).scalar()
    )
    return (
        df
        if open_ended
        else df.where(
            col(DAY_COLUMN) <= periods_df.agg(F.max("end").cast("date")).scalar()
        )
    )


def get_covered_date_ranges(periods_df: DataFrame) -> list[Period]:
    """Return the contiguous ranges of whole UTC days that the periods overlap, with `start` and `end` inclusive.

    Periods with a null bound or an end date before their start date are ignored. At most one row per calendar day
    is collected to the driver.
    """
    bounds = [col(name).cast("date") for name in ("start", "end")]
    min_date, max_date = (
        timestamp_lit(day).cast("date") for day in (date.min, date.max)
    )
    clamped_start, clamped_end = (
        least(greatest(day, min_date), max_date) for day in bounds
    )
    ranges: list[list[date]] = []
    for start, end in sorted(
        periods_df.where(bounds[0] <= bounds[1])
        .groupBy(clamped_start)
        .agg(F.max(clamped_end))
        .collect()
    ):
        if ranges and (start - ranges[-1][1]).days <= 1:
            ranges[-1][1] = max(ranges[-1][1], end)
        else:
            ranges.append([start, end])
    return [
        Period(datetime.combine(start, time.min), datetime.combine(end, time.max))
        for start, end in ranges
    ]
