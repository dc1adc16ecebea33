"""Timestamp conversion and formatting.

All timestamps are `timestamp_ntz`. Functions such as `date_format` and `date_trunc` would convert them using
the session time zone, so they are only called on dates and no result depends on that setting.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    convert_timezone,
    date_format,
    format_string,
    lit,
    make_dt_interval,
    minute,
    substring_index,
    trunc,
    when,
)

from tillbook.settings import LOCAL_ZONE, Zone

# Date formats used in headings, report names and folder names.
DAY_PATTERN = "dd MMM yy"
MONTH_PATTERN = "MMM yy"

_CLOCK_TIME_PATTERN = r"\A([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]\z"


def timestamp_lit(value: date | datetime) -> Column:
    """Create a `timestamp_ntz` literal. A date is interpreted as midnight."""
    return lit(str(value)).cast("timestamp_ntz")


def to_local(ts: Column, zone: Zone = LOCAL_ZONE) -> Column:
    """Convert a UTC timestamp to local time."""
    return (
        convert_timezone(lit("UTC"), lit(zone), ts)
        if isinstance(zone, str)
        else ts + lit(zone)
    )


def to_utc(ts: Column, zone: Zone = LOCAL_ZONE) -> Column:
    """Convert a local timestamp to UTC."""
    return (
        convert_timezone(lit(zone), lit("UTC"), ts)
        if isinstance(zone, str)
        else ts - lit(zone)
    )


def local_day(ts: Column, zone: Zone = LOCAL_ZONE) -> Column:
    """Return the local date of a UTC timestamp."""
    return to_local(ts, zone).cast("date")


def local_month(ts: Column, zone: Zone = LOCAL_ZONE) -> Column:
    """Return the first day of the local month of a UTC timestamp."""
    return trunc(local_day(ts, zone), "month")


def truncate_to_hour(ts: Column) -> Column:
    """Truncate `ts` to the start of the hour."""
    return ts.cast("date").cast("timestamp_ntz") + make_dt_interval(lit(0), F.hour(ts))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact, signed number of seconds from `start` to `end`."""
    return (end - start).cast("decimal(20,6)")


def combine_date_and_time(day: Column, time_str: Column) -> Column:
    """Combine a date and a time string like `9:30:0` into a timestamp; null if the time is not a valid `H:M:S`."""
    timestamp_str = concat(day.cast("string"), lit(" "), time_str)
    return when(
        time_str.rlike(_CLOCK_TIME_PATTERN), timestamp_str.try_cast("timestamp_ntz")
    )


def format_day(day: Column) -> Column:
    """Format a date, e.g. `05 Mar 24`."""
    return date_format(day.cast("date"), DAY_PATTERN)


def format_month(day: Column) -> Column:
    """Format a date as month and year, e.g. `Mar 24`."""
    return date_format(day.cast("date"), MONTH_PATTERN)


def heading_text(ts: Column) -> Column:
    """A time as report headings show it, like `05 Mar 24_02-30 PM`."""
    hour = F.hour(ts)
    am_pm = when(hour < 12, "AM").otherwise("PM")
    return concat(
        format_day(ts),
        format_string("_%02d-%02d %s", (hour + 11) % 12 + 1, minute(ts), am_pm),
    )


def format_timestamp(ts: Column) -> Column:
    """A time to the second, like `2024-03-05 14:30:00`."""
    return substring_index(ts.cast("string"), ".", 1)
