"""Exact decimal aggregations and number formatting.

Quantities and monetary amounts are always decimals, so totals do not depend on partitioning.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat_ws,
    floor,
    format_number,
    lit,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

QTY_TYPE = DecimalType(18, 3)
MONEY_TYPE = DecimalType(18, 2)
QTY_SUM_TYPE = DecimalType(28, 3)
MONEY_SUM_TYPE = DecimalType(28, 2)
# Holds quantity * price without rounding.
VALUE_SUM_TYPE = DecimalType(38, 5)


def coalesce_zero(
    value: Column | str, data_type: DecimalType | str = "bigint"
) -> Column:
    """Replace nulls in `value` with 0 and cast to `data_type`."""
    return coalesce(value, lit(0)).cast(data_type)


def qty_sum(value: Column | str) -> Column:
    """Sum a quantity column, returning 0 for empty or all-null input."""
    return coalesce_zero(F.sum(value), QTY_SUM_TYPE)


def money_sum(value: Column | str) -> Column:
    """Sum a monetary column, returning 0 for empty or all-null input."""
    return coalesce_zero(F.sum(value), MONEY_SUM_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null where `denominator` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def formatted(value: Column, pattern: str) -> Column:
    """Format `value` with a `java.text.DecimalFormat` pattern, rounding half-even."""
    return call_function("format_number", value, lit(pattern))


def number_text(value: Column | str) -> Column:
    """Format a number for reports, e.g. `-1,234.50`, rounding half-even. Null becomes an empty string."""
    return coalesce(format_number(value, 2), lit(""))


def mean_text(total: Column, count: Column) -> Column:
    """Format the exact mean `total / count` in the same style as `number_text`.

    Decimal division rounds its result first, which can turn a near tie into a tie. To avoid double
    rounding, the rounding direction is determined from the remainder in whole cents.
    """
    cents = (F.abs(total) * 100).cast(DecimalType(30, 0))
    quotient = floor(try_divide(cents, count))
    remainder = (cents - quotient * count).cast("bigint")
    should_round_up = remainder * 2 + quotient.cast("bigint") % 2 > count
    formatted_abs_mean = format_number(
        (quotient + should_round_up.cast("int")) * Decimal("0.01"), 2
    )
    return concat_ws("", when(total < 0, "-"), formatted_abs_mean)


def number_or_dashes(value: Column) -> Column:
    """Format a number like `number_text`, but render an exact zero as `--`."""
    return when(value == 0, "--").otherwise(number_text(value))
