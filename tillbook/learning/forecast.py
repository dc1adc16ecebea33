"""Forecast weekly demand per product using exponential smoothing, with the half-life selected by backtesting."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    explode,
    floor,
    lit,
    rint,
    when,
)

from tillbook.functions.numbers import qty_sum
from tillbook.functions.times import timestamp_lit
from tillbook.operators.shaping import deduplicate
from tillbook.operators.time_filters import until
from tillbook.workspace import checkpoint

HALF_LIVES_IN_WEEKS = (8, 16, 32, 64)


def _smoothed_rate(half_life: int, weeks: range) -> Column:
    """Build an aggregate for the exponentially weighted mean demand over `weeks`. Weeks without sales count as 0."""
    age = col("weeks_ago") - weeks.start
    total_weight = sum(0.5 ** (week / half_life) for week in range(len(weeks)))
    # Scale by 1e6 and round so that the sum is exact and the forecast does not depend on row order.
    scaled_qty = rint(col("qty").cast("double") * F.pow(0.5, age / half_life) * 1e6)
    return F.sum(when(age >= 0, scaled_qty).otherwise(0)) / 1e6 / total_weight


def _recent_demand(horizon: int) -> Column:
    return qty_sum(when(col("weeks_ago") < horizon, col("qty")))


def _select_best_half_life(
    weekly_sales: DataFrame, history_weeks: int, horizon: int, half_lives: Sequence[int]
) -> int:
    """Return the half-life with the lowest absolute error in a backtest on the last `horizon` weeks."""
    if history_weeks <= horizon:
        return max(half_lives)
    errors = [
        F.abs(
            _smoothed_rate(half_life, range(horizon, history_weeks)) * horizon
            - _recent_demand(horizon)
        ).alias(f"error_{half_life}")
        for half_life in half_lives
    ]
    total_errors = (
        weekly_sales.groupBy("product_id")
        .agg(*errors)
        .drop("product_id")
        .groupBy()
        .sum()
        .first()
    )
    return min(zip(total_errors, half_lives))[1]


def forecast_demand(
    lines: DataFrame,
    first_week: date,
    horizon: int = 8,
    half_lives: Sequence[int] = HALF_LIVES_IN_WEEKS,
) -> DataFrame:
    """Forecast demand per product for `horizon` weeks from `first_week`, using only earlier sales.

    Most products have intermittent demand, so the last few weeks are a weak signal and a long half-life
    performs better. `recent_qty`, the demand over the last `horizon` weeks, is included for comparison.
    """
    past_sales = until(lines, timestamp_lit(first_week), include_end=False).where(
        col("qty") > 0
    )
    weeks_ago = floor(
        (datediff(lit(first_week), col("ts").cast("date")) - 1) / 7
    ).alias("weeks_ago")
    weekly_sales = checkpoint(
        deduplicate(past_sales, "line_id", "product_id", weeks_ago, "qty")
        .groupBy("product_id", "weeks_ago")
        .agg(F.sum("qty").alias("qty"))
    )
    history_weeks = (weekly_sales.agg(F.max("weeks_ago")).first()[0] or 0) + 1
    rate = _smoothed_rate(
        _select_best_half_life(weekly_sales, history_weeks, horizon, half_lives),
        range(history_weeks),
    )
    forecasts = weekly_sales.groupBy("product_id").agg(
        _recent_demand(horizon).alias("recent_qty"), rate.alias("forecast_qty")
    )
    week_starts = array(
        *(date_add(lit(first_week), 7 * week) for week in range(horizon))
    )
    return forecasts.select(
        "product_id",
        explode(week_starts).alias("week_start"),
        "recent_qty",
        "forecast_qty",
    )
