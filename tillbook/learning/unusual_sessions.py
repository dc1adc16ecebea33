"""Detect anomalous till sessions and flag them for review."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    log1p,
    min_by,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from tillbook.functions.numbers import money_sum, coalesce_zero
from tillbook.functions.times import local_month, seconds_between
from tillbook.operators.joins import lookup_join
from tillbook.operators.shaping import deduplicate, stack
from tillbook.retail.orders import exclude_cancelled
from tillbook.settings import LOCAL_ZONE, Zone
from tillbook.workspace import checkpoint

REVIEW_THRESHOLD = 3.0

# Maps each risk indicator to the numerator and denominator columns of its rate.
_RISK_INDICATORS = {
    "refunds": ("refund_lines", "line_count"),
    "discounts": ("discounted_lines", "line_count"),
    "short_payments": ("short_orders", "order_count"),
    "stray_orders": ("stray_orders", "order_count"),
}
_COUNT_COLUMNS = (
    "order_count",
    "line_count",
    "refund_lines",
    "discounted_lines",
    "short_orders",
    "stray_orders",
)


def _flag_lines(lines: DataFrame, zone: Zone) -> DataFrame:
    """Return each line's order ID, and whether it is a refund or sold below the product's modal price that month."""
    month = local_month(col("ts"), zone).alias("month")
    unique_lines = deduplicate(
        lines, "line_id", "order_id", "product_id", month, "qty", "unit_price"
    )
    modal_prices = (
        unique_lines.groupBy("product_id", "month", "unit_price")
        .agg(count("unit_price").alias("times"))
        .groupBy("product_id", "month")
        .agg(
            min_by("unit_price", struct(-col("times"), "unit_price")).alias(
                "usual_price"
            )
        )
    )
    return lookup_join(unique_lines, modal_prices, ["product_id", "month"]).select(
        "order_id",
        (col("qty") < 0).alias("is_refund"),
        ((col("qty") > 0) & (col("unit_price") < col("usual_price"))).alias(
            "is_discounted"
        ),
    )


def compute_session_indicators(
    sessions: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    payments: DataFrame,
    zone: Zone = LOCAL_ZONE,
) -> DataFrame:
    """Compute each session's duration, order and line counts, and risk indicator counts.

    `stray_orders` counts orders placed before their session opened or after it closed.
    """
    valid_orders = deduplicate(
        exclude_cancelled(orders), "order_id", "session_id", "ts", "amount_total"
    )
    is_outside_session = ~col("ts").between(col("start_at"), col("stop_at"))
    session_orders = lookup_join(
        valid_orders,
        sessions.select("session_id", "start_at", "stop_at"),
        ["session_id"],
    )
    order_metrics = (
        stack(
            session_orders.select(
                "order_id",
                "session_id",
                "amount_total",
                is_outside_session.alias("is_stray"),
            ),
            deduplicate(payments, "payment_id", "order_id", "amount"),
            _flag_lines(lines, zone),
        )
        .groupBy("order_id")
        .agg(
            F.max("session_id").alias("session_id"),
            lit(1).alias("order_count"),
            count("is_refund").alias("line_count"),
            count_if("is_refund").alias("refund_lines"),
            count_if("is_discounted").alias("discounted_lines"),
            (money_sum("amount") < F.max("amount_total"))
            .cast("int")
            .alias("short_orders"),
            count_if("is_stray").alias("stray_orders"),
        )
    )
    session_counts = order_metrics.groupBy("session_id").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    hours_open = seconds_between(col("start_at"), col("stop_at")).cast("double") / 3600
    return sessions.join(session_counts, "session_id", "left").select(
        "session_id",
        "till",
        hours_open.alias("hours_open"),
        *(coalesce_zero(name).alias(name) for name in _COUNT_COLUMNS),
    )


def _freeman_tukey_deviate(observed: Column, expected: Column) -> Column:
    """Compute the Freeman-Tukey deviate, an approximate z-score that remains reliable for small counts."""
    return sqrt(observed) + sqrt(observed + 1) - sqrt(4 * expected + 1)


def score_sessions(
    indicators: DataFrame, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Add an anomaly `score` in standard deviations, its `main_reason` and a `needs_review` flag.

    Each count is compared with the expected count for a session of that size at the overall rate, so one refund
    in a quiet shift is not flagged. Duration is compared on a log scale, and both short and long sessions count.
    """
    indicators = checkpoint(indicators)
    log_hours = when(
        col("hours_open").isNotNull(), log1p(greatest("hours_open", lit(0.0)))
    )
    baseline = indicators.agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        avg(log_hours).alias("usual_hours"),
        # Set a minimum standard deviation so that a 10% difference is not anomalous when shift lengths barely vary.
        greatest(stddev_pop(log_hours), lit(0.1)).alias("spread_of_hours"),
    ).first()

    deviations = {
        reason: _freeman_tukey_deviate(
            col(count_col),
            col(total_col) * ((baseline[count_col] or 0) / (baseline[total_col] or 1)),
        )
        for reason, (count_col, total_col) in _RISK_INDICATORS.items()
    }
    deviations["hours_open"] = (
        F.abs(log_hours - lit(baseline["usual_hours"])) / baseline["spread_of_hours"]
    )

    excesses = {
        reason: greatest(deviation, lit(0.0))
        for reason, deviation in deviations.items()
    }
    score = sqrt(sum(excess * excess for excess in excesses.values()))
    reason_structs = [
        struct(excess.alias("excess"), lit(reason).alias("reason"))
        for reason, excess in excesses.items()
    ]
    main_reason = when(score > 0, greatest(*reason_structs)["reason"])
    return indicators.withColumns(
        {"score": score, "main_reason": main_reason, "needs_review": score >= threshold}
    )
