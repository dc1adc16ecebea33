"""Till sessions: latest sessions, the default reporting period and end-of-shift reconciliation."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    posexplode,
    sort_array,
    struct,
)

from tillbook.functions.numbers import MONEY_SUM_TYPE, money_sum
from tillbook.functions.times import timestamp_lit, to_local
from tillbook.operators.joins import lookup_join
from tillbook.operators.shaping import sort_and_limit, deduplicate, stack
from tillbook.retail.orders import exclude_cancelled
from tillbook.retail.payments import sum_by_method, sum_other_methods
from tillbook.settings import LOCAL_ZONE, METHODS, PaymentMethods, Period, Zone


def with_local_times(sessions: DataFrame, zone: Zone = LOCAL_ZONE) -> DataFrame:
    """Add each session's start and stop timestamps in local time."""
    return sessions.withColumns(
        {
            "start_local": to_local(col("start_at"), zone),
            "stop_local": to_local(col("stop_at"), zone),
        }
    )


def get_latest_sessions(sessions: DataFrame, limit: int) -> DataFrame:
    """Return the `limit` most recently opened sessions, with `position` 1 for the latest."""
    opened_sessions = sessions.where(col("start_at").isNotNull())
    latest = sort_and_limit(
        opened_sessions, [desc("start_at"), desc("session_id")], limit
    )
    session_struct = struct("start_at", "session_id", "till", "stop_at", "state")
    collected = latest.agg(
        sort_array(collect_list(session_struct), asc=False).alias("entries")
    )
    indexed = collected.select(posexplode("entries").alias("index", "entry"))
    return indexed.select((col("index") + 1).alias("position"), "entry.*")


def _get_latest_session_start(sessions: DataFrame, now: datetime) -> DataFrame:
    opened_sessions = sessions.where(col("start_at").isNotNull())
    latest = opened_sessions.agg(
        F.max(struct("start_at", "session_id")).alias("latest")
    )
    start = coalesce("latest.start_at", timestamp_lit(now - timedelta(days=1)))
    return latest.select("latest.session_id", start.alias("start"))


def get_default_period(
    sessions: DataFrame, now: datetime, zone: Zone = LOCAL_ZONE
) -> DataFrame:
    """Return one row in local time, from the latest session's start to `now`. Falls back to the last 24 hours."""
    return _get_latest_session_start(sessions, now).select(
        "session_id",
        to_local(col("start"), zone).alias("start_local"),
        to_local(timestamp_lit(now), zone).alias("end_local"),
    )


def get_current_shift(sessions: DataFrame, now: datetime) -> Period:
    """Return the period from `get_default_period` as UTC values, so that sales scans can skip older data."""
    return Period(_get_latest_session_start(sessions, now).first()["start"], now)


def reconcile_sessions(
    sessions: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    methods: PaymentMethods = METHODS,
) -> DataFrame:
    """Reconcile each session's orders with payments by method, reporting the `difference` and payments after closing."""
    billed_orders = deduplicate(
        exclude_cancelled(orders), "order_id", "session_id", "amount_total"
    )
    order_sessions = lookup_join(
        billed_orders.drop("amount_total"),
        sessions.select("session_id", "stop_at"),
        ["session_id"],
    )
    session_payments = lookup_join(
        deduplicate(payments, "payment_id", "order_id", "ts", "method", "amount"),
        order_sessions,
        ["order_id"],
    )
    per_session = (
        stack(sessions.select("session_id"), billed_orders, session_payments)
        .groupBy("session_id")
        .agg(
            count("amount_total").alias("order_count"),
            money_sum("amount_total").alias("order_total"),
            *sum_by_method(methods.known),
            sum_other_methods(methods),
            (money_sum("amount") - money_sum("amount_total"))
            .cast(MONEY_SUM_TYPE)
            .alias("difference"),
            count_if(col("ts") > col("stop_at")).alias("late_payments"),
        )
    )
    return sessions.select("session_id", "till").join(per_session, "session_id")
