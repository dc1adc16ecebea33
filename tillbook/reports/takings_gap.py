"""Reconcile a sales report's product total with its takings."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnull, lit, struct, when

from tillbook.functions.numbers import MONEY_SUM_TYPE, money_sum
from tillbook.operators.intervals import late_totals_in_periods, sums_in_periods
from tillbook.operators.joins import lookup_join
from tillbook.operators.ordered import with_running_values
from tillbook.operators.shaping import deduplicate, stack
from tillbook.operators.time_filters import prune_date_partitions
from tillbook.retail.catalog import get_distinct_categories
from tillbook.settings import METHODS, PaymentMethods
from tillbook.workspace import checkpoint, run_concurrently

_SALES_COLUMNS = ["reported", "unreported"]
_PAYMENT_COLUMNS = ["account_in", "account_out", "other_methods", "takings"]


def reconcile_sales_to_takings(
    lines: DataFrame,
    payments: DataFrame,
    variants: DataFrame,
    periods: DataFrame,
    methods: PaymentMethods = METHODS,
) -> DataFrame:
    """Compute the adjustments from `reported` sales to `takings` for each period (`request_id`, `start`, `end`).

    Add sales excluded because of their category (`unreported`), payments for orders not sold in the period
    (`other_orders`) and account deposits (`account_in`). Subtract the amount of the period's orders not paid within
    it (`unpaid`), purchases on account (`account_out`) and payments by unrecognized methods (`other_methods`).

    All figures come from running sums, so cost scales with rows plus periods, however much the periods overlap.
    """
    order_sales, order_payments = run_concurrently(
        lines.sparkSession,
        partial(
            checkpoint,
            _aggregate_order_sales(prune_date_partitions(lines, periods), variants),
        ),
        partial(
            checkpoint,
            _aggregate_order_payments(
                prune_date_partitions(payments, periods), methods
            ),
        ),
    )
    intervals = checkpoint(_build_matching_intervals(order_sales, order_payments))
    agg_exprs = [
        money_sum(name).alias(name)
        for name in (*_SALES_COLUMNS, *_PAYMENT_COLUMNS, "paid", "matched")
    ]
    # To sum the intervals contained in a period, take those that start in it and subtract any that end after it.
    overrun_inputs = intervals.withColumnRenamed(
        "until", "synced_at"
    ), periods.withColumn("deadline", col("end"))
    partial_totals = run_concurrently(
        lines.sparkSession,
        partial(
            sums_in_periods,
            stack(order_sales, order_payments, intervals),
            periods,
            agg_exprs,
            counts_at_end=isnull("reported"),
        ),
        partial(
            late_totals_in_periods,
            *overrun_inputs,
            {"matched": -col("matched")},
            include_end=True
        ),
    )
    unpaid = (
        (col("reported") + col("unreported") - col("matched"))
        .cast(MONEY_SUM_TYPE)
        .alias("unpaid")
    )
    other_orders = (
        (col("paid") - col("matched")).cast(MONEY_SUM_TYPE).alias("other_orders")
    )
    return (
        stack(*partial_totals)
        .groupBy("request_id")
        .agg(*agg_exprs)
        .select("request_id", *_SALES_COLUMNS, unpaid, other_orders, *_PAYMENT_COLUMNS)
    )


def _aggregate_order_sales(lines: DataFrame, variants: DataFrame) -> DataFrame:
    catalog_categories = get_distinct_categories(variants).withColumn(
        "is_listed", lit(True)
    )
    flagged_lines = lookup_join(
        deduplicate(lines, "line_id", "order_id", "ts", "category", "price_total"),
        catalog_categories,
        ["category"],
        "left",
    )
    return flagged_lines.groupBy("order_id", "ts").agg(
        money_sum(when(col("is_listed"), col("price_total"))).alias("reported"),
        money_sum(when(isnull("is_listed"), col("price_total"))).alias("unreported"),
    )


def _aggregate_order_payments(
    payments: DataFrame, methods: PaymentMethods
) -> DataFrame:
    method, amount = col("method"), col("amount")
    amount_exprs = {
        "paid": amount,
        "account_in": when((method == methods.account) & (amount < 0), -amount),
        "account_out": when((method == methods.account) & (amount > 0), amount),
        "other_methods": when(~method.isin(*methods.known.values()), amount),
        "takings": when(method.isin(*methods.takings.values()), amount),
    }
    deduped_payments = deduplicate(
        payments, "payment_id", "order_id", "ts", "method", "amount"
    )
    return deduped_payments.groupBy("order_id", "ts").agg(
        *(money_sum(expr).alias(name) for name, expr in amount_exprs.items())
    )


def _build_matching_intervals(
    order_sales: DataFrame, order_payments: DataFrame
) -> DataFrame:
    """Build signed intervals (`ts`, `until`) whose sum within a period is the payments `matched` to a sale in it.

    A period containing a payment and a sale of the same order also contains either the last sale before the payment
    or the first sale at or after it. By inclusion-exclusion, the payment is added for the interval to each of those
    sales and subtracted for the interval between them.
    """
    ts, is_sale = col("ts"), isnull("paid")
    events = stack(
        order_sales.select("order_id", "ts"),
        order_payments.select("order_id", "ts", "paid"),
    )
    for name, order_by in (
        ("before", [ts, is_sale]),
        ("after", [ts.desc(), is_sale.desc()]),
    ):
        events = with_running_values(
            events, ["order_id"], order_by, earlier={name: when(is_sale, ts)}
        )

    def build_interval(start: Column, end: Column, sign: int) -> Column:
        matched = (sign * col("paid")).cast(MONEY_SUM_TYPE)
        return struct(start.alias("ts"), end.alias("until"), matched.alias("matched"))

    # The period end is exclusive for sales, so intervals ending at a sale are extended by one microsecond.
    prev_sale_ts = col("before")
    next_sale_bound = col("after") + F.expr("INTERVAL 1 MICROSECOND")
    intervals = array(
        build_interval(prev_sale_ts, ts, 1),
        build_interval(ts, next_sale_bound, 1),
        build_interval(prev_sale_ts, next_sale_bound, -1),
    )
    return events.where(~is_sale).select(inline(intervals)).dropna()
