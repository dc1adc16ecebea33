"""Takings by payment method, and customer account deposits and balances."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    explode,
    expr,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from tillbook.functions.numbers import (
    MONEY_TYPE,
    MONEY_SUM_TYPE,
    money_sum,
    coalesce_zero,
)
from tillbook.operators.intervals import rows_in_periods, sums_in_periods
from tillbook.operators.joins import lookup_join
from tillbook.operators.ordered import with_running_values
from tillbook.operators.shaping import deduplicate, stack
from tillbook.operators.time_filters import prune_date_partitions, filter_by_period
from tillbook.retail.orders import (
    exclude_walk_ins,
    filter_orders_in_period,
    with_customer,
)
from tillbook.settings import METHODS, PaymentMethods, Period

TOTAL = "TOTAL"


def filter_payments_in_period(payments: DataFrame, period: Period | None) -> DataFrame:
    """Filter payments to the period, inclusive of both bounds."""
    return filter_by_period(payments, period, include_end=True)


def filter_by_methods(payments: DataFrame, *methods: str) -> DataFrame:
    """Filter to payments whose method name exactly matches one of `methods`."""
    return payments.where(col("method").isin(*methods))


def sum_by_method(methods: Mapping[str, str]) -> list[Column]:
    """Return a sum of signed amounts for each method, aliased to its key in `methods`. Unused methods sum to 0."""
    return [
        money_sum(when(col("method") == method, col("amount"))).alias(name)
        for name, method in methods.items()
    ]


def sum_other_methods(methods: PaymentMethods) -> Column:
    """Return the `other` aggregate, which sums payments whose method is not in `methods.known`."""
    return money_sum(
        when(~col("method").isin(*methods.known.values()), col("amount"))
    ).alias("other")


def with_takings(totals: DataFrame) -> DataFrame:
    """Add `takings`, the sum of cash, transfer and card payments. Account payments are excluded."""
    return totals.withColumn(
        "takings", (col("cash") + col("transfer") + col("pos")).cast(MONEY_SUM_TYPE)
    )


def aggregate_method_totals(
    payments: DataFrame, *group_cols: str, methods: PaymentMethods = METHODS
) -> DataFrame:
    """Aggregate per-method totals and takings by `group_cols`, or into a single row if none are given."""
    unique_payments = deduplicate(
        payments, "payment_id", *group_cols, "method", "amount"
    )
    return with_takings(
        unique_payments.groupBy(*group_cols).agg(
            *sum_by_method(methods.known), sum_other_methods(methods)
        )
    )


def aggregate_method_totals_by_period(
    payments: DataFrame, periods: DataFrame, methods: PaymentMethods = METHODS
) -> DataFrame:
    """Aggregate totals per known method and takings for each period, from `start` to `end` inclusive."""
    known_payments = filter_by_methods(
        prune_date_partitions(payments, periods), *methods.known.values()
    )
    totals = sums_in_periods(
        deduplicate(known_payments, "payment_id", "ts", "method", "amount"),
        periods,
        sum_by_method(methods.known),
    )
    return with_takings(
        totals.withColumns(
            {name: coalesce_zero(name, MONEY_SUM_TYPE) for name in methods.known}
        )
    )


def unpivot_method_totals(
    totals: DataFrame, *id_cols: str, methods: PaymentMethods = METHODS
) -> DataFrame:
    """Unpivot each row of method totals into report rows: one per takings method, then `TOTAL`."""
    labels_by_column = {**methods.takings, "takings": TOTAL}
    row_structs = [
        struct(
            lit(position).alias("position"),
            lit(name).alias("name"),
            col(column).alias("total"),
        )
        for position, (column, name) in enumerate(labels_by_column.items(), start=1)
    ]
    return totals.select(*id_cols, inline(array(*row_structs)))


def payment_summary(
    payments: DataFrame, period: Period | None, methods: PaymentMethods = METHODS
) -> DataFrame:
    """Summarize a period's takings. Always returns one row per takings method plus a total row."""
    takings_payments = filter_by_methods(
        filter_payments_in_period(payments, period), *methods.takings.values()
    )
    return unpivot_method_totals(
        aggregate_method_totals(takings_payments, methods=methods), methods=methods
    )


def with_deposit_sides(payments: DataFrame) -> DataFrame:
    """Split `amount` into `amount_in` (deposits, which the till records as negative) and `amount_out`."""
    amount = col("amount")
    return payments.withColumns(
        {
            "amount_in": when(amount < 0, -amount),
            "amount_out": when(amount >= 0, amount),
        }
    )


def get_account_payments(
    payments: DataFrame, account_method: str = METHODS.account
) -> DataFrame:
    """Return deduplicated customer account payments with `amount_in` and `amount_out`."""
    return with_deposit_sides(
        deduplicate(
            filter_by_methods(payments, account_method),
            "payment_id",
            "order_id",
            "ts",
            "amount",
        )
    )


def get_deposits(
    payments: DataFrame,
    orders: DataFrame,
    period: Period | None = None,
    account_method: str = METHODS.account,
) -> DataFrame:
    """Return account payments with their customer. If given, `period` must contain both the payment and its order."""
    return with_customer(
        get_account_payments(
            filter_payments_in_period(payments, period), account_method
        ),
        filter_orders_in_period(orders, period),
        "customer",
    )


def get_deposits_by_period(
    payments: DataFrame,
    orders: DataFrame,
    periods: DataFrame,
    account_method: str = METHODS.account,
) -> DataFrame:
    """Variant of `get_deposits` for a table of periods, each from `start` to `end` inclusive."""
    payments = prune_date_partitions(payments, periods)
    orders = prune_date_partitions(orders, periods)
    order_customers = deduplicate(
        exclude_walk_ins(orders), "order_id", "customer", col("ts").alias("ordered_at")
    )
    deposits = lookup_join(
        get_account_payments(payments, account_method), order_customers, ["order_id"]
    )
    padded_periods = periods.withColumns(
        {
            "_first": col("start"),
            "_last": col("end"),
            "end": col("end") + expr("INTERVAL 1 SECOND"),
        }
    )
    both_in_period = (col("ts") <= col("_last")) & col("ordered_at").between(
        col("_first"), col("_last")
    )
    return (
        rows_in_periods(deposits, padded_periods)
        .where(both_in_period)
        .drop("_first", "_last", "ordered_at")
    )


def aggregate_deposit_totals(
    deposits: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Sum `amount_in` and `amount_out` by `group_cols`, defaulting to 0 when there are no values."""
    return deposits.groupBy(*group_cols).agg(
        *(money_sum(name).alias(name) for name in ("amount_in", "amount_out"))
    )


def with_total_row(
    deposits: DataFrame, report_keys: DataFrame | None = None
) -> DataFrame:
    """Return the deposit report rows plus a `TOTAL` row. `is_total` distinguishes it from a customer of that name.

    If `report_keys` is given, each key gets its own total row. Its columns must also be present in `deposits`.
    """
    group_cols = [] if report_keys is None else report_keys.columns
    details = deposits.select(
        *group_cols,
        lit(False).alias("is_total"),
        "payment_id",
        "customer",
        "amount_in",
        "amount_out"
    )
    totals = aggregate_deposit_totals(
        details if report_keys is None else stack(details, report_keys), group_cols
    )
    return stack(
        details, totals.withColumns({"is_total": lit(True), "customer": lit(TOTAL)})
    )


def build_customer_statements(
    payments: DataFrame, orders: DataFrame, account_method: str = METHODS.account
) -> DataFrame:
    """Return account payments with each customer's running `balance`. A negative balance means the customer owes."""
    entries = with_customer(
        get_account_payments(payments, account_method), orders
    ).drop("order_id")
    with_balance = with_running_values(
        entries, ["customer_id"], ["ts", "payment_id"], sums={"balance": -col("amount")}
    )
    return with_balance.select(
        "payment_id",
        "customer_id",
        "ts",
        "amount_in",
        "amount_out",
        col("balance").cast(MONEY_SUM_TYPE),
    )


def allocate_deposits_fifo(
    payments: DataFrame,
    orders: DataFrame,
    today: date,
    account_method: str = METHODS.account,
) -> DataFrame:
    """Allocate deposits to purchases in FIFO order, including rows for unpaid and unspent remainders.

    Separate running totals map each customer's deposits and purchases to intervals of cumulative amount. Each segment
    between adjacent boundaries belongs to at most one deposit and one purchase, which avoids a per-customer cross join.
    """
    amount = col("amount")
    point = col("point")
    is_deposit = col("is_deposit")
    entries = with_customer(
        get_account_payments(payments, account_method), orders
    ).where(amount != 0)
    entries = entries.select(
        "customer_id", "payment_id", "ts", "amount", (amount < 0).alias("is_deposit")
    )
    intervals = with_running_values(
        entries,
        ["customer_id", "is_deposit"],
        ["ts", "payment_id"],
        sums={"end": F.abs(amount)},
    )

    is_start = col("opens")
    day = col("ts").cast("date")
    boundaries = intervals.withColumn("opens", explode(lit([True, False])))
    boundaries = boundaries.withColumn(
        "point", col("end") - when(is_start, F.abs(amount)).otherwise(0)
    )
    payment = struct(
        when(is_start, col("payment_id")).alias("id"), when(is_start, day).alias("day")
    )
    forward_fill_cols = {
        "deposit": when(is_deposit, payment),
        "purchase": when(~is_deposit, payment),
        "since": point,
    }
    segments = with_running_values(
        boundaries,
        ["customer_id"],
        ["point", "opens", "is_deposit"],
        earlier=forward_fill_cols,
    )
    paid_date = coalesce("deposit.day", lit(today))
    purchase_date = col("purchase.day")
    return segments.where(point > col("since")).select(
        "customer_id",
        col("deposit.id").alias("deposit_id"),
        col("purchase.id").alias("purchase_id"),
        (point - col("since")).cast(MONEY_TYPE).alias("amount"),
        datediff(greatest(paid_date, purchase_date), purchase_date).alias("days_owed"),
    )
