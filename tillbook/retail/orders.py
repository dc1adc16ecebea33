"""Customer lookups, reconciliation and upserts for point-of-sale orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tillbook.functions.numbers import money_sum
from tillbook.operators.joins import lookup_join
from tillbook.operators.shaping import deduplicate, stack
from tillbook.operators.time_filters import filter_by_period
from tillbook.settings import Period
from tillbook.sources.store import StoredTable
from tillbook.workspace import checkpoint


def filter_orders_in_period(orders: DataFrame, period: Period | None) -> DataFrame:
    """Filter orders to the period, inclusive of both bounds."""
    return filter_by_period(orders, period, include_end=True)


def exclude_cancelled(orders: DataFrame) -> DataFrame:
    """Filter out orders in the `cancel` state."""
    return orders.where(col("state") != "cancel")


def exclude_walk_ins(orders: DataFrame) -> DataFrame:
    """Filter out walk-in orders, which have no `customer_id`."""
    return orders.where(col("customer_id").isNotNull())


def with_customer(
    df: DataFrame, orders: DataFrame, *extra_cols: str, how: str = "inner"
) -> DataFrame:
    """Add `customer_id` and `extra_cols` from each row's order.

    An inner join drops rows whose order is missing or is a walk-in order.
    """
    return lookup_join(
        df,
        deduplicate(exclude_walk_ins(orders), "order_id", "customer_id", *extra_cols),
        ["order_id"],
        how,
    )


def with_customer_bucketed(
    df: DataFrame, orders: DataFrame, *extra_cols: str
) -> DataFrame:
    """Variant of `with_customer` for tables bucketed by `order_id`, where a plain join needs no shuffle."""
    order_customers = deduplicate(
        exclude_walk_ins(orders), "order_id", "customer_id", *extra_cols
    )
    return df.join(order_customers, "order_id").select(
        *df.columns, "customer_id", *extra_cols
    )


def reconcile_orders(
    orders: DataFrame, lines: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return orders that are missing or whose total, lines and payments disagree, with the reason in `finding`."""
    combined = stack(
        deduplicate(orders, "order_id", "amount_total"),
        deduplicate(lines, "line_id", "order_id", "price_total"),
        deduplicate(payments, "payment_id", "order_id", "amount"),
    )
    totals = combined.groupBy("order_id").agg(
        F.max("amount_total").alias("amount_total"),
        money_sum("price_total").alias("line_total"),
        money_sum("amount").alias("paid_total"),
    )
    order_total = col("amount_total")
    finding = (
        when(order_total.isNull(), "no_order")
        .when(col("line_total") != order_total, "lines_differ")
        .when(col("paid_total") < order_total, "underpaid")
        .when(col("paid_total") > order_total, "overpaid")
    )
    return totals.withColumn("finding", finding).where(col("finding").isNotNull())


def merge_orders(table: StoredTable, incoming: DataFrame) -> DataFrame:
    """Upsert orders into the table and return its contents with each order's `action`.

    Only new and changed orders are written, in one atomic commit, so the merge is idempotent.
    """
    stored = table.read()
    row_struct = struct(*stored.columns)
    previous_row = col("_before")
    action = when(previous_row.isNull(), "inserted").when(
        previous_row != row_struct, "updated"
    )
    changes = checkpoint(
        incoming.join(
            stored.select("order_id", row_struct.alias("_before")), "order_id", "left"
        )
        .select(*stored.columns, action.alias("action"))
        .where(col("action").isNotNull())
    )
    merged = table.replace(changes.drop("action")).read()
    return merged.join(changes.select("order_id", "action"), "order_id", "left").fillna(
        {"action": "unchanged"}
    )
