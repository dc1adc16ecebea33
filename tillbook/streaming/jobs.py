"""Streaming jobs for the live tables. Each job takes streams of exported rows and returns the table it maintains.

Offline tills deliver data weeks late and exports overlap, so no job uses a watermark: duplicates are
counted once and late rows are always included, however late they arrive.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, struct, when

from tillbook.functions.numbers import (
    MONEY_TYPE,
    MONEY_SUM_TYPE,
    QTY_SUM_TYPE,
    money_sum,
    safe_divide,
)
from tillbook.functions.times import local_day, truncate_to_hour, to_local
from tillbook.operators.shaping import top_row_per_key
from tillbook.retail.ledger import MOVE_SORT_COLUMNS, explode_move_entries
from tillbook.retail.orders import exclude_cancelled, exclude_walk_ins
from tillbook.retail.payments import (
    filter_by_methods,
    sum_by_method,
    with_deposit_sides,
    with_takings,
)
from tillbook.settings import LOCAL_ZONE, METHODS, PaymentMethods, Zone
from tillbook.sources.ingest import LINEAGE_COLUMNS
from tillbook.sources.models import QUANTS
from tillbook.sources.responses import records
from tillbook.sources.store import StoredTable
from tillbook.streaming.upkeep import AppendOnlyTable, Upkeep
from tillbook.workspace import run_concurrently

# Streaming joins get no runtime skew handling, so each order's payments are salted across up to this many buckets.
# The salt is part of the stored state: changing this value requires restarting the stream from a new checkpoint.
ORDER_SALT_BUCKETS = 65_536


def _deduplicate_stream(stream_df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Select `key` and `columns`, keeping the first row seen for each key. Only the key is stored in state.

    All duplicates within a micro-batch go to the same task, so the source's batch size bounds the work per task.
    """
    return stream_df.select(key, *columns).dropDuplicates([key])


def _join_payments_to_orders(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Join payments to orders on a salted key, emitting each match once both sides have arrived, in either order.

    An order is replicated only to the salt buckets its payments use: one for most orders, many for a hot key.
    """
    salted_payments = payments.withColumn(
        "_part", pmod(F.hash("payment_id"), lit(ORDER_SALT_BUCKETS))
    )
    salted_orders = (
        salted_payments.select("order_id", "_part")
        .dropDuplicates()
        .join(orders, "order_id")
    )
    return salted_payments.join(salted_orders, ["order_id", "_part"]).drop("_part")


def daily_variant_sales(
    lines: DataFrame, upkeep: Upkeep, zone: Zone = LOCAL_ZONE
) -> StoredTable:
    """Aggregate line count, quantity, mean unit price and total sales by local day and product."""
    totals = (
        _deduplicate_stream(
            lines, "line_id", "ts", "product_id", "qty", "unit_price", "price_total"
        )
        .groupBy(local_day(col("ts"), zone).alias("day"), "product_id")
        .agg(
            count("*").alias("line_count"),
            F.sum("qty").alias("qty"),
            safe_divide(F.sum("unit_price"), count("unit_price")).alias("unit_price"),
            F.sum("price_total").alias("total_price"),
        )
    )
    return upkeep.update("daily_variant_sales", totals, key=["day", "product_id"])


def hourly_takings(
    payments: DataFrame,
    upkeep: Upkeep,
    zone: Zone = LOCAL_ZONE,
    methods: PaymentMethods = METHODS,
) -> StoredTable:
    """Aggregate takings by payment method for each company and local hour."""
    takings_payments = filter_by_methods(payments, *methods.takings.values())
    totals = (
        _deduplicate_stream(
            takings_payments, "payment_id", "ts", "company_id", "method", "amount"
        )
        .groupBy(
            "company_id",
            truncate_to_hour(to_local(col("ts"), zone)).alias("hour_local"),
        )
        .agg(count("*").alias("payment_count"), *sum_by_method(methods.takings))
    )
    return upkeep.update(
        "hourly_takings", with_takings(totals), key=["company_id", "hour_local"]
    )


def stock_balances(moves: DataFrame, upkeep: Upkeep) -> StoredTable:
    """Maintain the inbound and outbound quantities, balance and latest move for each product and location."""
    done_moves = _deduplicate_stream(
        moves.where(col("state") == "done"),
        "move_id",
        "ts",
        "product_id",
        "src",
        "dst",
        "qty",
    )
    latest_move = F.max(struct(*MOVE_SORT_COLUMNS))
    totals = (
        explode_move_entries(done_moves)
        .groupBy("product_id", "location")
        .agg(
            F.sum("qty_in").alias("qty_in"),
            F.sum("qty_out").alias("qty_out"),
            (F.sum("qty_in") - F.sum("qty_out")).cast(QTY_SUM_TYPE).alias("balance"),
            latest_move["move_id"].alias("last_move_id"),
            latest_move["ts"].alias("last_ts"),
        )
    )
    return upkeep.update("stock_balances", totals, key=["product_id", "location"])


def customer_deposits(
    payments: DataFrame,
    orders: DataFrame,
    upkeep: Upkeep,
    account: str = METHODS.account,
) -> AppendOnlyTable:
    """Append each account payment with its customer once the matching order has arrived."""
    account_payments = _deduplicate_stream(
        filter_by_methods(payments, account), "payment_id", "order_id", "ts", "amount"
    )
    customer_orders = _deduplicate_stream(
        exclude_walk_ins(orders), "order_id", "customer_id", "customer"
    )
    deposits = with_deposit_sides(
        _join_payments_to_orders(account_payments, customer_orders)
    ).select(
        "payment_id",
        "order_id",
        "ts",
        "customer_id",
        "customer",
        "amount_in",
        "amount_out",
    )
    return upkeep.append("customer_deposits", deposits)


def unsettled_orders(
    orders: DataFrame,
    payments: DataFrame,
    upkeep: Upkeep,
    grace: timedelta = timedelta(hours=1),
) -> StoredTable:
    """Track orders not fully paid within `grace`, removing those settled by on-time payments that arrive late.

    Stream-stream joins only support append mode, so on-time payments go to a journal that a second stream aggregates.
    """
    billed_orders = exclude_cancelled(orders).where(col("amount_total") > 0)
    unique_orders = _deduplicate_stream(billed_orders, "order_id", "ts", "amount_total")
    unique_payments = _deduplicate_stream(
        payments, "payment_id", "order_id", "ts", "amount"
    ).withColumnRenamed("ts", "paid_at")
    order_columns = ["order_id", "ts", "amount_total"]
    timely_payments = (
        _join_payments_to_orders(unique_payments, unique_orders)
        .where(col("paid_at") <= col("ts") + lit(grace))
        .select(*order_columns, "amount")
    )
    # Add a zero payment per order so that unpaid orders appear too. Duplicates do not affect the sum.
    zero_payments = billed_orders.select(
        *order_columns, lit(0).cast(MONEY_TYPE).alias("amount")
    )
    journal = upkeep.append(
        "timely_payments", timely_payments.unionByName(zero_payments)
    )

    totals = (
        journal.follow().groupBy(*order_columns).agg(money_sum("amount").alias("paid"))
    )
    shortfalls = totals.withColumn(
        "shortfall", (col("amount_total") - col("paid")).cast(MONEY_SUM_TYPE)
    )
    return upkeep.update(
        "unsettled_orders", shortfalls, key=["order_id"], keep=col("shortfall") > 0
    )


def current_stock(responses: DataFrame, upkeep: Upkeep) -> StoredTable:
    """Maintain the latest fetched version of each stock record. Failed responses go to the `failed_responses` journal.

    Each micro-batch is parsed once, as a static DataFrame, into an intermediate journal that both output streams read.
    """
    has_failed = col("status") != "ok"
    is_stock = col(QUANTS.key).isNotNull()

    def parse_batch(batch_df: DataFrame) -> DataFrame:
        records_df = records(
            batch_df,
            lambda record: QUANTS.columns(when(col("model") == QUANTS.name, record)),
        )
        return records_df.where(has_failed | is_stock)

    parsed_journal = upkeep.relay("parsed_responses", responses, parse_batch)
    failed_responses = parsed_journal.follow().where(has_failed)
    failed_responses = _deduplicate_stream(
        failed_responses,
        "response_id",
        "fetched_at",
        "model",
        "status",
        "error_message",
        "raw",
    )
    latest_stock = top_row_per_key(
        parsed_journal.follow()
        .where(is_stock)
        .select(*LINEAGE_COLUMNS, *QUANTS.fields),
        [QUANTS.key],
        LINEAGE_COLUMNS,
    )
    stock_table, _ = run_concurrently(
        responses.sparkSession,
        partial(upkeep.update, "current_stock", latest_stock, key=[QUANTS.key]),
        partial(upkeep.append, "failed_responses", failed_responses),
    )
    return stock_table


# The tables each job reads as streams, in parameter order.
JOB_INPUT_TABLES = {
    daily_variant_sales: ("pos_lines",),
    hourly_takings: ("pos_payments",),
    stock_balances: ("stock_moves",),
    customer_deposits: ("pos_payments", "pos_orders"),
    unsettled_orders: ("pos_orders", "pos_payments"),
    current_stock: ("erp_responses",),
}
