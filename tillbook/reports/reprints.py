"""Detect reports that need reprinting because of late-arriving data."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tillbook.functions.numbers import money_sum, coalesce_zero
from tillbook.operators.intervals import late_totals_in_periods
from tillbook.operators.joins import lookup_join
from tillbook.operators.shaping import deduplicate, stack
from tillbook.operators.time_filters import prune_date_partitions
from tillbook.reports.layout import REPORT_PARTITION_COLUMNS
from tillbook.reports.movement import late_moves
from tillbook.reports.queue import ReportQueue
from tillbook.reports.requests import MOVEMENT, SALES, filed
from tillbook.retail.catalog import get_category_units
from tillbook.retail.payments import filter_by_methods
from tillbook.workspace import run_concurrently


def find_late_arriving_rows(queue: ReportQueue) -> DataFrame:
    """For each filed sales or movement request, summarize the report rows that arrived after it was made.

    `reprint` is true if there are any late rows, even if their amounts net to zero.
    `complete_at` is the latest arrival time.
    """
    tables, methods = queue.tables, queue.methods
    request_outcomes = run_concurrently(
        tables.spark, partial(queue.decide, SALES), partial(queue.decide, MOVEMENT)
    )
    sales_requests, movement_requests = map(filed, request_outcomes)
    periods = sales_requests.selectExpr(
        "request_id", "start_utc AS start", "end_utc AS end", "requested_at AS deadline"
    )

    deduped_lines = deduplicate(
        prune_date_partitions(tables.pos_lines, periods),
        "line_id",
        "ts",
        "synced_at",
        "category",
        "price_total",
    )
    lines = lookup_join(
        deduped_lines,
        get_category_units(tables.product_variants),
        ["category"],
        "left_semi",
    )
    known_method_payments = filter_by_methods(
        prune_date_partitions(tables.pos_payments, periods), *methods.known.values()
    )
    payments = deduplicate(
        known_method_payments, "payment_id", "ts", "synced_at", "method", "amount"
    )
    line_metrics = {"late_lines": lit(1), "late_sales": col("price_total")}
    takings_amount = when(col("method") != methods.account, col("amount"))
    payment_metrics = {"late_payments": lit(1), "late_takings": takings_amount}
    late_totals = run_concurrently(
        tables.spark,
        partial(late_totals_in_periods, lines, periods, line_metrics),
        partial(
            late_totals_in_periods, payments, periods, payment_metrics, include_end=True
        ),
        partial(late_moves, movement_requests, queue.movement_entries),
    )

    reports = stack(sales_requests, movement_requests).select(
        "request_id", *REPORT_PARTITION_COLUMNS
    )
    return (
        stack(reports, *late_totals)
        .groupBy("request_id")
        .agg(
            *(F.max(name).alias(name) for name in REPORT_PARTITION_COLUMNS),
            (count("complete_at") > 0).alias("reprint"),
            coalesce_zero(F.sum("late_lines")).alias("late_lines"),
            money_sum("late_sales").alias("late_sales"),
            coalesce_zero(F.sum("late_payments")).alias("late_payments"),
            money_sum("late_takings").alias("late_takings"),
            coalesce_zero(F.sum("late_moves")).alias("late_moves"),
            F.max("complete_at").alias("complete_at"),
        )
    )
