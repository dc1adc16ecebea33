"""Pre-aggregated monthly stock changes, used to build historical ledgers without scanning every later move.

A balance is current stock minus all later changes. With changes aggregated per UTC month, a ledger reads only the moves
in its own months plus one row per product for each later month. Balances are not stored, since every sale changes stock.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, desc, lit, trunc

from tillbook.functions.numbers import QTY_SUM_TYPE, coalesce_zero, qty_sum
from tillbook.functions.times import timestamp_lit
from tillbook.operators.shaping import stack
from tillbook.operators.time_filters import filter_by_period
from tillbook.retail.ledger import (
    LEDGER_COLUMNS,
    get_location_entries,
    filter_moves_by_location,
    with_running_balance,
    with_signed_change,
)
from tillbook.retail.stock import get_first_stock_rows, filter_own_stock
from tillbook.settings import SHOP, WAREHOUSE, Period
from tillbook.sources.file_times import is_complete_before
from tillbook.sources.store import Archive
from tillbook.sources.tables import Tables
from tillbook.workspace import checkpoint

LOCATIONS = (SHOP, WAREHOUSE)

_LEDGER_KEY = ["product_id", "location"]


def expand_to_full_months(first_day: date, last_day: date) -> Period:
    """Return the period from the start of `first_day`'s month to the start of the month after `last_day`."""
    next_month = last_day.replace(day=28) + timedelta(days=4)
    return Period(
        datetime(first_day.year, first_day.month, 1),
        datetime(next_month.year, next_month.month, 1),
    )


def _month_column() -> Column:
    return trunc(col("ts").cast("date"), "month")


class MonthlyLedgerSummary:
    """Archive table of `move_count` and `net_change` per product, location and month."""

    def __init__(self, archive: Archive):
        self.table = archive.table(
            "ledger_months", key=["month"], partition_by=["month"]
        )

    def refresh(
        self,
        moves: DataFrame,
        arrived_since: datetime | None = None,
        delivery: DataFrame | None = None,
    ) -> list[date]:
        """Refresh the table incrementally and return the months that changed. The first run is a full load.

        Later runs recompute each month with a move that arrived since `arrived_since`, which defaults to the stored
        high-water mark. If `delivery` (the batch of new moves) is given, its months are used instead, which avoids
        scanning the history. Changed months are overwritten atomically under the next `run_no`, and all others
        are left untouched. The refresh is therefore idempotent and safe to retry after an interruption.
        """
        moves = _filter_ledger_moves(moves)
        if not self.table.exists():
            self._store(_aggregate_monthly_changes(moves), run_no=1)
            return _collect_distinct_months(self.table.read(), col("month"))

        stored = self.table.read()
        last_run_no, last_arrival = stored.agg(
            F.max("run_no"), F.max("last_arrival")
        ).first()
        if delivery is None:
            delivery = moves.where(
                col("synced_at")
                >= timestamp_lit(arrived_since or last_arrival or datetime.min)
            )
        if not (affected_months := _collect_distinct_months(delivery, _month_column())):
            return []
        moves_in_range = filter_by_period(
            moves,
            expand_to_full_months(affected_months[0], affected_months[-1]),
            include_end=False,
        )
        recomputed = checkpoint(
            _aggregate_monthly_changes(
                moves_in_range.where(_month_column().isin(affected_months))
            )
        )
        combined = recomputed.union(
            stored.where(col("month").isin(affected_months)).select(*recomputed.columns)
        )
        if changed_months := _collect_distinct_months(
            combined.groupBy(*recomputed.columns).count().where("count = 1"),
            col("month"),
        ):
            self._store(
                recomputed.where(col("month").isin(changed_months)),
                run_no=(last_run_no or 1) + 1,
            )
        return changed_months

    def refresh_from(self, tables: Tables) -> list[date]:
        """Run `refresh` on an export folder, using its file time index, if any, to avoid a full scan.

        With an index, only files with arrivals since the high-water mark and files overlapping their months are read.
        """
        if not (self.table.exists() and tables.has_file_times()):
            return self.refresh(tables.stock_moves)
        last_arrival = (
            self.table.read().agg(F.max("last_arrival")).first()[0] or datetime.min
        )
        recent_moves = _filter_ledger_moves(
            tables.skipping(is_complete_before(last_arrival)).stock_moves
        )
        new_moves = recent_moves.where(col("synced_at") >= timestamp_lit(last_arrival))
        month_ranges = new_moves.select(
            _month_column().alias("start"), F.last_day(_month_column()).alias("end")
        )
        return self.refresh(tables.around(month_ranges).stock_moves, delivery=new_moves)

    def closings(self, quants: DataFrame) -> DataFrame:
        """Return the stored rows with each month's `closing` balance, without reading any moves."""
        later_months_window = (
            Window.partitionBy(*_LEDGER_KEY)
            .orderBy(desc("month"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        closing_balance = coalesce_zero("quantity", QTY_SUM_TYPE) - coalesce_zero(
            F.sum("net_change").over(later_months_window), QTY_SUM_TYPE
        )
        with_current_stock = self.table.read().join(
            get_first_stock_rows(filter_own_stock(quants, LOCATIONS)),
            _LEDGER_KEY,
            "left",
        )
        metric_cols = (
            "move_count",
            "net_change",
            closing_balance.cast(QTY_SUM_TYPE).alias("closing"),
        )
        return with_current_stock.select(*_LEDGER_KEY, "month", *metric_cols, "run_no")

    def ledger(
        self,
        moves: DataFrame,
        quants: DataFrame,
        start: date,
        end: date,
        products: Sequence[int] | None = None,
    ) -> DataFrame:
        """Return the `stock_ledger` rows for the dates [`start`, `end`) without reading moves from later months.

        The table must have been refreshed with moves from the same export as `quants`.
        """
        period = expand_to_full_months(start, end - timedelta(days=1))
        period_moves, stock = filter_by_period(
            moves, period, include_end=False
        ), filter_own_stock(quants, LOCATIONS)
        later_changes = self.table.read().where(col("month") >= period.end.date())
        if products is not None:
            period_moves, stock, later_changes = (
                df.where(col("product_id").isin(*products))
                for df in (period_moves, stock, later_changes)
            )
        stock_with_reversals = stack(
            get_first_stock_rows(stock),
            later_changes.select(*_LEDGER_KEY, (-col("net_change")).alias("quantity")),
        )
        closing_stock = stock_with_reversals.groupBy(*_LEDGER_KEY).agg(
            qty_sum("quantity").alias("quantity")
        )
        with_balance = with_running_balance(
            with_signed_change(
                get_location_entries(period_moves, LOCATIONS, "ts", "reference")
            ),
            closing_stock,
        )
        return with_balance.where(
            (col("ts") >= timestamp_lit(start)) & (col("ts") < timestamp_lit(end))
        ).select(*LEDGER_COLUMNS)

    def _store(self, changes: DataFrame, run_no: int) -> None:
        self.table.replace(
            changes.withColumn("run_no", lit(run_no)).hint("rebalance", "month")
        )


def _filter_ledger_moves(moves: DataFrame) -> DataFrame:
    return filter_moves_by_location(moves, LOCATIONS).where(col("state") == "done")


def _aggregate_monthly_changes(moves: DataFrame) -> DataFrame:
    entries = with_signed_change(
        get_location_entries(
            moves, LOCATIONS, _month_column().alias("month"), "synced_at"
        )
    )
    return entries.groupBy(*_LEDGER_KEY, "month").agg(
        count("*").alias("move_count"),
        qty_sum("change").alias("net_change"),
        F.max("synced_at").alias("last_arrival"),
    )


def _collect_distinct_months(df: DataFrame, month: Column) -> list[date]:
    """Collect the sorted distinct months. The list is small, and filtering on literals enables partition pruning."""
    return sorted(df.agg(collect_set(month)).first()[0])
