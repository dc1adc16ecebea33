"""Test the materialized monthly stock summary and the ledgers built from it."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests import made_up
from tests.comparing import assert_same_rows
from tillbook import cli
from tillbook.folders import CommitLog
from tillbook.retail.ledger import stock_ledger
from tillbook.retail.ledger_months import MonthlyLedgerSummary
from tillbook.sources.prepare import prepare_exports
from tillbook.sources.tables import Tables

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
ON_TIME_MOVES = [
    dict(
        ts="2024-01-31 23:59:59",
        src="Vendors",
        dst="SP/Stock",
        qty=10,
        synced_at="2024-02-01",
    ),
    dict(ts="2024-02-01 00:00", qty=2, synced_at="2024-02-01"),
    dict(ts="2024-03-10", qty=3, synced_at="2024-03-10"),
]
LATE_MOVES = [
    dict(
        ts="2024-02-20", src="SP/Stock", dst="SP/Stock", qty=2, synced_at="2024-03-20"
    ),
    dict(ts="2024-01-20", state="cancel", synced_at="2024-03-20"),
    dict(ts="2024-01-20", src="K1/Stock", synced_at="2024-03-20"),
]


def test_late_move_rewrites_only_its_month_partition_after_failed_commit(
    table, archive, monkeypatch
):
    def collect_closing_balances() -> list:
        closings_df = summary.closings(
            table("stock_quants", dict(quantity=7), dict(quantity=100))
        )
        return sorted(closings_df.drop("product_id", "location").collect())

    def list_parquet_files() -> set[Path]:
        return set(Path(archive.folder).rglob("*.parquet"))

    summary = MonthlyLedgerSummary(archive)
    all_moves = table(
        "stock_moves", *ON_TIME_MOVES, *LATE_MOVES, {**LATE_MOVES[0], "move_id": 4}
    )
    assert summary.refresh(table("stock_moves", *ON_TIME_MOVES)) == [
        JANUARY,
        FEBRUARY,
        MARCH,
    ]
    initial_files = list_parquet_files()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(CommitLog, "record", lambda *_: 1 / 0)
        summary.refresh(all_moves)
    assert collect_closing_balances() == [
        (JANUARY, 1, 10, 12, 1),
        (FEBRUARY, 1, -2, 10, 1),
        (MARCH, 1, -3, 7, 1),
    ]

    assert summary.refresh(all_moves) == [FEBRUARY]
    assert collect_closing_balances() == [
        (JANUARY, 1, 10, 10, 1),
        (FEBRUARY, 2, 0, 10, 2),
        (MARCH, 1, -3, 7, 1),
    ]
    refreshed_files = list_parquet_files()
    assert {file.parent.name for file in refreshed_files ^ initial_files} == {
        "month=2024-02-01"
    }
    assert (
        summary.refresh(all_moves)
        == summary.refresh(all_moves, datetime(2024, 1, 1))
        == []
    )
    assert list_parquet_files() == refreshed_files


@pytest.mark.parametrize(
    ("start", "end", "products"),
    [
        (date(2023, 12, 1), JANUARY, None),
        (date(2024, 3, 10), date(2024, 11, 30), [1, 3]),
    ],
)
def test_ledger_from_summary_matches_full_recompute(
    spark, awkward_dir, archive, start, end, products
):
    tables = Tables(spark, awkward_dir)
    summary = MonthlyLedgerSummary(archive)
    summary.refresh(tables.stock_moves.where(col("synced_at") < "2024-04-01"))
    summary.refresh(tables.stock_moves)
    expected = stock_ledger(
        tables.stock_moves, tables.stock_quants, start, end, products=products
    ).collect()
    assert expected
    assert_same_rows(
        summary.ledger(
            tables.stock_moves, tables.stock_quants, start, end, products
        ).collect(),
        expected,
    )


def test_batch_load_refreshes_affected_months_regardless_of_sync_time(
    spark, archive, tmp_path
):
    def load_batch(batch_id: int, moves: list[dict]) -> None:
        input_dir = made_up.write_tables(tmp_path / str(batch_id), stock_moves=moves)
        cli.main(
            ["load", str(batch_id), "--input", input_dir, "--output", archive.folder]
        )

    load_batch(1, ON_TIME_MOVES)
    summary = MonthlyLedgerSummary(archive)
    summary.refresh(Tables(spark, archive.folder).stock_moves)
    load_batch(
        2, [*ON_TIME_MOVES, dict(ts="2024-01-20", qty=4, synced_at="2024-01-20")]
    )
    summary_df = summary.table.read().select("month", "net_change", "run_no")
    assert sorted(summary_df.collect()) == [
        (JANUARY, 6, 2),
        (FEBRUARY, -2, 1),
        (MARCH, -3, 1),
    ]


def test_historical_ledger_prunes_move_partitions_of_other_months(
    spark, archive, tmp_path
):
    exports_dir = made_up.write_tables(
        tmp_path / "exports", stock_moves=ON_TIME_MOVES, stock_quants=[dict(quantity=7)]
    )
    prepare_exports(Tables(spark, exports_dir), str(tmp_path / "days"))
    tables = Tables(spark, str(tmp_path / "days"))
    summary = MonthlyLedgerSummary(archive)
    summary.refresh(tables.stock_moves)
    for path in tmp_path.glob(
        "days/stock_moves.parquet/ts_date=2024-0[13]-*/*.parquet"
    ):
        # Corrupt the file so that any job that reads it fails.
        path.write_bytes(b"not Parquet")
    assert (
        summary.ledger(tables.stock_moves, tables.stock_quants, FEBRUARY, MARCH)
        .first()
        .balance
        == 10
    )
    with pytest.raises(Exception, match="ts_date=2024-03-10"):
        stock_ledger(tables.stock_moves, tables.stock_quants, FEBRUARY, MARCH).collect()
