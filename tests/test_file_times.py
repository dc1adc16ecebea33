"""Tests for file pruning with the timestamp index: scans read only raw files overlapping a period and drop no rows."""

import os
from datetime import date, datetime, time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import made_up
from tests.comparing import assert_matches_sql
from tests.test_queries_against_sql import QUERIES_WITH_SQL, get_reference_sql
from tillbook import cli
from tillbook.operators.time_filters import get_covered_date_ranges
from tillbook.plans import extracts, stock
from tillbook.plans.defaults import SEASON
from tillbook.retail.ledger_months import MonthlyLedgerSummary
from tillbook.settings import Period
from tillbook.sources.file_times import is_complete_before
from tillbook.sources.tables import TIMESTAMPED_TABLES, Tables, index_file_times

MARCH = Period(datetime(2024, 3, 1), datetime(2024, 4, 1))


@pytest.fixture(scope="module")
def many_files(spark, awkward_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("deliveries")
    for file in Path(awkward_dir).iterdir():
        (output_dir / file.name).mkdir()
        rows = (
            pq.read_table(file).sort_by("synced_at")
            if file.stem in TIMESTAMPED_TABLES
            else pq.read_table(file)
        )
        for offset in range(0, len(rows), chunk_size := len(rows) // 12 + 1):
            pq.write_table(
                rows.slice(offset, chunk_size),
                output_dir / file.name / f"{offset}.parquet",
            )
    cli.main(["index", "--input", str(output_dir)])
    return str(output_dir)


@pytest.fixture
def exports(tmp_path) -> Path:
    return tmp_path / "exports [raw] 50%"


@pytest.fixture
def deliver(exports):
    """Return a function that writes a Parquet file with one row per timestamp, using the day of year as the ID."""

    def write_file(
        file_name: str, *timestamps: str, table: str = "pos_payments", **columns
    ) -> Path:
        id_column = made_up.make_arrow_table(table, []).column_names[0]
        rows = [
            {
                id_column: datetime.fromisoformat(ts).timetuple().tm_yday,
                "ts": ts,
                **columns,
            }
            for ts in timestamps
        ]
        (file := exports / f"{table}.parquet" / file_name).parent.mkdir(
            parents=True, exist_ok=True
        )
        pq.write_table(made_up.make_arrow_table(table, rows), file)
        return file

    return write_file


def corrupt_file(file: Path) -> None:
    """Zero out the file so that any job reading it fails, preserving its size and modification time."""
    original_stat = file.stat()
    file.write_bytes(bytes(original_stat.st_size))
    os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def scan_payment_ids(spark, exports: Path, period: Period = MARCH) -> list[int]:
    return sorted(
        row.payment_id
        for row in extracts.scan_payments(spark, str(exports), period).collect()
    )


@pytest.mark.parametrize(
    "name", ["scan_moves_in_period", "scan_orders", "scan_payments", "scan_sale_lines"]
)
def test_period_scans_prune_files_without_changing_results(
    spark, awkward_dir, many_files, name
):
    result_df = QUERIES_WITH_SQL[name](spark, many_files)
    scanned = {Path(path.removeprefix("file://")) for path in result_df.inputFiles()}
    ts_by_file = {
        file: pq.read_table(file)["ts"].to_pylist()
        for file in min(scanned).parent.iterdir()
    }
    assert scanned == {
        file
        for file, ts in ts_by_file.items()
        if min(ts) <= SEASON.end and max(ts) >= SEASON.start
    }
    assert len(scanned) < len(ts_by_file)
    assert_matches_sql(result_df, get_reference_sql(name), awkward_dir)


def test_scans_only_overlapping_files_with_inclusive_bounds(spark, exports, deliver):
    pruned = [
        deliver("a.parquet", "2024-02-29 23:59:59.999999"),
        deliver("z.parquet", "2024-04-01 00:00:00.000001"),
    ]
    deliver("ends on the start é#.parquet", "2024-01-05", "2024-03-01")
    deliver("starts on the end.parquet", "2024-04-01", "2024-05-01")
    deliver("with a late row.parquet", "2024-03-15", "2024-06-01")
    index_file_times(spark, str(exports))
    for file in pruned:
        corrupt_file(file)
    assert scan_payment_ids(spark, exports) == [61, 75, 92]
    assert (
        scan_payment_ids(
            spark, exports, Period(datetime(2020, 1, 1), datetime(2021, 1, 1))
        )
        == []
    )


def test_new_and_modified_files_are_scanned_until_incrementally_indexed(
    spark, exports, deliver
):
    unchanged_file, _, deleted_file = (
        deliver(f"{name}.parquet", "2024-01-05") for name in ("old", "changed", "gone")
    )
    index_file_times(spark, str(exports))
    corrupt_file(unchanged_file)
    deleted_file.unlink()
    deliver("changed.parquet", "2024-03-02")
    deliver("new.parquet", "2024-03-03")
    later_file = deliver("later.parquet", "2024-09-01")
    assert scan_payment_ids(spark, exports) == [62, 63]

    (file_index,) = index_file_times(spark, str(exports))
    corrupt_file(later_file)
    assert file_index.table.read().count() == 4 and scan_payment_ids(
        spark, exports
    ) == [62, 63]


def test_ledger_prunes_earlier_files_but_reads_all_later_files(spark, exports, deliver):
    made_up.write_tables(exports, stock_moves=None)
    earlier_file, *_ = (
        deliver(f"till={n}/moves.parquet", f"2024-0{n}-05", table="stock_moves")
        for n in (1, 3, 9)
    )
    index_file_times(spark, str(exports))
    corrupt_file(earlier_file)
    assert [
        row.balance
        for row in stock.stock_ledger(
            spark, str(exports), end=date(2024, 4, 1)
        ).collect()
    ] == [1]


def test_periods_are_merged_into_contiguous_date_ranges(spark):
    bounds = [
        ("2024-03-01 23:00:00", "2024-03-09 00:00:00"),
        ("2024-03-02 10:00:00", "2024-03-03 10:00:00"),
        ("2024-03-10 10:00:00", "2024-03-10 10:00:00"),
        ("2024-03-12 00:00:00", "+20240-01-01 00:00:00"),
        ("2024-02-02 00:00:00", "2024-02-01 00:00:00"),
        (None, "2024-01-01 00:00:00"),
    ]
    raw_df = spark.createDataFrame(bounds, "start string, end string")
    periods_df = raw_df.select(
        *(raw_df[name].cast("timestamp_ntz") for name in raw_df.columns)
    )
    early_march = Period(MARCH.start, datetime.combine(date(2024, 3, 10), time.max))
    assert get_covered_date_ranges(periods_df) == [
        early_march,
        Period.since(date(2024, 3, 12)),
    ]
    assert get_covered_date_ranges(periods_df.limit(0)) == []


def test_monthly_summary_refresh_reads_only_new_files_and_affected_months(
    spark, exports, deliver, archive
):
    def write_move(ts: str, synced_at: str) -> Path:
        return deliver(
            f"{synced_at}.parquet", ts, table="stock_moves", synced_at=synced_at, qty=1
        )

    january_file, _, march_file, _ = (
        write_move(f"2024-0{n}-05", f"2024-0{n}-05") for n in (1, 2, 3, 4)
    )
    index_file_times(spark, str(exports))
    summary = MonthlyLedgerSummary(archive)
    assert len(summary.refresh_from(Tables(spark, str(exports)))) == 4
    for file in (january_file, march_file):
        corrupt_file(file)
    write_move("2024-02-29 23:59:59", "2024-04-10")
    assert summary.refresh_from(Tables(spark, str(exports))) == [date(2024, 2, 1)]
    assert [
        row.net_change for row in summary.table.read().orderBy("month").collect()
    ] == [-1, -2, -1, -1]


def test_arrival_time_pruning_is_disabled_when_index_lacks_last_arrival(
    spark, exports, deliver
):
    deliver("old.parquet", "2024-01-05", synced_at="2024-01-05")
    (file_index,) = index_file_times(spark, str(exports))
    assert (
        Tables(spark, str(exports))
        .skipping(is_complete_before(MARCH.start))
        .pos_payments.count()
        == 0
    )
    assert (
        Tables(spark, str(exports))
        .around(spark.createDataFrame([], "start date, end date"))
        .pos_payments.isEmpty()
    )
    file_index.table.replace_all(file_index.table.read().drop("last_arrival"))
    assert (
        Tables(spark, str(exports))
        .skipping(is_complete_before(MARCH.start))
        .pos_payments.count()
        == 1
    )
