"""Streaming job tests across restarts: late data, duplicates and mid-batch failures."""

from datetime import date
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import made_up
from tests.made_up import answer
from tillbook import cli
from tillbook.sources.store import StoredTable
from tillbook.streaming import jobs, upkeep
from tillbook.streaming.feeds import read_feed, replay


@pytest.fixture
def land(tmp_path):
    """Return a function that writes a new export file to a table's landing directory."""
    file_counter = count()

    def write_export(table_name: str, rows) -> str:
        landing_dir = tmp_path / "landing" / table_name
        landing_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            made_up.make_arrow_table(table_name, rows), landing_dir / "_incoming"
        )
        (landing_dir / "_incoming").rename(
            landing_dir / f"{next(file_counter)}.parquet"
        )
        return str(landing_dir)

    return write_export


@pytest.fixture
def deliver(spark, archive, land):
    """Return a function that lands rows, restarts a job and reads its table once all input is processed."""

    def run_job(job, **rows_by_table):
        streams = [
            read_feed(spark, land(name, rows_by_table.get(name, [])), name)
            for name in jobs.JOB_INPUT_TABLES[job]
        ]
        return job(*streams, upkeep.Upkeep(archive, state_partitions=2)).read()

    return run_job


def test_replay_splits_single_export_into_multiple_batches(
    spark, archive, small_dir, tmp_path
):
    runner = upkeep.Upkeep(archive, state_partitions=2)
    jobs.hourly_takings(
        replay(spark, small_dir, "pos_payments", str(tmp_path / "landing")), runner
    )
    assert len(runner.queries[0].recentProgress) == 3


def test_replay_is_idempotent(spark, small_dir, tmp_path):
    replay(spark, small_dir, "pos_payments", str(tmp_path))
    landed_files = set(tmp_path.rglob("*.parquet"))
    replay(spark, small_dir, "pos_payments", str(tmp_path))
    assert set(tmp_path.rglob("*.parquet")) == landed_files


def test_replay_limits_batch_size_for_larger_tables(spark, table, archive, tmp_path):
    table("pos_payments", *[{}] * 6).write.option("maxRecordsPerFile", 1).parquet(
        f"{tmp_path}/pos_payments.parquet"
    )
    runner = upkeep.Upkeep(archive)
    runner.append(
        "copy",
        replay(
            spark,
            str(tmp_path),
            "pos_payments",
            str(tmp_path / "landing"),
            batch_bytes=100,
        ),
    )
    assert (
        max(progress.numInputRows for progress in runner.queries[0].recentProgress) == 1
    )


def test_feed_with_missing_column_raises(spark, archive, tmp_path):
    (feed_dir := tmp_path / "feed").mkdir()
    existing_stream = read_feed(spark, str(feed_dir), "pos_payments")
    pq.write_table(
        made_up.make_arrow_table("pos_payments", [{}]).drop("payment_id"),
        feed_dir / "export.parquet",
    )
    with pytest.raises(ValueError, match="lacks the column.* payment_id"):
        read_feed(spark, str(feed_dir), "pos_payments")
    with pytest.raises(StreamingQueryException, match="lacks its payment_id"):
        upkeep.Upkeep(archive).append("copy", existing_stream)


def test_skewed_order_is_spread_across_tasks_without_replicating_other_orders(
    spark, archive, land
):
    payments = [
        dict(method="Customer Account", order_id=order_id)
        for order_id in [1] * 300 + [2]
    ]
    rows_by_table = {"pos_payments": payments, "pos_orders": [dict(customer_id=7)] * 50}
    runner = upkeep.Upkeep(archive)
    streams = [
        read_feed(spark, land(name, rows), name) for name, rows in rows_by_table.items()
    ]
    deposits_df = jobs.customer_deposits(*streams, runner).read()
    assert deposits_df.count() == 301
    assert (
        deposits_df.where("order_id = 1")
        .select("_metadata.file_name")
        .distinct()
        .count()
        == 8
    )
    (progress,) = runner.queries[0].recentProgress
    assert all(
        state.numRowsUpdated <= 2 * len(payments) for state in progress.stateOperators
    )


def test_late_line_updates_daily_sales_and_late_duplicate_is_ignored(deliver):
    first_line = dict(line_id=1, ts="2024-01-01 23:30", unit_price=10, price_total=10)
    deliver(
        jobs.daily_variant_sales,
        pos_lines=[first_line, dict(line_id=2, ts="2024-12-01")],
    )
    daily_df = deliver(
        jobs.daily_variant_sales,
        pos_lines=[first_line, {**first_line, "line_id": 3, "unit_price": 20}],
    )
    assert daily_df.orderBy("day").collect() == [
        (date(2024, 1, 2), 1, 2, 2, 15.0, 20),
        (date(2024, 12, 1), 1, 1, 1, None, 0),
    ]


@pytest.mark.parametrize(
    "stop_in", ["replace", "compact"], ids=["before writing", "after writing"]
)
def test_interrupted_batch_is_applied_exactly_once(deliver, monkeypatch, stop_in):
    def raise_interrupted(*args, **kwargs):
        raise InterruptedError

    deliver(jobs.hourly_takings, pos_payments=[dict(payment_id=1, amount=1)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, stop_in, raise_interrupted)
        deliver(jobs.hourly_takings, pos_payments=[dict(payment_id=2, amount=10)])
    hourly_df = deliver(
        jobs.hourly_takings, pos_payments=[dict(payment_id=3, amount=100, method="POS")]
    )
    assert hourly_df.select("payment_count", "cash", "takings").collect() == [
        (3, 11, 111)
    ]


def test_latest_move_is_selected_by_event_time_not_arrival_order(
    deliver, archive, monkeypatch
):
    monkeypatch.setattr(upkeep, "COMPACT_BEYOND", 1)
    latest_move = dict(move_id=1, ts="2024-06-05", qty=2)
    deliver(jobs.stock_balances, stock_moves=[latest_move])
    balances_df = deliver(
        jobs.stock_balances,
        stock_moves=[latest_move, dict(move_id=2, dst="SP/Stock", qty=7)],
    )
    shop_df = balances_df.where("location = 'SP/Stock'").select(
        "qty_in", "qty_out", "balance", "last_move_id"
    )
    assert shop_df.collect() == [(7, 9, -2, 1)]
    assert archive.table("stock_balances").superseded_versions()


def test_deposit_joins_order_that_arrives_after_restart(deliver):
    payment = dict(payment_id=1, order_id=5, method="Customer Account", amount=-400)
    order = dict(order_id=5, customer_id=7, customer="Ada")
    assert deliver(jobs.customer_deposits, pos_payments=[payment]).isEmpty()
    deposits_df = deliver(
        jobs.customer_deposits, pos_payments=[payment], pos_orders=[order, order]
    )
    assert deposits_df.select("payment_id", "customer", "amount_in").collect() == [
        (1, "Ada", 400)
    ]


def test_late_arriving_payment_within_deadline_settles_order(deliver):
    orders = [dict(order_id=order_id, amount_total=100) for order_id in (1, 2)]
    assert deliver(jobs.unsettled_orders, pos_orders=orders).count() == 2
    on_time_payment = dict(order_id=1, amount=100, ts="2024-06-01 13:00")
    overdue_payment = dict(order_id=2, amount=100, ts="2024-06-01 13:00:01")
    unsettled_df = deliver(
        jobs.unsettled_orders,
        pos_orders=orders,
        pos_payments=[on_time_payment, overdue_payment],
    )
    assert unsettled_df.select("order_id", "paid", "shortfall").collect() == [
        (2, 0, 100)
    ]


def test_stale_response_does_not_overwrite_newer_response(spark, deliver, archive):
    def make_stock_response(response_id: int, fetched_at: str, quantity: float) -> dict:
        record = {"id": 1, "quantity": quantity}
        return answer(
            record, response_id=response_id, fetched_at=fetched_at, model="stock.quant"
        )

    # A synthetic HTML error page.
    malformed_response = dict(response_id=9, body="<html>")
    deliver(
        jobs.current_stock,
        erp_responses=[make_stock_response(1, "2024-06-02", 5.0), malformed_response],
    )
    current_df = deliver(
        jobs.current_stock,
        erp_responses=[make_stock_response(2, "2024-06-01", 8.0), malformed_response],
    )
    assert current_df.select("quantity", "response_id").collect() == [(5, 1)]
    quarantined_df = spark.read.parquet(f"{archive.folder}/journals/failed_responses")
    assert quarantined_df.select("response_id", "status", "raw").collect() == [
        (9, "malformed", "<html>")
    ]


def test_running_stream_processes_new_files_and_preserves_session_config(
    spark, archive, land
):
    original_conf = spark.conf.getAll
    runner = upkeep.Upkeep(archive, every="1 second", state_partitions=2)
    table = jobs.hourly_takings(
        read_feed(spark, land("pos_payments", []), "pos_payments"), runner
    )
    (query,) = runner.queries
    try:
        land("pos_payments", [dict(amount=5)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert table.read().first().takings == 5
    assert spark.conf.getAll == original_conf


def test_cli_stream_command_processes_available_files(archive, land, tmp_path):
    land("pos_payments", [dict(amount=5)])
    cli.main(
        [
            "stream",
            "hourly_takings",
            "--input",
            str(tmp_path / "landing"),
            "--output",
            archive.folder,
        ]
    )
    assert archive.table("hourly_takings").read().first().takings == 5
