"""Test incremental loading with overlapping batches, late-arriving rows, reruns and failures."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import made_up
from tillbook import cli
from tillbook.folders import CommitLog
from tillbook.plans.payments import payment_summary
from tillbook.sources.loading import load_delivery, load_log
from tillbook.sources.tables import Tables

MAY = dict(payment_id=1, ts="2024-05-31 23:30", amount=1)
JUNE = dict(payment_id=2, amount=10)
LATE_PAYMENT = dict(payment_id=3, ts="2024-05-02", amount=100)


def test_overlapping_batches_are_deduplicated_across_failures_and_reruns(
    spark, archive, tmp_path, monkeypatch
):
    def load_batch(batch_id: int, *payments: dict) -> None:
        input_dir = made_up.write_tables(
            tmp_path / str(batch_id), pos_payments=payments
        )
        cli.main(
            ["load", str(batch_id), "--input", input_dir, "--output", archive.folder]
        )

    def get_payment_total() -> int:
        return (
            payment_summary(spark, archive.folder).where("name = 'TOTAL'").first().total
        )

    def fail_commit(*args) -> None:
        raise InterruptedError

    load_batch(1, MAY, JUNE, JUNE)
    files_after_first = set(Path(archive.folder).rglob("part-*"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CommitLog, "record", fail_commit)
        load_batch(2, JUNE, LATE_PAYMENT)
    assert get_payment_total() == 11

    load_batch(2, JUNE, LATE_PAYMENT)
    files_after_second = set(Path(archive.folder).rglob("part-*"))
    load_batch(1, MAY, JUNE, JUNE)
    assert get_payment_total() == 111 and files_after_first < files_after_second == set(
        Path(archive.folder).rglob("part-*")
    )
    assert sorted(row[1:] for row in load_log(archive).read().collect()) == [
        (1, date(2024, 5, 1), 1, 1, 1, 1),
        (1, date(2024, 6, 1), 2, 1, 1, 10),
        (2, date(2024, 5, 1), 1, 1, 2, 101),
        (2, date(2024, 6, 1), 1, 0, 1, 10),
    ]


def test_missing_column_fails_load_before_any_write(spark, archive, tmp_path):
    input_dir = made_up.write_tables(tmp_path / "delivery", pos_lines=[{}])
    pq.write_table(
        made_up.make_arrow_table("stock_moves", [{}]).drop("qty"),
        f"{input_dir}/stock_moves.parquet",
    )
    with pytest.raises(ValueError, match="lacks the column"):
        load_delivery(Tables(spark, input_dir), 1, archive)
    assert not Path(archive.folder).exists()
