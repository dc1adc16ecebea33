"""Tests for reading tables, ERP responses and directories, and for writing tables and export files."""

import csv
import os
from collections import Counter
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    localtimestamp,
    raise_error,
    repeat,
    sha1,
    try_variant_get,
)

from tests import awkward_tables, made_up
from tests.comparing import assert_same_rows
from tests.made_up import answer
from tillbook import task_files, workspace
from tillbook.folders import move
from tillbook.plans.payments import export_deposit_files
from tillbook.sources import files, ingest, models
from tillbook.sources.handover import FORMATS, ExportPublisher
from tillbook.sources.responses import (
    read_responses,
    records,
    save_responses,
    classify_responses,
)
from tillbook.sources.store import StoredTable
from tillbook.sources.tables import Tables


def test_missing_column_raises(spark, tmp_path):
    pq.write_table(
        made_up.make_arrow_table("pos_payments", [{}]).drop("amount"),
        tmp_path / "pos_payments.parquet",
    )
    with pytest.raises(ValueError, match="pos_payments lacks the column.* amount"):
        Tables(spark, str(tmp_path)).pos_payments


def test_extra_columns_are_dropped_and_schema_order_is_enforced(spark, tmp_path):
    spark.createDataFrame(
        [("x", "Red", 1)], "note string, display_name string, value_id int"
    ).write.parquet(str(tmp_path / "attribute_values.parquet"))
    assert Tables(spark, str(tmp_path)).attribute_values.dtypes == [
        ("value_id", "bigint"),
        ("display_name", "string"),
    ]


def test_company_filter_keeps_matching_and_shared_rows(spark, tmp_path):
    quants = [dict(company_id=1), dict(company_id=2), {}]
    data_dir = made_up.write_tables(
        tmp_path, stock_quants=quants, product_variants=[{}]
    )
    company_tables = Tables(spark, data_dir, companies=[2])
    assert sorted(row.quant_id for row in company_tables.stock_quants.collect()) == [
        2,
        3,
    ]
    assert company_tables.product_variants.count() == 1


def test_checkpoints_use_shared_dir_and_cleanup_is_scoped_to_context(spark):
    def list_checkpoints() -> set[Path]:
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("tillbook-*/*"))

    retained_df = workspace.checkpoint(spark.range(3))
    checkpoints_before = list_checkpoints()
    with workspace.discarding_checkpoints(spark):
        assert workspace.checkpoint(spark.range(2)).count() == 2
        assert len(list_checkpoints() - checkpoints_before) == 1
    assert list_checkpoints() == checkpoints_before and retained_df.count() == 3


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )


class TestStoredTable:
    @pytest.fixture
    def rows(self, spark):
        return lambda *data: spark.createDataFrame(
            list(data), "month string, name string, value int"
        )

    @pytest.fixture
    def stored(self, spark, tmp_path, rows):
        table = StoredTable(
            spark, str(tmp_path / "odd [folder] {*} 5%"), ["month", "name"], ["month"]
        )
        return table.replace(
            rows(("03", "a", 1), ("03", "a", 2), ("03", "b", 3), ("04", "a", 4))
        )

    def test_replace_overwrites_only_given_keys(self, stored, rows):
        stored.replace(rows(("03", "a", 5), ("05", "c", 6))).replace(
            rows(("05", "c", 7))
        )
        assert_same_rows(
            stored.read().collect(),
            [("03", "a", 5), ("03", "b", 3), ("04", "a", 4), ("05", "c", 7)],
        )

    def test_key_can_be_deleted_and_reinserted(self, stored, rows):
        stored.replace(rows(), keys=rows(("03", "a", 0), ("04", "a", 0)))
        assert stored.read().collect() == [("03", "b", 3)]
        assert_same_rows(
            stored.replace(rows(("04", "a", 8))).read().collect(),
            [("03", "b", 3), ("04", "a", 8)],
        )

    def test_failed_write_leaves_table_unchanged(self, stored, rows):
        rows_before = stored.read().collect()
        failing_keys_df = rows(("03", "a", 0)).withColumn(
            "name", raise_error("stopped").cast("string")
        )
        with pytest.raises(Exception, match="stopped"):
            stored.replace(rows(("03", "a", 9)), keys=failing_keys_df)
        assert_same_rows(stored.read().collect(), rows_before)
        assert (
            stored.replace(rows(("03", "a", 10))).read().agg(F.sum("value")).first()[0]
            == 17
        )

    def test_compaction_preserves_rows_and_existing_files(self, stored, rows):
        snapshot_df = stored.replace(rows(("03", "a", 5))).read()
        files_before = set(Path(stored.folder).rglob("*.parquet"))
        stored.compact()
        assert_same_rows(stored.read().collect(), snapshot_df.collect())
        assert len(stored.superseded_versions()) == 2 and files_before < set(
            Path(stored.folder).rglob("*.parquet")
        )

    def test_small_changes_are_compacted_without_full_rewrite(
        self, spark, stored, rows
    ):
        def make_large_df(value: int):
            columns = lit("01"), sha1(F.hex("id")), lit(value)
            return spark.range(5000).select(*columns).toDF("month", "name", "value")

        stored.replace(make_large_df(0)).compact()
        stored.replace(rows(("03", "a", 5))).replace(rows(("05", "c", 6)))
        stored.replace(rows(), keys=rows(("04", "a", 0), ("05", "c", 0))).compact(
            beyond=3
        )
        assert len(stored.superseded_versions()) == 5
        latest_version_dir = max(Path(stored.folder, "rows").iterdir())
        assert (
            sum(
                pq.read_metadata(file).num_rows
                for file in latest_version_dir.rglob("*.parquet")
            )
            == 1
        )
        assert_same_rows(
            stored.read().where("month != '01'").collect(),
            [("03", "a", 5), ("03", "b", 3)],
        )

        # A deleted key stays deleted when the compacted version holding its tombstone is compacted again.
        stored.replace(rows(("03", "b", 7))).compact(beyond=2)
        expected = [("03", "a", 5), ("03", "b", 7)]
        assert len(stored.superseded_versions()) == 7
        assert_same_rows(stored.read().where("month != '01'").collect(), expected)

        stored.replace(make_large_df(1)).compact(beyond=2)
        assert len(stored.superseded_versions()) == 10
        assert_same_rows(stored.read().where("value != 1").collect(), expected)
        assert stored.read().count() == 5002

    def test_table_can_be_read_from_path_alone(self, spark, stored, rows):
        stored.replace(rows(("03", "a", 5)))
        assert_same_rows(
            StoredTable(spark, stored.folder).read().collect(), stored.read().collect()
        )

    def test_reading_missing_table_raises(self, archive):
        with pytest.raises(FileNotFoundError):
            archive.table("nothing").read()


def test_exports_round_trip_and_new_version_replaces_previous(spark, tmp_path):
    schema = "n int, month string, customer string, amount decimal(18,2)"
    amounts = [None, Decimal("0.00"), Decimal("9999999999999999.99")]
    rows = [
        (n, "Mar 24", name, amounts[n % 3])
        for n, name in enumerate(awkward_tables.CUSTOMERS)
    ]
    publisher = ExportPublisher(spark, str(tmp_path))
    publisher.publish(
        spark.createDataFrame([(0, "Feb 24", "earlier", None)], schema), ["month"]
    )
    publisher.publish(spark.createDataFrame(rows, schema), ["month"])
    assert_same_rows(
        publisher.read().collect(),
        [
            (file_format, *row)
            for file_format in ("csv", "json", "parquet")
            for row in rows
        ],
    )

    (csv_path,) = (tmp_path / "csv" / "month=Mar 24").glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        csv_customers = {
            int(row["n"]): row["customer"] for row in csv.DictReader(csv_file)
        }
    assert csv_customers == {n: name or "" for n, _, name, _ in rows}


def test_external_readers_see_only_latest_deposit_export_at_stable_path(
    spark, archive, tmp_path
):
    for payment_rows in ([dict(ts="2024-02-01"), {}], [dict(payment_id=5)]):
        account_payments = [
            payment | {"method": "Customer Account"} for payment in payment_rows
        ]
        data_dir = made_up.write_tables(
            tmp_path / "in",
            pos_orders=[dict(customer_id=7)],
            pos_payments=account_payments,
        )
        export_deposit_files(spark, data_dir, archive.folder)
    export_dir = Path(archive.folder, "handover", "monthly_deposits")
    assert pq.read_table(
        export_dir / "parquet", columns=["payment_id"]
    ).to_pylist() == [{"payment_id": 5}]
    assert set(export_dir.glob("*/month=*")) == {
        export_dir / file_format / "month=Jun 24" for file_format in FORMATS
    }


def test_interrupted_swap_stays_readable_and_recovers_on_next_publish(
    spark, tmp_path, monkeypatch
):
    def move_failing_on_promotion(spark, source: str, target: str) -> None:
        if "_editions" not in target:
            raise InterruptedError
        move(spark, source, target)

    publisher = ExportPublisher(spark, str(tmp_path)).publish(
        spark.range(1), formats=["csv", "json"]
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("tillbook.sources.handover.move", move_failing_on_promotion)
        publisher.publish(spark.range(5, 6), formats=["csv", "json"])
    assert sorted(publisher.read().collect()) == [("csv", 5), ("json", 5)]
    assert publisher.publish(spark.range(9, 10), formats=["json"]).read().collect() == [
        ("json", 9)
    ]
    assert (
        not (tmp_path / "csv").exists()
        and len(list(tmp_path.glob("_editions/*/*"))) == 4
    )


def test_file_is_marked_moved_only_when_match_is_unambiguous(table):
    def make_listing_df(sizes_by_path: dict[str, int]):
        return table(
            "picture_files",
            *(dict(path=path, size_bytes=size) for path, size in sizes_by_path.items()),
        )

    before = {
        "A/same": 1,
        "A/moved": 1,
        "C/moved": 9,
        "A/twin": 1,
        "B/twin": 1,
        "A/resized": 1,
    }
    after = {
        "A/same": 1,
        "B/same": 1,
        "B/moved": 1,
        "C/moved": 1,
        "C/twin": 1,
        "B/resized": 2,
    }
    assert sorted(
        files.diff_listings(make_listing_df(before), make_listing_df(after))
        .drop("modified_at")
        .collect()
    ) == [
        ("A/resized", "removed", None, 1),
        ("A/twin", "removed", None, 1),
        ("B/moved", "moved", "A/moved", 1),
        ("B/resized", "added", None, 2),
        ("B/same", "added", None, 1),
        ("B/twin", "removed", None, 1),
        ("C/moved", "changed", None, 1),
        ("C/twin", "added", None, 1),
    ]
    assert files.diff_listings(make_listing_df({}), make_listing_df({})).collect() == []


def test_flat_directory_listing_is_split_into_tasks_of_at_most_one_page(
    spark, tmp_path, monkeypatch
):
    def report_partition_id_as_size(root: str, path: str) -> list[dict]:
        return [{"size_bytes": TaskContext.get().partitionId()}]

    for i in range(3000):
        (tmp_path / f"{i}.jpg").touch()
    monkeypatch.setattr(files, "describe_file", report_partition_id_as_size)
    listing = files.list_files(spark, str(tmp_path), page=100).collect()
    assert sorted(row.path for row in listing) == sorted(os.listdir(tmp_path))
    assert max(Counter(row.size_bytes for row in listing).values()) == 100


def test_directory_entries_are_batched_lazily(tmp_path):
    for i in range(250):
        (tmp_path / f"{i}.jpg").touch()
    entries = task_files.list_folder_entries(str(tmp_path), "")
    assert (
        len(
            next(
                task_files.iter_record_batches(
                    entries, pa.schema({"path": pa.string()}), most_rows=100
                )
            )
        )
        == 100
    )
    assert len(list(entries)) == 150


def test_remote_filesystem_listing_includes_file_metadata(tmp_path, monkeypatch):
    (tmp_path / "A" / "old").mkdir(parents=True)
    (tmp_path / "A" / "x.jpg").write_bytes(b"ab")
    filesystem = SubTreeFileSystem(str(tmp_path), LocalFileSystem())
    monkeypatch.setattr(
        task_files,
        "open_store",
        lambda path: (filesystem, path.removeprefix("store:/")),
    )
    entries = {
        (entry["path"], entry["is_folder"], entry["size_bytes"])
        for entry in task_files.list_folder_entries("store:", "A/")
    }
    assert entries == {("A/old", True, None), ("A/x.jpg", False, 2)}


def test_classify_responses_assigns_status(table):
    # Synthetic response bodies, most of them deliberately invalid.
    expected = {
        None: "empty",
        " \r\n\t": "empty",
        "<html>": "malformed",
        '{"result": {"records": [1': "malformed",
        '{"result": {"records": []}} and more': "malformed",
        '{"result": {"records": []}}, 0]': "malformed",
        '{"result": {"records": [NaN]}}': "malformed",
        '[{"result": {"records": []}}]': "malformed",
        '{"a":' * 5000: "malformed",
        '{"error": null, "result": {"records": []}}': "error",
        '{"result": []}': "no_records",
        '{"result": 1, "result": {"records": []}}': "ok",
        '\n{"result":\n{"records": [], "error": 1}}\n': "ok",
    }
    classified_df = classify_responses(
        table("erp_responses", *(dict(body=body) for body in expected))
    )
    assert [
        row.status for row in classified_df.orderBy("response_id").collect()
    ] == list(expected.values())


def test_value_exceeding_parser_limits_does_not_affect_other_records(spark, table):
    # Synthetic amounts that exceed each limit of the native parser.
    amounts = [
        "9" * 1001,
        "[" * 1500 + "]" * 1500,
        "0.004" + "9" * 40,
        '1, "amount": 2.5',
        f'7, "{"k" * 60_000}": 1',
    ]
    template = '{"result": {"records": [{"id": 1, "amount": AMOUNT}, {"id": 2, "amount": 0.125}]}}'
    bodies = [template.replace("AMOUNT", amount) for amount in amounts]
    malformed_bodies = [
        bodies[0][:-2] + "}",
        bodies[1].replace("[]", "[,]"),
        bodies[0] + " {}",
        bodies[3].replace("2.5", "NaN"),
    ]
    conf_before = spark.conf.getAll
    responses_df = table(
        "erp_responses",
        *(dict(body=body, model="pos.payment") for body in bodies + malformed_bodies),
    )
    parsed_df = (
        ingest.parse_records(responses_df, models.PAYMENTS)
        .orderBy("response_id", "position")
        .select("amount", "reason")
    )
    first_amounts = [None, None, 0, Decimal("2.5"), 7]
    expected = [
        (amount, None)
        for first_amount in first_amounts
        for amount in (first_amount, Decimal("0.13"))
    ]
    assert parsed_df.collect() == expected + [(None, "malformed")] * len(
        malformed_bodies
    )
    assert spark.conf.getAll == conf_before


def test_response_exceeding_variant_size_limit_yields_all_records(spark):
    record = concat(
        lit('{"id": 1, "note": "'),
        repeat(col("id").cast("string"), 1 << 20),
        lit('"},'),
    )
    body = concat(lit('{"result": ['), repeat(record, 130), lit('{"id": 2}]}'))
    metadata_cols = dict(
        response_id=col("id"),
        fetched_at=localtimestamp(),
        model=lit("any"),
        method=lit("read"),
    )
    responses_df = spark.range(1).withColumns({**metadata_cols, "body": body})
    records_df = records(
        responses_df,
        lambda record_col: [try_variant_get(record_col, "$.id", "int").alias("id")],
    ).orderBy("position")
    assert records_df.select("status", "record_count", "id").collect() == [
        ("ok", 131, 1)
    ] * 130 + [("ok", 131, 2)]


def test_responses_round_trip_through_files(spark, table, tmp_path):
    response_rows = [
        dict(body=body, fetched_at="2024-03-10 02:30:00.000001")
        for body in awkward_tables.MALFORMED_BODIES
    ]
    responses_df = table("erp_responses", *response_rows)
    save_responses(responses_df, str(tmp_path))
    assert_same_rows(
        read_responses(spark, str(tmp_path)).collect(), responses_df.collect()
    )


def test_ingest_keeps_entire_latest_record_and_quarantines_invalid_input(
    table, archive
):
    # Synthetic responses; the last one is deliberately truncated.
    corrected_order = {
        "id": 1,
        "partner_id": False,
        "date_order": "2024-06-01 10:00:00",
    }
    responses_df = table(
        "erp_responses",
        answer(corrected_order, {"id": "2"}, fetched_at="2024-06-02"),
        answer(
            {"id": 1, "partner_id": [7, "Ada"], "amount_total": 600.0},
            fetched_at="2024-06-01",
        ),
        dict(body='{"error": {"message": "session expired"}}'),
        dict(body='{"result": {"rec'),
    )
    for _ in range(2):
        orders_df = ingest.store(responses_df, models.ORDERS, archive).read()
    assert orders_df.collect() == [
        (1, datetime(2024, 6, 1, 10), None, None, None, None, None)
    ]
    assert_same_rows(
        archive.quarantine("orders").read().drop("model").collect(),
        [
            (1, 2, "no_id", '{"id":"2"}'),
            (3, None, "error", '{"error": {"message": "session expired"}}'),
            (4, None, "malformed", '{"result": {"rec'),
        ],
    )


def test_invalid_latest_record_does_not_fall_back_to_older_version(table):
    response_with_duplicate = answer(
        {"id": 1, "amount": 5.0}, {"id": 1, "amount": False}, model="pos.payment"
    )
    ingest_result = ingest.ingest(
        table("erp_responses", response_with_duplicate), models.PAYMENTS
    ).having("amount")
    assert ingest_result.table.isEmpty()
    assert ingest_result.rejects.select("position", "reason").collect() == [
        (2, "no_amount")
    ]
