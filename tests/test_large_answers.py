"""Test that responses are parsed once, and large ones in parallel. All bodies are synthetic; many are deliberately malformed."""

import json
import os
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import length, spark_partition_id, substring_index, to_json
from pyspark.sql.classic.dataframe import DataFrame

from tests import awkward_tables, made_up
from tests.comparing import assert_same_rows
from tests.test_queries_against_sql import get_physical_plan
from tillbook.plans import extracts, responses
from tillbook.sources import answer_files, ingest, json_ranges, models
from tillbook.sources.answer_files import AnswerFileStore
from tillbook.sources.files import list_files
from tillbook.sources.responses import records
from tillbook.workspace import discarding_checkpoints

TRICKY_TEXTS = [
    '"',
    "\\",
    '\\"',
    "\\" * 40,
    "],[",
    '"},{"',
    '{"result": [',
    "é😀",
    ",",
    "\n",
    "",
]
EDGE_CASE_BODIES = [
    '{"result": {"records": [{"id": 1, "id": 2}, {"amount": 0.0049999999999999999999999999999999999999999}]}}',
    '{"result": {"records": [1, 2]}, "result": {"records": [3], "records": [4, 5, 6]}}',
    '{"error": {"message": "no [access], é", "data": [1, [2]]}, "result": {"records": [1]}}',
    *(
        '{"result": {"records": [%s]}}' % elements
        for elements in (" " * 30, "1,", ",1", "1,,2", "1 2", "1}, {2", "1], [2")
    ),
    '{"result": {"records": [1, 2], "other": [3, NaN]}}',
    " " * 50,
]


def generate_response_bodies(count: int) -> list[str]:
    """Generate JSON bodies with quotes, escapes and brackets, applying a random single-character edit to every second one."""
    rng = random.Random(0)

    def generate_value(depth: int):
        children = (
            [generate_value(depth - 1) for _ in range(rng.randrange(4))]
            if depth
            else []
        )
        return rng.choice(
            [
                rng.choice(TRICKY_TEXTS),
                1.5,
                None,
                children,
                dict(zip(TRICKY_TEXTS, children)),
            ]
        )

    def generate_body(is_corrupted: bool) -> str:
        result = {
            "before": generate_value(2),
            "records": [generate_value(3) for _ in range(rng.randrange(9))],
            "after": generate_value(2),
        }
        text = json.dumps(
            {"id": generate_value(2), "result": result},
            indent=rng.choice([None, 1]),
            ensure_ascii=False,
        )
        offset = rng.randrange(len(text))
        return (
            text[:offset]
            + rng.choice(["", *'"[]{},\\'])
            + text[offset + rng.randrange(2) :]
            if is_corrupted
            else text
        )

    return [generate_body(i % 2 == 1) for i in range(count)]


def make_payments_response(*ids, method: str = "Cash") -> str:
    payments = [
        {"id": payment_id, "payment_method_id": [1, method], "amount": 2.675}
        for payment_id in ids
    ]
    return json.dumps({"result": {"records": payments}}, ensure_ascii=False)


@pytest.mark.parametrize("range_bytes", [5, 23])
def test_byte_range_parsing_matches_whole_body_parsing(table, range_bytes):
    def parse_rows(*range_args: int) -> list:
        return records(
            responses_df, lambda record: [to_json(record).alias("json")], *range_args
        ).collect()

    bodies = [
        *generate_response_bodies(120),
        *EDGE_CASE_BODIES,
        *awkward_tables.MALFORMED_BODIES,
    ]
    read_responses = [
        dict(body=body, method="read")
        for body in ('{"result": [{"id": 1}, [2], "3"]}', make_payments_response(1))
    ]
    responses_df = table(
        "erp_responses", *(dict(body=body) for body in bodies), *read_responses
    )
    expected = parse_rows()
    assert {row.status for row in expected} == {
        "ok",
        "empty",
        "malformed",
        "error",
        "no_records",
    }
    assert_same_rows(parse_rows(range_bytes), expected)


def test_large_response_is_parsed_across_all_cores(table):
    responses_df = table(
        "erp_responses", dict(body=make_payments_response(*range(3000)))
    )
    parsed_df = records(
        responses_df,
        lambda record: [
            *models.PAYMENTS.columns(record),
            spark_partition_id().alias("task"),
        ],
        4096,
    )
    rows = parsed_df.collect()
    assert sorted((row.position, row.payment_id) for row in rows) == list(
        enumerate(range(3000), start=1)
    )
    assert len({row.task for row in rows}) == 8


@pytest.mark.parametrize(
    "query",
    [extracts.ingest_errors, extracts.ingest_records, responses.ingest_payments],
)
def test_small_responses_are_scanned_and_parsed_once_without_python_udfs(
    spark, small_dir, monkeypatch, query
):
    plans, original_write = [], DataFrame.write.fget
    monkeypatch.setattr(
        DataFrame,
        "write",
        property(lambda df: plans.append(get_physical_plan(df)) or original_write(df)),
    )
    result = query(spark, small_dir)
    all_plans = "\n".join([*plans, get_physical_plan(result)])
    scans = [
        line
        for line in all_plans.splitlines()
        if "FileScan" in line and "body#" in line
    ]
    assert (
        len(scans) == all_plans.count(".parseJson(") == 1 and "Arrow" not in all_plans
    )


def test_parsed_values_are_independent_of_sibling_fields(table):
    deeply_nested = json.loads("[" * 300 + "]" * 300)
    long_name = "é" * 2_700_000
    longer_name = "x" * 21_000_000
    nested_body = json.dumps(
        {
            "result": {
                "records": [{"deep": deeply_nested, "k" * 30_000: 1, "amount": 2.675}]
            }
        }
    )
    bodies = [
        nested_body,
        make_payments_response(1, method=long_name),
        make_payments_response(2, method=longer_name),
    ]
    bodies += [body.replace("2.675", "2.675" + "0" * 20) for body in bodies]
    responses_df = table(
        "erp_responses", *(dict(body=body, model="pos.payment") for body in bodies)
    )
    parsed_df = ingest.parse_records(responses_df, models.PAYMENTS).orderBy(
        "response_id"
    )
    rows = parsed_df.select(length("method"), "amount", "reason", "raw").collect()
    assert rows[:3] == rows[3:] and json.loads(rows[3].raw)["deep"] == deeply_nested
    assert [row[:2] for row in rows[1:3]] == [
        (len(name), Decimal("2.68")) for name in (long_name, longer_name)
    ]


class TestAnswerFiles:
    @pytest.fixture
    def folder(self, tmp_path):
        (folder := tmp_path / "answers [1] 50%" / "pos.payment").mkdir(parents=True)
        return folder

    def test_loads_files_of_any_size_and_excludes_records_of_failed_files(
        self, archive, folder
    ):
        large_body = make_payments_response(*range(10, 200), method='é "]').encode()
        files = {
            "small.json": make_payments_response(1, 1, None).encode(),
            "2024/large.json": large_body,
            "_none.json": make_payments_response().encode(),
            "empty.json": b"",
            "cut off.json": large_body[:-400],
            "latin.json": large_body.decode().encode("latin-1"),
            "expired.json": b'{"error": {"message": "expired"}}',
            ".small.json.crc": b"crc",
        }
        for name, content in files.items():
            (folder / name).parent.mkdir(exist_ok=True)
            (folder / name).write_bytes(content)
        store = AnswerFileStore(archive, models.PAYMENTS).load(
            str(folder), range_bytes=500
        )

        assert (records_df := store.records.read()).columns == [
            "file_name",
            "position",
            *models.PAYMENTS.fields,
        ]
        small_rows = [
            ("small.json", position, key, "Cash")
            for position, key in enumerate([1, 1, None], start=1)
        ]
        expected = small_rows + [
            ("2024/large.json", key - 9, key, 'é "]') for key in range(10, 200)
        ]
        assert_same_rows(
            records_df.select(
                "file_name", "position", "payment_id", "method"
            ).collect(),
            expected,
        )
        failed = {
            row.file_name: (row.status, row.error_message)
            for row in store.failed.read().collect()
        }
        malformed = dict.fromkeys(["cut off.json", "latin.json"], ("malformed", None))
        assert failed == {
            "empty.json": ("empty", None),
            "expired.json": ("error", "expired"),
            **malformed,
        }
        assert store.files.read().count() == 7

    def test_incremental_load_reads_only_new_and_modified_files(self, archive, folder):
        def write_file(name: str, body: str, day: int) -> None:
            (folder / name).write_text(body)
            os.utime(folder / name, (0, day * 86_400))

        write_file("a.json", make_payments_response(1, 2), day=1)
        write_file("b.json", make_payments_response(2, 3)[:-3], day=2)
        store = AnswerFileStore(archive, models.PAYMENTS).load(str(folder))
        # Size and mtime are unchanged, so the new content is only picked up if the file is re-read.
        write_file("a.json", make_payments_response(8, 9), day=1)
        write_file("b.json", make_payments_response(2, 3, method="POS"), day=3)
        store.load(str(folder)).load(str(folder))
        assert store.records.read().count() == 4 and store.failed.read().isEmpty()
        assert sorted(store.latest().select("payment_id", "method").collect()) == [
            (1, "Cash"),
            (2, "POS"),
            (3, "POS"),
        ]

    def test_loads_compressed_files_and_cleans_up_temp_files(
        self, spark, archive, folder
    ):
        ids = {"small": range(2), "large": range(10, 200)}
        expected = []
        for extension, codec in {
            "gz": "gzip",
            "zst": "zstd",
            "bz2": "bz2",
            "lz4": "lz4",
        }.items():
            for name, keys in ids.items():
                with pa.output_stream(
                    folder / f"{name}.json.{extension}", compression=codec
                ) as stream:
                    stream.write(make_payments_response(*keys, method='é "]').encode())
                expected += [
                    (f"{name}.json.{extension}", position, key, 'é "]')
                    for position, key in enumerate(keys, start=1)
                ]
            (folder / f"cut off.json.{extension}").write_bytes(
                (folder / f"large.json.{extension}").read_bytes()[:-3]
            )

        checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
        paths_before = set(checkpoint_dir.glob("*/*"))
        with discarding_checkpoints(spark):
            store = AnswerFileStore(archive, models.PAYMENTS).load(
                str(folder), range_bytes=2000
            )
        assert set(checkpoint_dir.glob("*/*")) == paths_before
        records_df = store.records.read().select(
            "file_name", "position", "payment_id", "method"
        )
        assert_same_rows(records_df.collect(), expected)
        failed_df = store.failed.read().select(
            substring_index("file_name", ".", 1), "status"
        )
        assert failed_df.collect() == [("cut off", "unreadable")] * 4

    def test_unreadable_file_does_not_abort_load_and_is_retried(
        self, spark, archive, folder, monkeypatch
    ):
        bodies = {
            "a.json": make_payments_response(1),
            "b.json": make_payments_response(2),
            "c.json": make_payments_response(*range(3, 99)),
        }
        for name, body in bodies.items():
            (folder / name).write_text(body)
        file_listing = list_files(spark, str(folder))
        monkeypatch.setattr(answer_files, "list_files", lambda *_: file_listing)
        # Point the first load at a directory that contains only one of the listed files.
        (folder.parent / "a.json").write_text(bodies["a.json"])
        store = AnswerFileStore(archive, models.PAYMENTS).load(
            str(folder.parent), range_bytes=500
        )
        failed = sorted(store.failed.read().select("file_name", "status").collect())
        assert (
            failed == [("b.json", "unreadable"), ("c.json", "unreadable")]
            and store.records.read().count() == 1
        )
        store.load(str(folder))
        assert store.failed.read().isEmpty() and store.records.read().count() == 98

    def test_oversized_record_fails_only_its_own_file(
        self, archive, folder, monkeypatch
    ):
        monkeypatch.setattr(json_ranges, "LONGEST_PIECE", 1000)
        (folder / "long.json").write_text(
            make_payments_response(1, 2, method="x" * 200_000)
        )
        (folder / "fine.json").write_text(made_up.answer({"id": 3})["body"])
        store = AnswerFileStore(archive, models.PAYMENTS).load(
            str(folder), range_bytes=50_000
        )
        assert store.failed.read().select("file_name", "status").collect() == [
            ("long.json", "too_large")
        ]
        assert store.latest().select("payment_id").collect() == [(3,)]
