"""Test WARC reading and writing. The pages and corrupt archives used here are synthetic."""

import base64
import gzip
import hashlib
import io
import random

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tillbook.llm import queries, queries_sql
from tillbook.llm.warc import index_pages, read_warc, write_warc
from tillbook.llm.warc_records import WarcError, digest, encode_record, read_records

PAGES_SCHEMA = "page_id long, url string, html string, payload string, record string, archive string"
SAMPLE_RECORD = encode_record(
    {"WARC-Type": "resource", "WARC-Payload-Digest": digest(b"hello")}, b"hello"
)


def make_pages_df(spark, rows):
    return spark.createDataFrame([(*row, "x", "y", "z") for row in rows], PAGES_SCHEMA)


def make_tampered_record(old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(SAMPLE_RECORD).replace(old, new))


def test_blocks_are_framed_by_length_regardless_of_content():
    blocks = [
        b"",
        b"\r\n\r\nWARC/1.1\r\n\r\n",
        SAMPLE_RECORD,
        bytes(5 << 20),
        random.Random(0).randbytes(200_000),
    ]
    members = [encode_record({"WARC-Type": "resource"}, block) for block in blocks]
    records = list(read_records(io.BytesIO(b"".join(members))))
    assert [record.payload for record in records] == blocks
    assert [record.offset for record in records] == [
        len(b"".join(members[:i])) for i in range(len(blocks))
    ]


@pytest.mark.parametrize(
    ("damaged", "fault"),
    [
        (SAMPLE_RECORD[:-3], "ends inside"),
        (SAMPLE_RECORD[:-8] + bytes(8), "incorrect data check"),
        (b"not gzip", "incorrect header"),
        (make_tampered_record(b"hello", b"jello"), "block-digest does not match"),
        (
            make_tampered_record(b"Payload-Digest: sha1:V", b"Payload-Digest: sha1:A"),
            "payload-digest does not match",
        ),
        (make_tampered_record(b"Length: 5", b"Length: 4"), "not as long"),
        (make_tampered_record(b"Length: 5", b"Length: 6"), "not as long"),
        (make_tampered_record(b"Length: 5", b"Length: five"), "no number"),
        (make_tampered_record(b"WARC/1.1", b"HTTP/1.1"), "no WARC record"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_record_raises_error_with_offset(damaged, fault):
    with pytest.raises(WarcError, match=f"at byte {len(SAMPLE_RECORD)}: .*{fault}"):
        list(read_records(io.BytesIO(SAMPLE_RECORD + damaged)))


def test_edge_case_pages_round_trip_across_multiple_archives(spark, tmp_path):
    bodies = [*EDGE_CASE_TEXTS[1:], "a\r\n\r\nb", generate_text(1, 100_000)]
    rows = [(10 + i, f"https://example.org/{i}", body) for i, body in enumerate(bodies)]
    rows += [
        rows[3],
        (None, None, "one"),
        (50, "https://example.org/a b\r\nX: y", None),
        (51, "u", bodies[-1]),
    ]
    output_dir = tmp_path / "crawl [1] 50%"
    archives_df = write_warc(
        make_pages_df(spark, rows), str(output_dir), archive_bytes=200_000
    )
    assert (
        1
        < archives_df.count()
        == len(list(output_dir.iterdir()))
        == len(list(output_dir.glob("*.warc.gz")))
    )
    stdlib_decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in output_dir.iterdir()
    )
    assert stdlib_decompressed.count(b"WARC-Record-ID") == len(rows) - 1

    records = {
        row.page_id: row for row in read_warc(archives_df.union(archives_df)).collect()
    }
    assert [records[10 + i].payload.decode() for i in range(len(bodies))] == bodies
    assert (records[50].url, records[None].url) == (
        "https://example.org/a%20b%0D%0AX:%20y",
        "about:blank",
    )
    revisits = (
        index_pages(read_warc(archives_df)).where("record_type = 'revisit'").collect()
    )
    expected = {(None, 12, 3), (50, 10, 0), (51, 18, len(bodies[-1]))}
    assert {
        (row.page_id, row.refers_to, row.payload_bytes) for row in revisits
    } == expected
    assert records[51].payload == b""


def test_index_matches_python_reference(spark, tmp_path):
    rng = random.Random(0)
    pages = dict(
        zip(
            rng.sample(range(-50, 500), 120),
            rng.choices([*EDGE_CASE_TEXTS, *map(str, range(40))], k=120),
        )
    )
    expected = []
    for page_id, html in sorted(pages.items()):
        payload = (html or "").encode()
        first_id = min(key for key in pages if (pages[key] or "") == (html or ""))
        type_and_ref = (
            ("response", None) if page_id == first_id else ("revisit", first_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    archives_df = write_warc(
        make_pages_df(spark, [(key, "u", html) for key, html in pages.items()]),
        str(tmp_path / "new"),
    )
    assert (
        sorted(index_pages(read_warc(archives_df)).drop("path", "offset").collect())
        == expected
    )


def test_payloads_below_revisit_threshold_are_not_deduplicated(spark, tmp_path):
    pages_df = make_pages_df(
        spark, [(1, "u", "abc"), (2, "u", "abc"), (4, "u", "abcd"), (3, "u", "abcd")]
    )
    index_df = index_pages(
        read_warc(write_warc(pages_df, str(tmp_path / "new"), min_revisit_bytes=4))
    )
    assert {row.page_id: row.refers_to for row in index_df.collect()} == {
        1: None,
        2: None,
        3: None,
        4: 3,
    }


def test_non_strict_read_keeps_records_before_corruption(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(SAMPLE_RECORD + SAMPLE_RECORD[:20])
    rows = read_warc(
        spark.createDataFrame([(str(tmp_path / "cut.warc.gz"),)], "path string"),
        strict=False,
    ).collect()
    assert [(row.payload, bool(row.error)) for row in rows] == [
        (b"hello", False),
        (None, True),
    ]


def test_empty_input_returns_no_rows_and_existing_directory_raises_error(
    spark, tmp_path
):
    assert (
        index_pages(
            read_warc(write_warc(make_pages_df(spark, []), str(tmp_path / "new")))
        ).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_warc(make_pages_df(spark, []), str(tmp_path))


def test_query_matches_reference_sql(spark, small_dir, sql_rows):
    assert sorted(queries.warc_round_trip(spark, small_dir).collect()) == sql_rows(
        queries_sql.WARC_ROUND_TRIP
    )
