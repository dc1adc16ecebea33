"""Write web pages to WARC archives with payload deduplication, and read them back.

Tasks stream files through PyArrow filesystems, so archives can be of any size and can be stored on a mounted
directory, HDFS or an object store.
"""

import base64
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    md5,
    octet_length,
    pmod,
    sha1,
    struct,
    substring_index,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.folders import exists, qualify_path
from tillbook.llm.staging import materialize
from tillbook.llm.texts import null_to_empty
from tillbook.llm.warc_records import WarcError, encode_record, read_records
from tillbook.operators.joins import lookup_join
from tillbook.task_files import open_store, write_file_atomically

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_SCHEMA = (
    "path string, offset long, headers map<string,string>, payload binary, error string"
)
_BATCH_BYTES = 4 << 20


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 16 << 20,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per page (`page_id`, `url`, `html`) to `output_dir`, which must not exist yet.

    Among pages with identical payloads of at least `min_revisit_bytes`, the one with the smallest id becomes a
    response record and the rest become revisit records that refer to it. Null ids sort last. The payload is the
    UTF-8 encoded HTML, or empty if null. Rows are deduplicated on the three columns; other columns are ignored.
    Whitespace and control characters in URLs are percent-encoded, and a null URL is written as `about:blank`.
    Empty input writes no archives. Pages are never split, so each must fit in a task's memory.

    Each archive holds about `archive_bytes` before compression. Names and contents are deterministic and writes
    are atomic, so task retries are idempotent. Returns one row per archive with `path` and `n_records`.
    """
    spark = pages.sparkSession
    if exists(spark, output_dir):
        raise FileExistsError(
            f"{output_dir} exists; archives are only written to a new folder"
        )

    payload = null_to_empty("html").cast("binary")
    records = pages.select(
        "page_id", "url", sha1(payload).alias("sha1"), payload.alias("payload")
    )
    records = records.withColumn(
        "record", md5(to_json(struct("page_id", "url", "sha1", xxhash64("payload"))))
    )
    # SHA-1 collisions can be crafted, so the deduplication key includes a second hash.
    content_key = struct(
        "sha1",
        xxhash64("payload").alias("xxh64"),
        octet_length("payload").alias("size"),
    )
    metadata_df = materialize(
        records.select("page_id", "record", content_key.alias("content"))
    )
    n_archives = (
        metadata_df.agg(F.sum(col("content.size") + 500)).first()[0] or 0
    ) // archive_bytes + 1

    # Each revisit marker row sorts directly before its page, so pages are shuffled once and never joined.
    partitioned_df = (
        records.unionByName(
            _find_revisit_records(metadata_df, min_revisit_bytes),
            allowMissingColumns=True,
        )
        .withColumn("archive", pmod(xxhash64("record"), lit(n_archives)))
        .repartition("archive")
        .sortWithinPartitions("archive", "record", col("original").isNull())
    )
    root = qualify_path(spark, output_dir)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for i in range(0, len(batch), 64)
            for row in batch.slice(i, 64).to_pylist()
        )
        for archive_id, archive_rows in groupby(rows, itemgetter("archive")):
            path = f"{root}/pages-{archive_id:08d}.warc.gz"
            members = (
                _encode_page(page_rows, date)
                for _, page_rows in groupby(archive_rows, itemgetter("record"))
            )
            yield pa.record_batch(
                {"path": [path], "n_records": [write_file_atomically(path, members)]}
            )

    return materialize(
        partitioned_df.mapInArrow(write_partition, "path string, n_records long")
    )


def _find_revisit_records(metadata_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return each `record` with a duplicate payload, along with the `original` record that stores the payload."""
    eligible_df = metadata_df.where(col("content.size") >= min_bytes)
    sort_key = struct(col("page_id").isNull().alias("no_id"), "page_id", "record")
    originals = eligible_df.groupBy("content").agg(
        F.min(sort_key)["record"].alias("original"), count("*").alias("copies")
    )
    duplicates = lookup_join(eligible_df, originals.where("copies > 1"), ["content"])
    return duplicates.where("record != original").select("record", "original")


def _encode_page(rows: Iterator[dict], date: str) -> bytes:
    """Encode one page as a WARC record. `rows` yields any revisit markers first, then the page row."""
    original = None
    while (page := next(rows))["original"]:
        original = page["original"]
    size = len(page["payload"])
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{uuid.UUID(page['record'], version=3).urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]",
            lambda match: quote(match[0]),
            page["url"] or "about:blank",
        ),
        "WARC-Profile": original and _REVISIT_PROFILE,
        "WARC-Refers-To": original and f"<{uuid.UUID(original, version=3).urn}>",
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page['sha1'])).decode()}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    return encode_record(
        headers, http_headers if original else http_headers + page["payload"]
    )


def read_warc(archives: DataFrame, strict: bool = True) -> DataFrame:
    """Read the archives listed in the `path` column into one row per record, verifying lengths and digests.

    Returns `path`, `offset`, `record_type`, `record_id`, `refers_to_record`, `page_id`, `url`, `payload_digest`,
    `headers`, `payload` and `error`. Duplicate paths are read once, and empty archives produce no rows.
    If `strict`, a corrupt archive fails the job. Otherwise it produces the records before the error, followed by
    a row with only `path` and `error` set.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for row in _read_archive_rows(path, strict):
                buffer.append(row)
                buffered_bytes += len(row.get("payload", b"")) + 500
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    paths = archives.select("path").dropna().distinct()
    # Set the partition count explicitly: path rows are tiny, so their size says nothing about the work per task.
    n_partitions = min(
        paths.count(),
        int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    headers = col("headers")
    return (
        paths.repartition(max(n_partitions, 1))
        .mapInArrow(read_partition, _RECORD_SCHEMA)
        .select(
            "path",
            "offset",
            headers["warc-type"].alias("record_type"),
            headers["warc-record-id"].alias("record_id"),
            headers["warc-refers-to"].alias("refers_to_record"),
            headers["page-id"].try_cast("long").alias("page_id"),
            headers["warc-target-uri"].alias("url"),
            headers["warc-payload-digest"].alias("payload_digest"),
            "headers",
            "payload",
            "error",
        )
    )


def _read_archive_rows(path: str, strict: bool) -> Iterator[dict]:
    filesystem, fs_path = open_store(path)
    with filesystem.open_input_stream(
        fs_path, compression=None, buffer_size=1 << 20
    ) as stream:
        try:
            yield from (
                {"path": path, **record._asdict()} for record in read_records(stream)
            )
        except WarcError as exc:
            if strict:
                raise WarcError(f"{path}: {exc}") from exc
            yield {"path": path, "error": str(exc)}


def index_pages(records: DataFrame) -> DataFrame:
    """Build an index of the response and revisit records returned by `read_warc`.

    Returns `page_id`, `payload_bytes`, `payload_digest` (without the algorithm prefix), `record_type`, `refers_to`,
    `path` and `offset`. For a revisit, `payload_bytes` and `refers_to` are the size and page id of the response it
    refers to; both are null if that response is missing.
    """
    captures = records.where(col("record_type").isin("response", "revisit"))
    metadata_df = materialize(
        captures.withColumn("size", octet_length("payload").cast("long")).drop(
            "payload", "headers", "url"
        )
    )
    grouped_responses = metadata_df.where("record_type = 'response'").groupBy(
        col("record_id").alias("refers_to_record")
    )
    originals = grouped_responses.agg(
        F.min("page_id").alias("refers_to"), F.min("size").alias("full_size")
    )
    # Responses join on their own id to avoid skew from a null join key.
    keyed_df = metadata_df.withColumn(
        "refers_to_record", coalesce("refers_to_record", "record_id")
    )
    is_revisit = col("record_type") == "revisit"
    return lookup_join(keyed_df, originals, ["refers_to_record"], "left").select(
        "page_id",
        when(is_revisit, col("full_size"))
        .otherwise(col("size"))
        .alias("payload_bytes"),
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        when(is_revisit, col("refers_to")).alias("refers_to"),
        "path",
        "offset",
    )
