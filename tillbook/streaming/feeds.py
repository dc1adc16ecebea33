"""Streaming sources that read exported files from landing directories."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, raise_error, xxhash64

from tillbook.folders import CommitLog, literally, size_in_bytes
from tillbook.operators.shaping import require_columns
from tillbook.sources.tables import SCHEMAS, read_table

# Size limit per micro-batch, regardless of backlog. A batch reads whole files and always includes at least one.
BATCH_BYTES = 4 << 30


def read_feed(
    spark: SparkSession,
    folder: str,
    table: str,
    files_per_batch: int | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files in `folder` using the declared schema of `table`.

    Spark would read a missing column as null, so the columns of existing files are validated up front, and
    a row with a null ID in any file fails the stream.
    """
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": batch_bytes}
    )
    stream_df = (
        spark.readStream.schema(SCHEMAS[table])
        .options(**rate_limit)
        .parquet(literally(folder))
    )
    if spark.read.schema(stream_df.schema).parquet(literally(folder)).inputFiles():
        require_columns(spark.read.parquet(literally(folder)), stream_df.columns, table)
    key = stream_df.columns[0]
    return stream_df.withColumn(
        key, coalesce(key, raise_error(f"a row of {table} lacks its {key}"))
    )


def replay(
    spark: SparkSession,
    data_dir: str,
    table: str,
    landing: str,
    batches: int = 3,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Replay an exported table as a stream of at least `batches` micro-batches to backfill a live table.

    Micro-batches read whole files, so a table with too few files is first split, once, into more under `landing`.
    """
    df = read_table(spark, data_dir, table)
    folder = f"{data_dir}/{table}.parquet"
    num_files = len(df.inputFiles())
    if num_files < max(batches, 2):
        folder = f"{landing}/{table}"
        _write_landing_if_changed(df, folder, batches)
        num_files = len(
            spark.read.schema(df.schema).parquet(literally(folder)).inputFiles()
        )
    if size_in_bytes(spark, folder) > batches * batch_bytes:
        return read_feed(spark, folder, table, batch_bytes=batch_bytes)
    return read_feed(spark, folder, table, files_per_batch=max(1, num_files // batches))


def _write_landing_if_changed(df: DataFrame, folder: str, num_files: int) -> None:
    """Append `df` to a landing directory unless its row count and checksum match the latest commit."""
    count, checksum = df.agg(
        F.count("*"), F.sum(xxhash64(*df.columns).cast("decimal(28,0)"))
    ).first()
    commit_log = CommitLog(df.sparkSession, folder)
    fingerprint = {"rows": count, "checksum": str(checksum)}
    if fingerprint not in map(commit_log.details, commit_log.versions()[-1:]):
        df.write.option("maxRecordsPerFile", math.ceil(count / num_files)).parquet(
            folder, mode="append"
        )
        commit_log.record(commit_log.next_version(), fingerprint)
