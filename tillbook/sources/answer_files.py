"""Load raw ERP responses, stored as one JSON file each, of any size and optionally compressed."""

from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, lit, when

from tillbook.folders import qualify_path
from tillbook.operators.shaping import repartition_by_workload, top_row_per_key, stack
from tillbook.sources.bodies import FieldExtractor, parse_bodies
from tillbook.sources.files import flat_map_rows, list_files
from tillbook.sources.large_answers import MIN_RANGES, RANGE_BYTES, read_in_ranges
from tillbook.sources.models import Model
from tillbook.sources.store import Archive, StoredTable
from tillbook.task_files import PACKED, read_or_locate
from tillbook.workspace import checkpoint_with_counts, new_scratch_dir

UNREADABLE = "unreadable"

_FILE = ["file_name", "size_bytes", "modified_at"]
# Temporary, checksum and marker files that delivery tools write alongside the data.
_NO_ANSWER = r"(\A|/)(\.|_SUCCESS\z|_temporary/)"
_BYTES_PER_TASK = 64 << 20
# Opening a file costs about as much as reading this many bytes.
_BYTES_PER_OPENING = 64 << 10
# Estimated compression ratio, used only to size tasks.
_UNPACKED_PER_BYTE = 10


def read_answer_files(
    files: DataFrame,
    folder: str,
    fields: FieldExtractor,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Apply `parse_bodies` to the listed files (`file_name`, `size_bytes`, `call`), splitting large ones across tasks.

    Compressed files are decompressed. A file that cannot be opened or decompressed gets the extra status `unreadable`.
    """
    contents_df = _opened(files, folder, MIN_RANGES * range_bytes)
    parsed_df = parse_bodies(contents_df, fields)
    is_large = col("_path").isNotNull()
    status = when(col("_is_read"), col("status")).otherwise(UNREADABLE)
    small_df = (
        parsed_df.where(~is_large)
        .withColumn("status", status)
        .drop("_path", "size_bytes", "_is_read")
    )
    large_df, large_count = checkpoint_with_counts(
        parsed_df.where(is_large).select(*files.columns, "_path"), is_large
    )
    return (
        stack(small_df, read_in_ranges(large_df, fields, range_bytes))
        if large_count
        else small_df
    )


def _opened(files: DataFrame, folder: str, max_bytes: int) -> DataFrame:
    """Add each file's `body`, or a `_path` for range reads if the body would exceed `max_bytes`."""
    root = qualify_path(files.sparkSession, folder).rstrip("/")
    scratch_dir = new_scratch_dir(files.sparkSession)
    size = col("size_bytes")
    is_compressed = reduce(or_, map(col("file_name").endswith, PACKED))
    cost = (
        when(is_compressed, size * _UNPACKED_PER_BYTE)
        .when(size <= max_bytes, size)
        .otherwise(0)
        + _BYTES_PER_OPENING
    )
    file_count, mean_cost = files.agg(count("*"), avg(cost)).first()
    contents_df = flat_map_rows(
        repartition_by_workload(
            files, file_count, int(_BYTES_PER_TASK // (mean_cost or 1)) + 1
        ),
        lambda file: [
            read_or_locate(f"{root}/{file['file_name']}", max_bytes, scratch_dir)
        ],
        f"{files.schema.toDDL()}, location string, content binary",
    )
    content = col("content")
    new_columns = {
        "_path": col("location"),
        "_is_read": content.isNotNull(),
        "body": content.cast("string"),
    }
    return contents_df.withColumns(new_columns).drop("location", "content")


@dataclass(frozen=True)
class AnswerFileStore:
    """Archive tables holding the typed records loaded from one model's response files."""

    archive: Archive
    model: Model

    @property
    def records(self) -> StoredTable:
        """All records with their `file_name` and `position`, including duplicates and records without an id."""
        return self.archive.table(f"fetched_{self.model.table}", key=["file_name"])

    @property
    def files(self) -> StoredTable:
        """Each file's metadata at load time, with its `status`, `error_message` and `record_count`."""
        return self.archive.table(
            f"fetched_{self.model.table}_files", key=["file_name"]
        )

    @property
    def failed(self) -> StoredTable:
        """Files whose status is not `ok`. They contribute no records and are left in place."""
        return self.archive.quarantine(f"fetched_{self.model.table}_files")

    def load(self, folder: str, range_bytes: int = RANGE_BYTES) -> Self:
        """Incrementally load new and modified files under `folder`. Records from deleted files are retained.

        A file is marked as loaded only after its records are stored, and reloading replaces them, so the next run
        completes an interrupted load. A file with a record too big for Spark fails as `too_large`. Files that were
        `unreadable` are retried on every load, since the failure may have been transient.
        """
        listing_df = list_files(self.archive.spark, folder).withColumnRenamed(
            "path", "file_name"
        )
        pending_df = listing_df.where(~col("file_name").rlike(_NO_ANSWER))
        is_first_load = not self.files.exists()
        if not is_first_load:
            pending_df = pending_df.join(
                self.files.read().where(col("status") != UNREADABLE), _FILE, "left_anti"
            )
        if is_first_load or not pending_df.isEmpty():
            self._store(pending_df, folder, range_bytes)
        self.failed.replace_all(self.files.read().where(col("status") != "ok"))
        return self

    def latest(self) -> DataFrame:
        """Return the full record for each id from the newest file containing it. Ties go to the greatest file name."""
        records_df = self.records.read()
        if self.model.key is None:
            return records_df
        timestamped_df = records_df.dropna(subset=[self.model.key]).join(
            self.files.read().select(*_FILE), "file_name"
        )
        latest_df = top_row_per_key(
            timestamped_df, [self.model.key], ["modified_at", "file_name", "position"]
        )
        return latest_df.select(*self.model.fields)

    def _store(self, pending_df: DataFrame, folder: str, range_bytes: int) -> None:
        files = pending_df.select(
            "file_name", "size_bytes", lit(self.model.method).alias("call")
        )
        parsed_df = read_answer_files(
            files,
            folder,
            lambda record: [
                record.isNull().alias("_is_lost"),
                *self.model.columns(record),
            ],
            range_bytes,
        )
        is_oversized = col("position").isNotNull() & col("_is_lost")
        too_large_df = (
            parsed_df.where(is_oversized)
            .select("file_name", lit("too_large").alias("status"))
            .distinct()
        )
        if not too_large_df.isEmpty():
            parsed_df = stack(
                parsed_df.join(too_large_df, "file_name", "left_anti"), too_large_df
            )
        records_df = parsed_df.where(col("position").isNotNull()).select(
            "file_name", "position", *self.model.fields
        )
        self.records.replace(records_df, keys=pending_df)
        file_status_df = parsed_df.where(coalesce("position", lit(1)) == 1).join(
            pending_df, "file_name"
        )
        self.files.replace(
            file_status_df.select(*_FILE, "status", "error_message", "record_count")
        )
