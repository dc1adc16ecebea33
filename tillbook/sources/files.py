"""List and read plain files on the executors, so that directory contents never pass through the driver."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    split,
    struct,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.folders import exists, qualify_path
from tillbook.operators.joins import lookup_join
from tillbook.operators.shaping import repartition_by_workload, stack
from tillbook.task_files import (
    iter_record_batches,
    describe_file,
    list_folder_entries,
    read_file,
    read_line_blocks,
)
from tillbook.workspace import checkpoint, checkpoint_with_counts

# Maximum number of entries that a task holds in memory at once.
PAGE = 10_000

_FILES = "path string, size_bytes bigint, modified_at timestamp_ntz"
_ENTRIES = f"{_FILES}, is_folder boolean"
_FOLDERS_PER_TASK = 100


def flat_map_rows(
    rows: DataFrame,
    func: Callable[[dict], Iterable[dict]],
    columns: str,
    page: int = PAGE,
) -> DataFrame:
    """Apply `func` to each file or folder row, and emit that row merged with each resulting dict.

    `columns` is the output schema as DDL. Results are streamed, so a task never holds more than `page` of them.
    """
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = (
            row | result
            for batch in batches
            for row in batch.to_pylist()
            for result in func(row)
        )
        return iter_record_batches(output_rows, schema, page)

    return rows.mapInArrow(map_batches, columns)


def list_files(spark: SparkSession, root: str, page: int = PAGE) -> DataFrame:
    """Recursively list the `path`, `size_bytes` and `modified_at` of every file under `root`, without opening any.

    Paths are relative to `root` and not encoded, except that invalid UTF-8 bytes are escaped, as in `\\xe9`. Empty
    files and files that Spark's readers treat as hidden are included. Symlinks are followed, but cycles are not.

    The tree is traversed breadth-first. A task streams a folder's names in pages without requesting metadata. That is
    fetched afterwards in parallel, so one huge folder is distributed as evenly as many small ones.
    """
    if not exists(spark, root):
        raise FileNotFoundError(f"there is no folder {root}")
    base_path = qualify_path(spark, root).rstrip("/")

    is_folder = col("is_folder")
    needs_metadata = ~col("is_folder") & col("size_bytes").isNull()
    level_dfs = []
    folders_df = spark.range(1).select(lit("").alias("path"))
    folder_count = 1
    pending_count = 0
    while folder_count:
        folders_df = repartition_by_workload(
            folders_df, folder_count, _FOLDERS_PER_TASK
        )
        entries_df = flat_map_rows(
            folders_df,
            lambda folder: list_folder_entries(base_path, folder["path"]),
            _ENTRIES,
            page,
        )
        level_df, folder_count, level_pending_count = checkpoint_with_counts(
            entries_df, is_folder, needs_metadata
        )
        folders_df = level_df.where(is_folder).select(
            concat("path", lit("/")).alias("path")
        )
        level_dfs = [*level_dfs, level_df]
        pending_count = pending_count + level_pending_count

    pending_df = repartition_by_workload(
        stack(*level_dfs).where(needs_metadata).select("path"), pending_count, page
    )
    metadata_df = flat_map_rows(
        pending_df, lambda file: describe_file(base_path, file["path"]), _FILES, page
    )
    return checkpoint(
        metadata_df.union(
            stack(*level_dfs).where(~is_folder & ~needs_metadata).drop("is_folder")
        )
    )


def diff_listings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each `path` that differs between two listings and its `change`: `added`, `removed`, `changed` or `moved`.

    A file is `moved`, from `moved_from`, if exactly one removed and one added file share its name, size and
    modification time. Ambiguous matches are reported as removed and added.
    """
    old, new = col("old"), col("new")
    metadata = struct(
        substring_index("path", "/", -1).alias("name"), "size_bytes", "modified_at"
    )
    joined_df = before.select("path", metadata.alias("old")).join(
        after.select("path", metadata.alias("new")), "path", "full"
    )
    change = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("changed")
        .alias("change")
    )
    diff_df = checkpoint(
        joined_df.where(~old.eqNullSafe(new)).select(
            "path", change, coalesce(new, old).alias("file")
        )
    )

    removed_path, added_path = (
        when(col("change") == name, col("path")) for name in ("removed", "added")
    )
    origin = when(
        (count(removed_path) == 1) & (count(added_path) == 1), F.max(removed_path)
    ).alias("origin")
    with_origin_df = lookup_join(
        diff_df, diff_df.groupBy("file").agg(origin).dropna(), ["file"], "left"
    )
    moved_from = when(added_path.isNotNull(), col("origin"))
    return with_origin_df.where(~col("path").eqNullSafe(col("origin"))).select(
        "path",
        when(moved_from.isNotNull(), "moved").otherwise(col("change")).alias("change"),
        moved_from.alias("moved_from"),
        "file.size_bytes",
        "file.modified_at",
    )


def with_content(
    rows: DataFrame,
    path: Column,
    *,
    must_exist: bool = True,
    max_bytes: int | None = None,
) -> DataFrame:
    """Add a `content` column with the bytes of the file at each row's `path`, truncated to `max_bytes` if given.

    If `must_exist` is false, `content` is null for files that cannot be opened.
    """
    with_path_df = rows.withColumn("_file", path)
    columns = f"{rows.schema.toDDL()}, content binary"
    return flat_map_rows(
        with_path_df,
        lambda row: [{"content": read_file(row["_file"], must_exist, max_bytes)}],
        columns,
    )


def explode_file_lines(rows: DataFrame, path: Column) -> DataFrame:
    """Explode each row into one row per `line` of the UTF-8 file at its `path`."""
    with_path_df = rows.withColumn("_file", path)
    columns = f"{rows.schema.toDDL()}, lines binary"
    blocks_df = flat_map_rows(
        with_path_df,
        lambda row: ({"lines": block} for block in read_line_blocks(row["_file"])),
        columns,
    )
    return blocks_df.select(
        *rows.columns, explode(split(col("lines").cast("string"), "\n")).alias("line")
    )
