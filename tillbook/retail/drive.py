"""Transformations over the cloud drive's flat listing of files and folders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, regexp_count, when

from tillbook.functions import paths
from tillbook.operators.graphs import resolve_root_paths
from tillbook.operators.joins import lookup_join
from tillbook.operators.shaping import top_row_per_key, deduplicate


def list_folder_contents(drive: DataFrame, folder_names: DataFrame) -> DataFrame:
    """Return the direct children, including trashed ones, of the non-trashed folders in `folder_names`.

    `folder_names` must be a single column of distinct names. Folders with the same name are merged regardless
    of location, and each child gets that name as `folder`.
    """
    active_folders = deduplicate(
        drive.where(col("is_folder") & ~col("trashed")), "file_id", "name"
    ).toDF("parent_id", "folder")
    selected_folders = lookup_join(
        active_folders, folder_names.toDF("folder"), ["folder"], "left_semi"
    )
    return lookup_join(drive.distinct(), selected_folders, ["parent_id"])


def build_link_index(drive: DataFrame, categories: DataFrame) -> DataFrame:
    """Return one `url` per category folder and file stem, keeping the entry with the highest `file_id`."""
    children = list_folder_contents(drive, categories)
    stems = children.select(
        "folder", paths.stem(col("name")).alias("stem"), "file_id", "url"
    )
    return top_row_per_key(stems, ["folder", "stem"], ["file_id"])


def build_sync_plan(files: DataFrame, drive: DataFrame) -> DataFrame:
    """Compare top-level local folders with the drive and return the files that are out of sync.

    `action` is `upload` (local only), `remote_only` or `differs` (size mismatch).
    """
    path = col("path")
    file_keys = ["folder", "file_name"]
    local_files = files.where(regexp_count(path, lit("/")) == 1).select(
        paths.folder(path).alias("folder"),
        paths.file_name(path).alias("file_name"),
        col("size_bytes").alias("local_bytes"),
    )
    remote_entries = list_folder_contents(
        drive, local_files.select("folder").distinct()
    ).where(~col("is_folder") & ~col("trashed"))
    remote_files = top_row_per_key(
        remote_entries.select(
            "folder",
            col("name").alias("file_name"),
            "file_id",
            col("size_bytes").alias("remote_bytes"),
        ),
        file_keys,
        ["file_id"],
    )
    action = (
        when(col("file_id").isNull(), "upload")
        .when(col("local_bytes").isNull(), "remote_only")
        .when(~col("local_bytes").eqNullSafe(col("remote_bytes")), "differs")
    )
    joined = local_files.join(remote_files, file_keys, "full")
    return joined.select(
        *file_keys, action.alias("action"), "local_bytes", "file_id", "remote_bytes"
    ).where(col("action").isNotNull())


def resolve_full_paths(drive: DataFrame) -> DataFrame:
    """Resolve each entry's root, depth and full path, and whether it or any ancestor is in the trash."""
    entries = deduplicate(drive, "file_id", "parent_id", "name", "trashed").toDF(
        "id", "parent", "name", "flagged"
    )
    return resolve_root_paths(entries).toDF(
        "file_id", "root_id", "depth", "full_path", "in_trash"
    )
