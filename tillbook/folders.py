"""Path utilities and a commit log for any Hadoop-compatible file system."""

import json
import re
import uuid

from pyspark.sql import SparkSession

# Compression codec for stored tables and checkpoints, which contain highly repetitive strings.
COMPRESSION = "zstd"


def literally(path: str) -> str:
    """Escape glob characters such as `*`, `[` and `{` so Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path including its file system scheme, as Spark reports it."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing directory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_entry_names(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's entry names, or an empty list if it is missing. Intended for small directories."""
    fs, hadoop_path = get_fs_and_path(spark, directory)
    return (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def has_other_entries(spark: SparkSession, directory: str, prefix: str) -> bool:
    """Return whether a directory has any non-hidden entry whose name does not start with `prefix`."""
    return any(
        not name.startswith((prefix, "_", "."))
        for name in list_entry_names(spark, directory)
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to `target`, which must not already exist."""
    fs, target_path = get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        get_fs_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"could not move {source} to {target}")


class CommitLog:
    """Log of committed writes to a directory, stored as one small JSON file per version under `_commits`.

    A writer writes its data under a new version name, then commits that version. Readers use only
    committed versions, so they never see a partial write. Assumes a single writer at a time.
    """

    def __init__(self, spark: SparkSession, directory: str):
        self._files, self._folder = get_fs_and_path(spark, f"{directory}/_commits")

    def _file(self, name: str):
        return self._folder.suffix(f"/{name}")

    def versions(self) -> list[str]:
        """Return the committed versions, oldest first."""
        if not self._files.exists(self._folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._folder)
        )
        return sorted(
            name.removesuffix(".json") for name in names if name.endswith(".json")
        )

    def next_version(self) -> str:
        """Return a version name that sorts after all committed versions and does not collide with aborted writes."""
        sequence_number = (
            max(
                (int(version.partition("-")[0]) for version in self.versions()),
                default=0,
            )
            + 1
        )
        return f"{sequence_number:010d}-{uuid.uuid4().hex[:8]}"

    def record(self, version: str, metadata: dict) -> None:
        """Commit a version atomically, making it visible to readers."""
        temp_path = self._file(f"{version}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(metadata).encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._file(f"{version}.json")):
            raise OSError(f"could not record version {version} in {self._folder}")

    def details(self, version: str) -> dict:
        """Return the metadata committed with a version."""
        stream = self._files.open(self._file(f"{version}.json"))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
