"""Versioned Parquet tables with atomic upserts by key.

Spark's overwrite mode deletes before it writes, so a failure in between loses rows, and it cannot clear a
partition that receives no rows. Here every write goes to a new directory and becomes visible once it is
committed. Files from earlier writes are never modified or deleted.
"""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructType

from tillbook.folders import COMPRESSION, CommitLog, literally, size_in_bytes
from tillbook.operators.joins import lookup_join
from tillbook.operators.shaping import stack


class StoredTable:
    """A versioned table under `folder`. Its `key` columns are never null, but a key may have many rows."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = folder
        self.key = list(key)
        self.partition_by = list(partition_by)
        self._commits = CommitLog(spark, folder)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._commits.versions())

    def replace_all(self, df: DataFrame) -> Self:
        """Overwrite the whole table with `df`."""
        return self._write(df, replaces="all")

    def replace(self, df: DataFrame, keys: DataFrame | None = None) -> Self:
        """Upsert `df`, replacing all stored rows with matching keys and leaving the others untouched.

        `keys`, if given, lists all the keys to replace; those with no rows in `df` are deleted.
        """
        if not self.key:
            raise ValueError("a table without a key can only be replaced as a whole")
        if not self.exists():
            return self.replace_all(df)
        return self._write(df, replaces="rows" if keys is None else "keys", keys=keys)

    def read(self) -> DataFrame:
        """Read the table as of the latest commit."""
        live_versions = self._live_versions()
        if not live_versions:
            raise FileNotFoundError(f"no table has been written to {self.folder}")
        return self._current_rows(live_versions)

    def compact(self, beyond: int = 1) -> None:
        """Merge the newer versions into one if more than `beyond` are live. By default, merge all of them.

        An old version is skipped while it is over twice the size of all later versions combined. This limits
        write amplification: small changes to a large table cost writes proportional to the changes, not the table.
        """
        live_versions = self._live_versions()
        if len(live_versions) <= beyond:
            return
        versions_desc, merge_count = list(live_versions), len(live_versions) - (
            beyond // 2 if self.key else 0
        )
        sizes = [
            size_in_bytes(self.spark, self._path("rows", version))
            for version in versions_desc
        ]
        while merge_count < len(live_versions) and sizes[merge_count] <= 2 * sum(
            sizes[:merge_count]
        ):
            merge_count += 1
        versions_to_merge = {
            version: live_versions[version] for version in versions_desc[:merge_count]
        }
        compacted_df = self._current_rows(versions_to_merge).hint(
            "rebalance", *self.partition_by
        )
        if merge_count == len(live_versions):
            self.replace_all(compacted_df)
        else:
            self._write(
                compacted_df,
                replaces="keys",
                keys=self._replaced_keys(versions_to_merge),
                follows=versions_desc[merge_count],
            )

    def superseded_versions(self) -> list[str]:
        """Return the versions that new reads no longer need, for the owner's retention policy to remove."""
        live_versions = self._live_versions()
        return [
            version
            for version in self._commits.versions()
            if version not in live_versions
        ]

    def _current_rows(self, versions: dict[str, dict]) -> DataFrame:
        """Merge the given versions on read, dropping rows whose key is replaced by a later one of them."""
        latest_commit = versions[max(versions)]
        schema = StructType.fromJson(latest_commit["schema"])
        df = self._scan("rows", list(versions), schema)
        if len(versions) > 1:
            is_current = col("_latest").isNull() | (col("_version") >= col("_latest"))
            df = lookup_join(
                df, self._replaced_keys(versions), latest_commit["key"], "left"
            ).where(is_current)
        return df.select(*schema.names)

    def _replaced_keys(self, versions: dict[str, dict]) -> DataFrame:
        """Return each key replaced by the given versions, with the `_latest` version that replaces it."""
        latest_commit = versions[max(versions)]
        schema = StructType.fromJson(latest_commit["schema"])
        key = latest_commit["key"]
        replaced_key_dfs = [
            self._scan(
                part, matching_versions, StructType([schema[name] for name in key])
            ).select(*key, "_version")
            for part in ("rows", "keys")
            if (
                matching_versions := [
                    version
                    for version, metadata in versions.items()
                    if metadata["replaces"] == part
                ]
            )
        ]
        return (
            stack(*replaced_key_dfs)
            .groupBy(*key)
            .agg(F.max("_version").alias("_latest"))
        )

    def _write(
        self,
        df: DataFrame,
        replaces: str,
        keys: DataFrame | None = None,
        follows: str | None = None,
    ) -> Self:
        """Write and commit a new version. If it `follows` an earlier one, it supersedes all versions in between."""
        version = self._commits.next_version()
        df.write.parquet(
            self._path("rows", version),
            partitionBy=self.partition_by,
            compression=COMPRESSION,
        )
        if keys is not None:
            keys.select(*self.key).write.parquet(self._path("keys", version))
        metadata = {
            "replaces": replaces,
            "follows": follows,
            "key": self.key,
            "schema": df.schema.jsonValue(),
        }
        self._commits.record(version, metadata)
        return self

    def _live_versions(self) -> dict[str, dict]:
        """Return the commit metadata of each version that a read needs, newest first."""
        live_versions, follows = {}, None
        for version in reversed(self._commits.versions()):
            if follows and version > follows:
                continue
            live_versions[version] = self._commits.details(version)
            if live_versions[version]["replaces"] == "all":
                break
            follows = live_versions[version].get("follows")
        return live_versions

    def _path(self, part: str, version: str) -> str:
        return f"{self.folder}/{part}/_version={version}"

    def _scan(self, part: str, versions: list[str], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(
            StructType(list(schema)).add("_version", StringType())
        )
        paths = [literally(self._path(part, version)) for version in versions]
        return reader.option("basePath", f"{self.folder}/{part}").parquet(*paths)


class Archive:
    """A job's output directory, holding its saved reports, tables and quarantined input."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(
        self, name: str, key: Sequence[str] = (), partition_by: Sequence[str] = ()
    ) -> StoredTable:
        """Return the table under `tables/<name>`."""
        return StoredTable(
            self.spark, f"{self.folder}/tables/{name}", key, partition_by
        )

    def reports(self, kind: str) -> StoredTable:
        """Return the table for one kind of report, partitioned by month and keyed by month and report name.

        The name is not a partition column, so it can have any length and contain any character,
        and a million small reports do not become a million small files.
        """
        return StoredTable(
            self.spark, f"{self.folder}/reports/{kind}", ["month", "report"], ["month"]
        )

    def file_report(
        self, kind: str, df: DataFrame, month: Column, name: Column
    ) -> DataFrame:
        """Save a report with no `request_id` under a constant month and name, and return the stored rows."""
        label_columns = {
            "month": month,
            "report": name,
            "request_id": lit(None).cast("bigint"),
        }
        table = self.reports(kind).replace(
            df.withColumns(label_columns),
            keys=self.spark.range(1).withColumns(label_columns),
        )
        return (
            table.read()
            .where((col("month") == month) & (col("report") == name))
            .select(*df.columns)
        )

    def quarantine(self, name: str) -> StoredTable:
        """Return the table of rejected input under `quarantine/<name>`."""
        return StoredTable(self.spark, f"{self.folder}/quarantine/{name}")
