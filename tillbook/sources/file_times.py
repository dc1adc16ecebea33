"""Per-file min/max timestamp index for raw exports, used to skip files outside a period.

Spark cannot push down `timestamp_ntz` filters to Parquet, and raw exports are not partitioned by day. Their files are
still roughly clustered by time, because each holds one delivery. The index never modifies them and is purely a read
optimization: a file whose path, size and modification time are not indexed is always read.

It also records each file's latest arrival time, so jobs that handle late-arriving rows can skip files that have none.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exists, lit

from tillbook.folders import literally
from tillbook.functions.times import timestamp_lit
from tillbook.operators.shaping import stack
from tillbook.settings import Period
from tillbook.sources.store import StoredTable

_FILE_KEY = ["file_path", "file_size", "file_modification_time"]
_FILE_METADATA_COLUMNS = [f"_metadata.{name}" for name in _FILE_KEY]


def is_outside_periods(periods: Sequence[Period]) -> Column:
    """Return whether an indexed file overlaps none of the periods (bounds inclusive)."""
    bounds = lit([[str(period.start), str(period.end)] for period in periods]).cast(
        "array<array<timestamp_ntz>>"
    )
    return ~exists(
        bounds,
        lambda period: (col("last_ts") >= period[0]) & (col("first_ts") <= period[1]),
    )


def is_complete_before(cutoff: datetime) -> Column:
    """Return whether every row of an indexed file arrived before `cutoff`."""
    return col("last_arrival") < timestamp_lit(cutoff)


class FileTimeIndex:
    """Data-skipping index for `<data_dir>/<name>.parquet`, stored in `<data_dir>/_file_times`."""

    def __init__(self, spark: SparkSession, data_dir: str, name: str):
        self.spark = spark
        self.folder = f"{data_dir}/{name}.parquet"
        self.table = StoredTable(spark, f"{data_dir}/_file_times/{name}")

    def refresh(self) -> None:
        """Index new and modified files, and drop the entries for deleted files."""
        if self.table.exists():
            listing_df = self._listing()
            index_df = self._known()
            retained_dfs = [index_df.join(listing_df, _FILE_KEY, "left_semi")]
            unindexed_df = self._open(listing_df.join(index_df, _FILE_KEY, "left_anti"))
        else:
            retained_dfs = []
            unindexed_df = self.spark.read.parquet(literally(self.folder))
        self.table.replace_all(
            stack(*retained_dfs)
            if unindexed_df is None
            else stack(*retained_dfs, _aggregate_file_stats(unindexed_df))
        )

    def without(self, skip_condition: Column) -> DataFrame | None:
        """Read all files except indexed ones matching `skip_condition`. Return None if no files remain."""
        return self._open(
            self._listing().join(
                self._known().where(skip_condition), _FILE_KEY, "left_anti"
            )
        )

    def _known(self) -> DataFrame:
        """Read the index. If it was built without `last_arrival`, that column is null and never skips a file."""
        index_df = self.table.read()
        null_timestamp = lit(None).cast("timestamp_ntz")
        return (
            index_df
            if "last_arrival" in index_df.columns
            else index_df.withColumn("last_arrival", null_timestamp)
        )

    def _listing(self) -> DataFrame:
        """List the files that a Parquet read of the folder would scan, without opening them."""
        return (
            self.spark.read.format("binaryFile")
            .load(literally(self.folder))
            .select("path", *_FILE_METADATA_COLUMNS)
        )

    def _open(self, files_df: DataFrame) -> DataFrame | None:
        # Collecting is safe: Spark already holds a file list at least this long on the driver to plan the scan.
        paths = [literally(file.path) for file in files_df.select("path").collect()]
        return (
            self.spark.read.option("basePath", self.folder).parquet(*paths)
            if paths
            else None
        )


def _aggregate_file_stats(df: DataFrame) -> DataFrame:
    timestamps_df = df.select(
        *_FILE_METADATA_COLUMNS,
        *(col(name).cast("timestamp_ntz") for name in ("ts", "synced_at")),
    )
    return timestamps_df.groupBy(*_FILE_KEY).agg(
        count("*").alias("row_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max("synced_at").alias("last_arrival"),
    )
