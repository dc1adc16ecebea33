"""Export the same rows losslessly as CSV, JSON and Parquet for downstream tools."""

from collections.abc import Sequence
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillbook.folders import CommitLog, exists, literally, move
from tillbook.operators.shaping import stack
from tillbook.workspace import checkpoint, run_concurrently

FORMATS = ("csv", "json", "parquet")

# RFC 4180 quoting, preserving leading and trailing whitespace. Null is an empty field and an empty string is "".
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class ExportPublisher:
    """Publishes versioned exports to a folder whose current files are always at `<format>/<partition>=<value>/`.

    A new version is staged under `_editions/` and swapped with the previous one once all its formats are written.
    Old versions stay there until their owner removes them; readers ignore that hidden folder.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._commits = CommitLog(spark, folder)

    def publish(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        formats: Sequence[str] = FORMATS,
    ) -> Self:
        """Write `df` as a new version, with one folder per format, partitioned by `partition_by`."""
        if self._commits.versions():
            self._swap_in()
        elif any(
            exists(self.spark, f"{self.folder}/{file_format}")
            for file_format in FORMATS
        ):
            raise FileExistsError(
                f"{self.folder} holds files that were not published by this library"
            )
        version = self._commits.next_version()
        rebalanced_df = checkpoint(df.hint("rebalance", *partition_by))

        def write_format(file_format: str) -> None:
            writer = rebalanced_df.write.partitionBy(*partition_by).options(
                **(_CSV_OPTIONS if file_format == "csv" else {})
            )
            writer.save(self._shelf(version, file_format), format=file_format)

        run_concurrently(
            self.spark, *(partial(write_format, file_format) for file_format in formats)
        )
        self._commits.record(
            version, {"formats": list(formats), "schema": df.schema.jsonValue()}
        )
        self._swap_in()
        return self

    def _shelf(self, version: str, file_format: str) -> str:
        return f"{self.folder}/_editions/{version}/{file_format}"

    def _swap_in(self) -> None:
        """Promote the latest version and move the previous one back to `_editions/`. Resumes an interrupted swap."""
        *older_versions, latest_version = self._commits.versions()
        for file_format in FORMATS:
            current_path = f"{self.folder}/{file_format}"
            staged_path = self._shelf(latest_version, file_format)
            is_staged = exists(self.spark, staged_path)
            is_dropped = (
                file_format not in self._commits.details(latest_version)["formats"]
            )
            if (
                (is_staged or is_dropped)
                and older_versions
                and exists(self.spark, current_path)
            ):
                move(
                    self.spark,
                    current_path,
                    self._shelf(older_versions[-1], file_format),
                )
            if is_staged:
                move(self.spark, staged_path, current_path)

    def read(self) -> DataFrame:
        """Read the current version with its declared schema, returning the rows once per `format`."""
        if not (versions := self._commits.versions()):
            raise FileNotFoundError(f"nothing has been published to {self.folder}")
        details = self._commits.details(versions[-1])
        schema = StructType.fromJson(details["schema"])
        # By default the reader also parses "" as null. With a custom `nullValue`, only an empty field is null.
        csv_options = {
            **_CSV_OPTIONS,
            "multiLine": True,
            "lineSep": "\n",
            "nullValue": f"null in {versions[-1]}",
        }

        def read_format(file_format: str) -> DataFrame:
            staged_path = self._shelf(versions[-1], file_format)
            reader = self.spark.read.schema(schema).options(
                **(csv_options if file_format == "csv" else {})
            )
            df = reader.load(
                literally(
                    staged_path
                    if exists(self.spark, staged_path)
                    else f"{self.folder}/{file_format}"
                ),
                format=file_format,
            )
            return df.select(lit(file_format).alias("format"), *schema.names)

        return stack(*map(read_format, details["formats"]))
