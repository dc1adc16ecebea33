"""Schemas and readers for the exported tables. All timestamps are UTC."""

import hashlib
from collections.abc import Sequence
from copy import copy
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillbook.folders import CommitLog, exists, is_folder, literally
from tillbook.operators.shaping import set_unique_flag, require_columns
from tillbook.operators.time_filters import DAY_COLUMN, get_covered_date_ranges
from tillbook.settings import Period
from tillbook.sources.file_times import FileTimeIndex, is_outside_periods
from tillbook.workspace import run_concurrently

SCHEMAS = {
    "pos_lines": """
        line_id bigint, order_id bigint, ts timestamp_ntz, product_id bigint, label string, category string,
        qty decimal(18,3), unit_price decimal(18,2), price_total decimal(18,2), synced_at timestamp_ntz""",
    "pos_orders": """
        order_id bigint, ts timestamp_ntz, session_id bigint, customer_id bigint, customer string,
        amount_total decimal(18,2), state string, company_id bigint, synced_at timestamp_ntz""",
    "pos_payments": """
        payment_id bigint, ts timestamp_ntz, method string, order_id bigint, amount decimal(18,2),
        company_id bigint, synced_at timestamp_ntz""",
    "pos_sessions": """
        session_id bigint, till string, start_at timestamp_ntz, stop_at timestamp_ntz, state string,
        company_id bigint""",
    "product_variants": """
        product_id bigint, template_id bigint, name string, default_code string, value_ids array<bigint>,
        category string, uom string, product_type string, list_price decimal(18,2), cost decimal(18,2),
        active boolean""",
    "attribute_values": "value_id bigint, display_name string",
    "stock_quants": """
        quant_id bigint, product_id bigint, label string, category string, location string, usage string,
        uom string, quantity decimal(18,3), inventory_date date, package_id bigint, lot_id bigint,
        owner_id bigint, company_id bigint""",
    "stock_moves": """
        move_id bigint, ts timestamp_ntz, reference string, product_id bigint, label string, src string,
        dst string, qty decimal(18,3), state string, lot_id bigint, company_id bigint,
        synced_at timestamp_ntz""",
    "picture_files": "path string, size_bytes bigint, modified_at timestamp_ntz",
    "drive_files": """
        file_id string, name string, parent_id string, is_folder boolean, trashed boolean, url string,
        size_bytes bigint""",
    "erp_responses": "response_id bigint, fetched_at timestamp_ntz, model string, method string, body string",
    "report_requests": """
        request_id bigint, requested_at timestamp_ntz, kind string, start_date date, start_time string,
        end_date date, end_time string, product string, location string, categories array<string>,
        shop boolean, warehouse boolean""",
}
TIMESTAMPED_TABLES = ("pos_lines", "pos_orders", "pos_payments", "stock_moves")


def read_table(
    spark: SparkSession, data_dir: str, name: str, skip_condition: Column | None = None
) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` with its declared schema, plus the day partition column if present.

    Passing the schema to Spark would silently fill a missing column with nulls and yield a wrong report,
    so the columns are validated against the files first. A prepared or loaded table is flagged as
    deduplicated only while its files exactly match those committed. For a raw table with a file time
    index, files whose index entry matches `skip_condition` are pruned.
    """
    schema = StructType.fromDDL(SCHEMAS[name])
    table_dir = f"{data_dir}/{name}.parquet"
    commit_log = CommitLog(spark, table_dir)
    commits = [commit_log.details(version) for version in commit_log.versions()]
    paths = (
        [
            f"{table_dir}/{commit['part']}"
            for commit in commits
            if commit["part"] is not None
        ]
        if commits
        else [table_dir]
    )
    can_prune = (
        skip_condition is not None and not commits and name in TIMESTAMPED_TABLES
    )
    if (
        can_prune
        and (time_index := FileTimeIndex(spark, data_dir, name)).table.exists()
    ):
        df = time_index.without(skip_condition)
    else:
        reader = spark.read.option("basePath", table_dir) if commits else spark.read
        df = reader.parquet(*map(literally, paths)) if paths else None
    if df is None:
        return spark.range(0).select(
            *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
    require_columns(df, schema.names, name)
    key = schema.names[0]
    fingerprint_matches = bool(commits) and _compute_file_fingerprint(df) == sum(
        commit["seal"] for commit in commits
    )
    df = df.to(schema.add(DAY_COLUMN, "date") if DAY_COLUMN in df.columns else schema)
    # Files written from a flagged DataFrame inherit the unique flag in their column metadata, so it cannot be trusted.
    return (
        set_unique_flag(df, key, fingerprint_matches)
        if fingerprint_matches or df.schema[key].metadata
        else df
    )


def index_file_times(spark: SparkSession, data_dir: str) -> list[FileTimeIndex]:
    """Create or refresh the file time index of each timestamped table that is a directory of raw files."""
    indexes = [FileTimeIndex(spark, data_dir, name) for name in TIMESTAMPED_TABLES]
    if indexes := [
        x
        for x in indexes
        if is_folder(spark, x.folder) and not CommitLog(spark, x.folder).versions()
    ]:
        run_concurrently(spark, *(index.refresh for index in indexes))
    return indexes


def commit_deduplicated_part(
    spark: SparkSession, table_dir: str, version: str, part: str | None, **metadata
) -> None:
    """Commit the subdirectory `part`, marking it as adding no duplicates to the table. None makes an empty commit."""
    fingerprint = (
        0
        if part is None
        else _compute_file_fingerprint(
            spark.read.parquet(literally(f"{table_dir}/{part}"))
        )
    )
    CommitLog(spark, table_dir).record(
        version, {"part": part, "seal": fingerprint, **metadata}
    )


def _compute_file_fingerprint(df: DataFrame) -> int:
    """Hash the input file names of `df` into a fingerprint that is additive across parts. Spark never reuses a name."""
    file_names = (path.rpartition("/")[2].encode() for path in df.inputFiles())
    return sum(int.from_bytes(hashlib.sha256(name).digest()[:8]) for name in file_names)


def filter_by_companies(df: DataFrame, companies: Sequence[int] | None) -> DataFrame:
    """Keep the rows that belong to the given companies or have a null `company_id`. None disables the filter.

    POS lines and the product catalog have no `company_id`, so they are never filtered.
    """
    if companies is None or "company_id" not in df.columns:
        return df
    return df.where(
        col("company_id").isNull() | col("company_id").isin(list(companies))
    )


class Tables:
    """The exported tables in one directory, exposed as lazily loaded attributes: `tables.pos_lines`.

    Passing `period` enables file pruning for timestamped tables. It is best effort, so rows outside it may remain.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        companies: Sequence[int] | None = None,
        period: Period | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.companies = companies
        self._skipped = None if period is None else is_outside_periods([period])
        self._opened: dict[str, DataFrame] = {}

    def has_file_times(self) -> bool:
        """Return whether the directory has a file time index, which file pruning requires."""
        return exists(self.spark, f"{self.data_dir}/_file_times")

    def skipping(self, skip_condition: Column) -> Self:
        """Return a copy that also prunes the files whose file time index entry matches `skip_condition`."""
        pruned = copy(self)
        pruned._skipped, pruned._opened = (
            skip_condition if self._skipped is None else self._skipped | skip_condition
        ), {}
        return pruned

    def around(self, periods: DataFrame) -> Self:
        """Return these tables with files pruned to the days covered by `periods`, each row a `start` and an `end`."""
        return (
            self.skipping(is_outside_periods(get_covered_date_ranges(periods)))
            if self.has_file_times()
            else self
        )

    def check(self, *names: str) -> None:
        """Open tables eagerly, so that a missing table or column fails the job before anything is written."""
        run_concurrently(self.spark, *(partial(getattr, self, name) for name in names))

    def if_present(self, name: str) -> DataFrame | None:
        """Return an optional table, or None if it does not exist."""
        return (
            getattr(self, name)
            if exists(self.spark, f"{self.data_dir}/{name}.parquet")
            else None
        )

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"no table is called {name!r}")
        if name not in self._opened:
            df = read_table(self.spark, self.data_dir, name, self._skipped)
            self._opened[name] = filter_by_companies(df, self.companies)
        return self._opened[name]
