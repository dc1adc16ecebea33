"""A copy of the POS tables bucketed by `order_id`, so that per-order processing needs no shuffle.

Each bucket is processed by a single task and Spark cannot split it. The few orders large enough to skew a bucket are
therefore stored separately, in unbucketed tables where a job handles them like any other hot key.

Each table is partitioned by UTC month. A delivery writes new directories only for the months that gain rows, and
each commit's manifest maps every month to its current directory.
"""

import hashlib
from collections.abc import Callable, Iterable
from datetime import date
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, collect_set, lit, trunc

from tillbook.folders import CommitLog, list_entry_names, literally, qualify_path
from tillbook.operators.shaping import set_unique_flag, stack
from tillbook.operators.time_filters import DAY_COLUMN
from tillbook.settings import Period
from tillbook.sources.store import Archive
from tillbook.sources.tables import SCHEMAS, Tables
from tillbook.workspace import checkpoint, checkpoint_with_counts, run_concurrently

# Orders with at most this many rows are too small to be worth treating as hot keys.
_SMALL_ORDER_MAX_ROWS = 1000
_MAX_BROADCAST_ORDERS = 1_000_000
_MONTH_PARTITION_PREFIX = "ts_month="


class PosTables(NamedTuple):
    """A set of orders with all their lines and payments, deduplicated."""

    pos_orders: DataFrame
    pos_lines: DataFrame
    pos_payments: DataFrame


class _BucketManifest(NamedTuple):
    """Commit metadata. For each table and its `_hot` table, `parts` maps a month to the version that last wrote it."""

    version: str
    buckets: int
    hot_orders: int
    parts: dict[str, dict[str, str]]


class OrderBuckets:
    """The bucketed POS tables stored under an archive's `order_buckets` directory.

    Spark only gets bucketing metadata from its catalog, so a reading session registers them as external tables.
    """

    def __init__(self, archive: Archive):
        self.spark = archive.spark
        self.folder = qualify_path(self.spark, f"{archive.folder}/order_buckets")
        self._commits = CommitLog(self.spark, self.folder)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._commits.versions())

    def write(self, tables: Tables, buckets: int | None = None) -> Self:
        """Write a full bucketed copy and commit it atomically.

        `buckets` defaults to the number of shuffle partitions or, if that is not set, the default parallelism.
        """
        pos_tables = _get_exported_tables(tables)
        shuffle_partitions = self.spark.conf.get("spark.sql.shuffle.partitions", None)
        buckets = int(
            buckets or shuffle_partitions or self.spark.sparkContext.defaultParallelism
        )
        hot_keys_df, hot_count = checkpoint_with_counts(
            _find_skewed_orders(pos_tables, buckets), lit(True)
        )
        self._store(
            pos_tables,
            hot_keys_df,
            _BucketManifest(self._commits.next_version(), buckets, hot_count, {}),
        )
        return self

    def add(self, delivered_tables: Tables) -> list[date]:
        """Add the rows of a delivery whose ids are not stored yet, and return the months that were rewritten.

        Only the delivery's months are read. If an order becomes a hot key within them, its other months are looked
        up and rewritten too, so that all its rows move to the hot tables together. The operation is atomic and
        idempotent.
        """
        manifest = self._current()
        incoming = _get_exported_tables(delivered_tables)
        stored = self._stored(manifest, _collect_distinct_months(incoming))
        unmatched_dfs = (
            df.distinct().join(stored_df, df.columns[0], "left_anti")
            for df, stored_df in zip(incoming, stored)
        )
        new_dfs = run_concurrently(
            self.spark, *(partial(checkpoint, df) for df in unmatched_dfs)
        )
        if not (months := _collect_distinct_months(new_dfs)):
            return []

        def union_with_stored(selected_months: set[str]) -> PosTables:
            return PosTables(
                *map(stack, self._stored(manifest, selected_months), new_dfs)
            )

        hot_keys_df = self.spark.read.schema("order_id long").parquet(
            literally(f"{self.folder}/{manifest.version}/hot_orders")
        )
        skewed_df = _find_skewed_orders(
            union_with_stored(months), manifest.buckets
        ).join(hot_keys_df, "order_id", "left_anti")
        new_hot_keys_df, new_hot_count = checkpoint_with_counts(skewed_df, lit(True))
        if new_hot_count:
            history_dfs = (self._bucketed(manifest, name) for name in PosTables._fields)
            months |= _collect_distinct_months(
                df.join(broadcast(new_hot_keys_df), "order_id", "left_semi")
                for df in history_dfs
            )
        unchanged_parts = {
            part: {month: versions[month] for month in versions.keys() - months}
            for part, versions in manifest.parts.items()
        }
        next_manifest = _BucketManifest(
            self._commits.next_version(),
            manifest.buckets,
            manifest.hot_orders + new_hot_count,
            unchanged_parts,
        )
        self._store(
            union_with_stored(months), hot_keys_df.union(new_hot_keys_df), next_manifest
        )
        return sorted(map(date.fromisoformat, months))

    def per_order(
        self, job: Callable[[PosTables], DataFrame], period: Period | None = None
    ) -> DataFrame:
        """Run a job that processes each order independently. Bucketed joins and groupings on `order_id` do not shuffle.

        If `period` is given, the input is pruned to the months it overlaps. The job must still filter rows to it.
        """
        manifest, months = self._current(), None
        if period is not None:
            first_month = str(period.start.date().replace(day=1))
            end_date = str(period.end.date())
            months = {
                month
                for versions in manifest.parts.values()
                for month in versions
                if first_month <= month <= end_date
            }

        def run_job(reader: Callable[..., DataFrame]) -> DataFrame:
            dfs = (reader(manifest, name, months) for name in PosTables._fields)
            return job(PosTables(*(set_unique_flag(df, df.columns[0]) for df in dfs)))

        return stack(
            *map(
                run_job,
                (
                    [self._bucketed, self._kept_apart]
                    if manifest.hot_orders
                    else [self._bucketed]
                ),
            )
        )

    def _current(self) -> _BucketManifest:
        if not (versions := self._commits.versions()):
            raise FileNotFoundError(
                f"no bucketed copy has been written to {self.folder}"
            )
        return _BucketManifest(**self._commits.details(versions[-1]))

    def _store(
        self, tables: PosTables, hot_keys_df: DataFrame, manifest: _BucketManifest
    ) -> None:
        """Write complete month partitions under the manifest's version and commit them along with its unchanged ones."""
        version_dir = f"{self.folder}/{manifest.version}"
        hot_lookup_df = (
            broadcast(hot_keys_df)
            if manifest.hot_orders <= _MAX_BROADCAST_ORDERS
            else hot_keys_df
        )

        def write_table(name: str, df: DataFrame) -> None:
            df = df.withColumn("ts_month", _month_column())
            path = f"{version_dir}/{name}"
            if manifest.hot_orders:
                hot_df = df.join(hot_lookup_df, "order_id", "left_semi").distinct()
                hot_df.write.parquet(f"{path}_hot", partitionBy="ts_month")
            regular_df = df.join(hot_lookup_df, "order_id", "left_anti").select(
                *df.columns
            )
            writer = (
                regular_df.repartition(manifest.buckets, "order_id").distinct().write
            )
            writer = (
                writer.partitionBy("ts_month")
                .bucketBy(manifest.buckets, "order_id")
                .sortBy("order_id")
            )
            # Bucketed writes require saveAsTable. The table is external, so dropping it keeps the files.
            writer.saveAsTable(
                temp_table := f"{_build_catalog_table_name(path)}_written",
                format="parquet",
                path=path,
            )
            self.spark.sql(f"DROP TABLE {temp_table}")

        write_tasks = (
            partial(write_table, name, df) for name, df in tables._asdict().items()
        )
        run_concurrently(
            self.spark,
            partial(hot_keys_df.write.parquet, f"{version_dir}/hot_orders"),
            *write_tasks,
        )

        def get_month_versions(part: str) -> dict[str, str]:
            partition_names = (
                name
                for name in list_entry_names(self.spark, f"{version_dir}/{part}")
                if name.startswith(_MONTH_PARTITION_PREFIX)
            )
            return manifest.parts.get(part, {}) | {
                name.removeprefix(_MONTH_PARTITION_PREFIX): manifest.version
                for name in partition_names
            }

        parts = {
            part: get_month_versions(part)
            for name in PosTables._fields
            for part in (name, f"{name}_hot")
        }
        self._commits.record(manifest.version, manifest._replace(parts=parts)._asdict())

    def _stored(self, manifest: _BucketManifest, months: set[str]) -> PosTables:
        readers = self._bucketed, self._kept_apart
        return PosTables(
            *(
                stack(*(reader(manifest, name, months) for reader in readers))
                for name in PosTables._fields
            )
        )

    def _month_folders(self, manifest: _BucketManifest, part: str) -> dict[str, str]:
        return {
            month: f"{self.folder}/{version}/{part}/{_MONTH_PARTITION_PREFIX}{month}"
            for month, version in manifest.parts[part].items()
        }

    def _kept_apart(
        self, manifest: _BucketManifest, name: str, months: set[str] | None = None
    ) -> DataFrame:
        month_dirs = self._month_folders(manifest, f"{name}_hot")
        paths = (
            literally(month_dir)
            for month, month_dir in month_dirs.items()
            if months is None or month in months
        )
        return self.spark.read.schema(SCHEMAS[name]).parquet(*paths)

    def _bucketed(
        self, manifest: _BucketManifest, name: str, months: set[str] | None = None
    ) -> DataFrame:
        table = _build_catalog_table_name(
            path := f"{self.folder}/{manifest.version}/{name}"
        )
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table} ({SCHEMAS[name]}, ts_month date) USING parquet
            PARTITIONED BY (ts_month) CLUSTERED BY (order_id) SORTED BY (order_id) INTO {manifest.buckets} BUCKETS
            LOCATION {_quote_sql_string(path)}"""
        )
        if month_dirs := self._month_folders(manifest, name):
            partition_specs = (
                f"PARTITION (ts_month = '{month}') LOCATION {_quote_sql_string(month_dir)}"
                for month, month_dir in month_dirs.items()
            )
            self.spark.sql(
                f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(partition_specs)}"
            )
        df = self.spark.table(table)
        if months is not None:
            df = df.where(col("ts_month").isin([*map(date.fromisoformat, months)]))
        return df.drop("ts_month")


def _get_exported_tables(tables: Tables) -> PosTables:
    tables.check(*PosTables._fields)
    return PosTables(
        *(getattr(tables, name).drop(DAY_COLUMN) for name in PosTables._fields)
    )


def _month_column() -> Column:
    """Return the UTC month of `ts`, defaulting to January 1970 for null timestamps."""
    return coalesce(
        trunc(col("ts").cast("date"), "month"), lit("1970-01-01").cast("date")
    )


def _collect_distinct_months(tables: Iterable[DataFrame]) -> set[str]:
    """Collect the distinct months to the driver. The result is small: one value per calendar month."""
    timestamps_df = stack(*(df.select("ts") for df in tables))
    return set(map(str, timestamps_df.agg(collect_set(_month_column())).first()[0]))


def _find_skewed_orders(tables: PosTables, buckets: int) -> DataFrame:
    """Return the ids of orders with more rows than an average bucket. There are always fewer than `buckets`."""
    keys_df = stack(*(df.select("order_id") for df in tables))
    skew_threshold = max(keys_df.count() / buckets, _SMALL_ORDER_MAX_ROWS)
    return (
        keys_df.groupBy("order_id")
        .count()
        .where(col("count") > skew_threshold)
        .select("order_id")
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _build_catalog_table_name(path: str) -> str:
    return f"tillbook_{path.rpartition('/')[2]}_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
