"""Incremental, append-only load of overlapping exports into stored tables, with deduplication.

Reports read the store like any other data directory. Each load adds a directory to a table, partitioned by month
and day, which becomes visible once it is committed.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    input_file_name,
    lit,
    regexp_extract,
    trunc,
)

from tillbook.folders import CommitLog, has_other_entries
from tillbook.functions.numbers import coalesce_zero
from tillbook.operators.shaping import stack
from tillbook.operators.time_filters import DAY_COLUMN
from tillbook.sources.store import Archive, StoredTable
from tillbook.sources.tables import Tables, read_table, commit_deduplicated_part
from tillbook.workspace import checkpoint, run_concurrently

# Incrementally loaded tables, each mapped to the column summed for its control total.
LOADED_TABLES = {
    "pos_lines": "price_total",
    "pos_orders": "amount_total",
    "pos_payments": "amount",
    "stock_moves": "qty",
}


def load_log(store: Archive) -> StoredTable:
    """Return the load log: delivered, added and stored row counts and control totals by delivery, table and UTC month."""
    return store.table("load_log", key=["table_name", "delivery", "month"])


def load_delivery(delivered_tables: Tables, delivery: int, store: Archive) -> None:
    """Append the rows of a numbered delivery whose ids are not stored yet, and update the load log.

    A missing table or column fails the load before anything is written. The load is idempotent: rerunning a
    delivery changes neither the tables nor the log, except to complete an interrupted load.
    """
    delivered_tables.check(*LOADED_TABLES)
    load_tasks = (
        partial(
            _load_table, getattr(delivered_tables, name), name, delivery, store.folder
        )
        for name in LOADED_TABLES
    )
    entries_df = stack(*run_concurrently(store.spark, *load_tasks))
    log_table = load_log(store)
    if not log_table.exists():
        log_table.replace_all(entries_df)
    elif not (
        new_entries_df := checkpoint(
            entries_df.join(log_table.read(), log_table.key, "left_anti")
        )
    ).isEmpty():
        log_table.replace(new_entries_df)


def _load_table(rows: DataFrame, name: str, delivery: int, store_dir: str) -> DataFrame:
    """Load one table and return its load log entries."""
    spark = rows.sparkSession
    key = rows.columns[0]
    table_dir = f"{store_dir}/{name}.parquet"
    commit_log = CommitLog(spark, table_dir)
    if has_other_entries(spark, table_dir, "load="):
        raise FileExistsError(
            f"{table_dir} was not made by loading; load its rows into a new store first"
        )
    day_col = col(DAY_COLUMN)
    month_col = trunc(DAY_COLUMN, "month")
    rows = rows.withColumn(DAY_COLUMN, col("ts").cast("date"))
    # Safe to collect: one value per calendar day. Duplicates share a timestamp, so only these partitions are read.
    delivered_days = rows.agg(collect_set(day_col)).first()[0]

    new_df = rows.distinct()
    prior_versions = commit_log.versions()
    if prior_versions:
        new_df = new_df.join(
            _stored(spark, store_dir, name).where(day_col.isin(delivered_days)),
            key,
            "left_anti",
        )
    new_df = checkpoint(
        new_df.withColumn("ts_month", month_col).hint("rebalance", DAY_COLUMN)
    )
    if (has_rows := not new_df.isEmpty()) or not prior_versions:
        version = commit_log.next_version()
        if has_rows:
            new_df.write.parquet(
                f"{table_dir}/load={version}", partitionBy=["ts_month", DAY_COLUMN]
            )
        commit_deduplicated_part(
            spark,
            table_dir,
            version,
            f"load={version}" if has_rows else None,
            delivery=delivery,
        )

    delivery_versions = [
        version
        for version in commit_log.versions()
        if commit_log.details(version).get("delivery") == delivery
    ]
    is_added = regexp_extract(input_file_name(), r".*/load=([^/]+)/", 1).isin(
        delivery_versions
    )
    stored_df = _stored(spark, store_dir, name).where(
        month_col.isin([*{day.replace(day=1) for day in delivered_days}])
    )
    combined_df = stack(
        rows.select(month_col.alias("month"), lit(True).alias("delivered")),
        stored_df.select(
            month_col.alias("month"),
            is_added.alias("added"),
            col(LOADED_TABLES[name]).alias("value"),
        ),
    )
    totals_df = combined_df.groupBy("month").agg(
        count("delivered").alias("delivered_rows"),
        count_if("added").alias("added_rows"),
        count("added").alias("stored_rows"),
        coalesce_zero(F.sum("value"), "decimal(38,3)").alias("stored_total"),
    )
    return totals_df.select(
        lit(name).alias("table_name"), lit(delivery).alias("delivery"), "*"
    )


def _stored(spark: SparkSession, store_dir: str, name: str) -> DataFrame:
    df = read_table(spark, store_dir, name)
    return (
        df
        if DAY_COLUMN in df.columns
        else df.withColumn(DAY_COLUMN, col("ts").cast("date"))
    )
