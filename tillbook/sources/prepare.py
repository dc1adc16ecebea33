"""A deduplicated, partitioned copy of the exports that is cheaper to query.

On raw exports every query scans the full history and needs a shuffle just to deduplicate its input.
The copy is already deduplicated and its large tables are partitioned by day. Results are the same, except
that full-row extracts include the partition column and the audit finds no duplicates.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.folders import CommitLog
from tillbook.operators.time_filters import DAY_COLUMN
from tillbook.sources.tables import SCHEMAS, Tables, commit_deduplicated_part
from tillbook.workspace import run_concurrently


def _write_prepared(rows: DataFrame, folder: str) -> None:
    # A partitioned write of an empty table would leave no file to read the schema from.
    if "ts" not in rows.columns or rows.isEmpty():
        rows.write.parquet(folder)
        return
    deduplicated_df = rows.distinct().withColumn(DAY_COLUMN, col("ts").cast("date"))
    deduplicated_df.hint("rebalance", DAY_COLUMN).write.parquet(
        folder, partitionBy=DAY_COLUMN
    )
    commit_deduplicated_part(
        rows.sparkSession,
        folder,
        CommitLog(rows.sparkSession, folder).next_version(),
        part="",
    )


def prepare_exports(tables: Tables, target_dir: str) -> None:
    """Copy the available tables to a new directory. If files are added later, queries deduplicate again."""
    available_tables = {
        name: df for name in SCHEMAS if (df := tables.if_present(name)) is not None
    }
    if not available_tables:
        raise FileNotFoundError(f"{tables.data_dir} holds none of the exported tables")
    write_tasks = [
        partial(_write_prepared, df, f"{target_dir}/{name}.parquet")
        for name, df in available_tables.items()
    ]
    run_concurrently(tables.spark, *write_tasks)
