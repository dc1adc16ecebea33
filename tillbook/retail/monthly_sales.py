"""Incrementally updated monthly sales table that handles data arriving weeks late from offline tills."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, lit

from tillbook.functions.times import local_month, timestamp_lit, to_utc
from tillbook.operators.shaping import deduplicate
from tillbook.operators.time_filters import since, until
from tillbook.settings import LOCAL_ZONE, Zone
from tillbook.sources.store import Archive, StoredTable


def aggregate_monthly_sales(lines: DataFrame, zone: Zone = LOCAL_ZONE) -> DataFrame:
    """Aggregate line count, quantity and sales per local month and product."""
    month = local_month(col("ts"), zone).alias("month")
    return (
        deduplicate(lines, "line_id", month, "product_id", "qty", "price_total")
        .groupBy("month", "product_id")
        .agg(
            count("*").alias("line_count"),
            F.sum("qty").alias("qty"),
            F.sum("price_total").alias("total_price"),
        )
    )


def write_monthly_sales(
    lines: DataFrame,
    archive: Archive,
    run_no: int,
    arrived_since: datetime | None = None,
    zone: Zone = LOCAL_ZONE,
) -> StoredTable:
    """Recompute and overwrite each month with a line that arrived since `arrived_since`, or all months if it is None.

    Other partitions are left untouched. All months in a run are committed atomically, so an interrupted
    run is safe to retry.
    """
    if arrived_since is not None:
        lines = _filter_affected_months(lines, arrived_since, zone)
    totals = aggregate_monthly_sales(lines, zone).withColumn("run_no", lit(run_no))
    table = archive.table("monthly_sales", key=["month"], partition_by=["month"])
    return table.replace(totals.hint("rebalance", "month"))


def _filter_affected_months(
    lines: DataFrame, arrived_since: datetime, zone: Zone
) -> DataFrame:
    month = local_month(col("ts"), zone)
    new_lines = lines.where(col("synced_at") >= timestamp_lit(arrived_since))
    # Collects only one value per calendar month. Literal bounds let the scan prune days outside the range.
    affected_months = new_lines.agg(collect_set(month)).first()[0]
    if not affected_months:
        return lines.limit(0)
    start = to_utc(timestamp_lit(min(affected_months)), zone)
    end = to_utc(timestamp_lit(max(affected_months)) + expr("INTERVAL 1 MONTH"), zone)
    return until(since(lines, start), end, include_end=False).where(
        month.isin(affected_months)
    )
