"""Analyze failed ERP calls to find outages and the records that need to be refetched."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tillbook.functions.json_fields import integer, get_json_field
from tillbook.operators.ordered import with_running_values
from tillbook.operators.shaping import stack
from tillbook.operators.time_filters import filter_by_period
from tillbook.settings import Period
from tillbook.sources.models import MOVES, ORDERS, PAYMENTS
from tillbook.sources.responses import records
from tillbook.sources.tables import Tables

_FAILURE_STATUSES = ["empty", "malformed", "error", "no_records"]
_FETCH_ORDER = ["fetched_at", "response_id"]


def find_outages(classified_df: DataFrame) -> DataFrame:
    """Return one row per run of consecutive failed responses for a `model`, ordered by fetch time and response id.

    Each outage has its `first_response_id`, its first and last failure times, the number of `failures` in total and
    by status, and its last non-null error as `last_message`. `last_ok_at` and `recovered_at` are the times of the
    successful responses before and after it. A null `recovered_at` means the outage is ongoing.
    """
    status = col("status")
    fetched_at = col("fetched_at")
    sort_key = struct(*_FETCH_ORDER)
    is_ok = status == "ok"
    running_df = with_running_values(
        classified_df.select("model", *_FETCH_ORDER, "status", "error_message"),
        keys=["model"],
        order=_FETCH_ORDER,
        sums={"ok_so_far": is_ok.cast("bigint")},
        earlier={"last_ok_at": when(is_ok, fetched_at)},
    )
    # Group each run of failures with the successful response that ends it.
    runs_df = running_df.groupBy(
        "model", (col("ok_so_far") - is_ok.cast("bigint")).alias("ok_before")
    ).agg(
        min_by("response_id", sort_key).alias("first_response_id"),
        F.max("last_ok_at").alias("last_ok_at"),
        F.min(fetched_at).alias("first_failed_at"),
        F.max(when(~is_ok, fetched_at)).alias("last_failed_at"),
        F.max(when(is_ok, fetched_at)).alias("recovered_at"),
        count_if(~is_ok).alias("failures"),
        *(
            count_if(status == name).alias(f"{name}_count")
            for name in _FAILURE_STATUSES
        ),
        max_by("error_message", when(col("error_message").isNotNull(), sort_key)).alias(
            "last_message"
        ),
    )
    return runs_df.where(col("failures") > 0).drop("ok_before")


def find_unfetched_ranges(tables: Tables, period: Period) -> DataFrame:
    """Apply `find_missing_ranges` to the exported orders, payments and done moves in `period` (end exclusive).

    An outage shows that pages were lost, but not which records they held or whether a retry recovered them.
    """
    exports = {
        ORDERS.name: (tables.pos_orders, ORDERS.key),
        PAYMENTS.name: (tables.pos_payments, PAYMENTS.key),
        MOVES.name: (tables.stock_moves.where(col("state") == "done"), MOVES.key),
    }
    expected_dfs = (
        filter_by_period(df, period, include_end=False).select(
            lit(model).alias("model"), col(key).alias("id"), "ts"
        )
        for model, (df, key) in exports.items()
    )
    responses_df = tables.erp_responses.where(col("model").isin(*exports))
    fetched_df = records(
        responses_df,
        lambda record: [integer(get_json_field(record, "$.id")).alias("id")],
    )
    return find_missing_ranges(stack(*expected_dfs), fetched_df.select("model", "id"))


def find_missing_ranges(expected_df: DataFrame, fetched_df: DataFrame) -> DataFrame:
    """Return the fewest id ranges covering the records in `expected_df` (`model`, `id`, `ts`) but not in `fetched_df`.

    A range spans `first_id` to `last_id` and contains no expected record that was fetched. It includes the count of
    `missing` records and their first and last timestamps. Duplicates count once, and unexpected records are ignored.
    """
    fetch_status_df = (
        stack(expected_df, fetched_df.withColumn("is_fetched", lit(1)))
        .groupBy("model", "id")
        .agg(F.max("ts").alias("ts"), F.max("is_fetched").alias("is_fetched"))
        .dropna(subset=["ts"])
    )
    running_df = with_running_values(
        fetch_status_df, [], ["model", "id"], sums={"fetched_before": col("is_fetched")}
    )
    gap_groups = running_df.where(isnull("is_fetched")).groupBy(
        "model", "fetched_before"
    )
    return gap_groups.agg(
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        count("*").alias("missing"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    ).drop("fetched_before")
