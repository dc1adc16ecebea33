"""Parse, label and validate user-entered report requests, and determine which ones produce a report."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exists, isnotnull, lit, when
from pyspark.sql.types import StructType

from tillbook.functions.times import (
    combine_date_and_time,
    format_day,
    local_day,
    format_month,
    to_utc,
)
from tillbook.operators.joins import lookup_join
from tillbook.reports.layout import (
    REPORT_PARTITION_COLUMNS,
    INVENTORY_REPORT_NAME,
    format_movement_report_name,
    format_period_heading,
    format_sales_report_name,
)
from tillbook.retail.catalog import with_product_status
from tillbook.settings import LOCAL_ZONE, Zone
from tillbook.sources.tables import SCHEMAS

SALES = "sales"
INVENTORY = "inventory"
MOVEMENT = "movement"
REPORT_KINDS = (SALES, INVENTORY, MOVEMENT)


def filter_by_kind(requests: DataFrame, kind: str) -> DataFrame:
    """Return the requests whose report kind exactly matches `kind`."""
    return requests.where(col("kind") == kind)


def create_movement_request(
    spark: SparkSession,
    product: str,
    location: str,
    start: datetime,
    end: datetime,
    now: datetime,
) -> DataFrame:
    """Create a single-row request DataFrame, with id 0, for a movement report between two local times."""
    values = {
        "request_id": 0,
        "requested_at": now,
        "kind": MOVEMENT,
        "product": product,
        "location": location,
    }
    for prefix, bound in (("start", start), ("end", end)):
        values |= {
            f"{prefix}_date": bound.date(),
            f"{prefix}_time": f"{bound:%H:%M:%S}",
        }
    schema = StructType.fromDDL(SCHEMAS["report_requests"])
    string_values = {name: str(value) for name, value in values.items()}
    return spark.range(1).select(
        *(
            lit(string_values.get(field.name)).cast(field.dataType).alias(field.name)
            for field in schema
        )
    )


def _parse_local_bound(prefix: str) -> Column:
    return combine_date_and_time(col(f"{prefix}_date"), col(f"{prefix}_time"))


def with_labels(requests: DataFrame, zone: Zone = LOCAL_ZONE) -> DataFrame:
    """Add `start_utc`, `end_utc`, the `period` heading, and the `month` and `report` partition columns.

    `month` is derived from the start date, falling back to the end date and then the local date of the request.
    """
    start = _parse_local_bound("start")
    end = _parse_local_bound("end")
    start_date = col("start_date")
    end_date = col("end_date")
    kind = col("kind")
    report_date = coalesce(start_date, end_date, local_day(col("requested_at"), zone))
    report_name = (
        when(kind == SALES, format_sales_report_name(start_date, end_date))
        .when(
            kind == MOVEMENT,
            format_movement_report_name(col("product"), start_date, end_date),
        )
        .when(kind == INVENTORY, INVENTORY_REPORT_NAME)
    )
    return requests.withColumns(
        {
            "start_utc": to_utc(start, zone),
            "end_utc": to_utc(end, zone),
            "period": coalesce(
                format_period_heading(start, end), format_day(report_date)
            ),
            "month": format_month(report_date),
            "report": report_name,
        }
    )


def with_status(requests: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Add `status`: `ok`, or the first validation error. Products are validated only if `catalog` is provided."""
    kind = col("kind")
    has_period = (
        _parse_local_bound("start").isNotNull() & _parse_local_bound("end").isNotNull()
    )
    has_selection = exists("categories", isnotnull) & (col("shop") | col("warehouse"))
    status = (
        when(kind.isNull() | ~kind.isin(*REPORT_KINDS), "unknown_kind")
        .when(kind.isin(SALES, MOVEMENT) & ~has_period, "bad_period")
        .when((kind == INVENTORY) & ~has_selection.eqNullSafe(True), "no_selection")
    )
    if catalog is not None:
        requests = with_product_status(requests, catalog)
        for product_status in ("blank", "unknown"):
            status = status.when(
                (kind == MOVEMENT) & (col("product_status") == product_status),
                f"{product_status}_product",
            )
    return requests.withColumn("status", status.otherwise("ok")).drop("product_status")


def find_unknown_products(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the products in movement requests that are not in the catalog, as `search_text`."""
    validated = with_product_status(filter_by_kind(requests, MOVEMENT), catalog)
    return validated.where(col("product_status") == "unknown").select(
        col("product").alias("search_text")
    )


def with_outcome(requests: DataFrame, non_empty_ids: DataFrame) -> DataFrame:
    """Add `outcome` to labelled requests that have a `status`, given the ids of those with non-empty reports.

    A request is `rejected` if invalid and `empty` if its report has no rows; neither supersedes another request.
    Among the remaining requests with the same month and name, the latest is `filed` and the rest are `replaced`.
    """
    is_valid = col("status") == "ok"
    candidates = requests.where(is_valid).join(non_empty_ids, "request_id", "left_semi")
    latest_ids = candidates.groupBy(*REPORT_PARTITION_COLUMNS).agg(
        F.max("request_id").alias("_last")
    )
    outcome = (
        when(~is_valid, "rejected")
        .when(col("has_rows").isNull(), "empty")
        .when(col("request_id") < col("_last"), "replaced")
        .otherwise("filed")
    )
    flagged = requests.join(
        non_empty_ids.withColumn("has_rows", lit(True)), "request_id", "left"
    )
    return (
        lookup_join(flagged, latest_ids, REPORT_PARTITION_COLUMNS, "left")
        .withColumn("outcome", outcome)
        .drop("_last", "has_rows")
    )


def filed(decided: DataFrame) -> DataFrame:
    """Return the requests whose report should be written to the archive."""
    return decided.where(col("outcome") == "filed")


def get_skipped_requests(decided: DataFrame) -> DataFrame:
    """Return the rejected and empty requests with their original columns and a `reason`."""
    reason = when(col("outcome") == "rejected", col("status")).when(
        col("outcome") == "empty", "empty"
    )
    skipped = decided.withColumn("reason", reason).where(col("reason").isNotNull())
    return skipped.drop(
        "start_utc", "end_utc", "period", *REPORT_PARTITION_COLUMNS, "status", "outcome"
    )


def get_request_periods(requests: DataFrame) -> DataFrame:
    """Return `request_id` and the UTC `start` and `end` for labelled requests that have both bounds."""
    return requests.select(
        "request_id", col("start_utc").alias("start"), col("end_utc").alias("end")
    ).dropna()
