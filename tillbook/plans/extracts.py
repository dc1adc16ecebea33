"""Source extracts behind the reports, for inspecting a report's exact inputs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    inline_outer,
    map_entries,
    struct,
    transform,
    when,
)

from tillbook.functions.json_fields import (
    flag,
    integer,
    integer_list,
    get_json_field,
    real,
    relation_id,
    relation_name,
    text,
)
from tillbook.operators import shaping
from tillbook.plans.defaults import SEASON
from tillbook.retail import ledger, orders, payments, sales, stock
from tillbook.settings import Period
from tillbook.sources import ingest, models
from tillbook.sources.responses import failed_responses, records
from tillbook.sources.tables import Tables


def _extract_fetched_records(responses_df: DataFrame, condition: Column) -> DataFrame:
    def parse_field(entry: Column) -> Column:
        value = entry["value"]
        related_name = text(get_json_field(entry["value"], "$[1]"))
        return struct(
            entry["key"].alias("field"),
            text(value).alias("text_value"),
            real(value).alias("number_value"),
            flag(value).alias("flag_value"),
            integer_list(value).alias("id_values"),
            when(related_name.isNotNull(), relation_id(value)).alias("related_id"),
            related_name.alias("related_name"),
        )

    def parse_record(record: Column) -> list[Column]:
        entries = map_entries(record.try_cast("map<string,variant>"))
        return [
            integer(get_json_field(record, "$.id")).alias("record_id"),
            transform(entries, parse_field).alias("fields"),
        ]

    records_df = records(responses_df.where(condition), parse_record).where(
        col("position").isNotNull()
    )
    return records_df.select(
        "response_id", "position", "model", "record_id", inline_outer("fields")
    )


def ingest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten `search_read` responses to one row per record field, with the value in the column for its type."""
    return _extract_fetched_records(
        Tables(spark, data_dir).erp_responses, col("method") == "search_read"
    )


def ingest_result_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten grouped and by-ID responses, whose result is itself the record array, as `ingest_records` does."""
    return _extract_fetched_records(
        Tables(spark, data_dir).erp_responses, col("method") != "search_read"
    )


def ingest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed responses that need to be refetched, with their status and error message."""
    failed_df = failed_responses(Tables(spark, data_dir).erp_responses)
    return failed_df.select("response_id", "model", "status", "error_message")


def unpack_relation(
    spark: SparkSession, data_dir: str, field: str = "product_id"
) -> DataFrame:
    """Extract the ID and name from a relation field for every fetched record that has the field."""

    def parse_relation(record: Column) -> list[Column]:
        value = get_json_field(record, f"$.{field}")
        return [
            value.isNotNull().alias("present"),
            relation_id(value).alias("id"),
            relation_name(value).alias("name"),
        ]

    records_df = records(Tables(spark, data_dir).erp_responses, parse_relation)
    return records_df.where("present").select("response_id", "position", "id", "name")


def scan_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently fetched product categories."""
    return ingest.ingest_current_records(
        Tables(spark, data_dir).erp_responses, models.CATEGORIES
    )


def scan_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all product variants, validated against their declared schema."""
    return Tables(spark, data_dir).product_variants


def scan_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all till sessions, validated against their declared schema."""
    return Tables(spark, data_dir).pos_sessions


def scan_quants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock rows in the retailer's internal locations."""
    return stock.filter_own_stock(Tables(spark, data_dir).stock_quants)


def scan_done_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full deduplicated history of completed stock moves."""
    return scan_moves_in_period(spark, data_dir, period=None)


def scan_moves_in_period(
    spark: SparkSession, data_dir: str, period: Period | None = SEASON
) -> DataFrame:
    """Return the deduplicated completed stock moves in a period (both bounds inclusive)."""
    moves_df = Tables(spark, data_dir, period=period).stock_moves
    return ledger.get_done_moves(
        ledger.filter_moves_in_period(moves_df, period), "ts", "reference", "label"
    )


def scan_orders(
    spark: SparkSession, data_dir: str, period: Period = SEASON
) -> DataFrame:
    """Return the deduplicated orders in a period (both bounds inclusive)."""
    return orders.filter_orders_in_period(
        Tables(spark, data_dir, period=period).pos_orders, period
    ).distinct()


def scan_payments(
    spark: SparkSession, data_dir: str, period: Period = SEASON
) -> DataFrame:
    """Return the deduplicated payments in a period (both bounds inclusive)."""
    return payments.filter_payments_in_period(
        Tables(spark, data_dir, period=period).pos_payments, period
    ).distinct()


def scan_sale_lines(
    spark: SparkSession, data_dir: str, period: Period = SEASON
) -> DataFrame:
    """Return the deduplicated sale lines in a period (end exclusive)."""
    return sales.filter_lines_in_period(
        Tables(spark, data_dir, period=period).pos_lines, period
    ).distinct()


def filter_company(
    spark: SparkSession, data_dir: str, companies: Sequence[int] = (1,)
) -> DataFrame:
    """Return the deduplicated orders visible to the allowed companies."""
    return Tables(spark, data_dir, companies).pos_orders.distinct()


def keep_columns(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = ("quantity", "uom", "location", "category", "label"),
) -> DataFrame:
    """Select the named columns of internal stock in schema order, raising ValueError if any is missing."""
    return shaping.select_columns(scan_quants(spark, data_dir), names)


def sort_quants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return internal stock in inventory count order."""
    return scan_quants(spark, data_dir).orderBy(*stock.get_stock_sort_order())


def sort_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completed moves, oldest first."""
    return scan_done_moves(spark, data_dir).orderBy(*ledger.MOVE_SORT_COLUMNS)


def limit_rows(spark: SparkSession, data_dir: str, count: int | None = 80) -> DataFrame:
    """Return the latest `count` completed moves from the full history, or all of them if `count` is None."""
    return shaping.sort_and_limit(
        scan_done_moves(spark, data_dir), ledger.get_move_order_desc(), count
    )
