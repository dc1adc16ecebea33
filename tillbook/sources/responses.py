"""Store and validate ERP API responses, and extract their records."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    when,
)

from tillbook.folders import literally
from tillbook.functions.json_fields import get_json_field
from tillbook.operators.shaping import ensure_min_partitions, stack
from tillbook.sources.bodies import FieldExtractor, parse_bodies, read_hard_bodies
from tillbook.sources.files import flat_map_rows
from tillbook.sources.large_answers import MIN_RANGES, RANGE_BYTES, read_in_ranges
from tillbook.sources.tables import SCHEMAS
from tillbook.task_files import write_file_atomically
from tillbook.workspace import checkpoint, new_scratch_dir

# Fields required by the reports, by ERP model.
REQUIRED_FIELDS = {
    "pos.order": ["id", "partner_id", "amount_total"],
    "pos.payment": ["payment_method_id", "pos_order_id", "amount"],
    "product.product": [
        "name",
        "categ_id",
        "uom_id",
        "product_template_variant_value_ids",
    ],
    "stock.quant": [
        "product_id",
        "product_categ_id",
        "location_id",
        "product_uom_id",
        "quantity",
    ],
    "stock.move.line": [
        "date",
        "reference",
        "product_id",
        "location_id",
        "location_dest_id",
        "qty_done",
    ],
    "report.pos.order": [
        "product_id",
        "product_categ_id",
        "product_qty",
        "average_price",
        "price_total",
    ],
}

_FETCH_METADATA_COLUMNS = ["response_id", "fetched_at", "model"]
_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "maxStringLen": 2**31 - 1,
}


def save_responses(responses: DataFrame, folder: str) -> None:
    """Append responses to a directory of JSON Lines files, one response with its fetch metadata per line."""
    responses.write.options(**_JSON_OPTIONS).json(folder, mode="append")


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory written by `save_responses`. Malformed bodies are kept as is; a malformed line fails the read."""
    reader = spark.read.schema(SCHEMAS["erp_responses"]).options(
        mode="FAILFAST", **_JSON_OPTIONS
    )
    return reader.json(literally(folder))


def records(
    responses: DataFrame, fields: FieldExtractor, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Return one row per record, plus one per response without records, in the format of `parse_bodies`.

    Regular responses are scanned and parsed once. A response spanning many byte ranges is staged to a file and
    split across tasks.
    """
    responses_df = ensure_min_partitions(
        responses.select(*_FETCH_METADATA_COLUMNS, col("method").alias("call"), "body")
    )
    parsed_df = parse_bodies(
        responses_df,
        fields,
        MIN_RANGES * range_bytes,
        partial(_read_deferred, range_bytes),
    )
    # A body that fits in a row cannot overflow these int casts.
    return parsed_df.drop("call").withColumns(
        {name: col(name).cast("int") for name in ("record_count", "position")}
    )


def _read_deferred(
    range_bytes: int, answers: DataFrame, fields: FieldExtractor
) -> DataFrame:
    scratch_dir = new_scratch_dir(answers.sparkSession)
    is_large = octet_length("body") > MIN_RANGES * range_bytes

    def write_body_to_file(response: dict) -> list[dict]:
        write_file_atomically(
            path := f"{scratch_dir}/{response['response_id']}.json", [response["body"]]
        )
        return [{"_path": path, "size_bytes": len(response["body"])}]

    large_df = answers.where(is_large).withColumn("body", col("body").cast("binary"))
    output_schema = (
        f"{answers.drop('body').schema.toDDL()}, _path string, size_bytes long"
    )
    files_df = checkpoint(flat_map_rows(large_df, write_body_to_file, output_schema))
    fallback_df = read_hard_bodies(answers.where(~is_large), fields)
    if files_df.isEmpty():
        return fallback_df
    parsed_df = read_in_ranges(files_df, fields, range_bytes)
    is_ok = col("status") == "ok"
    failed_df = checkpoint(parsed_df.where(~is_ok).drop("raw"))
    return stack(
        fallback_df,
        parsed_df.where(is_ok),
        failed_df.join(answers.selectExpr("response_id", "body AS raw"), "response_id"),
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Return each response's `status`, `error_message` and `record_count`, plus its `raw` body unless it is `ok`."""
    records_df = records(responses, lambda record: [])
    return records_df.where(coalesce("position", lit(1)) == 1).drop("position")


def failed_responses(responses: DataFrame) -> DataFrame:
    """Return the responses that are not `ok`, with their status, error message and `raw` body."""
    return (
        classify_responses(responses).where(col("status") != "ok").drop("record_count")
    )


def find_missing_fields(
    responses: DataFrame, required_fields: dict[str, list[str]] = REQUIRED_FIELDS
) -> DataFrame:
    """Return one row per record and missing required field. Keys set to `false` or `null` count as present."""

    def extract_missing_fields(record: Column) -> list[Column]:
        missing_checks = [
            when(
                (col("model") == model) & get_json_field(record, f"$.{field}").isNull(),
                field,
            )
            for model, fields in required_fields.items()
            for field in fields
        ]
        return [array_compact(array(*missing_checks)).alias("absent")]

    records_df = records(
        responses.where(col("model").isin(*required_fields)), extract_missing_fields
    ).where(col("position").isNotNull())
    return records_df.select(
        "response_id", "position", explode("absent").alias("field"), "model"
    )
