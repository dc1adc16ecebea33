"""Ingest saved ERP responses into typed tables, tracking everything that is rejected."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, when

from tillbook.operators.shaping import top_row_per_key, stack
from tillbook.sources.models import Model
from tillbook.sources.responses import records
from tillbook.sources.store import Archive, StoredTable
from tillbook.workspace import run_concurrently

# Identify the source of each record version. The latest version sorts last by these columns.
LINEAGE_COLUMNS = ["fetched_at", "response_id", "position"]
_REJECT_COLUMNS = ["model", "response_id", "position", "reason", "raw"]


def parse_records(responses: DataFrame, model: Model) -> DataFrame:
    """Return a model's typed records, including duplicates, plus one row per failed response.

    `reason` is null for a valid record. Otherwise it gives the rejection reason and `raw` holds the JSON, except for
    `too_large` records, which exceed Spark's limit of 128 MiB.
    """

    def extract_fields(record: Column) -> list[Column]:
        is_missing_id = (
            model.column(model.key, record).isNull() if model.key else lit(False)
        )
        reason = when(record.isNull(), "too_large").when(is_missing_id, "no_id")
        return [
            *model.columns(record),
            reason.alias("reason"),
            when(is_missing_id, to_json(record)).alias("record"),
        ]

    is_failed = col("status") != "ok"
    records_df = records(responses.where(col("model") == model.name), extract_fields)
    return records_df.where(is_failed | col("position").isNotNull()).select(
        "model",
        *LINEAGE_COLUMNS,
        *model.fields,
        when(is_failed, col("status")).otherwise(col("reason")).alias("reason"),
        when(is_failed, col("raw")).otherwise(col("record")).alias("raw"),
    )


def filter_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed records that have no rejection reason."""
    return parsed_df.where(col("reason").isNull()).drop("model", "reason", "raw")


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the rows with a rejection reason, such as failed responses and records without an id."""
    return parsed_df.where(col("reason").isNotNull()).select(*_REJECT_COLUMNS)


def get_latest_records(parsed_df: DataFrame, model: Model) -> DataFrame:
    """Return the most recently fetched version of each record. Nulls are not filled from older versions."""
    return (
        top_row_per_key(filter_valid_records(parsed_df), [model.key], LINEAGE_COLUMNS)
        if model.key
        else filter_valid_records(parsed_df)
    )


def ingest_current_records(responses: DataFrame, model: Model) -> DataFrame:
    """Return a model's typed table, for callers that do not need the rejects."""
    return get_latest_records(parse_records(responses, model), model).select(
        *model.fields
    )


@dataclass(frozen=True)
class Ingested:
    """Ingestion result for one model: valid `rows` with their lineage, and `rejects` with a reason."""

    model: Model
    rows: DataFrame
    rejects: DataFrame

    def having(self, *columns: str) -> "Ingested":
        """Reject rows with a null in any of `columns`, with the reason `no_<column>`."""
        reason = coalesce(*(when(col(name).isNull(), f"no_{name}") for name in columns))
        return self.rejecting(reason)

    def rejecting(self, reason: Column) -> "Ingested":
        """Reject rows for which `reason` is not null."""
        flagged_df = self.rows.withColumns(
            {
                "model": lit(self.model.name),
                "reason": reason,
                "raw": to_json(struct(*self.model.fields)),
            }
        )
        return Ingested(
            self.model,
            filter_valid_records(flagged_df),
            stack(self.rejects, rejected(flagged_df)),
        )

    @property
    def table(self) -> DataFrame:
        """The rows with only the model's columns, plus `response_id` and `position` if the model has no key."""
        fallback_key_columns = [] if self.model.key else ["response_id", "position"]
        return self.rows.select(*fallback_key_columns, *self.model.fields)


def ingest(responses: DataFrame, model: Model) -> Ingested:
    """Parse a model's responses once, and split the result into deduplicated records and rejects."""
    parsed_df = parse_records(responses, model)
    return Ingested(model, get_latest_records(parsed_df, model), rejected(parsed_df))


def ingest_all(responses: DataFrame, *models: Model) -> list[Ingested]:
    """Run `ingest` for several models concurrently."""
    return run_concurrently(
        responses.sparkSession, *(partial(ingest, responses, model) for model in models)
    )


def quarantine(archive: Archive, name: str, *ingested: Ingested) -> None:
    """Overwrite a job's quarantine table with the rejects from this run."""
    archive.quarantine(name).replace_all(
        stack(*(result.rejects for result in ingested))
    )


def store(responses: DataFrame, model: Model, archive: Archive) -> StoredTable:
    """Rebuild a model's typed table and its quarantine table from all saved responses."""
    ingested = ingest(responses, model)
    table = archive.table(model.table)
    run_concurrently(
        archive.spark,
        partial(table.replace_all, ingested.table),
        partial(quarantine, archive, model.table, ingested),
    )
    return table
