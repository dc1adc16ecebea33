"""Data quality checks to run on the exported tables before reporting."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    to_json,
    when,
)

from tillbook.functions.numbers import coalesce_zero
from tillbook.operators.joins import lookup_join
from tillbook.operators.shaping import stack
from tillbook.sources.tables import Tables
from tillbook.workspace import checkpoint

# Audited table -> {foreign key column: referenced table}. The column has the same name in both tables.
FOREIGN_KEYS = {
    "pos_lines": {"order_id": "pos_orders", "product_id": "product_variants"},
    "pos_orders": {"session_id": "pos_sessions"},
    "pos_payments": {"order_id": "pos_orders"},
    "stock_moves": {"product_id": "product_variants"},
}


def _audit_table(
    tables: Tables, table_name: str, late_threshold: timedelta
) -> DataFrame:
    df = getattr(tables, table_name)
    distinct_rows = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    violations = []
    for column, parent_table in FOREIGN_KEYS[table_name].items():
        parent_keys = (
            getattr(tables, parent_table)
            .select(column)
            .distinct()
            .withColumn(parent_table, lit(True))
        )
        distinct_rows = lookup_join(distinct_rows, parent_keys, [column], "left")
        violation = struct(
            lit(f"{parent_table}.{column}").alias("failed_reference"),
            col(column).alias("missing_id"),
        )
        violations.append(when(col(parent_table).isNull(), violation))

    is_orphan = coalesce(*violations).isNotNull()
    return distinct_rows.groupBy(
        lit(table_name).alias("table_name"),
        when(is_orphan, col(df.columns[0])).alias("row_id"),
        when(is_orphan, to_json(struct(*df.columns))).alias("raw"),
        array(*violations).alias("failures"),
    ).agg(
        F.sum("_copies").alias("row_count"),
        F.sum(col("_copies") - 1).alias("repeated_rows"),
        count_if(col("synced_at") - col("ts") > lit(late_threshold)).alias("late_rows"),
        count_if(is_orphan).alias("orphan_rows"),
    )


def audit_tables(
    tables: Tables, late_threshold: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Audit the tables in one pass, returning a row per orphan and a summary row per table for all other records."""
    return checkpoint(
        stack(
            *(
                _audit_table(tables, table_name, late_threshold)
                for table_name in FOREIGN_KEYS
            )
        )
    )


def orphans(findings: DataFrame) -> DataFrame:
    """Return one row per foreign key violation, with the `failed_reference` and the orphaned record as JSON."""
    return findings.select(
        "table_name", "row_id", inline(array_compact("failures")), "raw"
    )


def summarize_export_health(findings: DataFrame) -> DataFrame:
    """Count the total, duplicate, late and orphaned rows of each audited table, including empty tables."""
    table_names = findings.sparkSession.range(1).select(
        explode(lit(list(FOREIGN_KEYS))).alias("table_name")
    )
    counts = [
        coalesce_zero(F.sum(name)).alias(name)
        for name in ("row_count", "repeated_rows", "late_rows", "orphan_rows")
    ]
    return stack(findings, table_names).groupBy("table_name").agg(*counts)
