"""Operators that return documents must pass extra columns through unchanged, regardless of name or type."""

import pytest
from pyspark.sql.functions import expr, struct, to_json

from tests.llm.corpus import documents, generate_text
from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.fill_in_middle import fill_in_middle
from tillbook.llm.mixing import mix_sources, round_robin_weights
from tillbook.llm.scaled_sketch import sketch_documents
from tillbook.llm.simhash import drop_near_duplicates
from tillbook.llm.substring_dedup import (
    remove_repeated_passages,
    without_repeated_passages,
)
from tillbook.llm.suffix_dedup import remove_repeated_bytes

EXTRA_COLUMNS = {
    "fetched_at": "timestamp'2024-07-01 12:00:00'",
    "price": "CAST(1.5 AS decimal(30, 10))",
    "headers": "map('seen', array(timestamp'2024-01-01 00:00:00', NULL))",
    "origin": "named_struct('day', date'2024-01-01', 'text', X'FF')",
    "details": "parse_json('[1, null]')",
    "back`tick": "1",
}
OPERATORS = {
    "near copies": drop_near_duplicates,
    "repeated bytes": remove_repeated_bytes,
    "repeated passages": remove_repeated_passages,
    "cut passages": without_repeated_passages,
    "benchmark": lambda docs: drop_contaminated(
        docs, docs.sparkSession.sql("SELECT 1 AS item_id, 'absent' AS text")
    ),
    "mix": lambda docs: mix_sources(docs, round_robin_weights([1]), budget=1),
    "sketches": sketch_documents,
    "infilling": fill_in_middle,
}


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_columns_of_any_name_and_type_pass_through(spark, operator):
    def collect_extra_columns(df) -> list:
        row_struct = struct("*")
        return df.select(
            to_json(
                struct(*(row_struct[name].alias(name) for name in EXTRA_COLUMNS))
            ).alias("json")
        ).collect()

    docs = documents(spark, [generate_text(1, 50), generate_text(2, 50)])
    docs = docs.select(
        "*", *(expr(sql_expr).alias(name) for name, sql_expr in EXTRA_COLUMNS.items())
    )
    assert collect_extra_columns(operator(docs)) == collect_extra_columns(docs)
