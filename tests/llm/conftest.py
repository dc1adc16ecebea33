import os

import duckdb
import pytest


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture
def sql_rows(small_dir):
    """Return a function that runs DuckDB SQL on the smallest sample text tables and returns the sorted rows."""
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "labels", "pages"):
        connection.read_parquet(os.path.join(small_dir, f"{name}.parquet")).create_view(
            name
        )
    return lambda sql: sorted(connection.sql(sql).fetchall())
