"""Check that jobs are idempotent: rerunning into the same archive creates no duplicates."""

import pytest

from tests.comparing import assert_matches_sql
from tests.test_queries_against_sql import QUERIES_WITH_SQL, get_reference_sql


@pytest.mark.parametrize(
    "name",
    [
        "ingest_grouped_sales",
        "variant_history",
        "sales_from_responses",
        "sink_report",
        "stream_hourly_takings",
    ],
)
def test_rerun_is_idempotent(spark, awkward_dir, archive, name):
    QUERIES_WITH_SQL[name](spark, awkward_dir, out_dir=archive.folder)
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, awkward_dir, out_dir=archive.folder),
        get_reference_sql(name),
        awkward_dir,
    )
