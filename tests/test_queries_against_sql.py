"""Check that queries match their reference SQL, where it exists, and have scalable physical plans."""

import importlib
import re
import threading
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests.comparing import assert_matches_sql
from tillbook.plans import insights
from tillbook.plans.directory import all_queries

MODULES_WITHOUT_SQL = (insights.__name__,)
QUERIES_WITH_SQL = {
    name: query
    for name, query in all_queries().items()
    if query.__module__ not in MODULES_WITHOUT_SQL
}

# Matches Cartesian and nested loop joins, Python UDFs, and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|windowspecdefinition\([^,]* (ASC|DESC) "
)


def get_reference_sql(name: str) -> str:
    return getattr(
        importlib.import_module(f"{QUERIES_WITH_SQL[name].__module__}_sql"),
        name.upper(),
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since one query on tables this small cannot saturate the cores."""
    thread_state = threading.local()
    checkpoint = DataFrame.checkpoint
    write = DataFrame.write.fget

    def with_plan_capture(action):
        def wrapper(df):
            getattr(thread_state, "plans", []).append(get_physical_plan(df))
            return action(df)

        return wrapper

    def run_comparison(name: str, data_dir: str) -> tuple[int, str]:
        thread_state.plans = []
        result_df = all_queries()[name](spark, data_dir)
        row_count = (
            assert_matches_sql(result_df, get_reference_sql(name), data_dir)
            if name in QUERIES_WITH_SQL
            else len(result_df.collect())
        )
        return row_count, "\n".join([*thread_state.plans, get_physical_plan(result_df)])

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=6
    ) as pool:
        patch.setattr(DataFrame, "checkpoint", with_plan_capture(checkpoint))
        patch.setattr(DataFrame, "write", property(with_plan_capture(write)))
        yield {
            (case["name"], case["tables"]): pool.submit(
                run_comparison, case["name"], request.getfixturevalue(case["tables"])
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in all_queries() if name not in QUERIES_WITH_SQL]
)
@pytest.mark.parametrize("tables", ["small_dir"])
def test_query_without_sql_has_scalable_plan(comparisons, name, tables):
    row_count, plans = comparisons[name, tables].result()
    assert row_count > 0 and not UNSCALABLE_PLAN_PATTERN.search(plans)


def test_plan_check_detects_unpartitioned_window_and_nested_loop_join(spark):
    assert UNSCALABLE_PLAN_PATTERN.search(
        get_physical_plan(
            spark.sql("SELECT row_number() OVER (ORDER BY id) FROM range(3)")
        )
    )
    assert UNSCALABLE_PLAN_PATTERN.search(
        get_physical_plan(
            spark.sql("SELECT * FROM range(3) a JOIN range(3) b ON a.id < b.id")
        )
    )
