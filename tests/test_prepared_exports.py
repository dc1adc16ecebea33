"""Test that prepared exports give the same results with one less shuffle and with date partition pruning."""

from datetime import date, datetime
from pathlib import Path

import pytest

from tests import made_up
from tests.comparing import assert_matches_sql
from tests.test_queries_against_sql import (
    QUERIES_WITH_SQL,
    get_physical_plan,
    get_reference_sql,
)
from tillbook import cli
from tillbook.plans import reports, sales, stock

TIMESTAMPED_TABLES = ("pos_lines", "pos_orders", "pos_payments", "stock_moves")


def run_prepare_exports(input_dir: str, output_dir: Path) -> str:
    cli.main(["prepare", "--input", input_dir, "--output", str(output_dir)])
    return str(output_dir)


@pytest.fixture(scope="module")
def awkward_days(spark, awkward_dir, tmp_path_factory) -> str:
    return run_prepare_exports(awkward_dir, tmp_path_factory.mktemp("days"))


@pytest.mark.parametrize(
    "name",
    [
        "sales_by_variant",
        "customer_deposits",
        "stock_ledger",
        "shop_replenishment",
        "refile_late_sales",
        "requested_payment_totals",
        "requested_sales_reports",
        "movement_report",
        "stream_variant_sales",
        "order_reconciliation",
        "sales_against_moves",
        "refund_matching",
    ],
)
def test_prepared_exports_preserve_query_results(
    spark, awkward_dir, awkward_days, name
):
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, awkward_days),
        get_reference_sql(name),
        awkward_dir,
    )


def test_prepared_exports_skip_deduplication(spark, awkward_dir, awkward_days):
    raw_plan, prepared_plan = (
        get_physical_plan(sales.sales_by_variant(spark, input_dir))
        for input_dir in (awkward_dir, awkward_days)
    )
    assert (
        prepared_plan.count("HashAggregate") == raw_plan.count("HashAggregate") - 2
        and "line_id" not in prepared_plan
    )


def test_duplicate_file_in_prepared_directory_is_not_double_counted(spark, tmp_path):
    prepared_dir = run_prepare_exports(
        made_up.write_tables(tmp_path / "exports", pos_payments=[dict(amount=5)]),
        tmp_path / "ready",
    )
    (part_file,) = Path(prepared_dir).glob("pos_payments.parquet/*/*.parquet")
    part_file.with_name("sent-again.parquet").write_bytes(part_file.read_bytes())
    assert (
        QUERIES_WITH_SQL["payment_summary"](spark, prepared_dir)
        .where("name = 'TOTAL'")
        .first()
        .total
        == 5
    )


def test_existing_table_is_not_overwritten(spark, awkward_dir, awkward_days):
    with pytest.raises(Exception, match="already exists"):
        run_prepare_exports(awkward_dir, Path(awkward_days))


def test_reports_prune_earlier_date_partitions(spark, tmp_path):
    report_period = ("2024-06-01 9:00:00", "2024-06-02 9:00:00")
    exports_dir = made_up.write_tables(
        tmp_path / "exports",
        product_variants=[dict(category="BAGS")],
        pos_sessions=[dict(start_at="2024-06-01")],
        report_requests=[
            made_up.request("sales", *report_period),
            made_up.request("movement", *report_period, product="Bag"),
        ],
        **dict.fromkeys(
            TIMESTAMPED_TABLES,
            [dict(ts="2024-01-01"), dict(ts="2024-05-31"), dict(ts="2024-06-01 12:00")],
        ),
    )
    prepared_dir = run_prepare_exports(exports_dir, tmp_path / "days")
    for path in Path(prepared_dir).glob("*/ts_date=2024-05-31/*.parquet"):
        # Corrupt the file so that any job that reads it fails.
        path.write_bytes(b"not Parquet")

    assert {
        row.outcome for row in reports.run_report_queue(spark, prepared_dir).collect()
    } == {"filed"}
    assert (
        reports.sales_report(
            spark, prepared_dir, datetime(2024, 6, 1, 9), datetime(2024, 6, 2)
        ).count()
        > 0
    )
    assert stock.stock_ledger(spark, prepared_dir, start=date(2024, 6, 1)).count() == 1
    with pytest.raises(Exception, match="ts_date=2024-05-31"):
        sales.sales_by_variant(spark, prepared_dir).collect()


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = (
        QUERIES_WITH_SQL["customer_deposits"](spark, small_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        "EqualTo(method,Customer Account)" in plan and "IsNotNull(customer_id)" in plan
    )
    assert "synced_at" not in plan and "amount_total" not in plan
