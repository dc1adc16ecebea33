"""Tests for sales, payments and orders against hand-computed results."""

from datetime import date, datetime
from pathlib import Path

import pytest

from tests import made_up
from tests.comparing import assert_same_rows
from tillbook.plans import payments as payment_plans
from tillbook.plans import responses as response_plans
from tillbook.retail import payments, sales, sessions
from tillbook.retail.monthly_sales import write_monthly_sales
from tillbook.settings import PaymentMethods, Period

JUNE = Period(datetime(2024, 6, 1), datetime(2024, 7, 1))


def line(product_id: int, label: str, qty: float, unit_price: int, **overrides) -> dict:
    fields = dict(
        product_id=product_id,
        label=label,
        qty=qty,
        unit_price=unit_price,
        price_total=qty * unit_price,
    )
    return {**fields, "category": "BAGS", **overrides}


def test_sales_are_grouped_by_variant_with_unweighted_mean_price(table):
    lines_df = table(
        "pos_lines",
        line(1, "Bag (Black)", 3, 7500),
        line(1, "Bag (Black)", 1, 3500),
        line(1, "Bag (Black)", 1, 3500, line_id=2),
        line(2, "Bag (Blue)", 2, 5000),
        line(3, "Tall Bottle (Red)", 11, 700),
        line(4, "Tall Bottle (White)", 1, 600),
    )
    sales_df = sales.sales_by_variant(
        lines_df, table("product_variants", dict(category="BAGS")), JUNE
    )
    assert_same_rows(
        sales_df.select("product", "qty_text", "unit_price", "total_price").collect(),
        [
            ("Bag (Black)", "4.0 Units", 5500.0, 26000),
            ("Bag (Blue)", "2.0 Units", 5000.0, 10000),
            ("Bottle", "1.0 Units", 600.0, 600),
            ("Bottle", "11.0 Units", 700.0, 7700),
        ],
    )


def test_sales_use_category_uom_and_drop_unmatched_categories(table):
    variants_df = table(
        "product_variants",
        dict(category="LACE", uom="Yards", active=False),
        dict(category="LACE"),
    )
    lines_df = table(
        "pos_lines",
        *(
            line(2, "LC2", 20, 1, category=category)
            for category in ("LACE", "Lace", None)
        )
    )
    sales_df = sales.sales_by_variant(lines_df, variants_df, JUNE)
    assert sales_df.select("category", "qty_text").collect() == [("LACE", "1 B - 5 Y")]


def test_empty_period_returns_no_rows_with_same_schema(table):
    lines_df = table("pos_lines", line(1, "Bag", 1, 1))
    variants_df = table("product_variants", dict(category="BAGS"))
    empty_df = sales.sales_by_variant(
        lines_df, variants_df, Period(JUNE.end, JUNE.start)
    )
    assert (
        empty_df.isEmpty()
        and empty_df.dtypes
        == sales.sales_by_variant(lines_df, variants_df, JUNE).dtypes
    )


def test_period_end_is_inclusive_for_payments_and_orders_but_exclusive_for_sales(table):
    boundary_rows = [dict(order_id=1, ts=JUNE.start), dict(order_id=2, ts=JUNE.end)]
    orders_df = table(
        "pos_orders", *({**row, "customer_id": 1} for row in boundary_rows)
    )
    payments_df = table(
        "pos_payments",
        *({**row, "method": "Customer Account"} for row in boundary_rows)
    )
    assert payments.get_deposits(payments_df, orders_df, JUNE).count() == 2
    assert [
        row.order_id
        for row in sales.filter_lines_in_period(
            table("pos_lines", *boundary_rows), JUNE
        ).collect()
    ] == [1]


@pytest.fixture
def paid(table):
    account_method = "Customer Account"
    rows = [
        (1, "Cash", 1000),
        (1, account_method, -400),
        (2, "POS", 2500),
        (2, account_method, 300),
    ]
    rows += [
        (3, account_method, 700),
        (3, account_method, 0),
        (3, "Voucher", 50),
        (4, account_method, 90),
    ]
    return table(
        "pos_payments",
        *(dict(zip(("order_id", "method", "amount"), row)) for row in rows)
    )


def test_payment_summary_excludes_account_and_unknown_methods(paid):
    summary_df = payments.payment_summary(paid, JUNE)
    assert summary_df.collect() == [
        (1, "Cash", 1000),
        (2, "Transfer", 0),
        (3, "POS", 2500),
        (4, "TOTAL", 3500),
    ]
    custom_summary_df = payments.payment_summary(
        paid, JUNE, PaymentMethods(transfer="Voucher")
    )
    assert custom_summary_df.collect()[1::2] == [(2, "Voucher", 50), (4, "TOTAL", 3550)]


def test_deposits_require_customer_and_order_in_period(table, paid):
    ada = dict(customer_id=1, customer="Ada")
    bola = dict(customer_id=2, customer="Bola")
    orders_df = table("pos_orders", ada, {}, bola, {**ada, "ts": "2024-05-01"})
    assert_same_rows(
        payments.with_total_row(payments.get_deposits(paid, orders_df, JUNE)).collect(),
        [
            (False, 2, "Ada", 400, None),
            (False, 5, "Bola", None, 700),
            (False, 6, "Bola", None, 0),
            (True, None, "TOTAL", 400, 700),
        ],
    )


def test_default_period_starts_at_latest_session_or_one_day_ago(table):
    now = datetime(2024, 6, 2, 8)
    tied_sessions_df = table(
        "pos_sessions",
        dict(start_at="2024-06-01 23:30"),
        dict(start_at="2024-06-01 23:30"),
        {},
    )
    assert sessions.get_default_period(tied_sessions_df, now).collect() == [
        (2, datetime(2024, 6, 2, 0, 30), datetime(2024, 6, 2, 9))
    ]
    assert sessions.get_current_shift(table("pos_sessions", {}), now) == Period(
        datetime(2024, 6, 1, 8), now
    )


def test_late_arriving_lines_overwrite_only_their_month_partition(table, archive):
    on_time_lines = [
        dict(ts=day, synced_at=day, price_total=10)
        for day in ("2024-04-10", "2024-05-10")
    ]
    late_line = dict(ts="2024-04-30 23:30", synced_at="2024-06-20", price_total=5)
    write_monthly_sales(table("pos_lines", *on_time_lines), archive, run_no=1)
    for _ in range(2):
        monthly_table = write_monthly_sales(
            table("pos_lines", *on_time_lines, late_line),
            archive,
            run_no=2,
            arrived_since=JUNE.start,
        )
    write_monthly_sales(
        table("pos_lines", *on_time_lines, late_line),
        archive,
        run_no=3,
        arrived_since=JUNE.end,
    )
    assert_same_rows(
        monthly_table.read().select("month", "total_price", "run_no").collect(),
        [(date(2024, 4, 1), 10, 1), (date(2024, 5, 1), 15, 2)],
    )
    assert len(list(Path(monthly_table.folder).rglob("month=2024-04-01"))) == 1


def test_upsert_orders_is_idempotent(spark, tmp_path, archive):
    order_fields = {
        "date_order": "2024-06-01 12:00:00",
        "session_id": [1, "POS/1"],
        "amount_total": 0.0,
        "state": "done",
    }
    data_dir = made_up.write_tables(
        tmp_path / "exports",
        pos_orders=[{}, dict(customer_id=7, customer="Ada"), {}],
        erp_responses=[
            made_up.answer(
                *({"id": order_id, **order_fields} for order_id in (1, 2, 4)), {"id": 3}
            )
        ],
    )
    first_run_df, second_run_df = (
        response_plans.upsert_orders(spark, data_dir, archive.folder).orderBy(
            "order_id"
        )
        for _ in range(2)
    )
    assert [row.action for row in first_run_df.collect()] == [
        "unchanged",
        "updated",
        "unchanged",
        "inserted",
    ]
    assert {row.action for row in second_run_df.collect()} == {"unchanged"}
    assert (
        first_run_df.drop("action").collect() == second_run_df.drop("action").collect()
    )
    assert archive.quarantine("merged_orders").read().select(
        "position", "reason"
    ).collect() == [(4, "no_ts")]


def test_audit_quarantines_orphan_once_per_foreign_key_violation(
    spark, tmp_path, archive
):
    data_dir = made_up.write_tables(
        tmp_path / "exports", pos_lines=[dict(line_id=1, order_id=8, product_id=9)] * 2
    )
    audit_df = payment_plans.audit_exports(spark, data_dir, archive.folder)
    assert audit_df.where("table_name = 'pos_lines'").collect() == [
        ("pos_lines", 2, 1, 0, 1)
    ]
    assert_same_rows(
        archive.quarantine("orphans").read().drop("raw").collect(),
        [
            ("pos_lines", 1, "pos_orders.order_id", 8),
            ("pos_lines", 1, "product_variants.product_id", 9),
        ],
    )
