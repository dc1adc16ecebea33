"""Tests for sales and payment queries against hand-computed results, covering boundary values and ties."""

from datetime import date, datetime

import pytest

from tests.comparing import connect_duckdb
from tests.made_up import answer, request
from tillbook.plans import insights, payments, reports, sales
from tillbook.plans import sql_parts as sql

ACCOUNT_PAYMENT_METHOD = "Customer Account"


def test_pivot_uses_local_months_and_distinguishes_null_from_zero(answer_to):
    totals_by_ts = {
        "2023-12-31 23:00": 1,
        "2024-01-31 23:00": 2,
        "2024-02-10": -2,
        "2024-12-31 23:00": 8,
    }
    lines = [dict(ts=ts, price_total=total) for ts, total in totals_by_ts.items()]
    assert answer_to(sales.monthly_sales_pivot, pos_lines=lines) == [
        (1, 1, 0, *[None] * 10, 9)
    ]


def test_best_variant_tie_is_broken_by_lowest_id(answer_to):
    lines = [
        dict(product_id=product_id, price_total=total)
        for product_id, total in [(2, 5), (1, 5), (4, -1), (9, 7)]
    ]
    variants = [dict(name="First"), {}, {}, dict(template_id=2)]
    rows = answer_to(
        sales.sales_by_base_product, pos_lines=lines, product_variants=variants
    )
    assert rows == [(1, 2, 10, 2, 1, 1, "First", 0.5), (2, 1, -1, 1, 0, 4, "Bag", None)]


def test_top_sellers_previous_rank_can_exceed_ten_and_uses_only_prior_month(answer_to):
    sale_events = [
        *((product_id, "2024-01-31 22:59") for product_id in range(1, 13)),
        (12, "2024-01-31 23:00"),
        (1, "2024-03-05"),
    ]
    lines = [
        dict(product_id=product_id, ts=ts, category="BAGS", price_total=5)
        for product_id, ts in sale_events
    ]
    assert [
        row[1:]
        for row in answer_to(
            sales.top_sellers, pos_lines=[*lines, dict(price_total=99)]
        )
    ] == [
        *((date(2024, 1, 1), rank, rank, 5, None) for rank in range(1, 11)),
        (date(2024, 2, 1), 1, 12, 5, 12),
        (date(2024, 3, 1), 1, 1, 5, None),
    ]


def test_product_starting_at_exactly_80_or_95_percent_gets_next_abc_class(answer_to):
    totals = [5, 40, 40, 7, 8, 0, -3]
    lines = [
        dict(product_id=product_id, price_total=total)
        for product_id, total in enumerate(totals, start=1)
    ]
    expected = [
        (1, 5, 5, 100, "C"),
        (2, 40, 1, 40, "A"),
        (3, 40, 2, 80, "A"),
        (4, 7, 4, 95, "B"),
        (5, 8, 3, 88, "B"),
    ]
    assert answer_to(sales.abc_classes, pos_lines=lines) == expected


def test_list_price_is_effective_from_fetch_timestamp(answer_to):
    price_responses = [
        answer(
            dict(id=1, name="Bag", lst_price=price),
            model="product.product",
            fetched_at=fetched_at,
        )
        for fetched_at, price in [("2024-02-01", 10), ("2024-03-01", 20)]
    ]
    lines = [
        dict(ts=ts, price_total=9)
        for ts in ("2024-01-31", "2024-02-29 23:59:59", "2024-03-01")
    ]
    rows = answer_to(
        sales.discounts_against_list,
        erp_responses=price_responses,
        pos_lines=[*lines, dict(qty=-1)],
    )
    assert rows == [(1, 2, 1, 30, 18, pytest.approx(0.4))]


def test_margin_is_null_when_cost_is_missing(answer_to):
    lines = [
        dict(qty=3, price_total=30),
        dict(qty=-1, price_total=-10),
        dict(product_id=2, price_total=4),
    ]
    lines.append(dict(ts="2024-11-30 17:00", price_total=99))
    rows = answer_to(
        sales.gross_margin, pos_lines=lines, product_variants=[dict(cost="7.5")]
    )
    assert rows == [(1, 2, 20, 15, 5, 0.25), (2, 1, 4, None, None, None)]


def test_refund_matches_latest_strictly_earlier_sale_for_same_customer(answer_to):
    purchases = [
        dict(ts="2024-05-01", qty=9),
        dict(ts="2024-05-01", qty=2),
        dict(qty=9),
    ]
    purchases.append(dict(order_id=2, ts="2024-05-09"))
    refunds = [dict(qty=-2), dict(qty=-3), dict(qty=-1, order_id=3)]
    orders = [dict(customer_id=7), dict(customer_id=8), {}]
    assert answer_to(
        sales.refund_matching, pos_lines=purchases + refunds, pos_orders=orders
    ) == [
        (5, 1, 7, 2, datetime(2024, 5, 1), False),
        (6, 1, 7, 2, datetime(2024, 5, 1), True),
        (7, 1, None, None, None, None),
    ]


def test_unreported_sales_include_reason(answer_to):
    lines = [
        dict(category=category, price_total=3) for category in ("BAGS", "bags", None)
    ]
    rows = answer_to(
        sales.unreported_sales,
        pos_lines=lines,
        product_variants=[dict(category="BAGS")],
    )
    assert rows == [
        (1, "Bag", "bags", 1, 3, "category_not_in_catalog"),
        (1, "Bag", None, 1, 3, "no_category"),
    ]


def test_reported_and_unreported_sales_sum_to_total_sales(spark, awkward_dir):
    results = [
        query(spark, awkward_dir).collect()
        for query in (sales.sales_by_variant, sales.unreported_sales)
    ]
    season_total_sql = f"SELECT sum(price_total) FROM {sql.SALE_LINES} WHERE ts >= {sql.SEASON_START} AND ts < {sql.SEASON_END}"
    assert all(results)
    total = sum(row.total_price for rows in results for row in rows)
    assert connect_duckdb(awkward_dir).sql(season_total_sql).fetchall() == [(total,)]


def test_payments_are_allocated_pro_rata_across_order_lines(answer_to):
    lines = [
        dict(price_total=30),
        dict(price_total=-10, product_id=9, ts="2024-06-30 23:00"),
        dict(order_id=2),
    ]
    rows = answer_to(
        sales.sales_fact_table,
        pos_lines=lines,
        pos_orders=[dict(customer_id=7)],
        pos_payments=[
            dict(amount=8),
            dict(amount=2, method="cash"),
            dict(order_id=2, amount=5),
        ],
        pos_sessions=[{}],
        product_variants=[dict(category="BAGS")],
    )
    assert rows == [
        (
            1,
            date(2024, 6, 1),
            1,
            1,
            "Till 1",
            1,
            7,
            "done",
            1,
            1,
            "Bag",
            "BAGS",
            1,
            30,
            12,
            0,
            0,
            0,
            3,
        ),
        (
            2,
            date(2024, 7, 1),
            1,
            1,
            "Till 1",
            1,
            7,
            "done",
            9,
            None,
            None,
            None,
            1,
            -10,
            -4,
            0,
            0,
            0,
            -1,
        ),
        (3, date(2024, 6, 1), 2, *[None] * 5, 1, 1, "Bag", "BAGS", 1, 0, *[None] * 5),
    ]


def test_cash_up_excludes_cancelled_orders_and_counts_payments_after_close(answer_to):
    payment_rows = [
        dict(amount=6),
        dict(amount=1, method="POS ", ts="2024-06-01 12:00:01"),
        dict(amount=2, method=ACCOUNT_PAYMENT_METHOD),
    ]
    rows = answer_to(
        payments.session_cash_up,
        pos_sessions=[dict(stop_at="2024-06-01 12:00"), {}],
        pos_orders=[dict(amount_total=10), dict(amount_total=50, state="cancel")],
        pos_payments=[*payment_rows, dict(order_id=2, amount=50)],
    )
    assert rows == [(1, "Till 1", 1, 10, 6, 0, 0, 2, 1, -1, 1), (2, "Till 1", *[0] * 9)]


def test_order_reconciliation_reports_first_matching_finding(answer_to):
    rows = answer_to(
        payments.order_reconciliation,
        pos_orders=[dict(amount_total=10)] * 4,
        pos_lines=[
            dict(order_id=order_id, price_total=total)
            for order_id, total in enumerate([10, 9, 10, 10], start=1)
        ],
        pos_payments=[
            dict(order_id=order_id, amount=amount)
            for order_id, amount in enumerate([10, 9, "9.99", "10.01", 0], start=1)
        ],
    )
    expected = [(2, "lines_differ"), (3, "underpaid"), (4, "overpaid"), (5, "no_order")]
    assert [(row.order_id, row.finding) for row in rows] == expected


def test_statement_balance_is_partitioned_by_customer_id_and_ordered_by_time_then_payment(
    answer_to,
):
    payment_rows = [
        dict(amount=30),
        dict(amount=-100),
        dict(amount=5, ts="2024-01-01"),
        dict(amount=0, order_id=2),
    ]
    rows = answer_to(
        payments.customer_statements,
        pos_orders=[
            dict(customer_id=7, customer="Ada"),
            dict(customer_id=8, customer="Ada"),
        ],
        pos_payments=[
            *(payment | {"method": ACCOUNT_PAYMENT_METHOD} for payment in payment_rows),
            dict(amount=9),
        ],
    )
    assert [row[3:] for row in rows] == [
        (None, 30, -35),
        (100, None, 65),
        (None, 5, -5),
        (None, 0, 0),
    ]


def test_customer_accounts_are_settled_fifo(answer_to):
    account_entries = [
        (1, 30, "01-01"),
        (1, -50, "01-11"),
        (1, 20, "02-01"),
        (1, 15, "12-22"),
        (1, -5, "12-25"),
    ]
    account_entries.append((2, -9, "03-01"))
    payment_rows = [
        dict(
            order_id=order_id,
            amount=amount,
            ts=f"2024-{day}",
            method=ACCOUNT_PAYMENT_METHOD,
        )
        for order_id, amount, day in account_entries
    ]
    orders = [dict(customer_id=7), dict(customer_id=8)]
    rows = answer_to(
        payments.settle_customer_accounts,
        pos_payments=[*payment_rows, dict(method=ACCOUNT_PAYMENT_METHOD)],
        pos_orders=orders,
    )
    assert rows == [
        (7, 2, 1, 30, 10),
        (7, 2, 3, 20, 0),
        (7, 5, 4, 5, 3),
        (7, None, 4, 10, 10),
        (8, 6, None, 9, None),
    ]


def test_requested_totals_use_inclusive_bounds_and_are_zero_for_reversed_period(
    answer_to,
):
    start = "2024-06-01 13:00:00"
    end = "2024-06-01 14:00:00"
    requests = [
        request("sales", start, end),
        request("sales", end, start),
        request("movement", start, end),
    ]
    times = ["11:59:59", "12:00", "13:00", "13:00:00.000001"]
    payment_rows = [
        *(dict(ts=f"2024-06-01 {ts}", amount=2**n) for n, ts in enumerate(times)),
        dict(amount=9, method=ACCOUNT_PAYMENT_METHOD),
    ]
    rows = answer_to(
        reports.requested_payment_totals,
        report_requests=requests,
        pos_payments=payment_rows,
    )
    assert rows == [(1, 6, 0, 0, 9, 6), (2, 0, 0, 0, 0, 0)]


def test_rows_synced_strictly_after_request_trigger_reprint_even_if_net_zero(answer_to):
    period = ("2024-06-01 0:00:00", "2024-06-02 13:00:00")
    requested_at = "2024-06-05"
    late_synced_at = "2024-06-06"
    arrivals = [(9, requested_at), (4, late_synced_at), (-4, late_synced_at)]
    lines = [
        dict(price_total=total, synced_at=synced_at, category="BAGS")
        for total, synced_at in arrivals
    ]
    payment_rows = [
        dict(ts=f"2024-06-02 {ts}", amount=3, synced_at="2024-06-07")
        for ts in ("12:00", "12:00:00.5")
    ]
    rows = answer_to(
        reports.reports_to_reprint,
        report_requests=[
            request(report_type, *period, requested_at=requested_at, product="Bag")
            for report_type in ("sales", "movement")
        ],
        product_variants=[dict(category="BAGS")],
        pos_lines=[*lines, dict(synced_at="2024-07-01")],
        pos_payments=[
            *payment_rows,
            dict(method=ACCOUNT_PAYMENT_METHOD, amount=50, synced_at=late_synced_at),
        ],
        stock_moves=[
            dict(synced_at=requested_at),
            dict(ts="2024-06-02", synced_at=late_synced_at),
        ],
    )
    assert [row[3:] for row in rows] == [
        (True, 2, 0, 2, 3, 0, datetime(2024, 6, 7)),
        (False, 0, 0, 0, 0, 0, None),
    ]


def test_recent_sessions_returns_latest_80_in_local_time(answer_to):
    sessions = [
        dict(start_at="2024-06-30 23:30"),
        *[dict(start_at="2024-06-01")] * 81,
        {},
    ]
    rows = answer_to(payments.recent_sessions, pos_sessions=sessions)
    assert [row.session_id for row in rows] == [1, *range(82, 3, -1)]
    assert rows[0] == (1, 1, "Till 1", datetime(2024, 7, 1, 0, 30), None, "closed")


def test_quantiles_preserve_decimal_amounts_beyond_double_precision(answer_to):
    amounts = ["99999999999999.99", "9999999999999999.99"]
    orders = [
        dict(company_id=company_id, amount_total=amount)
        for company_id, amount in enumerate(amounts)
    ]
    rows = answer_to(insights.approx_order_value_quantiles, pos_orders=orders)
    assert [{str(value) for value in row[3:]} for row in rows] == [
        {amount} for amount in amounts
    ]
