"""Tests for reconciling a report's product total with its takings."""

from tests import made_up
from tillbook.plans.reports import explain_takings


def test_adjustments_match_hand_computed_values(answer_to):
    start = "2024-06-01 08:00"
    noon = "2024-06-01 12:00"
    end = "2024-06-01 17:00"
    lines = [
        dict(order_id=1, ts=start, category="BAGS", price_total=100),
        dict(order_id=1, ts=start, category="BAGS", price_total=100, line_id=1),
        dict(order_id=1, ts=noon, category="bags", price_total=20),
        dict(order_id=2, ts=end, category="BAGS", price_total=999),
        dict(order_id=3, ts="2024-05-31", category="BAGS", price_total=999),
        dict(order_id=3, ts="2024-06-02", category="BAGS", price_total=999),
    ]
    payments = [
        dict(order_id=1, ts=end, amount=50),
        dict(order_id=1, ts="2024-06-01 10:00", method="Customer Account", amount=30),
        dict(order_id=1, ts=start, method="cash", amount=4),
        dict(order_id=1, ts="2024-06-01 17:00:01", amount=36),
        dict(order_id=2, ts=noon, method="POS", amount=7),
        dict(order_id=3, ts=noon, method="Transfer", amount=2),
        dict(order_id=4, ts=noon, amount=500),
        dict(order_id=4, ts=noon, method="Customer Account", amount=-500),
    ]
    periods = [
        ("2024-06-01 9:0:0", "2024-06-01 18:0:0"),
        ("2024-06-03 9:0:0", "2024-05-01 9:0:0"),
    ]
    requests = [made_up.request("sales", *period) for period in periods]
    tables = dict(
        pos_lines=lines, pos_payments=payments, product_variants=[dict(category="BAGS")]
    )
    assert answer_to(explain_takings, report_requests=requests, **tables) == [
        (1, "Jun 24", "01 Jun 24 - 01 Jun 24", 100, 20, 36, 9, 500, 30, 4, 559),
        (2, "Jun 24", "03 Jun 24 - 01 May 24", 0, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_adjustments_reconcile_reported_total_with_takings(spark, awkward_dir):
    for row in explain_takings(spark, awkward_dir).collect():
        gross_total = row.reported + row.unreported + row.other_orders + row.account_in
        assert (
            row.takings
            == gross_total - row.unpaid - row.account_out - row.other_methods
        )
