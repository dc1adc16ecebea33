"""Stock query tests against hand-computed results, covering boundary values and ties."""

from datetime import date, datetime

import pytest

from tillbook.plans import stock

SHOP, WAREHOUSE = "SP/Stock", "WH/Stock"


def make_receipt_move(qty, ts: str, **overrides) -> dict:
    return dict(src="Vendors", dst=SHOP, qty=qty, ts=ts) | overrides


def make_sale_move(qty, ts: str, **overrides) -> dict:
    return dict(src=SHOP, dst="Customers", qty=qty, ts=ts) | overrides


def test_month_end_balances_are_derived_from_current_stock(answer_to):
    march_receipt = make_receipt_move(10, "2024-03-31 23:59:59", move_id=9)
    moves = [
        make_sale_move(4, "2024-04-01"),
        make_sale_move(1, "2025-01-01"),
        make_sale_move(7, "2024-04-02", dst=SHOP),
        march_receipt,
        march_receipt,
    ]
    rows = answer_to(
        stock.month_end_stock,
        stock_moves=moves,
        stock_quants=[dict(quantity=3), dict(quantity=4)],
    )
    assert [row.month for row in rows] == [
        date(2024, month, 1) for month in range(1, 13)
    ]
    assert [row[3:] for row in rows] == [
        *[(2, 0, 0, 2)] * 2,
        (2, 10, 0, 12),
        (12, 0, 4, 8),
        *[(8, 0, 0, 8)] * 8,
    ]


def test_reconciliation_uses_full_move_history(answer_to):
    moves = [
        make_receipt_move(5, "2020-01-01"),
        make_sale_move(9, "2024-01-01", dst=SHOP),
        make_receipt_move(2, "2024-01-01", product_id=3),
    ]
    moves += [
        make_sale_move(1, "2024-01-01", state="draft"),
        make_receipt_move(1, "2024-01-01", dst="Not ours"),
    ]
    quants = [dict(quantity=2), dict(quantity=3), dict(product_id=2, quantity=4)]
    rows = answer_to(stock.stock_reconciliation, stock_moves=moves, stock_quants=quants)
    assert rows == [(2, SHOP, 1, 4, 0, 4), (3, SHOP, 0, 0, 2, -2)]


def test_sales_are_matched_to_moves_by_local_date(answer_to):
    rows = answer_to(
        stock.sales_against_moves,
        pos_lines=[
            dict(ts="2024-06-01 22:59", qty=2),
            dict(ts="2024-06-03", qty=2),
            dict(product_id=2),
        ],
        stock_moves=[
            make_sale_move(2, "2024-06-01 23:00"),
            make_sale_move(3, "2024-06-03"),
            make_receipt_move(1, "2024-06-03", src="Customers"),
        ],
        product_variants=[dict(product_id=2, product_type="service")],
    )
    assert rows == [(1, date(2024, 6, 1), 2, 0, 2), (1, date(2024, 6, 2), 0, 2, -2)]


def test_stockout_starts_at_zero_and_ends_at_next_positive_balance(answer_to):
    # With an opening stock of 2, the running balances are 0, -1, 4 and 0.
    moves = [
        make_sale_move(2, "2024-01-01"),
        make_sale_move(1, "2024-01-02"),
        make_receipt_move(5, "2024-01-02"),
        make_sale_move(4, "2024-01-09"),
    ]
    assert answer_to(stock.stockout_spells, stock_moves=moves, stock_quants=[{}]) == [
        (SHOP, 1, 1, datetime(2024, 1, 1), datetime(2024, 1, 2), 2, -1),
        (SHOP, 4, 1, datetime(2024, 1, 9), None, 1, 0),
    ]


def test_replenishment_rounds_demand_up_and_supply_down(answer_to):
    moves = [
        make_sale_move(40, "2024-10-03"),
        make_sale_move(99, "2024-10-02 23:59:59"),
        make_sale_move(99, "2025-01-01"),
    ]
    moves += [
        make_receipt_move(4, "2024-12-01", src="Customers"),
        *(
            make_sale_move(5, "2024-12-01", product_id=product_id)
            for product_id in (2, 3)
        ),
    ]
    rows = answer_to(
        stock.shop_replenishment,
        product_variants=[dict(uom="Yards"), {}, dict(active=False)],
        stock_quants=[
            dict(quantity=5),
            dict(quantity=44, location=WAREHOUSE),
            dict(product_id=2, quantity=5),
        ],
        stock_moves=moves,
    )
    assert rows == [(1, 36, 5, 44, 15, 3, 2)]


def test_ageing_allocates_stock_to_latest_receipts_first(answer_to):
    # Receipts are 30, 31, 90, 91, 180 and 181 days old.
    receipt_dates = [
        "2024-12-02",
        "2024-12-01 23:59",
        "2024-10-03",
        "2024-10-02",
        "2024-07-05",
        "2024-07-04",
    ]
    moves = [
        make_receipt_move(2**i, ts, product_id=product_id)
        for product_id in (1, 2, 3)
        for i, ts in enumerate(receipt_dates)
    ]
    quants = [
        dict(product_id=product_id, quantity=on_hand)
        for product_id, on_hand in [(1, 100), (2, 10), (3, 0)]
    ]
    rows = answer_to(
        stock.stock_ageing,
        stock_moves=[*moves, make_receipt_move(9, receipt_dates[0], src=SHOP)],
        stock_quants=quants,
    )
    assert rows == [(1, SHOP, 100, 1, 6, 24, 32, 37), (2, SHOP, 10, 1, 6, 3, 0, 0)]


def test_turnover_uses_time_weighted_stock_clamped_at_zero(answer_to):
    # The balance is 12, then -3, then 6, for 122 days each.
    moves = [
        make_sale_move(15, "2024-05-02"),
        make_receipt_move(9, "2024-09-01"),
        make_sale_move(1, "2025-01-01"),
    ]
    moves.append(make_sale_move(2, "2023-01-01", product_id=2))
    rows = answer_to(
        stock.stock_turnover, stock_moves=moves, stock_quants=[dict(quantity=5)]
    )
    assert rows == [(1, pytest.approx(6), 15, pytest.approx(2.5)), (2, 0, 0, None)]


def test_idle_stock_has_no_sales_for_over_ninety_days(answer_to):
    lines = [
        dict(ts="2024-10-03"),
        dict(product_id=2, ts="2024-10-02"),
        dict(product_id=3, ts="2024-12-01", qty=-1),
    ]
    quants = [
        dict(product_id=product_id, quantity=on_hand)
        for product_id, on_hand in [(1, 1), (2, 3), (3, 1), (4, 0)]
    ]
    variants = [{}, dict(cost=2), {}, {}]
    rows = answer_to(
        stock.idle_stock,
        product_variants=variants,
        stock_quants=quants,
        pos_lines=lines,
    )
    assert rows == [(2, "Bag", 3, 6, datetime(2024, 10, 2)), (3, "Bag", 1, None, None)]


def test_valuation_distinguishes_null_category_from_subtotal(answer_to):
    quants = [
        dict(quantity=4),
        dict(quantity=-1),
        dict(product_id=9, quantity=7),
        dict(quantity=5, usage="customer"),
    ]
    variants = [dict(category="BAGS", cost=2, list_price=5)]
    assert answer_to(
        stock.stock_valuation, stock_quants=quants, product_variants=variants
    ) == [
        ("all", None, None, 3, 1, 6, 15),
        ("category", SHOP, "BAGS", 2, 0, 6, 15),
        ("category", SHOP, None, 1, 1, 0, 0),
        ("location", SHOP, None, 3, 1, 6, 15),
    ]


def test_stock_on_hand_counts_sub_location_as_other(answer_to):
    location_quantities = [
        (SHOP, 20),
        (SHOP, -2),
        (WAREHOUSE, 3),
        ("WH/Stock/Annex", 1),
    ]
    quants = [
        *(
            dict(location=location, quantity=qty)
            for location, qty in location_quantities
        ),
        dict(product_id=9, quantity=1),
    ]
    rows = answer_to(
        stock.stock_on_hand,
        product_variants=[dict(uom="Yards"), {}],
        stock_quants=quants,
    )
    assert rows == [
        (1, "Bag", 18, 3, 1, 22, "1 B - 7 Y"),
        (2, "Bag", 0, 0, 0, 0, "0.0 Units"),
    ]


def test_inventory_matches_exact_label_regardless_of_product_id(answer_to):
    quants = [
        dict(label="bag", quantity=1),
        dict(product_id=9, quantity=2),
        dict(quantity=4),
    ]
    rows = answer_to(
        stock.inventory_by_label, product_variants=[{}], stock_quants=quants
    )
    assert rows == [(1, SHOP, "Bag", 2, 6, 2, 5), (1, WAREHOUSE, "Bag", 0, 0, 0, 0)]


def test_count_sheet_sorts_nulls_last(answer_to):
    quants = [
        {},
        dict(lot_id=1),
        dict(package_id=9),
        dict(product_id=2, inventory_date="2025-01-01"),
        {},
    ]
    rows = answer_to(
        stock.stock_count_sheet,
        stock_quants=[*quants, dict(location="K1"), dict(usage="view")],
    )
    expected = [
        (1, 5, False),
        (2, 4, False),
        (3, 3, True),
        (4, 2, True),
        (5, 6, False),
        (6, 1, True),
    ]
    assert [(row.quant_id, row.position, row.is_anchor) for row in rows] == expected


def test_done_moves_period_bounds_are_inclusive(answer_to):
    timestamps = [
        "2024-11-30 17:00",
        "2024-03-01 08:00",
        "2024-03-01 08:00",
        "2024-03-01 07:59:59",
        "2024-11-30 17:00:01",
    ]
    moves = [
        *(make_sale_move(1, ts) for ts in timestamps),
        make_sale_move(1, timestamps[0], move_id=1),
        dict(state="Done"),
    ]
    assert [
        row[:2] for row in answer_to(stock.done_moves_in_period, stock_moves=moves)
    ] == [(1, 3), (2, 1), (3, 2)]


def test_netted_ledger_sums_lots_and_nets_same_location_moves_to_zero(answer_to):
    moves = [
        make_sale_move(2, "2024-02-01"),
        make_receipt_move(5, "2024-01-01"),
        make_sale_move(9, "2024-02-01", dst=SHOP),
    ]
    rows = answer_to(
        stock.stock_ledger_netted,
        stock_moves=moves,
        stock_quants=[dict(quantity=4), dict(quantity=6)],
    )
    assert [(row.move_id, row.change, row.balance) for row in rows] == [
        (1, -2, 10),
        (2, 5, 12),
        (3, 0, 10),
    ]
