"""Tests for the inventory list and stock ledger against hand-computed results, and for query sort order."""

from datetime import date

import pytest

from tests.comparing import connect_duckdb
from tillbook.plans import extracts, extracts_sql, sales_steps, sales_steps_sql
from tillbook.reports import inventory
from tillbook.retail import ledger
from tillbook.settings import SHOP, WAREHOUSE


class TestInventoryList:
    @pytest.fixture
    def printed(self, spark, table):
        catalog_df = spark.createDataFrame(
            [
                (1, "A (Red)", "LACE", "Yards"),
                (2, "B", "LACE", "Yards"),
                (3, "C (SIZE: XL)", "BAGS", "Units"),
            ],
            "product_id bigint, product string, category string, uom string",
        )
        quants_df = table(
            "stock_quants",
            dict(product_id=1, label="A (Red)", category="LACE", quantity=20),
            dict(product_id=1, label="A (Red)", category="LACE", quantity=5),
            dict(
                product_id=2,
                label="B",
                category="LACE",
                quantity=30,
                location=WAREHOUSE,
            ),
            dict(product_id=3, label="C (XL)", category="BAGS", quantity=4),
        )

        def collect_inventory_rows(**options):
            inventory_df = inventory.inventory_list(
                inventory.build_stock_lines(catalog_df, quants_df, **options)
            )
            return (
                inventory_df.orderBy("section_no", "row_no")
                .select("section_no", "title", "product", "qty_text")
                .collect()
            )

        return collect_inventory_rows

    def test_sections_follow_category_order_and_numbering_skips_empty_sections(
        self, printed
    ):
        assert printed(categories=["SEGO", "LACE", "BAGS", "LACE"]) == [
            (1, "Lace-Shop", "A (Red)", "1 B - 5 Y"),
            (1, "Lace-Shop", "A (Red)", "5 Y"),
            (1, "Lace-Shop", "B", "0 Y"),
            (2, "Bags-Shop", "C (SIZE: XL)", "4.0 Units"),
            (3, "Lace-Warehouse", "B", "2 B"),
        ]

    def test_lots_can_be_summed(self, printed):
        summed_rows = printed(locations=[SHOP], categories=["LACE"], sum_lots=True)
        assert summed_rows == [
            (1, "Lace-Shop", "A (Red)", "1 B - 10 Y"),
            (1, "Lace-Shop", "B", "0 Y"),
        ]

    def test_join_on_label_misses_stock_with_different_label(self, printed):
        assert printed(categories=["BAGS"], match_on="label") == [
            (1, "Bags-Shop", "C (SIZE: XL)", "0.0 Units")
        ]


class TestLedger:
    @pytest.fixture
    def rows(self, table):
        moves_df = table(
            "stock_moves",
            dict(ts="2022-06-01 00:00", src=WAREHOUSE, dst=SHOP, qty=20),
            dict(ts="2022-06-02 10:00", qty=5),
            dict(ts="2022-06-02 11:00", dst=SHOP, qty=2),
            dict(ts="2022-06-03 09:00", qty=5),
            dict(ts="2022-06-03 10:00", qty=99, state="cancel"),
            dict(ts="2022-06-02 10:00", qty=1, product_id=2),
        )
        quants_df = table("stock_quants", dict(quantity=3), dict(quantity=10, lot_id=1))

        def collect_ledger_rows(
            start=date(2022, 6, 1), end=date(2022, 6, 3), products=(1,), **options
        ):
            ledger_df = ledger.stock_ledger(
                moves_df,
                quants_df,
                start,
                end,
                locations=[SHOP],
                products=products,
                **options
            )
            return (
                ledger_df.orderBy("ts").select("qty_in", "qty_out", "balance").collect()
            )

        return collect_ledger_rows

    def test_balances_are_computed_backwards_from_first_quant_and_end_date_is_exclusive(
        self, rows
    ):
        assert rows() == [(20, 0, 18), (0, 5, 13), (2, 2, 15)]

    def test_period_filter_does_not_affect_balances(self, rows):
        assert rows(start=date(2022, 6, 2), end=None) == [
            (0, 5, 13),
            (2, 2, 15),
            (0, 5, 10),
        ]

    def test_moves_within_same_location_can_be_netted(self, rows):
        assert [row.balance for row in rows(net_self_moves=True)] == [20, 15, 15]

    def test_lots_can_be_summed(self, rows):
        assert [row.balance for row in rows(sum_lots=True)] == [21, 16, 18]

    def test_product_without_stock_has_zero_closing_balance(self, rows):
        assert rows(products=[2]) == [(0, 1, 0)]


@pytest.mark.parametrize(
    "query, sql",
    [
        (extracts.sort_quants, extracts_sql.SORT_QUANTS),
        (extracts.sort_moves, extracts_sql.SORT_MOVES),
        (extracts.limit_rows, extracts_sql.LIMIT_ROWS),
        (sales_steps.sort_by_product, sales_steps_sql.SORT_BY_PRODUCT),
    ],
    ids=["stock", "moves", "newest moves", "sales"],
)
def test_sort_order_matches_reference_sql(spark, awkward_dir, query, sql):
    expected = connect_duckdb(awkward_dir).sql(sql).fetchall()
    assert [row[:3] for row in query(spark, awkward_dir).collect()] == [
        row[:3] for row in expected
    ]
