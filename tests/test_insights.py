"""Test approximate aggregates against exact results, and models against held-out data."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list

from tests.comparing import assert_same_rows, connect_duckdb
from tillbook.learning import (
    categories,
    forecast,
    recommendations,
    segments,
    unusual_sessions,
)
from tillbook.plans import insights
from tillbook.plans.defaults import FORECAST_START, RECOMMEND_AT
from tillbook.plans.directory import all_queries
from tillbook.retail import estimates
from tillbook.sources.tables import Tables

INSIGHT_QUERIES = {
    name: query
    for name, query in all_queries().items()
    if query.__module__ == insights.__name__
}

PURCHASES_SQL = """
    SELECT customer_id, product_id, category, l.ts FROM pos_lines l JOIN pos_orders USING (order_id)
    WHERE qty > 0 AND customer_id IS NOT NULL"""


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", INSIGHT_QUERIES)
def test_empty_and_edge_case_inputs_produce_same_schema(
    spark, empty_dir, awkward_dir, name
):
    empty_df, edge_case_df = (
        INSIGHT_QUERIES[name](spark, input_dir)
        for input_dir in (empty_dir, awkward_dir)
    )
    assert empty_df.dtypes == edge_case_df.dtypes and edge_case_df.collect()
    assert empty_df.collect() == (
        [("all", None, None, 0)] if name == "approx_customer_reach" else []
    )


def test_customer_counts_are_exact_within_sketch_capacity(spark, data_dir):
    customers_by_group = defaultdict(set)
    for customer, _, category, ts in (
        connect_duckdb(data_dir)
        .sql(f"{PURCHASES_SQL} AND category IS NOT NULL")
        .fetchall()
    ):
        month = (ts + timedelta(hours=1)).date().replace(day=1)
        for group in [
            ("month", category, month),
            ("category", category, None),
            ("all", None, None),
        ]:
            customers_by_group[group].add(customer)
    reach_df = insights.approx_customer_reach(spark, data_dir)
    assert_same_rows(
        reach_df.collect(),
        [(*group, len(customers)) for group, customers in customers_by_group.items()],
    )

    by_category = {
        category: customers
        for (level, category, _), customers in customers_by_group.items()
        if level == "category"
    }
    expected_overlap = [
        (a, b, len(by_category[a] & by_category[b]))
        for a in by_category
        for b in by_category
        if a < b
    ]
    assert_same_rows(
        insights.approx_category_overlap(spark, data_dir).collect(), expected_overlap
    )


def test_customer_counts_are_within_tolerance_beyond_sketch_capacity(spark):
    orders = spark.range(400_000).selectExpr("id AS order_id", "id AS customer_id")
    lines = orders.selectExpr(
        "order_id",
        "1 AS qty",
        "TIMESTAMP_NTZ '2024-06-01' AS ts",
        "explode(array(if(order_id < 300000, 'A', NULL), if(order_id >= 200000, 'B', NULL))) AS category",
    )
    sketches = estimates.build_monthly_sketches(lines, orders)
    reach = {
        row.category: row.customers
        for row in estimates.estimate_customer_reach(sketches).collect()
    }
    assert reach == pytest.approx({"A": 300_000, "B": 200_000, None: 400_000}, rel=0.02)
    (overlap,) = estimates.estimate_category_overlap(sketches.drop("month")).collect()
    assert overlap.shared_customers == pytest.approx(100_000, rel=0.04)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        """SELECT company_id, date_trunc('month', ts + INTERVAL 1 HOUR)::DATE, list_sort(list(amount_total))
        FROM (SELECT DISTINCT * FROM pos_orders) WHERE amount_total > 0 AND state <> 'cancel' GROUP BY ALL"""
    )
    groups = {(company, month): amounts for company, month, amounts in exact.fetchall()}
    rows = insights.approx_order_value_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.order_count for row in rows} == {
        group: len(amounts) for group, amounts in groups.items()
    }
    for row in rows:
        amounts = groups[row[:2]]
        for quantile, value in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert value in amounts
            assert bisect_right(amounts, value) >= (quantile - 0.005) * len(amounts) - 1
            assert bisect_left(amounts, value) <= (quantile + 0.005) * len(amounts) + 1


def test_forecast_outperforms_naive_baseline(spark, medium_dir):
    def get_demand(start_date: date) -> dict:
        predicate = (
            f"qty > 0 AND ts >= DATE '{start_date}' AND ts < DATE '{start_date}' + 56"
        )
        sql = f"SELECT product_id, sum(qty) FROM (SELECT DISTINCT * FROM pos_lines) WHERE {predicate} GROUP BY 1"
        return defaultdict(int, connect_duckdb(medium_dir).sql(sql).fetchall())

    history = get_demand(FORECAST_START - timedelta(weeks=8))
    actuals = get_demand(FORECAST_START)
    weekly_df = insights.forecast_weekly_demand(spark, medium_dir)
    rows = (
        weekly_df.groupBy("product_id", "recent_qty")
        .agg(F.sum("forecast_qty"), collect_list("week_start"))
        .collect()
    )
    for product, recent, total, weeks in rows:
        assert recent == history[product] and 0 <= total < float("inf")
        assert sorted(weeks) == [
            FORECAST_START + timedelta(weeks=week) for week in range(8)
        ]
    forecast_error = sum(
        abs(total - float(actuals[product])) for product, _, total, _ in rows
    )
    assert forecast_error < 0.9 * sum(
        abs(float(recent - actuals[product])) for product, recent, _, _ in rows
    )


def test_constant_demand_forecast_ignores_future_sales_refunds_and_duplicates(table):
    history = [
        dict(ts=FORECAST_START - timedelta(weeks=weeks), qty=3)
        for weeks in range(1, 21)
    ]
    ignored = [
        dict(ts=FORECAST_START, qty=1000),
        dict(ts="2024-10-01", qty=-50),
        {**history[0], "line_id": 1},
    ]
    rows = forecast.forecast_demand(
        table("pos_lines", *history, *ignored), FORECAST_START
    ).collect()
    assert [(row.recent_qty, row.forecast_qty) for row in rows] == [
        (24, pytest.approx(3))
    ] * 8


def test_category_suggestions_meet_accuracy_threshold_regardless_of_partitioning(
    spark, medium_dir
):
    variants = Tables(spark, medium_dir).product_variants
    rows = categories.suggest_categories(variants).collect()
    labeled_rows = [row for row in rows if row.category is not None]
    assert len(rows) == variants.count() and all(
        0 <= row.confidence <= 1 for row in rows
    )
    assert sum(row.suggested == row.category for row in labeled_rows) >= 0.75 * len(
        labeled_rows
    )
    assert_same_rows(
        categories.suggest_categories(variants.repartition(7)).collect(), rows
    )


def test_category_suggestions_do_not_leak_labels_from_same_base_product(table):
    siblings = [dict(template_id=1, name="Zebra", category="ONLY HERE")] * 3
    suggestions_df = categories.suggest_categories(
        table("product_variants", *siblings, dict(template_id=2, name="Zebra"))
    )
    assert [row[2:] for row in suggestions_df.orderBy("product_id").collect()] == [
        (None, None)
    ] * 3 + [("ONLY HERE", 1.0)]

    names = {2: "Bag", 3: "Zebra", 4: "Bag"}
    other_variants = [
        dict(template_id=template, name=name, category=name.upper())
        for template, name in names.items()
    ]
    with_label, without_label = (
        categories.suggest_categories(
            table(
                "product_variants", {**siblings[0], "category": label}, *other_variants
            )
        )
        .where("product_id = 1")
        .first()[2:]
        for label in ("BAG", None)
    )
    assert with_label == without_label and with_label[0] == "ZEBRA"


def test_segments_have_low_inertia_and_are_numbered_by_spend(spark, medium_dir):
    rows = insights.customer_segments(spark, medium_dir).collect()
    rfm_sql = """SELECT customer_id, DATE '2025-01-01' - max(ts)::DATE, count(*), sum(amount_total)
        FROM (SELECT DISTINCT * FROM pos_orders) WHERE customer_id IS NOT NULL AND state <> 'cancel' GROUP BY 1"""
    assert_same_rows(
        [row[:4] for row in rows], connect_duckdb(medium_dir).sql(rfm_sql).fetchall()
    )

    features = np.log1p(np.array([row[1:4] for row in rows], dtype=float).clip(min=0))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    clusters = [
        features[[row.segment == segment for row in rows]] for segment in range(1, 6)
    ]
    assert sum(map(len, clusters)) == len(rows) and all(map(len, clusters))
    assert (
        sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)
        <= 0.38 * (features**2).sum()
    )
    assert (
        clusters[0][:, 2].mean() < clusters[2][:, 2].mean() < clusters[4][:, 2].mean()
    )


def test_identical_customers_share_a_segment(table):
    orders = table(
        "pos_orders",
        *(dict(customer_id=customer, amount_total=-5) for customer in range(3)),
    )
    assert [
        row.segment
        for row in segments.segment_customers(orders, date(2025, 1, 1)).collect()
    ] == [1, 1, 1]


def _backtest_recommendations(spark, data_dir: str):
    """Return each customer's purchases before and after the cutoff, and the recommendations made at the cutoff."""
    history = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(dict)
    for customer, product, _, ts in (
        connect_duckdb(data_dir).sql(PURCHASES_SQL).fetchall()
    ):
        (history if ts < RECOMMEND_AT else holdout)[customer].add(product)
    for customer, rank, product in insights.recommend_products(
        spark, data_dir
    ).collect():
        recommended[customer][rank] = product
    return history, holdout, recommended


def test_recommends_up_to_ten_unpurchased_products_per_customer(spark, awkward_dir):
    history, _, recommended = _backtest_recommendations(spark, awkward_dir)
    for customer, purchased in history.items():
        candidates = set().union(*history.values()) - purchased
        assert sorted(recommended[customer]) == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert len(set(recommended[customer].values()) & candidates) == len(
            recommended[customer]
        )


def test_recommendations_outperform_popularity_baseline(spark, medium_dir):
    history, holdout, recommended = _backtest_recommendations(spark, medium_dir)
    buyer_counts = Counter(
        product for purchased in history.values() for product in purchased
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        len(holdout[c] & set([p for p in best_sellers if p not in purchased][:10]))
        for c, purchased in history.items()
    )
    assert recommended.keys() == history.keys()
    assert (
        sum(
            len(holdout[customer] & set(ranked.values()))
            for customer, ranked in recommended.items()
        )
        >= 1.5 * baseline_hits
    )


def test_recommendations_ignore_purchases_after_cutoff(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    history_df = tables.pos_lines.where(
        f"ts < TIMESTAMP_NTZ '{RECOMMEND_AT}'"
    ).repartition(5)
    assert_same_rows(
        recommendations.recommend(
            history_df, tables.pos_orders, RECOMMEND_AT
        ).collect(),
        insights.recommend_products(spark, awkward_dir).collect(),
    )


def test_injected_session_anomalies_are_flagged_with_correct_reason(table):
    anomalies = {
        1: "refunds",
        2: "discounts",
        3: "short_payments",
        4: "stray_orders",
        5: "hours_open",
    }
    sessions, orders, lines, payments = [], [], [], []
    for session in range(1, 41):
        anomaly = anomalies.get(session)
        closing_day = 4 if anomaly == "hours_open" else 1
        order_ts = datetime(2024, 6, 1, 2 if anomaly == "stray_orders" else 12)
        sessions.append(
            dict(
                start_at="2024-06-01 08:00",
                stop_at=datetime(2024, 6, closing_day, 17, session),
            )
        )
        for order_index in range(12):
            order_id = len(orders) + 1
            qty = (
                -1
                if anomaly == "refunds" or (order_index == 0 and session % 3 == 0)
                else 1
            )
            orders.append(dict(session_id=session, amount_total=10, ts=order_ts))
            lines.append(
                dict(
                    order_id=order_id,
                    qty=qty,
                    unit_price=5 if anomaly == "discounts" else 10,
                )
            )
            payments.append(
                dict(order_id=order_id, amount=9 if anomaly == "short_payments" else 10)
            )
    unopened_session = {}
    indicators_df = unusual_sessions.compute_session_indicators(
        table("pos_sessions", *sessions, unopened_session),
        table("pos_orders", *orders),
        table("pos_lines", *lines),
        table("pos_payments", *payments),
    )
    scored = unusual_sessions.score_sessions(indicators_df).collect()
    assert len(scored) == 41
    assert {
        row.session_id: row.main_reason for row in scored if row.needs_review
    } == anomalies
