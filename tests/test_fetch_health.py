"""Tests for outage and missing record detection. Responses are synthetic; many are deliberately malformed."""

import json
import random
from datetime import datetime
from itertools import groupby

from tests import made_up
from tests.comparing import assert_same_rows
from tillbook.plans.responses import fetch_outages, records_to_refetch
from tillbook.sources.fetch_health import find_missing_ranges, find_outages


def day(day_of_month: int) -> datetime:
    return datetime(2024, 12, day_of_month)


def make_error_response(message: str | None, **columns) -> dict:
    return {"body": json.dumps({"error": {"message": message}}), **columns}


def test_outages_are_detected_in_fetch_order_per_model(answer_to):
    responses = [
        made_up.answer(fetched_at=day(4)),
        make_error_response("expired", fetched_at=day(2)),
        make_error_response(None, fetched_at=day(3)),
        made_up.answer(fetched_at=day(1)),
        {"body": '{"result": {"rec', "fetched_at": day(3)},
        {"body": None, "fetched_at": day(4)},
        {"body": "{}", "fetched_at": day(1), "model": "pos.payment"},
        made_up.answer(fetched_at=day(3), model="pos.payment"),
    ]
    assert answer_to(fetch_outages, erp_responses=responses) == [
        ("pos.order", 2, day(1), day(2), day(3), day(4), 3, 0, 1, 2, 0, "expired"),
        ("pos.order", 6, day(4), day(4), day(4), None, 1, 1, 0, 0, 0, None),
        ("pos.payment", 7, None, day(1), day(1), day(3), 1, 0, 0, 0, 1, None),
    ]


def test_outage_spanning_multiple_partitions_is_not_split(spark):
    responses_df = spark.range(6000).selectExpr(
        "'pos.order' AS model",
        "TIMESTAMP_NTZ '2024-12-01' AS fetched_at",
        "id AS response_id",
        "if(id BETWEEN 1000 AND 4999, 'empty', 'ok') AS status",
        "CAST(NULL AS STRING) AS error_message",
    )
    assert find_outages(responses_df).select(
        "first_response_id", "failures"
    ).collect() == [(1000, 4000)]


def test_refetches_only_records_missing_from_valid_responses(answer_to):
    ts_by_id = {
        1: day(10),
        2: day(11),
        5: day(20),
        6: day(12),
        7: day(13),
        8: day(14),
        9: datetime(2025, 1, 1),
    }
    orders = [dict(order_id=order_id, ts=ts) for order_id, ts in ts_by_id.items()]
    truncated_response = {"body": made_up.answer({"id": 6}, {"id": 7})["body"][:-2]}
    retry_response = made_up.answer({"id": 7}, {"id": 7}, {"id": 3}, {"id": False})
    assert answer_to(
        records_to_refetch,
        pos_orders=orders * 2,
        stock_moves=[
            dict(move_id=7, ts=day(15)),
            dict(move_id=8, ts=day(15), state="draft"),
        ],
        erp_responses=[truncated_response, retry_response],
    ) == [
        ("pos.order", 2, 6, 3, day(11), day(20)),
        ("pos.order", 8, 8, 1, day(14), day(14)),
        ("stock.move.line", 7, 7, 1, day(15), day(15)),
    ]


def test_missing_ranges_match_brute_force(spark):
    rng = random.Random(0)
    all_keys = sorted({(rng.choice("aab"), rng.randrange(4000)) for _ in range(5000)})
    fetched = {
        (model, key)
        for model in "ab"
        for key in range(4000)
        if rng.random() < 0.7 and not 500 < key < 2500
    }
    gaps = [
        list(run)
        for (_, is_fetched), run in groupby(
            all_keys, lambda row: (row[0], row in fetched)
        )
        if not is_fetched
    ]
    source_df = spark.createDataFrame(
        [(*row, day(1)) for row in all_keys], "model string, id long, ts timestamp_ntz"
    )
    result_df = find_missing_ranges(
        source_df, spark.createDataFrame(list(fetched), "model string, id long")
    )
    assert_same_rows(
        result_df.drop("first_ts", "last_ts").collect(),
        [(*gap[0], gap[-1][1], len(gap)) for gap in gaps],
    )
