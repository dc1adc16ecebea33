import re

import pytest

from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    generate_texts_with_duplicates,
)
from tillbook.llm import queries, queries_sql
from tillbook.llm.decontamination import drop_contaminated, find_contamination
from tillbook.llm.staging import BROADCAST_ROWS, apply_bloom_filter


def make_benchmark_df(spark, rows):
    schema = "item_id long, text string, window string, at string"
    return spark.createDataFrame([(*row, "x", "y") for row in rows], schema)


def split(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(text: str | None, items) -> tuple:
    words = split(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, split(item_text)) for item_id, item_text in items
    ):
        ngram_size = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        } - {()}
        for start in range(len(words) - ngram_size + 1):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions |= set(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(matched_item_ids - {None}),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("broadcast_rows", [BROADCAST_ROWS, 0])
def test_matches_brute_force_with_and_without_broadcasts(
    spark, configure, broadcast_rows
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    benchmark_text = generate_text(2, 60)
    items = [
        *enumerate(
            [
                benchmark_text,
                generate_text(3, 14),
                generate_text(3, 5),
                generate_text(300, 40, vocabulary=3),
                "ONE",
                "one-two",
                "äö",
                "ß",
            ]
        ),
        *[
            (0, benchmark_text),
            (10, benchmark_text.upper()),
            (None, generate_text(1, 20)),
            (11, None),
            (12, "?!"),
            (13, "ab " * 15),
        ],
    ]
    twelve_words = generate_text(2, 12)
    thirteen_words = generate_text(2, 13)
    texts = [
        *generate_texts_with_duplicates(),
        twelve_words,
        thirteen_words.replace(" ", "_, "),
        *(thirteen_words + " x" * n for n in (247, 248)),
    ]
    rows_by_id = collect_by_id(
        find_contamination(
            documents(spark, texts),
            make_benchmark_df(spark, items),
            broadcast_rows=broadcast_rows,
        )
    )
    actual = [
        (row.n_words, row.n_hit, row.item_ids, row.contaminated)
        for _, row in sorted(rows_by_id.items())
    ]
    assert actual == [reference_contamination(text, items) for text in texts]
    assert [row[-1] for row in actual[-4:]] == [False, True, True, False]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = apply_bloom_filter(
        spark.range(100_000), spark.range(5000), "id", cells=1000
    )
    assert (
        filtered_df.where("id < 5000").count() == 5000
        and filtered_df.count() < 5000 + 0.02 * 95_000
    )


def test_drops_only_contaminated_rows_with_duplicate_or_null_ids(spark):
    leaked_text = generate_text(1, 20)
    clean_text = generate_text(2, 20)
    docs = documents(
        spark,
        [leaked_text, clean_text, clean_text, leaked_text, clean_text, None],
        [1, 1, 1, None, None, 2],
    )
    decontaminated_df = drop_contaminated(
        docs, make_benchmark_df(spark, [(1, leaked_text)])
    )
    assert decontaminated_df.schema == docs.schema
    expected = [(0, clean_text), (1, clean_text), (1, clean_text), (2, None)]
    assert (
        sorted((row.doc_id or 0, row.text) for row in decontaminated_df.collect())
        == expected
    )


def test_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    (row,) = find_contamination(
        documents(spark, ["a b"] * 2, [1, 1]), make_benchmark_df(spark, [])
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (2, 0, [], False)


def test_query_matches_reference_sql(spark, small_dir, sql_rows):
    expected = sql_rows(queries_sql.BENCHMARK_OVERLAP)
    assert any(row[-1] for row in expected)
    assert sorted(queries.benchmark_overlap(spark, small_dir).collect()) == expected
