"""Test the partitioned model against a reference implementation of interpolated modified Kneser-Ney."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
)
from tillbook.llm import kneser_ney, parcels
from tillbook.llm.kneser_ney import KneserNeyConfig, with_log_probability


def reference_ngrams(
    model: KneserNeyConfig, lang: str | None, text: str | None
) -> list[tuple]:
    tokens = (text or "").encode().split() if model.unit == "word" else text or ""
    symbols = [*[None] * (model.order - 1), *tokens, None]
    return [(lang, *symbols[i : i + model.order]) for i in range(len(tokens) + 1)]


def reference_probability(
    ngram: tuple, counts: Counter, corpus_counts: Counter, has_language: bool = True
) -> float:
    """Return the n-gram's probability under `counts`, with discounts and vocabulary taken from `corpus_counts`."""
    if len(ngram) == 1:
        lower_order_prob = 1 / (len(corpus_counts) + 1)
    else:
        suffix_counts = (
            Counter(other[1:] for other in (x.elements() if has_language else x))
            for x in (counts, corpus_counts)
        )
        lower_order_prob = reference_probability(
            ngram[1:], *suffix_counts, has_language=False
        )
    context_counts = [
        count for other, count in counts.items() if other[:-1] == ngram[:-1]
    ]
    n, discounts = Counter(corpus_counts.values()), [0, 0.5, 1, 1.5]
    if all(n[k] for k in (1, 2, 3, 4)):
        estimated = [
            k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] for k in (1, 2, 3)
        ]
        discounts = [0, *estimated] if min(estimated) > 0 else discounts
    backoff_mass = sum(discounts[min(count, 3)] for count in context_counts)
    return (
        (
            counts[ngram]
            - discounts[min(counts[ngram], 3)]
            + backoff_mass * lower_order_prob
        )
        / sum(context_counts)
        if context_counts
        else lower_order_prob
    )


@pytest.mark.parametrize(
    "model, fan_out",
    [(KneserNeyConfig(), parcels.FAN_OUT), (KneserNeyConfig("word", 3), 2)],
    ids=str,
)
def test_scores_match_reference_with_leave_one_out_for_training_texts(
    spark, sql_rows, monkeypatch, model, fan_out
):
    monkeypatch.setattr(kneser_ney, "_GRAMS_PER_BUCKET", 700)
    monkeypatch.setattr(parcels, "FAN_OUT", fan_out)
    corpus = [
        (lang, text[:200])
        for text, lang in sql_rows("SELECT text, lang FROM documents")[::8]
    ]
    lang, text = corpus[3]
    eval_rows = [
        (lang, f"{text[:25]} qzx#"),
        (None, text[:12]),
        ("rare", "Жук жук Жук"),
    ]
    eval_rows += [(lang, edge_case) for edge_case in EDGE_CASE_TEXTS[:6]]
    unseen_rows = [("unseen", text[:12]), (lang, "漢字 ☃")]
    rows = [
        *eval_rows,
        *unseen_rows,
        *eval_rows,
        *corpus,
        *corpus[:4],
        *((None, x) for x in EDGE_CASE_TEXTS[6:]),
    ]
    first_train_id = len(eval_rows) + len(unseen_rows)
    docs = documents(
        spark, [text for _, text in rows], langs=[lang for lang, _ in rows]
    )
    actual = collect_by_id(
        with_log_probability(
            docs, model, col("doc_id") >= first_train_id, block_bytes=2500
        )
    )

    counts = Counter(
        ngram
        for row in rows[first_train_id:]
        for ngram in reference_ngrams(model, *row)
    )
    for doc_id, row in enumerate(rows[: first_train_id + len(eval_rows)]):
        leave_out_count = int(doc_id >= first_train_id)
        probs = (
            reference_probability(
                ngram, counts - Counter({ngram: leave_out_count}), counts
            )
            for ngram in reference_ngrams(model, *row)
        )
        assert actual[doc_id].log_probability == pytest.approx(
            sum(map(math.log10, probs)), rel=1e-5
        )
    assert (
        len(actual) == len(rows)
        and [actual[0][name] for name in CONFLICTING_COLUMNS] == CONFLICTING_COLUMNS
    )


def test_single_bucket_runs_in_one_step_and_matches_multi_bucket_scores(
    spark, sql_rows, monkeypatch
):
    def collect_scores(**options) -> list[float]:
        return [
            row.log_probability
            for _, row in sorted(
                collect_by_id(with_log_probability(docs, **options)).items()
            )
        ]

    corpus = [
        (text[:200], lang)
        for text, lang in sql_rows("SELECT text, lang FROM documents")[::8]
    ]
    texts, langs = zip(*corpus, *((text, None) for text in EDGE_CASE_TEXTS))
    docs = documents(spark, texts, langs=langs)
    steps = []
    monkeypatch.setattr(
        kneser_ney, "keep", lambda df: steps.append(df) or parcels.keep(df)
    )
    single_bucket_scores = collect_scores()
    assert len(steps) == 1
    monkeypatch.setattr(kneser_ney, "_GRAMS_PER_BUCKET", 100)
    assert (
        collect_scores(block_bytes=2500)
        == pytest.approx(single_bucket_scores, rel=1e-9)
        and len(steps) == 11
    )


def test_reference_probabilities_sum_to_one_for_every_context():
    texts = ["abracadabra", "a cab", "barbara", ""]
    counts = Counter(
        ngram
        for lang, text in zip("xxyy", texts)
        for ngram in reference_ngrams(KneserNeyConfig(), lang, text)
    )
    symbols = {ngram[-1] for ngram in counts} | {"?"}
    for ngram in [*counts, *reference_ngrams(KneserNeyConfig(), "z", "a crab")]:
        assert sum(
            reference_probability((*ngram[:-1], symbol), counts, counts)
            for symbol in symbols
        ) == pytest.approx(1)


def test_scores_are_zero_without_training_data(spark):
    scored_df = with_log_probability(
        documents(spark, ["a a", None]),
        KneserNeyConfig(order=1),
        lit(None).cast("boolean"),
    )
    assert [row.log_probability for row in scored_df.collect()] == [0, 0]


def test_unknown_unit_raises_value_error():
    with pytest.raises(ValueError):
        KneserNeyConfig("line")
