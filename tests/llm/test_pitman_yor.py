import math
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text
from tillbook.llm import queries
from tillbook.llm.pitman_yor import PitmanYorConfig, score_with_pitman_yor
from tillbook.llm.seating import sample_table_counts

SHORT_CHAIN = PitmanYorConfig(burn_in=0, samples=1)


def log_stirling(customers: int, discount: float) -> np.ndarray:
    """Return the log generalized Stirling numbers, log S(customers, t), for t = 1..customers."""
    row = np.zeros(1)
    for n in range(1, customers):
        row = np.logaddexp(
            [-np.inf, *row],
            [*(row + np.log(n - discount * np.arange(1, n + 1))), -np.inf],
        )
    return row


def test_table_counts_for_three_customers_match_exact_distribution():
    discount, weight = 0.5, 0.8
    # Of the five seating arrangements, one uses one table, three use two tables and one uses three.
    odds = np.array(
        [(1 - discount) * (2 - discount), 3 * (1 - discount) * weight, weight**2]
    )
    tables = sample_table_counts(
        np.full(100_000, 3),
        np.full(100_000, weight),
        discount,
        np.random.default_rng(0),
    )
    assert np.bincount(tables)[1:] / len(tables) == pytest.approx(
        odds / odds.sum(), abs=0.01
    )


@pytest.mark.parametrize("customers", [1, 40, 256, 257, 900])
@pytest.mark.parametrize("weight", [0.01, 3.0, 200.0, 1e5])
def test_sampled_table_counts_match_exact_mean(customers, weight):
    counts = np.arange(1, customers + 1)
    log_odds = log_stirling(customers, 0.85) + counts * math.log(weight)
    exact_mean = np.average(counts, weights=np.exp(log_odds - log_odds.max()))
    samples = sample_table_counts(
        np.full(5000, customers), np.full(5000, weight), 0.85, np.random.default_rng(0)
    )
    assert (
        samples.mean() == pytest.approx(exact_mean, rel=0.03)
        and 1 <= samples.min()
        and samples.max() <= customers
    )


@pytest.mark.parametrize("weight", [0.5, 30.0])
def test_exact_sampling_matches_cdf_for_large_customer_count(weight):
    log_odds = log_stirling(900, 0.85) + np.arange(900) * math.log(weight)
    exact_cdf = np.exp(log_odds - np.logaddexp.reduce(log_odds)).cumsum()
    samples = sample_table_counts(
        np.full(20_000, 900),
        np.full(20_000, weight),
        0.85,
        np.random.default_rng(0),
        None,
    )
    assert np.bincount(samples, minlength=901)[1:].cumsum() / len(
        samples
    ) == pytest.approx(exact_cdf, abs=0.012)


def test_counts_and_unigram_scores_match_brute_force_on_edge_cases_and_duplicates(
    spark,
):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[::-1],
        *(generate_text(seed % 9, 80) for seed in range(20)),
        generate_text(99, 30_000).upper(),
    ]
    ids = [None, 3, 3, *range(4, len(texts) + 1)]
    docs = documents(spark, texts, ids)
    scored_rows = score_with_pitman_yor(
        docs, col("doc_id") % 3 == 0, SHORT_CHAIN, block_bytes=20_000
    ).collect()

    tokenized = [[*(text or "").encode().lower().split(), None] for text in texts]
    counts = Counter(
        token
        for doc_id, tokens in zip(ids, tokenized)
        if doc_id and doc_id % 3 == 0
        for token in tokens
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    expected = [
        (
            doc_id or 0,
            len(train_counts),
            np.count_nonzero(train_counts),
            np.log10((train_counts + 0.5) / total).sum(),
        )
        for doc_id, train_counts in zip(
            ids, (np.array([counts[token] for token in tokens]) for tokens in tokenized)
        )
    ]
    actual = sorted(
        (row.doc_id or 0, row.n_tokens, row.n_known, row.base_score)
        for row in scored_rows
    )
    assert np.array(actual) == pytest.approx(np.array(sorted(expected)))
    assert all(
        row.train_tokens == counts.total() and -math.inf < row.score < 0
        for row in scored_rows
    )


def test_score_matches_hand_computed_value_when_seating_is_deterministic(spark):
    config = PitmanYorConfig(
        discount=0.5,
        strength=1,
        parent_discount=0.5,
        parent_strength=1,
        burn_in=0,
        samples=1,
    )
    actual = collect_by_id(
        score_with_pitman_yor(
            documents(spark, ["a b", "A zz"]), col("doc_id") == 0, config
        )
    )
    unknown_prob = (1 + 0.5 * 3) / 4 / (1 + 3)
    known_prob = 0.5 / (1 + 3) + unknown_prob
    assert 10 ** actual[1].score == pytest.approx(
        (0.5 + 1.5 * known_prob) / 2 * (1.5 * unknown_prob / 2) * known_prob
    )


def test_scores_match_exactly_one_enumerated_seating(spark):
    train_texts = ["a a a a b a b", "a b", "b a a"]
    eval_texts = ["a", "b", "a a", "a b", "b b", "b a zz", ""]
    config = PitmanYorConfig(
        discount=0.5,
        strength=1,
        parent_discount=0.4,
        parent_strength=2,
        burn_in=1,
        samples=1,
    )
    actual = collect_by_id(
        score_with_pitman_yor(
            documents(spark, eval_texts + train_texts),
            col("doc_id") >= len(eval_texts),
            config,
        )
    )
    bigram_counts = Counter(
        bigram
        for text in train_texts
        for bigram in pairwise(["end", *text.split(), "end"])
    )

    def enumerate_seatings(counts: Counter) -> list[Counter]:
        return [
            Counter(dict(zip(counts, tables)))
            for tables in product(*(range(1, c + 1) for c in counts.values()))
        ]

    def predict_probability(
        word,
        counts: Counter,
        tables: Counter,
        discount: float,
        strength: float,
        base_prob: float,
    ) -> float:
        mass = (
            counts[word]
            - discount * tables[word]
            + (strength + discount * tables.total()) * base_prob
        )
        return mass / (strength + counts.total())

    def get_context_counts(context: str, bigrams: Counter) -> Counter:
        return Counter(
            {
                word: count
                for (prev_word, word), count in bigrams.items()
                if prev_word == context
            }
        )

    def score_text(
        text: str, tables: Counter, parent_counts: Counter, parent_tables: Counter
    ) -> float:
        total = 0.0
        for context, word in pairwise(["end", *text.split(), "end"]):
            base_prob = predict_probability(
                word,
                parent_counts,
                parent_tables,
                config.parent_discount,
                config.parent_strength,
                1 / 4,
            )
            context_seating = get_context_counts(
                context, bigram_counts
            ), get_context_counts(context, tables)
            total += math.log10(
                predict_probability(
                    word, *context_seating, config.discount, config.strength, base_prob
                )
            )
        return total

    candidate_scores = [
        [score_text(text, tables, parent_counts, parent_tables) for text in eval_texts]
        for tables in enumerate_seatings(bigram_counts)
        for parent_counts in [Counter(word for _, word in tables.elements())]
        for parent_tables in enumerate_seatings(parent_counts)
    ]
    distance = np.abs(
        np.array(candidate_scores)
        - [actual[doc_id].score for doc_id in range(len(eval_texts))]
    ).max(axis=1)
    assert len(candidate_scores) > 1000 and np.count_nonzero(distance < 1e-9) == 1


def test_probabilities_of_all_texts_sum_to_one(spark):
    train_texts = [""] * 700 + ["a"] * 300 + ["b", "a b", "b b", "b"]
    eval_texts = [
        " ".join(words)
        for length in range(7)
        for words in product(["a", "b", "unseen"], repeat=length)
    ]
    docs = documents(spark, eval_texts + train_texts)
    config = PitmanYorConfig(
        strength=0.1, parent_strength=0.1, discount=0.3, burn_in=1, samples=2
    )
    scores_df = score_with_pitman_yor(
        docs, col("doc_id") >= len(eval_texts), config, block_bytes=2000
    ).where("NOT trained")
    assert 0.9999 < sum(10**row.score for row in scores_df.collect()) < 1


def test_scores_are_zero_without_training_data_and_empty_input_returns_no_rows(spark):
    scored_rows = score_with_pitman_yor(
        documents(spark, ["a a a", None]), lit(False), SHORT_CHAIN
    ).collect()
    assert [(row.score, row.base_score, row.n_known) for row in scored_rows] == [
        (0, 0, 0)
    ] * 2
    assert (
        score_with_pitman_yor(documents(spark, []), lit(True), SHORT_CHAIN).collect()
        == []
    )


def test_outperforms_unigram_baseline_on_held_out_documents(spark, medium_dir):
    held_out = (
        queries.language_model_scores(spark, medium_dir).where("held_out").collect()
    )
    assert sum(row.score for row in held_out) > 0.95 * sum(
        row.base_score for row in held_out
    )
    assert np.mean([row.score > row.base_score for row in held_out]) > 0.8
