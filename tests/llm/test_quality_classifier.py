import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text
from tillbook.llm import queries
from tillbook.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_model,
    score_quality,
    text_statistics,
)
from tillbook.llm.texts import is_in_fold

HIGH_QUALITY_TEXTS = [generate_text(seed, 30 + seed) for seed in range(60)]
LOW_QUALITY_TEXTS = [
    text.upper().replace(" ", "!! ") for text in HIGH_QUALITY_TEXTS[:20]
]


def make_labels_df(spark, rows):
    return spark.createDataFrame(
        [(*row, "x") for row in rows], "doc_id long, quality int, features string"
    )


def fit_test_model(spark):
    labels = [
        (index, int(index < len(HIGH_QUALITY_TEXTS)))
        for index in range(len(HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS))
    ]
    noisy_labels = [labels[0], (None, 0), (1, None), (2, 7), (999, 0)]
    return fit_quality_model(
        documents(spark, HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS),
        make_labels_df(spark, labels + noisy_labels),
        pooling=0.2,
        ridge=0.3,
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_test_model(spark)


def test_model_is_unchanged_when_labels_exceed_broadcast_threshold(
    spark, model, monkeypatch
):
    monkeypatch.setattr("tillbook.llm.quality_classifier.BROADCAST_ROWS", 0)
    assert fit_test_model(spark).poor.whitening == pytest.approx(
        model.poor.whitening, abs=1e-4
    )


def test_log_odds_match_reference_gaussians_with_covariance_shrinkage(model):
    class_features = [
        np.array([text_statistics(text.encode()) for text in texts])
        for texts in (LOW_QUALITY_TEXTS, HIGH_QUALITY_TEXTS)
    ]
    covariances = [np.cov(rows.T, bias=True) for rows in class_features]
    pooled_cov = np.average(
        covariances, axis=0, weights=[len(LOW_QUALITY_TEXTS), len(HIGH_QUALITY_TEXTS)]
    )
    variances = np.diag(np.maximum(np.vstack(class_features).var(axis=0), 1e-6))
    features = text_statistics(
        f"{HIGH_QUALITY_TEXTS[1]} {LOW_QUALITY_TEXTS[2]}".encode()
    )
    log_densities = []
    for rows, class_cov in zip(class_features, covariances):
        covariance = 0.7 * (0.8 * class_cov + 0.2 * pooled_cov) + 0.3 * variances
        centered = features - rows.mean(axis=0)
        deviance = np.linalg.slogdet(covariance)[1] + centered @ np.linalg.solve(
            covariance, centered
        )
        log_densities.append(np.log(len(rows) + 1) - deviance / 2)
    log_odds = model.good.log_density(features) - model.poor.log_density(features)
    assert log_odds == pytest.approx(log_densities[1] - log_densities[0], rel=1e-6)


def test_text_statistics_match_hand_computed_values():
    actual = text_statistics("a bb a bb\n Hello, é1|$!\n\na bb a bb ".encode())
    assert np.expm1(actual[:2]) == pytest.approx([10, 2.4])
    word_and_line_ratios = [0.4, 0.3, 0.8, 0.4, 1 / 3]
    byte_class_ratios = np.array([1, 1, 1, 1, 1, 1, 3, 2]) / 36
    assert np.sin(actual[2:]) ** 2 == pytest.approx(
        [*word_and_line_ratios, *byte_class_ratios]
    )


def test_duplicate_documents_each_count_and_conflicting_labels_count_in_both_classes(
    spark,
):
    docs = documents(
        spark,
        [
            HIGH_QUALITY_TEXTS[0],
            HIGH_QUALITY_TEXTS[0],
            HIGH_QUALITY_TEXTS[1],
            LOW_QUALITY_TEXTS[0],
        ],
        [0, 0, 1, 2],
    )
    model = fit_quality_model(
        docs, make_labels_df(spark, [(0, 1), (1, 1), (1, 0), (2, 0)])
    )
    good_stats, conflicting_stats, poor_stats = (
        text_statistics(text.encode())
        for text in (HIGH_QUALITY_TEXTS[0], HIGH_QUALITY_TEXTS[1], LOW_QUALITY_TEXTS[0])
    )
    assert model.good.mean == pytest.approx((2 * good_stats + conflicting_stats) / 3)
    assert model.poor.mean == pytest.approx((conflicting_stats + poor_stats) / 2)


def test_held_out_labels_do_not_change_the_model(spark):
    docs = documents(spark, HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS)
    labels_df = make_labels_df(
        spark,
        [
            (index, int(index < len(HIGH_QUALITY_TEXTS)))
            for index in range(len(HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS))
        ],
    )
    is_held_out = is_in_fold(col("doc_id"), queries.QUALITY_TEST_FOLD)
    flipped_df = labels_df.withColumn(
        "quality", when(is_held_out, 1 - col("quality")).otherwise(col("quality"))
    )
    original_model, flipped_model = (
        queries.train_quality_model(docs, df) for df in (labels_df, flipped_df)
    )
    assert [*original_model.good.mean, *original_model.poor.mean] == pytest.approx(
        [*flipped_model.good.mean, *flipped_model.poor.mean]
    )


def test_scores_edge_case_texts_and_treats_null_as_empty(spark, model):
    actual = collect_by_id(
        score_quality(
            documents(spark, [*EDGE_CASE_TEXTS, generate_text(1, 200_000)]), model
        )
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in actual.values()
    )
    assert actual[0].score == actual[1].score


def test_drop_low_quality_preserves_high_quality_rows(spark, model):
    docs = documents(
        spark,
        [
            HIGH_QUALITY_TEXTS[5],
            HIGH_QUALITY_TEXTS[5],
            LOW_QUALITY_TEXTS[5],
            generate_text(77, 50),
        ],
        [1, 1, 2, None],
    )
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.schema == docs.schema
    assert filtered_df.collect() == [row for row in docs.collect() if row.doc_id != 2]


def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark):
    single_class_model = fit_quality_model(
        documents(spark, HIGH_QUALITY_TEXTS), make_labels_df(spark, [(0, 1), (1, 1)])
    )
    untrained_model = fit_quality_model(documents(spark, []), make_labels_df(spark, []))
    assert (
        single_class_model.probability(b"?!"),
        untrained_model.probability(b""),
    ) == pytest.approx((0.75, 0.5))
    assert score_quality(documents(spark, []), untrained_model).collect() == []


def test_held_out_recall_exceeds_90_percent_per_class(spark, medium_dir):
    labels_df = queries.read_corpus_table(spark, medium_dir, "labels")
    rows = (
        queries.quality_scores(spark, medium_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    for quality in (0, 1):
        assert (
            np.mean(
                [row.predicted == quality for row in rows if row.quality == quality]
            )
            > 0.9
        )
