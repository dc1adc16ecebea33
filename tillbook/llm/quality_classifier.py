"""Classify document quality with regularised quadratic discriminant analysis (QDA) on text statistics.

Each class is modelled as a Gaussian over the transformed statistics. Spark aggregates the moments over all labelled
documents, so fitting needs no sampling. Each class covariance is shrunk towards the pooled covariance and then
towards the per-feature variances (Friedman 1989), and is factorised once.
"""

import io
import math
import string
from array import array
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, struct

from tillbook.llm.staging import BROADCAST_ROWS, materialize
from tillbook.llm.texts import per_text, iter_text_chunks, hash_windows
from tillbook.llm.vectors import find_runs

_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "symbols": b"#*$%&<>{}[]\\^~=_+@/",
    "bars": b"|",
    "stops": b".,;:",
    "exclamations": b"!?",
    "line_breaks": b"\n",
    "non_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for members in _BYTE_CLASSES.values()] for byte in range(256)],
    np.float64,
)

FEATURES = (
    "words",
    "word_length",
    "distinct_words",
    "top_word",
    "short_words",
    "repeated_pairs",
    "repeated_lines",
)
FEATURES += tuple(_BYTE_CLASSES)


def text_statistics(data: bytes) -> np.ndarray:
    """Compute the `FEATURES` of UTF-8 text, using log sizes and arcsine-square-root ratios to approximate normality."""
    hashes = array("Q")
    word_bytes = 0
    short_words = 0
    byte_counts = 0
    for chunk in iter_text_chunks(data):
        lengths = np.fromiter(
            map(len, chunk_words := chunk.split()), np.int64, len(chunk_words)
        )
        hashes.fromlist([*map(xxhash.xxh64_intdigest, chunk_words)])
        word_bytes += lengths.sum()
        short_words += np.count_nonzero(lengths <= 3)
        byte_counts += np.bincount(np.frombuffer(chunk, np.uint8), minlength=256)
    line_hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, filter(None, map(bytes.strip, io.BytesIO(data)))),
        np.uint64,
    )
    word_hashes = np.frombuffer(hashes, np.uint64)
    repeated_pairs = _count_duplicates(hash_windows(word_hashes, 2))
    n_words = max(len(word_hashes), 1)
    word_hashes.sort()
    _, counts = find_runs(word_hashes)
    ratios = [
        len(counts) / n_words,
        (counts.max(initial=1) - 1) / n_words,
        short_words / n_words,
        repeated_pairs / n_words,
        _count_duplicates(line_hashes) / max(len(line_hashes), 1),
        *byte_counts @ _BYTE_CLASS_MATRIX / max(len(data), 1),
    ]
    return np.append(
        [math.log1p(len(word_hashes)), math.log1p(word_bytes / n_words)],
        np.arcsin(np.sqrt(ratios)),
    )


def _count_duplicates(hashes: np.ndarray) -> int:
    """Count the hashes that duplicate an earlier one. Sorts `hashes` in place."""
    hashes.sort()
    return np.count_nonzero(hashes[1:] == hashes[:-1])


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian. `whitening` is the inverse of the Cholesky factor of its covariance."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, prior: float, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), math.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, features: np.ndarray) -> float:
        """Return log(prior * density) up to a constant: `log_weight` minus half the squared Mahalanobis distance."""
        whitened = self.whitening @ (features - self.mean)
        return self.log_weight - whitened @ whitened / 2


@dataclass(frozen=True)
class QualityModel:
    poor: Gaussian
    good: Gaussian

    def probability(self, data: bytes) -> float:
        """Return the posterior probability that the text is labelled good."""
        features = text_statistics(data)
        return (
            1
            + math.tanh(
                (self.good.log_density(features) - self.poor.log_density(features)) / 2
            )
        ) / 2


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.05, ridge: float = 0.02
) -> QualityModel:
    """Fit the model on the documents labelled 0 or 1 in `labels` (`doc_id`, `quality`).

    `pooling` is the shrinkage weight towards the pooled covariance, and `ridge` the weight towards the overall
    feature variances. Null ids and other label values are ignored. Labels are deduplicated but documents are not,
    and a document labelled both 0 and 1 is an example of both classes. If either class has no examples, the model
    gives every text the same score: the smoothed fraction of good labels.
    """
    valid_labels = materialize(
        labels.select("doc_id", col("quality").cast("int"))
        .where(col("quality").isin(0, 1))
        .distinct()
    )
    features = per_text(text_statistics, "array<double>", "text").alias("features")
    # Avoid shuffling text: broadcast the labels if there are few, otherwise extract the features before the join.
    if valid_labels.count() <= BROADCAST_ROWS:
        examples = (
            docs.select("doc_id", "text")
            .join(broadcast(valid_labels), "doc_id")
            .select("quality", features)
        )
    else:
        examples = (
            docs.select("doc_id", features)
            .join(valid_labels, "doc_id")
            .select("quality", "features")
        )

    moments = _compute_class_moments(materialize(examples))
    counts = moments[:, 0, 0]
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        return QualityModel(
            *(
                Gaussian.of(prior, np.zeros(len(FEATURES)), np.eye(len(FEATURES)))
                for prior in priors
            )
        )

    means, covariances = zip(*map(_mean_and_covariance, moments))
    pooled_cov = np.average(covariances, axis=0, weights=counts)
    variances = np.diag(
        np.maximum(np.diag(_mean_and_covariance(moments.sum(axis=0))[1]), 1e-6)
    )
    shrunk_covs = [
        (1 - ridge) * ((1 - pooling) * cov + pooling * pooled_cov) + ridge * variances
        for cov in covariances
    ]
    return QualityModel(*map(Gaussian.of, priors, means, shrunk_covs))


def _compute_class_moments(examples: DataFrame) -> np.ndarray:
    """Sum the outer products of (1, features) for each of the two classes."""
    dim = len(FEATURES) + 1

    def compute_partial_moments(batches):
        for batch in batches:
            features = batch["features"].flatten().to_numpy().reshape(-1, dim - 1)
            design_matrix = np.column_stack([np.ones(len(features)), features])
            by_class = (
                design_matrix[batch["quality"].to_numpy() == quality]
                for quality in (0, 1)
            )
            yield pa.record_batch(
                {
                    "cell": np.arange(2 * dim * dim),
                    "sum": np.ravel([x.T @ x for x in by_class]),
                }
            )

    moments = np.zeros(2 * dim * dim)
    for cell, total in (
        examples.mapInArrow(compute_partial_moments, "cell long, sum double")
        .groupBy("cell")
        .sum("sum")
        .collect()
    ):
        moments[cell] = total
    return moments.reshape(2, dim, dim)


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Add `score` (between 0 and 1) and `predicted` (1 if the score is at least `threshold`, else 0).

    Each row is scored independently on its full text, and null text is treated as empty. Long texts are processed
    in chunks and need 16 bytes of memory per word. Empty input gives empty output.
    """
    scored = docs.withColumn("score", per_text(model.probability, "double", "text"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Filter `docs` to the rows that `score_quality` predicts as good, leaving the columns unchanged."""
    scored = score_quality(
        docs.select(struct("*").alias("doc"), "text"), model, threshold
    )
    return scored.where("predicted = 1").select("doc.*")
