"""Test that processing very long texts in chunks preserves results and limits memory usage."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import generate_text, generate_texts_with_duplicates
from tillbook.llm import kneser_ney, quality_rules, simhash, texts
from tillbook.llm.quality_classifier import text_statistics

# Synthetic log probabilities for the n-grams of a text, in order of appearance.
LOG_PROBS = -np.random.default_rng(0).random((1 << 18, 2))


def probability(data: bytes) -> float:
    batch = pa.record_batch({"language": [0], "trained": [True], "text": [data]})
    return kneser_ney._sum_log_probs_per_text(
        kneser_ney.KneserNeyConfig(), batch, LOG_PROBS
    )[0]


@pytest.fixture(scope="module")
def measures(spark) -> dict:
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(simhash, "per_text", lambda func, *_: func)
        return {
            "fingerprint": simhash.fingerprint("text"),
            "statistics": text_statistics,
            "figures": lambda data: quality_rules._compute_text_metrics(data, 5),
            "probability": probability,
        }


@pytest.fixture(params=["fingerprint", "statistics", "figures", "probability"])
def measure(request, measures):
    return measures[request.param]


def test_results_are_independent_of_chunk_size(measure, monkeypatch):
    encoded = [
        (text or "")[:3000].encode() for text in generate_texts_with_duplicates()
    ]
    unchunked = np.array([measure(data) for data in encoded])
    monkeypatch.setattr(texts, "_PIECE_BYTES", 3)
    monkeypatch.setattr(kneser_ney, "_COUNTED_AT_ONCE", 50)
    chunked = np.array([measure(data) for data in encoded])
    assert (
        np.allclose(chunked, unchunked, rtol=1e-12)
        if unchunked.dtype == float
        else (chunked == unchunked).all()
    )


def test_peak_memory_for_10mb_text_is_under_seven_times_input_size(measure):
    data = "\n".join(
        generate_text(seed % 3000, 100, vocabulary=10**12) for seed in range(13_000)
    ).encode()
    tracemalloc.start()
    measure(data)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(data) > 9e6 and peak < 7 * len(data)
