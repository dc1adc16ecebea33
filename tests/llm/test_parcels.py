"""Test that the multi-hop shuffle used for large jobs produces the same results as a single-hop shuffle."""

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import documents, generate_texts_with_duplicates
from tillbook.llm import parcels
from tillbook.llm.pitman_yor import PitmanYorConfig, score_with_pitman_yor
from tillbook.llm.suffix_dedup import remove_repeated_bytes

JOBS = {
    "repeats": lambda docs: remove_repeated_bytes(docs, block_bytes=9000),
    "language model": lambda docs: score_with_pitman_yor(
        docs, lit(True), PitmanYorConfig(burn_in=0, samples=1), 20_000
    ),
}


@pytest.mark.parametrize("job", JOBS)
def test_multi_hop_shuffle_matches_single_hop(spark, monkeypatch, job):
    docs = documents(spark, generate_texts_with_duplicates())
    single_hop_rows = sorted(JOBS[job](docs).collect())
    monkeypatch.setattr(parcels, "FAN_OUT", 4)
    assert sorted(JOBS[job](docs).collect()) == single_hop_rows


@pytest.mark.parametrize(
    ("blocks", "hops"), [(1, 1), (2000, 1), (13_000, 2), (25_000_000, 3)]
)
def test_destinations_per_sender_do_not_exceed_fan_out(blocks, hops):
    exchange = parcels.Exchange.among(blocks)
    assert (
        exchange.hops == hops
        and exchange.radix <= parcels.FAN_OUT
        and exchange.radix**hops >= blocks
    )
