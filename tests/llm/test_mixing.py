import random
import struct
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from tests.llm.corpus import documents
from tillbook.llm import queries
from tillbook.llm.mixing import (
    fixed_weights,
    mix_sources,
    plan_mix,
    round_robin_weights,
    compute_sampling_rates,
)


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # In code point order, the sources have weights 3, 1, 2 and 3 and share a 1,500-word budget. "é" reaches its cap only after "B" does.
    sizes = {"a": 400, None: 390, "B": 20, "é": 190}
    docs = documents(
        spark, ["w " * size for size in sizes.values()], sources=list(sizes)
    )
    rates = compute_sampling_rates(
        docs, round_robin_weights([3, 1, 2]), budget=1.5, max_rate=2
    ).collect()
    assert {row.source: row.target for row in rates} == pytest.approx(
        {"B": 40, "a": 300, "é": 380, None: 780}
    )


def test_copy_count_is_floor_of_rate_plus_one_sampled_copy(spark):
    docs = spark.range(30_000).select(
        col("id").alias("doc_id"),
        lit("same text").alias("text"),
        (col("id") % 3).cast("string").alias("source"),
    )
    weights = fixed_weights({"0": 2.25, "1": 0.75})
    mixed = mix_sources(docs, weights, budget=1, max_rate=5).collect()
    copy_counts = Counter((row.source, row.copy) for row in mixed)
    assert copy_counts == pytest.approx(
        {("0", 0): 10_000, ("0", 1): 10_000, ("0", 2): 2500, ("1", 0): 7500}, abs=150
    )
    assert copy_counts["0", 1] == 10_000
    assert sorted(
        mix_sources(docs.repartition(5), weights, budget=1, max_rate=5).collect()
    ) == sorted(mixed)


def test_targets_and_copies_match_python_reference(spark):
    rng = random.Random(0)
    names = ["B", "a", "b", "c", "é", None]
    sources = rng.choices(names, [1, 30, 4, 9, 2, 20], k=400)
    texts = ["w " * rng.randrange(50) for _ in sources]
    sizes = {
        name: sum(
            len(text) // 2 for text, source in zip(texts, sources) if source == name
        )
        for name in names
    }
    weights, capped = dict(zip(names, [3, 1, 2] * 2)), set()
    for _ in names:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(
            2 * sizes[name] for name in capped
        )
        budget_per_weight = remaining_budget / sum(
            weights[name] for name in names if name not in capped
        )
        capped |= {
            name
            for name in names
            if weights[name] * budget_per_weight > 2 * sizes[name]
        }
    assert 1 < len(capped) < len(names)

    for row in plan_mix(
        documents(spark, texts, sources=sources), round_robin_weights([3, 1, 2])
    ).collect():
        row_hash = 42
        target = min(weights[row.source] * budget_per_weight, 2 * sizes[row.source])
        for part in (
            struct.pack("<i", 0),
            struct.pack("<q", row.doc_id),
            row.text.encode(),
        ):
            row_hash = xxhash.xxh64_intdigest(part, row_hash)
        base_copies, fraction = divmod(target / sizes[row.source], 1)
        assert (row.target, row.copies) == (
            pytest.approx(target),
            base_copies + (row_hash / 2**64 < fraction),
        )


def test_handles_edge_cases_duplicate_rows_and_conflicting_columns(spark):
    texts = [None, "", "a b", "a b", "w " * 100_000]
    sources = ["none", "some", "some", "some", "some"]
    planned = plan_mix(
        documents(spark, texts, [1, None, 3, 3, 4], sources),
        round_robin_weights([1]),
        budget=3,
    ).collect()
    assert sorted((row.size, row.source_size, row.copies) for row in planned) == [
        (0, 0, 0),
        *[(size, 100_004, 2) for size in (0, 2, 2, 100_000)],
    ]
    assert {(row.doc, row["a.b"], row.copy) for row in planned} == {
        ("doc", "a.b", "copy")
    }


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(documents(spark, []), round_robin_weights([1])).collect() == []


def test_query_samples_each_source_close_to_its_target(spark, medium_dir):
    rows_by_source = defaultdict(list)
    for row in queries.source_mix(spark, medium_dir).collect():
        assert row.taken in (0, row.size, 2 * row.size)
        rows_by_source[row.source_size, row.target].append(row)
    assert sum(target for _, target in rows_by_source) == pytest.approx(
        1.5 * sum(size for size, _ in rows_by_source)
    )
    for (size, target), rows in rows_by_source.items():
        assert size == sum(row.size for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= 2 * sum(row.size**2 for row in rows) ** 0.5
        )
