import random

import pytest
import xxhash

from tests.llm.corpus import (
    collect_by_id,
    documents,
    get_executed_plan,
    generate_text,
    generate_texts_with_duplicates,
)
from tillbook.llm import queries
from tillbook.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
)
from tillbook.llm.staging import BROADCAST_ROWS


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def reference_simhash_groups(ids, texts) -> list[tuple[int, int, int]]:
    fingerprints = [reference_fingerprint(text) for text in texts]
    components = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(set(fingerprints), 3)
    )
    return [
        (
            i,
            fp,
            min(
                j
                for j, other_fp in zip(ids, fingerprints)
                if other_fp in components[fp]
            ),
        )
        for i, fp in zip(ids, fingerprints)
    ]


@pytest.mark.parametrize(
    ("max_distance", "cell_limit"), [(3, 1024), (3, 100), (1, 1024)]
)
def test_edges_yield_same_components_as_brute_force_even_with_skewed_buckets(
    spark, max_distance, cell_limit
):
    rng, fingerprints = random.Random(0), set()
    for cluster_size, n_variable_bits in [(400, 18), (60, 64), *[(3, 64)] * 40]:
        center, bits = rng.getrandbits(64), rng.sample(range(64), n_variable_bits)
        flip_masks = (
            sum(1 << bit for bit in rng.sample(bits, rng.randrange(6)))
            for _ in range(cluster_size)
        )
        fingerprints |= {(center ^ mask) - 2**63 for mask in flip_masks}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = find_near_duplicate_edges(
        fingerprints_df, max_distance, cell_limit
    ).collect()
    pairs = find_near_duplicate_pairs(fingerprints, max_distance)
    assert set(edges) <= set(pairs)
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, pairs)


def test_groups_match_brute_force_on_edge_case_texts(spark):
    texts = generate_texts_with_duplicates()
    actual = sorted(
        collect_by_id(find_near_duplicate_groups(documents(spark, texts))).values()
    )
    expected = reference_simhash_groups(range(len(texts)), texts)
    assert [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ] == expected
    assert all(row.is_first == (row.doc_id == row.component_id) for row in actual)


@pytest.mark.parametrize("broadcast_rows", [BROADCAST_ROWS, 0])
def test_keeps_one_row_per_group_and_preserves_schema(spark, configure, broadcast_rows):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    a, b, c = (generate_text(seed, 50) for seed in range(3))
    docs = documents(
        spark, [a, a, a.upper(), b, b, c, None, " "], [5, 5, 6, None, 7, None, 2, 1]
    )
    deduped_df = drop_near_duplicates(docs, broadcast_rows=broadcast_rows)
    assert deduped_df.schema == docs.schema
    assert {doc_id: row.text for doc_id, row in collect_by_id(deduped_df).items()} == {
        5: a,
        7: b,
        None: c,
        1: " ",
    }


def test_drops_small_duplicate_set_without_shuffling_text(spark):
    deduped_df = drop_near_duplicates(
        documents(spark, [generate_text(seed // 2, 50) for seed in range(6)])
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(deduped_df)
    assert set(collect_by_id(deduped_df)) == {0, 2, 4}


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_dir, sql_rows):
    expected = reference_simhash_groups(
        *zip(*sql_rows("SELECT doc_id, text FROM documents"))
    )
    actual = sorted(queries.simhash_groups(spark, small_dir).collect())
    assert actual == [
        (doc_id, f"{value:016x}", component) for doc_id, value, component in expected
    ]
