from collections import Counter
from functools import reduce

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    get_executed_plan,
    generate_text,
)
from tillbook.llm.scaled_sketch import (
    Sketcher,
    sketch_to_hex,
    compare_texts,
    containment_in_corpus,
    build_corpus_sketch,
    sketch_documents,
)


def shingle_hashes(text: str | None) -> set[int]:
    words = (text or "").encode().split()
    shingles = (
        [words[i : i + 5] for i in range(max(len(words) - 4, 1))] if words else []
    )
    return {
        reduce(lambda seed, word: xxhash.xxh64_intdigest(word, seed), shingle, 42) >> 1
        for shingle in shingles
    }


def reference_sketch(hashes: set[int], scale: int = 8) -> list[int]:
    return (
        sorted(value for value in hashes if value < 2**63 // scale)
        or sorted(hashes)[:1]
    )


def pairs(spark, *rows):
    return spark.createDataFrame(
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        "doc_id long, text string, other string",
    )


def test_sketches_match_brute_force_on_edge_case_long_and_duplicate_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, seed) for seed in range(40)),
        generate_text(1, 200_000),
    ] * 2
    ids = [None, *range(1, len(texts) // 2)] * 2
    sketched_df = sketch_documents(
        documents(spark, texts, ids).withColumnRenamed("key", "sketch")
    )
    assert "Python" not in get_executed_plan(
        sketched_df
    ) and "Exchange" not in get_executed_plan(sketched_df)
    expected = [
        "".join(f"{value:016x}" for value in reference_sketch(shingle_hashes(text)))
        for text in texts
    ]
    actual = sketched_df.select(
        "doc_id", sketch_to_hex("sketch"), "fingerprint"
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (*row, "fingerprint") for row in zip(ids, expected)
    )


def test_merge_matches_union_sketch_and_downsampling_matches_coarser_scale(spark):
    rows = [
        (generate_text(seed, seed), generate_text(-seed, 60 - 2 * seed))
        for seed in range(31)
    ] + [(None, "")]
    sketched_df = compare_texts(pairs(spark, *rows), ["other"]).orderBy("doc_id")
    actual_df = sketched_df.select(
        Sketcher().merge("sketch", "other_sketch"),
        Sketcher(scale=32).thin(sketched_df.sketch),
    )
    hash_sets = [(shingle_hashes(text), shingle_hashes(other)) for text, other in rows]
    assert actual_df.collect() == [
        (reference_sketch(a | b), reference_sketch(a, 32)) for a, b in hash_sets
    ]


def test_estimates_are_exact_at_scale_one(spark):
    rows = [
        (
            generate_text(seed, 50),
            apply_random_edits(generate_text(seed, 50 + 9 * seed), seed, seed),
        )
        for seed in range(12)
    ]
    actual_df = compare_texts(
        pairs(spark, *rows), ["other"], Sketcher(scale=1)
    ).orderBy("doc_id")
    hash_sets = [(shingle_hashes(text), shingle_hashes(other)) for text, other in rows]
    expected = [(len(a & b) / len(a), len(a & b) / len(a | b)) for a, b in hash_sets]
    assert actual_df.select("in_other", "like_other").collect() == expected


def test_excerpt_has_high_containment_but_low_jaccard_similarity(spark):
    source_words = generate_text(1, 30_000).split()
    excerpts = [" ".join(source_words[i : i + 300]) for i in range(0, 12_000, 300)]
    query_texts = [
        excerpts[0],
        *(
            f"{excerpt} {generate_text(seed, 300)}"
            for seed, excerpt in enumerate(excerpts, start=2)
        ),
    ]
    rows = [(text, " ".join(source_words)) for text in query_texts]
    fully_contained, *half_contained = sorted(
        compare_texts(pairs(spark, *rows), ["other"]).drop("other").collect()
    )
    assert fully_contained.in_other == 1 and fully_contained.like_other < 0.02
    assert np.mean([row.in_other for row in half_contained]) == pytest.approx(
        0.5, abs=0.03
    )


def collect_containment_intervals(spark, rows, sketcher: Sketcher = Sketcher()) -> list:
    sketched_df = compare_texts(pairs(spark, *rows), ["other"], sketcher).orderBy(
        "doc_id"
    )
    return [
        row[0]
        for row in sketched_df.select(
            sketcher.containment_interval("sketch", "other_sketch")
        ).collect()
    ]


def test_containment_intervals_achieve_nominal_coverage(spark):
    rows = [
        (
            generate_text(seed, 40 + seed),
            apply_random_edits(generate_text(seed, 900), seed, seed % 200),
        )
        for seed in range(400)
    ]
    containments = [
        len(a & b) / len(a) for a, b in (map(shingle_hashes, row) for row in rows)
    ]
    intervals = collect_containment_intervals(spark, rows)
    assert (
        0.92
        < np.mean(
            [
                low <= containment <= high
                for containment, (low, high) in zip(containments, intervals)
            ]
        )
        < 0.99
    )
    assert np.allclose(
        collect_containment_intervals(spark, rows[:40], Sketcher(scale=1)),
        np.array(containments[:40])[:, None],
    )


def test_containment_interval_is_zero_to_one_for_text_too_short_to_sample(spark):
    short_text = next(
        text
        for seed in range(9)
        if min(shingle_hashes(text := generate_text(seed, 5))) > Sketcher().highest_hash
    )
    assert collect_containment_intervals(
        spark, [(short_text, f"{short_text} {generate_text(1, 500)}"), (None, "a")]
    ) == [(0, 1), (0, 1)]
    assert collect_containment_intervals(spark, [("", "")], Sketcher(scale=1)) == [
        (0, 1)
    ]


def test_overwrites_conflicting_columns_and_aggregates_rows_with_same_id(spark):
    known_text = generate_text(1, 300)
    unknown_text = generate_text(2, 300)
    conflicting_df = pairs(spark, (known_text, known_text)).selectExpr(
        "*", "'x' AS In_Other", "'x' AS other_sketch"
    )
    assert compare_texts(conflicting_df, ["other"]).select(
        "in_other", "like_other"
    ).collect() == [(1, 1)]

    corpus_sketch = build_corpus_sketch(
        sketch_documents(documents(spark, [known_text]))
    )
    query_df = sketch_documents(
        documents(spark, [known_text, known_text, unknown_text], [None] * 3)
    )
    n_known, n_unknown = (
        len(reference_sketch(shingle_hashes(text)))
        for text in (known_text, unknown_text)
    )
    n_sampled = 2 * n_known + n_unknown
    assert containment_in_corpus(query_df, corpus_sketch).collect() == [
        (None, n_sampled, 2 * n_known / n_sampled)
    ]


def test_short_and_empty_texts_match_only_equivalent_texts(spark):
    rows = [
        (None, ""),
        ("a b", "a  b"),
        ("a b", "a c"),
        ("", "a"),
        (generate_text(1, 99), None),
    ]
    actual_df = (
        compare_texts(pairs(spark, *rows), ["other"])
        .orderBy("doc_id")
        .select("in_other", "like_other")
    )
    assert actual_df.collect() == [(1, 1), (1, 1), (0, 0), (0, 0), (0, 0)]


def test_containment_in_merged_corpus_sketch_matches_brute_force(spark):
    corpus_texts = (
        [generate_text(seed, 300) for seed in range(1, 9)]
        + [generate_text(1, 300)] * 20
        + EDGE_CASE_TEXTS
    )
    query_texts = [
        corpus_texts[2],
        f"{corpus_texts[3]} {corpus_texts[4]}",
        apply_random_edits(corpus_texts[5], 1, 30),
        generate_text(99, 300),
        None,
    ]
    corpus_sketch = build_corpus_sketch(
        sketch_documents(documents(spark, corpus_texts))
    )
    actual = collect_by_id(
        containment_in_corpus(
            sketch_documents(documents(spark, query_texts)), corpus_sketch
        )
    )
    corpus_hashes = set().union(*map(shingle_hashes, corpus_texts))
    assert sorted(row.hash for row in corpus_sketch.collect()) == reference_sketch(
        corpus_hashes
    )
    for doc_id, text in enumerate(query_texts):
        doc_sketch = set(reference_sketch(shingle_hashes(text)))
        assert actual[doc_id][1:] == (
            len(doc_sketch),
            len(doc_sketch & corpus_hashes) / len(doc_sketch) if doc_sketch else None,
        )


def test_empty_input_returns_no_rows(spark):
    sketched_df = sketch_documents(documents(spark, []))
    assert (
        sketched_df.collect()
        == containment_in_corpus(
            sketched_df, build_corpus_sketch(sketched_df)
        ).collect()
        == []
    )
