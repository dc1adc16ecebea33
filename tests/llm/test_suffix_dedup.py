import hashlib
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    generate_texts_with_duplicates,
)
from tillbook.llm import queries
from tillbook.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tillbook.llm.suffix_dedup import remove_repeated_bytes


def reference_suffix_dedup(
    texts: list[str | None], window: int
) -> list[tuple[bytes, int]]:
    """Return the retained bytes and the number of removed spans for each text. `texts` must be sorted by ID."""
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        removed_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removed_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        results.append(
            (
                bytes(
                    byte
                    for byte, is_removed in zip(data, removed_mask)
                    if not is_removed
                ),
                (b"\0" + removed_mask).count(b"\0\1"),
            )
        )
    return results


def assert_suffixes_sorted(data: bytes, max_lcp: int) -> None:
    symbols = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(symbols, 256)
    assert suffix_array.tolist() == sorted(
        range(len(data) + 1), key=lambda start: data[start:]
    )
    plcp = compute_permuted_lcp(symbols, suffix_array, max_lcp)
    for prev_start, start in zip(suffix_array, suffix_array[1:]):
        assert plcp[start] == len(
            os.path.commonprefix([data[prev_start:][:max_lcp], data[start:][:max_lcp]])
        )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"b", b"\xff", b"abab", b"aaaa"]), min_size=1
    ),
    st.integers(1, 20),
)
def test_suffix_array_and_lcp_match_naive_sort(chunks, max_lcp):
    assert_suffixes_sorted(b"".join(chunks), max_lcp)


@pytest.mark.parametrize(
    "text",
    [generate_text(1, 1500), generate_text(2, 400) * 3, "a" * 2000, "abc" * 900],
    ids=len,
)
def test_sorts_suffixes_of_long_and_periodic_texts(text):
    assert_suffixes_sorted(text.encode(), 100)


@pytest.mark.parametrize(
    ("window", "block_bytes"), [(100, 4 << 20), (100, 3000), (17, 9000)]
)
def test_matches_brute_force_regardless_of_block_size(spark, window, block_bytes):
    texts = generate_texts_with_duplicates()
    ids = [(index * 37) % len(texts) - 5 for index in range(len(texts))]
    assert len(set(ids)) == len(ids)
    actual = collect_by_id(
        remove_repeated_bytes(documents(spark, texts, ids), window, block_bytes)
    )
    expected = reference_suffix_dedup(
        [text for _, text in sorted(zip(ids, texts))], window
    )
    assert [
        (bytes(row.kept), len(row.removed_spans)) for _, row in sorted(actual.items())
    ] == expected
    assert {(row.key, row["a.b"]) for row in actual.values()} == {("key", "a.b")}


def test_matches_require_100_bytes_and_do_not_cross_document_boundaries(spark):
    text = generate_text(7, 100)[:200]
    texts = [text[:150], text[150:], f"<{text[:99]}>", f"<<{text[1:101]}>>", text[100:]]
    actual = collect_by_id(remove_repeated_bytes(documents(spark, texts)))
    assert [actual[index].removed_spans for index in range(5)] == [
        [],
        [],
        [],
        [(2, 102)],
        [],
    ]


def test_keeps_one_copy_of_duplicate_text_and_orders_null_ids_last(spark):
    first = generate_text(1, 60)
    second = generate_text(2, 60)
    actual = remove_repeated_bytes(
        documents(spark, [first, first, second, second], [1, 1, None, 9])
    ).collect()
    assert {(row.doc_id, row.kept.decode()) for row in actual} == {
        (1, first),
        (1, ""),
        (9, second),
        (None, ""),
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_dir, sql_rows):
    ids, texts = zip(*sql_rows("SELECT doc_id, text FROM documents"))
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            n_spans,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, (kept_bytes, n_spans) in zip(
            ids, texts, reference_suffix_dedup(texts, 100)
        )
    ]
    assert sorted(queries.repeated_bytes(spark, small_dir).collect()) == expected
