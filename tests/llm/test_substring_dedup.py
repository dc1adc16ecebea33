from collections import Counter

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
from tillbook.llm import queries, queries_sql
from tillbook.llm.fm_index import FmIndex
from tillbook.llm.substring_dedup import (
    remove_repeated_passages,
    without_repeated_passages,
)


def reference_substring_dedup(
    texts: list[str | None], window: int
) -> list[list[bytes]]:
    docs = [(text or "").encode().split() for text in texts]
    windows = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in docs
    ]
    counts = Counter(passage for doc_windows in windows for passage in doc_windows)
    deduped_docs = []
    for words, doc_windows in zip(docs, windows):
        removed_positions = {
            i + offset
            for i, passage in enumerate(doc_windows)
            if counts[passage] > 1
            for offset in range(window)
        }
        deduped_docs.append(
            [word for i, word in enumerate(words) if i not in removed_positions]
        )
    return deduped_docs


@settings(deadline=None)
@given(st.text("abc", max_size=300), st.text("abc", max_size=300), st.integers(1, 6))
def test_matching_statistics_reach_threshold_iff_match_exists(
    indexed_text, query_text, threshold
):
    indexed_text += "abc"
    indexed_symbols, query_symbols = (
        np.array([ord(letter) - ord("a") for letter in value], np.int32)
        for value in (indexed_text, query_text)
    )
    lengths = FmIndex(indexed_symbols).matching_statistics(
        query_symbols, np.array([0]), np.array([len(query_symbols)]), threshold
    )
    for i, length in enumerate(lengths):
        assert (
            i + length <= len(query_text) and query_text[i : i + length] in indexed_text
        )
        assert (length >= threshold) == (
            i + threshold <= len(query_text)
            and query_text[i : i + threshold] in indexed_text
        )


def test_index_size_is_close_to_entropy_bound():
    _, text, counts = np.unique(
        np.random.default_rng(0).zipf(1.6, 50_000),
        return_inverse=True,
        return_counts=True,
    )
    entropy = -(counts * np.log2(counts / len(text))).sum()
    assert (
        8 * FmIndex(text).tree.bits.words.nbytes
        < entropy + 2 * len(text)
        < len(text) * np.log2(len(counts))
    )


@pytest.mark.parametrize(
    ("window", "block_bytes"), [(35, 8 << 20), (35, 3000), (4, 9000)]
)
def test_matches_brute_force_regardless_of_block_size(spark, window, block_bytes):
    texts = generate_texts_with_duplicates()
    actual = collect_by_id(
        remove_repeated_passages(documents(spark, texts), window, block_bytes)
    )
    for index, (text, expected_words) in enumerate(
        zip(texts, reference_substring_dedup(texts, window))
    ):
        row = actual[index]
        assert row.kept_text.encode().split() == expected_words
        assert (
            row.n_words
            == len((text or "").encode().split())
            == row.n_removed + len(expected_words)
        )
        assert row.n_removed == sum(stop - start for start, stop in row.removed_spans)


def test_dedup_preserves_whitespace_and_unaffected_rows(spark):
    long_passage = generate_text(1, 35)
    short_passage = generate_text(2, 34)
    duplicate_text = generate_text(3, 40)
    texts = [
        f"a\n\n{long_passage}  b\tc\n",
        f" d {long_passage}",
        f"e  {short_passage} f",
        f"g {short_passage}",
        None,
        duplicate_text,
        duplicate_text,
    ]
    docs = documents(spark, texts, [0, 1, 2, None, 4, 5, 5])
    deduped_df = without_repeated_passages(docs)
    assert deduped_df.schema == docs.schema
    expected = {0: "a\n\nb\tc\n", 1: " d", 2: texts[2], None: texts[3], 4: None}
    assert {
        doc_id: row.text for doc_id, row in collect_by_id(deduped_df).items()
    } == expected


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, small_dir, sql_rows):
    assert sorted(queries.repeated_passages(spark, small_dir).collect()) == sql_rows(
        queries_sql.REPEATED_PASSAGES
    )
