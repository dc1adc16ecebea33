import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, get_executed_plan
from tillbook.llm import queries, queries_sql
from tillbook.llm.fill_in_middle import FimConfig, fill_in_middle, restore_original_text
from tillbook.llm.multibyte_index import MultibyteIndex


def reference_fim_split(
    doc_id: int | None, text: str | None, settings: FimConfig
) -> tuple:
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if settings.unit == "line" else text
    digest = hashlib.sha256(
        f"{settings.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    hash_values = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    if (
        not text
        or any(marker in text for marker in settings.markers)
        or hash_values[2] % 100 >= settings.percent
    ):
        return doc_id, len(units), "plain", None, None, text, text
    start, stop = sorted(value % (len(units) + 1) for value in hash_values[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:stop], units[stop:])
    )
    prefix_marker, suffix_marker, middle_marker = settings.markers
    form = "spm" if hash_values[3] % 100 < settings.spm_percent else "psm"
    context = (
        suffix_marker + suffix + prefix_marker + prefix
        if form == "spm"
        else prefix_marker + prefix + suffix_marker + suffix
    )
    return (
        doc_id,
        len(units),
        form,
        len(prefix),
        len(middle),
        context + middle_marker + middle,
        text,
    )


@given(st.text())
def test_index_converts_all_offsets_and_stores_only_multibyte_characters(text):
    index = MultibyteIndex(np.frombuffer(text.encode(), np.uint8))
    char_offsets = np.arange(len(text) + 1)
    byte_offsets = np.array([len(text[:offset].encode()) for offset in char_offsets])
    assert (
        index.to_bytes(char_offsets).tolist() == byte_offsets.tolist()
        and index.to_chars(byte_offsets).tolist() == char_offsets.tolist()
    )
    assert len(index) == sum(not character.isascii() for character in text)


@pytest.mark.parametrize(
    "settings",
    [
        FimConfig(),
        FimConfig("char"),
        FimConfig("char", 60, 20, seed=1, markers=("[fim.pre]", "[fim.suf]", "‹mid›")),
    ],
)
def test_splits_match_brute_force_and_round_trip(spark, settings):
    rng = random.Random(0)
    fragments = [
        "a",
        "bc ",
        "\n",
        "\n",
        "\r\n",
        "é",
        "€",
        "😀",
        " ",
        "\x00",
        "<",
        "P>",
        "<S",
        "[fim.",
        "pre]",
    ]
    texts = ["é\nb", *EDGE_CASE_TEXTS, "\n", "a <M> b", "zeilé 😀\n" * 300_000]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(400)]
    ids = [None, *range(-5, len(texts) - 6)]
    texts, ids = texts + texts[:9], ids + ids[:9]
    fim_df = fill_in_middle(documents(spark, texts, ids), settings)
    restored_text = restore_original_text(col("output"), col("form"), settings)
    actual_df = fim_df.select(
        "doc_id",
        "n_units",
        "form",
        "prefix_chars",
        "middle_chars",
        "output",
        restored_text,
    )
    assert Counter(map(tuple, actual_df.collect())) == Counter(
        reference_fim_split(*row, settings) for row in zip(ids, texts)
    )
    assert get_executed_plan(actual_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(actual_df)


def test_overwrites_conflicting_columns_and_replaces_invalid_utf8(spark):
    # The text is intentionally truncated in the middle of a multibyte character.
    docs = spark.sql(
        "SELECT 1 AS doc_id, CAST(X'61F09F' AS STRING) AS text, 1 AS Form, 2 AS cut, 3 AS output"
    )
    fim_df = fill_in_middle(docs, FimConfig("char"))
    assert fim_df.select(
        "cut", "n_units", restore_original_text(fim_df.output, fim_df.form)
    ).collect() == [(2, 2, "a�")]


def test_empty_input_returns_no_rows_and_empty_texts_stay_plain(spark):
    assert fill_in_middle(documents(spark, [])).collect() == []
    assert (
        fill_in_middle(documents(spark, [None, ""])).select("form", "output").collect()
        == [("plain", "")] * 2
    )


@pytest.mark.parametrize(
    "markers", [("<P>", "<P>", "<M>"), ("", "<S>", "<M>"), ("<P<", "<S>", "<M>")]
)
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError):
        FimConfig(markers=markers)


def test_query_matches_reference_sql(spark, small_dir, sql_rows):
    assert sorted(queries.infilling_digests(spark, small_dir).collect()) == sql_rows(
        queries_sql.INFILLING_DIGESTS
    )
