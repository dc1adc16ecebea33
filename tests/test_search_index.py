"""Check that the trigram index returns the same results as a full-scan search, without reading the catalog."""

import random
from pathlib import Path

import pytest

from tests.comparing import assert_same_rows
from tillbook.retail import catalog
from tillbook.retail.search_index import MAX_TOKENIZED_LABEL_LENGTH, SearchIndex


@pytest.fixture
def labelled(spark):
    return lambda labels: spark.createDataFrame(
        list(dict(labels).items()), "product_id long, product string"
    )


def test_index_search_matches_full_scan_for_any_term_length(archive, labelled):
    rng = random.Random(0)

    def random_text(length: int) -> str:
        return "".join(rng.choices("aAb %_*'\\éÉİΣς🌸", k=length))

    lengths = [
        *(rng.randrange(12) for _ in range(300)),
        *range(MAX_TOKENIZED_LABEL_LENGTH - 20, MAX_TOKENIZED_LABEL_LENGTH + 2),
        1500,
    ]
    labels = [random_text(length) for length in lengths]
    search_terms = [
        "",
        "*",
        labels[-1],
        *(random_text(n % 5) for n in range(40)),
        *(label[2:9].upper() for label in labels[::5]),
    ]
    matches = (
        SearchIndex(archive)
        .refresh(labelled(enumerate(labels)))
        .search(search_terms)
        .collect()
    )
    assert sum(len(row.search_text) > 3 for row in matches) > 10
    assert_same_rows(
        matches, catalog.search(labelled(enumerate(labels)), search_terms).collect()
    )


def test_refresh_is_incremental_and_long_terms_prune_label_partition(archive, labelled):
    labels = {1: "Soft Lace", 2: "Cord Lace", 3: "Net Lace", 4: "Bag"}
    index = SearchIndex(archive).refresh(labelled(labels))
    updated_df = labelled({1: "Soft Lace", 2: "Cord", 4: "Bag", 5: "Lace Cap"})
    index.refresh(updated_df).refresh(updated_df)
    assert sorted(row.product_id for row in index.search([""]).collect()) == [
        1,
        2,
        4,
        5,
    ]
    assert index.search([]).collect() == []
    _, changes_dir = sorted(Path(index.entries.folder, "rows").iterdir())
    assert {
        row.product_id for row in archive.spark.read.parquet(str(changes_dir)).collect()
    } == {2, 5}

    for file in Path(index.entries.folder).glob("rows/*/key_length=0/*.parquet"):
        # Corrupt the file so that any job that reads it fails.
        file.write_bytes(b"not Parquet")
    matches_df = index.search(["LACE"])
    assert sorted(row.product_id for row in matches_df.collect()) == [1, 5]
    assert (
        "PushedFilters: [In(key"
        in matches_df._jdf.queryExecution().executedPlan().toString()
    )
