from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpus import documents, generate_text

LEAKED = generate_text(900, 30)
SHARED = generate_text(901, 60)
CLEAN_TEXTS = [generate_text(seed, 150 + 10 * seed) for seed in range(40)]
JUNK_TEXTS = [text.upper().replace(" ", "!! ") for text in CLEAN_TEXTS[:10]]


def store(spark, data_dir, docs) -> str:
    docs.withColumn("n_chars", length("text").cast("long")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [
        (index, int(index < len(CLEAN_TEXTS)))
        for index in range(len(CLEAN_TEXTS + JUNK_TEXTS))
    ]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame([(1, LEAKED)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    first_text = generate_text(902, 200)
    second_text = generate_text(903, 200)
    injected_texts = [
        CLEAN_TEXTS[0],
        CLEAN_TEXTS[39] + " w1",
        f"{first_text} {SHARED}",
        f"{SHARED} {second_text}",
        f"{generate_text(904, 200)} {LEAKED}",
    ]
    texts = [
        *CLEAN_TEXTS,
        *JUNK_TEXTS,
        *injected_texts,
        CLEAN_TEXTS[1],
        generate_text(905, 300),
    ]
    ids = [*range(len(texts) - 2), 1, None]
    docs = documents(
        spark, texts, ids, sources=[None] * len(texts), langs=[None] * len(texts)
    )
    rows = corpus_pipeline.run(spark, store(spark, tmp_path, docs)).collect()

    assert {row.doc_id: row.text for row in rows} == {
        **dict(enumerate(CLEAN_TEXTS)),
        52: first_text,
        53: second_text,
        None: texts[-1],
    }
    assert all(
        (row.n_chars, row.score, row.n_words) == (len(row.text), "score", "n_words")
        for row in rows
    )
    assert set(Counter(row.doc_id for row in rows).values()) == {1, 2}


@pytest.mark.parametrize(
    "texts", [[], [None, "", generate_text(1, 100_000)]], ids=["none", "odd"]
)
def test_stages_preserve_schema_for_empty_and_edge_case_input(spark, tmp_path, texts):
    data_dir = store(spark, tmp_path, documents(spark, texts))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filtered_dfs, mixed_df = (
        stage(spark, docs, data_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert all(df.dtypes == docs.dtypes for df in filtered_dfs)
    assert [len(df.collect()) for df in filtered_dfs] == (
        [3, 2, 3, 3] if texts else [0] * 4
    )
    assert len(texts) <= mixed_df.count() <= 2 * len(texts)
