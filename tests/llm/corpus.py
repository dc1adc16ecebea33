"""Small synthetic corpora for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession

# Extra columns whose names collide with those the operators use internally.
CONFLICTING_COLUMNS = [
    "score",
    "key",
    "doc",
    "words",
    "fingerprint",
    "size",
    "kept",
    "n_words",
    "count",
    "to",
    "copy",
    "a.b",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "One two",
    "ÄÖ é ß   😀\x00x \x1c y\x85z",
    "a" * 700,
    "ab " * 400,
]


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate text by sampling words from a long-tailed distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random()):x}" for _ in range(num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"é{rng.randrange(10**6)}"
    return " ".join(words)


def generate_texts_with_duplicates() -> list[str | None]:
    """Generate shuffled texts for deduplication tests.

    Includes exact and near duplicates, shared passages and lines, repeats within a document, edge cases and one very
    long text.
    """
    base_text = generate_text(1, 300)
    passage = generate_text(2, 60)
    line = generate_text(3, 14)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 20 + 7 * (seed % 30)) for seed in range(10, 50)),
        *[base_text] * 6,
        *(apply_random_edits(base_text, seed, seed % 7) for seed in range(25)),
        *(
            f"{generate_text(seed, 30)}\n{passage}\n{generate_text(-seed, seed % 9)}"
            for seed in range(100, 120)
        ),
        *(
            f"{generate_text(seed, 25)} {line} {generate_text(seed + 50, 25)}"
            for seed in range(200, 220)
        ),
        *(
            apply_random_edits(generate_text(seed // 2, 150), seed, 2)
            for seed in range(600, 620)
        ),
        *(generate_text(seed, 200, vocabulary=3) for seed in range(300, 306)),
        f"{generate_text(4, 50)}  x\t{generate_text(4, 50)}",
        f"{generate_text(5, 30_000)} {passage} {generate_text(5, 40)}",
    ]
    random.Random(0).shuffle(texts)
    return texts


def documents(
    spark: SparkSession, texts, ids=None, sources=None, langs=None
) -> DataFrame:
    """Build a documents DataFrame in three partitions, with `CONFLICTING_COLUMNS` appended."""
    ids = range(len(texts)) if ids is None else ids
    rows = zip(
        ids, texts, langs or ["en"] * len(texts), sources or ["web"] * len(texts)
    )
    schema = "doc_id long, text string, lang string, source string, " + ", ".join(
        f"`{name}` string" for name in CONFLICTING_COLUMNS
    )
    return spark.createDataFrame(
        [(*row, *CONFLICTING_COLUMNS) for row in rows], schema
    ).coalesce(3)


def collect_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row["doc_id"]: row for row in rows}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
