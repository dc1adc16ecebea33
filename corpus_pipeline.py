"""Build a training mix from raw documents: quality filtering, deduplication, decontamination and source mixing.

Each stage consumes the output of the previous one. All but the last preserve their input columns. Null text is
treated as empty, very long text is processed without truncation, and empty input produces empty output. Other nulls
and extra columns pass through unchanged, except for the columns that a stage is documented to set.

Run it as `python corpus_pipeline.py <input folder> <new output folder>`, or the same with `spark-submit`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.mixing import mix_sources, round_robin_weights
from tillbook.llm.quality_classifier import drop_low_quality
from tillbook.llm.queries import SOURCE_WEIGHTS, read_corpus_table, train_quality_model
from tillbook.llm.simhash import drop_near_duplicates
from tillbook.llm.staging import materialize
from tillbook.llm.substring_dedup import without_repeated_passages
from tillbook.session import build_session
from tillbook.workspace import delete_checkpoints, discarding_checkpoints


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop the documents it rejects.

    A score equal to the threshold is accepted, and duplicate rows get the same outcome.
    """
    return drop_low_quality(
        docs, train_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, including duplicate rows, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long repeated passages, drop the documents that become empty, and set `n_chars`.

    Every occurrence is removed, so sufficiently long duplicate rows are all dropped.
    """
    return without_repeated_passages(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def drop_benchmark_overlap(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the benchmark, including their duplicate rows."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its weight, returning one row per `copy` of a document.

    Also sets `size`, `source_size`, `target` and `copies`. Duplicate rows count separately and get equal copy counts.
    """
    return mix_sources(docs, round_robin_weights(SOURCE_WEIGHTS))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", keep_one_near_copy),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_overlap),
    ("source_mixing", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet in the shared directory."""
    docs = raw_docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with discarding_checkpoints(spark, keep_last=True):
            previous_docs, docs = docs, materialize(stage(spark, docs, sf_dir))
        if previous_docs is not raw_docs:
            delete_checkpoints(previous_docs)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "input",
        help="the folder that holds documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the mix")
    args, spark = parser.parse_args(), build_session()
    with discarding_checkpoints(spark):
        run(spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
