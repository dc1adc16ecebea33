"""Predefined queries that run the text operators on a data directory's tables and return summary metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
)

from tillbook.folders import literally
from tillbook.llm.collocations import find_collocations
from tillbook.llm.decontamination import find_contamination
from tillbook.llm.fill_in_middle import fill_in_middle, restore_original_text
from tillbook.llm.mixing import plan_mix, round_robin_weights
from tillbook.llm.pitman_yor import score_with_pitman_yor
from tillbook.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from tillbook.llm.quality_rules import apply_quality_rules
from tillbook.llm.simhash import find_near_duplicate_groups
from tillbook.llm.substring_dedup import remove_repeated_passages
from tillbook.llm.suffix_dedup import remove_repeated_bytes
from tillbook.llm.texts import is_in_fold, null_to_empty, words
from tillbook.llm.warc import index_pages, read_warc, write_warc
from tillbook.workspace import new_checkpoint_path

SOURCE_WEIGHTS = (3, 1, 2)
QUALITY_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1
PHRASES_PER_LANGUAGE = 2000


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(literally(f"{data_dir}/{table_name}.parquet"))


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality classifier on all labels outside the test fold."""
    return fit_quality_model(
        docs, labels.where(~is_in_fold(col("doc_id"), QUALITY_TEST_FOLD))
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return groups_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a weighted mix of the sources."""
    plan_df = plan_mix(
        read_corpus_table(spark, data_dir, "documents"),
        round_robin_weights(SOURCE_WEIGHTS),
    )
    sampled_words = col("size") * col("copies")
    return plan_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in shared storage, then read them back and index the records."""
    archives = write_warc(
        read_corpus_table(spark, data_dir, "pages"), new_checkpoint_path(spark)
    )
    return index_pages(read_warc(archives)).drop("path", "offset")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination metrics and a digest of the matching item ids."""
    overlap_df = find_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being labelled good, using a model trained without the held-out labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scores_df = score_quality(
        docs, train_quality_model(docs, read_corpus_table(spark, data_dir, "labels"))
    )
    return scores_df.select(
        "doc_id",
        is_in_fold(col("doc_id"), QUALITY_TEST_FOLD).alias("held_out"),
        "score",
        "predicted",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Pitman-Yor model and under a unigram baseline."""
    is_train = ~is_in_fold(col("doc_id"), LANGUAGE_MODEL_TEST_FOLD)
    scores_df = score_with_pitman_yor(
        read_corpus_table(spark, data_dir, "documents"), is_train
    )
    metric_cols = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )
    return scores_df.select("doc_id", (~col("trained")).alias("held_out"), *metric_cols)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document removal statistics after keeping only the first occurrence of each 100-byte substring."""
    deduped_df = remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_bytes = octet_length(null_to_empty("text")).cast("long")
    return deduped_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document removal statistics after removing all occurrences of each duplicated 35-word passage."""
    deduped_df = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = sha2(array_join(words("kept_text"), " "), 256)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the length, repetition and perplexity rules, with the underlying metrics."""
    docs = read_corpus_table(spark, data_dir, "documents")
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    perplexity_cols = "log_perplexity", "band_low", "band_high"
    return apply_quality_rules(docs).select(
        "doc_id", *metric_cols, "base_failed", "kept", *perplexity_cols
    )


def infilling_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line-level fill-in-the-middle split, with digests of the output and the restored text."""
    fim_df = fill_in_middle(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return fim_df.select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(restore_original_text(col("output"), col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top phrases, with phrase count `a`, part counts `l` and `r`, and total word count `n`."""
    phrases_df = find_collocations(
        read_corpus_table(spark, data_dir, "documents"), top=PHRASES_PER_LANGUAGE
    )
    renamed_df = phrases_df.withColumnsRenamed(
        {"count": "a", "left_count": "l", "right_count": "r", "lang_words": "n"}
    )
    return renamed_df.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
