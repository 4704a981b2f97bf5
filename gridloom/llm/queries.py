"""Predefined queries over a data directory with the tables in :data:`SCHEMAS`, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.llm.decontamination import find_leaks
from gridloom.llm.frames import text_or_empty
from gridloom.llm.language_model import score_documents
from gridloom.llm.license_templates import COMMON_NAMES
from gridloom.llm.licenses import scan_licenses
from gridloom.llm.minhash import Resemblance, cluster_by_jaccard
from gridloom.llm.packing import (
    tokenize_and_split,
    assign_to_sequences,
    choose_shard_count,
)
from gridloom.llm.repeated_lines import remove_repeated_lines
from gridloom.llm.repeated_spans import remove_repeated_spans
from gridloom.llm.toxicity import fit_toxicity, score_toxicity
from gridloom.sources.datasets import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
_N_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def _in_fold(fold: int) -> Column:
    """Return whether a document's id hashes to the given fold. A null id belongs to no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % _N_FOLDS
    ).eqNullSafe(fold)


def span_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans that occur earlier in the corpus and return each document's cleaned text with removal counts."""
    cleaned = remove_repeated_spans(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_removed", "removed_chars", "text")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under context-mixing and unigram models trained on four of five folds."""
    return score_documents(
        read_table(spark, data_dir, "documents"), ~_in_fold(1)
    ).selectExpr(
        "doc_id",
        "NOT trained_on AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "unigram_log10 AS base_score",
        "log10_probability AS score",
        "bits_per_byte",
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses. The baseline columns cover only the plain names of the four most common ones."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    matches = F.col("matches")
    base_matches = F.filter(
        matches,
        lambda match: match["template"].isin(
            [template.name for template in COMMON_NAMES]
        ),
    )
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["score"]), F.lit(0.0)).alias("score"),
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document chunk to a 4096-token sequence, replacing its token ids with a checksum."""
    docs = read_table(spark, data_dir, "documents")
    chunks = tokenize_and_split(docs).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return assign_to_sequences(chunks, choose_shard_count(docs))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained on the labels of four of five folds."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~_in_fold(0))
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        _in_fold(0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "p_value",
        F.size("passages").alias("n_passages"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the matched item ids and their minimum edit distance."""
    leaks = F.col("leaks")
    return find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    ).select(
        "doc_id",
        (F.size(leaks) > 0).alias("contaminated"),
        F.size(leaks).cast("long").alias("n_items"),
        F.array_join(leaks["item_id"].cast("array<string>"), ",").alias("items"),
        F.array_min(leaks["edits"]).alias("fewest_edits"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that also occur under a smaller ``doc_id`` and return line counts and a digest of the remaining text."""
    cleaned = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 85%."""
    return cluster_by_jaccard(
        read_table(spark, data_dir, "documents"), Resemblance(percent=85)
    )
