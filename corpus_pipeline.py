"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir`` is the data
directory containing the ``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last preserves its
input columns. See each stage's operator for how nulls, duplicate rows and empty tables are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.llm.decontamination import drop_contaminated
from gridloom.llm.minhash import drop_near_duplicates
from gridloom.llm.packing import pack_documents
from gridloom.llm.queries import read_table
from gridloom.llm.repeated_lines import remove_repeated_lines
from gridloom.llm.toxicity import drop_toxic, fit_toxicity
from gridloom.session import materialize_columns


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop those predicted toxic. Without labels, drop nothing."""
    model = fit_toxicity(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that also occur in a document with a smaller id and recompute ``n_chars``. No rows are dropped."""
    deduped_df = remove_repeated_lines(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("others"))
    )
    updated_cols = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return deduped_df.select(
        *(
            updated_cols.get(name, F.col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (at least 80% of five-word shingles shared), keeping the smallest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or near match of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 4096-token sequence."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_columns(stage(spark, docs, sf_dir), name)
    return docs
