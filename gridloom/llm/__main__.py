"""Command-line interface. Each command reads one Parquet table and writes another."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gridloom.llm.chat import format_conversations, with_text_parts
from gridloom.llm.decontamination import drop_contaminated
from gridloom.llm.fingerprints import MAX_EDIT_PERCENT, cluster_by_edit_distance
from gridloom.llm.language_model import score_documents
from gridloom.llm.licenses import scan_licenses
from gridloom.llm.minhash import Resemblance, drop_near_duplicates
from gridloom.llm.packing import SEQUENCE_TOKENS, assemble_sequences, pack_documents
from gridloom.llm.repeated_lines import LineIndex, remove_repeated_lines
from gridloom.llm.repeated_spans import remove_repeated_spans
from gridloom.llm.toxicity import fit_toxicity, score_toxicity
from gridloom.session import build_session
from gridloom.sources.folders import write_parquet
from gridloom.storage import to_absolute_uri

_OPTIONS = {
    "index": {
        "help": "folder of the lines of earlier batches; without it, the table is the whole corpus"
    },
    "batch": {
        "type": int,
        "default": 0,
        "help": "number of this batch in the index, from 0",
    },
    "percent": {
        "type": int,
        "default": Resemblance().percent,
        "help": "least share of common shingles",
    },
    "edit_percent": {
        "type": int,
        "default": MAX_EDIT_PERCENT,
        "help": "most edits per 100 characters of linked texts",
    },
    "labels": {"required": True, "help": "Parquet table of doc_id and toxic"},
    "benchmark": {"required": True, "help": "Parquet table of item_id and text"},
    "capacity": {
        "type": int,
        "default": SEQUENCE_TOKENS,
        "help": "tokens in a sequence",
    },
    "vocabulary": {
        "help": "tokenizer file; by default the standard one in TOKENIZER_DIR"
    },
}


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(to_absolute_uri(path))


def dedup_spans(docs):
    """Remove sentences that duplicate an earlier span."""
    return remove_repeated_spans(docs)


def dedup_lines(docs, index, batch):
    """Remove lines that already appear in an earlier document."""
    return (
        LineIndex(docs.sparkSession, index).deduplicate(batch, docs)
        if index
        else remove_repeated_lines(docs)
    )


def dedup_documents(docs, percent):
    """Keep one document from each cluster of near-duplicates."""
    return drop_near_duplicates(docs, Resemblance(percent))


def fingerprint(docs, edit_percent):
    """Fingerprint each document and cluster near-duplicates by edit distance."""
    return cluster_by_edit_distance(docs, edit_percent)


def score(docs):
    """Score each document in bits per byte under a language model trained on the corpus."""
    return score_documents(docs)


def licenses(docs):
    """Add the licence names and notices found in each document."""
    return scan_licenses(docs)


def toxicity(docs, labels):
    """Add each document's toxicity score and toxic passages."""
    return score_toxicity(
        docs, fit_toxicity(docs, _read_parquet(docs.sparkSession, labels))
    )


def decontaminate(docs, benchmark):
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, _read_parquet(docs.sparkSession, benchmark))


def format_chats(turns, vocabulary):
    """Format conversations from turns with either a parts or a text column."""
    return format_conversations(
        turns if "parts" in turns.columns else with_text_parts(turns),
        vocabulary=vocabulary,
    )


def pack(docs, capacity, vocabulary):
    """Tokenise the documents and pack them into padded sequences."""
    return assemble_sequences(
        pack_documents(docs, capacity, vocabulary=vocabulary), capacity
    )


_COMMANDS: list[Callable[..., DataFrame]] = [
    dedup_spans,
    dedup_lines,
    dedup_documents,
    fingerprint,
    score,
    licenses,
    toxicity,
    decontaminate,
    format_chats,
    pack,
]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m gridloom.llm", description="Text corpus jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in _COMMANDS:
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=help_text, description=help_text
        )
        subparser.set_defaults(run=command)
        subparser.add_argument("source", help="Parquet table to read")
        subparser.add_argument("destination", help="folder or URI to write to")
        for name in list(inspect.signature(command).parameters)[1:]:
            subparser.add_argument(f"--{name.replace('_', '-')}", **_OPTIONS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    command, source, destination = map(options.pop, ("run", "source", "destination"))
    spark = SparkSession.getActiveSession() or build_session(
        f"gridloom {command.__name__}"
    )
    write_parquet(command(_read_parquet(spark, source), **options), destination)


if __name__ == "__main__":
    main()
