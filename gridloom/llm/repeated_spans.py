"""Substring deduplication using sliding spans of sentences.

Each span of consecutive sentences is hashed. One corpus-wide shuffle groups equal hashes, and the sentences covered
by every occurrence except the first are removed. Each batch of documents resolves its own duplicates before the
shuffle, which limits skew: even a passage found in a third of all documents yields only one candidate per batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridloom.llm.arrays import mix64, owners, run_start_mask
from gridloom.llm.frames import (
    join_doc_results,
    select_id_and_text,
    id_sort_key,
    map_arrow_batches,
    row_key,
    text_or_empty,
)
from gridloom.llm.text import Texts, Words, hash_runs

_BLOCK_BYTES = 4 << 20
_SENTENCE_TERMINATORS = np.frombuffer(b".!?", np.uint8)
_CLOSING_PUNCTUATION = np.frombuffer(b"\"')]", np.uint8)
_SPAN_SCHEMA = "span long, lane int, doc_id long, variant long, start int, end int"


@dataclass(frozen=True)
class SpanRule:
    """Parameters that define a span.

    A span is the shortest run of at least ``sentences`` sentences and ``min_words`` words, so a few consecutive
    boilerplate phrases do not count as a duplicate. A sentence ends at a line break or at a word ending in ``.``,
    ``!`` or ``?``, optionally followed by a closing quote or bracket. Sentences longer than ``sentence_words`` words
    are also split at content-defined boundaries, which depend only on word hashes and so match in every copy. With
    the defaults, any two copies of 50 or more words share a span, regardless of punctuation or surrounding text.

    Spans are built both forward and backward from each sentence, so they cover a duplicate passage through its last
    complete sentence.
    """

    sentences: int = 3
    min_words: int = 25
    sentence_words: int = 12


def _find_sentence_ends(words: Words, hashes: np.ndarray, max_words: int) -> np.ndarray:
    """Return the indices of the words that end a sentence."""
    codes = words.texts.codes
    last_byte = words.ends - 1
    last_byte -= np.isin(codes[last_byte], _CLOSING_PUNCTUATION) & (
        last_byte > words.starts
    )
    is_end = np.isin(codes[last_byte], _SENTENCE_TERMINATORS)
    breaks = np.concatenate(
        [
            words.bounds,
            np.searchsorted(words.starts, np.flatnonzero(codes == ord("\n"))),
        ]
    )
    is_end[breaks[breaks > 0] - 1] = True

    # Winnowing: pick the lowest-ranked word per window. Real sentence ends rank lowest, so no split is added near one.
    ranks = np.where(is_end, 0, hashes >> np.uint64(32) | np.uint64(1)) << np.uint64(32)
    ranks |= np.arange(len(ranks), dtype=np.uint64)
    width = 1
    while width < max_words:
        step = min(width, max_words - width)
        ranks = np.minimum(ranks[:-step], ranks[step:])
        width = width + step
    is_end[ranks & np.uint64(0xFFFFFFFF)] = True
    return np.flatnonzero(is_end)


def find_spans(texts: Texts, rule: SpanRule) -> tuple[np.ndarray, ...]:
    """Return each span's hash, text index, and start and end byte offsets.

    A span ends at the start of the next sentence or at the end of the text.
    """
    words = texts.words()
    hashes = words.hashes()
    boundaries = np.append(
        0, _find_sentence_ends(words, hashes, rule.sentence_words) + 1
    )
    text_offsets = np.searchsorted(boundaries, words.bounds)
    rows = owners(text_offsets)
    sentence_idx = np.arange(len(boundaries) - 1)
    fwd_end = np.maximum(
        sentence_idx + rule.sentences,
        np.searchsorted(boundaries, boundaries[:-1] + rule.min_words),
    )
    fwd_mask = fwd_end <= text_offsets[rows + 1]
    bwd_start = np.minimum(
        sentence_idx + 1 - rule.sentences,
        np.searchsorted(boundaries, boundaries[1:] - rule.min_words, "right") - 1,
    )
    # A backward span duplicates the forward span from its first sentence unless that forward span ends earlier.
    bwd_mask = (bwd_start >= text_offsets[rows]) & (
        fwd_end[np.maximum(bwd_start, 0)] <= sentence_idx
    )
    rows = np.append(rows[fwd_mask], rows[bwd_mask])
    first_words = boundaries[np.append(sentence_idx[fwd_mask], bwd_start[bwd_mask])]
    end_words = boundaries[np.append(fwd_end[fwd_mask], sentence_idx[bwd_mask] + 1)]
    ends = np.minimum(
        np.append(words.starts, len(texts.data))[end_words], texts.bounds[rows + 1]
    )
    text_starts = texts.bounds[rows]
    return (
        hash_runs(hashes, first_words, end_words),
        rows,
        words.starts[first_words] - text_starts,
        ends - text_starts,
    )


def _extract_block_spans(batch: pa.RecordBatch, rule: SpanRule) -> tuple:
    """Extract a batch's spans, using ``lane`` as a salt.

    The first occurrence of each span in the batch gets lane 0. The rest are known duplicates and are spread across
    nonzero lanes to avoid skew.
    """
    spans, rows, starts, ends = find_spans(Texts.of(batch["text"]), rule)
    keys = np.stack([batch["order"].to_numpy(), batch["variant"].to_numpy()], axis=1)
    positions = (
        np.unique(keys, axis=0, return_inverse=True)[1].ravel()[rows] << 32 | starts
    )
    groups = pa.array(spans).dictionary_encode().indices.to_numpy()
    earliest = np.full(len(spans), np.iinfo(np.int64).max)
    np.minimum.at(earliest, groups, positions)
    salts = (mix64(keys[:, 0] ^ keys[:, 1]) >> np.uint64(33)).astype(np.int32) | 1
    lanes = np.where(positions == earliest[groups], 0, salts[rows]).astype(np.int32)

    order = np.lexsort((ends, positions))
    unique_idx = order[run_start_mask(positions[order], ends[order])]
    key_columns = (batch[name].take(rows[unique_idx]) for name in ("doc_id", "variant"))
    return (
        spans[unique_idx].view(np.int64),
        lanes[unique_idx],
        *key_columns,
        starts[unique_idx],
        ends[unique_idx],
    )


def find_repeated_ranges(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Return the UTF-8 byte ranges to remove, as ``doc_id``, ``variant``, ``start`` and ``end``.

    Overlapping and adjacent ranges are merged.
    """
    keyed = select_id_and_text(docs).select(
        "doc_id",
        "text",
        row_key().variant.alias("variant"),
        id_sort_key().alias("order"),
    )
    spans = map_arrow_batches(
        keyed,
        lambda batch: _extract_block_spans(batch, rule),
        _SPAN_SCHEMA,
        _BLOCK_BYTES,
    )
    span_window = Window.partitionBy("span", "lane").orderBy(
        id_sort_key(), "variant", "start"
    )
    duplicates = spans.withColumn("copy", F.rank().over(span_window)).filter(
        "lane != 0 OR copy > 1"
    )

    doc_window = Window.partitionBy("doc_id", "variant").orderBy("start", "end")
    is_range_start = F.coalesce(
        F.col("start") > F.lag("end").over(doc_window), F.lit(True)
    )
    with_range_ids = duplicates.withColumn("opens", is_range_start).withColumn(
        "range", F.count_if("opens").over(doc_window)
    )
    ranges = with_range_ids.groupBy("doc_id", "variant", "range")
    return ranges.agg(F.min("start").alias("start"), F.max("end").alias("end")).drop(
        "range"
    )


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove sentences that duplicate an earlier span, adding ``n_removed`` (range count) and ``removed_chars``.

    Spans are compared word by word, ignoring whitespace. The occurrence kept is the earliest one in the smallest
    ``doc_id``, so duplicates within a document are removed too. Null ids sort last, and different texts with the
    same id are ordered by hash. Duplicate rows each get the result that a single row would. Null and empty texts
    are unchanged. Other columns pass through unless their names collide with the two added columns.
    """
    ranges = find_repeated_ranges(docs, rule).groupBy("doc_id", "variant")
    ranges_by_doc = ranges.agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed")
    )
    joined, removed_col_name = join_doc_results(docs, ranges_by_doc, "removed")
    removed = F.col(removed_col_name)
    text_bytes = text_or_empty().cast("binary")
    retained_parts = F.zip_with(
        F.array_prepend(removed["end"], 0),
        F.array_append(removed["start"], F.length(text_bytes)),
        lambda start, end: F.substring(text_bytes, start + 1, end - start).cast(
            "string"
        ),
    )
    deduped_text = F.when(removed.isNull(), F.col("text")).otherwise(
        F.array_join(retained_parts, "")
    )
    columns = {
        "text": deduped_text,
        "n_removed": F.coalesce(F.array_size(removed), F.lit(0)).cast("long"),
        "removed_chars": F.coalesce(
            F.length("text") - F.length(deduped_text), F.lit(0)
        ).cast("long"),
    }
    return joined.withColumns(columns).drop(removed_col_name)
