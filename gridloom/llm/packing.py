"""Pack tokenized documents into training sequences with Sum-of-Squares bin packing (Csirik et al., 2006).

The packer counts its partially filled bins (sequences) by fill level, and places each chunk where the sum of the
squared counts increases least. This keeps a bin available for every size, so most bins end up exactly full. Chunks
are hash-partitioned into shards, and each shard is packed as a stream.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridloom.llm.arrays import lengths_to_offsets, owners, concat_ranges
from gridloom.llm.frames import (
    select_id_and_text,
    map_arrow_batches,
    unique_column_name,
)
from gridloom.llm.text import Texts
from gridloom.llm.tokens import broadcast_encoder
from gridloom.session import estimate_task_count

SEQUENCE_TOKENS = 4096
EOS_TOKEN_ID = 2
_MIN_DOCS_PER_SHARD = 4096
_MAX_DOCS_PER_SHARD = 1 << 17
_SHARD_BITS = 32
_LENGTH_CLASSES = 64
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


class SumOfSquaresPacker:
    """Online bin packer: items are placed one at a time and never moved."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._counts = np.zeros(capacity + 1, np.int64)
        self._open: dict[int, list[int]] = defaultdict(list)
        self.n_windows = 0

    def place(self, size: int) -> tuple[int, int]:
        """Place an item and return its bin index and offset in that bin. Ties go to the highest fill level."""
        if not 0 < size <= self._capacity:
            raise ValueError(
                f"a piece of {size} tokens does not go into a sequence of {self._capacity}"
            )
        counts = self._counts
        max_level = self._capacity - size
        levels = np.append(np.flatnonzero(counts[: max_level + 1] > 0)[::-1], 0)
        cost_increase = np.where(levels < max_level, 2 * counts[levels + size] + 1, 0)
        cost_decrease = np.where(levels > 0, 2 * counts[levels] - 1, 0)
        level = int(levels[np.argmin(cost_increase - cost_decrease)])
        if level:
            bin_id = self._open[level].pop()
            counts[level] -= 1
        else:
            bin_id = self.n_windows
            self.n_windows += 1
        if level < max_level:
            self._open[level + size].append(bin_id)
            counts[level + size] += 1
        return bin_id, level


def tokenize_and_split(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = EOS_TOKEN_ID,
    vocabulary: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it into chunks only if it exceeds ``capacity``.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).
    A null or empty text yields only the EOS token. Each row is a separate document, even if its id is null or
    duplicated. Other columns are ignored.
    """
    encoder = broadcast_encoder(docs.sparkSession, vocabulary)

    def tokenize_batch(batch: pa.RecordBatch) -> tuple:
        ids, offsets = encoder.value.encode(Texts.of(batch["text"]))
        ids = np.insert(ids, offsets[1:], eos_id)
        doc_tokens = np.diff(offsets) + 1
        n_chunks = -(-doc_tokens // capacity)
        rows = owners(lengths_to_offsets(n_chunks))
        starts = capacity * concat_ranges(np.zeros_like(n_chunks), n_chunks)
        lengths = np.minimum(capacity, doc_tokens[rows] - starts)
        buffers = [
            None,
            pa.py_buffer(ids.itemsize * lengths_to_offsets(lengths)),
            pa.py_buffer(ids),
        ]
        token_bytes = pa.Array.from_buffers(pa.large_binary(), len(rows), buffers)
        return (
            batch["doc_id"].take(rows),
            starts,
            lengths,
            doc_tokens[rows],
            token_bytes,
        )

    return map_arrow_batches(select_id_and_text(docs), tokenize_batch, _PIECES_SCHEMA)


def choose_shard_count(docs: DataFrame) -> int:
    """Return one shard per task, or fewer if shards would be too small to pack well, or more if they would be too large."""
    n_docs = docs.count()
    return max(
        1,
        min(estimate_task_count(docs.sparkSession), n_docs // _MIN_DOCS_PER_SHARD),
        n_docs // _MAX_DOCS_PER_SHARD,
    )


def assign_to_sequences(
    chunks: DataFrame, n_shards: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Add each chunk's ``sequence_id`` and ``offset`` in that sequence. Sequence ids are unique but not consecutive.

    Each shard is sorted by descending length bucket, so short chunks fill the gaps left by long ones. Within a bucket
    the order is pseudorandom, because the algorithm avoids accumulating bins at one fill level. The order depends only
    on the input columns, which all pass through, so task retries produce the same assignment.
    """
    chunks = chunks.drop("sequence_id", "offset")
    input_cols = chunks.columns
    shard_col = unique_column_name(chunks, "shard")
    hash_col = unique_column_name(chunks, "lot")

    def pack_partition(batches):
        current_shard = packer = None
        for batch in batches:
            assignments = np.empty((2, len(batch)), np.int64)
            for row, (shard_id, size) in enumerate(
                zip(batch[shard_col].to_pylist(), batch["length"].to_pylist())
            ):
                if shard_id != current_shard:
                    current_shard = shard_id
                    packer = SumOfSquaresPacker(capacity)
                bin_id, offset = packer.place(size)
                assignments[:, row] = (shard_id << _SHARD_BITS) + bin_id, offset
            yield pa.record_batch(
                [*batch.select(input_cols).columns, *assignments],
                [*input_cols, "sequence_id", "offset"],
            )

    sharded = chunks.withColumn(hash_col, F.xxhash64(*input_cols)).withColumn(
        shard_col, F.pmod(hash_col, F.lit(n_shards)).cast("int")
    )
    sort_keys = (
        shard_col,
        F.floor(F.col("length") * _LENGTH_CLASSES / capacity).desc(),
        hash_col,
        *input_cols,
    )
    ordered = sharded.repartitionById(n_shards, F.col(shard_col)).sortWithinPartitions(
        *sort_keys
    )
    assignment_schema = StructType.fromDDL("sequence_id long, offset long")
    return ordered.mapInArrow(
        pack_partition, StructType(chunks.schema.fields + assignment_schema.fields)
    )


def pack_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = EOS_TOKEN_ID,
    vocabulary: str | None = None,
) -> DataFrame:
    """Assign the chunks from :func:`tokenize_and_split` to sequences, keeping their token ids. Empty input gives no rows."""
    return assign_to_sequences(
        tokenize_and_split(docs, capacity, eos_id, vocabulary),
        choose_shard_count(docs),
        capacity,
    )


def assemble_sequences(
    assigned_chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``n_tokens``, ``n_padding``, its ordered ``pieces`` and its padded token ``ids``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    chunk_struct = F.struct("offset", "doc_id", "start", "length", "ids")
    grouped = assigned_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(chunk_struct)).alias("pieces"),
    )
    n_padding = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        capacity - F.col("n_tokens")
    )
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), n_padding.cast("int"))
    )
    return grouped.select(
        "sequence_id",
        "n_tokens",
        n_padding.alias("n_padding"),
        F.transform("pieces", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
        F.concat(
            F.aggregate("pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)),
            padding,
        ).alias("ids"),
    )
