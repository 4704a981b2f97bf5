"""Score documents with a context-mixing language model trained on the corpus itself.

A text is encoded as its words, with ASCII letters lowercased and a space after each word, followed by an end marker.
The encoding splits exactly into two kinds of pieces. A boundary piece is the first two bytes of a word, conditioned on
the previous word's ending and a hash of the most recent short word, a strong signal of language and grammar. A word
piece is the rest of the word and depends on that word alone. Spark counts and sorts the distinct pieces of the corpus,
and the model in :mod:`gridloom.llm.context_mixing` trains on and scores each one once, however often it occurs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.llm.arrays import (
    KeyIndex,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    segment_sums,
)
from gridloom.llm.context_mixing import (
    N_COUNTERS,
    N_STATISTICS,
    Mixer,
    PieceShard,
    count_bits,
)
from gridloom.llm.frames import (
    map_arrow_batches,
    map_arrow_partitions,
    share,
    store,
    text_or_empty,
)
from gridloom.llm.text import Texts, hash_spans, read_prefix_bytes
from gridloom.operators.tasks import map_groups
from gridloom.session import materialize

MAX_COMMON_PIECES = 1 << 20
_OPENING, _END = b"\n\n", b"\n"
_SHORT_WORD_BYTES = 3
_MINI_BATCHES, _BATCH_GROWTH = 7, 4
_COUNTING_BLOCK_BYTES = 4 << 20
_SLICE_SIZE = 1 << 15
_PIECE_COSTS_SCHEMA = "key long, count long, is_word boolean, uses long, bits double"
_SUM_COLUMNS = ("n_known", "log_counts", "bits")
_PARTIAL_SCORES_SCHEMA = (
    "doc_id long, trained_on boolean, n_tokens long, n_bytes long, n_known long, log_counts double, bits double, "
    "rare array<long>"
)


def _word_boundary_contexts(
    encoded: Texts, spaces: np.ndarray, text_starts: np.ndarray
) -> np.ndarray:
    """Return eight bytes per space: a context hash, the preceding byte, the space and the next five (two are used).

    The hash covers the most recent short word or the start marker. In the preceding byte, all letters and digits are
    normalized to one value.
    """
    octets = encoded.octets()
    lengths = np.diff(spaces, prepend=0) - 1
    lengths[text_starts] = len(_OPENING)
    is_short = lengths <= _SHORT_WORD_BYTES
    short_words = np.flatnonzero(is_short)
    context_hashes = mix64(
        read_prefix_bytes(
            octets, spaces[short_words] - lengths[short_words], lengths[short_words]
        )
    ).astype(np.uint8)
    byte_classes = np.array(
        [
            code if code < 128 and not chr(code).isalnum() else ord("a")
            for code in range(256)
        ],
        np.uint8,
    )
    contexts = octets[spaces - 2].view(np.uint8).reshape(-1, 8)
    contexts[:, 0], contexts[:, 1] = (
        context_hashes[np.cumsum(is_short) - 1],
        byte_classes[contexts[:, 1]],
    )
    return contexts


class _Pieces(NamedTuple):
    """The pieces of a batch of texts in order, stored as spans of ``spelled``. ``bounds`` holds per-text offsets."""

    spelled: Texts
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray
    n_bytes: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> _Pieces:
        texts = Texts.of(column).lower()
        encoded = Texts.of(
            [
                b" ".join([_OPENING, *texts.at(row).split(), _END])
                for row in range(len(column))
            ]
        )
        spaces = np.flatnonzero(encoded.codes == ord(" "))
        token_offsets = np.searchsorted(spaces, encoded.bounds)
        data = (
            encoded.data
            + _word_boundary_contexts(encoded, spaces, token_offsets[:-1]).tobytes()
        )
        starts = np.column_stack([np.arange(len(encoded.data), len(data), 8), spaces])
        lengths = np.column_stack(
            [np.full(len(spaces), 5), np.diff(spaces, append=0) + 1]
        )
        lengths[token_offsets[1:] - 1] = 4, 0
        non_empty = lengths > 0
        bounds = 2 * token_offsets - np.arange(len(token_offsets))
        n_bytes = np.diff(encoded.bounds) - len(_OPENING) - 1
        return cls(
            Texts(data, lengths_to_offsets([len(data)])),
            starts[non_empty],
            lengths[non_empty],
            bounds,
            n_bytes,
        )

    def keys(self) -> np.ndarray:
        return hash_spans(self.spelled, self.starts, self.lengths)


def _count_pieces(block: pa.RecordBatch) -> tuple:
    pieces = _Pieces.of(block["text"])
    trained_on = np.repeat(
        block["trained_on"].to_numpy(zero_copy_only=False), np.diff(pieces.bounds)
    )
    piece_ids = (
        pa.array(pieces.keys()).dictionary_encode().indices.to_numpy().astype(np.intp)
    )
    counts = np.bincount(piece_ids)
    representatives = np.empty(len(counts), np.intp)
    representatives[piece_ids] = np.arange(len(piece_ids))
    data = pieces.spelled.codes[
        concat_ranges(pieces.starts[representatives], pieces.lengths[representatives])
    ]
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(pieces.lengths[representatives])),
        pa.py_buffer(data),
    ]
    distinct_pieces = pa.Array.from_buffers(pa.large_binary(), len(counts), buffers)
    return (
        distinct_pieces,
        np.bincount(piece_ids[trained_on], minlength=len(counts)),
        counts,
    )


def _aggregate_piece_counts(texts: DataFrame) -> tuple[DataFrame, dict]:
    """Count each ``piece`` in the training set (``count``) and all texts (``uses``). Also return training totals."""
    batch_counts = map_arrow_batches(
        texts,
        _count_pieces,
        "piece binary, count long, uses long",
        _COUNTING_BLOCK_BYTES,
    )
    piece_counts = batch_counts.groupBy("piece").agg(
        F.sum("count").alias("count"), F.sum("uses").alias("uses")
    )
    is_boundary = (F.length("piece") > 3) & (F.substring("piece", 3, 1) == F.lit(b" "))
    is_end = F.substring("piece", 4, 1) == F.lit(_END)
    return store(
        piece_counts.withColumn("is_word", ~is_boundary),
        "pieces",
        words="coalesce(sum(if(is_word, count, 0)), 0)",
        distinct_words="count_if(is_word AND count > 0)",
        texts=F.coalesce(F.sum(F.when(is_end, F.col("count"))), F.lit(0)),
    )


def _shard_pieces(pieces: DataFrame) -> DataFrame:
    """Sort the pieces and materialize one shard per row, so shard boundaries are stable across passes and retries."""

    def serialize_shard(block: pa.RecordBatch) -> tuple:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, block.schema) as writer:
            writer.write_batch(block)
        return ([sink.getvalue().to_pybytes()],)

    sorted_pieces = pieces.repartitionByRange("piece").sortWithinPartitions("piece")
    return materialize(
        map_arrow_batches(sorted_pieces, serialize_shard, "shard binary")
    )


def _unpack_shards(
    blocks: Iterable[pa.RecordBatch],
) -> Iterator[tuple[PieceShard, pa.RecordBatch]]:
    """Deserialize each shard and yield it with the record batch of its pieces."""
    for block in blocks:
        for serialized in block["shard"]:
            rows = pa.ipc.open_stream(serialized.as_py()).read_next_batch()
            yield PieceShard(Texts.of(rows["piece"]), rows["count"].to_numpy()), rows


def _keys(shard: PieceShard) -> np.ndarray:
    return hash_spans(
        shard.pieces, shard.pieces.bounds[:-1], np.diff(shard.pieces.bounds)
    )


def _accumulate(
    shards: DataFrame, size: int, update: Callable, dtype: type
) -> np.ndarray:
    """Aggregate each partition into a fixed-size array with ``update(total, shard)``, then sum the arrays by slice."""

    def aggregate_partition(blocks):
        total = np.zeros(size)
        for shard, _ in _unpack_shards(blocks):
            update(total, shard)
        for start in range(0, size, _SLICE_SIZE):
            nonzero = np.flatnonzero(total[start : start + _SLICE_SIZE] != 0)
            if len(nonzero):
                yield [start], [nonzero.astype(np.uint16).tobytes()], [
                    total[start + nonzero].tobytes()
                ]

    def merge_slices(rows):
        total = np.zeros(_SLICE_SIZE)
        for row in rows:
            total[np.frombuffer(row.places, np.uint16)] += np.frombuffer(row.sums)
        yield (total.astype(dtype).tobytes(),)

    slices = map_arrow_partitions(
        shards, aggregate_partition, "start int, places binary, sums binary"
    )
    total = np.zeros(size + _SLICE_SIZE, dtype)
    for start, sums in map_groups(
        slices, ["start"], merge_slices, "total binary"
    ).collect():
        total[start : start + _SLICE_SIZE] = np.frombuffer(sums, dtype)
    return total[:size]


def _train(shards: DataFrame) -> tuple[Broadcast, Mixer]:
    """Count all training bits, then train the mixer for one epoch over their occurrences in growing mini-batches."""
    counters = shards.sparkSession.sparkContext.broadcast(
        _accumulate(shards, N_COUNTERS, count_bits, np.float32)
    )
    mixer = Mixer()

    def add_errors(
        batch_range: tuple[float, float], total: np.ndarray, shard: PieceShard
    ) -> None:
        dither = (_keys(shard) >> np.uint64(44)) / (1 << 20)
        start_counts, end_counts = (
            np.floor(shard.counts * fraction + dither) for fraction in batch_range
        )
        mixer.add_errors(total, counters.value, shard, end_counts - start_counts)

    for batch_range in pairwise(
        [0.0, *(_BATCH_GROWTH**power for power in range(1 - _MINI_BATCHES, 1))]
    ):
        mixer.learn(
            _accumulate(
                shards, N_STATISTICS, partial(add_errors, batch_range), np.float64
            )
        )
    return counters, mixer


def _compute_piece_costs(
    shards: DataFrame, counters: Broadcast, mixer: Mixer
) -> DataFrame:
    def score_partition(blocks):
        for shard, rows in _unpack_shards(blocks):
            bits = mixer.bits(counters.value, shard)
            yield _keys(shard).view(np.int64), rows["count"], rows["is_word"], rows[
                "uses"
            ], bits

    costs = map_arrow_partitions(
        shards, score_partition, _PIECE_COSTS_SCHEMA
    ).selectExpr(
        "key",
        "int(log2(uses)) AS rank",
        "bits",
        "is_word AND count > 0 AS known",
        "if(is_word, log10(count + 0.5D), 0) AS log_count",
    )
    return store(costs, "prices")[0]


def _common_piece_threshold(costs: DataFrame, limit: int) -> float:
    """Return the lowest ``rank`` (log2 frequency) with at most ``limit`` pieces at or above it, or infinity if none."""
    rank_counts = sorted(costs.groupBy("rank").count().collect(), reverse=True)
    cumulative_counts = accumulate(count for _, count in rank_counts)
    return min(
        (
            rank
            for (rank, _), total in zip(rank_counts, cumulative_counts)
            if total <= limit
        ),
        default=math.inf,
    )


def _score_common_pieces(texts: DataFrame, common_costs: DataFrame) -> DataFrame:
    """Sum the costs of each text's common pieces from a broadcast table, and list the remaining keys in ``rare``."""
    table = common_costs.toArrow()
    values = [
        np.append(table[name].to_numpy(), False)
        for name in ("known", "log_count", "bits")
    ]
    broadcast_costs = share(
        texts.sparkSession, (KeyIndex(table["key"].to_numpy().view(np.uint64)), values)
    )

    def score_batch(block: pa.RecordBatch) -> tuple:
        (index, columns), pieces = broadcast_costs.value, _Pieces.of(block["text"])
        keys = pieces.keys()
        positions = index.find(keys)
        missing = np.flatnonzero(positions < 0)
        rare_keys = pa.LargeListArray.from_arrays(
            np.searchsorted(missing, pieces.bounds), keys[missing].view(np.int64)
        )
        sizes = (np.diff(pieces.bounds) + 1) // 2, pieces.n_bytes
        sums = (
            segment_sums(column.take(positions), pieces.bounds) for column in columns
        )
        return block["doc_id"], block["trained_on"], *sizes, *sums, rare_keys

    return map_arrow_batches(texts, score_batch, _PARTIAL_SCORES_SCHEMA)


def score_documents(
    docs: DataFrame,
    train_on: Column | None = None,
    common_pieces: int = MAX_COMMON_PIECES,
) -> DataFrame:
    """Train on the documents where ``train_on`` is true (all by default), then score every document's full text.

    Returns one row per document with ``doc_id``, ``trained_on``, ``n_tokens`` (words plus the end marker), the encoded
    length ``n_bytes``, and the model's ``bits``, ``bits_per_byte`` and ``log10_probability``. As a baseline, it also
    returns ``unigram_log10`` (add-0.5 smoothing), ``n_known`` (in-vocabulary tokens) and the total ``train_tokens``.

    A null or empty text is encoded as just the end marker. Each row is counted and scored independently, even if its id
    is null or duplicated. Rows where ``train_on`` is null are excluded from training; with no training data, each byte
    costs eight bits. Other columns are ignored.

    Costs are broadcast for at most ``common_pieces`` of the most frequent pieces. The rest are joined, and since they
    are all less frequent than any broadcast piece, that join has no hot keys.
    """
    trained_on = F.lit(True) if train_on is None else F.coalesce(train_on, F.lit(False))
    texts = docs.select(
        F.col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        trained_on.alias("trained_on"),
    )
    pieces, totals = _aggregate_piece_counts(texts)
    shards = _shard_pieces(pieces)
    costs = _compute_piece_costs(shards, *_train(shards))
    is_common = F.col("rank") >= _common_piece_threshold(costs, common_pieces)
    partial_scores = _score_common_pieces(texts, costs.filter(is_common))
    partial_scores = store(
        partial_scores.withColumn("row", F.monotonically_increasing_id()),
        "partial-scores",
    )[0]

    rare_costs = partial_scores.select("row", F.explode("rare").alias("key")).join(
        costs.filter(~is_common), "key"
    )
    sums = zip((F.count_if("known"), F.sum("log_count"), F.sum("bits")), _SUM_COLUMNS)
    rare_scores = rare_costs.groupBy("row").agg(
        *(total.alias(f"rare_{name}") for total, name in sums)
    )
    n_known, log_counts, bits = (
        F.col(name) + F.zeroifnull(f"rare_{name}") for name in _SUM_COLUMNS
    )
    n_end_markers = totals["texts"]
    n_train_tokens = totals["words"] + n_end_markers
    vocab_size = totals["distinct_words"] + bool(n_end_markers)
    unigram = (
        log_counts
        + math.log10(n_end_markers + 0.5)
        - F.col("n_tokens") * math.log10(n_train_tokens + 0.5 * (vocab_size + 1))
    )
    return partial_scores.join(rare_scores, "row", "left").select(
        "doc_id",
        "trained_on",
        "n_tokens",
        "n_bytes",
        bits.alias("bits"),
        (bits / F.col("n_bytes")).alias("bits_per_byte"),
        (-bits * math.log10(2)).alias("log10_probability"),
        unigram.alias("unigram_log10"),
        (n_known + int(bool(n_end_markers))).alias("n_known"),
        F.lit(n_train_tokens).cast("long").alias("train_tokens"),
    )
