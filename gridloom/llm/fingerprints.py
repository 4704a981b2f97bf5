"""Document fingerprints whose Hamming distance approximates the edit distance between the texts.

Four random walks with shared randomness run over all characters of a text (see :mod:`gridloom.llm.edits`). Each walk is
sampled at 64 steps, and four bits of each sample form one hexadecimal digit. Reservoir sampling uses the same schedule
for all texts, so the samples cover the whole text regardless of its length, and texts of similar length sample the same
steps.

Eight digits form an LSH band; texts that share a band are candidates for exact verification. Walks rarely resynchronize
after a long insertion, so bands are also taken from the fingerprint of the reversed text.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.llm.arrays import lengths_to_offsets, mix64, random_uint64
from gridloom.llm.edits import (
    bounded_edit_distance,
    generate_walk_randomness,
    advance_walks,
    encode_walk_symbols,
    within_edit_bounds,
)
from gridloom.llm.frames import (
    select_id_and_text,
    apply_text_udf,
    sparing_disk,
    store,
    materialize_narrow,
    with_struct_fields,
)
from gridloom.llm.linking import (
    TILE_PAIR_KEY,
    TILE_BYTES,
    SimilarityMeasure,
    invitations,
    cluster_near_duplicates,
)
from gridloom.operators.joins import with_join_hint
from gridloom.operators.tasks import repartition_by

MAX_EDIT_PERCENT = 8
_N_WALKS = 4
_SAMPLES_PER_WALK = 64
_FINGERPRINT_DIGITS = _N_WALKS * _SAMPLES_PER_WALK
_BAND_DIGITS = 8
_TRIGRAM_BINS = 4096
_LOG_SCALE = 1 << 20
_STEP_BATCH_SIZE = 256
_SMALL_BATCH_TEXTS = 512
_BLOCK_BYTES = 16 << 20
_COIN_SEED, _RESERVOIR_SEED = 1, 2
_HEX_DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)


def _reservoir_schedule(n_steps: int) -> dict[int, list[tuple[int, int, np.uint32]]]:
    """Map each step to the (walk, sample, salt) entries it replaces. Step n replaces a sample with probability 1/n."""
    schedule = defaultdict(list)
    next_step, draw = np.zeros(_FINGERPRINT_DIGITS), 0
    while next_step.min() < n_steps:
        randoms = random_uint64(
            _RESERVOIR_SEED, _FINGERPRINT_DIGITS, draw * _FINGERPRINT_DIGITS
        )
        salts = randoms.astype(np.uint32) | np.uint32(1)
        for digit in np.flatnonzero(next_step < n_steps).tolist():
            schedule[int(next_step[digit])].append(
                (*divmod(digit, _SAMPLES_PER_WALK), salts[digit])
            )
        next_step = np.floor(
            (next_step + 1) * 2.0**32 / ((randoms >> np.uint64(32)) + 1.0)
        )
        draw = draw + 1
    return schedule


def _decode_strings(column: pa.Array) -> list[str]:
    return [
        text.decode(errors="replace")
        for text in column.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ]


def sample_walks(texts: Sequence[str]) -> np.ndarray:
    """Return each text's fingerprint digits. Walks are vectorized over the texts, longest first, until all finish."""
    order = np.argsort([-len(text) for text in texts], kind="stable")
    offsets = lengths_to_offsets([len(texts[row]) + 1 for row in order])
    symbols = np.zeros(offsets[-1], np.uint32)
    for row, start, end in zip(order, offsets, offsets[1:]):
        symbols[start : end - 1] = encode_walk_symbols(
            np.frombuffer(texts[row].encode("utf-32-le"), "<u4")
        )

    # Three steps per character almost always finish a walk; the extra batch makes the failure probability negligible.
    max_steps = 3 * len(texts[order[0]]) + _STEP_BATCH_SIZE
    schedule = _reservoir_schedule(max_steps)
    samples = np.zeros((_N_WALKS, _SAMPLES_PER_WALK, len(texts)), np.uint32)
    positions = np.tile(offsets[:-1].astype(np.uint32), (_N_WALKS, 1))
    for first_step in range(0, max_steps, _STEP_BATCH_SIZE):
        active = np.flatnonzero(symbols.take(positions).any(axis=0))
        if not len(active):
            break
        positions = positions[:, : active[-1] + 1].copy()
        randomness = generate_walk_randomness(
            _COIN_SEED, _N_WALKS, _STEP_BATCH_SIZE, first_step
        )
        if positions.shape[1] <= _SMALL_BATCH_TEXTS:
            # Most steps advance only the longest texts, where NumPy broadcasting would cost more than the step itself.
            randomness = randomness.repeat(positions.shape[1], axis=2)
        for step, step_randomness in enumerate(randomness, first_step):
            emitted = advance_walks(symbols, positions, step_randomness)
            for walk, sample, salt in schedule.get(step, ()):
                np.copyto(
                    samples[walk, sample, : emitted.shape[1]],
                    emitted[walk] * salt,
                    where=emitted[walk] != 0,
                )

    digits = np.empty((len(texts), _FINGERPRINT_DIGITS), np.uint8)
    digits[order] = samples.reshape(_FINGERPRINT_DIGITS, -1).T >> np.uint32(28)
    return digits


def add_fingerprint(
    docs: DataFrame, text: str = "text", output: str = "fingerprint"
) -> DataFrame:
    """Add a 256-digit hexadecimal fingerprint of each document's full text.

    The fingerprint depends only on the text, so identical texts get the same value regardless of id. Null is treated as
    empty, which gives all zeros. Other columns are preserved; an existing ``output`` column is replaced.
    """

    def compute_fingerprints(column: pa.Array) -> list[bytes]:
        return [
            row.tobytes() for row in _HEX_DIGITS[sample_walks(_decode_strings(column))]
        ]

    return docs.withColumn(
        output, apply_text_udf(docs, compute_fingerprints, "string", _BLOCK_BYTES, text)
    )


def add_bidirectional_fingerprints(docs: DataFrame) -> DataFrame:
    """Like :func:`add_fingerprint`, but also add the reversed text's fingerprint as ``backward_fingerprint``."""

    def compute_fingerprints(column: pa.Array) -> list[tuple[bytes, bytes]]:
        digits = _HEX_DIGITS[
            sample_walks(
                [
                    variant
                    for text in _decode_strings(column)
                    for variant in (text, text[::-1])
                ]
            )
        ]
        return [
            (forward.tobytes(), backward.tobytes())
            for forward, backward in digits.reshape(-1, 2, _FINGERPRINT_DIGITS)
        ]

    return_type = "struct<fingerprint string, backward_fingerprint string>"
    return with_struct_fields(
        docs, apply_text_udf(docs, compute_fingerprints, return_type, _BLOCK_BYTES // 2)
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate from two fingerprints the fraction of steps, from 0 to 1, at which the texts' walks agree."""

    def add_mismatches(acc: Column, start: Column) -> Column:
        chunks = (
            F.substring(side.cast("binary"), start, 8).cast("string")
            for side in (left, right)
        )
        left_bits, right_bits = (F.conv(chunk, 16, 10).cast("long") for chunk in chunks)
        return (
            acc
            + F.transform(
                F.array(left_bits.bitwiseXOR(right_bits)), count_nonzero_digits
            )[0]
        )

    def count_nonzero_digits(bits: Column) -> Column:
        pairs = bits.bitwiseOR(F.shiftright(bits, 2))
        return F.bit_count(
            pairs.bitwiseOR(F.shiftright(pairs, 1)).bitwiseAND(0x11111111)
        )

    hamming_distance = F.aggregate(
        F.sequence(F.lit(1), F.lit(_FINGERPRINT_DIGITS), F.lit(8)),
        F.lit(0),
        add_mismatches,
    )
    return F.greatest(
        1 - hamming_distance / (_FINGERPRINT_DIGITS * 15 / 16), F.lit(0.0)
    )


def bands(digits: Column) -> Column:
    starts = F.sequence(F.lit(1), F.length(digits), F.lit(_BAND_DIGITS))
    return F.transform(
        starts,
        lambda start: F.xxhash64(start, F.substring(digits, start, _BAND_DIGITS)),
    )


def _edit_distance_within_percent(left: str, right: str, percent: int) -> int | None:
    return bounded_edit_distance(
        left, right, max(len(left), len(right)) * percent // 100
    )


def verified_edit_distance(
    texts: Sequence[Column], percent: int = MAX_EDIT_PERCENT
) -> Column:
    """Return the exact edit distance between two texts, or null if it exceeds ``percent`` of the longer length."""

    def compute_distances(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(
            left.is_valid().to_pylist(), _decode_strings(left), _decode_strings(right)
        )
        return pa.array(
            [
                _edit_distance_within_percent(*pair, percent) if is_valid else None
                for is_valid, *pair in pairs
            ],
            pa.int32(),
        )

    texts = [F.coalesce(text, F.lit("")) for text in texts]
    left_length, right_length = (F.length(text).cast("long") for text in texts)
    is_candidate = 100 * F.abs(left_length - right_length) <= percent * F.greatest(
        left_length, right_length
    )
    return F.arrow_udf(compute_distances, "int")(
        *(F.when(is_candidate, text) for text in texts)
    )


def _trigram_counts(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
    bins = mix64(codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:]) % _TRIGRAM_BINS
    return np.bincount(bins.astype(np.int64), minlength=_TRIGRAM_BINS).astype(np.int32)


def _filter_by_length(candidates: DataFrame, percent: int) -> DataFrame:
    """Keep rows whose tile pair contains a text from another class with ``n_chars`` within the edit threshold."""
    radius = (
        math.ceil(-_LOG_SCALE * math.log(1 - percent / 100)) + 1
        if percent < 100
        else Window.unboundedFollowing
    )
    length_window = (
        Window.partitionBy(*TILE_PAIR_KEY)
        .orderBy(F.floor(F.log("n_chars") * _LOG_SCALE))
        .rangeBetween(-radius, radius)
    )
    return candidates.withColumn(
        "mixed",
        F.min("class").over(length_window) != F.max("class").over(length_window),
    ).filter("mixed")


class _EditDistanceMeasure(SimilarityMeasure):
    """Edit distance measure that filters by length before shuffling texts, since most share a narrow band by chance."""

    def __init__(self, percent: int, text_lengths: DataFrame):
        self._percent, self._sizes = percent, text_lengths

    def __getstate__(self) -> dict:
        """Pickle only the threshold. DataFrames cannot be serialized, and tasks need nothing else."""
        return {"_percent": self._percent}

    def candidate_texts(self, docs: DataFrame, members: DataFrame) -> DataFrame:
        return docs

    def gather(self, assignments: DataFrame, texts: DataFrame) -> DataFrame:
        """Join texts to their tile pairs, listing in ``elsewhere`` the groups and tile that already compare each."""
        group_hash = F.xxhash64("group")
        tile_hash = F.xxhash64("group", "tile")
        preceding_groups = (
            Window.partitionBy("doc_id")
            .orderBy("group")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        assigned = assignments.filter("tile IS NOT NULL").withColumn(
            "groups", F.collect_list(group_hash).over(preceding_groups)
        )
        candidates = _filter_by_length(
            invitations(assigned.join(self._sizes, "doc_id")), self._percent
        )
        is_first_pair = F.expr("partner = if(tile = 0, 1, 0)")
        compared_in = (
            F.when(is_first_pair, F.col("groups"))
            .otherwise(F.array_append("groups", tile_hash))
            .alias("elsewhere")
        )
        requests = candidates.select(
            *TILE_PAIR_KEY, "doc_id", "class", compared_in
        ).distinct()
        requests, metrics = materialize_narrow(
            requests, "invitations", payload="coalesce(8 * sum(size(elsewhere)), 0)"
        )
        joined = texts.join(
            with_join_hint(requests, metrics["rows"], metrics["payload"]), "doc_id"
        )
        return repartition_by(joined, TILE_PAIR_KEY).distinct()

    def describe(self, texts: pa.Array) -> tuple[np.ndarray, list[str]]:
        """Put all texts in one bucket. Verifying every LSH candidate is cheaper than recomputing its fingerprint."""
        return np.zeros((len(texts), 1), np.int8), _decode_strings(texts)

    def describe_gathered(
        self, block: pa.RecordBatch
    ) -> tuple[np.ndarray, list[tuple[str, set]]]:
        buckets, texts = self.describe(block["text"])
        return buckets, list(zip(texts, map(set, block["elsewhere"].to_pylist())))

    def tester(
        self, contents: Sequence[tuple[str, set]]
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        texts, compared_in = zip(*contents)
        lengths = np.array(list(map(len, texts)))
        trigrams = np.stack(list(map(_trigram_counts, texts)))

        def is_near_duplicate(query: int, candidates: np.ndarray) -> np.ndarray:
            max_edits = (
                np.maximum(lengths[query], lengths[candidates]) * self._percent // 100
            )
            mask = np.abs(lengths[query] - lengths[candidates]) <= max_edits
            mask[mask] = [
                compared_in[query].isdisjoint(compared_in[candidate])
                for candidate in candidates[mask].tolist()
            ]
            # An edit removes at most three trigrams and adds at most three, so this filter has no false negatives.
            mask[mask] = (
                np.abs(trigrams[candidates[mask]] - trigrams[query]).sum(axis=1)
                <= 6 * max_edits[mask]
            )
            mask[mask] = within_edit_bounds(
                texts[query],
                [texts[candidate] for candidate in candidates[mask]],
                max_edits[mask],
            )
            return mask

        return is_near_duplicate


def with_edit_distance_clusters(
    docs: DataFrame,
    fingerprinted: DataFrame,
    percent: int = MAX_EDIT_PERCENT,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Like :func:`cluster_by_edit_distance`, given the output of :func:`add_bidirectional_fingerprints` for ``docs``.

    ``fingerprinted`` is evaluated once and returned with ``class_id`` instead of ``text`` and ``backward_fingerprint``.
    """
    features = fingerprinted.select(
        F.col("doc_id").cast("long"),
        F.struct(
            *fingerprinted.drop("text", "backward_fingerprint", "class_id").columns
        ).alias("own"),
        "backward_fingerprint",
        F.expr("unhex(sha2(text, 256)) AS digest"),
        F.expr("octet_length(text) AS weight"),
        F.expr("length(text) AS n_chars"),
    )
    digits = F.concat("own.fingerprint", "backward_fingerprint").cast("binary")
    with sparing_disk(docs.sparkSession):
        materialized = store(features, "fingerprints")[0]
        non_empty = materialized.filter("weight > 0")
        sketches = non_empty.select(
            "doc_id", "digest", "weight", bands(digits).alias("bands")
        )
        measure = _EditDistanceMeasure(
            percent, non_empty.select("doc_id", "n_chars").distinct()
        )
        clusters = cluster_near_duplicates(
            select_id_and_text(docs), sketches, measure, tile_bytes
        )
    return materialized.join(clusters, "doc_id", "left").select(
        "own.*", F.coalesce("other", "doc_id").alias("class_id")
    )


def cluster_by_edit_distance(
    docs: DataFrame, percent: int = MAX_EDIT_PERCENT, tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``class_id``, the smallest id in its connected component.

    Texts that share an LSH band are linked if their edit distance is at most ``percent`` of the longer text's length in
    characters. There are no false positives and identical texts are always linked, but recall drops as the edit
    distance grows. Null and empty texts are never linked, nor are rows with a null id, whose ``class_id`` is null. Rows
    that share an id are treated as one document with the links of all their texts. Other columns are ignored.
    """
    return with_edit_distance_clusters(
        docs,
        add_bidirectional_fingerprints(select_id_and_text(docs)),
        percent,
        tile_bytes,
    )
