"""Near-duplicate removal using Circulant MinHash (Li and Li, 2022), LSH banding, and exact Jaccard similarity.

One permutation maps the shingles to positions in a fixed range. A second one, circularly shifted by one position per
signature coordinate, ranks them. A shingle's ranks are therefore contiguous in a single lookup table, and a signature
is the element-wise minimum over slices of that table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    random_uint64,
    concat_ranges,
    run_start_mask,
    segment_sums,
)
from gridloom.llm.frames import (
    select_id_and_text,
    map_arrow_batches,
    share,
    salted_join,
    store,
    materialize_narrow,
    unique_column_name,
)
from gridloom.llm.linking import TILE_BYTES, SimilarityMeasure, cluster_near_duplicates
from gridloom.llm.text import Texts, hash_shingles

_SHINGLE_BATCH_SIZE = 512
_SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, weight long, digest binary, bands array<long>"
)


@dataclass(frozen=True)
class Resemblance:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``percent`` percent. A pair with similarity ``s`` shares no band with probability about
    ``(1 - s ** rows) ** bands``. With the defaults, that false negative rate is 6e-5 at 80% and 3e-7 at 85%.
    """

    percent: int = 80
    shingle_words: int = 5
    bands: int = 32
    rows: int = 6
    universe_bits: int = 20


def shingle_sets(
    column: pa.Array | Sequence[str], shingle_words: int
) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, after ASCII lowercasing."""
    hashes, offsets = hash_shingles(Texts.of(column).lower().words(), shingle_words)
    sorted_hashes = map(np.sort, np.split(hashes, offsets[1:])[:-1])
    return [doc_hashes[run_start_mask(doc_hashes)] for doc_hashes in sorted_hashes]


class CirculantHasher:
    """Computes MinHash signatures and band keys of shingle sets. Permutations are built lazily from fixed seeds."""

    def __init__(self, config: Resemblance):
        self._rule = config

    def _permutation(self, seed: int) -> np.ndarray:
        bits = np.uint64(self._rule.universe_bits)
        positions = np.arange(1 << self._rule.universe_bits, dtype=np.uint64)
        return (
            np.sort(random_uint64(seed, len(positions)) << bits | positions)
            & positions[-1]
        ).astype(np.int32)

    @cached_property
    def scatter(self) -> np.ndarray:
        return self._permutation(1)

    @cached_property
    def ranks(self) -> np.ndarray:
        """Lookup table whose row ``i`` holds the ranks of position ``i`` under each shift of the second permutation."""
        width = self._rule.bands * self._rule.rows
        return sliding_window_view(
            np.pad(self._permutation(2), (0, width - 1), "wrap"), width
        )

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        positions = self.scatter[hashes >> np.uint64(64 - self._rule.universe_bits)]
        min_ranks = np.full(self.ranks.shape[1], len(self.scatter), np.int32)
        for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
            np.minimum(
                min_ranks,
                self.ranks[positions[start : start + _SHINGLE_BATCH_SIZE]].min(axis=0),
                out=min_ranks,
            )
        return min_ranks

    def band_keys(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        signatures = np.array(list(map(self.signature, sets)), np.uint64).reshape(
            len(sets), self._rule.rows, -1
        )
        keys = random_uint64(3, self._rule.bands)
        for row in range(self._rule.rows):
            keys = mix64(keys * GOLDEN_GAMMA + signatures[:, row])
        return keys.view(np.int64)


class _JaccardMeasure(SimilarityMeasure):
    def __init__(self, spark: SparkSession, config: Resemblance):
        self._rule = config
        self._hasher = share(spark, CirculantHasher(config))

    def describe(self, texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
        sets = shingle_sets(texts, self._rule.shingle_words)
        return self._hasher.value.band_keys(sets), sets

    def sketch(self, batch: pa.RecordBatch) -> tuple:
        keys, sets = self.describe(batch["text"])
        hashes = np.concatenate(sets)
        offsets = lengths_to_offsets(list(map(len, sets)))
        digests = np.column_stack(
            [segment_sums(hashes, offsets), segment_sums(mix64(hashes), offsets)]
        )
        bands = pa.FixedSizeListArray.from_arrays(keys.ravel(), self._rule.bands)
        return (
            batch["doc_id"],
            np.diff(offsets),
            batch["weight"],
            [digest.tobytes() for digest in digests],
            bands,
        )

    def tester(
        self, features: Sequence[np.ndarray]
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        sizes = np.array(list(map(len, features)))
        percent = self._rule.percent
        codes = (
            pa.array(np.concatenate(features)).dictionary_encode().indices.to_numpy()
        )
        is_shared = np.bincount(codes)[codes] > 1
        n_shared = segment_sums(is_shared, lengths_to_offsets(sizes))
        in_query, codes, offsets = (
            np.zeros(len(codes), bool),
            codes[is_shared],
            lengths_to_offsets(n_shared),
        )

        def meets_threshold(
            overlap: np.ndarray, query: int, candidates: np.ndarray
        ) -> np.ndarray:
            return (overlap > 0) & (
                100 * overlap >= percent * (sizes[query] + sizes[candidates] - overlap)
            )

        def is_similar(query: int, candidates: np.ndarray) -> np.ndarray:
            is_match = meets_threshold(
                np.minimum(n_shared[query], n_shared[candidates]), query, candidates
            )
            to_verify = np.flatnonzero(is_match)
            query_codes = codes[offsets[query] : offsets[query + 1]]
            candidates = candidates[to_verify]
            in_query[query_codes] = True
            overlap = segment_sums(
                in_query[
                    codes[concat_ranges(offsets[candidates], n_shared[candidates])]
                ],
                lengths_to_offsets(n_shared[candidates]),
            )
            in_query[query_codes] = False
            is_match[to_verify] = meets_threshold(overlap, query, candidates)
            return is_match

        return is_similar

    def possible_members(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Prune members with too many unique shingles to reach the threshold, as those cannot be in an intersection.

        This empties buckets formed only by a shared passage and removes heavily edited variants from large buckets.
        """
        percent = self._rule.percent
        shingle_words = self._rule.shingle_words

        def compute_shingles(batch: pa.RecordBatch) -> tuple:
            sets = shingle_sets(batch["text"], shingle_words)
            offsets = lengths_to_offsets(list(map(len, sets))).astype(np.int32)
            return batch["doc_id"], pa.ListArray.from_arrays(
                offsets, np.concatenate(sets).view(np.int64)
            )

        member_texts = texts.join(
            members.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        sets = map_arrow_batches(
            member_texts, compute_shingles, "doc_id long, shingles array<long>"
        )
        by_shingle = sets.select(
            "doc_id", F.explode("shingles").alias("shingle")
        ).groupBy("shingle")
        singletons = by_shingle.agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
        ).filter("copies = 1")
        totals = sets.selectExpr(
            "doc_id", "size(shingles) AS size", "size(shingles) AS shared"
        )
        doc_stats = totals.union(singletons.selectExpr("doc_id", "NULL", "-1")).groupBy(
            "doc_id"
        )
        doc_stats = doc_stats.agg(
            F.min("size").cast("long").alias("size"), F.sum("shared").alias("shared")
        )
        doc_stats = doc_stats.filter(f"100 * shared >= {percent} * size")
        candidates = materialize_narrow(members.join(doc_stats, "doc_id"), "hopeful")[0]
        buckets = candidates.groupBy("bucket").agg(
            F.min("size").alias("smallest"), F.count("*").alias("load")
        )
        joined = salted_join(candidates, buckets, ["bucket"], "doc_id", loads=buckets)
        filtered = joined.filter(
            f"100 * shared >= {percent} * (size + smallest - shared)"
        )
        return materialize_narrow(
            filtered.select(*members.columns), "possible-members"
        )[0]


def cluster_by_jaccard(
    docs: DataFrame, config: Resemblance = Resemblance(), tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Cluster documents by the Jaccard similarity of their shingle sets.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and ``kept``.

    Words are split on whitespace, and a text shorter than a shingle counts as one shingle. Every link is verified on
    the full sets, and the threshold is inclusive. A null or wordless text has no shingles and no links. A row with a
    null id has no links either; its component is null and it is kept. Rows that share an id are treated as one
    document with the links of all their texts. Other columns are ignored.
    """
    docs, measure = select_id_and_text(docs), _JaccardMeasure(docs.sparkSession, config)
    weighted = docs.withColumn("weight", F.octet_length("text"))
    sketches = store(
        map_arrow_batches(weighted, measure.sketch, _SKETCH_SCHEMA), "sketches"
    )[0]
    links = cluster_near_duplicates(
        docs, sketches.filter("n_shingles > 0"), measure, tile_bytes
    )
    return sketches.join(links, "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(other, doc_id) AS component_id",
        "other IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, config: Resemblance = Resemblance()
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, unchanged, and deduplicate rows by id and text."""
    duplicate_ids = (
        cluster_by_jaccard(docs, config)
        .filter("NOT kept")
        .select("doc_id")
        .hint("merge")
    )
    text_hash_col = unique_column_name(docs, "variant")
    retained = docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
    return (
        retained.withColumn(text_hash_col, F.xxhash64("text"))
        .dropDuplicates(["doc_id", text_hash_col])
        .drop(text_hash_col)
    )
