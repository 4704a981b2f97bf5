"""Cluster verified near duplicates from LSH buckets, without materializing candidate pairs or capping bucket size.

Two documents are linked if they share a bucket and pass an exact similarity check. Only the clusters (the ``class``
column) are needed, so pairs that are already known to be connected are skipped.

1. Exact duplicates are collapsed to one representative.
2. Each document is assigned to one group, keyed by the smallest id it shares a bucket with, and each group is linked
   within tasks. Large groups are split into tiles, and every tile is compared with the first. This pass is linear and
   finds nearly all links.
3. A bucket is unresolved if it contains several clusters that have not all been compared. The measure may prune
   members that provably have no match. The remaining members outside the bucket's largest cluster are then compared
   with all its members, tile by tile.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.llm.components import connected_components
from gridloom.llm.frames import (
    map_arrow_partitions,
    salted_join,
    store,
    materialize_narrow,
)
from gridloom.operators.tasks import repartition_by

TILE_BYTES = 1 << 20
TILE_PAIR_KEY = ["group", "low_tile", "high_tile"]
_ROW_BYTES = 2048
_MAX_WIDE_BUCKETS = 128
_LINKS_PER_BATCH = 1 << 16


class SimilarityMeasure(ABC):
    """Interface for bucketing texts and verifying near-duplicate candidates."""

    @abstractmethod
    def describe(self, texts: pa.Array) -> tuple[np.ndarray, Sequence]:
        """Return the bucket keys as a (texts, bands) array, and each text's features for the exact check."""

    @abstractmethod
    def tester(self, features: Sequence) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a function that maps a text index and candidate indices to a mask of that text's near duplicates."""

    def possible_members(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Optionally prune the (``bucket``, ``doc_id``) rows that cannot have a link within their bucket."""
        return members

    def candidate_texts(self, docs: DataFrame, members: DataFrame) -> DataFrame:
        """Return the ``texts`` DataFrame used by later steps. It must cover at least all bucket members."""
        candidates = members.select("doc_id").distinct().hint("shuffle_hash")
        return store(
            docs.join(candidates, "doc_id", "left_semi").distinct(), "candidates"
        )[0]

    def gather(self, seats: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the ``class`` and ``text`` of the documents in each tile pair, partitioned by tile pair."""
        return repartition_by(
            invitations(seats.join(texts, "doc_id")).select(
                *TILE_PAIR_KEY, "class", "text"
            ),
            TILE_PAIR_KEY,
        )

    def describe_gathered(self, batch: pa.RecordBatch) -> tuple[np.ndarray, Sequence]:
        """Apply :meth:`describe` to a batch of rows from :meth:`gather`."""
        return self.describe(batch["text"])


def invitations(seats: DataFrame) -> DataFrame:
    """Explode each tile assignment into one row per ``partner`` tile to compare with, and add the tile pair key."""
    n_partners = F.when(
        F.col("tile") < F.col("n_visiting"), F.col("n_tiles")
    ).otherwise(F.col("n_visiting"))
    exploded = seats.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
    ).filter("partner != tile")
    return exploded.selectExpr(
        "*", "least(tile, partner) AS low_tile", "greatest(tile, partner) AS high_tile"
    )


def _spanning_links(
    measure: SimilarityMeasure,
    classes: Sequence[int],
    bands: Sequence,
    features: Sequence,
) -> Iterator[tuple]:
    """Return the links that merge clusters within one tile pair, checking only pairs that are not yet connected."""
    labels = np.array(classes)
    bands = np.array(bands)
    is_similar = measure.tester(features)
    for i in range(len(labels) - 1):
        candidates = i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
        candidates = candidates[(bands[candidates] == bands[i]).any(axis=1)]
        if len(candidates):
            matched_labels = np.append(
                labels[candidates[is_similar(i, candidates)]], labels[i]
            )
            labels[np.isin(labels, matched_labels)] = matched_labels.min()
    return (link for link in set(zip(classes, labels.tolist())) if link[0] != link[1])


def _meet(seats: DataFrame, texts: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    """Compare each of a group's first ``n_visiting`` tiles with all its other tiles and return the links found."""

    def iter_rows(batches):
        for batch in batches:
            pair_keys = zip(*(batch[name].to_pylist() for name in TILE_PAIR_KEY))
            yield from zip(
                pair_keys, batch["class"].to_pylist(), *measure.describe_gathered(batch)
            )

    def find_links(batches):
        links = []
        for _, rows in groupby(iter_rows(batches), itemgetter(0)):
            links += _spanning_links(measure, *list(zip(*rows))[1:])
            if len(links) >= _LINKS_PER_BATCH:
                yield tuple(zip(*links))
                links = []
        if links:
            yield tuple(zip(*links))

    return map_arrow_partitions(
        measure.gather(seats, texts).sortWithinPartitions(*TILE_PAIR_KEY),
        find_links,
        "doc_id long, other long",
    )


def _tile_count(weight: Column, tile_bytes: int) -> Column:
    """Aggregate the number of tiles needed for rows with a non-null weight, capping each weight at the tile size."""
    return F.ceil(
        F.sum(F.when(weight > tile_bytes, tile_bytes).otherwise(weight) + _ROW_BYTES)
        / tile_bytes
    )


def _hash_to_tile(count: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id", "group"), count)


def _assign_initial_tiles(members: DataFrame, tile_bytes: int) -> DataFrame:
    """Assign each document to a tile of its group, and add it as a ``guest`` to tile 0 of any group keyed by its id."""
    doc_groups = members.groupBy("doc_id").agg(
        F.min("lowest").alias("group"), F.max("weight").alias("weight")
    )
    n_tiles = _tile_count(F.col("weight"), tile_bytes)
    groups = doc_groups.groupBy("group").agg(
        n_tiles.alias("size"), F.count("*").alias("load")
    )
    tile = F.when(F.col("doc_id") == F.col("group"), None).when(
        F.col("size") > 1, _hash_to_tile(F.col("size"))
    )
    member_tiles = salted_join(
        doc_groups, groups, ["group"], "doc_id", loads=groups
    ).select(
        "group",
        "doc_id",
        "size",
        tile.otherwise(1).alias("tile"),
        F.lit(False).alias("guest"),
    )
    assignments = member_tiles.union(
        groups.select("group", "group", "size", F.lit(0), F.lit(True))
    )
    return assignments.selectExpr(
        "*", "doc_id AS class", "1 AS n_visiting", "greatest(size, 2) AS n_tiles"
    )


def _unresolved_members(
    members: DataFrame, seats: DataFrame, classes: DataFrame
) -> DataFrame | None:
    """Return the members of buckets that may still be missing a link, with their current ``class``, or None."""
    doc_tiles = (
        seats.filter("NOT guest")
        .select("doc_id", "group", "tile")
        .join(classes, "doc_id", "left")
    )
    labeled = members.join(
        doc_tiles.withColumn("class", F.coalesce("other", "doc_id")), "doc_id"
    )
    is_unresolved = "min(class) != max(class) AND (min(group) != max(group) OR min(tile) != max(tile))"
    bucket_status = labeled.groupBy("bucket").agg(
        F.expr(is_unresolved).alias("open"), F.count("*").alias("load")
    )
    buckets, metrics = materialize_narrow(bucket_status.filter("open"), "open-buckets")
    if not metrics["rows"]:
        return None
    unresolved = salted_join(
        labeled, buckets.select("bucket"), ["bucket"], "doc_id", loads=buckets
    )
    return materialize_narrow(
        unresolved.select("bucket", "doc_id", "class", "weight"), "open-members"
    )[0]


def _assign_final_tiles(members: DataFrame, tile_bytes: int) -> DataFrame:
    """Assign tiles so that members outside a bucket's main (largest) cluster are compared with the whole bucket.

    Buckets from different bands overlap heavily, so they are merged into groups. The few buckets that each hold a
    large share of their main cluster are grouped by that cluster; the rest by their main cluster and one other.
    """
    cluster_sizes = members.groupBy("bucket", "class").agg(F.count("*").alias("size"))
    buckets = cluster_sizes.groupBy("bucket").agg(
        F.expr("max(struct(size, class)).class AS main"),
        F.expr("max(size) AS main_size"),
        F.expr("min(class) AS low"),
        F.expr("max(class) AS high"),
        F.expr("sum(size) AS load"),
    )
    cluster_totals = cluster_sizes.groupBy(F.col("class").alias("main")).agg(
        F.sum("size").alias("memberships")
    )
    secondary_key = f"if(main_size * {_MAX_WIDE_BUCKETS} >= memberships, main, if(main = low, high, low))"
    mixed = salted_join(
        buckets.filter("low != high"), cluster_totals, ["main"], "bucket"
    )
    mixed = materialize_narrow(
        mixed.selectExpr("bucket", "load", f"array(main, {secondary_key}) AS group"),
        "mixed-buckets",
    )[0]
    grouped = salted_join(members, mixed, ["bucket"], "doc_id", loads=mixed)
    grouped = materialize_narrow(
        grouped.select("group", "doc_id", "class", "weight").distinct(), "last-groups"
    )[0]

    is_probe = F.col("class") != F.col("group")[0]
    groups = grouped.groupBy("group").agg(
        _tile_count(F.when(is_probe, F.col("weight")), tile_bytes).alias("n_visiting"),
        _tile_count(F.when(~is_probe, F.col("weight")), tile_bytes).alias("n_main"),
        F.count("*").alias("load"),
    )
    n_probe_tiles = F.col("n_visiting")
    n_main_tiles = F.col("n_main")
    tile = F.when(is_probe, _hash_to_tile(n_probe_tiles)).otherwise(
        n_probe_tiles + _hash_to_tile(n_main_tiles)
    )
    assignments = salted_join(grouped, groups, ["group"], "doc_id", loads=groups)
    return assignments.withColumns(
        {"tile": tile, "n_tiles": n_probe_tiles + n_main_tiles}
    )


def _shared_buckets(representatives: DataFrame) -> DataFrame:
    """Return one row per document and non-singleton bucket, with the bucket's minimum id as ``lowest``."""
    entries = representatives.select(
        "doc_id", "weight", F.explode("bands").alias("bucket")
    )
    bucket_stats = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("lowest"), F.count("*").alias("load")
    )
    buckets = materialize_narrow(bucket_stats.filter("load > 1"), "buckets")[0]
    return materialize_narrow(
        salted_join(entries, buckets.drop("load"), ["bucket"], "doc_id", loads=buckets),
        "members",
    )[0]


def cluster_near_duplicates(
    docs: DataFrame,
    sketches: DataFrame,
    measure: SimilarityMeasure,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Map each ``doc_id`` to the smallest id in its cluster (``other``), omitting the smallest ids themselves.

    ``docs`` has ``doc_id`` and ``text``. ``sketches`` has one row per document that can have links, with its
    ``bands``, a ``digest`` shared only by exact duplicates, and its text size in bytes as ``weight``.
    """
    sketches = sketches.filter("doc_id IS NOT NULL")
    first = F.min(F.struct("doc_id", "weight", "bands")).alias("first")
    distinct = (
        sketches.groupBy("digest")
        .agg(first, F.count("*").alias("load"))
        .select("digest", "load", "first.*")
    )
    representatives = store(distinct, "originals")[0]
    duplicate_digests = representatives.filter("load > 1").select(
        "digest", "load", F.col("doc_id").alias("other")
    )
    exact_duplicates = salted_join(
        sketches.select("doc_id", "digest"),
        duplicate_digests,
        ["digest"],
        "doc_id",
        loads=duplicate_digests,
    )

    members = _shared_buckets(representatives)
    texts = measure.candidate_texts(docs, members)
    assignments = materialize_narrow(
        _assign_initial_tiles(members, tile_bytes), "seats"
    )[0]
    links = connected_components(_meet(assignments, texts, measure))
    unresolved = _unresolved_members(members, assignments, links)
    if unresolved is not None:
        assignments = _assign_final_tiles(
            measure.possible_members(unresolved, texts), tile_bytes
        )
        links = links.union(_meet(assignments, texts, measure))
    return connected_components(links.union(exact_duplicates.select("doc_id", "other")))
