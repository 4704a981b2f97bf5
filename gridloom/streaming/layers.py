"""Streaming jobs that keep catalog layers up to date.

All merges are idempotent and order-independent, so replaying a batch after a restart has no effect and late data
never has to be dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gridloom.grid import Layout
from gridloom.operators.changes import ChangedTiles
from gridloom.operators.mosaic import mosaic_tiles, tiles_to_partials
from gridloom.operators.packed import packed_schema
from gridloom.plans.layers import merge_updates
from gridloom.plans.rainfall import (
    EXACT_TYPE,
    LAYER,
    build_daily_mosaics,
    scan_rainfall,
)
from gridloom.session import materialize, materialize_with_metrics
from gridloom.sources.catalog import Catalog
from gridloom.sources.files import read_folder
from gridloom.sources.tables import StoredTable, quarantine
from gridloom.streaming.runner import start

_MERGEABLE_TILE_SCHEMA = (
    f"ts timestamp_ntz, tile_col int, tile_row int, {packed_schema('double')}, "
    "sources array<string>, owners array<int>"
)


def ingest_batch(files: DataFrame, catalog: Catalog, name: str, layout: Layout) -> None:
    """Merge files into a layer that tracks the source of each cell, reading only the affected stored tiles."""
    scan = scan_rainfall(files)
    if scan.accepted.measured["n_rejected"]:
        quarantine(
            catalog.spark, catalog.folder_of(name), "stream-ingest", ["source"]
        ).upsert(scan.rejected)

    def merge_partials(partials: DataFrame) -> DataFrame:
        return mosaic_tiles(partials, layout.tile_size, EXACT_TYPE, keep_sources=True)

    partials = build_daily_mosaics(scan.accepted, layout)
    if not catalog.attributes(name).n_tiles:
        catalog.upsert(name, merge_partials(partials).withColumn("is_new", F.lit(True)))
        return
    partials, stored_df = materialize(partials), catalog.read_stored(name)
    changed_tiles = ChangedTiles.by(partials)
    tiles = merge_partials(
        partials.unionByName(
            tiles_to_partials(changed_tiles.among(stored_df), ["ts"], layout.tile_size)
        )
    )
    catalog.upsert(name, changed_tiles.mark_new(tiles, stored_df))


def _ensure_streaming_layer(catalog: Catalog, name: str, layout: Layout) -> None:
    if not catalog.has(name):
        catalog.create(
            name, StructType.fromDDL(_MERGEABLE_TILE_SCHEMA), layout, EXACT_TYPE
        )
    elif (
        catalog.attributes(name).layout != layout
        or "sources" not in catalog.read_stored(name).columns
    ):
        raise ValueError(f"layer {name!r} was not built by a stream on this grid")


def stream_ingest(
    files: DataFrame,
    catalog: Catalog,
    layout: Layout,
    name: str = LAYER,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest dated files onto a fixed grid as they arrive.

    Where files overlap, each cell takes its value from the first file in path order that has data for it.
    """
    _ensure_streaming_layer(catalog, name, layout)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        ingest_batch(
            batch_df, Catalog(batch_df.sparkSession, catalog.location), name, layout
        )

    return start(
        files.writeStream.foreachBatch(process_batch),
        catalog.folder_of(name),
        "ingest",
        every,
    )


def stream_ingest_folder(
    location: str,
    catalog: Catalog,
    layout: Layout,
    name: str = LAYER,
    every: str | None = None,
) -> StreamingQuery:
    """Like :func:`stream_ingest`, for files that are added to a folder atomically, for example by a move.

    Spark's file source skips empty files and certain file names, so each batch lists the folder itself and ingests
    the paths not yet recorded in the ``seen`` table.
    """
    _ensure_streaming_layer(catalog, name, layout)

    def process_batch(trigger_df: DataFrame, _: int) -> None:
        spark = trigger_df.sparkSession
        seen_table = StoredTable(spark, catalog.folder_of(name), "seen")
        files = read_folder(spark, location)
        if seen_table.has_rows():
            files = files.join(seen_table.read().hint("merge"), "path", "left_anti")
        files, metrics = materialize_with_metrics(files, count="count(*)")
        if metrics["count"]:
            ingest_batch(files, Catalog(spark, catalog.location), name, layout)
            seen_table.append(files.select("path"))

    trigger_stream = catalog.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return start(
        trigger_stream.writeStream.foreachBatch(process_batch),
        catalog.folder_of(name),
        "ingest-folder",
        every,
    )


def stream_updates(
    updates: DataFrame,
    catalog: Catalog,
    name: str,
    layout: Layout,
    cell_type: str,
    every: str | None = None,
) -> StreamingQuery:
    """Merge a stream of new and corrected tiles into a layer, creating the layer if it does not exist."""
    if not catalog.has(name):
        schema = updates.withColumn("action", F.lit("")).schema
        catalog.create(name, schema, layout, cell_type)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        merge_updates(Catalog(batch_df.sparkSession, catalog.location), name, batch_df)

    return start(
        updates.writeStream.foreachBatch(process_batch),
        catalog.folder_of(name),
        "updates",
        every,
    )
