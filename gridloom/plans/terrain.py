"""Job that derives elevation, slope, aspect and hillshade layers from elevation rasters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.functions.times import EPOCH_DATE, timestamp_literal
from gridloom.grid import SPACE_TIME_KEY, TILE_KEY, Layout
from gridloom.operators.mosaic import build_partial_mosaics
from gridloom.operators.rasters import RasterSet
from gridloom.operators.terrain import TERRAIN_BANDS, Sun, terrain_tiles
from gridloom.session import materialize_columns
from gridloom.sources.catalog import Catalog

# Elevation models use this sentinel for missing cells, often without declaring it as NoData.
_TERRAIN_NODATA = -9999


def write_terrain(
    rasters: DataFrame, layout: Layout, catalog: Catalog, sun: Sun = Sun()
) -> DataFrame:
    """Mosaic decoded elevation rasters (in metres) and write each terrain band to a layer of the same name.

    Uses nearest-neighbour resampling. Returns one row per data cell, with ``x``, ``y`` and the value of each band.
    """
    elevations = rasters.withColumn(
        "v",
        F.transform("v", lambda elevation: F.nullif(elevation, F.lit(_TERRAIN_NODATA))),
    )
    partial_mosaics = build_partial_mosaics(
        RasterSet.measure(elevations).aimed_at(layout), [], layout.tile_size, "nearest"
    )
    tiles = materialize_columns(terrain_tiles(partial_mosaics, layout, sun), "terrain")
    timestamped_tiles = tiles.withColumn("ts", timestamp_literal(EPOCH_DATE))
    for band in TERRAIN_BANDS:
        layer = timestamped_tiles.select(
            *SPACE_TIME_KEY, "places", "starts", F.col(band).alias("data")
        )
        catalog.write(band, layer, layout, "float64")

    run_indices_sql = (
        "sequence(places[run], places[run] + starts[run + 1] - starts[run] - 1)"
    )
    indexed = tiles.withColumn(
        "index",
        F.expr(
            f"flatten(transform(sequence(0, size(places) - 2), run -> {run_indices_sql}))"
        ),
    )
    return indexed.select(
        *TILE_KEY, F.inline(F.arrays_zip("index", *TERRAIN_BANDS))
    ).select(*layout.cell_of("index"), *TERRAIN_BANDS)
