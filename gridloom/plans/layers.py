"""Jobs that maintain stored layers: merging corrections, monthly maps, overviews and export."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.formats.geotiff import RasterProfile
from gridloom.functions.cell_types import INTEGER_TYPES, encode_cells
from gridloom.functions.paths import PRODUCT
from gridloom.grid import SPACE_TIME_KEY, Box, Layout
from gridloom.operators.changes import ChangedTiles
from gridloom.operators.packed import unpack_tiles
from gridloom.operators.pieces import ENCODED_PIECE_SCHEMA, encode_piece
from gridloom.operators.pyramid import overviews
from gridloom.operators.rasters import RasterSet
from gridloom.operators.tasks import map_groups
from gridloom.operators.temporal import monthly_composite
from gridloom.operators.updates import (
    find_malformed_updates,
    filter_newer_updates,
    get_latest_updates,
)
from gridloom.session import cached
from gridloom.sources.catalog import Catalog, LayerAttributes
from gridloom.sources.images import write_geotiffs
from gridloom.sources.tables import quarantine

_MEAN_TYPE = "float64"


def monthly_layer_name(layer: str) -> str:
    return f"{layer}_monthly"


def overview_layer_name(layer: str) -> str:
    return f"{layer}_overview"


def quarantine_updates(
    updates: DataFrame, layout: Layout, cell_type: str, output_dir: str
) -> None:
    """Upsert malformed updates into the quarantine table, deduplicated by ``update_id``."""
    malformed = find_malformed_updates(updates, layout, cell_type).dropDuplicates(
        ["update_id"]
    )
    quarantine(updates.sparkSession, output_dir, "updates", ["update_id"]).upsert(
        malformed
    )


def merge_updates(
    catalog: Catalog, name: str, updates: DataFrame, zoom: int = 0
) -> LayerAttributes:
    """Merge new and corrected tiles into a layer, rewriting only the affected files.

    Each stored tile records the update that wrote it, so loads are idempotent and may arrive in any order.
    """
    layer = catalog.attributes(name, zoom)
    quarantine_updates(updates, layer.layout, layer.cell_type, catalog.folder_of(name))
    stored_tiles = catalog.read_stored(name, zoom)
    latest_updates = get_latest_updates(updates, layer.layout, layer.cell_type)
    affected_tiles = (
        ChangedTiles.by(latest_updates).among(stored_tiles)
        if layer.n_tiles
        else stored_tiles
    )
    return catalog.upsert(
        name, filter_newer_updates(latest_updates, affected_tiles), zoom
    )


def _build_monthly_layer(tiles: DataFrame) -> DataFrame:
    return (
        monthly_composite(tiles)
        .withColumn("ts", F.col("month").cast("timestamp_ntz"))
        .drop("month")
    )


def write_monthly_maps(
    catalog: Catalog, name: str, tiles: DataFrame, layout: Layout
) -> LayerAttributes:
    """Write a daily layer's monthly means ``v`` and day counts ``n``, timestamped at the start of each month."""
    with cached(_build_monthly_layer(tiles)) as monthly_tiles:
        return catalog.write(name, monthly_tiles, layout, _MEAN_TYPE)


def refresh_monthly_maps(
    catalog: Catalog, name: str, tiles: DataFrame, changed_keys: DataFrame
) -> DataFrame:
    """Recompute only the months and tile positions in ``changed_keys`` from the current daily ``tiles``.

    Returns the refreshed monthly tiles as stored, with their previous means in ``old_v``.
    """
    changes = ChangedTiles.by(changed_keys, monthly=True)
    old_tiles = catalog.read(name)
    catalog.upsert(
        name, changes.mark_new(_build_monthly_layer(changes.among(tiles)), old_tiles)
    )
    old_means = changes.among(old_tiles).select(
        *SPACE_TIME_KEY, F.col("v").alias("old_v")
    )
    new_means = changes.among(catalog.read(name)).select(*SPACE_TIME_KEY, "n", "v")
    return new_means.join(old_means.hint("merge"), list(SPACE_TIME_KEY), "left")


def write_overviews(
    catalog: Catalog, name: str, tiles: DataFrame, layout: Layout
) -> DataFrame:
    """Downsample a layer by 2 until its grid fits one tile, writing each ``level`` as a layer; the coarsest is zoom 0."""
    if layout.width is None:
        raise ValueError("overviews need a grid with a width and a height")
    n_levels = max(
        1, ((max(layout.width, layout.height) - 1) // layout.tile_size).bit_length()
    )
    layouts = {
        n_levels - level: layout.coarsened(2**level) for level in range(1, n_levels + 1)
    }
    with overviews(tiles, layout, n_levels) as overview_tiles:
        zoom_tiles = overview_tiles.withColumn("zoom", n_levels - F.col("level")).drop(
            "level"
        )
        return catalog.write_zooms(name, zoom_tiles, layouts, _MEAN_TYPE).withColumn(
            "level", n_levels - F.col("zoom")
        )


def _choose_export_type(cell_type: str) -> tuple[str, float]:
    """Return an export cell type and a NoData value that cannot collide with any valid value of the layer's type."""
    if cell_type in INTEGER_TYPES and np.dtype(cell_type).itemsize < 4:
        return "int32", float(np.iinfo("int32").min)
    return "float32" if cell_type == "float32" else "float64", math.nan


def export_geotiffs(
    tiles: DataFrame,
    layout: Layout,
    cell_type: str,
    destination: str,
    block_cells: int = 512,
) -> RasterSet:
    """Write one GeoTIFF per ``ts`` and square block, cropped to its stored tiles, with a dated name that ingest can parse."""
    tile_size = layout.tile_size
    tiles_per_side = max(1, block_cells // layout.tile_size)
    export_type, nodata = _choose_export_type(cell_type)

    def encode_block(rows):
        rows = list(rows)
        boxes = [Box.of_tile(tile.tile_col, tile.tile_row, tile_size) for tile in rows]
        bounds = Box.enclosing(boxes)
        mosaic = np.full((1, *bounds.shape), nodata, export_type)
        for box, cells in zip(
            boxes,
            encode_cells(
                np.array([tile.v for tile in rows], np.float64), export_type, nodata
            ),
        ):
            mosaic[box.within(bounds)] = cells.reshape(tile_size, tile_size)
        yield encode_piece(
            RasterProfile(layout.part(bounds), 1, export_type, nodata),
            bounds.relative_to(bounds),
            mosaic,
        )

    block_keys = {
        f"block_{axis}": F.floor(F.col(f"tile_{axis}") / tiles_per_side).cast("int")
        for axis in ("col", "row")
    }
    keyed_tiles = (
        unpack_tiles(tiles).select(*SPACE_TIME_KEY, "v").withColumns(block_keys)
    )
    encoded = map_groups(
        keyed_tiles, ["ts", *block_keys], encode_block, ENCODED_PIECE_SCHEMA
    )
    formatted_ts = F.translate(F.col("ts").cast("string"), " -:", "-")
    file_name = F.format_string(f"{PRODUCT}.%s-c%d-r%d.tif", formatted_ts, *block_keys)
    return RasterSet.materialize(
        write_geotiffs(encoded.withColumn("name", file_name), False, destination)
    )
