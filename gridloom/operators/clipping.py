"""Clip a layer to polygons, producing the encoded pieces of one raster per polygon and key."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.formats.geotiff import SEGMENT_SIZE, RasterProfile
from gridloom.grid import TILE_KEY, Box, Layout
from gridloom.operators.cover import Cover
from gridloom.operators.joins import with_join_hint
from gridloom.operators.pieces import ENCODED_PIECE_SCHEMA, encode_piece
from gridloom.operators.rasterise import concat_ranges
from gridloom.operators.tasks import (
    map_groups,
    map_rows,
    pack_array,
    peek,
    unpack_array,
)
from gridloom.session import materialize_columns, materialize_with_metrics

_BOUNDS_AGGREGATES = {"x0": F.min, "y0": F.min, "x1": F.max, "y1": F.max}


def clip_to_shapes(
    tiles: DataFrame, cover: Cover, layout: Layout, keys: Sequence[str]
) -> DataFrame:
    """Return the encoded pieces of one clipped raster per ``shape`` and key.

    Each raster is cropped to the bounding box of the data cells inside the shape, and all other cells are NaN.
    Pieces are fixed-size squares, so a very large polygon is distributed across many tasks.
    """
    tile_size = layout.tile_size
    group_keys = ["shape", *keys]

    def crop_tile(tile):
        for part in tile.parts:
            starts, ends = np.reshape(part["runs"] or [0, layout.tile_cells], (-1, 2)).T
            inside_idx = concat_ranges(starts, ends - starts)
            y, x = np.divmod(inside_idx[~np.isnan(tile.v[inside_idx])], tile_size)
            if len(x):
                cells = np.full((1, np.ptp(y) + 1, np.ptp(x) + 1), np.nan)
                cells[0, y - y.min(), x - x.min()] = tile.v[y * tile_size + x]
                box = Box.at(
                    tile.tile_col * tile_size + x.min(),
                    tile.tile_row * tile_size + y.min(),
                    cells.shape,
                )
                yield part["shape"], *box, pack_array(cells)

    def encode_segment(crops):
        first, crops = peek(crops)
        extent = Box(*first.whole.tolist())
        segment = Box.of_tile(first.across, first.down, SEGMENT_SIZE).clip(
            extent.relative_to(extent)
        )
        mosaic = np.full((1, *segment.shape), np.nan)
        for crop in crops:
            box = Box(crop.x0, crop.y0, crop.x1, crop.y1).relative_to(extent)
            mosaic[box.clip(segment).within(segment)] = unpack_array(crop.cells)[
                box.clip(segment).within(box)
            ]
        yield encode_piece(
            RasterProfile(layout.part(extent), 1, "float64", math.nan), segment, mosaic
        )

    crop_schema = ", ".join(
        [
            "shape bigint",
            *(f"{edge} bigint" for edge in _BOUNDS_AGGREGATES),
            "cells binary",
        ]
    )
    crops = map_rows(
        cover.join(tiles).select(*keys, *TILE_KEY, "v", "parts"),
        keys,
        crop_tile,
        crop_schema,
    )
    crops = materialize_columns(crops, "crops")
    extent_agg = F.array(
        *(agg_fn(edge) for edge, agg_fn in _BOUNDS_AGGREGATES.items())
    ).alias("whole")
    extents, metrics = materialize_with_metrics(
        crops.groupBy(*group_keys).agg(extent_agg), count="count(*)"
    )
    segment_crops = crops.join(with_join_hint(extents, metrics["count"]), group_keys)
    for i, (name, axis) in enumerate((("across", "x"), ("down", "y"))):
        first, last = (
            f"({edge} - whole[{i}]) div {SEGMENT_SIZE}"
            for edge in (f"{axis}0", f"{axis}1 - 1")
        )
        segment_crops = segment_crops.withColumn(
            name, F.expr(f"explode(sequence({first}, {last}))")
        )
    return map_groups(
        segment_crops,
        [*group_keys, "across", "down"],
        encode_segment,
        ENCODED_PIECE_SCHEMA,
    ).drop("across", "down")
