"""Slope, aspect and hillshade of an elevation mosaic, computed with Horn's method and seamless across tiles."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from gridloom.grid import TILE_KEY, Box, Layout
from gridloom.operators.mosaic import Mosaic, merge_mosaics
from gridloom.operators.packed import encode_runs
from gridloom.operators.tasks import map_groups, map_rows, pack_array, unpack_array

TERRAIN_BANDS = ("height", "slope", "aspect", "shade")
_WINDOW_SCHEMA = "x0 bigint, y0 bigint, cells binary"


class Sun(NamedTuple):
    """Light source direction in degrees: azimuth clockwise from north, and altitude above the horizon."""

    azimuth: float = 315.0
    altitude: float = 45.0


def _compute_terrain_bands(
    padded: np.ndarray, layout: Layout, sun: Sun
) -> tuple[np.ndarray, ...]:
    """Compute the ``TERRAIN_BANDS`` for the interior of an elevation array padded with a one-cell halo."""
    column_sums = padded[:-2] + 2 * padded[1:-1] + padded[2:]
    row_sums = padded[:, :-2] + 2 * padded[:, 1:-1] + padded[:, 2:]
    dz_dx = (column_sums[:, 2:] - column_sums[:, :-2]) / (8 * layout.cell_w)
    dz_dy = (row_sums[:-2] - row_sums[2:]) / (8 * layout.cell_h)
    gradient, (azimuth, altitude) = np.hypot(dz_dx, dz_dy), np.radians(sun)
    aspect = np.where(
        gradient > 0, (np.degrees(np.arctan2(dz_dx, dz_dy)) + 180) % 360, np.nan
    )
    illumination = np.sin(altitude) - np.cos(altitude) * (
        dz_dx * np.sin(azimuth) + dz_dy * np.cos(azimuth)
    )
    return (
        padded[1:-1, 1:-1],
        np.degrees(np.arctan(gradient)),
        aspect,
        np.maximum(illumination / np.hypot(1, gradient), 0),
    )


def terrain_tiles(partials: DataFrame, layout: Layout, sun: Sun = Sun()) -> DataFrame:
    """Return one packed tile per position with data, with an array for each of the ``TERRAIN_BANDS`` instead of ``data``.

    All bands except height are null unless all eight of a cell's neighbours have data. Aspect is also null on flat
    terrain. Adjacent tiles exchange only a one-cell halo.
    """
    tile_size = layout.tile_size

    def to_window(mosaic: Mosaic) -> tuple:
        return mosaic.box.x0, mosaic.box.y0, pack_array(mosaic.cells)

    def split_with_halo(window):
        cells = unpack_array(window.cells)
        box = Box.at(window.x0, window.y0, cells.shape)
        for col, row, _ in box.grow(1).split(tile_size):
            overlap = box.clip(Box.of_tile(col, row, tile_size).grow(1))
            yield col, row, overlap.x0, overlap.y0, pack_array(
                cells[overlap.within(box)]
            )

    def compute_tile(windows):
        padded = np.full((tile_size + 2, tile_size + 2), np.nan)
        for window in windows:
            cells = unpack_array(window.cells)
            padded_box = Box.of_tile(window.tile_col, window.tile_row, tile_size).grow(
                1
            )
            padded[Box.at(window.x0, window.y0, cells.shape).within(padded_box)] = (
                cells[0]
            )
        has_data = ~np.isnan(padded[1:-1, 1:-1])
        if has_data.any():
            yield *encode_runs(np.flatnonzero(has_data), has_data.size), *(
                band[has_data] for band in _compute_terrain_bands(padded, layout, sun)
            )

    tile_windows = map_rows(
        merge_mosaics(partials, [], to_window, _WINDOW_SCHEMA),
        [],
        split_with_halo,
        f"tile_col int, tile_row int, {_WINDOW_SCHEMA}",
    )
    added_schema = ", ".join(
        [
            "places array<int>, starts array<int>",
            *(f"{name} array<double>" for name in TERRAIN_BANDS),
        ]
    )
    return map_groups(tile_windows, TILE_KEY, compute_tile, added_schema)
