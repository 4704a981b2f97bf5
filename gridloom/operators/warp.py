"""Resample each raster onto the grid in its ``target`` column, in the same or a different CRS.

The unit of work is a piece: a box of target cells and the source window needed to compute it. Windows overlap by
the kernel radius, so pieces can be processed independently without leaving seams.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.formats.geotiff import SEGMENT_SIZE, RasterProfile
from gridloom.functions.cell_types import decode_cells, encode_cells
from gridloom.functions.columns import with_pushdown_barrier
from gridloom.functions.crs import get_projection, transform
from gridloom.functions.kernels import (
    POOLING_METHODS,
    pool_by_bin,
    get_kernel_radius,
    sample,
)
from gridloom.functions.projections import wrap_longitude
from gridloom.grid import Box, Grid
from gridloom.operators.layouts import (
    contains_pole,
    projected_envelope,
    warp_target_grid,
)
from gridloom.operators.pieces import (
    CELL_LIST_SCHEMA,
    ENCODED_PIECE_SCHEMA,
    PIECE_SIDE,
    Splitter,
    Piece,
    to_cell_list,
    encode_piece,
    explode_cell_lists,
    map_pieces,
    read_pieces,
)
from gridloom.operators.rasters import RasterSet

_EMPTY_BOX = Box(0, 0, 0, 0)

# Approximate upper bound on how far a projected outline curves between sample points, as a fraction of its size.
_CURVATURE_MARGIN = 0.01


def _cell_centres(box: Box) -> tuple[np.ndarray, np.ndarray]:
    """Return cell centres as an ``x`` row and a ``y`` column, which stay separable in any CRS with independent axes."""
    return (
        np.arange(box.x0, box.x1)[None, :] + 0.5,
        np.arange(box.y0, box.y1)[:, None] + 0.5,
    )


def _padded_box(
    west: float, north: float, east: float, south: float, margin: float
) -> Box:
    top_left = math.floor(west - margin), math.floor(north - margin)
    return Box(*top_left, math.floor(east + margin) + 1, math.floor(south + margin) + 1)


class GridTransform(NamedTuple):
    """Coordinate transform between a source and a target grid. Positions are in fractional cells."""

    source: Grid
    target: Grid

    @classmethod
    def of(cls, raster: tuple) -> GridTransform:
        return cls(Grid(**raster.grid), Grid(**raster.target))

    def to_target(self, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        source, target = self
        with np.errstate(all="ignore"):
            x, y = transform(
                source.edge_x(x), source.edge_y(y), source.epsg, target.epsg
            )
        return target.x_at(x), target.y_at(y)

    def to_source(self, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        source, target = self
        x, y = target.edge_x(x), target.edge_y(y)
        if source.epsg != target.epsg:
            source_proj = get_projection(source.epsg)
            target_proj = get_projection(target.epsg)
            with np.errstate(all="ignore"):
                lon, lat = target_proj.inverse(x, y)
                if target_proj.periodic and not source_proj.periodic:
                    # The source may use a different longitude range, for example 0 to 360.
                    lon = wrap_longitude(
                        lon,
                        source_proj.inverse(source.edge_x(source.width / 2), 0.0)[0],
                    )
                x, y = source_proj.forward(lon, lat)
        return source.x_at(x), source.y_at(y)

    def window(self, box: Box, radius: int) -> Box:
        """Return the source window that covers a target box, padded by ``radius`` cells on every side."""
        if self.source.box.n_cells <= SEGMENT_SIZE**2:
            return self.source.box
        x_edges = np.arange(box.x0, box.x1 + 1.0)[None, :]
        y_edges = np.arange(box.y0, box.y1 + 1.0)[:, None]
        samples = [
            self.to_source(x_edges, y_edges[[0, -1]]),
            self.to_source(x_edges[:, [0, -1]], y_edges),
        ]
        # The extrema lie on the box's edges, unless it contains a pole or the boundary of the projection's domain.
        if self._holds_pole(box) or not all(
            np.isfinite(axis).all() for points in samples for axis in points
        ):
            samples = [
                self.to_source(x_edges, y_edges),
                self.to_source(*_cell_centres(box)),
            ]
        x, y = (
            np.concatenate([coords[np.isfinite(coords)] for coords in axis])
            for axis in zip(*samples)
        )
        if not (len(x) and len(y)):
            return _EMPTY_BOX
        window = _padded_box(x.min(), y.min(), x.max(), y.max(), radius + 1).clip(
            self.source.box
        )
        return _EMPTY_BOX if window.is_empty else window

    def _holds_pole(self, box: Box) -> bool:
        if (
            self.source.epsg == self.target.epsg
            or not get_projection(self.target.epsg).has_poles
        ):
            return False
        with np.errstate(all="ignore"):
            return any(
                contains_pole(self.target.part(box.grow(1)), latitude)
                for latitude in (-90.0, 90.0)
            )

    def footprint(self) -> Box:
        """Return the target cells whose centres lie in the source, or a box enclosing them if the CRSs differ."""
        source, target = self
        same_crs = source.epsg == target.epsg
        west, south, east, north = (
            source.extent if same_crs else projected_envelope(source, target.epsg)
        )
        west = target.x_at(west)
        north = target.y_at(north)
        east = target.x_at(east)
        south = target.y_at(south)
        if math.isnan(west):
            return _EMPTY_BOX
        box = target.clip(
            _padded_box(
                west,
                north,
                east,
                south,
                1 + _CURVATURE_MARGIN * max(east - west, south - north),
            )
        )
        if not same_crs:
            return box
        x, y = self.to_source(*_cell_centres(box))
        (x0, x1), (y0, y1) = np.searchsorted(x[0], [0, source.width]), np.searchsorted(
            y[:, 0], [0, source.height]
        )
        return Box(
            box.x0 + int(x0), box.y0 + int(y0), box.x0 + int(x1), box.y0 + int(y1)
        )

    def resample(
        self, piece: Piece, values: np.ndarray, method: str
    ) -> tuple[np.ndarray, np.ndarray]:
        """Resample a piece's window ``values``, returning the target cells and a mask of those outside the source."""
        x, y = self.to_source(*_cell_centres(piece.box))
        cells = sample(values, x - piece.window.x0, y - piece.window.y0, method)
        if method in POOLING_METHODS:
            self._pool_into(cells, piece, values, method)
        return cells, ~(
            (x >= 0) & (x < self.source.width) & (y >= 0) & (y < self.source.height)
        )

    def _pool_into(
        self, cells: np.ndarray, piece: Piece, values: np.ndarray, method: str
    ) -> None:
        """Pool source values in place into the cells containing their centres; others stay nearest-neighbour."""
        box = piece.box
        x, y = np.broadcast_arrays(
            *map(np.floor, self.to_target(*_cell_centres(piece.window)))
        )
        in_box = (x >= box.x0) & (x < box.x1) & (y >= box.y0) & (y < box.y1)
        row = (y[in_box] - box.y0).astype(np.intp)
        col = (x[in_box] - box.x0).astype(np.intp)
        bins = row * box.shape[1] + col
        for band, band_values in zip(cells, values):
            band[row, col] = pool_by_bin(
                band_values[in_box], bins, box.n_cells, method
            )[bins]


def make_full_target_splitter(method: str) -> Splitter:
    """Return a splitter whose pieces cover a raster's entire target grid, including cells outside the source."""
    radius = get_kernel_radius(method)

    def split_raster(raster) -> Iterator[Piece]:
        grid_transform = GridTransform.of(raster)
        boxes = (box for *_, box in grid_transform.target.box.split(SEGMENT_SIZE))
        return read_pieces(
            raster, boxes, lambda box: grid_transform.window(box, radius)
        )

    return split_raster


def make_covered_tile_splitter(method: str, tile_size: int) -> Splitter:
    """Return a splitter for a raster's footprint on a shared target. Each piece fits one tile and has a bounded window."""
    radius = get_kernel_radius(method)

    def split_raster(raster) -> Iterator[Piece]:
        grid_transform = GridTransform.of(raster)
        footprint = grid_transform.footprint()
        if footprint.is_empty:
            return iter(())
        piece_side = max(
            1,
            int(
                PIECE_SIDE
                * math.sqrt(footprint.n_cells / grid_transform.source.box.n_cells)
            ),
        )
        boxes = [box for *_, box in footprint.split(tile_size)]
        if piece_side < tile_size:
            boxes = [sub_box for box in boxes for *_, sub_box in box.split(piece_side)]
        return read_pieces(
            raster, boxes, lambda box: grid_transform.window(box, radius)
        )

    return split_raster


def with_warp_targets(rasters: RasterSet, epsg: int) -> RasterSet:
    """Add a per-raster ``target`` grid in the given CRS, dropping rasters that cannot be projected to it."""
    rows = rasters.rows.withColumn(
        "target", with_pushdown_barrier(warp_target_grid(F.col("grid"), epsg))
    )
    return replace(rasters, rows=rows.filter(F.col("target").isNotNull()))


def warp_cells(
    rasters: RasterSet, keep_columns: Sequence[str], method: str = "nearest"
) -> DataFrame:
    """Warp rasters to one row per target cell ``x``, ``y``, with the first band's unrounded value ``v``."""
    splitter = make_full_target_splitter(method)

    def warp_piece(raster, piece):
        cells, _ = GridTransform.of(raster).resample(
            piece, decode_cells(piece.cells[:1], raster.nodata), method
        )
        yield to_cell_list(piece.box, cells)

    return explode_cell_lists(
        rasters.by_size(
            lambda rows, is_large: map_pieces(
                rows, is_large, splitter, keep_columns, warp_piece, CELL_LIST_SCHEMA
            )
        )
    )


def warp_to_encoded_pieces(
    rasters: DataFrame,
    is_large: bool,
    keep_columns: Sequence[str],
    method: str,
    zero_fill: bool,
) -> DataFrame:
    """Warp rasters to encoded GeoTIFF pieces, preserving their bands, cell type, NoData value and tags.

    With ``zero_fill``, a raster that declares no NoData value is filled with 0 rather than NaN outside the source.
    """

    def warp_piece(raster, piece):
        grid_transform = GridTransform.of(raster)
        cells, outside_mask = grid_transform.resample(
            piece, decode_cells(piece.cells, raster.nodata), method
        )
        encoded_cells = encode_cells(cells, raster.cell_type, raster.nodata)
        if zero_fill and raster.nodata is None:
            encoded_cells[:, outside_mask] = 0
        yield encode_piece(
            RasterProfile.of(raster)._replace(grid=grid_transform.target),
            piece.box,
            encoded_cells,
            ~np.isnan(cells),
        )

    return map_pieces(
        rasters,
        is_large,
        make_full_target_splitter(method),
        keep_columns,
        warp_piece,
        ENCODED_PIECE_SCHEMA,
    )
