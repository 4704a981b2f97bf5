"""Connected-component labeling of cells at or above a threshold, across any number of tiles.

Regions are first labeled within districts (square blocks of tiles). Regions that touch a district's border
stay open and pass only their border cells to successively larger districts, until one district spans the layer.
The number of shuffles is logarithmic in the layer's width and independent of region length, and a task holds
only the borders of its sub-districts, never their interiors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.grid import SPACE_TIME_KEY, Box, Layout
from gridloom.operators.tasks import map_groups
from gridloom.session import materialize_with_metrics

_DISTRICT_KEY = ["ts", "district_col", "district_row"]
_REGION_SCHEMA = (
    "x bigint, y bigint, n_cells bigint, sum_v double, max_v double, n_tiles bigint, "
    "border array<bigint>, shared_tiles array<bigint>"
)

# Positions are encoded as y * _ROW_STRIDE + x, which sorts in row-major order.
_ROW_STRIDE = 1 << 32


class _RegionParts(NamedTuple):
    """Partial regions, one per array element, with the cells and tiles needed to merge them."""

    first: np.ndarray
    n_cells: np.ndarray
    sum_v: np.ndarray
    max_v: np.ndarray
    n_tiles: np.ndarray
    cells: np.ndarray
    cell_owner: np.ndarray
    tiles: np.ndarray
    tile_owner: np.ndarray


def _decode_coordinates(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    y = (codes + _ROW_STRIDE // 2) // _ROW_STRIDE
    return codes - y * _ROW_STRIDE, y


def _label_components(parts: _RegionParts) -> np.ndarray:
    """Return each part's zero-based component label, propagating the lower label between neighbours until convergence."""
    order = np.argsort(parts.cells)
    cells = parts.cells[order]
    part_ids = parts.cell_owner[order]
    edges = []
    for offset in (1, _ROW_STRIDE):
        neighbour_idx = np.minimum(
            np.searchsorted(cells, cells + offset), len(cells) - 1
        )
        edges.append(
            np.stack([part_ids, part_ids[neighbour_idx]])[
                :, cells[neighbour_idx] == cells + offset
            ]
        )
    edges = np.concatenate(edges, axis=1)
    labels = np.arange(len(parts.first))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(labels, np.maximum(*edges), np.minimum(*edges))
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
        edges = labels[edges]
    return np.unique(labels, return_inverse=True)[1]


def _group_by_owner(values: np.ndarray, owner_ids: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(owner_ids, kind="stable")
    unique_ids, starts = np.unique(owner_ids[order], return_index=True)
    return dict(zip(unique_ids.tolist(), np.split(values[order], starts[1:])))


def _merge_adjacent_parts(parts: _RegionParts, district: Box) -> Iterator[tuple]:
    """Merge adjacent parts and yield the resulting regions."""
    labels = _label_components(parts)
    n_regions = labels.max() + 1
    first_cell = np.full(n_regions, np.iinfo(np.int64).max)
    max_v = np.full(n_regions, -np.inf)
    np.minimum.at(first_cell, labels, parts.first)
    np.maximum.at(max_v, labels, parts.max_v)

    x, y = _decode_coordinates(parts.cells)
    on_border = (
        (x == district.x0)
        | (x == district.x1 - 1)
        | (y == district.y0)
        | (y == district.y1 - 1)
    )
    borders = _group_by_owner(
        parts.cells[on_border], labels[parts.cell_owner[on_border]]
    )

    # Count each tile once per region. Track a tile only while it holds multiple open regions that could still merge.
    tiles, tile_idx = np.unique(parts.tiles, return_inverse=True)
    pairs, pair_counts = np.unique(
        labels[parts.tile_owner] * len(tiles) + tile_idx, return_counts=True
    )
    region_ids, tile_idx = np.divmod(pairs, max(len(tiles), 1))
    n_tiles = np.bincount(labels, parts.n_tiles) - np.bincount(
        region_ids, pair_counts - 1, n_regions
    )
    is_open = np.isin(region_ids, list(borders))
    is_shared = is_open & (np.bincount(tile_idx, is_open)[tile_idx] > 1)
    shared_tiles = _group_by_owner(tiles[tile_idx[is_shared]], region_ids[is_shared])

    n_cells = np.bincount(labels, parts.n_cells).astype(np.int64)
    columns = (
        *_decode_coordinates(first_cell),
        n_cells,
        np.bincount(labels, parts.sum_v),
        max_v,
        n_tiles.astype(np.int64),
    )
    for region_id, values in enumerate(zip(*(column.tolist() for column in columns))):
        yield *values, borders.get(region_id), shared_tiles.get(region_id)


def _runs_to_parts(tiles: list, tile_size: int, threshold: float) -> _RegionParts:
    """Build one part per horizontal run of cells at or above the threshold within a tile."""
    values = np.stack([tile.v for tile in tiles]).astype(np.float64, copy=False)
    tile_idx, cell_idx = np.nonzero(values >= threshold)
    tile_codes = np.array(
        [tile.tile_row * _ROW_STRIDE + tile.tile_col for tile in tiles]
    )[tile_idx]
    cells = (
        tile_codes * tile_size
        + cell_idx // tile_size * _ROW_STRIDE
        + cell_idx % tile_size
    )
    is_run_start = np.append(True, (np.diff(cells) != 1) | (np.diff(tile_idx) != 0))
    starts = np.flatnonzero(is_run_start)
    run_values = values[tile_idx, cell_idx]
    return _RegionParts(
        first=cells[starts],
        n_cells=np.diff(starts, append=len(cells)),
        sum_v=np.add.reduceat(run_values, starts),
        max_v=np.maximum.reduceat(run_values, starts),
        n_tiles=np.ones(len(starts)),
        cells=cells,
        cell_owner=np.cumsum(is_run_start) - 1,
        tiles=tile_codes[starts],
        tile_owner=np.arange(len(starts)),
    )


def _regions_to_parts(regions: list) -> _RegionParts:
    def flatten_with_owners(arrays):
        arrays = [np.empty(0, np.int64) if array is None else array for array in arrays]
        return np.concatenate(arrays), np.repeat(
            np.arange(len(arrays)), list(map(len, arrays))
        )

    stats = zip(
        *(
            (
                row.y * _ROW_STRIDE + row.x,
                row.n_cells,
                row.sum_v,
                row.max_v,
                row.n_tiles,
            )
            for row in regions
        )
    )
    return _RegionParts(
        *map(np.array, stats),
        *flatten_with_owners(row.border for row in regions),
        *flatten_with_owners(row.shared_tiles for row in regions),
    )


def _find_district_regions(
    tiles: DataFrame, tile_size: int, tiles_per_side: int, threshold: float
) -> DataFrame:
    def label_district(rows):
        rows = list(rows)
        district = Box.of_tile(
            rows[0].district_col, rows[0].district_row, tiles_per_side * tile_size
        )
        return _merge_adjacent_parts(
            _runs_to_parts(rows, tile_size, threshold), district
        )

    candidate_tiles = tiles.filter(F.array_max("v") >= threshold).select(
        *SPACE_TIME_KEY, "v"
    )
    keys = {
        "district_col": F.floor(F.col("tile_col") / tiles_per_side),
        "district_row": F.floor(F.col("tile_row") / tiles_per_side),
    }
    return map_groups(
        candidate_tiles.withColumns(keys), _DISTRICT_KEY, label_district, _REGION_SCHEMA
    )


def _merge_across_districts(
    regions: DataFrame, x0: int, y0: int, width: int
) -> DataFrame:
    def merge_district(rows):
        rows = list(rows)
        district = Box.at(
            x0 + rows[0].district_col * width,
            y0 + rows[0].district_row * width,
            (width, width),
        )
        return _merge_adjacent_parts(_regions_to_parts(rows), district)

    keys = {
        "district_col": F.floor((F.col("x") - x0) / width),
        "district_row": F.floor((F.col("y") - y0) / width),
    }
    return map_groups(
        regions.withColumns(keys), _DISTRICT_KEY, merge_district, _REGION_SCHEMA
    )


def find_connected_regions(
    tiles: DataFrame,
    layout: Layout,
    threshold: float,
    district_cells: int = 512,
    growth_factor: int = 8,
) -> DataFrame:
    """Find the 4-connected regions of cells at or above the threshold for each ``ts``.

    Each region is identified by ``x`` and ``y``, its first cell in row-major order, and has ``n_cells``, ``sum_v``,
    ``max_v`` and ``n_tiles``. Districts start about ``district_cells`` wide and widen by ``growth_factor`` per iteration.
    """
    tiles_per_side = max(1, district_cells // layout.tile_size)
    regions = _find_district_regions(tiles, layout.tile_size, tiles_per_side, threshold)
    is_open = F.col("border").isNotNull()
    x = F.when(is_open, F.col("x"))
    y = F.when(is_open, F.col("y"))
    closed_regions = []
    x0 = 0
    y0 = 0
    width = tiles_per_side * layout.tile_size
    while True:
        regions, bounds = materialize_with_metrics(
            regions, west=F.min(x), north=F.min(y), east=F.max(x), south=F.max(y)
        )
        if bounds["west"] is None:
            break
        # Align the next level's origin with the first district column and row that still have an open region.
        x0 = bounds["west"] - (bounds["west"] - x0) % width
        y0 = bounds["north"] - (bounds["north"] - y0) % width
        width *= growth_factor
        closed_regions.append(regions.filter(~is_open))
        regions = _merge_across_districts(regions.filter(is_open), x0, y0, width)
        if max(bounds["east"] - x0, bounds["south"] - y0) < width:
            break
    return reduce(DataFrame.unionByName, closed_regions, regions).select(
        "ts", "x", "y", "n_cells", "sum_v", "max_v", "n_tiles"
    )
