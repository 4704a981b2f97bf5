"""Rasterise polygons to the tiles and cells they cover.

A cell is inside a polygon if its centre is, using the even-odd rule over all rings. West and south edges are
inclusive and east and north edges are exclusive, so zones that share an edge never share a cell.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.grid import TILE_KEY, Box, Layout
from gridloom.operators.joins import with_join_hint
from gridloom.operators.tasks import map_rows, repartition_by
from gridloom.operators.tiles import TileBounds, filter_by_bounds
from gridloom.operators.zones import STRIP_DISTRICTS, ZoneSet


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def _points_in_polygon(
    xs: np.ndarray,
    ys: np.ndarray,
    ring_sizes: np.ndarray,
    centre_xs: np.ndarray,
    centre_ys: np.ndarray,
) -> np.ndarray:
    """Return a mask of the cell centres, given in map coordinates, that have an odd number of edges at or west of them."""
    edge_starts = np.delete(np.arange(len(xs)), np.cumsum(ring_sizes) - 1)
    # Orient every edge from south to north, so that adjacent polygons compute identical crossings for a shared edge.
    is_northward = ys[edge_starts] < ys[edge_starts + 1]
    south = edge_starts + ~is_northward
    north = edge_starts + is_northward
    row_start = np.searchsorted(-centre_ys, -ys[north], "right")
    row_end = np.searchsorted(-centre_ys, -ys[south], "right")
    rows = concat_ranges(row_start, row_end - row_start)
    south = np.repeat(south, row_end - row_start)
    north = np.repeat(north, row_end - row_start)
    crossings = xs[south] + (centre_ys[rows] - ys[south]) * (xs[north] - xs[south]) / (
        ys[north] - ys[south]
    )
    # Each scanline has an even number of crossings, so in row-major order the runs alternate between outside and inside.
    transitions = np.sort(rows * len(centre_xs) + np.searchsorted(centre_xs, crossings))
    run_lengths = np.diff(
        np.concatenate([[0], transitions, [len(centre_ys) * len(centre_xs)]])
    )
    return np.repeat(np.arange(len(run_lengths)) % 2 == 1, run_lengths).reshape(
        len(centre_ys), len(centre_xs)
    )


def _rasterise_district(
    shape: tuple, bounds: TileBounds, layout: Layout
) -> tuple[np.ndarray, ...]:
    """Return all run boundaries, plus each covered tile's column, row, and start and stop offsets into those boundaries."""
    size = layout.tile_size
    centre_xs = layout.centre_x(
        np.arange(bounds.col_min * size, (bounds.col_max + 1) * size)
    )
    centre_ys = layout.centre_y(
        np.arange(bounds.row_min * size, (bounds.row_max + 1) * size)
    )
    masks = _points_in_polygon(
        shape.xs, shape.ys, shape.ring_sizes, centre_xs, centre_ys
    )
    masks = (
        masks.reshape(len(centre_ys) // size, size, -1, size)
        .swapaxes(1, 2)
        .reshape(-1, layout.tile_cells)
    )
    covered_tiles = np.flatnonzero(masks.any(axis=1))
    partial_tiles = covered_tiles[~masks.all(axis=1)[covered_tiles]]
    padded = np.zeros((len(partial_tiles), layout.tile_cells + 2), bool)
    padded[:, 1:-1] = masks[partial_tiles]
    partial_indexes, run_boundaries = np.divmod(
        np.flatnonzero(padded[:, 1:] != padded[:, :-1]), layout.tile_cells + 1
    )
    rows, cols = np.divmod(covered_tiles, len(centre_xs) // size)
    offsets = (
        np.searchsorted(partial_tiles[partial_indexes], covered_tiles, side)
        for side in ("left", "right")
    )
    return run_boundaries, bounds.col_min + cols, bounds.row_min + rows, *offsets


def rasterise_zones(tiles: DataFrame, zones: ZoneSet) -> DataFrame:
    """Return one row per shape and tile, with ``runs`` holding alternating start and stop indexes of the cells inside.

    ``runs`` is empty if the whole tile is inside the shape.
    """
    layout = zones.layout
    district_size = 1 << zones.district_shift

    def rasterise_strip(strip):
        for district, _, box in Box(
            strip.col_min, strip.row_min, strip.col_max + 1, strip.row_max + 1
        ).split(district_size):
            if strip.stored >> (district % STRIP_DISTRICTS) & 1:
                yield _rasterise_district(
                    strip, TileBounds(box.x0, box.y0, box.x1 - 1, box.y1 - 1), layout
                )

    strips = zones.by_strip(tiles).selectExpr(
        "* EXCEPT (rings)",
        "flatten(rings).x AS xs",
        "flatten(rings).y AS ys",
        "transform(rings, ring -> size(ring)) AS ring_sizes",
    )
    tile_columns = [*TILE_KEY, "start", "stop"]
    return (
        map_rows(
            strips,
            ["shape"],
            rasterise_strip,
            ", ".join(f"{name} array<int>" for name in ("edges", *tile_columns)),
        )
        .select("shape", "edges", F.inline(F.arrays_zip(*tile_columns)))
        .selectExpr("shape", *TILE_KEY, "slice(edges, start + 1, stop - start) AS runs")
    )


def explode_runs(tile_runs: DataFrame, tile_cells: int) -> DataFrame:
    """Explode ``runs`` into one row per cell, with its ``index`` in the tile's array."""
    return (
        tile_runs.withColumn(
            "runs", F.expr(f"if(size(runs) = 0, array(0, {tile_cells}), runs)")
        )
        .selectExpr("*", "explode(sequence(0, size(runs) - 2, 2)) AS run")
        .selectExpr(
            "* EXCEPT (runs, run)",
            "explode(sequence(runs[run], runs[run + 1] - 1)) AS index",
        )
    )


def zone_cells(tiles: DataFrame, zones: ZoneSet) -> DataFrame:
    """Return ``zone_id``, ``x`` and ``y`` for the cells inside each zone, limited to tiles stored at any timestamp."""
    stored_keys = with_join_hint(
        filter_by_bounds(tiles, zones.bounds).select(*TILE_KEY).distinct(),
        zones.bounds.n_tiles,
    )
    tile_runs = zones.per_zone(
        rasterise_zones(tiles, zones).join(stored_keys, list(TILE_KEY), "left_semi")
    )
    cells = explode_runs(
        repartition_by(tile_runs, ["zone_id", *TILE_KEY]), zones.layout.tile_cells
    )
    return cells.select("zone_id", *zones.layout.cell_of("index"))
