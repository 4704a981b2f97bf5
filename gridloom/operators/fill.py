"""Fill NoData gaps iteratively from their edges inwards, across tile boundaries.

A cell filled at step n depends only on cells at most n cells away. A district (a square block of tiles) with a
halo of neighbouring tiles can therefore run as many steps as the halo is wide without exchanging data. Larger
gaps need further passes, which process only the tiles that are still pending.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.grid import SPACE_TIME_KEY, Layout
from gridloom.operators.joins import with_join_hint
from gridloom.operators.packed import unpack_tiles
from gridloom.operators.tasks import map_groups, map_rows
from gridloom.operators.tiles import to_cells
from gridloom.session import materialize_with_metrics

_DISTRICT_KEY = ["ts", "district_col", "district_row"]
_FILL_FIELDS = {"x": "bigint", "y": "bigint", "fill": "double", "step": "int"}
_PENDING_TILE_FIELDS = {
    "tile_col": "int",
    "tile_row": "int",
    "advancing": "boolean",
    "v": "array<double>",
}
_FILL_PASS_SCHEMA = ", ".join(
    [
        *(f"{name} array<{dtype}>" for name, dtype in _FILL_FIELDS.items()),
        *map(" ".join, _PENDING_TILE_FIELDS.items()),
    ]
)


def _fill_iteratively(
    mosaic: np.ndarray, empty_mask: np.ndarray, n_steps: int
) -> np.ndarray:
    """Fill the empty cells of a padded mosaic in place, and return the step that filled each cell."""
    values = mosaic.ravel()
    still_empty = empty_mask.ravel()
    steps = np.zeros(mosaic.size, np.int32)
    neighbour_offsets = np.array([[-mosaic.shape[1]], [-1], [1], [mosaic.shape[1]]])
    candidates = np.flatnonzero(still_empty)
    for step in range(1, n_steps + 1):
        neighbour_values = values[candidates + neighbour_offsets]
        is_valid = ~np.isnan(neighbour_values)
        counts = is_valid.sum(axis=0)
        is_fillable = counts > 0
        filled = candidates[is_fillable]
        if not len(filled):
            break
        values[filled] = (
            neighbour_values.sum(axis=0, where=is_valid)[is_fillable]
            / counts[is_fillable]
        )
        still_empty[filled], steps[filled] = False, step
        neighbours = (filled + neighbour_offsets).ravel()
        candidates = np.unique(neighbours[still_empty[neighbours]])
    return steps.reshape(mosaic.shape)


def _fill_district(
    tiles: list, tile_size: int, district_size: int, n_steps: int
) -> Iterator[tuple]:
    """Yield one row with the cells filled in the district, excluding its halo, then one row per pending tile.

    A tile is pending if it still has an empty cell, or is ``advancing``: the last step filled one of its cells.
    """
    cols, rows = np.array([(tile.tile_col, tile.tile_row) for tile in tiles]).T
    in_district = (cols // district_size == tiles[0].district_col) & (
        rows // district_size == tiles[0].district_row
    )
    cells = np.stack([tile.v for tile in tiles]).reshape(-1, tile_size, tile_size)
    gaps = np.isnan(cells)
    to_fill = np.flatnonzero(in_district & gaps.any(axis=(1, 2)))
    if not len(to_fill):
        return

    local_rows = rows - rows.min()
    local_cols = cols - cols.min()
    shape = (local_rows.max() + 1) * tile_size + 2, (
        local_cols.max() + 1
    ) * tile_size + 2

    def as_tiles(padded: np.ndarray) -> np.ndarray:
        return (
            padded[1:-1, 1:-1]
            .reshape(local_rows.max() + 1, tile_size, -1, tile_size)
            .swapaxes(1, 2)
        )

    mosaic = np.full(shape, np.nan)
    empty_mask = np.zeros(shape, bool)
    (
        as_tiles(mosaic)[local_rows, local_cols],
        as_tiles(empty_mask)[local_rows, local_cols],
    ) = (cells, gaps)
    planes = mosaic, _fill_iteratively(mosaic, empty_mask, n_steps)
    values, steps = (
        as_tiles(plane)[local_rows[to_fill], local_cols[to_fill]] for plane in planes
    )
    cols = cols[to_fill]
    rows = rows[to_fill]
    filled = steps > 0
    tile_idx, y, x = np.nonzero(filled)
    yield cols[tile_idx] * tile_size + x, rows[tile_idx] * tile_size + y, values[
        filled
    ], steps[filled], *[None] * len(_PENDING_TILE_FIELDS)

    advancing = steps.max(axis=(1, 2)) == n_steps
    for tile_idx in np.flatnonzero(advancing | np.isnan(values).any(axis=(1, 2))):
        yield *[None] * len(_FILL_FIELDS), cols[tile_idx], rows[tile_idx], advancing[
            tile_idx
        ], values[tile_idx]


def _run_fill_pass(
    tiles: DataFrame, tile_size: int, district_size: int, halo: int
) -> DataFrame:
    """Run ``halo * tile_size`` steps in each district. ``district_size`` and ``halo`` are widths in tiles."""

    def explode_districts(column: str) -> Column:
        return F.explode(
            F.sequence(
                F.floor((F.col(column) - halo) / district_size),
                F.floor((F.col(column) + halo) / district_size),
            )
        )

    replicated = tiles.withColumn(
        "district_col", explode_districts("tile_col")
    ).withColumn("district_row", explode_districts("tile_row"))
    return map_groups(
        replicated,
        _DISTRICT_KEY,
        lambda rows: _fill_district(
            list(rows), tile_size, district_size, halo * tile_size
        ),
        _FILL_PASS_SCHEMA,
    )


def _split_large_tiles(
    tiles: DataFrame, layout: Layout, halo_cells: int
) -> tuple[DataFrame, Layout]:
    """Split large tiles to the smallest size that spans the halo, so districts receive only their neighbours' edges."""
    original_size = layout.tile_size
    tile_size = next(
        size
        for size in range(min(halo_cells, original_size), original_size + 1)
        if original_size % size == 0
    )
    n_splits = original_size // tile_size

    def split_tile(tile):
        cells = tile.v.reshape(n_splits, tile_size, n_splits, tile_size)
        for row, col in np.ndindex(n_splits, n_splits):
            yield tile.tile_col * n_splits + col, tile.tile_row * n_splits + row, cells[
                row, :, col
            ]

    tile_schema = (
        f"tile_col int, tile_row int, v {tiles.schema['v'].dataType.simpleString()}"
    )
    return (
        map_rows(tiles, ["ts"], split_tile, tile_schema) if n_splits > 1 else tiles
    ), replace(layout, tile_size=tile_size)


def fill_gaps(
    tiles: DataFrame, layout: Layout, district_cells: int = 512, halo_cells: int = 32
) -> DataFrame:
    """Return one row per NoData cell, with its filled value ``v`` and the 1-based ``step`` that set it.

    In each step, every empty cell with valid neighbours takes their mean. Days are filled independently, and
    cells of missing tiles are neither used nor filled. Unreachable cells are null in both columns.
    The halo doubles with every pass, up to half a district, because later passes involve fewer tiles.
    """
    pending, layout = _split_large_tiles(
        unpack_tiles(tiles).select(*SPACE_TIME_KEY, "v"), layout, halo_cells
    )
    tile_size = layout.tile_size
    halo = max(1, halo_cells // tile_size)
    district_size = max(2 * halo, district_cells // tile_size)
    results, steps_done = [], 0
    while pending is not None:
        pass_df, metrics = materialize_with_metrics(
            _run_fill_pass(pending, tile_size, district_size, halo),
            advancing=F.count_if("advancing"),
        )
        filled = pass_df.select("ts", F.inline(F.arrays_zip(*_FILL_FIELDS)))
        results.append(
            filled.selectExpr(
                "ts", "x", "y", "fill AS v", f"step + {steps_done} AS step"
            )
        )

        stalled = pass_df.filter(F.col("v").isNotNull()).select(*SPACE_TIME_KEY, "v")
        pending = None
        if metrics["advancing"]:
            active_days = with_join_hint(
                pass_df.filter("advancing").select("ts").distinct(),
                metrics["advancing"],
            )
            stalled, pending = stalled.join(
                active_days, "ts", "left_anti"
            ), stalled.join(active_days, "ts", "left_semi")
        unfilled = to_cells(stalled, layout).filter(F.col("v").isNull())
        results.append(
            unfilled.select("ts", "x", "y", "v", F.lit(None).cast("int").alias("step"))
        )
        steps_done += halo * tile_size
        halo = max(halo, min(2 * halo, district_size // 2))
    return reduce(DataFrame.unionByName, results)
