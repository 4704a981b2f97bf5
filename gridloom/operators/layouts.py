"""Derive grids from raster headers alone: a common layout for many sources, or a target grid for reprojection."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.cell_types import widest_cell_type
from gridloom.functions.columns import to_aliased_columns
from gridloom.functions.crs import (
    GEOGRAPHIC_CODES,
    LON_LAT,
    SUPPORTED_CODES,
    WEB_MERCATOR,
    get_projection,
    transform,
)
from gridloom.functions.projections import EARTH_RADIUS, clamp, get_math_module
from gridloom.grid import GRID_FIELDS, GRID_TYPE, Grid, Layout

WEB_TILE_SIZE = 256
WORLD_EDGE = math.pi * EARTH_RADIUS
WORLD_MAX_LAT = 85.06
_MAX_ZOOM = 31
_ZOOM_TOLERANCE = 1e-9
_CELL_TOLERANCE = 1e-6
_SQUARE_DEGREE = (WORLD_EDGE / 180) ** 2

# The outline of an extent, as fractions of its width and height: 21 evenly spaced points per edge.
_OUTLINE_STEPS = np.arange(21) / 20
_OUTLINE_X = np.concatenate([_OUTLINE_STEPS, _OUTLINE_STEPS, np.zeros(21), np.ones(21)])
_OUTLINE_Y = np.concatenate([np.zeros(21), np.ones(21), _OUTLINE_STEPS, _OUTLINE_STEPS])


def nominal_cell_area(grid: Grid | str) -> float | str:
    """Estimate the cell area in square metres for sizing work: a number for a grid, or SQL for a column name."""
    if isinstance(grid, Grid):
        return grid.cell_w * grid.cell_h * (_SQUARE_DEGREE if grid.is_geographic else 1)
    return f"({grid}.cell_w * {grid}.cell_h * if({grid}.epsg IN {GEOGRAPHIC_CODES}, {_SQUARE_DEGREE}D, 1))"


def extent_aggregates(grid: str = "grid") -> dict[str, str]:
    """Return SQL aggregates over grids: count, bounding extent, finest cell size, and maximum cell count and area."""
    return {
        "n_rasters": f"count({grid})",
        "xmin": f"min({grid}.xmin)",
        "ymin": f"min({grid}.ymax - {grid}.height * {grid}.cell_h)",
        "xmax": f"max({grid}.xmin + {grid}.width * {grid}.cell_w)",
        "ymax": f"max({grid}.ymax)",
        "cell_w": f"min({grid}.cell_w)",
        "cell_h": f"min({grid}.cell_h)",
        "most_cells": f"max({grid}.width * {grid}.height)",
        "most_area": f"max({grid}.width * {grid}.height * {nominal_cell_area(grid)})",
    }


def _enclosing_grid(epsg, extent: Mapping) -> Grid:
    ceil = F.ceil if isinstance(extent["xmin"], Column) else math.ceil
    base_grid = Grid(
        epsg, extent["xmin"], extent["ymax"], extent["cell_w"], extent["cell_h"]
    )
    # Subtract a tolerance so that floating-point error at a cell boundary does not add a row or column.
    width, height = (
        ceil(side - _CELL_TOLERANCE)
        for side in (base_grid.x_at(extent["xmax"]), base_grid.y_at(extent["ymin"]))
    )
    return replace(base_grid, width=width, height=height)


def floating_layout(epsg: int, extent: Mapping, tile_size: int) -> Layout:
    """Return the layout anchored at an aggregated extent's top-left corner, using its finest cell size."""
    if tile_size < 1:
        raise ValueError("a tile is at least one cell wide")
    grid = (
        _enclosing_grid(epsg, extent)
        if extent["n_rasters"]
        else Grid(epsg, 0.0, 0.0, 1.0, 1.0, 0, 0)
    )
    return Layout(**vars(grid), tile_size=tile_size)


def layer_extents(rasters: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the :func:`extent_aggregates`, widest ``cell_type`` and floating ``grid`` per key and ``epsg``."""
    aggregates = {
        **extent_aggregates(),
        "cell_type": widest_cell_type(F.col("cell_type")),
    }
    extents = rasters.groupBy(*keys, F.col("grid.epsg").alias("epsg")).agg(
        *to_aliased_columns(aggregates)
    )
    grid = _enclosing_grid(F.col("epsg"), {name: F.col(name) for name in aggregates})
    return extents.filter(F.col("epsg").isNotNull()).withColumn(
        "grid", grid.as_column()
    )


def floating_layouts(
    rasters: DataFrame, keys: Sequence[str], tile_sizes: Sequence[int]
) -> DataFrame:
    """Return :func:`layer_extents` once per ``tile_size``, with the layout dimensions in cells and in tiles."""
    cell_counts = {"n_cols": F.col("grid.width"), "n_rows": F.col("grid.height")}
    tile_counts = {
        f"layout_{axis}": F.ceil(cell_counts[f"n_{axis}"] / F.col("tile_size")).cast(
            "int"
        )
        for axis in ("cols", "rows")
    }
    layouts = layer_extents(rasters, keys).withColumn(
        "tile_size", F.explode(F.lit(list(tile_sizes)))
    )
    return layouts.withColumns({**cell_counts, **tile_counts}).drop("grid")


def web_zoom(cell_w):
    """Return the lowest web map zoom level with cells no wider than ``cell_w``, a number or a column."""
    m = get_math_module(cell_w)
    return clamp(
        m.ceil(
            m.log2(2 * WORLD_EDGE / WEB_TILE_SIZE / (cell_w * (1 + _ZOOM_TOLERANCE)))
        ),
        0,
        math.inf,
    )


def web_layout(zoom) -> Layout:
    """Return the global Web Mercator layout with ``2^zoom`` tiles per side. Accepts a number or a column."""
    cells_per_side = WEB_TILE_SIZE * 2**zoom
    cell_size = 2 * WORLD_EDGE / cells_per_side
    return Layout(
        WEB_MERCATOR,
        -WORLD_EDGE,
        WORLD_EDGE,
        cell_size,
        cell_size,
        cells_per_side,
        cells_per_side,
        tile_size=WEB_TILE_SIZE,
    )


def zoomed_layouts(rasters: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the web map ``zoom`` and tile bounds of each key's Web Mercator rasters."""
    extents = layer_extents(rasters.filter(F.col("grid.epsg") == WEB_MERCATOR), keys)
    layout = web_layout(F.col("zoom"))

    def last_tile_index(position: Column) -> Column:
        return (F.ceil(position / WEB_TILE_SIZE) - 1).cast("int")

    zoom = web_zoom(F.col("cell_w")).cast("int")
    overflow_error = F.raise_error(
        F.format_string(
            "tile numbers overflow at zoom %d, which these cells need", zoom
        )
    )
    return extents.withColumn(
        "zoom", F.when(zoom <= _MAX_ZOOM, zoom).otherwise(overflow_error)
    ).select(
        *keys,
        "n_rasters",
        "zoom",
        layout.cell_w.alias("cell_size"),
        layout.tile_of(layout.x_at(F.col("xmin"))).alias("col_min"),
        layout.tile_of(layout.y_at(F.col("ymax"))).alias("row_min"),
        last_tile_index(layout.x_at(F.col("xmax"))).alias("col_max"),
        last_tile_index(layout.y_at(F.col("ymin"))).alias("row_max"),
    )


def clip_to_world(grid: Column, max_lat: float = WORLD_MAX_LAT) -> Column:
    """Clip a grid in degrees to the web map bounds. The result has a fractional size, or is null if empty."""
    source = Grid(*(grid[name] for name in GRID_FIELDS))
    west = F.greatest(source.xmin, F.lit(-180.0))
    east = F.least(source.edge_x(source.width), F.lit(180.0))
    south = F.greatest(source.edge_y(source.height), F.lit(-max_lat))
    north = F.least(source.ymax, F.lit(max_lat))
    size = {
        "width": (east - west) / source.cell_w,
        "height": (north - south) / source.cell_h,
    }
    clipped = F.struct(
        *to_aliased_columns({**vars(source), "xmin": west, "ymax": north, **size})
    )
    return F.when((west < east) & (south < north), clipped)


def contains_pole(grid: Grid, latitude: float):
    """Return whether a pole lies inside the grid, in which case the outline alone does not give its envelope."""
    x, y = get_projection(grid.epsg).forward(np.float64(0), np.float64(latitude))
    x, y = grid.x_at(x), grid.y_at(y)
    return (0 < x) & (x < grid.width) & (0 < y) & (y < grid.height)


def projected_envelope(grid: Grid, epsg: int) -> tuple:
    """Return (west, south, east, north) of a grid's outline in another CRS, or NaN if no point can be projected.

    To vectorise over many grids in the same CRS, pass each field as a column vector.
    """
    with np.errstate(all="ignore"):
        outline = grid.edge_x(_OUTLINE_X * grid.width), grid.edge_y(
            _OUTLINE_Y * grid.height
        )
        points = [np.stack(transform(*outline, grid.epsg, epsg), axis=-1)]
        for latitude in (
            (-90.0, 90.0)
            if get_projection(grid.epsg).has_poles and epsg != grid.epsg
            else ()
        ):
            pole = np.stack(
                transform(
                    np.array([-180.0, 180.0]), np.full(2, latitude), LON_LAT, epsg
                ),
                axis=-1,
            )
            points.append(
                np.where(contains_pole(grid, latitude)[..., None], pole, np.nan)
            )
    points = np.concatenate(points, axis=-2)
    points[~np.isfinite(points).all(axis=-1)] = np.nan
    return *np.fmin.reduce(points, axis=-2).T, *np.fmax.reduce(points, axis=-2).T


def _fit_target_grids(source: Grid, epsg: int) -> np.ndarray:
    """Return the target grids as a (fields, rasters) array, given a source grid whose fields are column vectors."""
    west, south, east, north = projected_envelope(source, epsg)
    cell_size = (
        np.hypot(east - west, north - south)
        / np.hypot(source.width, source.height).ravel()
    )
    if source.epsg == epsg:
        cell_size = np.where(
            (source.cell_w == source.cell_h).ravel(), source.cell_w.ravel(), cell_size
        )
    cell_size[~(cell_size > 0)] = np.nan
    width, height = (
        np.maximum(np.floor(side / cell_size + 0.5), 1)
        for side in (east - west, north - south)
    )
    return np.stack(
        [
            np.full(len(cell_size), epsg),
            west,
            north,
            cell_size,
            cell_size,
            width,
            height,
        ]
    )


def warp_target_grid(grid: Column, epsg: int) -> Column:
    """Return the target grid for reprojection, or null if the source CRS is unsupported or projection fails.

    It starts at the top-left of the projected outline, and its square cells preserve the cell count along the
    diagonal. A single expression for hundreds of CRSs would not compile, so batches are projected with NumPy.
    """
    get_projection(epsg)

    @F.arrow_udf(GRID_TYPE)
    def fit_targets(grids: pa.Array) -> pa.Array:
        sources = np.stack(
            [field.to_numpy(zero_copy_only=False) for field in grids.flatten()],
            dtype=np.float64,
        )
        targets = np.full(sources.shape, np.nan)
        for source_epsg in np.intersect1d(sources[0], SUPPORTED_CODES):
            in_crs = sources[0] == source_epsg
            targets[:, in_crs] = _fit_target_grids(
                Grid(int(source_epsg), *sources[1:, in_crs, None]), epsg
            )
        null_mask = np.isnan(targets).any(axis=0)
        numpy_dtypes = {"int": np.int32, "bigint": np.int64, "double": np.float64}
        fields = [
            values.astype(numpy_dtypes[sql_type])
            for values, sql_type in zip(np.nan_to_num(targets), GRID_FIELDS.values())
        ]
        return pa.StructArray.from_arrays(
            fields, list(GRID_FIELDS), mask=pa.array(null_mask)
        )

    return fit_targets(grid)
