"""Sample a layer at points given as ``point_id``, ``lon`` and ``lat``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.functions.crs import LON_LAT, transform
from gridloom.functions.geojson import is_valid_lon_lat
from gridloom.functions.times import month_start
from gridloom.grid import TILE_KEY, Layout
from gridloom.operators.joins import JoinSide, skew_join, fits_broadcast
from gridloom.operators.packed import extract_cell_values
from gridloom.operators.tiles import TileBounds, covering_rectangles, filter_by_bounds
from gridloom.session import materialize_with_metrics


def locate_points(points: DataFrame, layout: Layout) -> DataFrame:
    """Return one row per point with a ``valid`` flag, its map coordinates, and its cell and tile if it is on the grid.

    A point on an edge belongs to the cell east or south of it.
    """
    lon, lat = F.col("lon"), F.col("lat")
    is_valid = F.expr(is_valid_lon_lat("lon", "lat"))
    map_x, map_y = (
        F.when(is_valid, coord) for coord in transform(lon, lat, LON_LAT, layout.epsg)
    )
    deduplicated = points.select("point_id", "lon", "lat").dropDuplicates(["point_id"])
    projected = deduplicated.select(
        "point_id", is_valid.alias("valid"), map_x.alias("map_x"), map_y.alias("map_y")
    )
    x = F.floor(layout.x_at(F.col("map_x")))
    y = F.floor(layout.y_at(F.col("map_y")))
    if layout.width is not None:
        on_grid = x.between(0, layout.width - 1) & y.between(0, layout.height - 1)
        x, y = F.when(on_grid, x), F.when(on_grid, y)
    cells = projected.withColumns({"x": x, "y": y})
    return cells.withColumns(
        {"tile_col": layout.tile_of(F.col("x")), "tile_row": layout.tile_of(F.col("y"))}
    )


@dataclass(frozen=True)
class PointSet:
    """Points located on one layout, counted and materialized for reuse across layers or batches."""

    layout: Layout
    places: DataFrame
    count: int
    rectangles: list[TileBounds]

    @classmethod
    def on(cls, points: DataFrame, layout: Layout) -> PointSet:
        index = layout.index_of(F.col("x"), F.col("y"))
        locations = locate_points(points, layout).select(
            "point_id", *TILE_KEY, index.alias("index")
        )
        locations, metrics = materialize_with_metrics(
            locations, count=F.count("index"), **TileBounds.measures()
        )
        locations = locations.filter("index IS NOT NULL")
        return cls(
            layout, locations, metrics["count"], covering_rectangles(locations, metrics)
        )


def filter_tiles_at_points(tiles: DataFrame, points: PointSet) -> DataFrame:
    """Return the tiles that contain at least one point, without clipping or duplicating them."""
    tile_keys = points.places.select(*TILE_KEY)
    tile_keys = (
        F.broadcast(tile_keys)
        if fits_broadcast(tile_keys, points.count)
        else tile_keys.distinct().hint("merge")
    )
    return (
        filter_by_bounds(tiles, *points.rectangles)
        .join(tile_keys, list(TILE_KEY), "left_semi")
        .select(*tiles.columns)
    )


def point_series(tiles: DataFrame, points: PointSet) -> DataFrame:
    """Return the value ``v`` at each point for every ``ts`` at which its tile is stored, including NoData."""

    def extract_values(joined: DataFrame) -> DataFrame:
        return extract_cell_values(joined, "index", points.layout.tile_cells).select(
            "point_id", "ts", "v"
        )

    return skew_join(
        filter_by_bounds(tiles, *points.rectangles),
        JoinSide(points.places, points.count),
        TILE_KEY,
        extract_values,
    )


def point_monthly_stats(tiles: DataFrame, points: PointSet) -> DataFrame:
    """Compute ``n_days`` with data, ``max_v``, ``mean_v`` and ``strict_max`` per point and month.

    ``strict_max`` is null if any stored day is NoData, since that day might have been the wettest.
    """
    return (
        point_series(tiles, points)
        .groupBy("point_id", month_start("ts").alias("month"))
        .agg(
            F.count("v").alias("n_days"),
            F.max("v").alias("max_v"),
            F.avg("v").alias("mean_v"),
            F.when(F.count("v") == F.count("*"), F.max("v")).alias("strict_max"),
        )
    )


def find_wet_spells(
    tiles: DataFrame, points: PointSet, wet_threshold: float
) -> DataFrame:
    """Find each point's spells of consecutive days at or above ``wet_threshold``. NoData and missing days also end a spell.

    Each spell has ``first_day``, ``n_days``, ``total_v``, ``peak_v`` and ``peak_day`` (the earliest, on a tie). It is
    ``complete`` if the days immediately before and after it are known to be dry.
    """
    day = F.col("day")
    is_wet = F.col("v") >= wet_threshold
    window = Window.partitionBy("point_id").orderBy("day")
    daily_values = (
        point_series(tiles, points)
        .filter("v IS NOT NULL")
        .withColumn("day", F.col("ts").cast("date"))
    )

    def is_neighbour_dry(offset: int) -> Column:
        return (F.lead(day, offset).over(window) == day + offset) & ~F.lead(
            is_wet, offset
        ).over(window)

    wet_days = daily_values.withColumns(
        {"after_dry": is_neighbour_dry(-1), "before_dry": is_neighbour_dry(1)}
    ).filter(is_wet)
    return (
        wet_days.withColumn("event", day - F.row_number().over(window))
        .groupBy("point_id", "event")
        .agg(
            F.min(day).alias("first_day"),
            F.count("*").cast("int").alias("n_days"),
            F.sum("v").alias("total_v"),
            F.max("v").alias("peak_v"),
            F.min_by(day, F.struct(-F.col("v"), day)).alias("peak_day"),
            (F.count_if("after_dry") + F.count_if("before_dry") == 2).alias("complete"),
        )
        .drop("event")
    )
