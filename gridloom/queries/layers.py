"""Queries over the whole rainfall layer: aggregates, temporal composites, neighbourhoods, storage and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.times import month_start
from gridloom.grid import SPACE_TIME_KEY
from gridloom.operators import temporal, tiles
from gridloom.operators.fill import fill_gaps
from gridloom.operators.quantiles import integer_quantiles
from gridloom.operators.regions import find_connected_regions
from gridloom.operators.updates import upsert_tiles, get_latest_updates
from gridloom.plans import layers
from gridloom.plans.rainfall import LAYER
from gridloom.session import materialize, new_work_folder
from gridloom.sources.catalog import Catalog
from gridloom.sources.datasets import (
    IMAGERY_LAYOUT,
    RAIN_LAYOUT,
    RAIN_UNITS_PER_MM,
    TILE_CELL_TYPE,
    read_table,
    table_path,
)
from gridloom.sources.images import raster_size_columns, read_back_stats

_WET_THRESHOLD = 1 * RAIN_UNITS_PER_MM
_HEAVY_RAIN_THRESHOLD = 10 * RAIN_UNITS_PER_MM


def _read_rain_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rain_tiles")


def _read_latest_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_updates(
        read_table(spark, data_dir, "rain_updates"), RAIN_LAYOUT, TILE_CELL_TYPE
    )


def _create_catalog(spark: SparkSession) -> Catalog:
    return Catalog(spark, new_work_folder(spark, "catalog"))


def _create_rain_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    catalog = _create_catalog(spark)
    catalog.write(LAYER, _read_rain_tiles(spark, data_dir), RAIN_LAYOUT, TILE_CELL_TYPE)
    return catalog


def total_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum rainfall in the layer."""
    return tiles.layer_max(_read_rain_tiles(spark, data_dir))


def total_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of all data cells in the layer."""
    return tiles.layer_mean(_read_rain_tiles(spark, data_dir))


def data_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the layer into one row per data cell, with map coordinates."""
    return tiles.data_cells(_read_rain_tiles(spark, data_dir), RAIN_LAYOUT).select(
        "ts", "x", "y", "map_x", "map_y", "v"
    )


def tile_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tile's map extent and its minimum and maximum values."""
    return tiles.with_statistics(
        tiles.with_extent(_read_rain_tiles(spark, data_dir), RAIN_LAYOUT)
    ).drop("v", "sum_v", "mean_v")


def monthly_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's mean rainfall per calendar month."""
    cells = tiles.to_cells(
        temporal.monthly_composite(_read_rain_tiles(spark, data_dir)),
        RAIN_LAYOUT,
        ["n", "v"],
    )
    return cells.selectExpr("month", "x", "y", "bigint(n) AS n_days", "v AS mean_v")


def cell_yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's yearly total, wet-day count and standard deviation."""
    yearly_tiles = temporal.yearly_summary(
        _read_rain_tiles(spark, data_dir), _WET_THRESHOLD
    )
    cells = tiles.to_cells(
        yearly_tiles, RAIN_LAYOUT, ["n_days", "total_v", "wet_days", "stddev_v"]
    ).filter("n_days > 0")
    return cells.select(
        "year",
        "x",
        "y",
        "n_days",
        F.col("total_v").cast("bigint"),
        "wet_days",
        "stddev_v",
    )


def max_five_day_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's maximum five-day rolling rainfall total, a flood risk indicator."""
    max_windows = temporal.max_rolling_sum(
        _read_rain_tiles(spark, data_dir), RAIN_LAYOUT, 5
    )
    return max_windows.withColumn("total_v", F.col("total_v").cast("bigint"))


def longest_dry_spell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each cell's longest run of consecutive days with less than 1 mm of rain, a drought indicator."""
    return temporal.longest_spell(
        _read_rain_tiles(spark, data_dir), RAIN_LAYOUT, lambda v: v < _WET_THRESHOLD
    )


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a tile is missing or empty, for planning backfills."""
    return temporal.find_coverage_gaps(_read_rain_tiles(spark, data_dir))


def rainfall_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each cell's monthly means, with time in months since January 2012."""
    return temporal.monthly_trend(_read_rain_tiles(spark, data_dir), RAIN_LAYOUT, 2012)


def approx_monthly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 50th, 90th and 99th percentiles of non-zero daily cell rainfall per month."""
    values = (
        _read_rain_tiles(spark, data_dir)
        .select(month_start("ts").alias("month"), "v")
        .withColumn("v", F.explode("v"))
    )
    quantiles = integer_quantiles(values.filter("v > 0"), ["month"], [50, 90, 99])
    return quantiles.select("month", "pct", F.col("n").alias("n_wet"), "v")


def storm_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's connected regions of cells with at least 10 mm of rain."""
    regions = find_connected_regions(
        _read_rain_tiles(spark, data_dir), RAIN_LAYOUT, _HEAVY_RAIN_THRESHOLD
    )
    return regions.withColumns(
        {"sum_v": F.col("sum_v").cast("bigint"), "max_v": F.col("max_v").cast("int")}
    )


def fill_nodata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill NoData cells iteratively, working inwards from the boundary of each gap."""
    return fill_gaps(_read_rain_tiles(spark, data_dir), RAIN_LAYOUT).withColumnRenamed(
        "step", "fill_round"
    )


def combine_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-cell difference between the pending updates and the stored rainfall."""
    stored_tiles = _read_rain_tiles(spark, data_dir)
    updates = _read_latest_updates(spark, data_dir)
    diffs = tiles.combine_layers(
        stored_tiles, RAIN_LAYOUT, updates, RAIN_LAYOUT, lambda old, new: new - old
    )
    presence = (
        F.when(~F.col("in_left"), "update")
        .when(~F.col("in_right"), "stored")
        .otherwise("both")
    )
    return diffs.select(
        *SPACE_TIME_KEY, presence.alias("presence"), F.col("v").alias("diff")
    )


def write_layer_zorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the layer to a catalog, and read it back with each tile's space-time Z-order index."""
    return (
        _create_rain_catalog(spark, data_dir)
        .read(LAYER)
        .select(*SPACE_TIME_KEY, "day_index", "z_index", "v")
    )


def read_layer_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the rainfall layer and each imagery band in a catalog, and list their metadata."""
    catalog = _create_catalog(spark)
    catalog.register(
        LAYER, table_path(data_dir, "rain_tiles"), RAIN_LAYOUT, TILE_CELL_TYPE
    )
    catalog.register(
        "band_",
        table_path(data_dir, "band_tiles"),
        IMAGERY_LAYOUT,
        TILE_CELL_TYPE,
        split_by="band",
    )
    grid_cols = (
        "grid.epsg",
        "tile_size",
        "cell_type",
        F.col("grid.cell_w").alias("cell_size"),
    )
    bounds_cols = "col_min", "col_max", "row_min", "row_max", "ts_min", "ts_max"
    return catalog.layers().select(
        "name",
        "zoom",
        *grid_cols,
        "n_tiles",
        *bounds_cols,
        "xmin",
        "ymin",
        "xmax",
        "ymax",
    )


def export_layer_geotiffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the layer as daily GeoTIFFs of up to 32 x 32 tiles, and read them back for per-file statistics."""
    files = layers.export_geotiffs(
        _read_rain_tiles(spark, data_dir),
        RAIN_LAYOUT,
        TILE_CELL_TYPE,
        new_work_folder(spark, "export"),
    )
    keys = ["ts", "block_col", "block_row", "name"]
    stat_exprs = ["n_data[0] AS n_data", "bigint(sum_v[0]) AS sum_v"]
    return read_back_stats(files.rows, keys).select(
        *keys,
        "grid.xmin",
        "grid.ymax",
        *raster_size_columns(),
        *map(F.expr, stat_exprs),
    )


def upsert_rain_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late-arriving and corrected tiles into a stored copy of the layer, and return the merged layer."""
    catalog = _create_rain_catalog(spark, data_dir)
    layers.merge_updates(catalog, LAYER, read_table(spark, data_dir, "rain_updates"))
    action = F.coalesce("action", F.lit("kept")).alias("action")
    return catalog.read(LAYER).select(*SPACE_TIME_KEY, action, "update_id", "v")


def refresh_monthly_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly composites, refresh them with the updates, and return the affected cells' old and new means."""
    catalog = _create_catalog(spark)
    layer_name = layers.monthly_layer_name(LAYER)
    daily_tiles = _read_rain_tiles(spark, data_dir)
    layers.write_monthly_maps(catalog, layer_name, daily_tiles, RAIN_LAYOUT)
    updates = materialize(_read_latest_updates(spark, data_dir))
    refreshed = layers.refresh_monthly_maps(
        catalog, layer_name, upsert_tiles(daily_tiles, updates), updates
    )
    return tiles.to_cells(refreshed, RAIN_LAYOUT, ["n", "v", "old_v"]).selectExpr(
        "date(ts) AS month",
        "x",
        "y",
        "bigint(n) AS n_days",
        "v AS mean_v",
        "old_v AS old_mean_v",
    )


def rainfall_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a pyramid of daily overview layers, and return per-tile statistics for each level."""
    catalog = _create_catalog(spark)
    layer_name = layers.overview_layer_name(LAYER)
    overviews = layers.write_overviews(
        catalog, layer_name, _read_rain_tiles(spark, data_dir), RAIN_LAYOUT
    )
    return tiles.with_statistics(overviews).select(
        "level", *SPACE_TIME_KEY, "n_data", "mean_v", "max_v"
    )
