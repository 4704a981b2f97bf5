"""Queries that convert, tile, mosaic and reproject decoded source rasters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.cell_types import INTEGER_TYPES
from gridloom.functions.crs import LON_LAT, STANDARD_CODES, US_ALBERS
from gridloom.grid import TILE_KEY, Grid
from gridloom.operators import layouts
from gridloom.operators.conversions import (
    convert_rasters,
    override_nodata,
    with_data_totals,
)
from gridloom.operators.mosaic import (
    mosaic_cells,
    build_partial_mosaics,
    with_floating_targets,
)
from gridloom.operators.rasters import RasterSet, with_raster_profile
from gridloom.operators.warp import warp_cells, with_warp_targets
from gridloom.plans.terrain import write_terrain
from gridloom.plans.tile_trees import build_class_pyramids
from gridloom.session import new_work_folder
from gridloom.sources.catalog import Catalog
from gridloom.sources.datasets import CONTINENT_LAYOUT, read_table
from gridloom.sources.images import raster_size_columns, read_back_cells

_FILL_VALUE = -9999
_TILE_SIZE = 512


def _read_raster_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_raster_profile(read_table(spark, data_dir, "source_rasters"))


def _read_source_rasters(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_raster_profile(
        read_table(spark, data_dir, "source_rasters")
    ).withColumn("source", F.col("raster_id"))


def _filter_standard_crs(sheets: DataFrame) -> DataFrame:
    return sheets.filter(F.col("grid.epsg").isin(*STANDARD_CODES))


def convert_cell_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each raster to every integer cell type and count the lost and changed values."""
    return convert_rasters(
        _read_source_rasters(spark, data_dir), ["raster_id"], INTEGER_TYPES
    )


def set_nodata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum each raster's data cells using its declared NoData value, then with NoData set to -9999."""
    declared_totals = with_data_totals(
        _read_raster_headers(spark, data_dir), "n_data_declared", "sum_declared"
    )
    totals = with_data_totals(
        override_nodata(declared_totals, _FILL_VALUE), "n_data_override", "sum_override"
    )
    return totals.select(
        "raster_id",
        "n_data_declared",
        "sum_declared",
        "n_data_override",
        "sum_override",
    )


def floating_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's extent, smallest cell size and native-resolution layout for tile sizes 512 and 1024."""
    extent_cols = "n_rasters", "xmin", "ymin", "xmax", "ymax", "cell_w", "cell_h"
    return layouts.floating_layouts(
        _read_raster_headers(spark, data_dir), ["data_name"], [512, 1024]
    ).select(
        "data_name",
        "epsg",
        "tile_size",
        *extent_cols,
        "n_cols",
        "n_rows",
        "layout_cols",
        "layout_rows",
        "cell_type",
    )


def zoomed_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's web map zoom level and the tile range its Web Mercator rasters cover at that level."""
    return layouts.zoomed_layouts(_read_raster_headers(spark, data_dir), ["data_name"])


def retile_mosaic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mosaic the rasters of each dataset and CRS onto their floating layout using bilinear resampling."""
    rasters = with_floating_targets(
        _read_source_rasters(spark, data_dir), ["data_name"]
    )
    cells = mosaic_cells(
        build_partial_mosaics(rasters, ["data_name", "epsg"], _TILE_SIZE, "bilinear"),
        ["data_name", "epsg"],
    )
    return cells.select(
        "data_name",
        "epsg",
        "x",
        "y",
        *TILE_KEY,
        F.col("source").alias("raster_id"),
        "v",
    )


def warp_mosaic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject and mosaic each dataset's rasters from all three standard CRSs into one 1 km equal-area layer."""
    rasters = RasterSet.measure(
        _filter_standard_crs(_read_source_rasters(spark, data_dir))
    ).aimed_at(CONTINENT_LAYOUT)
    partials = build_partial_mosaics(
        rasters, ["data_name"], CONTINENT_LAYOUT.tile_size, "nearest"
    )
    cells = mosaic_cells(partials, ["data_name"])
    return cells.filter("n_sources > 0").selectExpr(
        "data_name", "x", "y", "n_sources", "source AS raster_id", "v"
    )


def terrain_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write slope, aspect and hillshade layers from the elevation mosaic and return their cells."""
    rasters = _filter_standard_crs(_read_source_rasters(spark, data_dir)).filter(
        "data_name = 'elevation'"
    )
    cells = write_terrain(
        rasters, CONTINENT_LAYOUT, Catalog(spark, new_work_folder(spark, "catalog"))
    )
    return cells.withColumnRenamed("height", "v")


def build_class_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each Web Mercator dataset as a tile pyramid without interpolation and read back its data cells."""
    tiles = build_class_pyramids(
        _read_source_rasters(spark, data_dir), new_work_folder(spark, "class-tiles")
    )
    x, y = (
        f"{layouts.WEB_TILE_SIZE}L * {tile} + {cell} AS {cell}"
        for tile, cell in zip(TILE_KEY, "xy")
    )
    return read_back_cells(tiles.rows, ["data_name", "zoom", *TILE_KEY]).selectExpr(
        "data_name", "zoom", x, y, *TILE_KEY, "v"
    )


def warp_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raster's target grid in each of the three standard CRSs."""
    targets = F.array(
        *(layouts.warp_target_grid(F.col("grid"), epsg) for epsg in STANDARD_CODES)
    )
    grids = (
        _filter_standard_crs(_read_raster_headers(spark, data_dir))
        .select("raster_id", F.explode(targets).alias("grid"))
        .dropna()
    )
    georef_cols = (
        F.col("grid.epsg").alias("dst_epsg"),
        "grid.xmin",
        "grid.ymax",
        F.col("grid.cell_w").alias("cell_size"),
    )
    return grids.select("raster_id", *georef_cols, *raster_size_columns())


def _warp_rasters(
    spark: SparkSession, data_dir: str, epsg: int, method: str
) -> DataFrame:
    rasters = with_warp_targets(
        RasterSet.measure(_filter_standard_crs(_read_source_rasters(spark, data_dir))),
        epsg,
    )
    cells = warp_cells(rasters, ["raster_id", "target"], method)
    return cells.select(
        "raster_id", F.col("x").cast("int"), F.col("y").cast("int"), "target", "v"
    )


def _warp_to_equal_area(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    return _warp_rasters(spark, data_dir, US_ALBERS, method).drop("target")


def resample_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject each raster to US Albers using nearest-neighbour resampling, which introduces no new values."""
    return _warp_to_equal_area(spark, data_dir, "nearest")


def resample_bilinear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject each raster to US Albers using bilinear interpolation of the four surrounding cells."""
    return _warp_to_equal_area(spark, data_dir, "bilinear")


def resample_cubic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject each raster to US Albers using cubic convolution, which is sharper but may overshoot."""
    return _warp_to_equal_area(spark, data_dir, "cubic")


def resample_cubic_spline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject each raster to US Albers using a cubic B-spline, which smooths and never overshoots."""
    return _warp_to_equal_area(spark, data_dir, "cubic_spline")


def resample_lanczos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject each raster to US Albers using Lanczos (windowed sinc), which preserves the most detail."""
    return _warp_to_equal_area(spark, data_dir, "lanczos")


def resample_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject each raster to US Albers, averaging the source cells that map to each target cell."""
    return _warp_to_equal_area(spark, data_dir, "average")


def resample_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject each raster to US Albers, taking the most frequent source class in each target cell."""
    return _warp_to_equal_area(spark, data_dir, "mode")


def reproject_to_lonlat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject each raster to longitude/latitude using nearest-neighbour resampling."""
    target_grid = Grid.of_columns("target.")
    centre_cols = target_grid.centre_x(F.col("x")).alias("lon"), target_grid.centre_y(
        F.col("y")
    ).alias("lat")
    return _warp_rasters(spark, data_dir, LON_LAT, "nearest").select(
        "raster_id", "x", "y", *centre_cols, "v"
    )
