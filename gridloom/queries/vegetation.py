"""Queries over tiled satellite imagery: band stacking, cloud masking, vegetation indices and ML models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.colors import VEGETATION_RAMP
from gridloom.functions.times import timestamp_literal
from gridloom.functions.vegetation import SCENE_BANDS, savi
from gridloom.operators import bands, learning
from gridloom.operators.joins import with_join_hint
from gridloom.operators.quantiles import quantile_breaks
from gridloom.operators.zonal import zonal_class_areas, zonal_monthly
from gridloom.operators.zones import ZoneSet
from gridloom.plans import models
from gridloom.session import new_work_folder
from gridloom.sources.catalog import Catalog
from gridloom.sources.datasets import IMAGERY_LAYOUT, RAIN_LAYOUT, read_table

_TRAINING_CUTOFF_DATE = "2013-01-01"


def _read_band_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "band_tiles")


def _read_band_stacks(spark: SparkSession, data_dir: str) -> DataFrame:
    return bands.filter_complete_stacks(_read_band_tiles(spark, data_dir))


def stack_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack the separate red, near-infrared and QA bands into multiband tiles."""
    return bands.stack_bands(_read_band_tiles(spark, data_dir))


def mask_clouds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask cloud and cirrus cells in the tiles that have all three bands."""
    return bands.mask_clouds(_read_band_stacks(spark, data_dir)).drop("qa")


def ndvi_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cloud-masked NDVI and its RGBA colour for each cell and acquisition time."""
    cells = bands.to_observations(_read_band_stacks(spark, data_dir), IMAGERY_LAYOUT)
    return cells.select(
        "ts", "x", "y", "ndvi", VEGETATION_RAMP.color_of(F.col("ndvi")).alias("rgba")
    )


def map_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the soil-adjusted vegetation index (SAVI) for each cell, as an example of band math."""
    return bands.map_bands(
        _read_band_tiles(spark, data_dir),
        IMAGERY_LAYOUT,
        [SCENE_BANDS["red"], SCENE_BANDS["nir"]],
        savi,
    )


def greenest_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a yearly composite from each cell's cloud-free observation with the highest NDVI."""
    return bands.greenest_composite(
        _read_band_stacks(spark, data_dir).withColumn("year", F.year("ts")),
        IMAGERY_LAYOUT,
        ["year"],
    )


def ndvi_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's NDVI change between its first and last cloud-free observations."""
    return bands.ndvi_change(_read_band_stacks(spark, data_dir), IMAGERY_LAYOUT)


def zonal_ndvi_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly mean NDVI for each polygon."""
    zones = ZoneSet.on(read_table(spark, data_dir, "query_zones"), IMAGERY_LAYOUT)
    monthly_stats = zonal_monthly(
        bands.ndvi_tiles(_read_band_stacks(spark, data_dir)),
        zones,
        positions=_read_band_tiles(spark, data_dir),
    )
    return monthly_stats.filter("n_cells > 0").select(
        "zone_id", "month", "n_cells", F.col("mean_v").alias("mean_ndvi")
    )


def approx_ndvi_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate NDVI quantile breaks so that each ramp colour covers a similar number of cells."""
    cells = bands.to_observations(_read_band_stacks(spark, data_dir), IMAGERY_LAYOUT)
    return quantile_breaks(cells, "ndvi", len(VEGETATION_RAMP.bounds))


def cluster_land_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the cloud-free cells into five land cover classes and save the cluster centres."""
    return models.train_land_cover(
        _read_band_tiles(spark, data_dir),
        IMAGERY_LAYOUT,
        new_work_folder(spark, "land-cover"),
    )


def zonal_land_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the land cover model, write yearly classification maps and return the area of each class per polygon."""
    tiles = _read_band_tiles(spark, data_dir)
    model_dir = new_work_folder(spark, "land-cover")
    catalog = Catalog(spark, new_work_folder(spark, "catalog"))
    n_classes = models.LAND_COVER_CLASSES
    centres = models.train_land_cover(tiles, IMAGERY_LAYOUT, model_dir, n_classes)
    layer = models.map_land_cover(tiles, IMAGERY_LAYOUT, model_dir, catalog)
    zones = ZoneSet.on(read_table(spark, data_dir, "query_zones"), IMAGERY_LAYOUT)
    areas = zonal_class_areas(catalog.read(layer.name), zones, ["year"], n_classes)
    return areas.join(
        with_join_hint(centres.drop("n_cells"), n_classes), F.expr("class = cluster_id")
    ).selectExpr(
        "zone_id",
        "year",
        "cluster_id",
        "red",
        "nir",
        "n_cells",
        "area_m2 / 1e6 AS area_km2",
        "n_classified",
    )


def cloud_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a cloud classifier on imagery from before 2013, then score the later imagery."""
    tiles = _read_band_tiles(spark, data_dir)
    is_training = F.col("ts") < timestamp_literal(_TRAINING_CUTOFF_DATE)
    model_dir = new_work_folder(spark, "clouds")
    models.train_cloud_model(tiles.filter(is_training), IMAGERY_LAYOUT, model_dir)
    return models.detect_clouds(tiles.filter(~is_training), IMAGERY_LAYOUT, model_dir)


def ndvi_rain_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of NDVI on trailing 30-day mean rainfall for each rainfall tile."""
    rain_tiles = read_table(spark, data_dir, "rain_tiles")
    return learning.regress_ndvi_on_rain(
        _read_band_tiles(spark, data_dir), IMAGERY_LAYOUT, rain_tiles, RAIN_LAYOUT, 30
    )
