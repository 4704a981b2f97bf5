"""Queries that run a streaming job until all available input files are processed and return its stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridloom.grid import SPACE_TIME_KEY
from gridloom.operators.points import PointSet
from gridloom.operators.tiles import with_statistics
from gridloom.operators.zones import ZoneSet
from gridloom.plans.rainfall import LAYER
from gridloom.session import new_work_folder
from gridloom.sources.catalog import Catalog
from gridloom.sources.datasets import (
    INGEST_LAYOUT,
    RAIN_LAYOUT,
    TILE_CELL_TYPE,
    read_table,
    stream_table,
)
from gridloom.streaming import imagery, layers, statistics


def stream_ingest_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of rainfall files onto a fixed 2 km grid and return statistics for each stored tile."""
    catalog = Catalog(spark, new_work_folder(spark, "catalog"))
    layers.stream_ingest(
        stream_table(spark, data_dir, "rain_files"), catalog, INGEST_LAYOUT
    ).awaitTermination()
    return with_statistics(catalog.read_stored(LAYER)).selectExpr(
        *SPACE_TIME_KEY, "bigint(n_data)", "sum_v", "max_v"
    )


def stream_layer_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of late, duplicate and corrected updates and return the latest version of each tile."""
    catalog = Catalog(spark, new_work_folder(spark, "catalog"))
    updates = stream_table(spark, data_dir, "rain_updates")
    layers.stream_updates(
        updates, catalog, LAYER, RAIN_LAYOUT, TILE_CELL_TYPE
    ).awaitTermination()
    return catalog.read(LAYER).select(*SPACE_TIME_KEY, "update_id", "received_at", "v")


def stream_zonal_monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each polygon's monthly rainfall statistics from a stream of daily tiles."""
    output_dir = new_work_folder(spark, "zone-series")
    zones = ZoneSet.on(read_table(spark, data_dir, "query_zones"), RAIN_LAYOUT)
    statistics.stream_zonal_monthly(
        stream_table(spark, data_dir, "rain_tiles"), zones, output_dir
    ).awaitTermination()
    return statistics.open_zone_table(spark, output_dir).read()


def stream_point_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each query point's monthly rainfall statistics from a stream of tile updates."""
    output_dir = new_work_folder(spark, "point-series")
    updates = stream_table(spark, data_dir, "rain_updates")
    points = PointSet.on(read_table(spark, data_dir, "query_points"), RAIN_LAYOUT)
    statistics.stream_point_monthly(
        updates, points, TILE_CELL_TYPE, output_dir
    ).awaitTermination()
    return statistics.open_point_table(spark, output_dir).read().drop("strict_max")


def stream_scene_ndvi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cloud cover and NDVI for each imagery tile once all three of its bands have arrived."""
    output_dir = new_work_folder(spark, "vegetation")
    imagery.stream_vegetation_reports(
        stream_table(spark, data_dir, "band_tiles"), output_dir
    ).awaitTermination()
    return imagery.read_vegetation_reports(spark, output_dir)
