"""Point and zonal queries over the rainfall layer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.grid import SPACE_TIME_KEY
from gridloom.operators import points, rasterise, zonal, zones
from gridloom.operators.documents import build_series_documents, build_summary_documents
from gridloom.operators.temporal import sort_series_within_partitions
from gridloom.operators.tiles import TileBounds, filter_by_time_range, count_data
from gridloom.plans.rainfall import LAYER
from gridloom.plans.zones import store_zones, write_zone_maps
from gridloom.session import new_work_folder
from gridloom.sources.datasets import RAIN_LAYOUT, RAIN_UNITS_PER_MM, read_table
from gridloom.sources.documents import write_documents
from gridloom.sources.images import all_bands, raster_size_columns, read_back_stats


def _read_rain_and_points(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, points.PointSet]:
    point_set = points.PointSet.on(
        read_table(spark, data_dir, "query_points"), RAIN_LAYOUT
    )
    return read_table(spark, data_dir, "rain_tiles"), point_set


def _read_rain_and_zones(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, zones.ZoneSet]:
    zone_set = zones.ZoneSet.on(read_table(spark, data_dir, "query_zones"), RAIN_LAYOUT)
    return read_table(spark, data_dir, "rain_tiles"), zone_set


def _write_to_work_folder(documents: DataFrame) -> DataFrame:
    return write_documents(
        documents, new_work_folder(documents.sparkSession, "documents")
    )


def locate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's validity flag, map coordinates, cell and tile."""
    return points.locate_points(
        read_table(spark, data_dir, "query_points"), RAIN_LAYOUT
    )


def filter_point_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tiles that contain a query point, across all dates."""
    return points.filter_tiles_at_points(*_read_rain_and_points(spark, data_dir))


def point_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily rainfall time series for each point."""
    return points.point_series(*_read_rain_and_points(spark, data_dir))


def point_monthly_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum daily rainfall per point and month."""
    return points.point_monthly_stats(*_read_rain_and_points(spark, data_dir)).drop(
        "n_days", "mean_v"
    )


def point_monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean daily rainfall per point and month."""
    return points.point_monthly_stats(*_read_rain_and_points(spark, data_dir)).drop(
        "max_v", "strict_max"
    )


def point_rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each point's wet spells (consecutive days with at least 1 mm), with their duration, total and peak."""
    return points.find_wet_spells(
        *_read_rain_and_points(spark, data_dir), RAIN_UNITS_PER_MM
    )


def load_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the projected zones, and return each zone's validity flag, envelope and tile bounds."""
    stored_zones = store_zones(
        read_table(spark, data_dir, "query_zones"),
        RAIN_LAYOUT,
        new_work_folder(spark, "zones"),
    )
    size_cols = F.array_size("rings").alias("n_rings"), F.array_size(
        F.flatten("rings")
    ).alias("n_positions")
    is_valid = F.col("reason").isNull().alias("valid")
    return stored_zones.select(
        "zone_id",
        is_valid,
        *size_cols,
        "xmin",
        "ymin",
        "xmax",
        "ymax",
        *TileBounds._fields,
    )


def zone_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layer's cells inside each zone."""
    return rasterise.zone_cells(*_read_rain_and_zones(spark, data_dir))


def filter_bounds_and_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tiles from 2012 within each zone's bounding box."""
    rain_tiles, zone_set = _read_rain_and_zones(spark, data_dir)
    tiles_2012 = filter_by_time_range(
        rain_tiles, "2012-01-01 12:00:00", "2012-12-31 12:00:00"
    )
    tiles_in_bounds = zones.join_tiles_by_zone_bounds(
        tiles_2012.select(*SPACE_TIME_KEY, count_data("v").alias("n_data")), zone_set
    )
    return tiles_in_bounds.select("zone_id", *SPACE_TIME_KEY, "n_data")


def zonal_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum daily rainfall per zone across all dates."""
    return zonal.zonal_max(*_read_rain_and_zones(spark, data_dir))


def zonal_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rainfall per zone across all dates."""
    return zonal.zonal_totals(*_read_rain_and_zones(spark, data_dir)).drop("max_v")


def zonal_mean_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rainfall per zone and calendar year."""
    return zonal.zonal_yearly_mean(*_read_rain_and_zones(spark, data_dir))


def zonal_monthly_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum of the per-cell monthly means for each zone, as a time-ordered series."""
    series = zonal.zonal_monthly(*_read_rain_and_zones(spark, data_dir)).drop(
        "n_cells", "mean_v"
    )
    return sort_series_within_partitions(series, "zone_id", "month")


def zonal_monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of the per-cell monthly means for each zone, as a time-ordered series."""
    series = zonal.zonal_monthly(*_read_rain_and_zones(spark, data_dir)).drop("max_v")
    return sort_series_within_partitions(series, "zone_id", "month")


def zonal_monthly_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's monthly rainfall anomaly relative to its long-term mean for that month of the year."""
    return zonal.zonal_monthly_anomaly(*_read_rain_and_zones(spark, data_dir))


def zonal_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cell count, minimum, maximum and mean per zone and day."""
    return zonal.zonal_daily(*_read_rain_and_zones(spark, data_dir))


def zonal_wettest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three wettest days for each zone."""
    return zonal.zonal_top_days(*_read_rain_and_zones(spark, data_dir), count=3)


def zonal_rain_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly rainfall volume over each zone's true ground area."""
    return zonal.zonal_monthly_volume(
        *_read_rain_and_zones(spark, data_dir), RAIN_UNITS_PER_MM
    )


def approx_zonal_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and 95th percentile of daily rainfall per zone."""
    return zonal.zonal_quantiles(*_read_rain_and_zones(spark, data_dir), [50, 95])


def clip_zone_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write yearly mean rainfall GeoTIFFs masked to each zone, and read them back for per-file statistics."""
    rain_tiles = read_table(spark, data_dir, "rain_tiles")
    query_zones = read_table(spark, data_dir, "query_zones")
    zone_maps = write_zone_maps(
        rain_tiles, RAIN_LAYOUT, query_zones, new_work_folder(spark, "zone-maps")
    )
    keys = ["zone_id", "year", "name"]
    stat_cols = map(all_bands, ("n_data", "sum_v", "sum_xv", "sum_yv"))
    return read_back_stats(zone_maps.rows, keys).select(
        *keys, "grid.xmin", "grid.ymax", *raster_size_columns(), *stat_cols
    )


def summary_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each zone's overall maximum and mean as JSON documents."""
    totals = zonal.zonal_totals(*_read_rain_and_zones(spark, data_dir))
    return _write_to_work_folder(
        build_summary_documents(
            totals, ["zone_id"], LAYER, {"max": "max_v", "mean": "mean_v"}
        )
    )


def series_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily and monthly point series and the monthly zonal series as JSON documents."""
    rain_and_points = _read_rain_and_points(spark, data_dir)
    monthly_stat_cols = {"max": "max_v", "mean": "mean_v"}
    series_specs = (
        ("point", points.point_series(*rain_and_points), "ts", {"raw": "v"}),
        (
            "point",
            points.point_monthly_stats(*rain_and_points),
            "month",
            monthly_stat_cols,
        ),
        (
            "zone",
            zonal.zonal_monthly(*_read_rain_and_zones(spark, data_dir)),
            "month",
            monthly_stat_cols,
        ),
    )
    documents = (
        build_series_documents(df, f"{kind}_id", time_col, LAYER, stat_cols).select(
            F.lit(kind).alias("kind"), "*"
        )
        for kind, df, time_col, stat_cols in series_specs
    )
    return _write_to_work_folder(reduce(DataFrame.unionByName, documents))
