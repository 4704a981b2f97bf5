"""Queries that list, read, reproject and ingest folders of GeoTIFF files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.crs import STANDARD_CODES
from gridloom.functions.paths import base_name, output_stem
from gridloom.functions.times import day_index
from gridloom.grid import SPACE_TIME_KEY, Layout
from gridloom.operators.pieces import band_statistics, raster_cells
from gridloom.operators.points import PointSet, point_series
from gridloom.operators.tiles import convert_tiles, layer_mean, with_statistics
from gridloom.plans import rainfall, reprojection
from gridloom.session import new_work_folder
from gridloom.sources.archive import read_archive
from gridloom.sources.catalog import Catalog
from gridloom.sources.datasets import read_table
from gridloom.sources.files import build_inventory, compute_time_range
from gridloom.sources.images import all_bands, raster_size_columns
from gridloom.sources.scan import IS_READABLE, scan_rasters, with_profiles

_DATA_NAME = "rainfall-wm"
_UTM_14_NORTH = 32614


def _source_path_column() -> Column:
    return F.col("source").alias("path")


def _output_raster_columns() -> list[Column]:
    return [
        F.col("grid.cell_w").alias("cell_size"),
        *raster_size_columns(),
        all_bands("n_data"),
        all_bands("sum_v"),
    ]


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw file's location, size and planned output name, and whether it matches the suffix filter."""
    return build_inventory(read_table(spark, data_dir, "raw_rain_files"), "tif")


def find_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range and raster count of a rainfall folder, using only the file paths."""
    return compute_time_range(read_table(spark, data_dir, "rain_files"))


def scan_raster_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each map sheet's readable flag, grid, bands, cell type, NoData value and tags."""
    return with_profiles(read_table(spark, data_dir, "archive_files")).select(
        "path",
        F.expr(IS_READABLE).alias("readable"),
        *(f"grid.{name}" for name in ("epsg", "xmin", "ymax", "cell_w", "cell_h")),
        *raster_size_columns(),
        "bands",
        "cell_type",
        "nodata",
        "tags",
    )


def scan_dated_rasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell of the valid rainfall files, with its timestamp and map coordinates."""
    scan = rainfall.scan_rainfall(read_table(spark, data_dir, "rain_files"))
    scan.quarantine(new_work_folder(spark, "dated-rasters"), "scan")
    return raster_cells(scan.accepted, ["path", "ts"]).select(
        "path",
        F.col("x").cast("int"),
        F.col("y").cast("int"),
        "ts",
        day_index("ts").alias("day_index"),
        "map_x",
        "map_y",
        "v",
    )


def scan_multiband(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-band statistics for every readable map sheet."""
    return band_statistics(
        scan_rasters(read_table(spark, data_dir, "archive_files")).accepted, ["path"]
    )


def reproject_rainfall_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject the raw rainfall files to Web Mercator with standardised names, and return a per-file report."""
    files = read_table(spark, data_dir, "raw_rain_files")
    report = reprojection.reproject_rainfall(
        files, new_work_folder(spark, "reprojected"), _DATA_NAME
    ).report()
    stem = F.when(F.col("status") == "ok", output_stem(F.col("source"), _DATA_NAME))
    return report.select(
        _source_path_column(),
        "status",
        stem.alias("stem"),
        "name",
        *_output_raster_columns(),
    )


def reproject_to_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject map sheets from the three standard CRSs into one equal-area archive, and return a per-file report."""
    files = read_table(spark, data_dir, "archive_files")
    report = reprojection.reproject_to_archive(
        files, new_work_folder(spark, "archive"), systems=STANDARD_CODES
    )
    return report.select(
        _source_path_column(),
        base_name(F.col("source")).alias("name"),
        "status",
        *_output_raster_columns(),
    )


def archive_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the map sheets to an equal-area archive, and list its records as a downstream job would read them."""
    archive_dir = new_work_folder(spark, "archive")
    reprojection.reproject_to_archive(
        read_table(spark, data_dir, "archive_files"),
        archive_dir,
        systems=STANDARD_CODES,
    )
    records = with_profiles(read_archive(spark, archive_dir)).withColumnRenamed(
        "path", "name"
    )
    return records.select(
        "name",
        "grid.epsg",
        "grid.xmin",
        "grid.ymax",
        *raster_size_columns(),
        "bands",
        "cell_type",
        "nodata",
    )


def reproject_any_crs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject the map sheets from any supported CRS to UTM zone 14N (central North America)."""
    files = read_table(spark, data_dir, "archive_files")
    report = reprojection.reproject_files(
        files, new_work_folder(spark, "utm"), _UTM_14_NORTH
    ).report()
    return report.select(
        _source_path_column(),
        "status",
        "name",
        "grid.epsg",
        "grid.xmin",
        "grid.ymax",
        *_output_raster_columns(),
    )


def chunk_rasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the map sheets into files of at most 1024 x 1024 cells, and list the resulting chunks."""
    chunks = reprojection.chunk_files(
        read_table(spark, data_dir, "archive_files"), new_work_folder(spark, "chunks")
    )
    position_cols = "chunk_col", "chunk_row", "grid.xmin", "grid.ymax"
    return chunks.select(
        _source_path_column(),
        *position_cols,
        *raster_size_columns(),
        all_bands("n_data"),
        all_bands("sum_v"),
    )


def _ingest_rainfall_layer(
    spark: SparkSession, data_dir: str, **options
) -> tuple[DataFrame, Layout]:
    catalog = Catalog(spark, new_work_folder(spark, "catalog"))
    layer = rainfall.ingest(
        read_table(spark, data_dir, "rain_files"), catalog, **options
    )
    return catalog.read_stored(layer.name), layer.layout


def ingest_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the rainfall files into a catalog, and return per-tile statistics."""
    tiles, _ = _ingest_rainfall_layer(spark, data_dir)
    return with_statistics(tiles).selectExpr(
        *SPACE_TIME_KEY, "bigint(n_data)", "sum_v", "min_v", "max_v"
    )


def ingest_rainfall_uint16(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the rainfall files as a uint16 layer with 1024 x 1024 tiles, and return per-tile statistics."""
    tiles, _ = _ingest_rainfall_layer(
        spark, data_dir, tile_size=1024, cell_type="uint16"
    )
    return with_statistics(tiles).selectExpr(
        *SPACE_TIME_KEY, "bigint(n_data)", "bigint(sum_v)", "max_v"
    )


def ingested_point_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the rainfall files, and read each point's daily rainfall (mm) using the stored layer and its layout."""
    tiles, layout = _ingest_rainfall_layer(spark, data_dir)
    return point_series(
        tiles, PointSet.on(read_table(spark, data_dir, "query_points"), layout)
    )


def ingested_total_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the rainfall files, and return the layer mean both as stored and with cells truncated to whole mm."""
    tiles, _ = _ingest_rainfall_layer(spark, data_dir)
    exact_mean = layer_mean(tiles).select(F.lit(False).alias("truncated"), "*")
    return exact_mean.union(
        layer_mean(convert_tiles(tiles, "int32")).select(F.lit(True), "*")
    )


def raw_rainfall_to_zonal_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject and ingest the raw files, and compute each zone's monthly mean rainfall from the stored layer."""
    files = read_table(spark, data_dir, "raw_rain_files")
    zones = read_table(spark, data_dir, "query_zones")
    series = rainfall.raw_files_to_zonal_series(
        files, zones, new_work_folder(spark, "rainfall-chain"), _DATA_NAME
    )
    return series.drop("max_v")
