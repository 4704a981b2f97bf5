"""Jobs that ingest dated rainfall files into a catalog layer and compute zonal statistics from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.functions.cell_types import value_range
from gridloom.functions.columns import first_failed_check
from gridloom.functions.crs import WEB_MERCATOR
from gridloom.functions.paths import has_tiff_extension, output_stem, time_from_path
from gridloom.grid import Layout
from gridloom.operators.layouts import floating_layout
from gridloom.operators.mosaic import mosaic_tiles, build_partial_mosaics
from gridloom.operators.rasters import RasterSet
from gridloom.operators.zonal import zonal_monthly
from gridloom.operators.zones import ZoneSet
from gridloom.plans.reprojection import reproject_rainfall
from gridloom.sources.catalog import Catalog, LayerAttributes
from gridloom.sources.scan import IS_READABLE, Scan, scan_rasters

LAYER = "rainfall"
TILE_SIZE = 512

# Interpolated values are stored at full precision unless a narrower type is requested.
EXACT_TYPE = "float64"

_VALIDATION_RULES = {
    "undated": "ts IS NOT NULL",
    "unreadable": IS_READABLE,
    "not_single_band": "bands = 1",
    "bad_crs": f"grid.epsg = {WEB_MERCATOR}",
}


def scan_rainfall(files: DataFrame) -> Scan:
    """Scan files, accepting dated, single-band Web Mercator GeoTIFFs and parsing ``ts`` from each path."""
    rejection_reason = first_failed_check(
        not_tiff_name=has_tiff_extension(F.col("path")), **_VALIDATION_RULES
    )
    return scan_rasters(
        files,
        rejection_reason,
        lambda rasters: rasters.withColumn("ts", time_from_path(F.col("path"))),
    )


def build_daily_mosaics(
    rasters: RasterSet, layout: Layout, cell_type: str = EXACT_TYPE
) -> DataFrame:
    """Build partial mosaics per ``ts``, resampling bilinearly after conversion to the cell type."""
    cast_type = None if cell_type == EXACT_TYPE else cell_type
    return build_partial_mosaics(
        rasters.aimed_at(layout),
        ["ts"],
        layout.tile_size,
        "bilinear",
        cell_type=cast_type,
    )


def _ingest_scan(
    scan: Scan, catalog: Catalog, name: str, tile_size: int, cell_type: str
) -> LayerAttributes:
    scan.quarantine(catalog.folder_of(name), "ingest")
    layout = floating_layout(WEB_MERCATOR, scan.accepted.measured, tile_size)
    tiles = mosaic_tiles(
        build_daily_mosaics(scan.accepted, layout, cell_type), tile_size, cell_type
    )
    return catalog.write(name, tiles, layout, cell_type, in_blocks=True)


def ingest(
    files: DataFrame,
    catalog: Catalog,
    name: str = LAYER,
    tile_size: int = TILE_SIZE,
    cell_type: str = EXACT_TYPE,
) -> LayerAttributes:
    """Build a layer on the finest grid enclosing the valid files. Per day and cell, the path that sorts first has priority."""
    value_range(cell_type)
    return _ingest_scan(scan_rainfall(files), catalog, name, tile_size, cell_type)


def raw_files_to_zonal_series(
    files: DataFrame, zones: DataFrame, output_dir: str, data_name: str = ""
) -> DataFrame:
    """Reproject raw files into ``reprojected``, ingest them into ``catalog``, and return each zone's monthly means.

    Only the files written by this run are ingested, and they are prioritised by their original source paths.
    """
    reprojected = reproject_rainfall(
        files, f"{output_dir}/reprojected", data_name
    ).wrote
    dated_rasters = reprojected.rows.drop("n_data", "sum_v").withColumn(
        "ts", time_from_path(output_stem(F.col("source")))
    )
    catalog = Catalog(files.sparkSession, f"{output_dir}/catalog")
    _ingest_scan(
        Scan.of_listed(dated_rasters, first_failed_check(**_VALIDATION_RULES)),
        catalog,
        LAYER,
        TILE_SIZE,
        EXACT_TYPE,
    )
    zone_set = ZoneSet.on(zones, catalog.attributes(LAYER).layout)
    return zonal_monthly(catalog.read_stored(LAYER), zone_set).filter("n_cells > 0")
