"""Schemas and readers for the standard ``<name>.parquet`` tables of a data folder, and the layouts of its layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridloom.functions.crs import US_ALBERS, WEB_MERCATOR
from gridloom.grid import Layout
from gridloom.session import apply_defaults
from gridloom.sources.files import create_file_stream_reader

RAIN_LAYOUT = Layout(
    WEB_MERCATOR,
    -20_000_000.0,
    20_000_000.0,
    1000.0,
    1000.0,
    40_000,
    40_000,
    tile_size=16,
)
IMAGERY_LAYOUT = Layout(
    WEB_MERCATOR,
    -20_000_000.0,
    20_000_000.0,
    250.0,
    250.0,
    160_000,
    160_000,
    tile_size=16,
)
INGEST_LAYOUT = Layout(
    WEB_MERCATOR, -20_000_000.0, 20_000_000.0, 2000.0, 2000.0, tile_size=512
)
CONTINENT_LAYOUT = Layout(
    US_ALBERS, -3_000_000.0, 4_000_000.0, 1000.0, 1000.0, tile_size=256
)
TILE_CELL_TYPE = "uint16"
RAIN_UNITS_PER_MM = 10

_FILE_TABLE_SCHEMA = "path string, modified_at timestamp_ntz, content binary"
SCHEMAS = {
    "raw_rain_files": _FILE_TABLE_SCHEMA,
    "rain_files": _FILE_TABLE_SCHEMA,
    "band_files": _FILE_TABLE_SCHEMA,
    "scene_files": _FILE_TABLE_SCHEMA,
    "tile_files": _FILE_TABLE_SCHEMA,
    "archive_files": _FILE_TABLE_SCHEMA,
    "source_rasters": (
        "raster_id bigint, data_name string, epsg int, xmin double, ymax double, cell_w double, cell_h double, "
        "width int, height int, cell_type string, nodata double, v array<double>"
    ),
    "rain_tiles": "ts timestamp_ntz, tile_col int, tile_row int, v array<int>",
    "rain_updates": (
        "update_id bigint, received_at timestamp_ntz, ts timestamp_ntz, tile_col int, tile_row int, v array<int>"
    ),
    "band_tiles": "ts timestamp_ntz, band string, tile_col int, tile_row int, v array<int>",
    "query_points": "point_id bigint, lon double, lat double",
    "query_zones": "zone_id bigint, geojson string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return (
        apply_defaults(spark)
        .read.schema(SCHEMAS[name])
        .parquet(table_path(data_dir, name))
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream. The glob pattern allows the table to be either a single file or a folder."""
    return create_file_stream_reader(apply_defaults(spark), SCHEMAS[name]).parquet(
        table_path(data_dir, f"{{{name}}}")
    )
