"""Command-line interface with one subcommand per job. Command parameters map to the options defined in ``_OPTIONS``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime
from itertools import batched, chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.cell_types import CELL_TYPES
from gridloom.functions.colors import VEGETATION_RAMP, ColorRamp
from gridloom.functions.crs import SUPPORTED_CODES, US_ALBERS, WEB_MERCATOR, parse_epsg
from gridloom.functions.kernels import RESAMPLING_METHODS
from gridloom.functions.times import timestamp_literal
from gridloom.operators.pieces import band_statistics, raster_cells
from gridloom.operators.points import PointSet, find_wet_spells
from gridloom.operators.pyramid import COARSENINGS
from gridloom.operators.rasters import with_raster_profile
from gridloom.operators.terrain import Sun
from gridloom.operators.tiles import convert_tiles, filter_by_year
from gridloom.operators.updates import get_latest_updates
from gridloom.operators.zones import ZoneSet
from gridloom.plans import (
    imagery,
    layers,
    models,
    rainfall,
    reprojection,
    statistics,
    tile_trees,
)
from gridloom.plans.terrain import write_terrain
from gridloom.plans.zones import store_zones, write_zone_maps
from gridloom.session import build_session
from gridloom.sources import datasets, files
from gridloom.sources.catalog import Catalog
from gridloom.sources.datasets import (
    IMAGERY_LAYOUT,
    INGEST_LAYOUT,
    RAIN_LAYOUT,
    TILE_CELL_TYPE,
)
from gridloom.sources.documents import write_documents
from gridloom.sources.files import read_folder
from gridloom.sources.folders import write_parquet
from gridloom.sources.scan import scan_rasters, with_profiles
from gridloom.storage import to_absolute_uri, read_file
from gridloom.streaming import imagery as imagery_streams
from gridloom.streaming import layers as layer_streams
from gridloom.streaming import statistics as statistic_streams

_OPTIONS = {
    "source": {"help": "folder, URI or pattern to read"},
    "destination": {"help": "folder or URI to write to"},
    "catalog": {"help": "folder or URI of the layer catalog"},
    "layer": {"help": "name of the layer"},
    "zoom": {"type": int, "help": "zoom of the layer"},
    "updates": {"help": "Parquet table of new and corrected tiles"},
    "points": {
        "help": "Parquet table of point_id, lon and lat; or one point as 'lon,lat'"
    },
    "zones": {
        "help": "Parquet table of zone_id and geojson; or one polygon in a .json or .geojson file"
    },
    "total": {"choices": statistics.LAYER_STATISTICS},
    "at_points": {"choices": statistics.POINT_STATISTICS},
    "in_zones": {"choices": statistics.ZONAL_STATISTICS},
    "year": {"type": int, "help": "use only this calendar year"},
    "truncate": {
        "action": "store_true",
        "help": "cut the cells to whole numbers first",
    },
    "json": {"action": "store_true", "help": "give JSON documents"},
    "output": {"help": "folder for the result; without it, the result is printed"},
    "data_name": {"help": "name of the data set"},
    "extension": {"help": "take only paths with this ending"},
    "dst_crs": {"type": parse_epsg, "help": "target system, such as EPSG:3857"},
    "sampling_method": {"choices": RESAMPLING_METHODS},
    "no_data_value": {
        "type": float,
        "help": "NoData value to use in place of the files' own",
    },
    "partitions": {"type": int, "help": "most parts that the archive may have"},
    "side": {"type": int, "help": "cells along a piece's side"},
    "tile_size": {"type": int, "help": "cells along a tile's side"},
    "cell_type": {"choices": CELL_TYPES},
    "files_per_split": {"type": int, "help": "files that one task reads"},
    "ramp": {
        "type": ColorRamp.parse,
        "help": "bound:RRGGBBAA pairs separated by semicolons",
    },
    "method": {
        "choices": COARSENINGS,
        "help": "how a cell comes from those beneath it",
    },
    "tiles": {
        "nargs": "+",
        "metavar": "ZOOM[/X/Y]",
        "help": "whole zooms or single tiles",
    },
    "since": {
        "type": datetime.fromisoformat,
        "help": "take the tiles modified from this time on, in UTC",
    },
    "sheets": {"help": "Parquet table of decoded rasters"},
    "bands": {"help": "Parquet table of band tiles on the standard imagery grid"},
    "model": {"help": "folder or URI of the model"},
    "classes": {"type": int, "help": "number of land cover classes"},
    "wet_from": {
        "type": float,
        "help": "least value of a wet day, in the layer's unit",
    },
    "sun_azimuth": {
        "type": float,
        "help": "direction of the sun, in degrees clockwise from north",
    },
    "sun_altitude": {"type": float, "help": "height of the sun, in degrees"},
    "every": {
        "help": "time between batches, such as '1 minute'; without it, the stream stops when it has caught up"
    },
}
_PAGE_SIZE = 1000
_COMMANDS: list[Callable] = []


def _command(function: Callable) -> Callable:
    _COMMANDS.append(function)
    return function


def _print_rows(df: DataFrame) -> None:
    """Print all rows, fetching one partition at a time to the driver. Column widths are computed per page."""
    string_df = df.select(
        *(F.coalesce(df[name].cast("string"), F.lit("NULL")) for name in df.columns)
    )
    for page in batched(chain([df.columns], string_df.toLocalIterator()), _PAGE_SIZE):
        widths = [max(map(len, column)) for column in zip(*page)]
        print("\n".join(f"|{'|'.join(map(str.ljust, row, widths))}|" for row in page))


def _write_or_print(df: DataFrame, output: str | None) -> None:
    if output is None:
        _print_rows(df)
    elif "doc" in df.columns:
        write_documents(df, output)
    else:
        write_parquet(df, output)


def _read_points(spark: SparkSession, points: str) -> DataFrame:
    try:
        lon, lat = map(float, points.split(","))
    except ValueError:
        return spark.read.parquet(to_absolute_uri(points))
    return (
        spark.range(1)
        .select("id", F.lit(lon), F.lit(lat))
        .toDF("point_id", "lon", "lat")
    )


def _read_zones(spark: SparkSession, zones: str) -> DataFrame:
    if zones.endswith((".json", ".geojson")):
        return (
            spark.range(1)
            .select("id", F.lit(read_file(zones).decode()))
            .toDF("zone_id", "geojson")
        )
    return spark.read.parquet(to_absolute_uri(zones))


def _read_layer(
    layer_catalog: Catalog, layer: str, zoom: int, year: int | None, truncate: bool
) -> DataFrame:
    tiles = layer_catalog.read_stored(layer, zoom)
    tiles = tiles if year is None else filter_by_year(tiles, year)
    return convert_tiles(tiles, "int32") if truncate else tiles


def _read_rasters(spark: SparkSession, sheets: str) -> DataFrame:
    return with_raster_profile(spark.read.parquet(to_absolute_uri(sheets))).withColumn(
        "source", F.col("raster_id")
    )


def _tile_filter(tiles: Sequence[str] | None) -> Column:
    """Return a predicate matching the given zoom levels or zoom/x/y addresses, or all rows if none are given."""
    address = F.concat_ws("/", *imagery.TILE_ADDRESS)
    return (
        address.isin(tiles) | F.col("zoom").cast("string").isin(tiles)
        if tiles
        else F.lit(True)
    )


def _read_tile_directory(
    spark: SparkSession, source: str, tiles: Sequence[str] | None
) -> DataFrame:
    return imagery.with_address(read_folder(spark, source)).filter(_tile_filter(tiles))


def _stream_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    return files.create_file_stream_reader(spark, datasets.SCHEMAS[table_name]).parquet(
        to_absolute_uri(path)
    )


@_command
def inventory(spark, source, extension="tif", output=None):
    """List a folder's files with their sizes and planned output names."""
    _write_or_print(
        files.build_inventory(read_folder(spark, source), extension), output
    )


@_command
def time_range(spark, source):
    """Print the date range and raster count of a rainfall folder."""
    summary = files.compute_time_range(read_folder(spark, source)).first()
    print(
        f"{summary.n_rasters} rasters from {summary.min_ts} to {summary.max_ts}; {summary.n_undated} undated"
    )


@_command
def headers(spark, source, output=None):
    """Validate GeoTIFFs and list their grids, bands, cell types and tags."""
    _write_or_print(
        with_profiles(read_folder(spark, source)).drop("content", "metadata"), output
    )


@_command
def band_stats(spark, source, output=None):
    """Compute per-band statistics for every readable file."""
    _write_or_print(
        band_statistics(scan_rasters(read_folder(spark, source)).accepted, ["path"]),
        output,
    )


@_command
def rain_cells(spark, source, destination):
    """Convert dated rasters to a Parquet table of cells."""
    scan = rainfall.scan_rainfall(read_folder(spark, source))
    _write_or_print(raster_cells(scan.accepted, ["path", "ts"]), destination)
    scan.quarantine(destination, "scan")


@_command
def check_tile_tree(spark, source, tiles=None, output=None):
    """Validate a zoom/x/y tile directory, listing each file's address and any rejection reason."""
    report_df = imagery.scan_tile_tree(
        _read_tile_directory(spark, source, tiles)
    ).report
    _write_or_print(
        report_df.select("path", *imagery.TILE_ADDRESS, "reason", "defect"), output
    )


@_command
def reproject_rainfall(
    spark, source, destination, data_name="", dst_crs=WEB_MERCATOR, extension="tif"
):
    """Reproject dated rasters from geographic coordinates and write them with standardized file names."""
    result = reprojection.reproject_rainfall(
        read_folder(spark, source), destination, data_name, dst_crs, extension
    )
    print(f"{result.n_written} files reprojected")


@_command
def reproject(
    spark, source, destination, dst_crs, sampling_method="nearest", no_data_value=None
):
    """Reproject files from any supported CRS to the target CRS."""
    sheets = read_folder(spark, source)
    result = reprojection.reproject_files(
        sheets, destination, dst_crs, sampling_method, no_data_value
    )
    print(f"{result.n_written} files reprojected")


@_command
def reproject_archive(
    spark,
    source,
    destination,
    dst_crs=US_ALBERS,
    partitions=250,
    sampling_method="nearest",
    no_data_value=None,
):
    """Reproject files and pack them into a SequenceFile archive."""
    sheets = read_folder(spark, source)
    report_df = reprojection.reproject_to_archive(
        sheets, destination, dst_crs, partitions, sampling_method, no_data_value
    )
    report_df.groupBy("status").count().show()


@_command
def chunk(spark, source, destination, side=1024):
    """Split large files into compressed chunks."""
    print(
        f"{reprojection.chunk_files(read_folder(spark, source), destination, side).count()} pieces written"
    )


@_command
def ingest(
    spark,
    source,
    catalog,
    layer=rainfall.LAYER,
    tile_size=512,
    cell_type=rainfall.EXACT_TYPE,
    files_per_split=None,
):
    """Ingest dated Web Mercator rasters into a tiled space-time layer."""
    files_df = read_folder(spark, source, files_per_split)
    print(
        rainfall.ingest(files_df, Catalog(spark, catalog), layer, tile_size, cell_type)
    )


@_command
def rainfall_chain(spark, source, zones, destination, data_name="", output=None):
    """Reproject and ingest raw rainfall files, then compute monthly means per polygon."""
    raw_df = read_folder(spark, source)
    zones_df = _read_zones(spark, zones)
    _write_or_print(
        rainfall.raw_files_to_zonal_series(raw_df, zones_df, destination, data_name),
        output,
    )


@_command
def list_layers(spark, catalog, output=None):
    """List a catalog's layers from their stored attributes."""
    _write_or_print(Catalog(spark, catalog).layers(), output)


@_command
def layer_stats(
    spark,
    catalog,
    total,
    layer=rainfall.LAYER,
    zoom=0,
    year=None,
    truncate=False,
    json=False,
):
    """Compute the maximum or mean of an entire layer."""
    tiles = _read_layer(Catalog(spark, catalog), layer, zoom, year, truncate)
    _write_or_print(statistics.total(tiles, total, layer if json else None), None)


@_command
def point_stats(
    spark,
    catalog,
    at_points,
    points,
    layer=rainfall.LAYER,
    zoom=0,
    json=False,
    output=None,
):
    """Compute a layer's time series at the given points."""
    layer_catalog = Catalog(spark, catalog)
    tiles = layer_catalog.read_stored(layer, zoom)
    layout = layer_catalog.attributes(layer, zoom).layout
    model = layer if json else None
    _write_or_print(
        statistics.at_points(
            tiles, layout, _read_points(spark, points), at_points, model
        ),
        output,
    )


@_command
def rain_events(
    spark, catalog, points, wet_from, layer=rainfall.LAYER, zoom=0, output=None
):
    """List the wet spells (runs of consecutive wet days) at the given points."""
    layer_catalog = Catalog(spark, catalog)
    point_set = PointSet.on(
        _read_points(spark, points), layer_catalog.attributes(layer, zoom).layout
    )
    _write_or_print(
        find_wet_spells(layer_catalog.read_stored(layer, zoom), point_set, wet_from),
        output,
    )


@_command
def zone_maps(
    spark, catalog, zones, destination, layer=rainfall.LAYER, zoom=0, year=None
):
    """Write each polygon's map of yearly means as a GeoTIFF."""
    layer_catalog = Catalog(spark, catalog)
    tiles = _read_layer(layer_catalog, layer, zoom, year, False)
    layout = layer_catalog.attributes(layer, zoom).layout
    print(
        f"{write_zone_maps(tiles, layout, _read_zones(spark, zones), destination).count} files written"
    )


@_command
def load_zones(spark, catalog, zones, destination, layer=rainfall.LAYER, zoom=0):
    """Validate polygons, project them to a layer's CRS and store them."""
    zones_df = store_zones(
        _read_zones(spark, zones),
        Catalog(spark, catalog).attributes(layer, zoom).layout,
        destination,
    )
    zones_df.groupBy("reason").count().show()


@_command
def zone_stats(
    spark,
    catalog,
    in_zones,
    zones,
    layer=rainfall.LAYER,
    zoom=0,
    year=None,
    truncate=False,
    json=False,
    output=None,
):
    """Compute a layer's zonal statistics or time series for the given polygons."""
    layer_catalog = Catalog(spark, catalog)
    tiles = _read_layer(layer_catalog, layer, zoom, year, truncate)
    layout = layer_catalog.attributes(layer, zoom).layout
    model = layer if json else None
    _write_or_print(
        statistics.in_zones(tiles, layout, _read_zones(spark, zones), in_zones, model),
        output,
    )


@_command
def merge_updates(spark, catalog, updates, layer=rainfall.LAYER):
    """Upsert late-arriving and corrected tiles into a layer, and refresh its monthly maps if it has any."""
    layer_catalog = Catalog(spark, catalog)
    updates_df = spark.read.parquet(to_absolute_uri(updates))
    attributes = layers.merge_updates(layer_catalog, layer, updates_df)
    if layer_catalog.has(layers.monthly_layer_name(layer)):
        latest_df = get_latest_updates(
            updates_df, attributes.layout, attributes.cell_type
        )
        layers.refresh_monthly_maps(
            layer_catalog,
            layers.monthly_layer_name(layer),
            layer_catalog.read_stored(layer),
            latest_df,
        )
    print(attributes)


@_command
def compact(spark, catalog, layer=rainfall.LAYER, zoom=0):
    """Compact a heavily updated layer into a single part and list the folders it no longer references."""
    layer_catalog = Catalog(spark, catalog)
    layer_catalog.compact(layer, zoom)
    print("\n".join(layer_catalog.unused_folders(layer, zoom)))


@_command
def monthly_maps(spark, catalog, layer=rainfall.LAYER):
    """Aggregate a daily layer to monthly means and store them as a separate layer."""
    layer_catalog = Catalog(spark, catalog)
    tiles = layer_catalog.read_stored(layer)
    layout = layer_catalog.attributes(layer).layout
    print(
        layers.write_monthly_maps(
            layer_catalog, layers.monthly_layer_name(layer), tiles, layout
        )
    )


@_command
def overviews(spark, catalog, layer=rainfall.LAYER):
    """Build and store a layer's overviews at successively lower resolutions."""
    layer_catalog = Catalog(spark, catalog)
    tiles = layer_catalog.read(layer)
    layout = layer_catalog.attributes(layer).bounded_layout
    layers.write_overviews(
        layer_catalog, layers.overview_layer_name(layer), tiles, layout
    )


@_command
def export(spark, catalog, destination, layer=rainfall.LAYER, zoom=0, year=None):
    """Export a layer as daily GeoTIFF files."""
    layer_catalog = Catalog(spark, catalog)
    tiles = _read_layer(layer_catalog, layer, zoom, year, False)
    attributes = layer_catalog.attributes(layer, zoom)
    print(
        f"{layers.export_geotiffs(tiles, attributes.layout, attributes.cell_type, destination).count} files written"
    )


@_command
def mask_scenes(spark, source, destination):
    """Combine each scene's band files into one cloud-masked two-band GeoTIFF."""
    print(
        f"{imagery.mask_scenes(read_folder(spark, source), destination).n_written} scenes masked"
    )


@_command
def render_images(spark, source, destination, ramp=VEGETATION_RAMP):
    """Render each masked scene's vegetation index as a PNG image."""
    imagery.render_images(read_folder(spark, source), destination, ramp)


@_command
def pyramid(spark, source, destination, method="mean"):
    """Build a zoom/x/y pyramid of GeoTIFF tiles from masked scenes."""
    print(
        f"{imagery.build_pyramid(read_folder(spark, source), destination, method).count} tiles written"
    )


@_command
def refresh_pyramid(spark, destination, since=None, tiles=None):
    """Rebuild the ancestors of changed tiles in a zoom/x/y pyramid, in place."""
    is_changed = _tile_filter(tiles) & (
        F.col("modified_at") >= timestamp_literal(since) if since else True
    )
    print(
        f"{tile_trees.refresh_pyramid(read_folder(spark, destination), destination, is_changed).count} tiles rebuilt"
    )


@_command
def class_pyramids(spark, sheets, destination):
    """Build a zoom/x/y pyramid for each dataset of categorical rasters, without interpolating values."""
    print(
        f"{tile_trees.build_class_pyramids(_read_rasters(spark, sheets), destination).count} tiles written"
    )


@_command
def terrain(
    spark,
    sheets,
    catalog,
    data_name="elevation",
    sun_azimuth=Sun().azimuth,
    sun_altitude=Sun().altitude,
):
    """Mosaic elevation rasters onto the equal-area grid and store elevation, slope, aspect and hillshade layers."""
    is_usable = (F.col("data_name") == data_name) & F.col("grid.epsg").isin(
        *map(int, SUPPORTED_CODES)
    )
    elevation_df = _read_rasters(spark, sheets).filter(is_usable)
    sun_position = Sun(sun_azimuth, sun_altitude)
    write_terrain(
        elevation_df, datasets.CONTINENT_LAYOUT, Catalog(spark, catalog), sun_position
    )


@_command
def train_land_cover(spark, bands, model, classes=models.LAND_COVER_CLASSES):
    """Train a land cover model on cloud-free imagery and save it."""
    _write_or_print(
        models.train_land_cover(
            spark.read.parquet(to_absolute_uri(bands)), IMAGERY_LAYOUT, model, classes
        ),
        None,
    )


@_command
def map_land_cover(spark, bands, model, catalog, layer=models.LAND_COVER_LAYER):
    """Predict yearly land cover with a saved model and store it as a layer."""
    bands_df = spark.read.parquet(to_absolute_uri(bands))
    print(
        models.map_land_cover(
            bands_df, IMAGERY_LAYOUT, model, Catalog(spark, catalog), layer
        )
    )


@_command
def train_clouds(spark, bands, model):
    """Train a cloud detection model on imagery with quality bits and save it."""
    models.train_cloud_model(
        spark.read.parquet(to_absolute_uri(bands)), IMAGERY_LAYOUT, model
    )


@_command
def detect_clouds(spark, bands, model, destination):
    """Predict per-cell cloud probabilities with a saved model and write the result."""
    _write_or_print(
        models.detect_clouds(
            spark.read.parquet(to_absolute_uri(bands)), IMAGERY_LAYOUT, model
        ),
        destination,
    )


@_command
def render_tiles(spark, source, destination, tiles=None, ramp=VEGETATION_RAMP):
    """Render a zoom/x/y pyramid as vegetation map tiles."""
    imagery.render_tiles(_read_tile_directory(spark, source, tiles), destination, ramp)


@_command
def imagery_chain(spark, source, destination, ramp=VEGETATION_RAMP):
    """Mask, tile and render band files end to end."""
    imagery.band_files_to_map_tiles(read_folder(spark, source), destination, ramp)


@_command
def stream_ingest(spark, source, catalog, layer=rainfall.LAYER, every=None):
    """Ingest dated files onto the standard 2 km grid as they arrive."""
    layer_streams.stream_ingest_folder(
        source, Catalog(spark, catalog), INGEST_LAYOUT, layer, every
    ).awaitTermination()


@_command
def stream_updates(spark, updates, catalog, layer=rainfall.LAYER, every=None):
    """Upsert a stream of tile updates into a layer. A new layer uses the standard rain grid."""
    updates_df = _stream_parquet(spark, updates, "rain_updates")
    layer_catalog = Catalog(spark, catalog)
    layer_streams.stream_updates(
        updates_df, layer_catalog, layer, RAIN_LAYOUT, TILE_CELL_TYPE, every
    ).awaitTermination()


@_command
def stream_zones(spark, source, zones, destination, every=None):
    """Incrementally update monthly time series per polygon from Parquet tiles on the standard rain grid."""
    tiles = _stream_parquet(spark, source, "rain_tiles")
    zone_set = ZoneSet.on(_read_zones(spark, zones), RAIN_LAYOUT)
    statistic_streams.stream_zonal_monthly(
        tiles, zone_set, destination, every
    ).awaitTermination()


@_command
def stream_points(spark, updates, points, destination, every=None):
    """Incrementally update monthly statistics per point from a stream of tile updates on the standard rain grid."""
    updates_df = _stream_parquet(spark, updates, "rain_updates")
    point_set = PointSet.on(_read_points(spark, points), RAIN_LAYOUT)
    statistic_streams.stream_point_monthly(
        updates_df, point_set, TILE_CELL_TYPE, destination, every
    ).awaitTermination()


@_command
def stream_vegetation(spark, source, destination, every=None):
    """Emit cloud and vegetation reports from Parquet band tiles once all of a tile's bands have arrived."""
    tiles = _stream_parquet(spark, source, "band_tiles")
    imagery_streams.stream_vegetation_reports(
        tiles, destination, every
    ).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gridloom", description="Raster jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for function in _COMMANDS:
        summary = function.__doc__
        subparser = subparsers.add_parser(
            function.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(run=function)
        _, *parameters = inspect.signature(function).parameters.values()
        for parameter in parameters:
            name, default = parameter.name, parameter.default
            if default is parameter.empty:
                subparser.add_argument(name, **_OPTIONS[name])
            else:
                subparser.add_argument(
                    f"--{name.replace('_', '-')}", default=default, **_OPTIONS[name]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("run")
    command(
        SparkSession.getActiveSession()
        or build_session(f"gridloom {command.__name__}"),
        **options,
    )
