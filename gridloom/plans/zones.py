"""Jobs that prepare a table of zone polygons for downstream use and clip a layer to each zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.grid import Layout
from gridloom.operators.clipping import clip_to_shapes
from gridloom.operators.cover import Cover
from gridloom.operators.fold import average_tiles
from gridloom.operators.rasters import RasterSet
from gridloom.operators.zones import ZoneSet, parse_zones
from gridloom.sources.images import write_geotiffs
from gridloom.sources.tables import StoredTable, quarantine


def _quarantine_invalid(parsed_zones: DataFrame, output: str) -> None:
    invalid_zones = parsed_zones.filter("reason IS NOT NULL").select(
        "zone_id", "geojson", "reason"
    )
    quarantine(parsed_zones.sparkSession, output, "zones").replace(invalid_zones)


def store_zones(zones: DataFrame, layout: Layout, output: str) -> DataFrame:
    """Write every zone with its projected rings to the ``zones`` table, and quarantine the invalid ones."""
    stored_zones = StoredTable(zones.sparkSession, output, "zones").replace(
        parse_zones(zones, layout)
    )
    _quarantine_invalid(stored_zones, output)
    return stored_zones


def write_zone_maps(
    tiles: DataFrame, layout: Layout, zones: DataFrame, destination: str
) -> RasterSet:
    """Write each zone's yearly mean rasters to ``<zone_id>/<year>.tif``, with NoData outside the zone."""
    _quarantine_invalid(parse_zones(zones, layout), destination)
    zone_set = ZoneSet.on(zones, layout)
    cover = Cover.of(tiles, zone_set)
    yearly_means = average_tiles(
        cover.touched(tiles).withColumn("year", F.year("ts")), ["year"]
    )
    pieces = zone_set.per_zone(clip_to_shapes(yearly_means, cover, layout, ["year"]))
    named_pieces = pieces.withColumn(
        "name", F.format_string("%d/%d.tif", "zone_id", "year")
    )
    return RasterSet.materialize(write_geotiffs(named_pieces, True, destination))
