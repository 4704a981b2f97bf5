"""Polygons given as ``zone_id`` and ``geojson``. Each distinct polygon, a *shape*, is parsed and projected once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.columns import with_pushdown_barrier, to_aliased_columns
from gridloom.functions.geojson import (
    parse_geometry,
    polygon_validation_error,
    project_rings,
)
from gridloom.grid import TILE_KEY, Layout
from gridloom.operators.joins import JoinSide, skew_join, with_join_hint
from gridloom.operators.tasks import repartition_by
from gridloom.operators.tiles import TileBounds, filter_by_bounds
from gridloom.session import materialize_with_metrics

# A district is a square block of tiles about _DISTRICT_CELLS cells wide. A strip is a row of STRIP_DISTRICTS districts.
_DISTRICT_CELLS = 512
STRIP_DISTRICTS = 64


def _geojson_digest() -> Column:
    return F.expr("unhex(sha2(geojson, 256)) AS digest")


def _with_geometry(zones: DataFrame, layout: Layout) -> DataFrame:
    parsed = zones.withColumn(
        "geometry", with_pushdown_barrier(parse_geometry("geojson"))
    )
    validated = parsed.withColumn("reason", polygon_validation_error("geometry"))
    rings = F.when(
        F.isnull("reason"), project_rings(F.col("geometry.coordinates"), layout.epsg)
    )
    envelope = [
        f"array_{agg}(flatten(rings).{axis}) AS {axis}{agg}"
        for agg in ("min", "max")
        for axis in "xy"
    ]
    tile_bounds = {
        "col_min": layout.tile_of(layout.x_at(F.col("xmin"))),
        "row_min": layout.tile_of(layout.y_at(F.col("ymax"))),
        "col_max": layout.tile_of(layout.x_at(F.col("xmax"))),
        "row_max": layout.tile_of(layout.y_at(F.col("ymin"))),
    }
    return (
        validated.withColumn("rings", rings)
        .selectExpr("* EXCEPT (geometry)", *envelope)
        .withColumns(tile_bounds)
    )


def parse_zones(zones: DataFrame, layout: Layout) -> DataFrame:
    """Return one row per zone with its projected ``rings``, their envelope and its tile bounds.

    An invalid zone has a rejection ``reason`` instead.
    """
    return _with_geometry(zones.select("zone_id", "geojson").distinct(), layout)


@dataclass(frozen=True)
class ZoneSet:
    """Valid zones, projected for one layout. Zones with identical GeoJSON text share a ``shape``: their lowest id."""

    layout: Layout
    zones: DataFrame
    shapes: DataFrame
    measured: dict

    @classmethod
    def on(cls, zones: DataFrame, layout: Layout) -> ZoneSet:
        distinct_shapes = zones.groupBy("geojson").agg(
            F.expr("min(zone_id) AS shape"), F.expr("count(*) AS copies")
        )
        shapes, metrics = materialize_with_metrics(
            _with_geometry(distinct_shapes, layout).select(
                "shape", _geojson_digest(), "copies", "rings", *TileBounds._fields
            ),
            n_shapes="count(rings)",
            n_zones="coalesce(sum(copies), 0)",
            most_copies="coalesce(max(if(rings IS NULL, 0, copies)), 0)",
            **{name: f"{name[-3:]}({name})" for name in TileBounds._fields},
        )
        return cls(layout, zones, shapes.filter("rings IS NOT NULL"), metrics)

    @property
    def n_shapes(self) -> int:
        return self.measured["n_shapes"]

    @property
    def bounds(self) -> TileBounds:
        return TileBounds.of(self.measured)

    def per_zone(self, per_shape: DataFrame) -> DataFrame:
        """Map each shape's rows back to every zone that has that shape."""
        value_columns = [name for name in per_shape.columns if name != "shape"]
        max_copies = self.measured["most_copies"]
        if max_copies <= 1:
            return per_shape.select(F.col("shape").alias("zone_id"), *value_columns)
        zone_digests = self.zones.select("zone_id", _geojson_digest()).distinct()
        zone_to_shape = zone_digests.join(
            with_join_hint(self.shapes.select("digest", "shape"), self.n_shapes),
            "digest",
        ).drop("digest")
        join_side = JoinSide(
            zone_to_shape, self.measured["n_zones"], most_per_key=max_copies
        )
        return skew_join(per_shape, join_side, ["shape"]).select(
            "zone_id", *value_columns
        )

    @property
    def district_shift(self) -> int:
        """Number of bits to right-shift a tile index by to get its district index."""
        return max(0, (_DISTRICT_CELLS // self.layout.tile_size).bit_length() - 1)

    def by_strip(self, tiles: DataFrame) -> DataFrame:
        """Return one row per shape and non-empty strip, with the shape's bounds clipped to the stored tiles.

        ``stored`` is a bitmask of the strip's districts that contain a tile. This spreads a very large polygon across
        many tasks with few copies of its rings, and does little work in areas that the layer does not cover.
        """
        row_shift = self.district_shift
        col_shift = self.district_shift + STRIP_DISTRICTS.bit_length() - 1
        strip_keys = {
            "strip_col": f"tile_col >> {col_shift}",
            "strip_row": f"tile_row >> {row_shift}",
        }
        stored_strips = filter_by_bounds(tiles, self.bounds).groupBy(
            *to_aliased_columns(strip_keys)
        )
        stored_strips = stored_strips.agg(
            F.expr(
                f"bit_or(shiftleft(1L, pmod(tile_col >> {row_shift}, {STRIP_DISTRICTS}))) AS stored"
            ),
            F.struct(*to_aliased_columns(TileBounds.measures())).alias("bounds"),
        )
        n_strips = TileBounds(
            *(
                (bound or 0) >> shift
                for bound, shift in zip(self.bounds, [col_shift, row_shift] * 2)
            )
        ).n_tiles
        shape_strips = (
            self.shapes.selectExpr(
                "*",
                f"explode(sequence(col_min >> {col_shift}, col_max >> {col_shift})) AS strip_col",
            )
            .selectExpr(
                "*",
                f"explode(sequence(row_min >> {row_shift}, row_max >> {row_shift})) AS strip_row",
            )
            .join(with_join_hint(stored_strips, n_strips), list(strip_keys))
            .selectExpr(
                "shape",
                "rings",
                "stored",
                *(
                    f"greatest({name}, bounds.{name}) AS {name}"
                    for name in ("col_min", "row_min")
                ),
                *(
                    f"least({name}, bounds.{name}) AS {name}"
                    for name in ("col_max", "row_max")
                ),
            )
        )
        return repartition_by(
            shape_strips.filter("col_min <= col_max AND row_min <= row_max"),
            ["shape", "col_min", "row_min"],
        )


def join_tiles_by_zone_bounds(tiles: DataFrame, zones: ZoneSet) -> DataFrame:
    """Join each zone to the unclipped tiles in its bounding box, including those that do not intersect the polygon."""
    positions = (
        zones.by_strip(tiles)
        .selectExpr("*", "explode(sequence(col_min, col_max)) AS tile_col")
        .filter(
            f"getbit(stored, pmod(tile_col >> {zones.district_shift}, {STRIP_DISTRICTS})) = 1"
        )
        .selectExpr(
            "shape", "tile_col", "explode(sequence(row_min, row_max)) AS tile_row"
        )
    )
    positions, metrics = materialize_with_metrics(positions, count="count(*)")
    join_side = JoinSide(positions, metrics["count"], most_per_key=zones.n_shapes)
    return zones.per_zone(
        skew_join(filter_by_bounds(tiles, zones.bounds), join_side, TILE_KEY)
    )
