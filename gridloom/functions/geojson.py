"""Column expressions for parsing, validating and projecting GeoJSON polygons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridloom.functions.columns import first_failed_check
from gridloom.functions.crs import LON_LAT, transform

_GEOMETRY_ARRAY_SCHEMA = (
    "array<struct<type: string, coordinates: array<array<array<double>>>>>"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_valid_lon_lat(lon: str, lat: str) -> str:
    """Return a SQL predicate that checks longitude and latitude are in range. It is false for null and NaN."""
    return f"(abs({lon}) <= 180 AND abs({lat}) <= 90) IS TRUE"


def parse_geometry(json_col: str) -> Column:
    """Parse a column into ``type`` and polygon ``coordinates``, or null unless it holds exactly one JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the text is wrapped
    in a JSON array and accepted only if the second element is the appended sentinel. The sentinel is a hash of
    the text, so the text itself cannot contain it.
    """
    sentinel = F.md5(json_col)
    parsed = F.from_json(
        F.format_string('[%s,{"type":"%s"}]', json_col, sentinel),
        _GEOMETRY_ARRAY_SCHEMA,
        _STRICT_JSON_OPTIONS,
    )
    return F.transform(
        F.array(parsed),
        lambda pair: F.when(F.get(pair, 1)["type"] == sentinel, F.get(pair, 0)),
    )[0]


def polygon_validation_error(geometry_col: str) -> Column:
    """Return the reason a parsed geometry is not a valid longitude/latitude polygon, or null if it is valid."""
    rings = f"{geometry_col}.coordinates"
    is_valid_position = f"forall(at, number -> abs(number) < double('inf')) AND {is_valid_lon_lat('get(at, 0)', 'get(at, 1)')}"
    return first_failed_check(
        malformed=f"{geometry_col} IS NOT NULL",
        not_polygon=f"{geometry_col}.type = 'Polygon'",
        no_ring=f"size({rings}) > 0",
        short_ring=f"forall({rings}, ring -> size(ring) >= 4)",
        bad_position=f"forall(flatten({rings}), at -> {is_valid_position})",
        open_ring=f"forall({rings}, ring -> slice(get(ring, 0), 1, 2) = slice(get(ring, size(ring) - 1), 1, 2))",
    )


def project_rings(rings: Column, epsg: int) -> Column:
    """Project longitude/latitude rings to ``x, y`` vertices in the given CRS. Edges are not densified."""

    def project_vertex(position: Column) -> Column:
        x, y = transform(position[0], position[1], LON_LAT, epsg)
        return F.struct(x.alias("x"), y.alias("y"))

    return F.transform(rings, lambda ring: F.transform(ring, project_vertex))
