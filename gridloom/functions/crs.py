"""Coordinate reference systems (CRS) by EPSG code, and transforms between them via longitude and latitude.

No datum shift is applied, so only systems whose datum agrees with WGS84 within a metre or two are supported.
"""

from __future__ import annotations

import re

from gridloom.functions.projections import (
    Albers,
    CylindricalEqualArea,
    LambertAzimuthal,
    LambertConformal,
    LonLat,
    Mercator,
    PolarStereographic,
    TransverseMercator,
    WebMercator,
)

LON_LAT = 4326
WEB_MERCATOR = 3857
US_ALBERS = 5070
STANDARD_CODES = (LON_LAT, WEB_MERCATOR, US_ALBERS)

# Longitude and latitude on WGS84, NAD83, ETRS89, GDA94, GDA2020, NZGD2000, SIRGAS 2000 and JGD2011.
GEOGRAPHIC_CODES = (4326, 4269, 4258, 4283, 7844, 4167, 4674, 6668)

# UTM series as (base code, valid zones, false northing). A zone's EPSG code is the base code plus the zone number.
_UTM_SERIES = (
    (32600, range(1, 61), 0),  # WGS84, north
    (32700, range(1, 61), 10_000_000),  # WGS84, south
    (26900, range(1, 24), 0),  # NAD83
    (25800, range(28, 38), 0),  # ETRS89
    (28300, range(48, 59), 10_000_000),  # GDA94
    (7800, range(46, 60), 10_000_000),  # GDA2020
    (31954, range(11, 23), 0),  # SIRGAS 2000, north
    (31960, range(17, 26), 10_000_000),  # SIRGAS 2000, south
)

# Published parameters: standard parallels (if any), then central meridian, latitude of origin, false easting,
# false northing and scale factor.
_PROJECTED = {
    3857: (WebMercator,),
    3395: (Mercator, 0, 0),  # World Mercator
    6933: (CylindricalEqualArea, 30),  # EASE-Grid 2.0, global
    5070: (Albers, (29.5, 45.5), -96, 23),  # contiguous United States
    6350: (Albers, (29.5, 45.5), -96, 23),  # contiguous United States, NAD83(2011)
    3310: (Albers, (34, 40.5), -120, 0, 0, -4_000_000),  # California
    3338: (Albers, (55, 65), -154, 50),  # Alaska
    3005: (Albers, (50, 58.5), -126, 45, 1_000_000, 0),  # British Columbia
    3577: (Albers, (-18, -36), 132, 0),  # Australia
    2154: (LambertConformal, (49, 44), 3, 46.5, 700_000, 6_600_000),  # France
    3034: (LambertConformal, (35, 65), 10, 52, 4_000_000, 2_800_000),  # Europe
    3978: (LambertConformal, (49, 77), -95, 49),  # Canada
    3112: (LambertConformal, (-18, -36), 134, 0),  # Australia
    2193: (TransverseMercator, 173, 0, 1_600_000, 10_000_000, 0.9996),  # New Zealand
    2157: (TransverseMercator, -8, 53.5, 600_000, 750_000, 0.99982),  # Ireland
    2180: (TransverseMercator, 19, 0, 500_000, -5_300_000, 0.9993),  # Poland
    3006: (TransverseMercator, 15, 0, 500_000, 0, 0.9996),  # Sweden
    3067: (TransverseMercator, 27, 0, 500_000, 0, 0.9996),  # Finland
    3035: (LambertAzimuthal, 10, 52, 4_321_000, 3_210_000),  # Europe
    6931: (LambertAzimuthal, 0, 90),  # EASE-Grid 2.0, north
    6932: (LambertAzimuthal, 0, -90),  # EASE-Grid 2.0, south
    3413: (PolarStereographic, 70, -45),  # Arctic sea ice
    3995: (PolarStereographic, 71, 0),  # Arctic
    3031: (PolarStereographic, -71, 0),  # Antarctic
}

_DEFINITIONS = {
    **{code: (LonLat,) for code in GEOGRAPHIC_CODES},
    **{
        base_code
        + zone: (TransverseMercator, 6 * zone - 183, 0, 500_000, false_northing, 0.9996)
        for base_code, zones, false_northing in _UTM_SERIES
        for zone in zones
    },
    **_PROJECTED,
}
SUPPORTED_CODES = tuple(sorted(_DEFINITIONS))

_projection_cache: dict = {}


def get_projection(epsg: int):
    """Return the cached projection for an EPSG code."""
    if epsg not in _projection_cache:
        if epsg not in _DEFINITIONS:
            raise ValueError(f"EPSG:{epsg} is not a supported coordinate system")
        projection_cls, *parameters = _DEFINITIONS[epsg]
        _projection_cache[epsg] = projection_cls(*parameters)
    return _projection_cache[epsg]


def is_geographic(epsg: int) -> bool:
    """Return whether a code, supported or not, is a geographic CRS. Assumes all of 4000-4999 are, as most are."""
    return epsg in GEOGRAPHIC_CODES or 4000 <= epsg < 5000


def parse_epsg(text: str | int) -> int:
    """Parse an EPSG code given as ``EPSG:3857`` or ``3857`` and check that it is supported."""
    match = re.fullmatch(r"(?:EPSG:)?([0-9]+)", str(text), re.IGNORECASE)
    if not match:
        raise ValueError(
            f"expected a coordinate system such as EPSG:3857, not {text!r}"
        )
    get_projection(int(match[1]))
    return int(match[1])


def transform(x, y, source_epsg: int, target_epsg: int):
    """Transform coordinates, given as two columns or two arrays, from one CRS to another."""
    if source_epsg == target_epsg:
        return x, y
    return get_projection(target_epsg).forward(
        *get_projection(source_epsg).inverse(x, y)
    )
