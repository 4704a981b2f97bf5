"""Closed-form map projections (Snyder 1987, *Map Projections: A Working Manual*; Karney 2011).

The formulas are non-iterative, so they work both on Spark columns, where they stay inside generated code, and on
NumPy arrays inside a task. ``forward`` takes longitude and latitude in degrees; ``inverse`` returns them.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# The GRS80 ellipsoid. WGS84 differs from it by a tenth of a millimetre.
EARTH_RADIUS = 6378137.0
_FLATTENING = 1 / 298.257222101
_E2 = _FLATTENING * (2 - _FLATTENING)
_E = math.sqrt(_E2)

MERCATOR_MAX_LAT = 85.0511287798


def get_math_module(value):
    """Return ``pyspark.sql.functions`` for a Column and NumPy otherwise. Both use the same function names."""
    return F if isinstance(value, Column) else np


def clamp(value, low: float, high: float):
    if isinstance(value, Column):
        return F.when(value < low, low).when(value > high, high).otherwise(value)
    return np.clip(value, low, high)


def wrap_longitude(lon, central_lon: float):
    """Wrap a longitude to within 180 degrees of ``central_lon``."""
    return lon - 360 * get_math_module(lon).rint((lon - central_lon) / 360)


def _parallel_radius(phi: float) -> float:
    return math.cos(phi) / math.sqrt(1 - _E2 * math.sin(phi) ** 2)


def _isometric_latitude(phi):
    xp = get_math_module(phi)
    return xp.asinh(xp.tan(phi)) - _E * xp.atanh(_E * xp.sin(phi))


def _zone_area(phi):
    """Return twice the area between the equator and a latitude, per radian of longitude on a unit ellipsoid."""
    xp = get_math_module(phi)
    sin_phi = xp.sin(phi)
    return (1 - _E2) * (
        sin_phi / (1 - _E2 * sin_phi * sin_phi) + xp.atanh(_E * sin_phi) / _E
    )


def _meridian_arc(phi: np.ndarray) -> np.ndarray:
    nodes, weights = np.polynomial.legendre.leggauss(24)
    node_lats = np.multiply.outer(phi, (nodes + 1) / 2)
    return (1 - _E2) * phi / 2 * ((1 - _E2 * np.sin(node_lats) ** 2) ** -1.5 @ weights)


def _fit_sine_series(source: np.ndarray, target: np.ndarray) -> list[float]:
    """Fit ``c`` in ``target = source + sum(c[k] * sin(2k * source))``. Four terms are accurate to a few micrometres."""
    terms = np.sin(np.multiply.outer(source, [2, 4, 6, 8]))
    return np.linalg.lstsq(terms, target - source)[0].tolist()


def _apply_sine_series(angle, coefficients: list[float]):
    xp = get_math_module(angle)
    return angle + sum(c * xp.sin(2 * k * angle) for k, c in enumerate(coefficients, 1))


# Auxiliary latitudes are cheap to compute from the geodetic latitude. The inverse conversions are fitted from samples.
_POLE_AREA = float(_zone_area(math.pi / 2))
_MEAN_RADIUS = float(_meridian_arc(np.array(math.pi / 2))) / (math.pi / 2)
_GEODETIC_LATS = np.linspace(0.02, 1.5, 64)
_CONFORMAL_LATS = np.atan(np.sinh(_isometric_latitude(_GEODETIC_LATS)))
_RECTIFYING_LATS = _meridian_arc(_GEODETIC_LATS) / _MEAN_RADIUS
_AUTHALIC_TO_GEODETIC = _fit_sine_series(
    np.asin(_zone_area(_GEODETIC_LATS) / _POLE_AREA), _GEODETIC_LATS
)
_CONFORMAL_TO_GEODETIC = _fit_sine_series(_CONFORMAL_LATS, _GEODETIC_LATS)
_CONFORMAL_TO_RECTIFYING = _fit_sine_series(_CONFORMAL_LATS, _RECTIFYING_LATS)
_RECTIFYING_TO_CONFORMAL = _fit_sine_series(_RECTIFYING_LATS, _CONFORMAL_LATS)


def _latitude_from_isometric(psi):
    xp = get_math_module(psi)
    return _apply_sine_series(xp.atan(xp.sinh(psi)), _CONFORMAL_TO_GEODETIC)


def _latitude_from_area_fraction(fraction):
    return _apply_sine_series(
        get_math_module(fraction).asin(fraction), _AUTHALIC_TO_GEODETIC
    )


class Projection:
    """Base class for map projections.

    ``periodic`` is true if longitudes 360 degrees apart project to the same position.
    ``has_poles`` is true if a pole projects to a single point.
    """

    periodic = has_poles = False


class LonLat(Projection):
    def forward(self, lon, lat):
        return lon, lat

    def inverse(self, x, y):
        return x, y


class WebMercator(Projection):
    def forward(self, lon, lat):
        xp = get_math_module(lon)
        phi = xp.radians(clamp(lat, -MERCATOR_MAX_LAT, MERCATOR_MAX_LAT))
        return EARTH_RADIUS * xp.radians(lon), EARTH_RADIUS * xp.log(
            xp.tan(math.pi / 4 + phi / 2)
        )

    def inverse(self, x, y):
        xp = get_math_module(x)
        return xp.degrees(x / EARTH_RADIUS), xp.degrees(
            2 * xp.atan(xp.exp(y / EARTH_RADIUS)) - math.pi / 2
        )


class _Ellipsoidal(Projection):
    """Scales and translates a subclass's unit projection so that ``lon0, lat0`` maps to ``east, north``."""

    def __init__(
        self,
        lon0: float,
        lat0: float,
        east: float = 0.0,
        north: float = 0.0,
        scale: float = 1.0,
    ):
        self.lon0 = lon0
        self.radius = EARTH_RADIUS * scale
        self.east = east
        self.north = north - self.radius * float(
            self._project(0.0, math.radians(lat0), np)[1]
        )

    def forward(self, lon, lat):
        xp = get_math_module(lon)
        lon = wrap_longitude(lon, self.lon0) if self.periodic else lon
        x, y = self._project(xp.radians(lon - self.lon0), xp.radians(lat), xp)
        return self.east + self.radius * x, self.north + self.radius * y

    def inverse(self, x, y):
        xp = get_math_module(x)
        lam, phi = self._unproject(
            (x - self.east) / self.radius, (y - self.north) / self.radius, xp
        )
        return self.lon0 + xp.degrees(lam), xp.degrees(phi)


class Mercator(_Ellipsoidal):
    def _project(self, lam, phi, xp):
        max_phi = math.radians(MERCATOR_MAX_LAT)
        return lam, _isometric_latitude(clamp(phi, -max_phi, max_phi))

    def _unproject(self, x, y, xp):
        return x, _latitude_from_isometric(y)


class CylindricalEqualArea(_Ellipsoidal):
    def __init__(self, parallel: float):
        self.stretch = _parallel_radius(math.radians(parallel))
        super().__init__(0.0, 0.0)

    def _project(self, lam, phi, xp):
        return self.stretch * lam, _zone_area(phi) / (2 * self.stretch)

    def _unproject(self, x, y, xp):
        return x / self.stretch, _latitude_from_area_fraction(
            y * (2 * self.stretch / _POLE_AREA)
        )


class TransverseMercator(_Ellipsoidal):
    periodic = has_poles = True

    @staticmethod
    def _bend(xi, eta, coefficients, xp):
        return (
            xi
            + sum(
                c * xp.sin(2 * k * xi) * xp.cosh(2 * k * eta)
                for k, c in enumerate(coefficients, 1)
            ),
            eta
            + sum(
                c * xp.cos(2 * k * xi) * xp.sinh(2 * k * eta)
                for k, c in enumerate(coefficients, 1)
            ),
        )

    def _project(self, lam, phi, xp):
        psi = _isometric_latitude(phi)
        spherical_coords = xp.atan2(xp.sinh(psi), xp.cos(lam)), xp.atanh(
            xp.sin(lam) / xp.cosh(psi)
        )
        xi, eta = self._bend(*spherical_coords, _CONFORMAL_TO_RECTIFYING, xp)
        return _MEAN_RADIUS * eta, _MEAN_RADIUS * xi

    def _unproject(self, x, y, xp):
        xi, eta = self._bend(
            y / _MEAN_RADIUS, x / _MEAN_RADIUS, _RECTIFYING_TO_CONFORMAL, xp
        )
        conformal_lat = xp.atan2(xp.sin(xi), xp.hypot(xp.sinh(eta), xp.cos(xi)))
        return xp.atan2(xp.sinh(eta), xp.cos(xi)), _apply_sine_series(
            conformal_lat, _CONFORMAL_TO_GEODETIC
        )


class _Conic(_Ellipsoidal):
    """Base class for conic projections. The cone constant ``n`` is the fraction of a circle that each parallel spans."""

    periodic = True
    n: float

    def _project(self, lam, phi, xp):
        rho = self._distance(phi, xp)
        return rho * xp.sin(self.n * lam), -rho * xp.cos(self.n * lam)

    def _unproject(self, x, y, xp):
        sign = math.copysign(1.0, self.n)
        return xp.atan2(sign * x, -sign * y) / self.n, self._latitude(
            sign * xp.hypot(x, y), xp
        )


class Albers(_Conic):
    def __init__(self, parallels: tuple[float, float], *origin: float):
        radii = [_parallel_radius(math.radians(lat)) for lat in parallels]
        areas = [float(_zone_area(math.radians(lat))) for lat in parallels]
        self.n = (radii[0] ** 2 - radii[1] ** 2) / (areas[1] - areas[0])
        self.c = radii[0] ** 2 + self.n * areas[0]
        super().__init__(*origin)

    def _distance(self, phi, xp):
        return xp.sqrt(self.c - self.n * _zone_area(phi)) / self.n

    def _latitude(self, rho, xp):
        return _latitude_from_area_fraction(
            (self.c - (rho * self.n) ** 2) / (self.n * _POLE_AREA)
        )


class LambertConformal(_Conic):
    def __init__(self, parallels: tuple[float, float], *origin: float):
        radii = [_parallel_radius(math.radians(lat)) for lat in parallels]
        psi = [float(_isometric_latitude(math.radians(lat))) for lat in parallels]
        self.n = math.log(radii[0] / radii[1]) / (psi[1] - psi[0])
        self.equator = radii[0] * math.exp(self.n * psi[0]) / self.n
        super().__init__(*origin)

    def _distance(self, phi, xp):
        return self.equator * xp.exp(-self.n * _isometric_latitude(phi))

    def _latitude(self, rho, xp):
        return _apply_sine_series(
            math.pi / 2 - 2 * xp.atan((rho / self.equator) ** (1 / self.n)),
            _CONFORMAL_TO_GEODETIC,
        )


class PolarStereographic(LambertConformal):
    """The polar limiting case of the Lambert conformal conic (``abs(n) == 1``), true to scale at one parallel."""

    has_poles = True

    def __init__(self, parallel: float, lon0: float):
        phi = math.radians(parallel)
        self.n = math.copysign(1.0, parallel)
        self.equator = (
            _parallel_radius(phi)
            * math.exp(self.n * float(_isometric_latitude(phi)))
            / self.n
        )
        _Conic.__init__(self, lon0, 90 * self.n)


class LambertAzimuthal(_Ellipsoidal):
    periodic = has_poles = True

    def __init__(self, lon0: float, lat0: float, *offset: float):
        phi = math.radians(lat0)
        self.sin0 = float(_zone_area(phi)) / _POLE_AREA
        self.cos0 = math.sqrt(max(0.0, 1 - self.sin0**2))
        authalic_radius = math.sqrt(_POLE_AREA / 2)
        self.scale_x = (
            authalic_radius if abs(lat0) == 90 else _parallel_radius(phi) / self.cos0
        )
        self.scale_y = authalic_radius**2 / self.scale_x
        super().__init__(lon0, lat0, *offset)

    def _project(self, lam, phi, xp):
        sin_beta = clamp(_zone_area(phi) / _POLE_AREA, -1.0, 1.0)
        cos_beta = xp.sqrt(1 - sin_beta**2)
        scale_factor = (
            (1 + self.sin0 * sin_beta + self.cos0 * cos_beta * xp.cos(lam)) / 2
        ) ** -0.5
        north = self.cos0 * sin_beta - self.sin0 * cos_beta * xp.cos(lam)
        return (
            self.scale_x * scale_factor * cos_beta * xp.sin(lam),
            self.scale_y * scale_factor * north,
        )

    def _unproject(self, x, y, xp):
        x, y = x / self.scale_x, y / self.scale_y
        rho_squared = x**2 + y**2
        cos_c = 1 - rho_squared / 2
        cos_half_c = xp.sqrt(1 - rho_squared / 4)
        lam = xp.atan2(x * cos_half_c, self.cos0 * cos_c - self.sin0 * y * cos_half_c)
        return lam, _latitude_from_area_fraction(
            clamp(self.sin0 * cos_c + self.cos0 * y * cos_half_c, -1.0, 1.0)
        )
