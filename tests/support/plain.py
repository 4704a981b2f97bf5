"""Brute-force reference implementations: textbook formulas on in-memory rasters, independent of the library."""

import math
import re
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np

from tests.support.images import Raster

EARTH_RADIUS = 6378137.0
MERCATOR_HALF_EXTENT = math.pi * EARTH_RADIUS
_E2 = 2 / 298.257222101 - 1 / 298.257222101**2
_E = math.sqrt(_E2)

# NDVI colour ramp for the upper bounds 0, 0.1 ... 0.7 and 1.
_NDVI_COLORS = "ffffe5ff f7fcb9ff d9f0a3ff addd8eff 78c679ff 41ab5dff 238443ff 006837ff 004529ff".split()


def _q(phi):
    s = np.sin(phi)
    return (1 - _E2) * (
        s / (1 - _E2 * s * s) - np.log((1 - _E * s) / (1 + _E * s)) / (2 * _E)
    )


def _m2(phi):
    return math.cos(phi) ** 2 / (1 - _E2 * math.sin(phi) ** 2)


_P1, _P2 = math.radians(29.5), math.radians(45.5)
_N = (_m2(_P1) - _m2(_P2)) / (_q(_P2) - _q(_P1))
_C = _m2(_P1) + _N * _q(_P1)
_RHO0 = EARTH_RADIUS * math.sqrt(_C - _N * _q(math.radians(23))) / _N


# UTM zone 14N. Transverse Mercator is computed as the meridian arc length at a complex isometric latitude.
_WGS84_E2 = 2 / 298.257223563 - 1 / 298.257223563**2
_WGS84_E = math.sqrt(_WGS84_E2)


def _isometric_latitude(phi):
    return np.arctanh(np.sin(phi)) - _WGS84_E * np.arctanh(_WGS84_E * np.sin(phi))


def _from_isometric_latitude(psi):
    sin_phi = np.tanh(psi)
    for _ in range(7):
        sin_phi = np.tanh(psi + _WGS84_E * np.arctanh(_WGS84_E * sin_phi))
    return np.arcsin(sin_phi)


def _meridian_arc_derivative(phi):
    return (
        0.9996
        * EARTH_RADIUS
        * (1 - _WGS84_E2)
        / np.sqrt(1 - _WGS84_E2 * np.sin(phi) ** 2) ** 3
    )


def _meridian_arc(phi):
    nodes = zip(*np.polynomial.legendre.leggauss(8))
    return (
        phi
        / 2
        * sum(
            weight * _meridian_arc_derivative(phi * (node + 1) / 2)
            for node, weight in nodes
        )
    )


def _to_utm(lon, lat):
    z = _meridian_arc(
        _from_isometric_latitude(
            _isometric_latitude(np.radians(lat)) + 1j * np.radians(lon + 99)
        )
    )
    return 500_000 + z.imag, z.real


def _from_utm(x, y):
    z = y + 1j * (x - 500_000)
    phi = z / EARTH_RADIUS
    for _ in range(3):
        phi = phi + (z - _meridian_arc(phi)) / _meridian_arc_derivative(phi)
    return np.degrees(_isometric_latitude(phi).imag) - 99, np.degrees(
        _from_isometric_latitude(_isometric_latitude(phi).real)
    )


def _to_lon_lat(x, y, epsg):
    if epsg == 32614:
        return _from_utm(x, y)
    if epsg == 4326:
        return x, y
    if epsg == 3857:
        return np.degrees(x / EARTH_RADIUS), np.degrees(
            np.arctan(np.sinh(y / EARTH_RADIUS))
        )
    q = (_C - (np.hypot(x, _RHO0 - y) * _N / EARTH_RADIUS) ** 2) / _N
    phi = np.arcsin(q / 2)
    for _ in range(5):
        phi = phi + (q - _q(phi)) * (1 - _E2 * np.sin(phi) ** 2) ** 2 / (
            2 * (1 - _E2) * np.cos(phi)
        )
    return np.degrees(np.arctan2(x, _RHO0 - y) / _N) - 96, np.degrees(phi)


def project(x, y, source_epsg, target_epsg):
    if source_epsg == target_epsg:
        return x, y
    lon, lat = _to_lon_lat(x, y, source_epsg)
    if target_epsg == 4326:
        return lon, lat
    if target_epsg == 32614:
        return _to_utm(lon, lat)
    if target_epsg == 3857:
        return EARTH_RADIUS * np.radians(lon), EARTH_RADIUS * np.arcsinh(
            np.tan(np.radians(np.clip(lat, -85.0511287798, 85.0511287798)))
        )
    rho = EARTH_RADIUS * np.sqrt(_C - _N * _q(np.radians(lat))) / _N
    theta = _N * np.radians(lon + 96)
    return rho * np.sin(theta), _RHO0 - rho * np.cos(theta)


KERNELS = {
    "bilinear": lambda d: np.where(d < 1, 1 - d, 0),
    "cubic": lambda d: np.select(
        [d < 1, d < 2],
        [1.5 * d**3 - 2.5 * d**2 + 1, -0.5 * d**3 + 2.5 * d**2 - 4 * d + 2],
    ),
    "cubic_spline": lambda d: np.select(
        [d < 1, d < 2], [(3 * d**3 - 6 * d**2 + 4) / 6, (2 - d) ** 3 / 6]
    ),
    "lanczos": lambda d: np.where(d < 3, np.sinc(d) * np.sinc(d / 3), 0),
}


def _sample_cells(values, col, row):
    in_bounds = (
        (col >= 0) & (col < values.shape[2]) & (row >= 0) & (row < values.shape[1])
    )
    return (
        np.where(
            in_bounds,
            values[
                :,
                np.where(in_bounds, row, 0).astype(int),
                np.where(in_bounds, col, 0).astype(int),
            ],
            np.nan,
        ),
        in_bounds,
    )


def sample(raster, map_x, map_y, epsg, method):
    """Sample the raster at map coordinates and return the values and an in-bounds mask."""
    x, y = project(map_x, map_y, epsg, raster.epsg)
    pixel_x = (x - raster.xmin) / raster.cell_w
    pixel_y = (raster.ymax - y) / raster.cell_h
    values = raster.values
    nearest, in_bounds = _sample_cells(values, np.floor(pixel_x), np.floor(pixel_y))
    if method not in KERNELS:
        return nearest, in_bounds
    weighted_sum = total_weight = 0
    for col in (np.floor(pixel_x) + offset for offset in range(-3, 4)):
        for row in (np.floor(pixel_y) + offset for offset in range(-3, 4)):
            weight = KERNELS[method](abs(pixel_x - col - 0.5)) * KERNELS[method](
                abs(pixel_y - row - 0.5)
            )
            if weight.any():
                tap, _ = _sample_cells(values, col, row)
                weighted_sum = weighted_sum + weight * np.nan_to_num(tap)
                total_weight = total_weight + weight * ~np.isnan(tap)
    return (
        np.where(
            np.isnan(nearest) | (total_weight < 0.001),
            np.nan,
            weighted_sum / np.maximum(total_weight, 0.001),
        ),
        in_bounds,
    )


def _cell_centres(xmin, ymax, cell_w, cell_h, cols, rows):
    return np.meshgrid(
        xmin + (np.array(cols) + 0.5) * cell_w, ymax - (np.array(rows) + 0.5) * cell_h
    )


def compute_target_grid(raster, epsg, world=False):
    """Return the reprojected grid as ``(xmin, ymax, cell_size, width, height)``.

    If ``world`` is set, clip the extent to the world bounds first and return ``None`` if it becomes empty.
    """
    west, north = raster.xmin, raster.ymax
    east = west + raster.width * raster.cell_w
    south = north - raster.height * raster.cell_h
    if world:
        west = max(west, -180)
        south = max(south, -85.06)
        east = min(east, 180)
        north = min(north, 85.06)
        if west >= east or south >= north:
            return None
    x, y = np.meshgrid(np.linspace(west, east, 21), np.linspace(south, north, 21))
    edge_mask = np.pad(np.zeros((19, 19), bool), 1, constant_values=True)
    x, y = project(x[edge_mask], y[edge_mask], raster.epsg, epsg)
    cell_size = math.hypot(np.ptp(x), np.ptp(y)) / math.hypot(
        (east - west) / raster.cell_w, (north - south) / raster.cell_h
    )
    return (
        x.min(),
        y.max(),
        cell_size,
        *(max(1, math.floor(np.ptp(axis) / cell_size + 0.5)) for axis in (x, y)),
    )


def warp(raster, epsg, method="nearest", world=False):
    xmin, ymax, cell_size, width, height = compute_target_grid(raster, epsg, world)
    values, _ = sample(
        raster,
        *_cell_centres(xmin, ymax, cell_size, cell_size, range(width), range(height)),
        epsg,
        method,
    )
    if method in ("average", "mode"):
        source_centres = _cell_centres(
            raster.xmin,
            raster.ymax,
            raster.cell_w,
            raster.cell_h,
            range(raster.width),
            range(raster.height),
        )
        x, y = project(*source_centres, raster.epsg, epsg)
        values_by_target_cell = defaultdict(list)
        for (band, row, col), value in np.ndenumerate(raster.values):
            values_by_target_cell[
                band,
                math.floor((ymax - y[row, col]) / cell_size),
                math.floor((x[row, col] - xmin) / cell_size),
            ].append(value)
        for (band, row, col), source_values in values_by_target_cell.items():
            if 0 <= row < height and 0 <= col < width:
                data = sorted(value for value in source_values if value == value) or [
                    np.nan
                ]
                values[band, row, col] = (
                    sum(data) / len(data)
                    if method == "average"
                    else max(data, key=data.count)
                )
    return Raster(values, epsg, xmin, ymax, cell_size, cell_size)


def mosaic(rasters, epsg, xmin, ymax, cell_w, cell_h, method="bilinear", band=0):
    """Return ``{(x, y): [(raster_index, value), ...]}`` for every covered cell, omitting NoData from the lists."""
    cells = {}
    for raster_index, raster in enumerate(rasters):
        west, north, cell_size, width, height = compute_target_grid(raster, epsg)
        cols = range(
            int((west - xmin) // cell_w) - 2,
            int((west + (width + 1) * cell_size - xmin) // cell_w) + 3,
        )
        rows = range(
            int((ymax - north) // cell_h) - 2,
            int((ymax - north + (height + 1) * cell_size) // cell_h) + 3,
        )
        values, in_bounds = sample(
            raster, *_cell_centres(xmin, ymax, cell_w, cell_h, cols, rows), epsg, method
        )
        for (row, col), value in zip(
            np.argwhere(in_bounds).tolist(), values[band][in_bounds].tolist()
        ):
            cells.setdefault((cols[col], rows[row]), []).extend(
                [(raster_index, value)] if value == value else []
            )
    return cells


def enclosing_grid(rasters):
    aggregations = {"xmin": min, "ymax": max, "cell_w": min, "cell_h": min}
    return [
        agg((getattr(raster, name) for raster in rasters), default=1)
        for name, agg in aggregations.items()
    ]


def mosaic_daily_cells(dated_rasters, grid):
    """Mosaic ``(ts, raster)`` pairs into ``{(ts, x, y): value or None}``. Rasters listed first take precedence."""
    cells = {}
    for ts in {ts for ts, _ in dated_rasters}:
        daily_mosaic = mosaic(
            [raster for raster_ts, raster in dated_rasters if raster_ts == ts],
            3857,
            *grid,
        )
        cells.update(
            {
                (ts, *cell): samples[0][1] if samples else None
                for cell, samples in daily_mosaic.items()
            }
        )
    return cells


def group_values_by_tile(cells, tile_size):
    """Group non-null cell values by ``(ts, tile_col, tile_row)``."""
    tiles = defaultdict(list)
    for (ts, x, y), value in cells.items():
        tiles[ts, x // tile_size, y // tile_size].extend(
            [] if value is None else [value]
        )
    return tiles


def round_half_away_from_zero(value):
    return math.copysign(math.floor(abs(value) + 0.5), value)


def build_reference_pyramid(scenes):
    """Return ``{(zoom, tile_col, tile_row): [{(x, y): red}, {(x, y): nir}]}``, with tile-local coordinates."""
    min_cell_w = min((scene.cell_w for scene in scenes), default=math.inf)
    base_zoom = next(
        zoom
        for zoom in range(31)
        if 2 * MERCATOR_HALF_EXTENT / 256 / 2**zoom <= min_cell_w
    )
    cell_size = 2 * MERCATOR_HALF_EXTENT / 256 / 2**base_zoom
    tiles = defaultdict(lambda: [{}, {}])
    for band in (0, 1):
        band_mosaic = mosaic(
            scenes,
            3857,
            -MERCATOR_HALF_EXTENT,
            MERCATOR_HALF_EXTENT,
            cell_size,
            cell_size,
            band=band,
        )
        level = {
            cell: [round_half_away_from_zero(value) for _, value in samples[:1]]
            for cell, samples in band_mosaic.items()
        }
        for zoom in range(base_zoom, -1, -1):
            parent_level = defaultdict(list)
            for (x, y), base_values in level.items():
                tile = tiles[zoom, x // 256, y // 256]
                parent_level[x // 2, y // 2].extend(base_values)
                if base_values:
                    tile[band][x % 256, y % 256] = round_half_away_from_zero(
                        sum(base_values) / len(base_values)
                    )
            level = parent_level
    return dict(tiles)


def tile_array(bands):
    values = np.full((2, 256, 256), np.nan)
    for band, cells in enumerate(bands):
        for (x, y), value in cells.items():
            values[band, y, x] = value
    return values


def ndvi_colors(values):
    with np.errstate(all="ignore"):
        ndvi = np.where(
            values[0] + values[1] == 0,
            np.nan,
            (values[1] - values[0]) / (values[1] + values[0]),
        )
    return np.select(
        [ndvi <= bound for bound in (0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 1)],
        _NDVI_COLORS,
        "00000000",
    )


def color_counts(values):
    has_data = ~np.isnan(values[0])
    return (
        Counter(ndvi_colors(values[:, has_data]).tolist())
        + Counter({"00000000": int((~has_data).sum())})
    ).items()


def parse_path_timestamp(path):
    match = re.search(r"3IMERG\.([0-9]{4})([0-9]{2})([0-9]{2})", path)
    try:
        return match and datetime(*map(int, match.groups()), 12)
    except ValueError:
        return None


def count_and_sum(values):
    return int((~np.isnan(values)).sum()), float(np.nansum(values))


def points_in_polygon(rings, x, y):
    """Return a mask of the points inside the rings of ``(x, y)`` vertices, by ray casting east (even-odd rule)."""
    inside = np.zeros(np.shape(x), bool)
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
            if y1 != y2:
                inside ^= ((y1 <= y) != (y2 <= y)) & (
                    x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
                )
    return inside


def group_cells_by_day(tiles, tile_size):
    """Explode layer rows into ``{ts: {(x, y): value or None}}``."""
    cells_by_day = defaultdict(dict)
    for ts, col, row, values in tiles:
        cells_by_day[ts].update(
            {
                (
                    col * tile_size + i % tile_size,
                    row * tile_size + i // tile_size,
                ): value
                for i, value in enumerate(values)
            }
        )
    return cells_by_day


def _four_neighbours(x, y):
    return (x, y - 1), (x - 1, y), (x + 1, y), (x, y + 1)


def regions(tiles, tile_size, threshold):
    for ts, cells in group_cells_by_day(tiles, tile_size).items():
        unvisited = {
            cell
            for cell, value in cells.items()
            if value is not None and value >= threshold
        }
        while unvisited:
            region = [unvisited.pop()]
            for cell in region:
                neighbours = unvisited.intersection(_four_neighbours(*cell))
                unvisited -= neighbours
                region.extend(neighbours)
            values = [cells[cell] for cell in region]
            first_cell = min(region, key=lambda cell: cell[::-1])
            yield ts, *first_cell, len(region), sum(values), max(values), len(
                {(x // tile_size, y // tile_size) for x, y in region}
            )


def fill_nodata_gaps(tiles, tile_size):
    for ts, cells in group_cells_by_day(tiles, tile_size).items():
        nodata_cells, step = {cell for cell, value in cells.items() if value is None}, 0
        while True:
            neighbour_values = {
                cell: [
                    cells[neighbour]
                    for neighbour in _four_neighbours(*cell)
                    if cells.get(neighbour) is not None
                ]
                for cell in nodata_cells
            }
            fill_values, step = {
                cell: sum(values) / len(values)
                for cell, values in neighbour_values.items()
                if values
            }, step + 1
            if not fill_values:
                break
            yield from ((ts, *cell, value, step) for cell, value in fill_values.items())
            cells.update(fill_values)
            nodata_cells -= fill_values.keys()
        yield from ((ts, *cell, None, None) for cell in nodata_cells)
