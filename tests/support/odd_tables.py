"""A small synthetic dataset that covers every input table and consists mostly of edge cases."""

import math
from dataclasses import replace
from datetime import datetime, timedelta

import numpy as np
import pyarrow.parquet as pq

from gridloom.functions.cell_types import CELL_TYPES
from gridloom.sources.datasets import SCHEMAS, table_path
from tests.support.images import Raster, encode_tiff
from tests.support.made_up import (
    make_arrow_table,
    make_file_rows,
    make_random_raster,
    noon_on_day,
    make_matrix_with_nodata,
    polygon,
    rectangle,
    make_tile_rows,
)

ONE_DEGREE_GRID = {"epsg": 4326, "cell_w": 1.0, "cell_h": 1.0}
IMAGERY_GRID = {"cell_w": 30.0, "cell_h": 30.0}

# Column and row index of the rain tile whose north-west corner is at longitude 0, latitude 0.
CENTRE_TILE_INDEX = 1250


def _make_unreadable_files(prefix, raster, suffix=".tif"):
    valid_tiff = encode_tiff(raster)
    contents = {
        "empty": b"",
        "text": b"<html>not found</html>",
        "cut": valid_tiff[:-1],
        "corrupt": valid_tiff[:-6] + b"broken",
        "packed": encode_tiff(raster, changed={259: (3, [5])}),
        "adrift": encode_tiff(raster, changed={33922: None}),
    }
    return {f"{prefix}{name}{suffix}": content for name, content in contents.items()}


def _make_raw_rain_files():
    def make_raster(seed, xmin, ymax, shape=(1, 9, 14), **kwargs):
        return make_random_raster(
            shape, seed=seed, xmin=xmin, ymax=ymax, **ONE_DEGREE_GRID, **kwargs
        )

    return {
        "s3://b/3IMERG.20120131.2011.05.06.tif": make_raster(
            1, -5.0, 4.0, nodata=-9999.9
        ),
        "s3://b/é b/2012.01.31.tif": encode_tiff(
            make_raster(2, -2.0, 7.0, nodata=math.nan), order=">", tile=16
        ),
        "no scheme/x2012.02.01motif": make_raster(3, -3.0, 3.0),
        "://3IMERG.20121399.tif": make_raster(4, -3.0, 3.0),
        "file:///two.3IMERG.20120101.tif": make_raster(5, -3.0, 3.0, (2, 5, 5)),
        "s3://b/pole.3IMERG.20120101.tif": make_raster(6, 173.0, 90.0),
        "s3://b/sliver.3IMERG.20120101.tif": make_raster(7, -193.0, -85.0, (1, 5, 14)),
        "s3://b/beyond.3IMERG.20120101.tif": make_raster(8, 180.0, 10.0),
        "s3://b/3IMERG.20120101/undated.tif": make_raster(9, 0.0, 0.0),
        "s3://b/3IMERG.20120101.TIF": make_raster(9, 0.0, 0.0),
        "s3://b/metres.3IMERG.20120101.tif": make_random_raster((1, 2, 2)),
        "s3://bucket-only": b"",
        **_make_unreadable_files("s3://b/3IMERG.20120101.", make_raster(9, 0.0, 0.0)),
    }


def _make_rain_files():
    def make_raster(seed, xmin, ymax, cell_size=2000.0, shape=(1, 11, 13), **kwargs):
        return make_random_raster(
            shape,
            seed=seed,
            xmin=xmin,
            ymax=ymax,
            cell_w=cell_size,
            cell_h=cell_size,
            **kwargs,
        )

    extreme_raster = make_raster(1, -8000.0, 4000.0)
    extreme_raster.stored[0, 3, :7] = [-0.5, -1, 0, 65535.5, 65536, math.nan, 1e9]
    return {
        "d/3IMERG.20120101.b.tif": extreme_raster,
        "d/3IMERG.20120101.B.TiFF": make_raster(2, -1500.0, 500.0, nodata=-9999),
        "d/3IMERG.20120101.é.tif": make_raster(
            3, -9000.0, 9000.0, 4000.0, nodata=math.nan
        ),
        "d/3IMERG.20120101.z.tif": make_raster(4, -9000.0, 9000.0, shape=(1, 1, 1)),
        "d/3IMERG.19991231/3IMERG.20120101.tif": make_raster(
            5, 470_000.0, -470_000.0, shape=(1, 8, 800)
        ),
        "d/3IMERG.20120102.blank.tif": replace(
            make_raster(6, 0.0, 0.0), stored=np.full((1, 3, 3), np.nan, "f4")
        ),
        "d/3IMERG.20120230/3IMERG.20120101.tif": extreme_raster,
        "d/3IMERG.20120101.tif.bak": extreme_raster,
        "d/3IMERG.20120101.two.tif": make_raster(7, 0.0, 0.0, 10.0, (2, 2, 2)),
        "d/3IMERG.20120101.degrees.tif": make_random_raster(
            (1, 2, 2), **ONE_DEGREE_GRID
        ),
        **_make_unreadable_files("d/3IMERG.20140101.", make_raster(8, -9e6, 9e6, 1.0)),
    }


def _make_band_files():
    def make_scene(name, seed, cell_type="uint16", **georef):
        qa_band = np.random.default_rng(seed).choice(
            [0, 1, 0x4000, 0x8000, 0x2000, 0xA001], (1, 9, 12)
        )
        return {
            f"{name}_B4.TIF": make_random_raster(
                (1, 9, 12), cell_type, seed, nodata=0, **IMAGERY_GRID, **georef
            ),
            f"{name}_B5.TIF": make_random_raster(
                (1, 9, 12), "uint8", seed + 50, **IMAGERY_GRID, **georef
            ),
            f"{name}_BQA.TIF": Raster(
                qa_band.astype("uint16"), nodata=0xA001, **IMAGERY_GRID, **georef
            ),
        }

    files = (
        make_scene("s/a", 1, xmin=-100.0, ymax=100.0)
        | make_scene("s/a_B4.TIF/again", 2)
        | make_scene("", 3, "int32", xmin=9e5)
    )
    files |= (
        make_scene("s/utm", 4, epsg=32633)
        | make_scene("s/float", 5, "float32")
        | make_scene("s/moved", 6)
        | make_scene("s/short", 7)
    )
    files["s/moved_BQA.TIF"] = replace(files["s/moved_BQA.TIF"], cell_h=31.0)
    files["s/short_B5.tif"], files["s/a_B3.TIF"], files["s/other_B3.TIF"] = (
        files.pop("s/short_B5.TIF"),
        b"",
        b"",
    )
    for path, content in _make_unreadable_files(
        "s/", files["s/a_B4.TIF"], "_B4.TIF"
    ).items():
        files |= make_scene(path.removesuffix("_B4.TIF"), 8) | {path: content}
    return files


def _make_two_band_scene(shape, seed, **georef):
    scene = make_random_raster(
        shape, "int32", seed, nodata=-(2**31), **{**IMAGERY_GRID, **georef}
    )
    scene.stored[:2, 0, :4] = [[0, -7, -3, 9], [0, 7, 9, 11]]
    return scene


def _make_scene_files():
    base_scene = _make_two_band_scene((2, 9, 9), 4, xmin=5e5)
    return {
        "m/a.tif": _make_two_band_scene((2, 9, 12), 1, xmin=-100.0, ymax=100.0),
        "m/B.TIFF": encode_tiff(
            _make_two_band_scene((3, 5, 7), 2, cell_w=60.0, cell_h=45.0), planar=True
        ),
        "m/copy/a.tif": _make_two_band_scene((2, 9, 12), 1, xmin=-100.0, ymax=100.0),
        "m/negative.tif": replace(base_scene, stored=-abs(base_scene.stored)),
        "m/blank.tif": Raster(
            np.zeros((2, 3, 3), "int32"), xmin=-7e6, nodata=0, **IMAGERY_GRID
        ),
        "m/utm.tif": _make_two_band_scene((2, 4, 4), 3, epsg=32633, cell_w=1.0),
        "m/single.tif": make_random_raster((1, 4, 4), "int32", cell_w=1.0),
        "m/a.tfw": _make_two_band_scene((2, 4, 4), 3),
        **_make_unreadable_files("m/", _make_two_band_scene((2, 4, 4), 3, cell_w=1.0)),
    }


def _make_tile_files():
    tile = _make_two_band_scene((2, 256, 256), 1)
    return {
        **dict.fromkeys(
            [
                "t/0/0/0.tif",
                "t/3/07/1.tif",
                "u/3/7/1.tif",
                "t/3/8/1.tif",
                "t/31/0/0.tif",
                "t/1/0/0.TIF",
            ],
            tile,
        ),
        "t/30/5/5.tif": Raster(np.zeros((3, 256, 256), "int32"), nodata=0),
        "t/2/0/0.tif": _make_two_band_scene((2, 255, 256), 2),
        "t/2/0/1.tif": make_random_raster((1, 256, 256), "int32"),
        **_make_unreadable_files("t/", tile, "/2/1/1.tif"),
    }


def _make_map_sheets():
    grids = [
        (4326, -100.0, 40.0, 1 / 128),
        (3857, -11_132_000.0, 4_866_250.0, 1000.0),
        (5070, -338_500.0, 1_894_000.0, 1000.0),
    ]
    sheets = []
    for seed, cell_type in enumerate(CELL_TYPES * 2):
        epsg, xmin, ymax, cell_size = grids[seed % 3]
        shape = 1 + seed % 4, *[(1, 1), (13, 9), (1, 17), (8, 12), (6, 1)][seed % 5]
        georef = {
            "xmin": xmin + seed * cell_size / 4,
            "ymax": ymax,
            "cell_w": cell_size * (1 + seed // 8),
            "cell_h": cell_size,
        }
        sheets.append(
            make_random_raster(
                shape, cell_type, seed, nodata=[0, None][seed % 2], epsg=epsg, **georef
            )
        )
        sheets[-1].stored[0, 0, 0] = {
            "u": np.iinfo("u1").max,
            "i": -9999,
            "f": math.nan,
        }[sheets[-1].stored.dtype.kind]
    return [
        *sheets,
        sheets[1],
        replace(sheets[3], epsg=32615),
        replace(sheets[8], stored=0 * sheets[8].stored),
    ]


def _make_archive_files():
    items = '<Item name="é">a &lt; b=c</Item><Item name="B"></Item><Item name="a"> x </Item>'
    metadata_xml = f"<GDALMetadata>{items}</GDALMetadata>"
    wide_raster = Raster(
        np.full((2, 3, 1030), 2**32 - 1, "uint32"),
        5070,
        ymax=2e6,
        nodata=math.nan,
        xml=metadata_xml,
    )
    files = {
        f"a/{i}/sheet.tif": encode_tiff(sheet, "<>"[i % 2])
        for i, sheet in enumerate(_make_map_sheets())
    }
    return {**files, "a/wide": wide_raster, **_make_unreadable_files("a/", wide_raster)}


def _make_source_rasters():
    for i, sheet in enumerate(
        [*_make_map_sheets(), replace(_make_map_sheets()[1], epsg=None)]
    ):
        grid = (
            sheet.epsg,
            sheet.xmin,
            sheet.ymax,
            sheet.cell_w,
            sheet.cell_h,
            sheet.width,
            sheet.height,
        )
        cells = sheet.stored[0].ravel().astype(float)
        yield 5 - i, (
            "Set" if i == 4 else "set"
        ), *grid, sheet.stored.dtype.name, sheet.nodata, cells


def _make_rain_tiles():
    days = [-1, *range(7), 9, 10, 31, 59, 60, 364, 365, 366, 370]
    rows = []
    for day in days:
        cells = make_matrix_with_nodata(
            (32, 48), day + 1, high=25 if day % 2 else 250, gaps=0.05
        )
        cells[:16, :16] *= np.nan if day in (-1, 4, 370) else 1
        rows += make_tile_rows(
            cells,
            16,
            noon_on_day(day),
            (CENTRE_TILE_INDEX - 3, CENTRE_TILE_INDEX - 1),
            missing=[(day % 3, 1)] * (day > 5),
        )
    extremes = [
        (0, 0, 65535),
        (2499, 2499, 0),
        (CENTRE_TILE_INDEX, CENTRE_TILE_INDEX, None),
        (CENTRE_TILE_INDEX + 1, CENTRE_TILE_INDEX, 0),
    ]
    return rows + [
        (noon_on_day(day), col, row, [value] * 256)
        for col, row, value in extremes
        for day in (0, 40, 70)
    ]


def _make_rain_updates():
    cells = [[value, None] * 128 for value in range(5)]
    tile_key = noon_on_day(0), CENTRE_TILE_INDEX - 1, CENTRE_TILE_INDEX
    return [
        *[(3, noon_on_day(9), *tile_key, cells[0])] * 2,
        (4, noon_on_day(9), *tile_key, cells[1]),
        (9, noon_on_day(8), *tile_key, cells[2]),
        (-1, noon_on_day(9), noon_on_day(500), 0, 2499, cells[3]),
        (5, noon_on_day(9), noon_on_day(8), *tile_key[1:], [None] * 256),
        *(
            (10 + i, noon_on_day(99), *tile_key, invalid_cells)
            for i, invalid_cells in enumerate(
                [None, [], [1] * 257, [-1] * 256, [65536] * 256]
            )
        ),
        *(
            (20 + i, noon_on_day(99), *key, cells[4])
            for i, key in enumerate([(None, 1, 1), (noon_on_day(0), None, 1)])
        ),
        *(
            (30 + i, noon_on_day(99), noon_on_day(0), *position, cells[4])
            for i, position in enumerate([(2500, 0), (0, -1)])
        ),
    ]


def _make_band_tiles():
    rng, rows = np.random.default_rng(0), []
    acquisition_times = [
        noon_on_day(3),
        noon_on_day(3) + timedelta(microseconds=1),
        noon_on_day(35),
        datetime(2012, 12, 31, 23, 59),
        datetime(2013, 1, 1),
    ]
    for ts in acquisition_times:
        cloud_mask = rng.random((16, 32)) < 0.3
        bands = {
            band: np.maximum(rng.normal(3000 + 3000 * cloud_mask, 1500) // 500 * 500, 0)
            for band in ("B4", "B5", "b4")
        }
        bands["BQA"] = np.where(
            cloud_mask, rng.choice([0x8000, 0x2001], cloud_mask.shape), 0x4000
        )
        for band, cells in bands.items():
            masked_cells = np.where(rng.random(cloud_mask.shape) < 0.05, np.nan, cells)
            missing = [(0, 0)] * (
                (ts, band)
                in ((acquisition_times[2], "B5"), (acquisition_times[4], "BQA"))
            )
            rows += [
                (ts, band, *tile)
                for _, *tile in make_tile_rows(
                    masked_cells,
                    16,
                    ts,
                    (4 * CENTRE_TILE_INDEX - 5, 4 * CENTRE_TILE_INDEX),
                    missing,
                )
            ]
    return rows + rows[:3]


def _make_query_points():
    points = [
        (0, 0),
        (-0.1, -0.1),
        (-0.1, -0.1),
        (-0.4, 0.1),
        (0.2, -0.01),
        (180, 90),
        (-180, -90),
        (50, 50),
        (-179.6, 85.02),
    ]
    points += [(None, 0), (0, math.nan), (180.01, 0), (0, -math.inf)]
    return [(i - 2, *point) for i, point in enumerate(points)] + [(-2, 0, 0)]


def _make_query_zones():
    star_ring = [
        (
            -0.2 + (0.1 + n % 2 * 0.08) * math.cos(n / 100),
            (0.1 + n % 2 * 0.08) * math.sin(n / 100),
        )
        for n in range(628)
    ]
    geometries = [
        *[polygon(rectangle(-0.3, -0.1, 0.2, 0.1), rectangle(-0.2, -0.05, -0.1, 0.05))]
        * 2,
        polygon(rectangle(-180, -90, 180, 90)),
        polygon([(-0.4, -0.13), (0.01, 0.12), (0.01, -0.11), (-0.4, 0.1)]),
        polygon(star_ring),
        polygon(rectangle(0.01, -0.1, 0.1, -0.01)),
        polygon(rectangle(0.15, -0.1, 0.2, -0.01)),
        polygon(rectangle(-0.002, -0.002, -0.001, -0.001)),
        polygon(rectangle(50, 50, 51, 51)),
        polygon([(0, 0)] * 3),
        *(
            None,
            "",
            "{",
            polygon(rectangle(0, 0, 1, 91)),
            polygon([(0, 0), (1, 1)]),
            '{"type": "Point"}',
        ),
    ]
    return [*enumerate(geometries, -1), (3, geometries[4])]


def write_edge_case_tables(folder):
    builders = (
        *(
            _make_raw_rain_files,
            _make_rain_files,
            _make_band_files,
            _make_scene_files,
            _make_tile_files,
            _make_archive_files,
        ),
        *(
            _make_source_rasters,
            _make_rain_tiles,
            _make_rain_updates,
            _make_band_tiles,
            _make_query_points,
            _make_query_zones,
        ),
    )
    for name, build in zip(SCHEMAS, builders, strict=True):
        rows = make_file_rows(build()) if name.endswith("_files") else build()
        pq.write_table(
            make_arrow_table(name, rows), table_path(folder, name), row_group_size=7
        )
    return folder
