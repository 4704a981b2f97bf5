import json
import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridloom.functions.cell_types import CELL_TYPES, convert_array, convert_value
from gridloom.functions.colors import VEGETATION_RAMP, ColorRamp
from gridloom.functions.columns import to_aliased_columns
from gridloom.functions.crs import (
    SUPPORTED_CODES,
    parse_epsg,
    get_projection,
    transform,
)
from gridloom.functions.paths import (
    output_stem,
    tile_address,
    time_from_path,
    unique_name,
    parse_uri,
)
from gridloom.functions.times import z_index
from gridloom.operators.conversions import (
    convert_rasters,
    override_nodata,
    with_data_totals,
)
from gridloom.operators.documents import build_series_documents
from tests.support.made_up import make_df


def evaluate_formula(spark, data_type, values, column_fn):
    result_df = make_df(
        spark, f"place int, value {data_type}", enumerate(values)
    ).select("place", column_fn(F.col("value")))
    return [
        value for _, value in sorted(result_df.collect(), key=lambda row: row.place)
    ]


def assert_formula_results(spark, data_type, cases, column_fn):
    assert evaluate_formula(spark, data_type, cases, column_fn) == list(cases.values())


@pytest.mark.parametrize(
    ("epsg", "lon", "lat", "x", "y"),
    [
        (3857, 18.949578, 69.653506, 2109457.374, 10956866.008),
        (3857, 180, 90, 20037508.343, 20037508.343),
        (5070, -96, 23, 0, 0),
        (5070, -75.164838, 39.937263, 1750564.419, 2072618.000),
        (32631, 0, 0, 166021.443, 0),
        (32631, 3, 84, 500000, 9328093.831),
        (32731, 3, -80, 500000, 1118414.184),
        (3035, 5, 50, 3962799.45, 2999718.85),
        (3395, 180, 84, 20037508.34, 18764656.23),
        (6933, 180, 86, 17367530.45, 7324184.56),
        (3031, 0, -60, 0, 3333134.03),
        (2154, 3, 46.5, 700000, 6600000),
    ],
)
def test_transform_matches_reference_coordinates(epsg, lon, lat, x, y):
    assert transform(float(lon), float(lat), 4326, epsg) == pytest.approx(
        (x, y), abs=0.01
    )


def sample_coords_near_origin(epsg):
    projection = get_projection(epsg)
    latitude = -40 if epsg in (3577, 3112, 6932, 3031) else 50
    return getattr(projection, "lon0", 0) + np.linspace(
        -8, 8, 9
    ), latitude + np.linspace(-25, 25, 9)


def test_every_crs_round_trips_within_one_millimetre():
    for epsg in SUPPORTED_CODES:
        coords = sample_coords_near_origin(epsg)
        np.testing.assert_allclose(
            transform(*transform(*coords, 4326, epsg), epsg, 4326),
            coords,
            rtol=0,
            atol=1e-8,
        )


@pytest.mark.parametrize("epsg", [3857, 5070, 32614, 2154, 3035, 3413, 6933, 3395])
def test_column_transform_matches_array_transform(spark, epsg):
    lon, lat = sample_coords_near_origin(epsg)
    points_df = make_df(spark, "lon double, lat double", zip(lon, lat)).orderBy("lon")
    projected = points_df.select(
        *transform(F.col("lon"), F.col("lat"), 4326, epsg)
    ).collect()
    np.testing.assert_allclose(
        np.transpose(projected), transform(lon, lat, 4326, epsg), rtol=0, atol=1e-5
    )


def test_parse_epsg_rejects_unsupported_crs():
    assert parse_epsg("epsg:5070") == parse_epsg(5070) == 5070
    for text in ("EPSG:27700", "mercator"):
        with pytest.raises(ValueError):
            parse_epsg(text)


def test_time_from_path_uses_first_match_only(spark):
    cases = {
        "a/3IMERG.20120229/b.3IMERG.20130101.tif": datetime(2012, 2, 29, 12),
        "3IMERG.2012.3IMERG.201210171": datetime(2012, 10, 17, 12),
        "3IMERG.20130229/3IMERG.20130101": None,
        "3IMERG.20121301": None,
        "3imerg.20120101": None,
        "3IMERG.٢٠١٢٠١٠١": None,
        "2012.01.01.tif": None,
    }
    assert_formula_results(spark, "string", cases, time_from_path)


def test_output_stem_is_derived_from_basename(spark):
    cases = {
        "x/2011.01.02.3IMERG.20129999.tif": "d-3IMERG.20129999",
        "x/a.12011.01.023.tif": "d-3IMERG.20110102",
        "3IMERG.20120101/a.tif": None,
    }
    assert_formula_results(spark, "string", cases, lambda path: output_stem(path, "d"))


def test_unique_names_are_distinct_short_and_not_hidden(spark):
    names = evaluate_formula(
        spark,
        "string",
        ["a/_x.tif", "b/_x.tif", "a/..", "a/", "a/" + "é" * 900],
        unique_name,
    )
    assert len(set(names)) == 5 and all(
        name.isascii() and len(name) < 200 and name[0] not in "._" for name in names
    )


def test_parse_uri_splits_without_percent_decoding(spark):
    cases = {
        "s3://b/a%20b/c?d#e": ("s3", "b", "a%20b/c?d#e"),
        "file:///x://y": ("file", "", "x://y"),
        "hdfs://host": ("hdfs", "host", ""),
        "://a//b\n": ("", "a", "/b\n"),
        "/plain/path": (None, None, "/plain/path"),
    }
    assert_formula_results(
        spark,
        "string",
        cases,
        lambda path: F.struct(*to_aliased_columns(parse_uri(path))),
    )


def test_tile_address_parses_only_valid_xyz_paths(spark):
    cases = {
        "t/0/0/0.tif": (0, 0, 0),
        "t/9/02/3/000000000000001.tif": (2, 3, 1),
        "t/30/1073741823/0.tif": (30, 2**30 - 1, 0),
        **dict.fromkeys(
            [
                "t/2/4/0.tif",
                "t/31/0/0.tif",
                "t/2/1/1.TIF",
                "2/1/1.tif",
                "t/3/99999999999/1.tif",
                "t/1/0/0.tif\n",
            ]
        ),
    }
    assert_formula_results(spark, "string", cases, tile_address)


def test_series_documents_sort_by_time_keep_nulls_and_ignore_session_time_zone(spark):
    ts_in_dst_gap = datetime(2012, 9, 30, 2, 30)
    rows = [(1, ts_in_dst_gap, 4), (1, datetime(2012, 1, 1, 0, 0, 0, 120400), None)]
    series_df = build_series_documents(
        make_df(spark, "id int, ts timestamp_ntz, v int", rows),
        "id",
        "ts",
        "m",
        {"raw": "v"},
    )
    first_ts = "2012-01-01T00:00:00.120Z"
    last_ts = "2012-09-30T02:30:00.000Z"
    *summary, doc = series_df.first()
    assert summary == [1, "raw", 2, first_ts, last_ts, 4]
    assert json.loads(doc) == [
        {
            "model": "m",
            "data": [{"time": first_ts, "raw": None}, {"time": last_ts, "raw": 4}],
        }
    ]


def test_z_index_interleaves_column_row_and_day(spark):
    cases = {
        (1, 0, -(2**20)): 1,
        (0, 3, -(2**20)): 0o22,
        (0, 0, 1): 2**62 + 4,
        (2**21 - 1, 2**21 - 1, 2**20 - 1): 2**63 - 1,
    }
    assert_formula_results(
        spark, "array<int>", cases, lambda key: z_index(key[0], key[1], key[2])
    )


def test_color_ramp_uses_inclusive_upper_bounds(spark):
    cases = {
        -3.0: "ffffe5ff",
        0.0: "ffffe5ff",
        0.1: "f7fcb9ff",
        0.71: "004529ff",
        1.0: "004529ff",
        1.01: "00000000",
        None: "00000000",
    }
    assert_formula_results(spark, "double", cases, VEGETATION_RAMP.color_of)
    palette_indices = VEGETATION_RAMP.classify(np.array(list(cases), float))
    assert [VEGETATION_RAMP.palette[index] for index in palette_indices] == list(
        cases.values()
    )


@pytest.mark.parametrize("text", ["", "1:fff", "1:ffffffff;0:00000000", "x:ffffffff"])
def test_invalid_color_ramp_raises(text):
    with pytest.raises(ValueError):
        ColorRamp.parse(text)


@pytest.mark.parametrize("cell_type", CELL_TYPES)
def test_column_conversion_matches_array_conversion(spark, cell_type):
    values = [
        0.0,
        -0.9,
        -1.0,
        255.9,
        256.0,
        -32768.9,
        65535.5,
        2.0**31,
        2.0**32 - 0.5,
        0.1,
        1e300,
        math.inf,
        math.nan,
    ]
    converted = evaluate_formula(
        spark, "double", values, lambda value: convert_value(value, cell_type)
    )
    np.testing.assert_array_equal(
        np.array(converted, float), convert_array(np.array(values), cell_type)
    )


def test_convert_rasters_reports_lossy_conversions(spark):
    raster_df = make_df(
        spark,
        "id int, nodata double, v array<double>",
        [(1, 7.0, [7.0, math.nan, -0.5, 0.1, 300.0, 2.0])],
    )
    rows = sorted(
        convert_rasters(raster_df, [], ["uint8", "float32", "float64"]).collect()
    )
    assert rows == [
        ("float32", [None, None, -0.5, float(np.float32(0.1)), 300, 2], 0, 1),
        ("float64", [None, None, -0.5, 0.1, 300, 2], 0, 0),
        ("uint8", [None, None, 0, 0, None, 2], 1, 2),
    ]


@pytest.mark.parametrize(
    ("override", "expected"), [(None, [2, 2]), (0, [3, 3]), (0.5, [4, 3])]
)
def test_nodata_override_respects_cell_type(spark, override, expected):
    rows = [
        (cell_type, 5.0, [0.0, 1.0, 5.0, 5.0]) for cell_type in ("float32", "int16")
    ]
    rasters_df = override_nodata(
        make_df(spark, "cell_type string, nodata double, v array<double>", rows),
        override,
    )
    assert [
        row.n
        for row in with_data_totals(rasters_df, "n", "total")
        .orderBy("cell_type")
        .collect()
    ] == expected
