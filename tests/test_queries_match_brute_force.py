"""Test queries that cannot be expressed in SQL against single-machine reference results on the same tables."""

import html
import json
import math
import re
import shutil
from collections import defaultdict
from dataclasses import replace
from functools import cache
from statistics import fmean

import numpy as np
import pyarrow.parquet as pq
import pytest

from gridloom.functions.kernels import RESAMPLING_METHODS
from gridloom.queries import (
    files,
    layers,
    places,
    places_sql,
    regridding,
    streams,
    vegetation,
    vegetation_sql,
)
from gridloom.sources.datasets import table_path
from tests.support import plain
from tests.support.frames import assert_rows, run_sql, read_table_rows
from tests.support.images import Raster, decode_tiff
from tests.support.made_up import make_arrow_table

SUPPORTED_EPSG_CODES = (4326, 3857, 5070)


@cache
def folder(data_dir, name):
    """Decode a file table into ``{path: raster}``, sorted by path. Unreadable files map to None."""
    rows = sorted(read_table_rows(data_dir, name), key=lambda row: row["path"].encode())
    return {row["path"]: decode_tiff(row["content"]) for row in rows}


def load_readable_tiffs(data_dir, name):
    rasters = folder(data_dir, name).items()
    return {
        path: raster
        for path, raster in rasters
        if raster and path.lower().endswith((".tif", ".tiff"))
    }


def load_valid_rain_rasters(data_dir):
    rasters = load_readable_tiffs(data_dir, "rain_files").items()
    return {
        path: raster
        for path, raster in rasters
        if plain.parse_path_timestamp(path)
        and len(raster.stored) == 1
        and raster.epsg == 3857
    }


def load_valid_scenes(data_dir):
    return {
        path: raster
        for path, raster in load_readable_tiffs(data_dir, "scene_files").items()
        if len(raster.stored) >= 2
    }


def tile_address(path, raster):
    match = re.search(r"/([0-9]+)/([0-9]+)/([0-9]+)\.tif\Z", path)
    if (
        match
        and raster
        and raster.stored.shape[1:] == (256, 256)
        and len(raster.stored) >= 2
    ):
        zoom, col, row = map(int, match.groups())
        if zoom <= 30 and max(col, row) < 2**zoom:
            return zoom, col, row
    return None


def expected_reprojected_rain(data_dir):
    """Yield ``(path, status, output stem, reprojected raster)``. The last two are None for invalid files."""
    for path, raster in folder(data_dir, "raw_rain_files").items():
        name = path.rsplit("/")[-1]
        date_match = re.search(r"3IMERG\.([0-9]{8})", name) or re.search(
            r"([0-9]{4})\.([0-9]{2})\.([0-9]{2})", name
        )
        if not path.endswith("tif"):
            continue
        if not date_match or not raster:
            yield path, "unreadable" if date_match else "no_date", None, None
        elif raster.epsg != 4326 or not plain.compute_target_grid(
            raster, 3857, world=True
        ):
            yield path, "outside" if raster.epsg == 4326 else "bad_crs", None, None
        else:
            yield path, "ok", f"rainfall-wm-3IMERG.{''.join(date_match.groups())}", plain.warp(
                raster, 3857, world=True
            )


def expected_masked_scenes(data_dir):
    """Yield ``(scene, status, masked cell count, masked raster)``. The last two are None for invalid scenes."""
    bands_by_scene = defaultdict(dict)
    for path, raster in folder(data_dir, "band_files").items():
        scene, _, suffix = path.rpartition("_")
        if suffix in ("B4.TIF", "B5.TIF", "BQA.TIF"):
            bands_by_scene[scene][suffix] = raster
    for scene, bands_by_suffix in sorted(bands_by_scene.items()):
        bands = [raster for _, raster in sorted(bands_by_suffix.items())]
        if len(bands) < 3:
            yield scene, "incomplete", None, None
        elif not all(
            band and len(band.stored) == 1 and band.stored.dtype.kind in "iu"
            for band in bands
        ):
            yield scene, "unreadable", None, None
        elif (
            len(
                {
                    (
                        band.epsg,
                        band.xmin,
                        band.ymax,
                        band.cell_w,
                        band.cell_h,
                        band.stored.shape,
                    )
                    for band in bands
                }
            )
            > 1
        ):
            yield scene, "grid_mismatch", None, None
        else:
            red, nir, qa = (band.values[0] for band in bands)
            cloud_mask = np.nan_to_num(qa).astype(int) & 0xA000 > 0
            yield scene, "ok", cloud_mask.sum(), replace(
                bands[0], stored=np.where(cloud_mask, np.nan, [red, nir]), nodata=None
            )


def load_source_rasters(data_dir):
    for row in sorted(
        read_table_rows(data_dir, "source_rasters"), key=lambda row: row["raster_id"]
    ):
        if row["epsg"] in SUPPORTED_EPSG_CODES:
            metadata = (
                row[name]
                for name in ("epsg", "xmin", "ymax", "cell_w", "cell_h", "nodata")
            )
            yield row, Raster(
                np.reshape(row["v"], (1, row["height"], row["width"])), *metadata
            )


def describe_raster(raster):
    return (
        raster.cell_w,
        raster.width,
        raster.height,
        *plain.count_and_sum(raster.values),
    )


def test_scan_raster_headers(spark, data_dir):
    def expected_header(raster):
        items = re.findall(r'<Item name="([^"]*)"[^>]*>([^<]*)<', raster.xml or "")
        grid = (
            raster.epsg,
            raster.xmin,
            raster.ymax,
            raster.cell_w,
            raster.cell_h,
            raster.width,
            raster.height,
        )
        tags = sorted(html.unescape(f"{name}={value}") for name, value in items)
        return *grid, len(raster.stored), raster.stored.dtype.name, raster.nodata, tags

    rasters = folder(data_dir, "archive_files").items()
    expected = [
        (path, True, *expected_header(raster)) if raster else (path, False)
        for path, raster in rasters
    ]
    assert_rows(files.scan_raster_headers(spark, data_dir), expected)


def test_scan_dated_rasters(spark, data_dir):
    expected = []
    for path, raster in load_valid_rain_rasters(data_dir).items():
        ts = plain.parse_path_timestamp(path)
        day = (ts - plain.parse_path_timestamp("3IMERG.20000101")).days
        for (_, y, x), value in np.ndenumerate(raster.values):
            centre = (
                raster.xmin + (x + 0.5) * raster.cell_w,
                raster.ymax - (y + 0.5) * raster.cell_h,
            )
            expected.append(
                (path, x, y, ts, day, *centre, value if value == value else None)
            )
    assert_rows(files.scan_dated_rasters(spark, data_dir), expected)


def test_scan_multiband(spark, data_dir):
    expected = []
    for path, raster in folder(data_dir, "archive_files").items():
        for band, values in enumerate(raster.values if raster else ()):
            valid_values = values[~np.isnan(values)]
            top_left_value = None if np.isnan(values[0, 0]) else values[0, 0]
            summary = (
                (
                    valid_values.min(),
                    valid_values.max(),
                    valid_values.sum(),
                    top_left_value,
                )
                if valid_values.size
                else ()
            )
            expected.append(
                (
                    path,
                    band,
                    valid_values.size,
                    values.size - valid_values.size,
                    *summary,
                )
            )
    assert_rows(files.scan_multiband(spark, data_dir), expected)


def test_reproject_rainfall_files(spark, data_dir):
    result = files.reproject_rainfall_files(spark, data_dir)
    expected = [
        (*row, *(describe_raster(raster) if raster else ()))
        for *row, raster in expected_reprojected_rain(data_dir)
    ]
    assert_rows(result.drop("name"), expected)
    stems_by_name = {
        row.name: row.stem for row in result.where("status = 'ok'").collect()
    }
    assert len(stems_by_name) == sum(row[1] == "ok" for row in expected)
    assert all(
        name.startswith(stem) and name.endswith(".tif")
        for name, stem in stems_by_name.items()
    )


def test_reproject_to_archive(spark, data_dir):
    def expected_result(raster):
        if raster and raster.epsg in SUPPORTED_EPSG_CODES:
            return "ok", *describe_raster(plain.warp(raster, 5070))
        return ("bad_crs" if raster else "unreadable",)

    rasters = folder(data_dir, "archive_files").items()
    expected = [
        (path, path.rsplit("/")[-1], *expected_result(raster))
        for path, raster in rasters
    ]
    assert_rows(files.reproject_to_archive(spark, data_dir), expected)


def test_archive_round_trip(spark, data_dir):
    expected = []
    for path, raster in folder(data_dir, "archive_files").items():
        if raster and raster.epsg in SUPPORTED_EPSG_CODES:
            xmin, ymax, _, width, height = plain.compute_target_grid(raster, 5070)
            preserved_metadata = (
                len(raster.stored),
                raster.stored.dtype.name,
                raster.nodata,
            )
            expected.append(
                (
                    path.rsplit("/")[-1],
                    5070,
                    xmin,
                    ymax,
                    width,
                    height,
                    *preserved_metadata,
                )
            )
    assert_rows(files.archive_contents(spark, data_dir), expected, atol=1e-4)


def test_reference_utm_projection_matches_published_coordinates():
    # The CN Tower (43°38'33.24"N 79°23'13.7"W) has easting 630084 and northing 4833438 in UTM zone 17. Shift it 18° west into zone 14.
    lon_lat = -(79 + 23 / 60 + 13.7 / 3600) - 18, 43 + 38 / 60 + 33.24 / 3600
    assert plain.project(*lon_lat, 4326, 32614) == pytest.approx(
        (630084, 4833438), abs=1
    )
    assert plain.project(
        *plain.project(*lon_lat, 4326, 32614), 32614, 4326
    ) == pytest.approx(lon_lat, abs=1e-10)


def test_reproject_to_utm(spark, data_dir):
    rasters = folder(data_dir, "archive_files")
    result = files.reproject_any_crs(spark, data_dir).collect()
    assert sorted(row.path for row in result) == sorted(rasters)
    for row in result:
        raster = rasters[row.path]
        assert (row.status == "unreadable") == (raster is None)
        if raster and raster.epsg in SUPPORTED_EPSG_CODES:
            warped = plain.warp(raster, 32614)
            assert (row.status, row.epsg) == ("ok", 32614)
            assert row[4:] == pytest.approx(
                (warped.xmin, warped.ymax, *describe_raster(warped)), rel=1e-9, abs=0.01
            )


def test_chunk_rasters(spark, data_dir):
    expected = []
    for path, raster in folder(data_dir, "archive_files").items():
        for y, x in (
            np.ndindex(-(-raster.height // 1024), -(-raster.width // 1024))
            if raster
            else ()
        ):
            chunk = raster.values[
                :, y * 1024 : (y + 1) * 1024, x * 1024 : (x + 1) * 1024
            ]
            origin = (
                raster.xmin + x * 1024 * raster.cell_w,
                raster.ymax - y * 1024 * raster.cell_h,
            )
            expected.append(
                (
                    path,
                    x,
                    y,
                    *origin,
                    chunk.shape[2],
                    chunk.shape[1],
                    *plain.count_and_sum(chunk),
                )
            )
    assert_rows(files.chunk_rasters(spark, data_dir), expected)


def expected_ingested_cells(rasters, grid=None):
    dated_rasters = [
        (plain.parse_path_timestamp(path), raster) for path, raster in rasters.items()
    ]
    return plain.mosaic_daily_cells(
        dated_rasters, grid or plain.enclosing_grid(rasters.values())
    )


def expected_ingested_tiles(rasters, tile_size, grid=None):
    return plain.group_values_by_tile(
        expected_ingested_cells(rasters, grid), tile_size
    ).items()


def summarize_values(values, *agg_funcs):
    return len(values), *(agg_func(values) for agg_func in agg_funcs if values)


def test_ingest_rainfall(spark, data_dir):
    expected = [
        (*key, *summarize_values(values, sum, min, max))
        for key, values in expected_ingested_tiles(
            load_valid_rain_rasters(data_dir), 512
        )
    ]
    assert_rows(files.ingest_rainfall(spark, data_dir), expected)


def test_ingest_rainfall_uint16(spark, data_dir):
    def truncate_to_uint16(raster):
        truncated = np.trunc(raster.values)
        return replace(
            raster,
            stored=np.where((truncated >= 0) & (truncated <= 65535), truncated, np.nan),
            nodata=None,
        )

    tiles = expected_ingested_tiles(
        {
            path: truncate_to_uint16(raster)
            for path, raster in load_valid_rain_rasters(data_dir).items()
        },
        1024,
    )
    expected = [
        (
            *key,
            *summarize_values([math.floor(value + 0.5) for value in values], sum, max),
        )
        for key, values in tiles
    ]
    assert_rows(files.ingest_rainfall_uint16(spark, data_dir), expected)


def test_ingested_layer_point_series_and_totals(spark, data_dir, tmp_path):
    rasters = load_valid_rain_rasters(data_dir)
    xmin, ymax, cell_w, cell_h = plain.enclosing_grid(rasters.values())
    cells = expected_ingested_cells(rasters)
    # The dataset's query points do not intersect this layer, so generate points on and next to its cells.
    point_cells = [
        (x + i % 3, y)
        for i, (_, x, y) in enumerate(sorted(cells)[:: 1 + len(cells) // 300])
    ]
    centres = (
        plain.project(xmin + (x + 0.5) * cell_w, ymax - (y + 0.5) * cell_h, 3857, 4326)
        for x, y in point_cells
    )
    points = make_arrow_table(
        "query_points", [(point_id, *centre) for point_id, centre in enumerate(centres)]
    )
    pq.write_table(points, table_path(str(tmp_path), "query_points"))
    shutil.copy(table_path(data_dir, "rain_files"), tmp_path)

    xmax = max(
        raster.xmin + raster.width * raster.cell_w for raster in rasters.values()
    )
    series = [
        (point_id, ts, cells.get((ts, x, y)))
        for ts, col, row in plain.group_values_by_tile(cells, 512)
        for point_id, (x, y) in enumerate(point_cells)
        if (x // 512, y // 512) == (col, row) and xmin + x * cell_w < xmax
    ]
    assert (
        sum(value is None for *_, value in series)
        > 10
        < sum(value is not None for *_, value in series)
    )
    assert_rows(files.ingested_point_series(spark, str(tmp_path)), series)

    valid_cells = {key: value for key, value in cells.items() if value is not None}
    exact = list(valid_cells.values())
    truncated = list(map(math.trunc, valid_cells.values()))
    totals = [
        (False, *summarize_values(exact, sum, fmean)),
        (True, *summarize_values(truncated, sum, fmean)),
    ]
    assert_rows(files.ingested_total_mean(spark, data_dir), totals)


def test_stream_ingest_rainfall(spark, data_dir):
    tiles = expected_ingested_tiles(
        load_valid_rain_rasters(data_dir), 512, (-2e7, 2e7, 2000, 2000)
    )
    expected = [(*key, *summarize_values(values, sum, max)) for key, values in tiles]
    assert_rows(streams.stream_ingest_rainfall(spark, data_dir), expected)


def test_rainfall_pipeline_end_to_end(spark, data_dir):
    reprojected = [
        (plain.parse_path_timestamp(stem), raster)
        for _, _, stem, raster in expected_reprojected_rain(data_dir)
        if raster
    ]
    dated_rasters = [
        (ts, raster) for ts, raster in reprojected if ts and len(raster.stored) == 1
    ]
    xmin, ymax, cell_w, cell_h = grid = plain.enclosing_grid(
        [raster for _, raster in dated_rasters]
    )
    monthly_values_by_cell = defaultdict(lambda: defaultdict(list))
    for (ts, *cell), value in plain.mosaic_daily_cells(dated_rasters, grid).items():
        if value is not None:
            monthly_values_by_cell[tuple(cell)][ts.date().replace(day=1)].append(value)
    cells = np.array(list(monthly_values_by_cell)).reshape(-1, 2)
    x = xmin + (cells[:, 0] + 0.5) * cell_w
    y = ymax - (cells[:, 1] + 0.5) * cell_h
    valid_zones_sql = f"SELECT DISTINCT * FROM query_zones JOIN ({places_sql.ZONE_ENVELOPES}) USING (zone_id) WHERE valid"
    means = defaultdict(list)
    for zone in run_sql(valid_zones_sql, data_dir).to_pylist():
        rings = [
            [plain.project(*vertex[:2], 4326, 3857) for vertex in ring]
            for ring in json.loads(zone["geojson"])["coordinates"]
        ]
        in_x_range = (x >= zone["xmin"]) & (x <= zone["xmax"])
        for cell in cells[in_x_range][
            plain.points_in_polygon(rings, x[in_x_range], y[in_x_range])
        ].tolist():
            for month, values in monthly_values_by_cell[tuple(cell)].items():
                means[zone["zone_id"], month].append(fmean(values))
    expected = [
        (*key, *summarize_values(values, fmean)) for key, values in means.items()
    ]
    assert_rows(files.raw_rainfall_to_zonal_series(spark, data_dir), expected)


def test_warp_grids(spark, data_dir):
    expected = [
        (row["raster_id"], epsg, *plain.compute_target_grid(raster, epsg))
        for row, raster in load_source_rasters(data_dir)
        for epsg in SUPPORTED_EPSG_CODES
    ]
    assert_rows(regridding.warp_grid(spark, data_dir), expected)


def expected_warped_cells(data_dir, epsg, method):
    for row, raster in load_source_rasters(data_dir):
        warped = plain.warp(raster, epsg, method)
        for (_, y, x), value in np.ndenumerate(warped.stored):
            yield warped, (row["raster_id"], x, y), value if value == value else None


@pytest.mark.parametrize("method", RESAMPLING_METHODS)
def test_resampling(spark, data_dir, method):
    expected = [
        (*key, value) for _, key, value in expected_warped_cells(data_dir, 5070, method)
    ]
    assert_rows(
        getattr(regridding, f"resample_{method}")(spark, data_dir),
        expected,
        rtol=0,
        atol=0.01,
    )


def test_reproject_to_lonlat(spark, data_dir):
    expected = [
        (
            raster_id,
            x,
            y,
            warped.xmin + (x + 0.5) * warped.cell_w,
            warped.ymax - (y + 0.5) * warped.cell_h,
            value,
        )
        for warped, (raster_id, x, y), value in expected_warped_cells(
            data_dir, 4326, "nearest"
        )
    ]
    assert_rows(regridding.reproject_to_lonlat(spark, data_dir), expected)


def test_equal_area_mosaic(spark, data_dir):
    datasets, expected = defaultdict(dict), []
    for row, raster in load_source_rasters(data_dir):
        datasets[row["data_name"]][row["raster_id"]] = raster
    for name, rasters_by_id in datasets.items():
        ids, cells = list(rasters_by_id), plain.mosaic(
            rasters_by_id.values(), 5070, -3e6, 4e6, 1000, 1000, "nearest"
        )
        expected += [
            (name, *cell, len(samples), ids[samples[0][0]], samples[0][1])
            for cell, samples in cells.items()
            if samples
        ]
    assert_rows(regridding.warp_mosaic(spark, data_dir), expected)


def rain_tiles(data_dir):
    return [
        (row["ts"], row["tile_col"], row["tile_row"], row["v"])
        for row in read_table_rows(data_dir, "rain_tiles")
    ]


def test_storm_regions(spark, data_dir):
    assert_rows(
        layers.storm_regions(spark, data_dir),
        plain.regions(rain_tiles(data_dir), 16, 100),
    )


def test_fill_nodata(spark, data_dir):
    assert_rows(
        layers.fill_nodata(spark, data_dir),
        plain.fill_nodata_gaps(rain_tiles(data_dir), 16),
    )


def test_summary_json(spark, data_dir):
    zonal_stats_sql = f"SELECT * FROM ({places_sql.ZONAL_MAX}) JOIN ({places_sql.ZONAL_MEAN}) USING (zone_id)"
    zones = run_sql(zonal_stats_sql, data_dir).to_pylist()
    result = places.summary_json(spark, data_dir)
    assert_rows(
        result.drop("doc"),
        [
            (zone["zone_id"], name, zone[f"{name}_v"])
            for zone in zones
            for name in ("max", "mean")
        ],
    )
    for row in result.collect():
        assert json.loads(row.doc) == [
            {"model": "rainfall", "data": {row.statistic: row.value}}
        ]


def test_series_json(spark, data_dir):
    sources = {
        ("point", "raw"): ("ts, v", places_sql.POINT_SERIES),
        ("point", "max"): ("month, max_v", places_sql.POINT_MONTHLY_MAX),
        ("point", "mean"): ("month, mean_v", places_sql.POINT_MONTHLY_MEAN),
        ("zone", "max"): ("month, max_v", places_sql.ZONAL_MONTHLY_MAX),
        ("zone", "mean"): ("month, mean_v", places_sql.ZONAL_MONTHLY_MEAN),
    }
    series = defaultdict(dict)
    for (kind, statistic), (columns, statement) in sources.items():
        for row in run_sql(
            f"SELECT {kind}_id, {columns} FROM ({statement}) ORDER BY ALL", data_dir
        ).to_pylist():
            place_id, time, value = row.values()
            series[kind, place_id, statistic][f"{time:%Y-%m-%dT%H:%M:%S}.000Z"] = value

    result = places.series_json(spark, data_dir)
    expected = []
    for key, entries in series.items():
        valid_values = [value for value in entries.values() if value is not None]
        expected.append(
            (
                *key,
                len(entries),
                min(entries),
                max(entries),
                sum(valid_values) if valid_values else None,
            )
        )
    assert_rows(result.drop("doc"), expected)
    for row in result.collect():
        (document,), entries = json.loads(row.doc), series[row[:3]]
        assert document.keys() == {"model", "data"} and document["model"] == "rainfall"
        assert [entry["time"] for entry in document["data"]] == list(entries)
        assert [entry[row.statistic] for entry in document["data"]] == pytest.approx(
            list(entries.values())
        )


def query_observations(data_dir, statement):
    table = run_sql(f"WITH {vegetation_sql.OBSERVATIONS} {statement}", data_dir)
    return np.column_stack([column.to_numpy() for column in table.columns]).astype(
        float
    )


def test_ndvi_breaks_approximate_quantiles(spark, data_dir):
    values = query_observations(
        data_dir, "SELECT ndvi FROM cells WHERE ndvi IS NOT NULL"
    ).ravel()
    breaks = sorted(vegetation.approx_ndvi_breaks(spark, data_dir).collect())
    assert [row[:2] for row in breaks] == [
        (break_index, len(values)) for break_index in range(1, 10)
    ]
    for break_index, _, bound in breaks:
        assert bound in values
        assert (values < bound).mean() <= break_index / 9 + 0.001 and (
            values <= bound
        ).mean() >= break_index / 9 - 0.001
    assert breaks[-1].bound == values.max()


def test_land_cover_centroids_converge_to_good_local_optimum(spark, data_dir):
    points = query_observations(
        data_dir,
        "SELECT red, nir FROM cells WHERE NOT cloudy AND red + nir IS NOT NULL",
    )
    clusters = sorted(vegetation.cluster_land_cover(spark, data_dir).collect())
    assert [
        row.cluster_id for row in sorted(clusters, key=lambda row: (row.nir, row.red))
    ] == list(range(5))

    def squared_distances(centroids):
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    distances = squared_distances(np.array([(row.red, row.nir) for row in clusters]))
    for row in clusters:
        in_cluster = distances.argmin(axis=1) == row.cluster_id
        assert (row.n_cells, row.sse) == (
            in_cluster.sum(),
            pytest.approx(distances[in_cluster, row.cluster_id].sum()),
        )
        assert math.dist(points[in_cluster].mean(axis=0), (row.red, row.nir)) <= 50
    for seed in range(3):
        centroids = np.random.default_rng(seed).choice(
            np.unique(points, axis=0), 5, replace=False
        )
        for _ in range(15):
            nearest = squared_distances(centroids).argmin(axis=1)
            centroids = np.array(
                [
                    points[nearest == cluster_id].mean(axis=0)
                    for cluster_id in np.unique(nearest)
                ]
            )
        assert (
            sum(row.sse for row in clusters)
            <= 1.1 * squared_distances(centroids).min(axis=1).sum()
        )


def test_cloud_classifier_matches_reference_log_loss_on_holdout(spark, data_dir):
    examples_sql = f"""
        SELECT ts, 16 * tile_col + unnest(range(256)) % 16 AS x, 16 * tile_row + unnest(range(256)) // 16 AS y,
               unnest(qa) & 40960 <> 0 AS cloudy, 1e0 AS one, unnest(red) / 1e4 AS r, unnest(nir) / 1e4 AS n
        FROM ({vegetation_sql.STACKED_BANDS})
    """
    cells = run_sql(
        f"SELECT * FROM ({examples_sql}) WHERE r + n IS NOT NULL ORDER BY ts, x, y",
        data_dir,
    ).to_pandas()
    train_df = cells[cells.ts < "2013"].dropna()
    holdout_df = cells[cells.ts >= "2013"]
    result = vegetation.cloud_classifier(spark, data_dir)
    assert_rows(result.drop("p_cloud"), holdout_df.itertuples(index=False))

    features = train_df[["one", "r", "n"]].to_numpy()
    labels = train_df.cloudy.to_numpy(float)
    weights = np.zeros(3)
    for _ in range(25):
        p = 1 / (1 + np.exp(-features @ weights))
        weights += np.linalg.lstsq(
            features.T * (p * (1 - p)) @ features, features.T @ (labels - p)
        )[0]
    labelled_df = holdout_df.dropna()

    def log_loss(p):
        return -np.log(
            np.where(labelled_df.cloudy.to_numpy(bool), p, 1 - p).clip(1e-15)
        ).mean()

    scores = (
        result.where("cloudy IS NOT NULL")
        .orderBy("ts", "x", "y")
        .toArrow()["p_cloud"]
        .to_numpy()
    )
    assert (
        log_loss(scores)
        <= log_loss(
            1 / (1 + np.exp(-labelled_df[["one", "r", "n"]].to_numpy() @ weights))
        )
        + 0.005
    )
