"""Test terrain, class pyramids, pyramid refresh, zone maps and land cover against single-machine reference results."""

import math
import os
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest

from gridloom.grid import Layout
from gridloom.operators.terrain import TERRAIN_BANDS
from gridloom.plans.terrain import write_terrain
from gridloom.plans.zones import write_zone_maps
from gridloom.queries import places_sql, regridding, vegetation, vegetation_sql
from gridloom.sources.catalog import Catalog
from tests.support import plain
from tests.support.frames import assert_rows, run_sql
from tests.support.images import Raster
from tests.support.made_up import (
    read_folder_contents,
    make_df,
    make_random_raster,
    noon_on_day,
    make_matrix_with_nodata,
    polygon,
    rectangle,
    make_tile_rows,
    write_folder,
    read_written_rasters,
)
from tests.test_commands import TILE_KEY, write_parquet_folder
from tests.test_queries_match_brute_force import folder, load_source_rasters
from tests.test_regridding import make_source_rasters_df as sheet_frame

_NEIGHBOR_OFFSETS = [(dx, dy) for dy in (-1, 0, 1) for dx in (-1, 0, 1)]


def expected_terrain(rasters, grid):
    masked_rasters = [
        replace(raster, stored=np.where(raster.stored == -9999, np.nan, raster.stored))
        for raster in rasters
    ]
    elevations = {
        cell: samples[0][1]
        for cell, samples in plain.mosaic(
            masked_rasters, 5070, *grid, "nearest"
        ).items()
        if samples
    }
    for (x, y), elevation in elevations.items():
        nw, n, ne, w, _, e, sw, s, se = neighbors = [
            elevations.get((x + dx, y + dy)) for dx, dy in _NEIGHBOR_OFFSETS
        ]
        if None in neighbors:
            yield x, y, elevation
            continue
        dz_dx = (ne + 2 * e + se - nw - 2 * w - sw) / 8000
        dz_dy = (nw + 2 * n + ne - sw - 2 * s - se) / 8000
        aspect = (
            math.degrees(math.atan2(-dz_dx, -dz_dy)) % 360 if dz_dx or dz_dy else None
        )
        hillshade = (dz_dx / 2 - dz_dy / 2 + math.sqrt(0.5)) / math.hypot(
            dz_dx, dz_dy, 1
        )
        yield x, y, elevation, math.degrees(
            math.atan(math.hypot(dz_dx, dz_dy))
        ), aspect, max(hillshade, 0)


def test_terrain_maps_match_reference(spark, data_dir):
    rasters = [
        raster
        for row, raster in load_source_rasters(data_dir)
        if row["data_name"] == "elevation"
    ]
    assert_rows(
        regridding.terrain_maps(spark, data_dir),
        expected_terrain(rasters, (-3e6, 4e6, 1000, 1000)),
        atol=1e-6,
    )


def test_terrain_has_no_seams_between_rasters_or_tiles(spark, tmp_path):
    random_raster = make_random_raster(
        (1, 11, 14), "float64", nodata=-9999, epsg=5070, xmin=-5000.0, ymax=3000.0
    )
    steep_raster = replace(
        random_raster,
        stored=np.where(random_raster.stored > 0, 50 * random_raster.stored, -9999),
        nodata=None,
    )
    rasters = [steep_raster, Raster(np.full((1, 9, 9), 7.0), 5070, xmin=6000.0)]
    catalog = Catalog(spark, str(tmp_path))
    cells = write_terrain(
        sheet_frame(spark, rasters),
        Layout(5070, 0.0, 0.0, 1000.0, 1000.0, tile_size=4),
        catalog,
    )
    assert_rows(cells, expected_terrain(rasters, (0, 0, 1000, 1000)), atol=1e-6)
    stored_counts = [
        catalog.read(name).selectExpr("sum(size(array_compact(v)))").first()[0]
        for name in TERRAIN_BANDS
    ]
    assert stored_counts == list(
        cells.selectExpr(*(f"count({name})" for name in TERRAIN_BANDS)).first()
    )


def test_class_pyramids(spark, data_dir):
    datasets, expected = defaultdict(list), []
    for row, raster in load_source_rasters(data_dir):
        datasets[row["data_name"]] += [raster] * (raster.epsg == 3857)
    for name, rasters in filter(lambda item: item[1], datasets.items()):
        min_cell_w = min(raster.cell_w for raster in rasters) * (1 + 1e-9)
        base_zoom = next(
            zoom
            for zoom in range(31)
            if 2 * plain.MERCATOR_HALF_EXTENT / 256 / 2**zoom <= min_cell_w
        )
        cell_size = 2 * plain.MERCATOR_HALF_EXTENT / 256 / 2**base_zoom
        samples_by_cell = plain.mosaic(
            rasters,
            3857,
            -plain.MERCATOR_HALF_EXTENT,
            plain.MERCATOR_HALF_EXTENT,
            cell_size,
            cell_size,
            "nearest",
        )
        cells = {
            cell: samples[0][1] for cell, samples in samples_by_cell.items() if samples
        }
        for zoom in range(base_zoom, -1, -1):
            expected += [
                (name, zoom, x, y, x // 256, y // 256, value)
                for (x, y), value in cells.items()
            ]
            cells = {
                (x // 2, y // 2): value
                for (x, y), value in cells.items()
                if x % 2 and y % 2
            }
    assert_rows(regridding.build_class_pyramid(spark, data_dir), expected)


def test_nearest_neighbor_pyramid_contains_only_source_values(run, tmp_path):
    cells = np.random.default_rng(0).choice([10, 50, 90], (2, 60, 60))
    class_raster = Raster(cells.astype("int32"), cell_w=30.0, cell_h=30.0)
    run(
        "pyramid",
        write_folder(tmp_path / "in", {"classes.tif": class_raster}),
        tmp_path / "out",
        "--method",
        "nearest",
    )
    values = np.concatenate(
        [
            tile.values.ravel()
            for tile in read_written_rasters(tmp_path / "out").values()
        ]
    )
    assert set(values[~np.isnan(values)]) == {10, 50, 90}


def expected_rebuilt_tiles(stored_tiles, changed_addresses):
    ancestors = {
        (zoom - shift, col >> shift, row >> shift)
        for zoom, col, row in changed_addresses
        for shift in range(1, zoom + 1)
    }
    tiles = dict(stored_tiles)
    nodata_tile = np.full((2, 256, 256), np.nan)
    for zoom, col, row in sorted(ancestors, reverse=True):
        children = np.block(
            [
                [
                    tiles.get((zoom + 1, 2 * col + x, 2 * row + y), nodata_tile)
                    for x in (0, 1)
                ]
                for y in (0, 1)
            ]
        )
        means = (
            np.ma.masked_invalid(children.reshape(2, 256, 2, 256, 2))
            .mean(axis=(2, 4))
            .filled(np.nan)
        )
        tiles[zoom, col, row] = np.copysign(np.floor(abs(means) + 0.5), means)
    return {address: tiles[address] for address in ancestors}


def test_pyramid_refresh_is_in_place_and_idempotent(run, tmp_path):
    addresses = [
        (10, 600, 3),
        (10, 601, 3),
        (9, 300, 1),
        (9, 301, 0),
        (8, 151, 0),
        (3, 5, 1),
        (3, 0, 0),
        (0, 0, 0),
    ]
    tiles = {
        address: make_random_raster((2, 256, 256), "int32", seed, nodata=-1)
        for seed, address in enumerate(addresses)
    }
    write_folder(
        tmp_path,
        {"{}/{}/{}.tif".format(*address): tile for address, tile in tiles.items()},
    )
    before = read_folder_contents(tmp_path)
    for name in before.keys() - {"10/600/3.tif"}:
        os.utime(tmp_path / name, (0, 0))
    assert (
        run("refresh-pyramid", tmp_path, "--tiles", "10/600/3") == "10 tiles rebuilt\n"
    )

    after = read_folder_contents(tmp_path)
    rasters = read_written_rasters(tmp_path)
    expected = expected_rebuilt_tiles(
        {address: tile.values for address, tile in tiles.items()}, addresses[:1]
    )
    for address, cells in expected.items():
        np.testing.assert_array_equal(
            rasters["{}/{}/{}.tif".format(*address)].values, cells
        )
    assert len(after.items() - before.items()) == len(expected)
    run("refresh-pyramid", tmp_path, "--since", "2000-01-01")
    assert read_folder_contents(tmp_path) == after


def test_multi_tile_zone_map_is_nodata_outside_zone(spark, tmp_path):
    layout = Layout(4326, 0.0, 60.0, 0.1, 0.1, 600, 300, tile_size=50)
    cells = make_matrix_with_nodata((300, 600))
    rings = [[(0.3, 59.0), (58.0, 57.0), (30.0, 31.0)], rectangle(25, 45, 35, 50)]
    zones = make_df(
        spark, "query_zones", [(1, polygon(*rings)), (-2, polygon(*rings)), (3, "{")]
    )
    write_zone_maps(
        make_df(spark, "rain_tiles", make_tile_rows(cells, 50)),
        layout,
        zones,
        str(tmp_path),
    )

    centres = np.meshgrid(
        (np.arange(600) + 0.5) * 0.1, 60 - (np.arange(300) + 0.5) * 0.1
    )
    clipped = np.where(
        plain.points_in_polygon([[*ring, ring[0]] for ring in rings], *centres),
        cells,
        np.nan,
    )
    rows, cols = np.nonzero(~np.isnan(clipped))
    zone_maps = read_written_rasters(tmp_path)
    assert list(zone_maps) == ["-2/2012.tif", "1/2012.tif"]
    for raster in zone_maps.values():
        np.testing.assert_array_equal(
            raster.values[0],
            clipped[rows.min() : rows.max() + 1, cols.min() : cols.max() + 1],
        )
        assert (raster.xmin, raster.ymax) == pytest.approx(
            (0.1 * cols.min(), 60 - 0.1 * rows.min())
        )


def test_land_cover_areas(spark, data_dir):
    result = vegetation.zonal_land_cover(spark, data_dir)
    centroids = [
        row[1:]
        for row in sorted(
            result.select("cluster_id", "red", "nir").distinct().collect()
        )
    ]
    zone_cells_sql = f"""
        WITH cells AS ({vegetation_sql.GREENEST_COMPOSITE}), {places_sql.ZONE_CELL_CTES.format(cell=250)}
        SELECT zone_id, year, y, red, nir FROM cells JOIN inside USING (x, y)
    """
    areas = defaultdict(lambda: [[] for _ in centroids])
    for cell in run_sql(zone_cells_sql, data_dir).to_pylist():
        nearest = np.argmin(
            [
                (cell["red"] - red) ** 2 + (cell["nir"] - nir) ** 2
                for red, nir in centroids
            ]
        )
        area = (
            0.0625
            / math.cosh((2e7 - 250 * (cell["y"] + 0.5)) / plain.EARTH_RADIUS) ** 2
        )
        areas[cell["zone_id"], cell["year"]][nearest].append(area)
    expected = [
        (
            *key,
            cluster_id,
            *centroids[cluster_id],
            len(cell_areas),
            sum(cell_areas),
            sum(map(len, areas_by_cluster)),
        )
        for key, areas_by_cluster in areas.items()
        for cluster_id, cell_areas in enumerate(areas_by_cluster)
    ]
    assert_rows(result, expected)


def test_cli_trains_saves_and_applies_models(spark, run, tmp_path):
    band_values = {
        "B4": [100, 900, 9000],
        "B5": [800, 800, 9000],
        "BQA": [0, 0, 0x8000],
    }
    cells = {
        band: np.repeat(values, [128, 64, 64]).tolist()
        for band, values in band_values.items()
    }
    bands_path = write_parquet_folder(
        tmp_path,
        "band_tiles",
        [(noon_on_day(0), band, *TILE_KEY, values) for band, values in cells.items()],
    )
    run("train-land-cover", bands_path, tmp_path / "model", "--classes", 2)
    run("map-land-cover", bands_path, tmp_path / "model", tmp_path / "catalog")
    assert (
        Catalog(spark, str(tmp_path / "catalog")).read("land_cover").first().v
        == [0] * 128 + [1] * 64 + [None] * 64
    )

    run("train-clouds", bands_path, tmp_path / "model")
    run("detect-clouds", bands_path, tmp_path / "model", tmp_path / "clouds")
    assert (
        spark.read.parquet(str(tmp_path / "clouds"))
        .filter("(p_cloud > 0.5) = cloudy")
        .count()
        == 256
    )
