import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridloom.functions.crs import transform
from gridloom.functions.kernels import RESAMPLING_METHODS, KERNEL_RADII
from gridloom.grid import Grid, Layout
from gridloom.operators.layouts import web_zoom, zoomed_layouts
from gridloom.operators.layouts import floating_layouts, zoomed_layouts
from gridloom.operators.mosaic import (
    mosaic_cells,
    build_partial_mosaics,
    with_floating_targets,
)
from gridloom.operators.pieces import Piece
from gridloom.operators.rasters import (
    CELLS_PER_TASK_CONFIG,
    RasterSet,
    with_raster_profile,
)
from gridloom.operators.warp import GridTransform, warp_cells, with_warp_targets
from tests.support import plain
from tests.support.frames import assert_rows
from tests.support.images import Raster
from tests.support.made_up import make_df, make_random_raster

PLAINS_GEOREFERENCE = {
    "epsg": 4326,
    "xmin": -120.0,
    "ymax": 45.0,
    "cell_w": 1 / 64,
    "cell_h": 1 / 128,
}


def make_source_rasters_df(spark, rasters):
    rows = [
        (
            raster_id,
            "set",
            raster.epsg,
            raster.xmin,
            raster.ymax,
            raster.cell_w,
            raster.cell_h,
            raster.width,
            raster.height,
        )
        + (raster.stored.dtype.name, raster.nodata, raster.stored.ravel().astype(float))
        for raster_id, raster in enumerate(rasters)
    ]
    return with_raster_profile(make_df(spark, "source_rasters", rows)).withColumn(
        "source", F.col("raster_id")
    )


def warp_raster(spark, raster, epsg, method="nearest"):
    """Reproject a raster and return the target grid and its cell values."""
    raster_set = with_warp_targets(
        RasterSet.measure(make_source_rasters_df(spark, [raster])), epsg
    )
    target_grid = Grid(**raster_set.rows.select("target.*").first().asDict())
    cells = (
        warp_cells(raster_set, [], method)
        .toArrow()
        .sort_by([("y", "ascending"), ("x", "ascending")])
    )
    return target_grid, cells["v"].to_numpy().reshape(target_grid.box.shape)


@pytest.mark.parametrize("method", RESAMPLING_METHODS)
def test_warp_split_across_tasks_has_no_seams(spark, configure, method):
    configure(CELLS_PER_TASK_CONFIG, 1000)
    raster = make_random_raster((1, 270, 300), nodata=-1, **PLAINS_GEOREFERENCE)
    np.testing.assert_allclose(
        warp_raster(spark, raster, 5070, method)[1],
        plain.warp(raster, 5070, method).stored[0],
        atol=0.01,
    )


@pytest.mark.parametrize("method", RESAMPLING_METHODS)
def test_edge_case_rasters_match_brute_force(spark, method):
    rasters = [
        make_random_raster(shape, **PLAINS_GEOREFERENCE)
        for shape in [(1, 1, 1), (1, 1, 9), (1, 9, 1)]
    ]
    rasters += [
        Raster(np.full((1, 3, 3), math.nan), **PLAINS_GEOREFERENCE),
        replace(make_random_raster((1, 20, 3), **PLAINS_GEOREFERENCE), cell_w=0.3),
    ]
    raster_set = with_warp_targets(
        RasterSet.measure(
            make_source_rasters_df(
                spark, [*rasters, make_random_raster((1, 2, 2), epsg=27700)]
            )
        ),
        5070,
    )
    expected = [
        (raster_id, value if value == value else None, x, y)
        for raster_id, raster in enumerate(rasters)
        for (_, y, x), value in np.ndenumerate(plain.warp(raster, 5070, method).stored)
    ]
    assert_rows(warp_cells(raster_set, ["raster_id"], method), expected, atol=0.01)


def test_warp_to_same_crs_preserves_grid_and_cells(spark):
    raster = make_random_raster(
        (1, 7, 300), epsg=5070, xmin=-123456.7, ymax=2e6 / 3, cell_w=0.1, cell_h=0.1
    )
    target_grid, cells = warp_raster(spark, raster, 5070)
    assert target_grid == Grid(5070, raster.xmin, raster.ymax, 0.1, 0.1, 300, 7)
    np.testing.assert_array_equal(cells, raster.values[0])


def make_height_field(grid):
    """Evaluate a smooth function of longitude and latitude at the grid's cell centres."""
    x, y = np.meshgrid(
        grid.centre_x(np.arange(grid.width)), grid.centre_y(np.arange(grid.height))
    )
    lon, lat = np.radians(transform(x, y, grid.epsg, 4326))
    return np.cos(lat) * (np.cos(lon) + 2 * np.sin(lon)) + np.sin(lat)


@pytest.mark.parametrize(
    ("source", "epsg", "covered"),
    [
        (Grid(32633, 3e5, 5.6e6, 1000, 1000, 300, 300), 3035, 0.8),
        (Grid(2154, 4e5, 6.9e6, 1000, 1000, 300, 300), 32631, 0.9),
        (Grid(32660, 6e5, 5e6, 1000, 1000, 300, 300), 32601, 0.8),
        (Grid(4326, 250, 45, 0.05, 0.05, 300, 300), 5070, 0.7),
        (Grid(3413, -1.5e6, 1.5e6, 1e4, 1e4, 300, 300), 4326, 0.7),
        (Grid(4326, -180, 90, 0.5, 0.1, 720, 200), 3995, 0.7),
    ],
)
def test_reprojection_preserves_values_across_poles_and_antimeridian(
    spark, source, epsg, covered
):
    raster = Raster(
        make_height_field(source)[None],
        source.epsg,
        *map(float, [source.xmin, source.ymax, source.cell_w, source.cell_h]),
    )
    target_grid, cells = warp_raster(spark, raster, epsg, "bilinear")
    assert (~np.isnan(cells)).mean() > covered
    assert np.nanmax(abs(cells - make_height_field(target_grid))) < 0.01 * np.ptp(
        raster.stored
    )


def expected_mosaic(rasters, epsg, grid, method):
    cells = plain.mosaic(rasters, epsg, *grid, method)
    return [
        (*cell, len(candidates), *(candidates[0] if candidates else ()))
        for cell, candidates in cells.items()
    ]


def build_mosaic_cells(raster_set, tile_size, method):
    return mosaic_cells(
        build_partial_mosaics(raster_set, [], tile_size, method), []
    ).select("x", "y", "n_sources", "source", "v")


@pytest.mark.parametrize(
    ("tile_size", "cells_per_task"), [(5, 10**6), (16, 100), (512, 10**6)]
)
def test_mosaic_is_independent_of_tile_and_task_size(
    spark, configure, tile_size, cells_per_task
):
    configure(CELLS_PER_TASK_CONFIG, cells_per_task)
    rasters = [
        Raster(np.full((1, 4, 4), math.nan), xmin=-9000.0, ymax=2000.0),
        make_random_raster(
            (1, 9, 7),
            seed=1,
            nodata=0,
            xmin=250.0,
            ymax=-700.0,
            cell_w=3000.0,
            cell_h=2000.0,
        ),
        make_random_raster((1, 12, 12), seed=2, nodata=0, xmin=500.0, ymax=-500.0),
        make_random_raster((1, 20, 20), seed=3, nodata=0),
        make_random_raster((1, 1, 1), xmin=90_000.0),
    ]
    expected = expected_mosaic(rasters, 3857, plain.enclosing_grid(rasters), "bilinear")
    assert_rows(
        build_mosaic_cells(
            with_floating_targets(
                make_source_rasters_df(spark, rasters), ["data_name"]
            ),
            tile_size,
            "bilinear",
        ),
        expected,
    )


def test_downsamples_fine_raster_onto_coarse_unbounded_grid(spark):
    raster = make_random_raster((1, 300, 400), nodata=0, **PLAINS_GEOREFERENCE)
    grid = (-1.7e6, 2.5e6, 40_000.0, 40_000.0)
    cells_df = build_mosaic_cells(
        RasterSet.measure(make_source_rasters_df(spark, [raster])).aimed_at(
            Layout(5070, *grid)
        ),
        512,
        "nearest",
    )
    assert_rows(cells_df, expected_mosaic([raster], 5070, grid, "nearest"))


def test_coarse_raster_is_classified_as_large_when_upsampled_to_many_cells(spark):
    coarse_set = RasterSet.measure(
        make_source_rasters_df(
            spark,
            [
                replace(
                    make_random_raster((1, 4, 4), **PLAINS_GEOREFERENCE),
                    cell_w=10.0,
                    cell_h=10.0,
                )
            ],
        )
    )
    for cell_size, expected in [(1000.0, True), (100_000.0, False)]:
        raster_set = coarse_set.aimed_at(Layout(5070, 0.0, 0.0, cell_size, cell_size))
        assert_rows(
            raster_set.by_size(
                lambda df, large: df.select(F.lit(large).alias("large"))
            ),
            [(expected,)],
        )


def test_skewed_tile_is_merged_before_shuffle(spark):
    rasters = [
        make_random_raster((1, 8, 8), seed=seed, nodata=0, xmin=1000.0 * (seed % 3))
        for seed in range(600)
    ]
    rasters_df = make_source_rasters_df(spark, rasters).repartition(3)
    raster_set = RasterSet.measure(rasters_df).aimed_at(
        Layout(3857, 0.0, 0.0, 1000.0, 1000.0)
    )
    assert build_partial_mosaics(raster_set, [], 16, "nearest").count() == 3
    assert_rows(
        build_mosaic_cells(raster_set, 16, "nearest"),
        expected_mosaic(rasters, 3857, (0, 0, 1000, 1000), "nearest"),
    )


def test_mosaic_is_unchanged_by_low_task_memory_limit(spark, monkeypatch):
    monkeypatch.setattr("gridloom.operators.mosaic._CELLS_HELD_BY_A_TASK", 1000)
    rasters = [
        make_random_raster(
            (1, 6, 6), seed=seed, nodata=0, xmin=700.0 * (seed % 29), ymax=-300.0 * seed
        )
        for seed in range(90)
    ]
    raster_set = RasterSet.measure(
        make_source_rasters_df(spark, rasters).repartition(2)
    ).aimed_at(Layout(3857, 0.0, 0.0, 1000.0, 1000.0))
    assert_rows(
        build_mosaic_cells(raster_set, 16, "nearest"),
        expected_mosaic(rasters, 3857, (0, 0, 1000, 1000), "nearest"),
    )


def test_web_zoom_returns_lowest_level_with_sufficient_resolution():
    cell_size = 2 * plain.MERCATOR_HALF_EXTENT / 256 / 2**7
    assert [
        web_zoom(width)
        for width in (
            1e9,
            cell_size * 1.5,
            cell_size * (1 - 1e-12),
            cell_size * 0.999,
            30,
        )
    ] == [0, 7, 7, 8, 13]


def test_touching_web_tile_edge_does_not_count_as_overlap(spark):
    south_west_of_centre = make_random_raster((1, 10, 10), xmin=-10_000.0, ymax=0.0)
    layouts_df = zoomed_layouts(
        make_source_rasters_df(
            spark,
            [
                south_west_of_centre,
                make_random_raster((1, 2, 2), **PLAINS_GEOREFERENCE),
            ],
        ),
        [],
    )
    assert_rows(layouts_df.drop("cell_size"), [(1, 8, 127, 128, 127, 128)])


@pytest.mark.parametrize("seed", range(40))
def test_windows_and_footprints_cover_all_cells_for_random_crs_pairs(seed):
    rng = np.random.default_rng(seed)
    source_epsg, target_epsg = rng.choice(
        [4326, 3857, 5070, 32614, 3978, 3413, 6931, 6933, 3395], 2
    ).tolist()
    lon = rng.uniform(-115, -85)
    lat = rng.uniform(30, 65)
    resolution_m = 10 ** rng.uniform(1, 3.5)

    def make_grid(epsg, offset_cells, side_cells):
        cell_size = (
            resolution_m * rng.uniform(0.8, 1.5) / (111_000 if epsg == 4326 else 1)
        )
        x, y = transform(lon, lat, 4326, epsg)
        return Grid(
            epsg,
            x - offset_cells * cell_size,
            y + offset_cells * cell_size,
            cell_size,
            cell_size,
            side_cells,
            side_cells,
        )

    grid_transform = GridTransform(
        make_grid(source_epsg, 150, 300), make_grid(target_epsg, 200, 400)
    )
    method = RESAMPLING_METHODS[seed % len(RESAMPLING_METHODS)]
    values = make_random_raster((1, 300, 300)).values
    full_result, outside_mask = grid_transform.resample(
        Piece(grid_transform.target.box, grid_transform.source.box, values),
        values,
        method,
    )
    for *_, box in grid_transform.target.box.split(100):
        window = grid_transform.window(box, KERNEL_RADII[method])
        window_values = values[window.within(grid_transform.source.box)]
        window_result, _ = grid_transform.resample(
            Piece(box, window, window_values), window_values, method
        )
        np.testing.assert_allclose(
            window_result, full_result[box.within(grid_transform.target.box)], atol=1e-6
        )
    assert (
        (
            ~outside_mask[grid_transform.footprint().within(grid_transform.target.box)]
        ).sum()
        == (~outside_mask).sum()
        > 0
    )


def test_layout_ignores_rounding_error_but_includes_partial_cells(spark):
    raster = make_random_raster(
        (1, 7, 7), epsg=4326, xmin=-100.0, ymax=40.0, cell_w=0.1, cell_h=0.1
    )
    for rasters, expected_sizes in [
        ([raster], (7, 7, 1, 1)),
        ([raster, replace(raster, xmin=-99.999)], (8, 7, 2, 1)),
    ]:
        layouts_df = floating_layouts(make_source_rasters_df(spark, rasters), [], [7])
        assert_rows(
            layouts_df.select("n_cols", "n_rows", "layout_cols", "layout_rows"),
            [expected_sizes],
        )


def test_very_fine_cells_get_exact_zoom_or_raise_on_overflow(spark):
    def get_layout(cell_size):
        return zoomed_layouts(
            make_source_rasters_df(
                spark,
                [make_random_raster((1, 1, 1), cell_w=cell_size, cell_h=cell_size)],
            ),
            [],
        ).first()

    assert (get_layout(0.0001).zoom, get_layout(0.0001).col_min) == (31, 2**30)
    with pytest.raises(Exception, match="overflow at zoom 34"):
        get_layout(0.00001)
