from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridloom.grid import Layout
from gridloom.operators import temporal, tiles
from gridloom.operators.fill import fill_gaps
from gridloom.operators.fold import aggregate_tiles
from gridloom.operators.packed import pack_tiles, unpack_tiles
from gridloom.operators.regions import find_connected_regions
from gridloom.operators.summaries import Measure, count_of, min_of
from tests.support import plain
from tests.support.frames import assert_rows, assert_same_frame
from tests.support.made_up import (
    make_df,
    noon_on_day,
    make_matrix_with_nodata,
    make_tile_rows,
)

SMALL_TILE_LAYOUT = Layout(3857, 0.0, 0.0, 1.0, 1.0, tile_size=4)
SINGLE_CELL_TILE_LAYOUT = replace(SMALL_TILE_LAYOUT, tile_size=1)


def make_time_series_layer(spark, values_by_day):
    """Build a single-cell layer from a ``{day: value}`` mapping."""
    return make_df(
        spark,
        "rain_tiles",
        [(noon_on_day(day), 0, 0, [value]) for day, value in values_by_day.items()],
    )


def test_tiles_round_trip_through_cells_and_packed_tiles(spark):
    cells = make_matrix_with_nodata((12, 12), gaps=0.5)
    cells[:4, :4], cells[4:8, :4] = np.nan, 1
    rows = make_tile_rows(cells, 4, corner=(-2, -1))
    layer_df = make_df(spark, "rain_tiles", rows)
    assert_rows(
        tiles.to_tiles(
            tiles.to_cells(layer_df, SMALL_TILE_LAYOUT), SMALL_TILE_LAYOUT, ["ts"]
        ),
        rows,
    )
    assert_rows(
        tiles.to_tiles(
            tiles.data_cells(layer_df, SMALL_TILE_LAYOUT), SMALL_TILE_LAYOUT, ["ts"]
        ),
        rows[1:],
    )
    assert_rows(unpack_tiles(pack_tiles(layer_df)), rows)


def test_layer_aggregates_weight_by_cell_count_and_handle_empty_tiles(spark):
    layer_df = make_df(
        spark,
        "rain_tiles",
        [
            (noon_on_day(0), 0, 0, [2**31 - 1] * 3),
            (noon_on_day(0), 1, 0, [1, None, None]),
            (noon_on_day(1), 0, 0, [None] * 3),
        ],
    )
    assert_rows(tiles.layer_mean(layer_df), [(4, 3 * 2**31 - 2, (3 * 2**31 - 2) / 4)])
    nodata_df = tiles.filter_by_time_range(layer_df, noon_on_day(1), noon_on_day(1))
    assert_rows(tiles.layer_mean(nodata_df), [(0, None, None)])
    assert_rows(tiles.layer_max(nodata_df), [(None,)])


def test_layer_mean_supports_tiles_converted_to_integers(spark):
    layer_df = make_df(spark, "v array<double>", [([0.9, 2.9, -1.5],)])
    assert_rows(
        tiles.layer_mean(tiles.convert_tiles(layer_df, "int32")), [(3, 1, 1 / 3)]
    )


def test_combine_layers_requires_matching_grids(spark):
    left_df = make_time_series_layer(spark, {0: 2, 1: None, 2: 4})
    right_df = make_time_series_layer(spark, {0: 5, 1: 1, 3: 1})
    combined_df = tiles.combine_layers(
        left_df,
        SINGLE_CELL_TILE_LAYOUT,
        right_df,
        SINGLE_CELL_TILE_LAYOUT,
        lambda a, b: a * b,
    ).drop("tile_col", "tile_row")
    assert_rows(
        combined_df,
        [
            (noon_on_day(0), True, True, [10]),
            (noon_on_day(1), True, True, [None]),
            (noon_on_day(2), True, False),
            (noon_on_day(3), False, True),
        ],
    )
    with pytest.raises(ValueError, match="one grid"):
        tiles.combine_layers(
            left_df,
            SINGLE_CELL_TILE_LAYOUT,
            right_df,
            replace(SINGLE_CELL_TILE_LAYOUT, xmin=0.5),
            lambda a, b: a * b,
        )


@pytest.mark.parametrize("batch_rows", [1, 7, 10_000])
def test_custom_aggregation_matches_spark_aggregates_for_any_batch_size(
    spark, configure, batch_rows
):
    rows = [
        row
        for day in range(20)
        for row in make_tile_rows(
            make_matrix_with_nodata((4, 8), day, gaps=0.6), 4, noon_on_day(day)
        )
    ]
    layer_df = (
        make_df(spark, "rain_tiles", rows)
        .repartition(3)
        .withColumn("key", F.expr("nullif(day(ts) % 3, 0)"))
    )
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    cubes_measure = Measure(
        "cubes", np.add, lambda inputs: np.nan_to_num(inputs["v"]) ** 3 / 7
    )
    aggregated_df = tiles.to_cells(
        aggregate_tiles(
            layer_df, ["key"], [count_of("n"), min_of("low"), cubes_measure]
        ),
        SMALL_TILE_LAYOUT,
        ["n", "low", "cubes"],
    )
    agg_exprs = {
        "n": "double(count(v))",
        "low": "double(min(v))",
        "cubes": "sum(pow(coalesce(v, 0), 3) / 7)",
    }
    assert_same_frame(
        aggregated_df.drop("tile_col", "tile_row"),
        tiles.aggregate_cells(
            layer_df, SMALL_TILE_LAYOUT, ["key", "x", "y"], agg_exprs
        ),
    )


def test_max_rolling_sum_requires_complete_windows_and_picks_earliest_tie(spark):
    layer_df = make_time_series_layer(
        spark, {-1: 4, 0: 5, 1: 4, 2: None, 3: 90, 5: 90, 6: None}
    )
    assert_rows(
        temporal.max_rolling_sum(layer_df, SINGLE_CELL_TILE_LAYOUT, 2),
        [(0, 0, 9, date(2011, 12, 31), 2)],
    )
    assert_rows(temporal.max_rolling_sum(layer_df, SINGLE_CELL_TILE_LAYOUT, 4), [])


def test_dry_spells_end_at_wet_missing_and_nodata_days(spark):
    layer_df = make_time_series_layer(
        spark, {0: 0, 1: 10, 2: 9, 3: 0, 5: 0, 6: 0, 7: None, 8: 0}
    )
    assert_rows(
        temporal.longest_spell(layer_df, SINGLE_CELL_TILE_LAYOUT, lambda v: v < 10),
        [(0, 0, 2, date(2012, 1, 3), 4)],
    )


def test_coverage_gaps_merge_missing_and_nodata_days(spark):
    layer_df = make_time_series_layer(
        spark, {0: None, 1: 1, 3: None, 6: 1, 7: 1, 9: 1, 11: None}
    )
    gaps = [(1, 1, 1, 1), (3, 6, 4, 1), (9, 9, 1, 0), (11, 12, 2, 1)]
    expected = [
        (0, 0, date(2012, 1, first_day), date(2012, 1, last_day), *counts)
        for first_day, last_day, *counts in gaps
    ]
    assert_rows(temporal.find_coverage_gaps(layer_df), expected)


def test_trailing_means_include_window_end_day(spark):
    target_days_df = make_df(
        spark,
        "tile_col int, tile_row int, day date",
        [(0, 0, date(2012, 1, day)) for day in (3, 3, 4, 20)],
    )
    means_df = temporal.trailing_means(
        make_time_series_layer(spark, {0: 9, 1: None, 2: 3, 4: 50}), target_days_df, 3
    )
    assert_rows(
        means_df, [(0, 0, date(2012, 1, 3), [6.0]), (0, 0, date(2012, 1, 4), [3.0])]
    )


def test_monthly_trend_excludes_months_without_data(spark):
    layer_df = make_time_series_layer(spark, {-20: 1, 5: 2, 6: 4, 40: None, 70: 7})
    assert_rows(
        temporal.monthly_trend(layer_df, SINGLE_CELL_TILE_LAYOUT, 2012),
        [(0, 0, 3, 2, 3)],
    )
    assert_rows(
        temporal.monthly_trend(layer_df, SINGLE_CELL_TILE_LAYOUT, 2012, min_months=4),
        [],
    )


def make_serpentine_path(size):
    """Return a square matrix covered by a single connected serpentine path of high-value cells."""
    cells = np.zeros((size, size))
    cells[::2], cells[1::4, -1], cells[3::4, 0] = 40, 40, 40
    return cells


@pytest.mark.parametrize(("district_cells", "growth"), [(4, 2), (8, 3), (512, 8)])
def test_connected_regions_match_brute_force_for_any_block_size(
    spark, district_cells, growth
):
    rows = [
        *make_tile_rows(make_serpentine_path(40), 4, corner=(-3, -4)),
        *make_tile_rows(
            make_matrix_with_nodata((40, 40), 1, gaps=0.05),
            4,
            noon_on_day(1),
            corner=(-5, 3),
            missing=[(2, 2), (5, 6)],
        ),
        *make_tile_rows(np.eye(8) * 40, 4, noon_on_day(2)),
        *make_tile_rows(np.zeros((4, 4)), 4, noon_on_day(3)),
    ]
    regions_df = find_connected_regions(
        make_df(spark, "rain_tiles", rows),
        SMALL_TILE_LAYOUT,
        20,
        district_cells,
        growth,
    )
    assert_rows(regions_df, plain.regions(rows, 4, 20))


@pytest.mark.parametrize(
    ("district_cells", "margin_cells"), [(8, 4), (16, 4), (512, 32)]
)
def test_fill_gaps_matches_brute_force_for_any_block_size(
    spark, district_cells, margin_cells
):
    sparse_cells = np.full((12, 32), np.nan)
    sparse_cells[0, 0], sparse_cells[11, 2] = 8, 64
    rows = [
        *make_tile_rows(sparse_cells, 4, corner=(-3, -1), missing=[(2, 0), (2, 1)]),
        *make_tile_rows(np.full((4, 8), np.nan), 4, corner=(20, 20)),
        *make_tile_rows(
            make_matrix_with_nodata((24, 24), gaps=0.9),
            4,
            noon_on_day(1),
            missing=[(1, 1)],
        ),
        *make_tile_rows(np.full((4, 4), np.nan), 4, noon_on_day(2)),
    ]
    filled_df = fill_gaps(
        make_df(spark, "rain_tiles", rows),
        SMALL_TILE_LAYOUT,
        district_cells,
        margin_cells,
    )
    assert_rows(filled_df, plain.fill_nodata_gaps(rows, 4))
