import math
from collections import defaultdict
from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridloom.grid import Layout
from gridloom.operators import zonal
from gridloom.operators.cover import Cover
from gridloom.operators.joins import (
    BROADCAST_BYTES_CONFIG,
    ROWS_PER_KEY_CONFIG,
    JoinSide,
    skew_join,
)
from gridloom.operators.packed import pack_tiles
from gridloom.operators.points import (
    PointSet,
    locate_points,
    point_monthly_stats,
    point_series,
    filter_tiles_at_points,
)
from gridloom.operators.rasterise import zone_cells
from gridloom.operators.summaries import count_of, sum_of
from gridloom.operators.zones import ZoneSet, parse_zones, join_tiles_by_zone_bounds
from gridloom.session import materialize
from tests.support import plain
from tests.support.frames import assert_rows
from tests.support.made_up import (
    make_df,
    noon_on_day,
    make_matrix_with_nodata,
    polygon,
    rectangle,
    make_tile_rows,
)

# Use degrees so that vertices can lie exactly on cell centres: cell (x, y) is centred at (x + 0.5, 23.5 - y).
WGS84_LAYOUT = Layout(4326, 0.0, 24.0, 1.0, 1.0, 24, 24, tile_size=4)
RING_JSON = "[[0, 0], [1, 0], [1, 1], [0, 0]]"


@pytest.fixture(params=["broadcast", "shuffled", "lanes"])
def any_join(request, configure):
    if request.param != "broadcast":
        configure(
            *{
                "shuffled": (BROADCAST_BYTES_CONFIG, 0),
                "lanes": (ROWS_PER_KEY_CONFIG, 2),
            }[request.param]
        )


def make_zone_set(spark, polygons, layout=WGS84_LAYOUT):
    return ZoneSet.on(make_df(spark, "query_zones", enumerate(polygons, -2)), layout)


def document(coordinates):
    return f'{{"type": "Polygon", "coordinates": {coordinates}}}'


def test_only_well_formed_polygons_are_valid(spark):
    # The malformed GeoJSON documents are synthetic test data.
    valid = [
        document(f"[{RING_JSON}]"),
        f'\n {{"coordinates": [{RING_JSON}], "bbox": {{"a": [null]}}, "type": "Poly\\u0067on"}}\t',
        document("[[[-180, -90, 5], [1.8e2, -90], [180, 90, 1, 2], [-180.0, -90, 5]]]"),
        document("[[[0, 0], [1, 0], [1, 1], [-0.0, 0.0, 7]]]"),
    ]
    invalid = [
        *(None, "", " ", "null", "7", '"Polygon"', "{}", "[]"),
        *(
            valid[0][:-1],
            valid[0] + "x",
            valid[0] + "]",
            f"{valid[0]},{valid[0]}",
            valid[0] * 2,
            f"[{valid[0]}]",
        ),
        *(
            valid[0].replace("Polygon", geometry_type)
            for geometry_type in ("polygon", "MultiLineString", "Polygon ")
        ),
        valid[0].replace('"', "'"),
        valid[0].replace('"Polygon"', '["Polygon"]'),
        valid[0].replace("type", "TYPE"),
        *map(
            document,
            [
                "[]",
                "[[]]",
                "null",
                "5",
                RING_JSON,
                f"[[{RING_JSON}]]",
                f"[{RING_JSON}, null]",
                f"[{RING_JSON}, []]",
            ],
        ),
        *map(
            document,
            [
                f"[{RING_JSON}, 3]",
                f'[{RING_JSON}, "x"]',
                f"[{RING_JSON}, {{}}]",
                f"[{RING_JSON},]",
                f'"[{RING_JSON}]"',
            ],
        ),
        *map(
            document,
            ["[[[0, 0], [1, 1], [0, 0]]]", "[[[0, 0], [1, 0], [1, 1], [0, 1]]]"],
        ),
        *(
            valid[0].replace("[1, 0]", position)
            for position in (
                "[1]",
                "[]",
                "null",
                "[181, 0]",
                "[0, 90.1]",
                "[1, null]",
                '["1", 0]',
                "[true, 0]",
                '["", 0]',
            )
        ),
        *(
            valid[0].replace("[1, 0]", position)
            for position in (
                "[NaN, 0]",
                '["NaN", 0]',
                "[1e999, 0]",
                "[01, 0]",
                '[1, 0, "z"]',
            )
        ),
    ]
    zones = parse_zones(
        make_df(spark, "query_zones", enumerate(valid + invalid)), WGS84_LAYOUT
    ).collect()
    assert len(zones) == len(valid + invalid)
    assert {zone.geojson for zone in zones if zone.reason is None} == set(valid)


def rasterize_polygons(spark, polygons, layout=WGS84_LAYOUT):
    tiles = make_df(
        spark, "rain_tiles", make_tile_rows(np.zeros((24, 24)), layout.tile_size)
    )
    cells_by_polygon = defaultdict(set)
    for zone_id, x, y in zone_cells(
        tiles, make_zone_set(spark, polygons, layout)
    ).collect():
        cells_by_polygon[zone_id + 2].add((x, y))
    return [cells_by_polygon[i] for i in range(len(polygons))]


def test_west_and_south_edges_are_inclusive_and_adjacent_zones_are_disjoint(spark):
    box = rectangle(1.5, 20.5, 4.5, 23.5)
    box_cells, lower_cells, upper_cells, tiny_box_cells = rasterize_polygons(
        spark,
        [
            polygon(box),
            polygon(box[:3]),
            polygon([box[0], box[3], box[2]]),
            polygon(rectangle(1.6, 1.6, 2.4, 2.4)),
        ],
    )
    assert box_cells == {(x, y) for x in (1, 2, 3) for y in (1, 2, 3)}
    assert lower_cells | upper_cells == box_cells and not lower_cells & upper_cells
    assert not tiny_box_cells


def random_polygons(count):
    """Generate self-intersecting polygons with holes and vertices on cell centres, on cell edges and outside the grid."""
    rng = np.random.default_rng(5)
    shapes = [
        [
            (rng.integers(-8, 56, (rng.integers(3, 9), 2)) / 2).tolist()
            for _ in range(1 + n % 2)
        ]
        for n in range(count)
    ]
    return [
        *shapes,
        shapes[0],
        shapes[0],
        [rectangle(-9, -9, 40, 40)],
        [rectangle(-8, -8, 40, 40)],
        [rectangle(50, 50, 60, 60)],
    ]


def expected_masks(shapes):
    x, y = np.meshgrid(np.arange(24) + 0.5, 23.5 - np.arange(24))
    return [
        plain.points_in_polygon([[*ring, ring[0]] for ring in rings], x, y)
        for rings in shapes
    ]


@pytest.mark.parametrize("tile_size", [1, 3, 24])
def test_rasterization_follows_even_odd_rule_at_any_tile_size(spark, tile_size):
    shapes = random_polygons(30)
    expected = [
        {(x, y) for y, x in np.argwhere(mask).tolist()}
        for mask in expected_masks(shapes)
    ]
    assert (
        rasterize_polygons(
            spark,
            [polygon(*rings) for rings in shapes],
            replace(WGS84_LAYOUT, tile_size=tile_size),
        )
        == expected
    )


def test_large_zone_is_rasterized_only_near_sparse_tiles(spark):
    layout = Layout(4326, 0.0, 0.0, 0.001, 0.001, tile_size=16)
    positions = [
        (-5000, -3000),
        (-1, -1),
        (2047, 0),
        (2048, 0),
        (30, 0),
        (5000, 3000),
        (9000, 0),
    ]
    tiles = make_df(
        spark,
        "rain_tiles",
        [(noon_on_day(0), *position, [1] * 256) for position in positions],
    )
    zones = make_zone_set(spark, [polygon(rectangle(-100, -80, 100, 80))], layout)
    assert_rows(zonal.zonal_totals(tiles, zones), [(-2, 6 * 256, 1, 1)])
    assert_rows(
        join_tiles_by_zone_bounds(tiles, zones).select("tile_col", "tile_row"),
        positions[:-1],
    )
    assert Cover.of(tiles, zones).places.n_rows < 100


def test_zonal_statistics_are_independent_of_join_strategy(spark, any_join):
    shapes = random_polygons(6)
    daily_cells = np.stack(
        [make_matrix_with_nodata((24, 24), seed) for seed in range(3)]
    )
    daily_cells[0][np.isnan(daily_cells[0])] = 0
    tiles = make_df(
        spark,
        "rain_tiles",
        [
            row
            for day, cells in enumerate(daily_cells)
            for row in make_tile_rows(cells, 4, noon_on_day(day))
        ],
    )
    zones = make_zone_set(spark, [polygon(*rings) for rings in shapes])
    values_by_zone = {
        zone: daily_cells[:, mask]
        for zone, mask in enumerate(expected_masks(shapes), -2)
        if mask.any()
    }

    means = {
        zone: np.nanmean(values, axis=0) for zone, values in values_by_zone.items()
    }
    monthly = [
        (zone, date(2012, 1, 1), len(cells), cells.mean(), cells.max())
        for zone, cells in means.items()
    ]
    assert_rows(zonal.zonal_monthly(tiles, zones), monthly)
    valid_values = {
        zone: values[~np.isnan(values)] for zone, values in values_by_zone.items()
    }
    quantiles = [
        (zone, len(values), int(np.quantile(values, 0.9, method="inverted_cdf")))
        for zone, values in valid_values.items()
    ]
    assert_rows(zonal.zonal_quantiles(tiles, zones, [90]), quantiles)
    scaled_tiles = pack_tiles(tiles.withColumn("v", F.transform("v", lambda v: v / 4)))
    assert_rows(
        zonal.zonal_quantiles(scaled_tiles, zones, [90]),
        [(zone, n, value / 4) for zone, n, value in quantiles],
    )
    stddev_df = (
        zonal.zonal_values(tiles, zones).groupBy("zone_id").agg(F.stddev_pop("v"))
    )
    assert_rows(
        stddev_df, [(zone, values.std()) for zone, values in valid_values.items()]
    )


def test_zonal_statistics_with_many_zones_on_one_packed_tile(spark, any_join):
    cells = make_matrix_with_nodata((24, 24))
    shapes = random_polygons(300)
    tiles = pack_tiles(make_df(spark, "rain_tiles", make_tile_rows(cells, 24)))
    zones = make_zone_set(
        spark,
        [polygon(*rings) for rings in shapes],
        replace(WGS84_LAYOUT, tile_size=24),
    )
    valid_values = {
        zone: cells[mask & ~np.isnan(cells)]
        for zone, mask in enumerate(expected_masks(shapes), -2)
        if mask.any()
    }
    totals = [
        (zone, len(values), *((values.mean(), values.max()) if len(values) else ()))
        for zone, values in valid_values.items()
    ]
    assert_rows(zonal.zonal_totals(tiles, zones), totals)
    assert_rows(
        zonal.zonal_quantiles(tiles, zones, [100]),
        [(*row[:2], int(row[3])) for row in totals if row[1]],
    )


def make_daily_tiles(spark, cells_by_day):
    """Build one tile per day at position (0, 0) from ``{day: leading cell values}``, padded with NoData."""
    return make_df(
        spark,
        "rain_tiles",
        [
            (noon_on_day(day), 0, 0, [*cells, *[None] * (16 - len(cells))])
            for day, cells in cells_by_day.items()
        ],
    )


def test_monthly_series_weight_by_cell_and_totals_by_observation(spark):
    tiles = make_daily_tiles(spark, {0: [10, 0], 1: [None, 0], 2: [None, 30], 40: []})
    zones = make_zone_set(spark, [polygon(rectangle(0, 23, 2, 24))])
    assert_rows(
        zonal.zonal_monthly(tiles, zones),
        [(-2, date(2012, 1, 1), 2, 10, 10), (-2, date(2012, 2, 1), 0)],
    )
    assert_rows(zonal.zonal_totals(tiles, zones), [(-2, 4, 10, 30)])
    assert_rows(
        zonal.zonal_top_days(tiles, zones, 2),
        [(-2, 1, noon_on_day(2), 1, 30), (-2, 2, noon_on_day(0), 2, 5)],
    )


def test_yearly_mean_with_and_without_last_day(spark):
    tiles = make_daily_tiles(spark, {-1: [99], 0: [1], 365: [5], 366: [99]})
    zones = make_zone_set(spark, [polygon(rectangle(0, 0, 9, 24))])
    assert_rows(zonal.zonal_yearly_mean(tiles, zones, 2012), [(-2, 2012, 2, 3, 1)])
    assert_rows(zonal.zonal_yearly_mean(tiles, zones, 2011), [(-2, 2011, 1, 99, None)])


def test_zonal_summary_accepts_custom_keys_and_measures(spark):
    tiles = make_daily_tiles(spark, {0: [1, 20], 7: [30, 40], 1: [2]}).withColumn(
        "weekday", F.weekday("ts")
    )
    measures = [count_of("wet", lambda v: v >= 10), sum_of("squares", np.square)]
    result = zonal.zonal_summary(
        tiles,
        make_zone_set(spark, [polygon(rectangle(0, 0, 3, 24))]),
        ["weekday"],
        measures,
    )
    assert_rows(result, [(-2, 6, 3, 2901), (-2, 0, 0, 4)])


def test_edge_points_map_to_southeast_cell_and_invalid_points_to_null(spark):
    rows = [
        (1, 4.0, 20.0),
        (1, 4.0, 20.0),
        (2, 24.0, 5.0),
        (3, None, 0.0),
        (4, math.nan, 0.0),
        (5, 0.0, 90.5),
        (6, 0.0, 24.0),
    ]
    located = locate_points(make_df(spark, "query_points", rows), WGS84_LAYOUT).drop(
        "map_x", "map_y"
    )
    assert_rows(
        located,
        [
            (1, True, 4, 4, 1, 1),
            (2, True),
            (3, False),
            (4, False),
            (5, False),
            (6, True, 0, 0, 0, 0),
        ],
    )


def test_point_series_match_for_packed_and_unpacked_tiles(spark, any_join):
    cells = make_matrix_with_nodata((24, 24), gaps=0.4)
    cells[:4, :4], cells[4:8, :4] = np.nan, 3
    tiles = make_df(spark, "rain_tiles", make_tile_rows(cells, 4))
    rows = [(24 * y + x, x + 0.5, 23.5 - y) for y, x in np.ndindex(12, 24)]
    points = PointSet.on(make_df(spark, "query_points", rows), WGS84_LAYOUT)
    expected = [
        (point_id, noon_on_day(0), int(value) if value == value else None)
        for point_id, value in enumerate(cells[:12].ravel())
    ]
    assert_rows(point_series(tiles, points), expected)
    assert_rows(point_series(pack_tiles(tiles), points), expected)
    assert filter_tiles_at_points(tiles, points).count() == 18


def test_nodata_day_nulls_only_strict_maximum(spark):
    tiles = make_daily_tiles(spark, {0: [4], 1: [None], 2: [0], 31: [7], 60: [None]})
    monthly_stats = point_monthly_stats(
        tiles,
        PointSet.on(make_df(spark, "query_points", [(1, 0.5, 23.5)]), WGS84_LAYOUT),
    )
    assert_rows(
        monthly_stats.drop("point_id"),
        [
            (date(2012, 1, 1), 2, 4, 2),
            (date(2012, 2, 1), 1, 7, 7, 7),
            (date(2012, 3, 1), 0),
        ],
    )


def test_skew_join_distributes_hot_key_across_partitions(spark, configure):
    configure(ROWS_PER_KEY_CONFIG, 50)
    configure("spark.sql.shuffle.partitions", 8)
    skewed_df = spark.range(6000).selectExpr(
        "id AS place", "if(id < 5000, 0, id) AS key"
    )
    joined = skew_join(
        spark.range(1).selectExpr("id AS key"), JoinSide(skewed_df, 6000), ["key"]
    )
    partition_sizes = [
        row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 5000 and max(partition_sizes) < 1500


@pytest.mark.parametrize("store", [pack_tiles, lambda tiles: tiles])
def test_large_tile_is_not_copied_per_point(spark, store):
    tile = spark.sql(
        "SELECT localtimestamp() ts, 0 tile_col, 0 tile_row, array_repeat(2D, 1 << 20) v FROM range(1)"
    )
    points = spark.range(100_000).selectExpr(
        "id AS point_id", "id / 1e4 AS lon", "id / 1e4 + 1 AS lat"
    )
    series = point_series(
        materialize(store(tile)),
        PointSet.on(points, replace(WGS84_LAYOUT, tile_size=1024)),
    )
    assert series.agg(F.sum("v")).first()[0] == 200_000
