"""Check the physical plan properties that jobs need to scale to large inputs."""

import re

import pytest

from gridloom.grid import Layout
from gridloom.operators.joins import BROADCAST_BYTES_CONFIG
from gridloom.operators.packed import pack_tiles
from gridloom.operators.tiles import TileBounds, filter_by_year, filter_by_bounds
from gridloom.queries import files, layers, places, regridding, vegetation
from gridloom.session import CHECKPOINT_SETTING, materialize
from gridloom.sources.catalog import Catalog
from tests.support.made_up import make_df, make_matrix_with_nodata, make_tile_rows

WGS84_LAYOUT = Layout(4326, 0.0, 8.0, 1.0, 1.0, 8, 8, tile_size=4)


@pytest.fixture
def steps(capsys):
    """Return a function that lists a DataFrame's physical plan nodes matching an operator pattern."""

    def find_plan_nodes(df, operator_pattern):
        df.explain("formatted")
        blocks = capsys.readouterr().out.split("\n\n")
        return [
            block
            for block in blocks
            if re.match(rf"\s*\([0-9]+\) {operator_pattern}", block)
        ]

    return find_plan_nodes


@pytest.mark.parametrize(
    ("query", "unread"),
    [
        (files.find_time_range, "content"),
        (regridding.floating_layout, "v:"),
        (regridding.warp_grid, "v:"),
    ],
)
def test_metadata_queries_prune_cell_data_columns(
    spark, given_tables, steps, query, unread
):
    (scan,) = steps(query(spark, given_tables), "Scan parquet")
    assert unread not in scan.partition("ReadSchema")[2]


@pytest.mark.parametrize(
    "query",
    [
        layers.total_mean,
        places.point_monthly_mean,
        places.zonal_max,
        places.zonal_mean_year,
        places.zonal_daily_summary,
        places.approx_zonal_percentiles,
        places.zonal_monthly_mean,
    ],
)
def test_statistics_do_not_shuffle_daily_tiles(spark, given_tables, steps, query):
    result_df = query(spark, given_tables)
    shuffles = steps(result_df, "Exchange")
    tile_shuffles = [
        node for node in shuffles if "tile_col#" in node and re.search(r"\bv#", node)
    ]
    # Partial aggregation shuffles a raw tile only when its aggregate state would be larger; the cost tests measure this.
    assert shuffles and all("state#" in node for node in tile_shuffles)
    assert not steps(
        result_df, "(CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython)"
    )


@pytest.mark.parametrize("query", [places.point_series, places.zonal_monthly_mean])
def test_joins_respect_broadcast_threshold(
    spark, given_tables, steps, configure, query
):
    assert steps(query(spark, given_tables), "BroadcastExchange")
    configure(BROADCAST_BYTES_CONFIG, 0)
    assert not steps(query(spark, given_tables), "BroadcastExchange")


def test_reading_upserted_layer_requires_no_exchange_or_join(
    spark, given_tables, steps
):
    assert not steps(
        layers.upsert_rain_updates(spark, given_tables), r"\w*(Exchange|Join)"
    )


def test_regression_scans_bands_once_and_pushes_down_rain_filter(
    spark, given_tables, steps
):
    scans = steps(vegetation.ndvi_rain_regression(spark, given_tables), "Scan parquet")
    (rain_scan,), (_,) = (
        [scan for scan in scans if table in scan]
        for table in ("rain_tiles", "band_tiles")
    )
    assert "GreaterThanOrEqual(tile_col" in rain_scan


@pytest.fixture
def packed_layer(spark, tmp_path):
    catalog = Catalog(spark, str(tmp_path))
    catalog.write(
        "rain",
        pack_tiles(
            make_df(
                spark, "rain_tiles", make_tile_rows(make_matrix_with_nodata((8, 8)), 4)
            )
        ),
        WGS84_LAYOUT,
        "uint16",
    )
    return catalog


def test_spatial_and_temporal_filters_are_pushed_down_to_packed_layer_scan(
    packed_layer, steps
):
    (scan,) = steps(
        filter_by_year(
            filter_by_bounds(packed_layer.read("rain"), TileBounds(0, 1, 0, 1)), 2012
        ),
        "Scan parquet",
    )
    assert re.search(r"PartitionFilters:.*year#[0-9]+ >= 2012", scan)
    assert (
        "GreaterThanOrEqual(tile_row,1)" in scan
        and "GreaterThanOrEqual(day_index,4383)" in scan
    )


def test_materialize_uses_reliable_checkpoint_in_configured_directory(spark):
    lineage = materialize(spark.range(3)).rdd.toDebugString().decode()
    assert "ReliableCheckpointRDD" in lineage
    assert spark.conf.get(CHECKPOINT_SETTING) in spark.sparkContext.getCheckpointDir()
