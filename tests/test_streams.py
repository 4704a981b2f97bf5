"""Streaming tests that restart between input batches and replay each run's last micro-batch to simulate a crash."""

import os
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest

from gridloom.grid import Layout
from gridloom.operators.points import PointSet
from gridloom.operators.tiles import data_cells
from gridloom.operators.zonal import zonal_monthly
from gridloom.operators.zones import ZoneSet
from gridloom.sources.catalog import Catalog
from gridloom.sources.datasets import SCHEMAS
from gridloom.sources.files import create_file_stream_reader
from gridloom.sources.tables import quarantine
from gridloom.streaming import imagery, layers, statistics
from tests.support import plain
from tests.support.frames import assert_rows, assert_same_frame
from tests.support.images import Raster
from tests.support.made_up import (
    make_arrow_table,
    make_df,
    make_random_raster,
    noon_on_day,
    make_matrix_with_nodata,
    polygon,
    rectangle,
    make_tile_rows,
    write_folder,
)

WGS84_LAYOUT = Layout(4326, 0.0, 8.0, 1.0, 1.0, 8, 8, tile_size=2)


def run_and_replay(start_query, output_dir):
    """Run a streaming query, delete its latest checkpoint commit, and restart it to replay that micro-batch."""
    start_query().awaitTermination()
    last_commit = max(
        output_dir.rglob("_progress/*/commits/[0-9]*"), key=lambda path: int(path.name)
    )
    for commit_file in (last_commit, last_commit.with_name(f".{last_commit.name}.crc")):
        commit_file.unlink(missing_ok=True)
    start_query().awaitTermination()


def stream_batches(spark, tmp_path, table, batches, start_query):
    """Run each input batch through the stream and yield the output directory after each one."""
    (tmp_path / "feed").mkdir()
    stream_df = create_file_stream_reader(spark, SCHEMAS[table]).parquet(
        str(tmp_path / "feed")
    )
    for batch_index, rows in enumerate(batches):
        file = tmp_path / "feed" / f"{batch_index}.parquet"
        pq.write_table(make_arrow_table(table, rows), file)
        # Backdate each file to months before the previous one, simulating copies that preserve modification times.
        os.utime(file, (noon_on_day(-100 * batch_index).timestamp(),) * 2)
        run_and_replay(
            lambda: start_query(stream_df, str(tmp_path / "out")), tmp_path / "out"
        )
        yield str(tmp_path / "out")


@pytest.mark.parametrize("order", ["dabc", "cbda"])
def test_lowest_path_takes_precedence_regardless_of_arrival_order(
    spark, tmp_path, order
):
    rasters = {
        "a": make_random_raster((1, 12, 12), seed=1, nodata=0, xmin=-4300.0),
        "b": make_random_raster((1, 10, 10), seed=2, nodata=0, cell_w=2000.0),
        "c": make_random_raster((1, 20, 20), seed=3, nodata=0, ymax=3000.0),
        "d": Raster(np.full((1, 4, 4), np.nan)),
    }
    layout = Layout(3857, 0.0, 0.0, 1000.0, 1000.0, tile_size=16)
    catalog = Catalog(spark, str(tmp_path / "out"))
    for names in (order[:1], order[1:3], order[3:]):
        write_folder(
            tmp_path / "in",
            {
                **{f"{name} é.3IMERG.20120101.tif": rasters[name] for name in names},
                names: b"stray",
            },
        )
        run_and_replay(
            lambda: layers.stream_ingest_folder(str(tmp_path / "in"), catalog, layout),
            tmp_path / "out",
        )

    expected = plain.mosaic_daily_cells(
        [(noon_on_day(0), raster) for raster in rasters.values()], (0, 0, 1000, 1000)
    )
    cells_df = data_cells(catalog.read("rainfall"), layout).select("ts", "x", "y", "v")
    assert_rows(
        cells_df,
        [(*key, value) for key, value in expected.items() if value is not None],
    )
    attributes = catalog.attributes("rainfall")
    assert (attributes.n_tiles, attributes.bounds) == (
        len(plain.group_values_by_tile(expected, 16)),
        (-1, -1, 1, 1),
    )
    assert (
        quarantine(spark, catalog.folder_of("rainfall"), "stream-ingest", ["source"])
        .read()
        .count()
        == 3
    )


def update(update_id, received_day, day, value, col=0):
    return (
        update_id,
        noon_on_day(received_day),
        noon_on_day(day),
        col,
        0,
        [value, 1, 1, 1],
    )


CORRECTION_BATCHES = [
    [
        update(9, 10, 0, 90),
        update(2, 10, 1, 5),
        update(3, 10, 40, 7),
        update(4, 10, 0, 1, col=3),
    ],
    [update(1, 11, 0, 3), update(5, 99, 1, -1), update(9, 10, 0, 90)],
    [update(6, 9, 0, 500), update(7, 10, 40, None)],
]


def test_stale_update_does_not_overwrite_newer_version(spark, tmp_path):
    def start_query(stream_df, output_dir):
        return layers.stream_updates(
            stream_df, Catalog(spark, output_dir), "rain", WGS84_LAYOUT, "uint16"
        )

    expected_update_ids = [[2, 3, 4, 9], [1, 2, 3, 4], [1, 2, 4, 7]]
    for output_dir, expected in zip(
        stream_batches(
            spark, tmp_path, "rain_updates", CORRECTION_BATCHES, start_query
        ),
        expected_update_ids,
    ):
        assert (
            sorted(
                row.update_id
                for row in Catalog(spark, output_dir).read("rain").collect()
            )
            == expected
        )
        assert Catalog(spark, output_dir).attributes("rain").n_tiles == 4


def test_correction_can_lower_point_maximum(spark, tmp_path):
    def start_query(stream_df, output_dir):
        points = PointSet.on(
            make_df(spark, "query_points", [(1, 0.5, 7.5), (2, None, None)]),
            WGS84_LAYOUT,
        )
        return statistics.stream_point_monthly(stream_df, points, "uint16", output_dir)

    january = date(2012, 1, 1)
    february = date(2012, 2, 1)
    expected_monthly_stats = [
        [(january, 2, 90, 47.5), (february, 1, 7, 7)],
        [(january, 2, 5, 4), (february, 1, 7, 7)],
        [(january, 2, 5, 4), (february, 0)],
    ]
    for output_dir, expected in zip(
        stream_batches(
            spark, tmp_path, "rain_updates", CORRECTION_BATCHES, start_query
        ),
        expected_monthly_stats,
    ):
        assert_rows(
            statistics.open_point_table(spark, output_dir)
            .read()
            .select("month", "n_days", "max_v", "mean_v"),
            expected,
        )


def test_streaming_zonal_stats_match_batch_query_after_each_micro_batch(
    spark, tmp_path
):
    shapes = [
        rectangle(0, 0, 8, 8),
        rectangle(1, 1, 6, 5),
        rectangle(1, 1, 6, 5),
        rectangle(0, 7, 1, 8),
    ]

    def make_zones():
        return ZoneSet.on(
            make_df(spark, "query_zones", enumerate(map(polygon, shapes))), WGS84_LAYOUT
        )

    rows = [
        row
        for day in (0, 1, 35)
        for row in make_tile_rows(
            make_matrix_with_nodata((8, 8), day, gaps=0.5), 2, noon_on_day(day)
        )
    ]
    batches = [rows[20:], rows[3:20], rows[:3]]
    ingested_rows = []
    output_dirs = stream_batches(
        spark,
        tmp_path,
        "rain_tiles",
        batches,
        lambda stream_df, output_dir: statistics.stream_zonal_monthly(
            stream_df, make_zones(), output_dir
        ),
    )
    for output_dir, batch in zip(output_dirs, batches):
        ingested_rows += batch
        assert_same_frame(
            statistics.open_zone_table(spark, output_dir).read(),
            zonal_monthly(make_df(spark, "rain_tiles", ingested_rows), make_zones()),
        )


def test_bands_are_buffered_across_restarts_and_reported_exactly_once(spark, tmp_path):
    red = [10, 10, 0, 10]
    nir = [30, 30, 0, 10]
    qa = [None, 0x2000, 0, 0x4000]

    def make_band_rows(col, **values_by_band):
        return [
            (noon_on_day(0), band, col, 0, values)
            for band, values in values_by_band.items()
        ]

    batches = [
        make_band_rows(0, B4=red)
        + make_band_rows(1, B4=red, B5=nir, BQA=[0x8000] * 4)
        + make_band_rows(2, B4=red, b5=nir, BQA=qa),
        make_band_rows(0, B4=red, BQA=qa)
        + make_band_rows(1, B4=red, B5=nir, BQA=[0x8000] * 4),
        make_band_rows(0, B5=nir) * 2,
    ]
    expected_reports = [[(1, 4, 0)], [(1, 4, 0)], [(1, 4, 0), (0, 1, 2, 0.25)]]
    for output_dir, expected in zip(
        stream_batches(
            spark, tmp_path, "band_tiles", batches, imagery.stream_vegetation_reports
        ),
        expected_reports,
    ):
        assert_rows(
            imagery.read_vegetation_reports(spark, output_dir).drop("ts", "tile_row"),
            expected,
        )
    assert spark.read.parquet(f"{output_dir}/reports-*/*/*.parquet").count() == 2
