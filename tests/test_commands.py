"""Tests for the CLI commands not already covered by the file job tests."""

import pyarrow.parquet as pq
import pytest

from gridloom.sources.catalog import Catalog
from gridloom.sources.scan import VERIFY_SETTING
from gridloom.streaming.imagery import read_vegetation_reports
from gridloom.streaming.statistics import open_point_table, open_zone_table
from tests.support.frames import assert_rows
from tests.support.images import encode_tiff
from tests.support.made_up import (
    make_arrow_table,
    make_random_raster,
    noon_on_day,
    polygon,
    rectangle,
    write_folder,
)

# The tile of the standard rain grid that lies just south-east of longitude 0, latitude 0.
TILE_KEY = 1250, 1250


def write_parquet_folder(tmp_path, table_name, rows, folder_name=None):
    folder = tmp_path / (folder_name or table_name)
    folder.mkdir()
    pq.write_table(make_arrow_table(table_name, rows), folder / "0.parquet")
    return folder


@pytest.fixture
def zone(tmp_path):
    (tmp_path / "zone.geojson").write_text(polygon(rectangle(0, -3, 3, 0)))
    return tmp_path / "zone.geojson"


@pytest.mark.parametrize(
    "wrong", [["EPSG:1"], ["EPSG:5070", "--sampling-method", "median"]]
)
def test_rejects_invalid_options(run, wrong):
    with pytest.raises(SystemExit):
        run("reproject", "in", "out", *wrong)


def test_inspection_commands_describe_input_folder(spark, run, tmp_path):
    source = write_folder(
        tmp_path / "in",
        {"3IMERG.20120101.tif": make_random_raster((1, 3, 4)), "stray.txt": b"text"},
    )
    assert "|true    |3IMERG.20120101|" in run("inventory", source)
    assert "not a classic TIFF" in run("headers", source)
    run("band-stats", source, "--output", tmp_path / "bands")
    assert_rows(
        spark.read.parquet(str(tmp_path / "bands")).select("band", "n_data"), [(0, 12)]
    )
    run("rain-cells", source, tmp_path / "cells")
    assert spark.read.parquet(str(tmp_path / "cells")).count() == 12


def test_cells_are_verified_unless_disabled(run, tmp_path, configure):
    # Simulate corruption by overwriting the last bytes of the file.
    source = write_folder(
        tmp_path,
        {"1/0/0.tif": encode_tiff(make_random_raster((2, 256, 256)))[:-6] + b"broken"},
    )
    assert "corrupt cells" in run("check-tile-tree", source)
    configure(VERIFY_SETTING, False)
    assert "corrupt cells" not in run("check-tile-tree", source)


def test_raw_files_produce_time_series_and_streamed_layer(spark, run, tmp_path, zone):
    raw_raster = make_random_raster((1, 3, 3), epsg=4326, cell_w=1.0, cell_h=1.0)
    source = write_folder(tmp_path / "in", {"2012.01.01.tif": raw_raster})
    run(
        "rainfall-chain",
        source,
        zone,
        tmp_path / "chain",
        "--output",
        tmp_path / "series",
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "series")).select("n_cells", "mean_v"),
        [(9, raw_raster.values.mean())],
    )
    assert "NULL|    1|" in run(
        "load-zones", tmp_path / "chain/catalog", zone, tmp_path / "zones"
    )

    run("stream-ingest", tmp_path / "chain/reprojected", tmp_path / "catalog")
    run("overviews", tmp_path / "catalog")
    assert Catalog(spark, str(tmp_path / "catalog")).attributes(
        "rainfall_overview"
    ).bounds == (0, 0, 0, 0)


def test_updates_propagate_to_layer_and_monthly_maps(run, tmp_path, zone):
    updates_path = write_parquet_folder(
        tmp_path,
        "rain_updates",
        [
            (day, noon_on_day(9), noon_on_day(day), *TILE_KEY, [10] * 256)
            for day in (0, 1)
        ],
    )
    late_updates_path = write_parquet_folder(
        tmp_path,
        "rain_updates",
        [(7, noon_on_day(10), noon_on_day(1), *TILE_KEY, [15] * 256)],
        "late",
    )
    catalog_path = tmp_path / "catalog"
    run("stream-updates", updates_path, catalog_path)
    run("monthly-maps", catalog_path)
    run("merge-updates", catalog_path, late_updates_path)
    assert len(run("compact", catalog_path).split()) == 3
    assert "rainfall_monthly" in run("list-layers", catalog_path)
    for layer in ("rainfall", "rainfall_monthly"):
        assert "12.5" in run("layer-stats", catalog_path, "mean", "--layer", layer)
    assert "|2012-01-01|2     |25" in run("rain-events", catalog_path, "0.1,-0.1", 10)
    assert (
        run("zone-maps", catalog_path, zone, tmp_path / "maps") == "1 files written\n"
    )


def test_source_rasters_produce_terrain_layers_and_class_tiles(run, tmp_path):
    raster_row = (
        1,
        "heights",
        3857,
        -1.1e7,
        4.8e6,
        1000.0,
        1000.0,
        9,
        9,
        "int16",
        None,
        [500.0] * 81,
    )
    rasters_path = write_parquet_folder(tmp_path, "source_rasters", [raster_row])
    run(
        "terrain",
        rasters_path,
        tmp_path / "catalog",
        "--data-name",
        "heights",
        "--sun-altitude",
        90,
    )
    assert "|1.0" in run("layer-stats", tmp_path / "catalog", "max", "--layer", "shade")
    run("class-pyramids", rasters_path, tmp_path / "tiles")
    assert list(tmp_path.glob("tiles/heights-*/8/*/*.tif"))


def test_streaming_commands_write_statistics(spark, run, tmp_path, zone):
    tile = noon_on_day(0), *TILE_KEY, [3] * 256
    run(
        "stream-zones",
        write_parquet_folder(tmp_path, "rain_tiles", [tile]),
        zone,
        tmp_path / "zones",
    )
    assert_rows(
        open_zone_table(spark, str(tmp_path / "zones"))
        .read()
        .select("n_cells", "mean_v"),
        [(256, 3)],
    )
    updates_path = write_parquet_folder(
        tmp_path, "rain_updates", [(1, noon_on_day(1), *tile)]
    )
    run("stream-points", updates_path, "0.1,-0.1", tmp_path / "points")
    assert_rows(
        open_point_table(spark, str(tmp_path / "points")).read().select("max_v"), [(3,)]
    )
    band_rows = [
        (noon_on_day(0), band, *TILE_KEY, [value] * 256)
        for band, value in {"B4": 1, "B5": 3, "BQA": 0}.items()
    ]
    run(
        "stream-vegetation",
        write_parquet_folder(tmp_path, "band_tiles", band_rows),
        tmp_path / "reports",
    )
    assert_rows(
        read_vegetation_reports(spark, str(tmp_path / "reports")).select("mean_ndvi"),
        [(0.5,)],
    )
