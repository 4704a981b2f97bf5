"""End-to-end tests that run the file jobs, mostly through the CLI, and check their output files."""

import json
import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark import TaskContext

from gridloom.operators.joins import BROADCAST_BYTES_CONFIG
from gridloom.operators.rasters import CELLS_PER_TASK_CONFIG
from gridloom.operators.tasks import map_rows
from gridloom.operators.tiles import data_cells
from gridloom.plans import reprojection
from gridloom.sources.archive import read_archive
from gridloom.sources.catalog import Catalog
from gridloom.sources.files import read_folder
from gridloom.sources.tables import quarantine
from gridloom.storage import BlockCachedFile, list_names, read_file, write_file
from tests.support import plain
from tests.support.frames import assert_rows, assert_same_frame
from tests.support.images import Raster, decode_png, decode_tiff, encode_tiff
from tests.support.made_up import (
    make_files_df,
    read_folder_contents,
    make_random_raster,
    noon_on_day,
    polygon,
    rectangle,
    write_folder,
    read_written_rasters,
)

PLAINS_GRID = {
    "epsg": 4326,
    "xmin": -120.0,
    "ymax": 45.0,
    "cell_w": 0.01,
    "cell_h": 0.01,
}
ONE_DEGREE_GRID = {"epsg": 4326, "cell_w": 1.0, "cell_h": 1.0}
GDAL_METADATA_XML = (
    '<GDALMetadata><Item name="units">mm &amp; more</Item></GDALMetadata>'
)

# Synthetic file with a valid header and deliberately corrupted cell data.
CORRUPT_FILE = (
    encode_tiff(make_random_raster((1, 9, 9), **PLAINS_GRID))[:-6] + b"broken"
)


@pytest.fixture(params=["small", "large"])
def any_size(request, configure):
    """Exercise both code paths: the one for a few small files and the one for many large files."""
    if request.param == "large":
        configure(CELLS_PER_TASK_CONFIG, 500)
        configure(BROADCAST_BYTES_CONFIG, 0)


def rejected(spark, folder, stage):
    return {
        row.source.rsplit("/")[-1]: row.reason
        for row in quarantine(spark, str(folder), stage).read().collect()
    }


def test_read_folder_handles_nesting_globs_and_special_characters(spark, tmp_path):
    files = {
        "day 1/é%20+#.tif": b"small",
        "day 2/deep/large.tif": b"large enough",
        "other/x.tif": b"x",
    }
    write_folder(tmp_path, files)
    rows = sorted(
        read_folder(spark, f"file://{tmp_path}/day*", inline_bytes=5).collect()
    )
    assert [(row.path, row.n_bytes, row.content) for row in rows] == [
        (f"file:{tmp_path}/day 1/é%20+#.tif", 5, b"small"),
        (f"file:{tmp_path}/day 2/deep/large.tif", 12, None),
    ]
    assert (
        read_folder(spark, str(tmp_path), files_per_split=2).rdd.getNumPartitions() == 2
    )


def test_non_local_uris_are_not_percent_decoded():
    write_file("mock://store/a%20b/c#d?e", [b"one ", b"two"])
    assert list_names("mock://store/a%20b") == ["c#d?e"]
    assert read_file("mock://store/a%20b/c#d?e") == b"one two"


def test_byte_ranges_may_span_blocks(tmp_path):
    content = np.random.default_rng(0).bytes(5_000_000)
    write_file(f"{tmp_path}/file", [content])
    with BlockCachedFile(f"{tmp_path}/file") as file:
        for start, end in [
            (0, 0),
            (3, 9),
            (2**21 - 1, 2**21),
            (2**21 - 1, 2**22 + 1),
            (2**22, len(content)),
        ]:
            assert file.read_at(end - start, start) == content[start:end]


def test_rainfall_is_reprojected_renamed_and_reported(spark, run, tmp_path, any_size):
    global_raster = make_random_raster(
        (2, 180, 360),
        nodata=-9999.9,
        xmin=-180.0,
        ymax=90.0,
        xml=GDAL_METADATA_XML,
        **ONE_DEGREE_GRID,
    )
    files = {
        "a b/3IMERG.20120101.tif": global_raster,
        "c/3IMERG.20120101.tif": make_random_raster(
            (1, 5, 30), xmin=170.0, ymax=88.0, **ONE_DEGREE_GRID
        ),
        "undated.tif": global_raster,
        "polar.2012.01.02.tif": make_random_raster(
            (1, 4, 4), ymax=90.0, **ONE_DEGREE_GRID
        ),
        "projected.2012.01.02.tif": make_random_raster((1, 4, 4)),
        "corrupt.2012.01.02.tif": CORRUPT_FILE,
        "ignored.2012.01.02.TIF": global_raster,
    }
    input_dir = write_folder(tmp_path / "in", files)
    output_dir = tmp_path / "new" / "out"
    assert (
        run("reproject-rainfall", input_dir, output_dir, "--data-name", "wm")
        == "2 files reprojected\n"
    )
    first_run_files = read_folder_contents(output_dir)
    assert all(name.startswith("wm-3IMERG.20120101") for name in first_run_files)
    for result, original in zip(
        sorted(
            read_written_rasters(output_dir).values(), key=lambda raster: -raster.width
        ),
        files.values(),
    ):
        np.testing.assert_array_equal(
            result.values, plain.warp(original, 3857, world=True).stored
        )
        assert (result.epsg, result.nodata, result.xml, result.stored.dtype) == (
            3857,
            original.nodata,
            original.xml,
            "f4",
        )
    assert sorted(rejected(spark, output_dir, "reproject").values()) == [
        "bad_crs",
        "no_date",
        "outside",
        "unreadable",
    ]

    # Simulate the temporary file left by a run that was interrupted mid-write.
    (output_dir / min(first_run_files)).rename(
        output_dir / f".{min(first_run_files)}.0.draft"
    )
    run("reproject-rainfall", input_dir, output_dir, "--data-name", "wm")
    assert read_folder_contents(output_dir) == first_run_files


def test_task_retry_after_failed_write_leaves_no_partial_files(spark, tmp_path):
    def iter_chunks():
        yield b"first half, "
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a made-up failure")
        yield b"second half"

    def write(row):
        yield (write_file(f"{tmp_path}/{row.id}", iter_chunks()),)

    map_rows(spark.range(2, numPartitions=2), [], write, "n_bytes bigint").collect()
    assert read_folder_contents(tmp_path) == dict.fromkeys(
        "01", b"first half, second half"
    )


def read_archived_rasters(spark, folder):
    return sorted(
        (
            (row.path, decode_tiff(row.content))
            for row in read_archive(spark, str(folder)).collect()
        ),
        key=lambda pair: pair[0],
    )


def test_archive_has_one_record_per_valid_source(spark, run, tmp_path, any_size):
    with_nodata = make_random_raster((3, 40, 300), "int16", nodata=-1, **PLAINS_GRID)
    without_nodata = make_random_raster((1, 20, 20), **PLAINS_GRID)
    without_nodata.stored[0, 5:15, 5:15] = math.nan
    files = {
        "a/same.tif": with_nodata,
        "b/same.tif": with_nodata,
        "plain": without_nodata,
        "bad.tif": CORRUPT_FILE,
    }
    input_dir = write_folder(
        tmp_path / "in", {**files, "far.tif": make_random_raster((1, 2, 2), epsg=27700)}
    )
    output_dir = tmp_path / "out"
    run("reproject-archive", input_dir, output_dir)
    run("reproject-archive", input_dir, output_dir, "--partitions", 1)
    assert [path.name for path in output_dir.glob("part-*")] == ["part-00000"]
    assert rejected(spark, output_dir, "reproject") == {
        "bad.tif": "unreadable",
        "far.tif": "bad_crs",
    }

    names, (archived_without_nodata, archived_with_nodata, _) = zip(
        *read_archived_rasters(spark, output_dir)
    )
    assert names == ("plain", "same.tif", "same.tif")
    np.testing.assert_array_equal(
        archived_with_nodata.stored,
        np.nan_to_num(plain.warp(with_nodata, 5070).stored, nan=-1),
    )
    outside_source_mask = np.isnan(
        plain.warp(make_random_raster((1, 20, 20), **PLAINS_GRID), 5070).stored
    )
    np.testing.assert_array_equal(
        archived_without_nodata.stored,
        np.where(outside_source_mask, 0, plain.warp(without_nodata, 5070).stored),
    )


def test_zero_overrides_nodata_and_interpolation_preserves_cell_type(run, tmp_path):
    raster = make_random_raster((2, 20, 20), "uint8", nodata=0, **PLAINS_GRID)
    input_dir = write_folder(tmp_path / "in", {"sheet.tif": replace(raster, nodata=77)})
    run(
        "reproject",
        input_dir,
        tmp_path / "out",
        "EPSG:5070",
        "--sampling-method",
        "cubic_spline",
        "--no-data-value",
        0,
    )
    (result,) = read_written_rasters(tmp_path / "out").values()
    assert (result.nodata, result.stored.dtype) == (0, "uint8")
    np.testing.assert_allclose(
        result.values, plain.warp(raster, 5070, "cubic_spline").stored, atol=0.501
    )


def test_unknown_sampling_method_raises_before_writing(spark, tmp_path):
    with pytest.raises(ValueError, match="sampling method"):
        reprojection.reproject_to_archive(
            make_files_df(spark, {}), str(tmp_path), method="median"
        )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("inline_bytes", [0, 2**30])
def test_chunks_reassemble_into_original_raster(
    spark, tmp_path, any_size, inline_bytes
):
    raster = make_random_raster(
        (2, 130, 250), nodata=-5, epsg=27700, xml=GDAL_METADATA_XML
    )
    raster.stored[0, 0] = math.nan
    input_dir = write_folder(tmp_path / "in", {"é 1.tif": raster})
    reprojection.chunk_files(
        read_folder(spark, input_dir, inline_bytes=inline_bytes),
        str(tmp_path / "out"),
        side=100,
    )
    chunks = {
        name.split("/")[1]: chunk
        for name, chunk in read_written_rasters(tmp_path / "out").items()
    }
    reassembled = np.block(
        [[chunks[f"{col}_{row}.tif"].stored for col in range(3)] for row in range(2)]
    )
    np.testing.assert_array_equal(reassembled, raster.stored, strict=True)
    assert replace(chunks["2_1.tif"], stored=None) == replace(
        raster, stored=None, xmin=200_000, ymax=-100_000
    )


def test_rainfall_ingest_query_and_export_round_trip(spark, run, tmp_path, any_size):
    valid_files = {
        "3IMERG.20120101/B.TIFF": make_random_raster(
            (1, 10, 10), seed=1, nodata=-1, xmin=3300.0, cell_w=2000.0, cell_h=2000.0
        ),
        "3IMERG.20120101/a.tif": make_random_raster((1, 30, 40), seed=2, nodata=-1),
        "3IMERG.20120203.tif": Raster(np.full((1, 30, 40), 2.5, "f4")),
    }
    invalid_files = {
        "3IMERG.20120230.tif": make_random_raster((1, 2, 2)),
        "3IMERG.20120101.txt": b"text",
        "two.3IMERG.20120101.tif": make_random_raster((2, 2, 2)),
        "degrees.3IMERG.20120101.tif": make_random_raster((1, 2, 2), **ONE_DEGREE_GRID),
    }
    input_dir = write_folder(tmp_path / "in", valid_files | invalid_files)
    catalog = Catalog(spark, str(tmp_path / "catalog"))
    assert (
        run("time-range", input_dir)
        == f"5 rasters from {noon_on_day(0)} to {noon_on_day(33)}; 1 undated\n"
    )
    run(
        "ingest", input_dir, catalog.location, "--tile-size", 16, "--files-per-split", 2
    )
    reasons = rejected(spark, catalog.folder_of("rainfall"), "ingest")
    assert [reasons[name] for name in invalid_files] == [
        "undated",
        "not_tiff_name",
        "not_single_band",
        "bad_crs",
    ]

    def read_cells(layer_name):
        return data_cells(
            catalog.read(layer_name), catalog.attributes(layer_name).layout
        ).select("ts", "x", "y", "v")

    expected = plain.mosaic_daily_cells(
        [
            (plain.parse_path_timestamp(name), raster)
            for name, raster in valid_files.items()
        ],
        (0, 0, 1000, 1000),
    )
    assert_rows(
        read_cells("rainfall"),
        [(*key, value) for key, value in expected.items() if value is not None],
    )
    attributes = catalog.attributes("rainfall")
    assert (attributes.n_tiles, attributes.bounds, attributes.ts_max) == (
        12,
        (0, 0, 2, 1),
        str(noon_on_day(33)),
    )

    (tmp_path / "zone.json").write_text(polygon(rectangle(0, -1, 1, 0)))
    assert f'{{"max":{max(filter(None, expected.values()))}}}' in run(
        "layer-stats", catalog.location, "max", "--json"
    )
    assert "|2012-02-01|2.5" in run(
        "zone-stats",
        catalog.location,
        "monthly-mean",
        tmp_path / "zone.json",
        "--year",
        2012,
    )
    run(
        "point-stats",
        catalog.location,
        "daily",
        "0.001,-0.001",
        "--json",
        "--output",
        tmp_path / "series",
    )
    (document,) = json.loads(spark.read.text(str(tmp_path / "series")).first().value)[
        "doc"
    ]
    assert [entry["raw"] for entry in document["data"]] == [
        expected[noon_on_day(0), 0, 0],
        2.5,
    ]

    assert run("export", catalog.location, tmp_path / "export") == "2 files written\n"
    run("ingest", tmp_path / "export", catalog.location, "--layer", "again")
    assert_same_frame(read_cells("again"), read_cells("rainfall"))


def scene_files(name, seed, shape=(1, 20, 40), **georeference):
    georeference = {"cell_w": 30.0, "cell_h": 30.0, **georeference}
    qa = np.random.default_rng(seed).choice(
        [0, 0x4000, 0x8000, 0x2001, 0xFFFF], shape, p=[0.6, 0.1, 0.1, 0.1, 0.1]
    )
    return {
        f"{name}_B4.TIF": make_random_raster(
            shape, "uint16", seed, nodata=0, **georeference
        ),
        f"{name}_B5.TIF": make_random_raster(
            shape, "int16", seed + 100, nodata=-1, **georeference
        ),
        f"{name}_BQA.TIF": Raster(qa.astype("uint16"), nodata=0xFFFF, **georeference),
    }


def mask_scene(files):
    red, nir, qa = files.values()
    return replace(
        red,
        stored=np.where(
            np.isin(qa.stored, [0x8000, 0x2001]), np.nan, [*red.values, *nir.values]
        ),
        nodata=None,
    )


def test_render_images_accepts_custom_color_ramp(run, tmp_path, any_size):
    scene = make_random_raster((3, 1100, 1000), "int32", nodata=-1)
    scene.stored[:2, 0, :3] = [[0, -4, 5], [0, 4, -6]]
    input_dir = write_folder(
        tmp_path / "in",
        {"scene.tif": scene, "single.tif": make_random_raster((1, 2, 2))},
    )
    run("render-images", input_dir, tmp_path / "standard")
    run("render-images", input_dir, tmp_path / "own", "--ramp", "1:FF000080")
    default_image, custom_image = (
        decode_png(*read_folder_contents(tmp_path / name).values())
        for name in ("standard", "own")
    )
    np.testing.assert_array_equal(default_image, plain.ndvi_colors(scene.values))
    np.testing.assert_array_equal(
        custom_image, np.where(default_image == "00000000", default_image, "ff000080")
    )


def test_imagery_chain_matches_individual_steps_and_brute_force(
    spark, run, tmp_path, any_size
):
    scene_a = scene_files("a", 1, xmin=-500.0, ymax=300.0)
    scene_b = scene_files("b", 2, xmin=-70.0, ymax=100.0, cell_w=60.0)
    input_dir = write_folder(
        tmp_path / "in", scene_a | scene_b | scene_files("utm", 3, epsg=32633)
    )
    run("imagery-chain", input_dir, tmp_path)
    expected = {
        "{}/{}/{}".format(*key): bands
        for key, bands in plain.build_reference_pyramid(
            [mask_scene(scene_a), mask_scene(scene_b)]
        ).items()
    }
    tiles = read_written_rasters(tmp_path / "tiles")
    rendered_tiles = read_folder_contents(tmp_path / "maps")
    assert len(tiles) == len(rendered_tiles) == len(expected)
    for name, bands in expected.items():
        np.testing.assert_array_equal(
            tiles[f"{name}.tif"].values, plain.tile_array(bands)
        )
        np.testing.assert_array_equal(
            decode_png(rendered_tiles[f"{name}.png"]),
            plain.ndvi_colors(plain.tile_array(bands)),
        )
    corner_tile = tiles["1/1/0.tif"]
    assert (
        corner_tile.epsg,
        corner_tile.xmin,
        corner_tile.ymax,
        corner_tile.cell_w,
    ) == (3857, 0, plain.MERCATOR_HALF_EXTENT, plain.MERCATOR_HALF_EXTENT / 256)
    assert rejected(spark, tmp_path / "tiles", "pyramid") == {"utm": "bad_crs"}

    run("mask-scenes", input_dir, tmp_path / "step 1")
    run("pyramid", tmp_path / "step 1", tmp_path / "step 2")
    run("render-tiles", tmp_path / "step 2", tmp_path / "step 3")
    assert read_folder_contents(tmp_path / "step 3") == rendered_tiles
