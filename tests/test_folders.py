"""Test that a folder and a table of the same files give equal results, including empty files and ``_``/``.`` prefixes."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from gridloom.operators.rasters import CELLS_PER_TASK_CONFIG
from gridloom.operators.tiles import with_statistics
from gridloom.plans import rainfall, reprojection
from gridloom.sources.archive import read_archive
from gridloom.sources.catalog import Catalog
from gridloom.sources.datasets import INGEST_LAYOUT
from gridloom.sources.documents import write_documents
from gridloom.sources.files import build_inventory, read_folder, compute_time_range
from gridloom.sources.images import FILE_BYTES_SETTING
from gridloom.sources.scan import scan_rasters
from gridloom.sources.tables import quarantine
from gridloom.streaming.layers import ingest_batch, stream_ingest_folder
from tests.support.frames import assert_rows, assert_same_frame, read_table_rows
from tests.support.images import encode_tiff
from tests.support.made_up import (
    make_files_df,
    make_df,
    make_random_raster,
    write_folder,
)

PLAINS_GEOREFERENCE = {
    "epsg": 4326,
    "xmin": -120.0,
    "ymax": 45.0,
    "cell_w": 0.01,
    "cell_h": 0.01,
}


def write_input_folder(spark, data_dir, table, folder):
    """Write a table's files, plus empty and ``_``/``.``-prefixed variants of some, and return all as a DataFrame."""
    files = {
        re.sub(":/+", "/", row["path"]): row["content"]
        for row in read_table_rows(data_dir, table)
    }
    files = {
        path: content
        for path, content in files.items()
        if max(map(len, path.encode().split(b"/"))) < 250
    }
    for path, content in sorted(files.items())[:12]:
        parent, _, name = path.rpartition("/")
        files |= {
            f"{parent}/_{name}": content,
            f"_late/{path}": content,
            f"emptied/{path}": b"",
        }
        files[f".old/{path}"] = b"" if "QA" in name else content
    write_folder(folder, files)
    return make_files_df(
        spark, {f"file:{folder}/{path}": content for path, content in files.items()}
    )


def ingest_and_summarize(files_df, output_dir):
    catalog = Catalog(files_df.sparkSession, output_dir)
    return read_tile_totals(catalog, rainfall.ingest(files_df, catalog).name)


def read_tile_totals(catalog, layer_name):
    return with_statistics(catalog.read_stored(layer_name)).select(
        "ts", "tile_col", "tile_row", "n_data", "sum_v"
    )


def count_quarantined_rows(spark, output_dir):
    tables = (
        quarantine(spark, str(path.parents[1]), path.stem)
        for path in output_dir.rglob("_quarantine/*.json")
    )
    return Counter(row for table in tables for row in table.read().collect())


def test_streaming_folder_ingest_matches_batch_table_ingest(
    spark, given_tables, tmp_path
):
    stream_catalog, batch_catalog = (
        Catalog(spark, str(tmp_path / name)) for name in ("streamed", "batched")
    )
    (tmp_path / "in").mkdir()
    stream_ingest_folder(
        str(tmp_path / "in"), batch_catalog, INGEST_LAYOUT
    ).awaitTermination()
    ingest_batch(
        write_input_folder(spark, given_tables, "rain_files", tmp_path / "in"),
        batch_catalog,
        "rainfall",
        INGEST_LAYOUT,
    )
    stream_ingest_folder(
        str(tmp_path / "in"), stream_catalog, INGEST_LAYOUT
    ).awaitTermination()
    assert_same_frame(
        read_tile_totals(stream_catalog, "rainfall"),
        read_tile_totals(batch_catalog, "rainfall"),
    )
    assert (
        count_quarantined_rows(spark, tmp_path / "streamed")
        == count_quarantined_rows(spark, tmp_path / "batched")
        != Counter()
    )


def test_read_folder_lists_wide_tree_and_skips_internal_files(spark, tmp_path):
    data_paths = [f"{outer}/{inner}/_{inner}" for outer in "abc" for inner in range(50)]
    internal_paths = ["a/_quarantine/x", "a/.x.tif.0.draft", "_earlier-0123456789ab/x"]
    write_folder(tmp_path, dict.fromkeys(data_paths + internal_paths, b""))
    assert_rows(
        read_folder(spark, str(tmp_path)).select("path"),
        [(f"file:{tmp_path}/{path}",) for path in data_paths],
    )
    assert read_folder(spark, f"{tmp_path}/{{a,c}}/4?").count() == 20
    assert read_folder(spark, f"{tmp_path}/a/1/_1").count() == 1
    with pytest.raises(FileNotFoundError):
        read_folder(spark, f"{tmp_path}/missing")


def test_scan_detects_corruption_in_file_split_across_tasks(spark, tmp_path, configure):
    configure(CELLS_PER_TASK_CONFIG, 100)
    valid_tiff = encode_tiff(make_random_raster((1, 90, 90)))
    # Deliberately corrupt the cell data in one copy.
    scan = scan_rasters(
        read_folder(
            spark,
            write_folder(
                tmp_path, {"good": valid_tiff, "bad": valid_tiff[:-6] + b"broken"}
            ),
        )
    )
    assert_rows(
        scan.rejected, [(f"file:{tmp_path}/bad", "unreadable", "corrupt cells")]
    )
    assert scan.accepted.count == scan.accepted.rows.count() == 1


def test_oversized_output_is_quarantined(spark, tmp_path, configure):
    configure(FILE_BYTES_SETTING, 20_000)
    files_df = make_files_df(
        spark,
        {
            "small": make_random_raster((1, 9, 9), **PLAINS_GEOREFERENCE),
            "large": make_random_raster((1, 200, 200), **PLAINS_GEOREFERENCE),
        },
    )
    result = reprojection.reproject_files(files_df, str(tmp_path / "files"), 5070)
    for report_df in (
        result.report(),
        reprojection.reproject_to_archive(files_df, str(tmp_path / "archive")),
    ):
        assert_rows(
            report_df.select("source", "status"),
            [("small", "ok"), ("large", "too_large")],
        )
    assert (
        result.n_written == read_archive(spark, str(tmp_path / "archive")).count() == 1
    )
    assert [row[:2] for row in count_quarantined_rows(spark, tmp_path).elements()] == [
        ("large", "too_large")
    ] * 2


def test_second_export_overwrites_previous_output(spark, tmp_path):
    for ids in (range(9), [20, 21]):
        documents_df = make_df(
            spark, "id int", [(doc_id,) for doc_id in ids]
        ).withColumn("doc", F.lit("[1]"))
        assert_rows(
            write_documents(documents_df.repartition(3), str(tmp_path / "out")),
            [(doc_id, "[1]") for doc_id in ids],
        )
    assert (
        not list(tmp_path.glob("out/_draft*")) and (tmp_path / "out/_SUCCESS").exists()
    )


def test_printed_output_is_not_truncated(run, tmp_path):
    write_folder(tmp_path, {f"{i}.tif": b"" for i in range(1200)})
    assert len(run("inventory", tmp_path).splitlines()) == 1 + 1200
