import numpy as np
import pyarrow.parquet as pq
import pytest

from gridloom.grid import Layout
from gridloom.operators.packed import pack_tiles
from gridloom.plans.layers import (
    merge_updates,
    refresh_monthly_maps,
    write_monthly_maps,
    write_overviews,
)
from gridloom.sources.catalog import Catalog, UnknownLayerError
from gridloom.sources.tables import StoredTable, quarantine
from tests.support.frames import assert_rows, assert_same_frame
from tests.support.made_up import (
    make_df,
    noon_on_day,
    make_matrix_with_nodata,
    make_tile_rows,
)

LAYOUT = Layout(3857, 100.0, 200.0, 10.0, 10.0, 32, 32, tile_size=2)
TILE_COLUMNS = ["ts", "tile_col", "tile_row", "v"]


@pytest.fixture
def catalog(spark, tmp_path):
    return Catalog(spark, str(tmp_path / "my catalog"))


def write(catalog, name, rows, zoom=0):
    return catalog.write(
        name, make_df(catalog.spark, "rain_tiles", rows), LAYOUT, "uint16", zoom
    )


def test_overwrite_replaces_only_target_layer(catalog):
    assert catalog.layers().count() == 0
    old_rows = make_tile_rows(make_matrix_with_nodata((4, 4)), 2)
    new_rows = make_tile_rows(
        make_matrix_with_nodata((2, 4), 1), 2, noon_on_day(400), corner=(3, 5)
    )
    for name, zoom in [("rain", 0), ("rain", 1), ("../odd: *name", 0)]:
        write(catalog, name, old_rows, zoom)
    snapshot_df = catalog.read("rain")
    write(catalog, "rain", new_rows)

    assert_rows(catalog.read("rain").select(TILE_COLUMNS), new_rows)
    for unchanged_df in (
        snapshot_df,
        catalog.read("rain", 1),
        catalog.read("../odd: *name"),
    ):
        assert_rows(unchanged_df.select(TILE_COLUMNS), old_rows)
    layers_df = (
        catalog.layers()
        .filter("zoom = 0")
        .select("name", "n_tiles", "ts_min", "xmin", "ymin", "xmax", "ymax")
    )
    assert_rows(
        layers_df,
        [
            ("rain", 2, noon_on_day(400), 160, 80, 200, 100),
            ("../odd: *name", 4, noon_on_day(0), 100, 160, 140, 200),
        ],
    )


def test_unknown_layer_raises(catalog):
    write(catalog, "rain", [])
    for name, zoom in [("rain", 3), ("Rain", 0)]:
        for lookup in (catalog.attributes, catalog.read):
            with pytest.raises(UnknownLayerError):
                lookup(name, zoom)


def test_failed_write_preserves_existing_layer(spark, catalog):
    rows = make_tile_rows(make_matrix_with_nodata((4, 4)), 2)
    original_attributes = write(catalog, "rain", rows)
    failing_df = (
        make_df(spark, "rain_tiles", rows)
        .repartition(2)
        .filter("assert_true(tile_col = 0, 'made-up failure') IS NULL")
    )
    with pytest.raises(Exception, match="made-up failure"):
        catalog.write("rain", failing_df, LAYOUT, "uint16")
    assert catalog.attributes("rain") == original_attributes
    assert_rows(catalog.read("rain").select(TILE_COLUMNS), rows)


def test_files_are_range_partitioned_and_sorted_by_z_index(
    catalog, configure, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    write(
        catalog,
        "rain",
        [
            row
            for day in range(8)
            for row in make_tile_rows(np.ones((16, 16)), 2, noon_on_day(day))
        ],
    )
    z_indexes_by_file = sorted(
        pq.ParquetFile(path).read()["z_index"].to_pylist()
        for path in tmp_path.rglob("*.parquet")
    )
    assert (
        len(z_indexes_by_file) > 1
        and (np.diff(np.concatenate(z_indexes_by_file)) > 0).all()
    )


def test_registered_tables_are_readable_as_layers(spark, catalog, tmp_path):
    rows = [
        (noon_on_day(0), band, col, 0, [col] * 4)
        for band, col in [("B4", 1), ("B4", 1), ("b4", 2), ("a/b", 3), ("", 4)]
    ]
    make_df(spark, "band_tiles", rows).write.parquet(str(tmp_path / "bands"))
    assert (
        catalog.register(
            "band_", str(tmp_path / "bands"), LAYOUT, "uint16", split_by="band"
        )
        == 4
    )
    for _, band, col, *_ in rows:
        assert catalog.attributes(f"band_{band}").bounds == (col, 0, col, 0)
        assert_rows(catalog.read(f"band_{band}"), [(noon_on_day(0), col, 0, [col] * 4)])


def test_repeated_upserts_do_not_rewrite_unaffected_files(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "numbers", ["key"])
    expected = dict.fromkeys(range(500), 0)
    table.replace(
        make_df(spark, "key int, value int", expected.items()).repartitionByRange(
            3, "key"
        )
    )
    base_folder = table.folders()[0]
    for step in range(1, 16):
        changes = {step % 4: step, 1000 + step: step}
        table.upsert(make_df(spark, "key int, value int", changes.items()))
        expected |= changes
    assert_rows(table.read(), expected.items())
    assert table.folders()[0] == base_folder


def test_merge_into_registered_layer_leaves_source_table_unchanged(
    spark, catalog, tmp_path
):
    rows = [
        (noon_on_day(0), band, col, 0, [col] * 4)
        for band in ("B4", "B5")
        for col in (1, 1, 2)
    ]
    make_df(spark, "band_tiles", rows).repartition(3).write.parquet(
        str(tmp_path / "bands")
    )
    catalog.register("", str(tmp_path / "bands"), LAYOUT, "uint16", split_by="band")
    merge_updates(
        catalog, "B4", make_df(spark, "rain_updates", [update(1, 50, 0, 2, [9] * 4)])
    )
    assert_rows(
        catalog.read("B4").select("tile_col", "v"), [(1, [1] * 4), (2, [9] * 4)]
    )
    assert_rows(
        catalog.read("B5").select("tile_col", "v"), [(1, [1] * 4), (2, [2] * 4)]
    )


def update(update_id, received_day, day, col, cells):
    return (
        update_id,
        noon_on_day(received_day),
        None if day is None else noon_on_day(day),
        col,
        0,
        cells,
    )


UPDATE_BATCHES = [
    [
        update(1, 50, 0, 0, [1] * 4),
        update(2, 50, 9, 7, [2] * 4),
        update(2, 50, 9, 7, [2] * 4),
    ],
    [
        update(3, 50, 0, 0, [None] * 4),
        update(4, 40, 9, 7, [4] * 4),
        update(5, 99, 0, 0, [70000] * 4),
    ],
]
MALFORMED_UPDATES = [
    update(6, 99, 0, 1, [1]),
    update(7, 99, None, 1, [1] * 4),
    update(8, 99, 0, 16, [1] * 4),
    update(9, 99, 0, 1, None),
]


@pytest.mark.parametrize("packed", [False, True])
@pytest.mark.parametrize("loads", [UPDATE_BATCHES, UPDATE_BATCHES[::-1]])
def test_merge_updates_is_order_independent_and_idempotent(
    spark, catalog, loads, packed
):
    initial_df = make_df(spark, "rain_tiles", make_tile_rows(np.zeros((2, 4)), 2))
    catalog.write(
        "rain", pack_tiles(initial_df) if packed else initial_df, LAYOUT, "uint16"
    )
    for batch in [*loads, loads[0] + MALFORMED_UPDATES]:
        layer = merge_updates(catalog, "rain", make_df(spark, "rain_updates", batch))

    merged_df = catalog.read("rain").select("tile_col", "v", "action", "update_id")
    assert_rows(
        merged_df,
        [(0, [None] * 4, "replaced", 3), (1, [0] * 4), (7, [2] * 4, "inserted", 2)],
    )
    assert (layer.n_tiles, layer.bounds, layer.ts_min, layer.ts_max) == (
        3,
        (0, 0, 7, 0),
        str(noon_on_day(0)),
        str(noon_on_day(9)),
    )
    quarantine_table = quarantine(
        spark, catalog.folder_of("rain"), "updates", ["update_id"]
    )
    reasons_df = quarantine_table.read().select("update_id", "reason")
    assert_rows(
        reasons_df,
        enumerate(
            [
                "out_of_range",
                "wrong_length",
                "missing_field",
                "off_grid",
                "missing_field",
            ],
            5,
        ),
    )


def test_compaction_preserves_tiles_and_versions(spark, catalog):
    write(catalog, "rain", make_tile_rows(np.zeros((2, 4)), 2))
    layer = merge_updates(
        catalog, "rain", make_df(spark, "rain_updates", UPDATE_BATCHES[1])
    )
    before_df = catalog.read("rain")
    unused_before = catalog.unused_folders("rain")
    catalog.compact("rain")
    assert_same_frame(catalog.read("rain").select(before_df.columns), before_df)
    assert (
        catalog.attributes("rain") == layer
        and len(catalog.unused_folders("rain")) == len(unused_before) + 2
    )


def test_incremental_monthly_refresh_matches_full_recompute(spark, catalog):
    write(
        catalog,
        "rain",
        [
            row
            for day in (0, 30, 31)
            for row in make_tile_rows(
                make_matrix_with_nodata((2, 4), day), 2, noon_on_day(day)
            )
        ],
    )
    write_monthly_maps(catalog, "refreshed", catalog.read("rain"), LAYOUT)
    for batch in [*UPDATE_BATCHES, UPDATE_BATCHES[1]]:
        updates_df = make_df(spark, "rain_updates", batch)
        merge_updates(catalog, "rain", updates_df)
        refresh_monthly_maps(catalog, "refreshed", catalog.read("rain"), updates_df)
    recomputed = write_monthly_maps(catalog, "recomputed", catalog.read("rain"), LAYOUT)
    assert_same_frame(
        *(
            catalog.read(name).select(*TILE_COLUMNS, "n")
            for name in ("refreshed", "recomputed")
        )
    )
    assert catalog.attributes("refreshed").n_tiles == recomputed.n_tiles == 5


def test_write_overviews_creates_one_layer_per_zoom(spark, catalog):
    write_overviews(
        catalog,
        "overview",
        make_df(spark, "rain_tiles", make_tile_rows(np.full((16, 32), 3), 2)),
        LAYOUT,
    )
    assert_rows(
        catalog.layers().select("zoom", "grid.cell_w", "n_tiles"),
        [(0, 160, 1), (1, 80, 2), (2, 40, 8), (3, 20, 32)],
    )
    assert_rows(
        catalog.read("overview", 0).select(TILE_COLUMNS),
        [(noon_on_day(0), 0, 0, [3, 3, None, None])],
    )
