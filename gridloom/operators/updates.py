"""Validate and upsert tile updates. Each row has ``update_id``, ``received_at``, the tile key and ``v``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.cell_types import value_range
from gridloom.functions.columns import first_failed_check
from gridloom.grid import SPACE_TIME_KEY, Layout
from gridloom.operators.joins import with_join_hint

VERSION_COLUMNS = ("received_at", "update_id")


def update_rejection_reason(layout: Layout, cell_type: str) -> Column:
    """Return a column with the first validation check that an update fails, or null if it is valid."""
    min_value, max_value = value_range(cell_type)
    on_grid = F.lit(True)
    if layout.width is not None:
        last_col = (layout.width - 1) // layout.tile_size
        last_row = (layout.height - 1) // layout.tile_size
        on_grid = F.col("tile_col").between(0, last_col) & F.col("tile_row").between(
            0, last_row
        )
    return first_failed_check(
        missing_field=F.expr(
            " AND ".join(
                f"{name} IS NOT NULL"
                for name in (*VERSION_COLUMNS, *SPACE_TIME_KEY, "v")
            )
        ),
        off_grid=on_grid,
        wrong_length=F.size("v") == layout.tile_cells,
        out_of_range=F.coalesce(
            (F.array_min("v") >= min_value) & (F.array_max("v") <= max_value),
            F.lit(True),
        ),
    )


def find_malformed_updates(
    updates: DataFrame, layout: Layout, cell_type: str
) -> DataFrame:
    return updates.withColumn(
        "reason", update_rejection_reason(layout, cell_type)
    ).filter(F.col("reason").isNotNull())


def get_latest_updates(updates: DataFrame, layout: Layout, cell_type: str) -> DataFrame:
    """Return the latest valid update for each tile by ``received_at``, breaking ties by highest ``update_id``."""
    valid_updates = updates.filter(update_rejection_reason(layout, cell_type).isNull())
    latest = F.max_by(
        F.struct("update_id", "received_at", "v"), F.struct(*VERSION_COLUMNS)
    )
    return (
        valid_updates.groupBy(*SPACE_TIME_KEY)
        .agg(latest.alias("winner"))
        .select(*SPACE_TIME_KEY, "winner.*")
    )


def filter_newer_updates(
    latest_updates: DataFrame, stored_tiles: DataFrame
) -> DataFrame:
    """Keep the updates that are newer than the stored version of their tile, without reading the stored cells.

    A tile that has never been updated counts as older than any update. ``action`` is ``replaced`` if the tile
    existed before its first update and ``inserted`` otherwise, regardless of merge order. ``is_new`` is true if
    the tile is not stored yet.
    """
    metadata_types = {
        "received_at": "timestamp_ntz",
        "update_id": "bigint",
        "action": "string",
    }
    missing_columns = {
        name: F.lit(None).cast(dtype)
        for name, dtype in metadata_types.items()
        if name not in stored_tiles.columns
    }
    stored_versions = stored_tiles.withColumns(missing_columns).select(
        *SPACE_TIME_KEY,
        F.struct(*VERSION_COLUMNS).alias("stored"),
        F.coalesce("action", F.lit("replaced")).alias("action"),
    )
    return (
        latest_updates.join(stored_versions, list(SPACE_TIME_KEY), "left")
        .filter(
            F.col("stored.update_id").isNull()
            | (F.struct(*VERSION_COLUMNS) > F.col("stored"))
        )
        .withColumns(
            {
                "action": F.coalesce("action", F.lit("inserted")),
                "is_new": F.col("stored").isNull(),
            }
        )
        .drop("stored")
    )


def upsert_tiles(tiles: DataFrame, replacements: DataFrame) -> DataFrame:
    """Upsert whole tiles into a layer. The layer is not shuffled as long as there are few replacements."""
    keys = replacements.select(*SPACE_TIME_KEY)
    unchanged_tiles = tiles.join(
        with_join_hint(keys, keys.count()), list(SPACE_TIME_KEY), "left_anti"
    )
    return unchanged_tiles.unionByName(replacements.select(*tiles.columns))
