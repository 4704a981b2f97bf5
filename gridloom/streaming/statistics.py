"""Streaming jobs that maintain monthly statistics in a table named ``series``.

A late or corrected tile can change any month, so state can never be evicted. It is therefore stored in Parquet
tables instead of on the executors, and each batch reads and writes only the affected months and locations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridloom.grid import SPACE_TIME_KEY, TILE_KEY
from gridloom.operators.changes import ChangedTiles
from gridloom.operators.cover import Cover
from gridloom.operators.points import (
    PointSet,
    point_monthly_stats,
    filter_tiles_at_points,
)
from gridloom.operators.summaries import Planes, mean_of
from gridloom.operators.temporal import monthly_totals
from gridloom.operators.tiles import filter_by_months
from gridloom.operators.updates import filter_newer_updates, get_latest_updates
from gridloom.operators.zonal import COMPOSITE_MEASURES, composite_statistics
from gridloom.operators.zones import ZoneSet
from gridloom.plans.layers import quarantine_updates
from gridloom.sources.tables import StoredTable, open_monthly_table
from gridloom.streaming.runner import start


def open_zone_table(spark: SparkSession, output: str) -> StoredTable:
    return open_monthly_table(spark, output, "series", ["zone_id", "month"])


def open_point_table(spark: SparkSession, output: str) -> StoredTable:
    return open_monthly_table(spark, output, "series", ["point_id", "month"])


def _totals_to_means(totals: Planes) -> Planes:
    return {"v": mean_of(totals["total"], totals["n"])}


def process_zonal_batch(
    tiles: DataFrame, batch_id: int, zones: ZoneSet, output: str
) -> None:
    """Add daily tiles to each cell's monthly totals and recompute the affected zones and months.

    Addition is not idempotent, so the totals are committed last, together with the batch ID. A retry before that
    commit starts from the same totals and writes the same rows.
    """
    spark = tiles.sparkSession
    totals_table = open_monthly_table(spark, output, "totals", SPACE_TIME_KEY)
    partials_table = open_monthly_table(
        spark, output, "partials", ["shape", "month", *TILE_KEY]
    )
    if totals_table.properties().get("batch_id", -1) >= batch_id:
        return

    changed_tiles = (
        ChangedTiles.by(tiles, monthly=True) if totals_table.has_rows() else None
    )
    previous_totals = changed_tiles and changed_tiles.among(totals_table.read()).drop(
        "month"
    )
    staged_part, _ = totals_table.stage(monthly_totals(tiles, previous_totals))
    updated_totals = totals_table.read_part(staged_part)
    cover = Cover.of(updated_totals, zones)
    keys = ["month", *TILE_KEY]
    partials = partials_table.upsert(
        cover.measure(
            updated_totals,
            keys,
            COMPOSITE_MEASURES,
            inputs=["n", "total"],
            prepare=_totals_to_means,
        )
    )
    if changed_tiles:
        affected_keys = partials.select("shape", "month").distinct()
        partials = filter_by_months(partials_table.read(), changed_tiles.months).join(
            affected_keys, affected_keys.columns, "left_semi"
        )
    open_zone_table(spark, output).upsert(
        zones.per_zone(composite_statistics(partials))
    )
    totals_table.merge(staged_part, {"batch_id": batch_id})


def stream_zonal_monthly(
    tiles: DataFrame, zones: ZoneSet, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``n_cells``, ``mean_v`` and ``max_v`` per zone and month. Each tile must arrive only once."""
    writer = tiles.writeStream.foreachBatch(
        lambda batch_df, batch_id: process_zonal_batch(
            batch_df, batch_id, zones, output
        )
    )
    return start(writer, output, "zonal-monthly", every)


def process_point_batch(
    updates: DataFrame, points: PointSet, cell_type: str, output: str
) -> None:
    """Upsert the latest version of each tile that contains a point, and recompute the affected months."""
    spark = updates.sparkSession
    layout = points.layout
    tiles_table = open_monthly_table(spark, output, "tiles", SPACE_TIME_KEY)
    quarantine_updates(updates, layout, cell_type, output)
    latest_updates = get_latest_updates(
        filter_tiles_at_points(updates, points), layout, cell_type
    )
    if tiles_table.has_rows():
        changed_tiles = ChangedTiles.by(latest_updates, monthly=True)
        tiles_table.upsert(
            filter_newer_updates(
                latest_updates, changed_tiles.among(tiles_table.read())
            ).drop("action", "is_new")
        )
        affected_df = changed_tiles.among(tiles_table.read())
    else:
        affected_df = tiles_table.upsert(latest_updates)
    open_point_table(spark, output).upsert(point_monthly_stats(affected_df, points))


def stream_point_monthly(
    updates: DataFrame,
    points: PointSet,
    cell_type: str,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain monthly statistics per point from a stream in which corrections replace earlier values."""
    writer = updates.writeStream.foreachBatch(
        lambda batch_df, _: process_point_batch(batch_df, points, cell_type, output)
    )
    return start(writer, output, "point-monthly", every)
