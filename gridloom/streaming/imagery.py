"""Streaming job that reports on each imagery tile as soon as all its bands have arrived.

A tile may stay incomplete indefinitely, so pending bands are buffered in a Parquet table, not in executor memory.
Reports are committed before their bands are evicted and reported tiles are never reprocessed, so batches are
idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridloom.functions.vegetation import SCENE_BANDS
from gridloom.grid import SPACE_TIME_KEY
from gridloom.operators.bands import stack_bands, with_vegetation_stats
from gridloom.operators.changes import ChangedTiles
from gridloom.session import materialize
from gridloom.sources.tables import StoredTable, open_monthly_table
from gridloom.streaming.runner import start


def _open_reports_table(spark: SparkSession, output: str) -> StoredTable:
    return open_monthly_table(spark, output, "reports", SPACE_TIME_KEY)


def process_vegetation_batch(tiles: DataFrame, output: str) -> None:
    """Merge new bands with the pending ones and report complete tiles. Reported tiles are never written again."""
    spark = tiles.sparkSession
    keys = list(SPACE_TIME_KEY)
    reports_table = _open_reports_table(spark, output)
    pending_table = open_monthly_table(spark, output, "waiting", keys)
    stacks = stack_bands(tiles)
    changed_tiles = ChangedTiles.by(tiles)
    if reports_table.has_rows():
        stacks = stacks.join(
            changed_tiles.among(reports_table.read()).hint("merge"), keys, "left_anti"
        )
    if pending_table.has_rows():
        stored_df = changed_tiles.among(pending_table.read()).select(
            *keys, F.struct(*SCENE_BANDS).alias("stored")
        )
        stacks = stacks.join(stored_df.hint("merge"), keys, "left")
        stacks = stacks.select(
            *keys,
            *(F.coalesce(band, f"stored.{band}").alias(band) for band in SCENE_BANDS),
        )
    pending_band_cols = {
        band: F.when(F.isnull("n_cloudy"), F.col(band)) for band in SCENE_BANDS
    }
    stacks = materialize(with_vegetation_stats(stacks).withColumns(pending_band_cols))
    reports_table.append(stacks.filter("n_cloudy IS NOT NULL").drop(*SCENE_BANDS))
    pending_table.upsert(
        stacks.filter("n_cloudy IS NULL"), replacing=changed_tiles.keys
    )


def stream_vegetation_reports(
    tiles: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Write exactly one report per tile and satellite pass, however far apart its bands arrive."""
    writer = tiles.writeStream.foreachBatch(
        lambda batch_df, _: process_vegetation_batch(batch_df, output)
    )
    return start(writer, output, "vegetation", every)


def read_vegetation_reports(spark: SparkSession, output: str) -> DataFrame:
    """Read the committed reports: ``n_cloudy``, ``n_ndvi`` and ``mean_ndvi`` per tile and satellite pass."""
    return _open_reports_table(spark, output).read().drop("month")
