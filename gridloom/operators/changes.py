"""Filter a large table to the keys affected by a small incremental load."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.functions.times import month_start
from gridloom.grid import SPACE_TIME_KEY, TILE_KEY
from gridloom.operators.joins import with_join_hint
from gridloom.operators.tiles import (
    TileBounds,
    filter_by_time_range,
    filter_by_months,
    filter_by_bounds,
)
from gridloom.session import materialize_with_metrics


@dataclass(frozen=True)
class ChangedTiles:
    """Distinct keys of the changed tiles, with their count and bounds.

    Each key is a tile position and a ``ts``. If ``monthly`` is set, it covers the whole month starting at ``ts``.
    """

    keys: DataFrame
    monthly: bool
    measured: dict

    @classmethod
    def by(cls, changed: DataFrame, monthly: bool = False) -> ChangedTiles:
        ts = month_start("ts").cast("timestamp_ntz") if monthly else F.col("ts")
        end = F.add_months(F.max("ts"), 1) if monthly else F.max("ts")
        keys, metrics = materialize_with_metrics(
            changed.select(ts.alias("ts"), *TILE_KEY).distinct(),
            count=F.count("*"),
            start=F.min("ts").cast("string"),
            end=end.cast("string"),
            months=F.array_join(F.collect_set(month_start("ts").cast("string")), " "),
            **TileBounds.measures(),
        )
        return cls(keys, monthly, metrics)

    @property
    def count(self) -> int:
        return self.measured["count"]

    @property
    def months(self) -> list[date]:
        return sorted(map(date.fromisoformat, self.measured["months"].split()))

    def among(self, tiles: DataFrame) -> DataFrame:
        """Return the rows matching the changed keys. Month, spatial and time filters are pushed down to the scan."""
        if not self.count:
            return tiles.limit(0)
        pruned = filter_by_months(
            filter_by_bounds(tiles, TileBounds.of(self.measured)), self.months
        )
        pruned = filter_by_time_range(
            pruned, self.measured["start"], self.measured["end"]
        )
        pruned = pruned.withColumn(
            "_ts",
            month_start("ts").cast("timestamp_ntz") if self.monthly else F.col("ts"),
        )
        keys = with_join_hint(self.keys.withColumnRenamed("ts", "_ts"), self.count)
        return pruned.join(keys, ["_ts", *TILE_KEY], "left_semi").select(*tiles.columns)

    def mark_new(self, tiles: DataFrame, existing: DataFrame) -> DataFrame:
        """Add an ``is_new`` flag to the changed tiles, true for those missing from ``existing``.

        ``existing`` must have at most one row per changed key.
        """
        existing_keys = with_join_hint(
            self.among(existing).select(*SPACE_TIME_KEY, F.lit(False).alias("is_new")),
            self.count,
        )
        return tiles.join(existing_keys, list(SPACE_TIME_KEY), "left").fillna(
            True, "is_new"
        )
