"""Layer-wide, point and zonal statistics for a stored layer, looked up by name."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from gridloom.grid import Layout
from gridloom.operators import zonal
from gridloom.operators.documents import build_series_documents, build_summary_documents
from gridloom.operators.points import PointSet, point_monthly_stats, point_series
from gridloom.operators.temporal import sort_series_within_partitions
from gridloom.operators.tiles import layer_max, layer_mean
from gridloom.operators.zones import ZoneSet


class Statistic(NamedTuple):
    """Definition of a statistic: its operator, result column, JSON label and, for a time series, time column."""

    compute: Callable[..., DataFrame]
    column: str
    label: str
    time: str | None = None


LAYER_STATISTICS = {
    "max": Statistic(layer_max, "max_v", "max"),
    "mean": Statistic(layer_mean, "mean_v", "mean"),
}
POINT_STATISTICS = {
    "daily": Statistic(point_series, "v", "raw", "ts"),
    "monthly-max": Statistic(point_monthly_stats, "max_v", "max", "month"),
    "monthly-mean": Statistic(point_monthly_stats, "mean_v", "mean", "month"),
}
ZONAL_STATISTICS = {
    "max": Statistic(zonal.zonal_max, "max_v", "max"),
    "mean": Statistic(zonal.zonal_totals, "mean_v", "mean"),
    "daily-mean": Statistic(zonal.zonal_daily, "mean_v", "mean", "ts"),
    "monthly-max": Statistic(zonal.zonal_monthly, "max_v", "max", "month"),
    "monthly-mean": Statistic(zonal.zonal_monthly, "mean_v", "mean", "month"),
}


def _format_result(
    df: DataFrame, keys: list[str], statistic: Statistic, model: str | None
) -> DataFrame:
    _, value_col, label, time_col = statistic
    if time_col is None:
        return (
            build_summary_documents(df, keys, model, {label: value_col})
            if model
            else df.select(*keys, value_col)
        )
    if model:
        return build_series_documents(df, *keys, time_col, model, {label: value_col})
    return sort_series_within_partitions(
        df.select(*keys, time_col, value_col), *keys, time_col
    )


def total(tiles: DataFrame, name: str, model: str | None = None) -> DataFrame:
    """Compute the named statistic over the whole layer.

    As with the point and zonal statistics, passing ``model`` returns JSON documents in the ``doc`` column.
    """
    return _format_result(
        LAYER_STATISTICS[name].compute(tiles), [], LAYER_STATISTICS[name], model
    )


def at_points(
    tiles: DataFrame,
    layout: Layout,
    points: DataFrame,
    name: str,
    model: str | None = None,
) -> DataFrame:
    return _format_result(
        POINT_STATISTICS[name].compute(tiles, PointSet.on(points, layout)),
        ["point_id"],
        POINT_STATISTICS[name],
        model,
    )


def in_zones(
    tiles: DataFrame,
    layout: Layout,
    zones: DataFrame,
    name: str,
    model: str | None = None,
) -> DataFrame:
    return _format_result(
        ZONAL_STATISTICS[name].compute(tiles, ZoneSet.on(zones, layout)),
        ["zone_id"],
        ZONAL_STATISTICS[name],
        model,
    )
