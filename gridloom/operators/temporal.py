"""Per-cell time series operators for daily layers: composites, extremes, spells, gaps and trends.

A layer has at most one tile per position and day, so the date range bounds the length of each position's series.
Series are shuffled as tiles and streamed in time order, keeping only a few tiles' worth of state in memory.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridloom.functions.times import month_start
from gridloom.grid import TILE_KEY, Layout
from gridloom.operators.fold import average_tiles, aggregate_tiles
from gridloom.operators.joins import with_join_hint
from gridloom.operators.packed import cells_column, unpack_tiles
from gridloom.operators.summaries import Planes, count_of, mean_of, sum_of
from gridloom.operators.tasks import map_groups, repartition_by
from gridloom.operators.tiles import (
    TileBounds,
    covering_rectangles,
    to_cells,
    filter_by_bounds,
)
from gridloom.session import materialize_with_metrics


def monthly_composite(tiles: DataFrame) -> DataFrame:
    """Return one tile per ``month`` and position, with each cell's mean ``v`` over its ``n`` days of data."""
    return average_tiles(tiles.withColumn("month", month_start("ts")), ["month"])


def monthly_totals(
    tiles: DataFrame, previous_totals: DataFrame | None = None
) -> DataFrame:
    """Return one tile per position and month start ``ts``, with each cell's ``n`` days of data and their ``total``.

    Pass an earlier result as ``previous_totals`` to update it incrementally with the new tiles.
    """
    output_schema = "n array<int>, total array<double>"
    tiles_by_month = tiles.withColumn("ts", month_start("ts").cast("timestamp_ntz"))
    totals = aggregate_tiles(
        tiles_by_month, ["ts"], [count_of("n"), sum_of("total")], columns=output_schema
    )
    if previous_totals is None:
        return totals
    sums = [sum_of("n", band="n"), sum_of("total", band="total")]
    return aggregate_tiles(
        totals.unionByName(previous_totals),
        ["ts"],
        sums,
        inputs=["n", "total"],
        columns=output_schema,
    )


def sort_series_within_partitions(
    series: DataFrame, key_col: str, time_col: str
) -> DataFrame:
    """Repartition by key and sort by key and time. Unlike a global sort, this does not compute the series twice."""
    return series.repartition(key_col).sortWithinPartitions(key_col, time_col)


def yearly_summary(tiles: DataFrame, wet_threshold: float) -> DataFrame:
    """Return one tile per ``year`` and position, with each cell's ``n_days``, ``total_v``, ``wet_days`` and ``stddev_v``.

    For other keys or aggregates, call :func:`gridloom.operators.fold.aggregate_tiles` in the same way.
    """

    def add_stddev(planes: Planes) -> Planes:
        variance_numerator = (
            planes["n_days"] * planes["squares"] - planes["total_v"] ** 2
        )
        return {
            **planes,
            "stddev_v": mean_of(
                np.sqrt(np.maximum(variance_numerator, 0)), planes["n_days"]
            ),
        }

    wet_days = count_of("wet_days", lambda v: v >= wet_threshold)
    return aggregate_tiles(
        tiles.withColumn("year", F.year("ts")),
        ["year"],
        [count_of("n_days"), sum_of("total_v"), wet_days, sum_of("squares", np.square)],
        finish=add_stddev,
        columns="n_days array<bigint>, total_v array<double>, wet_days array<bigint>, stddev_v array<double>",
    )


def _with_epoch_day(tiles: DataFrame) -> DataFrame:
    return unpack_tiles(tiles).select(
        *TILE_KEY, F.unix_date(F.col("ts").cast("date")).alias("day"), "v"
    )


def _map_tile_series(tiles: DataFrame, func: Callable, added_schema: str) -> DataFrame:
    return map_groups(
        _with_epoch_day(tiles), TILE_KEY, func, added_schema, order=["day"]
    )


def max_rolling_sum(tiles: DataFrame, layout: Layout, window_days: int) -> DataFrame:
    """Return each cell's maximum sum ``total_v`` over ``window_days`` consecutive days that all have data.

    ``first_day`` is the start of the earliest such window, and ``n_windows`` is the number of complete windows.
    """

    def find_max_window(series):
        window = deque(maxlen=window_days)
        max_total = np.full(layout.tile_cells, -np.inf)
        first_day, n_windows = np.zeros((2, layout.tile_cells), np.int64)
        for tile in series:
            window.append(tile)
            if (
                len(window) == window_days
                and window[0].day == tile.day - window_days + 1
            ):
                total = sum((window_tile.v for window_tile in window), np.float64(0))
                n_windows += ~np.isnan(total)
                first_day[total > max_total] = window[0].day
                max_total = np.fmax(max_total, total)
        if n_windows.any():
            yield n_windows, max_total, first_day

    max_windows = _map_tile_series(
        tiles,
        find_max_window,
        "n_windows array<bigint>, total_v array<double>, first_day array<int>",
    )
    cells = to_cells(max_windows, layout, ["n_windows", "total_v", "first_day"]).filter(
        "n_windows > 0"
    )
    return cells.select(
        "x",
        "y",
        "total_v",
        F.date_from_unix_date("first_day").alias("first_day"),
        "n_windows",
    )


def longest_spell(
    tiles: DataFrame, layout: Layout, predicate: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Return each cell's longest run of consecutive days satisfying ``predicate``. NoData and missing days end a run.

    ``n_days`` is its length, ``first_day`` the start of the earliest such run, and ``n_spells`` counts all runs.
    """

    def find_longest_run(series):
        run_length, max_length, last_day, n_spells = np.zeros(
            (4, layout.tile_cells), np.int32
        )
        expected_day = None
        for tile in series:
            if tile.day != expected_day:
                run_length[:] = 0
            expected_day = tile.day + 1
            run_length += 1
            run_length *= predicate(tile.v) & ~np.isnan(tile.v)
            n_spells += run_length == 1
            last_day[run_length > max_length] = tile.day
            np.maximum(max_length, run_length, out=max_length)
        if max_length.any():
            yield max_length, last_day - max_length + 1, n_spells

    spells = _map_tile_series(
        tiles,
        find_longest_run,
        "n_days array<int>, first_day array<int>, n_spells array<bigint>",
    )
    cells = to_cells(spells, layout, ["n_days", "first_day", "n_spells"]).filter(
        "n_days > 0"
    )
    return cells.select(
        "x",
        "y",
        "n_days",
        F.date_from_unix_date("first_day").alias("first_day"),
        "n_spells",
    )


def trailing_means(tiles: DataFrame, targets: DataFrame, window_days: int) -> DataFrame:
    """For each target position and ``day``, return each cell's mean ``v`` over the ``window_days`` days ending that day.

    Only the target positions are shuffled. Request rows are interleaved with each position's time series, so a tile
    is read once regardless of how many windows include it.
    """

    def compute_means(series):
        window = deque()
        for row in series:
            while window and window[0].day <= row.day - window_days:
                window.popleft()
            if row.v is not None:
                window.append(row)
            elif window:
                values = np.array([tile.v for tile in window], np.float64)
                yield row.day, mean_of(
                    np.nansum(values, axis=0), (~np.isnan(values)).sum(axis=0)
                )

    requests = targets.select(
        *TILE_KEY, F.unix_date("day").alias("day"), F.lit(True).alias("request")
    ).distinct()
    requests, metrics = materialize_with_metrics(
        requests, count="count(*)", **TileBounds.measures()
    )
    positions = with_join_hint(requests.select(*TILE_KEY).distinct(), metrics["count"])
    matched_tiles = filter_by_bounds(
        tiles, *covering_rectangles(requests, metrics)
    ).join(positions, list(TILE_KEY), "left_semi")
    rows = (
        _with_epoch_day(matched_tiles)
        .withColumn("request", F.lit(False))
        .unionByName(requests, allowMissingColumns=True)
    )
    means = map_groups(
        rows,
        TILE_KEY,
        compute_means,
        "day int, v array<double>",
        order=["day", "request"],
    )
    return means.withColumn("day", F.date_from_unix_date("day"))


def find_coverage_gaps(tiles: DataFrame) -> DataFrame:
    """Find runs of consecutive days with a missing or empty tile, between each position's first and last day.

    ``n_empty`` counts the days in a gap whose tile is stored but empty.
    """
    day, is_empty = F.col("day"), F.col("empty")
    window_spec = Window.partitionBy(*TILE_KEY).orderBy("day")
    days = tiles.selectExpr(
        *TILE_KEY,
        "date(ts) AS day",
        f"array_max({cells_column(tiles)}) IS NULL AS empty",
    )
    # Each stored day's interval covers the missing days before it, plus the day itself if its tile is empty.
    intervals = days.withColumns(
        {
            "start": F.coalesce(F.lag(day).over(window_spec) + 1, day),
            "end": F.when(is_empty, day).otherwise(day - 1),
            "good_days_before": F.count_if(~is_empty).over(
                window_spec.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    )
    return (
        intervals.filter(F.col("start") <= F.col("end"))
        .groupBy(*TILE_KEY, "good_days_before")
        .agg(
            F.min("start").alias("first_day"),
            F.max("end").alias("last_day"),
            (F.datediff(F.max("end"), F.min("start")) + 1).alias("n_days"),
            F.count_if(is_empty).cast("int").alias("n_empty"),
        )
        .drop("good_days_before")
    )


def monthly_trend(
    tiles: DataFrame, layout: Layout, base_year: int, min_months: int = 3
) -> DataFrame:
    """Fit a least-squares line to each cell's monthly means, with time in months since January of ``base_year``."""
    month_index = (F.year("month") - base_year) * 12 + F.month("month") - 1
    monthly_means = repartition_by(
        monthly_composite(tiles).select(*TILE_KEY, month_index.alias("t"), "v"),
        TILE_KEY,
    )
    monthly_means = monthly_means.withColumn(
        "stored", F.count("*").over(Window.partitionBy(*TILE_KEY))
    )
    cells = to_cells(
        monthly_means.filter(F.col("stored") >= min_months), layout
    ).filter(F.col("v").isNotNull())
    trends = cells.groupBy(*TILE_KEY, "x", "y").agg(
        F.count("*").cast("int").alias("n_months"),
        F.regr_slope("v", "t").alias("slope"),
        F.regr_intercept("v", "t").alias("intercept"),
    )
    return trends.filter(F.col("n_months") >= min_months).drop(*TILE_KEY)
