"""Operators on a tiled layer: rows of ``tile_col``, ``tile_row``, usually ``ts``, and one array per band."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.cell_types import convert_value
from gridloom.functions.columns import to_aliased_columns
from gridloom.functions.times import EPOCH_DATE, day_index, timestamp_literal
from gridloom.grid import SPACE_TIME_KEY, TILE_KEY, Layout
from gridloom.operators.packed import cells_column, unpack_tiles

_COVER_GRID_SIDE = 6


class TileBounds(NamedTuple):
    """An inclusive bounding box in tile coordinates. All four fields are ``None`` if it is empty."""

    col_min: int | None
    row_min: int | None
    col_max: int | None
    row_max: int | None

    @staticmethod
    def measures() -> dict[str, str]:
        """Return the SQL aggregate expressions that compute the bounds of a DataFrame of tiles."""
        return {
            f"{axis}_{agg}": f"{agg}(tile_{axis})"
            for agg in ("min", "max")
            for axis in ("col", "row")
        }

    @classmethod
    def of(cls, metrics: Mapping) -> TileBounds:
        return cls(*(metrics[name] for name in cls._fields))

    @property
    def n_tiles(self) -> int:
        return (
            0
            if self.col_min is None
            else (self.col_max - self.col_min + 1) * (self.row_max - self.row_min + 1)
        )


def _join_with_or(conditions: Sequence[str]) -> str:
    """Combine conditions with OR as a balanced tree, so the expression stays shallow even with many conditions."""
    mid = len(conditions) // 2
    return (
        f"({_join_with_or(conditions[:mid])}) OR ({_join_with_or(conditions[mid:])})"
        if mid
        else conditions[0]
    )


def filter_by_bounds(tiles: DataFrame, *rectangles: TileBounds) -> DataFrame:
    """Keep the tiles in any of the rectangles, without clipping. The predicate is pushed down to the Parquet scan."""
    condition_template = (
        "tile_col >= {0} AND tile_col <= {2} AND tile_row >= {1} AND tile_row <= {3}"
    )
    conditions = [
        condition_template.format(*map(int, bounds))
        for bounds in rectangles
        if bounds.n_tiles
    ]
    return tiles.filter(_join_with_or(conditions)) if conditions else tiles.limit(0)


def covering_rectangles(positions: DataFrame, metrics: Mapping) -> list[TileBounds]:
    """Return a few tight rectangles that cover the tile positions, given their ``count`` and bounds in ``metrics``.

    Small inputs get one rectangle per position. Larger ones are bucketed on a coarse grid, omitting empty buckets.
    """
    bounds = TileBounds.of(metrics)
    if bounds.n_tiles <= 1:
        return [bounds]
    spans = bounds.col_max - bounds.col_min, bounds.row_max - bounds.row_min
    bucket_sizes = (
        1 if metrics["count"] <= _COVER_GRID_SIDE**2 else span // _COVER_GRID_SIDE + 1
        for span in spans
    )
    bucket_keys = (
        F.floor((F.col(key) - origin) / size)
        for key, origin, size in zip(TILE_KEY, bounds, bucket_sizes)
    )
    return sorted(
        map(
            TileBounds.of,
            positions.groupBy(*bucket_keys)
            .agg(*to_aliased_columns(TileBounds.measures()))
            .collect(),
        )
    )


def filter_by_time_range(
    tiles: DataFrame, start: datetime | str, end: datetime | str
) -> DataFrame:
    """Keep the tiles from ``start`` to ``end``, inclusive.

    Catalog layers are also filtered on ``year`` and ``day_index`` to enable partition pruning and row group skipping.
    """
    start = timestamp_literal(start)
    end = timestamp_literal(end)
    condition = F.col("ts").between(start, end)
    for name, to_key in (("year", F.year), ("day_index", day_index)):
        if name in tiles.columns:
            condition &= F.col(name).between(to_key(start), to_key(end))
    return tiles.filter(condition)


def filter_by_months(tiles: DataFrame, months: Sequence[date]) -> DataFrame:
    """Keep the rows in the months starting on the given dates, preferring columns that allow predicate pushdown."""
    if not months:
        return tiles.limit(0)
    month_literals = ", ".join(f"DATE '{month}'" for month in months)
    if "month" in tiles.columns:
        return tiles.filter(f"month IN ({month_literals})")
    if "day_index" not in tiles.columns:
        return tiles.filter(f"trunc(ts, 'month') IN ({month_literals})")
    condition_template = "day_index >= datediff('{0}', '{1}') AND day_index <= datediff(last_day('{0}'), '{1}')"
    return tiles.filter(
        _join_with_or(
            [condition_template.format(month, EPOCH_DATE) for month in months]
        )
    )


def filter_by_year(tiles: DataFrame, year: int) -> DataFrame:
    return filter_by_time_range(
        tiles, datetime(year, 1, 1), datetime.max.replace(year=year)
    )


def count_data(band: Column | str) -> Column:
    return F.size(F.array_compact(band))


def sum_data(band: Column | str) -> Column:
    return F.aggregate(
        band, F.lit(0.0), lambda acc, value: F.coalesce(acc + value, acc)
    )


def with_extent(tiles: DataFrame, layout: Layout) -> DataFrame:
    """Add each tile's ``xmin``, ``ymin``, ``xmax`` and ``ymax``."""
    col, row = map(F.col, TILE_KEY)
    return tiles.withColumns(layout.tile_extent(col, row, col, row))


def with_statistics(tiles: DataFrame) -> DataFrame:
    """Add each tile's ``n_data``, and its ``min_v``, ``max_v``, ``sum_v`` and ``mean_v`` (null without data)."""
    band = cells_column(tiles)
    with_stats = tiles.withColumns(
        {
            "n_data": count_data(band),
            "min_v": F.array_min(band),
            "max_v": F.array_max(band),
        }
    )
    with_sum = with_stats.withColumn(
        "sum_v", F.when(F.col("n_data") > 0, sum_data(band))
    )
    return with_sum.withColumn("mean_v", F.try_divide("sum_v", "n_data"))


def convert_tiles(tiles: DataFrame, cell_type: str) -> DataFrame:
    """Convert a layer's cell type. Convert to ``int32`` first to compute any statistic on integer values."""
    band = cells_column(tiles)
    return tiles.withColumn(
        band, F.transform(band, lambda value: convert_value(value, cell_type))
    )


def to_cells(
    tiles: DataFrame, layout: Layout, bands: Sequence[str] = ("v",)
) -> DataFrame:
    """Explode tiles to one row per cell, including NoData, with ``x``, ``y`` and one value per band. Other columns are repeated."""
    (first_band, *other_bands), tiles = bands, unpack_tiles(tiles)
    passthrough_cols = [name for name in tiles.columns if name not in bands]
    cells = tiles.select(
        *passthrough_cols,
        *other_bands,
        F.posexplode(first_band).alias("index", first_band),
    )
    return cells.select(
        *passthrough_cols,
        *layout.cell_of("index"),
        first_band,
        *(F.get(band, "index").alias(band) for band in other_bands),
    )


def to_tiles(
    cells: DataFrame, layout: Layout, keys: Sequence[str] = (), band: str = "v"
) -> DataFrame:
    """Assemble tiles from rows of ``x``, ``y`` and a value, at most one per cell and key. Missing cells become NoData."""
    x, y = F.col("x"), F.col("y")
    entry = F.struct(layout.index_of(x, y).alias("index"), F.col(band).alias("value"))
    tile_entries = cells.groupBy(
        *keys, layout.tile_of(x).alias("tile_col"), layout.tile_of(y).alias("tile_row")
    ).agg(F.sort_array(F.collect_list(entry)).alias("entries"))

    def null_array(length: Column) -> Column:
        return F.array_repeat(F.lit(None).cast(cells.schema[band].dataType), length)

    def pad_with_nulls(item: Column, previous_index: Column) -> Column:
        n_missing = (
            F.coalesce(item["index"], F.lit(layout.tile_cells)) - previous_index - 1
        )
        return F.when(item.isNull(), null_array(n_missing)).otherwise(
            F.array_append(null_array(n_missing), item["value"])
        )

    segments = F.zip_with(
        "entries", F.array_prepend("entries.index", -1), pad_with_nulls
    )
    return tile_entries.select(*keys, *TILE_KEY, F.flatten(segments).alias(band))


def data_cells(tiles: DataFrame, layout: Layout) -> DataFrame:
    """Return the non-null cells with the map coordinates of their centres."""
    cells = to_cells(tiles, layout).filter(F.col("v").isNotNull())
    return cells.withColumns(
        {"map_x": layout.centre_x(F.col("x")), "map_y": layout.centre_y(F.col("y"))}
    )


def aggregate_cells(
    tiles: DataFrame,
    layout: Layout,
    keys: Sequence[Column | str],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Group the cells by ``keys`` and apply the given Spark aggregates to their value ``v``."""
    return to_cells(tiles, layout).groupBy(*keys).agg(*to_aliased_columns(aggregates))


def layer_max(tiles: DataFrame) -> DataFrame:
    return tiles.agg(F.max(F.array_max(cells_column(tiles))).alias("max_v"))


def layer_mean(tiles: DataFrame) -> DataFrame:
    """Return the count, sum and mean of all non-null cells, weighting each cell equally regardless of its tile."""
    totals = tiles.select(F.explode(cells_column(tiles)).alias("v")).selectExpr(
        "count(v) n_data", "sum(v) sum_v"
    )
    return totals.withColumn("mean_v", F.try_divide("sum_v", "n_data"))


def combine_layers(
    left: DataFrame,
    left_layout: Layout,
    right: DataFrame,
    right_layout: Layout,
    func: Callable[[Column, Column], Column],
    keys: Sequence[str] = SPACE_TIME_KEY,
) -> DataFrame:
    """Full outer join two layers on ``keys`` and apply ``func(left, right)`` cell by cell.

    ``in_left`` and ``in_right`` indicate which layers contain the tile; ``v`` is null unless both do.
    """
    if left_layout != right_layout:
        raise ValueError(
            f"layers must share one grid to be combined: {left_layout} is not {right_layout}"
        )
    joined = left.select(*keys, F.col("v").alias("left")).join(
        right.select(*keys, F.col("v").alias("right")), list(keys), "full"
    )
    return joined.select(
        *keys,
        F.col("left").isNotNull().alias("in_left"),
        F.col("right").isNotNull().alias("in_right"),
        F.zip_with("left", "right", func).alias("v"),
    )
