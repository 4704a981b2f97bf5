"""Zonal statistics: aggregates of a layer's cells inside polygons.

Each task pre-aggregates the tiles it reads to one small row per shape and key. Spark merges these partial aggregates,
and the result is mapped back to every zone that has that shape.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from gridloom.functions.crs import LON_LAT, WEB_MERCATOR, transform
from gridloom.functions.times import month_start
from gridloom.grid import Layout
from gridloom.operators.cover import Cover
from gridloom.operators.packed import cells_column, unpack_tiles
from gridloom.operators.quantiles import quantiles_from_counts, approx_quantiles
from gridloom.operators.rasterise import explode_runs
from gridloom.operators.summaries import (
    Measure,
    Planes,
    count_of,
    max_of,
    min_of,
    sum_of,
)
from gridloom.operators.temporal import monthly_composite
from gridloom.operators.tiles import filter_by_year
from gridloom.operators.zones import ZoneSet

_SPARK_AGGREGATES = {np.add: F.sum, np.fmax: F.max, np.fmin: F.min}
_COUNT_AND_SUM_MEASURES = (count_of("n_data"), sum_of("sum_v"))
_COUNT_AND_MEAN_EXPRS = (
    "bigint(n_data) AS n_data",
    "try_divide(sum_v, n_data) AS mean_v",
)

# Partial aggregates over the cells' monthly means, finalised by composite_statistics.
COMPOSITE_MEASURES = (*_COUNT_AND_SUM_MEASURES, max_of("max_v"))


def _merged(
    partials: DataFrame, keys: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    return partials.groupBy("shape", *keys).agg(
        *(_SPARK_AGGREGATES[m.operation](m.name).alias(m.name) for m in measures)
    )


def _aggregate_per_shape(
    tiles: DataFrame,
    zones: ZoneSet,
    keys: Sequence[str],
    measures: Sequence[Measure],
    **kwargs,
) -> DataFrame:
    return _merged(
        Cover.of(tiles, zones).measure(tiles, keys, measures, **kwargs), keys, measures
    )


def _cast_to_cell_type(tiles: DataFrame, name: str) -> str:
    """Return a SQL expression that casts a cell-valued measure, such as a min or max, back to the cell type."""
    return f"CAST({name} AS {tiles.schema[cells_column(tiles)].dataType.elementType.simpleString()}) AS {name}"


def zonal_summary(
    tiles: DataFrame,
    zones: ZoneSet,
    keys: Sequence[str],
    measures: Sequence[Measure],
    **kwargs,
) -> DataFrame:
    """Compute ``measures`` as doubles over the cells inside each zone, grouped by the tile columns in ``keys``.

    A zone gets a row for every key where a stored tile has a cell inside it, even a NoData cell. To read more than
    the band ``v``, pass ``inputs`` and ``prepare`` as for :func:`gridloom.operators.fold.aggregate_tiles`.
    """
    return zones.per_zone(_aggregate_per_shape(tiles, zones, keys, measures, **kwargs))


def _values_per_shape(tiles: DataFrame, zones: ZoneSet) -> DataFrame:
    tiles = unpack_tiles(tiles)
    parts = Cover.of(tiles, zones).join(tiles).select(*tiles.columns, F.inline("parts"))
    return explode_runs(parts, zones.layout.tile_cells).withColumn(
        "v", F.get("v", "index")
    )


def zonal_values(tiles: DataFrame, zones: ZoneSet) -> DataFrame:
    """Return one row per zone and cell inside it, with ``x``, ``y`` and ``v``, for use with any Spark aggregate."""
    return zones.per_zone(
        _values_per_shape(tiles, zones)
        .select("*", *zones.layout.cell_of("index"))
        .drop("index")
    )


def zonal_max(tiles: DataFrame, zones: ZoneSet) -> DataFrame:
    """Return each zone's maximum value ``max_v`` over all timestamps."""
    return zonal_summary(tiles, zones, [], [max_of("max_v")]).selectExpr(
        "zone_id", _cast_to_cell_type(tiles, "max_v")
    )


def zonal_totals(tiles: DataFrame, zones: ZoneSet) -> DataFrame:
    """Return each zone's ``n_data``, ``mean_v`` and ``max_v`` over all timestamps, weighting all values equally."""
    totals = zonal_summary(
        tiles, zones, [], [*_COUNT_AND_SUM_MEASURES, max_of("max_v")]
    )
    return totals.selectExpr("zone_id", *_COUNT_AND_MEAN_EXPRS, "max_v")


def zonal_yearly_mean(
    tiles: DataFrame, zones: ZoneSet, year: int | None = None
) -> DataFrame:
    """Return ``n_data`` and ``mean_v`` per zone and calendar year, optionally for a single year.

    ``mean_to_dec30`` ends the year at 31 December 00:00 instead, for comparison with reports that use that cutoff.
    """
    tiles = tiles if year is None else filter_by_year(tiles, year)
    within_cutoff = F.expr("ts <= make_timestamp_ntz(year(ts), 12, 31, 0, 0, 0)")
    tiles_with_year = tiles.withColumns({"year": F.year("ts"), "early": within_cutoff})
    grouped = (
        Cover.of(tiles, zones)
        .measure(tiles_with_year, ["year", "early"], _COUNT_AND_SUM_MEASURES)
        .groupBy("shape", "year")
    )
    return zones.per_zone(
        grouped.agg(
            F.expr("bigint(sum(n_data)) AS n_data"),
            F.expr("try_divide(sum(sum_v), sum(n_data)) AS mean_v"),
            F.expr(
                "try_divide(sum(if(early, sum_v, 0)), sum(if(early, n_data, 0))) AS mean_to_dec30"
            ),
        )
    )


def composite_statistics(partials: DataFrame) -> DataFrame:
    """Merge partial ``COMPOSITE_MEASURES`` into ``n_cells``, ``mean_v`` and ``max_v`` per shape and month."""
    monthly_stats = _merged(partials, ["month"], COMPOSITE_MEASURES).selectExpr(
        "shape", "month", *_COUNT_AND_MEAN_EXPRS, "max_v"
    )
    return monthly_stats.withColumnRenamed("n_data", "n_cells")


def _monthly_stats_per_shape(tiles: DataFrame, cover: Cover) -> DataFrame:
    return composite_statistics(
        cover.measure(
            monthly_composite(cover.touched(tiles)), ["month"], COMPOSITE_MEASURES
        )
    )


def zonal_monthly(
    tiles: DataFrame, zones: ZoneSet, positions: DataFrame | None = None
) -> DataFrame:
    """Aggregate the cells' monthly means into ``n_cells``, ``mean_v`` and ``max_v`` per zone and month.

    Cells are weighted equally however many days of data they have, and ``max_v`` is not the daily maximum. If the
    tiles are expensive to compute, pass their ``positions`` from a cheaper source.
    """
    return zones.per_zone(
        _monthly_stats_per_shape(
            tiles, Cover.of(tiles if positions is None else positions, zones)
        )
    )


def zonal_monthly_anomaly(tiles: DataFrame, zones: ZoneSet) -> DataFrame:
    """Compare each monthly mean with ``normal_v``, the zone's average for that calendar month over ``n_years``."""
    month_window = Window.partitionBy("shape", F.month("month"))
    monthly_stats = _monthly_stats_per_shape(tiles, Cover.of(tiles, zones)).filter(
        "n_cells > 0"
    )
    with_normals = monthly_stats.select(
        "shape",
        "month",
        "mean_v",
        F.avg("mean_v").over(month_window).alias("normal_v"),
        F.count("*").over(month_window).cast("int").alias("n_years"),
    )
    return zones.per_zone(
        with_normals.withColumn(
            "percent_of_normal", F.try_divide(100 * F.col("mean_v"), "normal_v")
        )
    )


def zonal_daily(tiles: DataFrame, zones: ZoneSet) -> DataFrame:
    """Return the cell count, the count of cells with data, and the min, max and mean per zone and ``ts``."""
    measures = [
        *_COUNT_AND_SUM_MEASURES,
        count_of("n_nodata", np.isnan),
        min_of("min_v"),
        max_of("max_v"),
    ]
    count_expr, mean_expr = _COUNT_AND_MEAN_EXPRS
    min_max_exprs = _cast_to_cell_type(tiles, "min_v"), _cast_to_cell_type(
        tiles, "max_v"
    )
    daily_stats = zonal_summary(tiles, zones, ["ts"], measures)
    return daily_stats.selectExpr(
        "zone_id",
        "ts",
        "bigint(n_data + n_nodata) AS n_cells",
        count_expr,
        *min_max_exprs,
        mean_expr,
    )


def zonal_top_days(tiles: DataFrame, zones: ZoneSet, count: int) -> DataFrame:
    """Return each zone's top ``count`` days by mean, with the rank in ``place``. Ties go to the earlier day."""
    daily_stats = _aggregate_per_shape(
        tiles, zones, ["ts"], _COUNT_AND_SUM_MEASURES
    ).selectExpr("shape", "ts", *_COUNT_AND_MEAN_EXPRS)
    rank = F.row_number().over(
        Window.partitionBy("shape").orderBy(F.desc("mean_v"), "ts")
    )
    ranked = daily_stats.filter("n_data > 0").select(
        "shape", rank.alias("place"), "ts", "n_data", "mean_v"
    )
    return zones.per_zone(ranked.filter(F.col("place") <= count))


def _with_ground_area(layout: Layout) -> Callable[[Planes], Planes]:
    """Return a function that adds each cell's ``area`` in square metres, corrected for Web Mercator's sec(lat) scale."""
    tile_size = layout.tile_size
    if layout.epsg != WEB_MERCATOR:
        raise ValueError("ground areas are defined for Web Mercator layers only")

    def add_area(planes: Planes) -> Planes:
        _, lat = transform(
            0.0,
            layout.centre_y(planes["tile_row"] * tile_size + np.arange(tile_size)),
            WEB_MERCATOR,
            LON_LAT,
        )
        return {
            **planes,
            "area": np.repeat(
                layout.cell_w * layout.cell_h * np.cos(np.radians(lat)) ** 2,
                tile_size,
                axis=1,
            ),
        }

    return add_area


def zonal_monthly_volume(
    tiles: DataFrame, zones: ZoneSet, units_per_mm: float
) -> DataFrame:
    """Return the total ``volume_m3`` and area-weighted ``mean_mm`` of a layer of depths per zone and month."""
    add_area = _with_ground_area(zones.layout)

    def compute_volume(planes: Planes) -> Planes:
        area = add_area(planes)["area"]
        return {
            "litres": planes["v"] / units_per_mm * area,
            "area": np.where(np.isnan(planes["v"]), 0, area),
        }

    measures = [
        sum_of("litres", band="litres"),
        Measure("area_days", np.add, lambda planes: planes["area"]),
    ]
    tiles_with_month = tiles.withColumn("month", month_start("ts"))
    monthly_totals = zonal_summary(
        tiles_with_month,
        zones,
        ["month"],
        measures,
        inputs=["v", "tile_row"],
        prepare=compute_volume,
    )
    output_exprs = "litres / 1000 AS volume_m3", "litres / area_days AS mean_mm"
    return monthly_totals.filter("area_days > 0").selectExpr(
        "zone_id", "month", *output_exprs
    )


def zonal_quantiles(
    tiles: DataFrame, zones: ZoneSet, percentiles: Sequence[int]
) -> DataFrame:
    """Return ``n_data`` and one ``p<percent>`` column per percentile for each zone that has data.

    Integer layers get exact percentiles, computed from value counts. Floating-point layers get approximate ones
    from a sketch with a relative rank error of at most 1e-4.
    """
    if isinstance(tiles.schema[cells_column(tiles)].dataType.elementType, IntegralType):
        quantiles = quantiles_from_counts(
            Cover.of(tiles, zones).count_values(tiles), ["shape"], percentiles
        )
    else:
        quantiles = approx_quantiles(
            _values_per_shape(tiles, zones), ["shape"], percentiles
        )
    return zones.per_zone(quantiles.withColumnRenamed("n", "n_data"))


def zonal_class_areas(
    tiles: DataFrame, zones: ZoneSet, keys: Sequence[str], n_classes: int
) -> DataFrame:
    """Return ``n_cells`` and ground area ``area_m2`` per zone, key and ``class``, for classes numbered from 0.

    Wherever a zone has data, absent classes are listed too. ``n_classified`` is its total count of cells with data.
    """

    def build_class_measures(class_id: int) -> tuple[Measure, Measure]:
        area = Measure(
            f"area_{class_id}",
            np.add,
            lambda planes: (planes["v"] == class_id) * planes["area"],
        )
        return count_of(f"n_{class_id}", lambda v: v == class_id), area

    class_ids = range(n_classes)
    add_area = _with_ground_area(zones.layout)
    measures = [
        count_of("n_data"),
        *(
            measure
            for class_id in class_ids
            for measure in build_class_measures(class_id)
        ),
    ]
    totals = _aggregate_per_shape(
        tiles, zones, keys, measures, inputs=["v", "tile_row"], prepare=add_area
    ).filter("n_data > 0")
    stack_args = ", ".join(
        f"{class_id}, bigint(n_{class_id}), area_{class_id}" for class_id in class_ids
    )
    output_exprs = (
        f"stack({n_classes}, {stack_args}) AS (class, n_cells, area_m2)",
        "bigint(n_data) AS n_classified",
    )
    return zones.per_zone(totals.selectExpr("shape", *keys, *output_exprs))
