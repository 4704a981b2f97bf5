"""Operators for tiled multiband imagery: band stacking, cloud masking, band math and temporal composites."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.times import timestamp_to_micros, micros_to_timestamp
from gridloom.functions.vegetation import (
    CLOUD_BITS,
    SCENE_BANDS,
    is_cloudy_array,
    is_cloudy,
    ndvi,
    ndvi_array,
    unless_cloudy,
)
from gridloom.grid import SPACE_TIME_KEY, Layout
from gridloom.operators.fold import aggregate_tiles
from gridloom.operators.summaries import MaxBy, Measure, Planes, count_of
from gridloom.operators.tiles import sum_data, to_cells


def stack_bands(
    tiles: DataFrame,
    bands: Mapping[str, str] = SCENE_BANDS,
    keys: Sequence[str] = SPACE_TIME_KEY,
) -> DataFrame:
    """Pivot one row per ``band`` into one column per band. ``bands`` maps column names to band names.

    Missing bands are null, unlisted bands are ignored, and duplicate rows are collapsed.
    """
    band, cells = F.col("band"), F.col("v")
    band_aggs = (
        F.first(F.when(band == name, cells), ignorenulls=True).alias(column)
        for column, name in bands.items()
    )
    return tiles.filter(band.isin(*bands.values())).groupBy(*keys).agg(*band_aggs)


def filter_complete_stacks(
    tiles: DataFrame, bands: Mapping[str, str] = SCENE_BANDS
) -> DataFrame:
    """Stack the bands and keep only the tiles that have all of them."""
    return stack_bands(tiles, bands).dropna(subset=list(bands))


def mask_clouds(
    stacks: DataFrame, bands: Sequence[str] = ("red", "nir"), bits: int = CLOUD_BITS
) -> DataFrame:
    """Set band values to null where ``qa`` has any of ``bits`` set, and count those cells in ``n_masked``."""
    masked = {
        band: F.zip_with(band, "qa", lambda value, qa: unless_cloudy(value, qa, bits))
        for band in bands
    }
    return stacks.withColumns(
        {**masked, "n_masked": F.size(F.filter("qa", lambda qa: is_cloudy(qa, bits)))}
    )


def map_bands(
    tiles: DataFrame,
    layout: Layout,
    bands: Sequence[str],
    formula: Callable[..., Column],
) -> DataFrame:
    """Return one row per cell with ``v = formula(*values)``, for the tiles that have all the given bands.

    ``formula`` takes one column per band and may use built-in functions or a vectorised UDF.
    """
    columns = {f"band_{i}": name for i, name in enumerate(bands)}
    cells = to_cells(filter_complete_stacks(tiles, columns), layout, list(columns))
    return cells.select("ts", "x", "y", formula(*map(F.col, columns)).alias("v"))


def cloud_masked_ndvi(red: Column, nir: Column, qa: Column) -> Column:
    return unless_cloudy(ndvi(red, nir), qa)


def to_observations(stacks: DataFrame, layout: Layout) -> DataFrame:
    """Return one row per cell and satellite pass, with its band values and ``ndvi`` (null for cloudy cells)."""
    cells = to_cells(stacks, layout, list(SCENE_BANDS))
    return cells.withColumn("ndvi", cloud_masked_ndvi(*map(F.col, SCENE_BANDS)))


def to_clear_observations(stacks: DataFrame, layout: Layout) -> DataFrame:
    """Return the observations that have valid ``red`` and ``nir`` values and no cloud flag."""
    cells = to_observations(stacks, layout).dropna(subset=["red", "nir"])
    return cells.filter(~is_cloudy(F.col("qa")).eqNullSafe(True))


def _masked_ndvi_band() -> Column:
    return F.transform(
        "red", lambda red, i: cloud_masked_ndvi(red, F.get("nir", i), F.get("qa", i))
    )


def ndvi_tiles(stacks: DataFrame) -> DataFrame:
    """Return the cloud-masked NDVI as a single-band layer."""
    return stacks.withColumn("v", _masked_ndvi_band()).drop(*SCENE_BANDS)


def with_vegetation_stats(stacks: DataFrame) -> DataFrame:
    """Add ``n_cloudy`` (cloud-flagged cells), ``n_ndvi`` (cells with a valid NDVI) and ``mean_ndvi``.

    All three are null if any band is missing.
    """
    has_all_bands = F.expr(" AND ".join(f"{band} IS NOT NULL" for band in SCENE_BANDS))
    stats = {
        "n_cloudy": F.when(
            has_all_bands, F.size(F.filter("qa", lambda qa: is_cloudy(qa)))
        ),
        "n_ndvi": F.array_size("ndvi"),
        "mean_ndvi": F.try_divide(sum_data("ndvi"), F.array_size("ndvi")),
    }
    ndvi_values = F.when(has_all_bands, F.array_compact(_masked_ndvi_band()))
    return stacks.withColumn("ndvi", ndvi_values).withColumns(stats).drop("ndvi")


def _with_masked_ndvi(passes: Planes) -> Planes:
    return {
        **passes,
        "ndvi": np.where(
            is_cloudy_array(passes["qa"]),
            np.nan,
            ndvi_array(passes["red"], passes["nir"]),
        ),
    }


def _aggregate_passes(
    stacks: DataFrame,
    layout: Layout,
    keys: Sequence[str],
    summaries: list[Measure | MaxBy],
) -> DataFrame:
    with_time = stacks.withColumn("time", timestamp_to_micros(F.col("ts")))
    aggregated = aggregate_tiles(
        with_time,
        keys,
        summaries,
        inputs=[*SCENE_BANDS, "time"],
        prepare=_with_masked_ndvi,
    )
    return to_cells(
        aggregated, layout, [name for summary in summaries for name in summary.names]
    )


def greenest_composite(
    stacks: DataFrame, layout: Layout, keys: Sequence[str]
) -> DataFrame:
    """Return the cloud-free pass with the highest NDVI for each cell and key.

    Ties go to the earliest pass. ``n_passes`` counts the passes with a valid NDVI.
    """
    greenest = MaxBy(
        ["ndvi", "age", "red", "nir"],
        lambda p: (p["ndvi"], -p["time"], p["red"], p["nir"]),
    )
    cells = _aggregate_passes(
        stacks, layout, keys, [count_of("n_passes", band="ndvi"), greenest]
    ).filter("n_passes > 0")
    return cells.select(
        *keys,
        "x",
        "y",
        F.col("n_passes").cast("bigint"),
        micros_to_timestamp(-F.col("age")).alias("ts"),
        *(
            F.col(band).cast(stacks.schema[band].dataType.elementType)
            for band in ("red", "nir")
        ),
        "ndvi",
    )


def ndvi_change(stacks: DataFrame, layout: Layout) -> DataFrame:
    """Return the first and last NDVI and their difference ``delta`` for cells with two or more cloud-free passes."""

    def get_valid_times(passes: Planes) -> np.ndarray:
        return np.where(np.isnan(passes["ndvi"]), np.nan, passes["time"])

    first = MaxBy(
        ["age", "first_ndvi"], lambda passes: (-get_valid_times(passes), passes["ndvi"])
    )
    last = MaxBy(
        ["latest", "last_ndvi"],
        lambda passes: (get_valid_times(passes), passes["ndvi"]),
    )
    return (
        _aggregate_passes(stacks, layout, [], [first, last])
        .filter("-age < latest")
        .select(
            "x",
            "y",
            micros_to_timestamp(-F.col("age")).alias("first_ts"),
            micros_to_timestamp(F.col("latest")).alias("last_ts"),
            "first_ndvi",
            "last_ndvi",
            (F.col("last_ndvi") - F.col("first_ndvi")).alias("delta"),
        )
    )
