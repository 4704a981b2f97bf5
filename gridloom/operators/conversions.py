"""Convert the cell type or NoData value of decoded rasters, and measure the effect on their cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.cell_types import convert_value, resolve_nodata, mask_nodata
from gridloom.operators.tiles import count_data


def convert_rasters(
    rasters: DataFrame, keys: Sequence[str], cell_types: Sequence[str]
) -> DataFrame:
    """Return one row per raster and ``target_type``, with the converted cells in ``v``.

    ``n_lost`` counts the data cells that are out of range, and ``n_changed`` counts the retained cells whose value
    changed.
    """
    values = F.transform("v", lambda value: mask_nodata(value, F.col("nodata")))
    masked = rasters.select(*keys, values.alias("values")).withColumn(
        "n_data", count_data("values")
    )

    def convert_cells(cell_type: str) -> Column:
        cells = F.transform("values", lambda value: convert_value(value, cell_type))
        return F.when(F.col("target_type") == cell_type, cells)

    exploded = masked.withColumn("target_type", F.explode(F.lit(list(cell_types))))
    changed_cells = F.filter("v", lambda value, i: value != F.get("values", i))
    return exploded.withColumn("v", F.coalesce(*map(convert_cells, cell_types))).select(
        *keys,
        "target_type",
        "v",
        (F.col("n_data") - count_data("v")).cast("bigint").alias("n_lost"),
        F.size(changed_cells).cast("bigint").alias("n_changed"),
    )


def override_nodata(rasters: DataFrame, nodata: float | None) -> DataFrame:
    """Override every raster's NoData value, unless ``nodata`` is None. Zero is a valid override."""
    return (
        rasters
        if nodata is None
        else rasters.withColumn("nodata", resolve_nodata(nodata, F.col("cell_type")))
    )


def with_data_totals(rasters: DataFrame, count_col: str, sum_col: str) -> DataFrame:
    """Add the count and sum of each raster's data cells as ``count_col`` and ``sum_col``."""
    data_cells = F.filter(
        "v", lambda value: mask_nodata(value, F.col("nodata")).isNotNull()
    )
    totals = {
        count_col: F.size("data").cast("bigint"),
        sum_col: F.aggregate("data", F.lit(0.0), lambda acc, x: acc + x),
    }
    return rasters.withColumn("data", data_cells).withColumns(totals).drop("data")
