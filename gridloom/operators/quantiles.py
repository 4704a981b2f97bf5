"""Quantiles computed from mergeable summaries, so that no single task has to hold all of a group's values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def quantiles_from_counts(
    counts: DataFrame, keys: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Compute exact percentiles from a histogram with one row per key and distinct value ``v``, and its count ``n``.

    For example, ``p50`` is the lowest value with at least half of all ``n`` values at or below it. A group of 16-bit
    cells has at most 65,536 input rows, regardless of its cell count.
    """
    window = Window.partitionBy(*keys).orderBy("v")
    frame_ends = {"upto": Window.currentRow, "total": Window.unboundedFollowing}
    sums = {
        name: F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, end))
        for name, end in frame_ends.items()
    }
    cumulative = counts.withColumns(sums)

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("upto") * 100 >= F.col("total") * percent, F.col("v"))
        ).alias(f"p{percent}")

    return cumulative.groupBy(*keys).agg(
        F.sum("n").alias("n"), *map(percentile, percents)
    )


def approx_quantiles(
    values: DataFrame, keys: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Approximate the output of :func:`quantiles_from_counts` from one row per value ``v``, using a bounded-size sketch."""
    sketch = F.percentile_approx("v", [percent / 100 for percent in percents]).alias(
        "found"
    )
    aggregated = (
        values.filter(F.col("v").isNotNull())
        .groupBy(*keys)
        .agg(F.count("*").alias("n"), sketch)
    )
    return aggregated.select(
        *keys,
        "n",
        *(F.get("found", i).alias(f"p{percent}") for i, percent in enumerate(percents)),
    )


def integer_quantiles(
    values: DataFrame, keys: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Compute exact percentiles of the integers in ``v``. Return one row per key and ``pct``, with the count ``n``."""
    counts = (
        values.filter(F.col("v").isNotNull())
        .groupBy(*keys, "v")
        .agg(F.count("*").alias("n"))
    )
    entries = (
        F.struct(F.lit(percent).alias("pct"), F.col(f"p{percent}").alias("v"))
        for percent in percents
    )
    return quantiles_from_counts(counts, keys, percents).select(
        *keys, "n", F.inline(F.array(*entries))
    )


def quantile_breaks(
    values: DataFrame, column: str, n_classes: int, rank_error: float = 0.0002
) -> DataFrame:
    """Return the upper bounds of approximately equal-frequency classes. The last bound is the exact maximum."""
    probabilities = [i / n_classes for i in range(1, n_classes + 1)]
    summary = values.agg(
        F.count(column).alias("n_values"),
        F.percentile_approx(column, probabilities, int(1 / rank_error)).alias("bounds"),
        F.max(column).alias("top"),
    )
    bounds = F.array_append(F.slice("bounds", 1, n_classes - 1), F.col("top"))
    exploded = summary.filter("n_values > 0").select(
        "n_values", F.posexplode(bounds).alias("place", "bound")
    )
    return exploded.select((F.col("place") + 1).alias("break_no"), "n_values", "bound")
