"""Models fitted to imagery: land cover clustering, cloud detection, and regression of NDVI on rainfall."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.columns import to_aliased_columns
from gridloom.functions.projections import clamp
from gridloom.functions.vegetation import SCENE_BANDS, is_cloudy
from gridloom.grid import TILE_KEY, Layout
from gridloom.operators.bands import (
    filter_complete_stacks,
    to_observations,
    stack_bands,
)
from gridloom.operators.temporal import trailing_means
from gridloom.operators.tiles import to_cells
from gridloom.session import materialize_with_metrics
from gridloom.storage import read_file, write_file

Centres = list[tuple[float, float]]

_BANDS = ["red", "nir"]
_CENTROID_AGGREGATES = {
    "red": "sum(double(n) * red) / sum(n)",
    "nir": "sum(double(n) * nir) / sum(n)",
    "n": "sum(n)",
}
_MIN_IMPROVEMENT = 0.001
_SAMPLES_PER_PASS = 48
_INIT_ATTEMPTS = 8
_INIT_MAX_ITERATIONS = 100

# Clamp the log-odds so that perfectly separable training data does not yield probabilities of 0 or 1.
_MAX_LOG_ODDS = 12.0


def _value_counts(cells: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return distinct rows weighted by their count ``n``. Band values repeat, so this stays small as the imagery grows."""
    return cells.groupBy(*columns).agg(F.count("*").alias("n"))


def _init_centres(points: np.ndarray, weights: np.ndarray, k: int) -> Centres:
    """Return the best centres from several k-means++ runs (Arthur and Vassilvitskii 2007) on a small weighted set."""
    rng = np.random.default_rng(0)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return (points[:, 0] - centres[:, :1]) ** 2 + (
            points[:, 1] - centres[:, 1:]
        ) ** 2

    def run_kmeans() -> np.ndarray:
        centres = np.empty((0, 2))
        sampling_weights = weights
        while len(centres) < k and sampling_weights.any():
            centres = np.vstack(
                [
                    centres,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centres).min(axis=0)
        for _ in range(_INIT_MAX_ITERATIONS):
            members = (
                squared_distances(centres).argmin(axis=0)
                == np.arange(len(centres))[:, None]
            ) * weights
            members = members[members.any(axis=1)]
            previous = centres
            centres = members @ points / members.sum(axis=1, keepdims=True)
            if np.array_equal(previous, centres):
                break
        return centres

    attempts = (run_kmeans() for _ in range(_INIT_ATTEMPTS))
    return list(
        map(
            tuple,
            min(
                attempts,
                key=lambda centres: squared_distances(centres).min(axis=0) @ weights,
            ).tolist(),
        )
    )


def _assign_clusters(cells: DataFrame, centres: Centres) -> DataFrame:
    """Add the ``cluster_id`` of the nearest centre and the squared ``distance`` to it. Ties go to the lowest ID."""
    distance_exprs = (
        f"(red - {red!r}D) * (red - {red!r}D) + (nir - {nir!r}D) * (nir - {nir!r}D)"
        for red, nir in centres
    )
    with_distances = cells.withColumn(
        "distances", F.expr(f"array({', '.join(distance_exprs)})").cast("array<double>")
    )
    nearest = with_distances.withColumn("distance", F.array_min("distances"))
    return nearest.withColumn(
        "cluster_id", F.expr("int(array_position(distances, distance)) - 1")
    ).drop("distances")


def _clusters_to_dataframe(spark: SparkSession, clusters: list[tuple]) -> DataFrame:
    schema = pa.schema(
        {
            "cluster_id": "int32",
            "red": "double",
            "nir": "double",
            "n_cells": "int64",
            "sse": "double",
        }
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in clusters], schema)
    )


def _nearest_candidate(candidates: Centres) -> Column:
    """Return a struct of the nearest candidate's index (``place``) and the squared ``distance`` to it."""
    points = np.array(candidates, np.float64)

    @F.arrow_udf("place long, distance double")
    def find_nearest(red: pa.Array, nir: pa.Array) -> pa.Array:
        distances = (red.to_numpy()[:, None] - points[:, 0]) ** 2 + (
            nir.to_numpy()[:, None] - points[:, 1]
        ) ** 2
        return pa.StructArray.from_arrays(
            [distances.argmin(axis=1), distances.min(axis=1)], ["place", "distance"]
        )

    return find_nearest(*_BANDS)


def _build_coreset(band_counts: DataFrame, n_passes: int) -> np.ndarray:
    """Summarise all cells as a small weighted coreset of ``red``, ``nir`` and ``n`` (Bahmani et al. 2012).

    Each pass samples band pairs, weighted by their count times their squared distance from earlier samples. This
    captures both dense regions and distant outliers, regardless of the value range.
    """
    candidates: Centres = []
    for pass_index in range(n_passes):
        sampling_weight = F.col("n") * (
            _nearest_candidate(candidates).distance if candidates else 1
        )
        exponential_noise = -F.log(
            (F.pmod(F.xxhash64(*_BANDS, F.lit(pass_index)), F.lit(1 << 30)) + 0.5)
            / (1 << 30)
        )
        ranked = band_counts.withColumn(
            "lot", sampling_weight / exponential_noise
        ).orderBy(F.desc("lot"), *_BANDS)
        candidates += [(row.red, row.nir) for row in ranked.take(_SAMPLES_PER_PASS)]
    centroids = (
        band_counts.withColumn("place", _nearest_candidate(candidates).place)
        .groupBy("place")
        .agg(*to_aliased_columns(_CENTROID_AGGREGATES))
    )
    return np.array(sorted(centroids.select(*_CENTROID_AGGREGATES).collect()))


def fit_land_cover(
    cells: DataFrame, k: int, tolerance: float = 25.0, max_steps: int = 100
) -> DataFrame:
    """Fit k-means on ``red`` and ``nir``. Return one row per centre, numbered by ``nir``, with ``n_cells`` and ``sse``.

    Centres are initialised from a coreset, so Lloyd's algorithm over all cells usually converges in one or two
    iterations. It converges when every centre is within ``tolerance`` of its cluster mean and another update would
    barely reduce the SSE. Raises ``RuntimeError`` if that takes more than ``max_steps`` iterations.
    """
    band_counts, metrics = materialize_with_metrics(
        _value_counts(cells, _BANDS), n_pairs="count(*)"
    )
    k = min(k, metrics["n_pairs"])
    if not k:
        return _clusters_to_dataframe(cells.sparkSession, [])

    coreset = _build_coreset(band_counts, k)
    centres = _init_centres(coreset[:, :2], coreset[:, 2], k)
    aggregates = to_aliased_columns(
        {
            **_CENTROID_AGGREGATES,
            "sse": "sum(n * distance)",
            "farthest": "max(struct(distance, red, nir))",
        }
    )
    for _ in range(max_steps):
        current_centres = sorted(centres, key=lambda centre: centre[::-1])
        clusters = sorted(
            _assign_clusters(band_counts, current_centres)
            .groupBy("cluster_id")
            .agg(*aggregates)
            .collect()
        )
        centres = [(cluster.red, cluster.nir) for cluster in clusters]
        if len(clusters) < k:
            centres.append(max(cluster.farthest for cluster in clusters)[1:])
            continue
        shifts = list(map(math.dist, centres, current_centres))
        sse_reduction = sum(
            cluster.n * shift**2 for cluster, shift in zip(clusters, shifts)
        )
        if max(shifts) <= tolerance and sse_reduction <= _MIN_IMPROVEMENT * sum(
            cluster.sse for cluster in clusters
        ):
            rows = [
                (
                    cluster.cluster_id,
                    *current_centres[cluster.cluster_id],
                    cluster.n,
                    cluster.sse,
                )
                for cluster in clusters
            ]
            return _clusters_to_dataframe(cells.sparkSession, rows)
    raise RuntimeError(f"k-means has not settled after {max_steps} steps")


def classify_land_cover(cells: DataFrame, clusters: DataFrame) -> DataFrame:
    """Assign a ``cluster_id`` to new cells using a stored :func:`fit_land_cover` result, which is small enough to collect."""
    return _assign_clusters(
        cells, [(cluster.red, cluster.nir) for cluster in sorted(clusters.collect())]
    ).drop("distance")


class CloudModel(NamedTuple):
    """Logistic regression coefficients for cloud detection. All fields are ``None`` if no model could be fitted."""

    intercept: float | None = None
    red: float | None = None
    nir: float | None = None

    @classmethod
    def load(cls, location: str) -> CloudModel:
        return cls(**json.loads(read_file(location)))

    def save(self, location: str) -> None:
        write_file(location, [json.dumps(self._asdict()).encode()])

    def probability(self, red: Column, nir: Column) -> Column:
        intercept, red_coef, nir_coef = (F.lit(value).cast("double") for value in self)
        log_odds = clamp(
            intercept + red_coef * red + nir_coef * nir, -_MAX_LOG_ODDS, _MAX_LOG_ODDS
        )
        return 1 / (1 + F.exp(-log_odds))


def build_cloud_examples(tiles: DataFrame, layout: Layout) -> DataFrame:
    """Return the cells with data in both bands. The ``cloudy`` label is null where the QA value is missing."""
    stacks = stack_bands(tiles).dropna(subset=_BANDS)
    cells = to_cells(stacks, layout, list(SCENE_BANDS)).dropna(subset=_BANDS)
    return cells.select(
        "ts", "x", "y", "red", "nir", is_cloudy(F.col("qa")).alias("cloudy")
    )


def fit_cloud_model(examples: DataFrame) -> CloudModel:
    """Fit a logistic regression on the labelled examples. Return an empty model unless both classes are present."""
    counts = _value_counts(
        examples.filter(F.col("cloudy").isNotNull()), [*_BANDS, "cloudy"]
    )
    counts, label_counts = materialize_with_metrics(
        counts, cloudy=F.count_if("cloudy"), clear=F.count_if(~F.col("cloudy"))
    )
    if not all(label_counts.values()):
        return CloudModel()
    labelled = counts.withColumn("label", F.col("cloudy").cast("double"))
    training = VectorAssembler(inputCols=_BANDS, outputCol="features").transform(
        labelled
    )
    model = LogisticRegression(weightCol="n", tol=1e-5).fit(training)
    return CloudModel(model.intercept, *model.coefficients.toArray().tolist())


def regress_ndvi_on_rain(
    bands: DataFrame,
    imagery_layout: Layout,
    rain: DataFrame,
    rain_layout: Layout,
    n_days: int,
) -> DataFrame:
    """Fit a least-squares regression per rain tile of NDVI on mean rainfall over the ``n_days`` up to each acquisition.

    The imagery grid must evenly subdivide the rain grid. Tiles with only one distinct rain value are omitted.
    """
    ratio = round(rain_layout.cell_w / imagery_layout.cell_w)
    if imagery_layout.coarsened(ratio) != rain_layout:
        raise ValueError(f"{imagery_layout} does not subdivide {rain_layout}")
    rain_tile_key = {
        "rain_col": F.floor(F.col("tile_col") / ratio),
        "rain_row": F.floor(F.col("tile_row") / ratio),
    }
    join_columns = {
        **{name: tile.cast("int") for name, tile in rain_tile_key.items()},
        "day": F.col("ts").cast("date"),
    }
    stacks = filter_complete_stacks(bands).withColumns(join_columns)
    lookup_keys = bands.select(*join_columns.values()).toDF(*TILE_KEY, "day")
    trailing_rain = trailing_means(rain, lookup_keys, n_days).toDF(
        "rain_col", "rain_row", "day", "rain"
    )
    cells = to_observations(
        stacks.join(trailing_rain.hint("merge"), [*rain_tile_key, "day"]),
        imagery_layout,
    )
    index = rain_layout.index_of(
        F.floor(F.col("x") / ratio), F.floor(F.col("y") / ratio)
    )
    pairs = (
        cells.select(*rain_tile_key, "ndvi", F.get("rain", index))
        .toDF(*TILE_KEY, "ndvi", "rain")
        .dropna()
    )
    regressions = pairs.groupBy(*TILE_KEY).agg(
        F.count("*").alias("n_pairs"),
        F.regr_slope("ndvi", "rain").alias("slope"),
        F.regr_intercept("ndvi", "rain").alias("intercept"),
        (F.min("rain") < F.max("rain")).alias("varies"),
    )
    return regressions.filter("varies").drop("varies")
