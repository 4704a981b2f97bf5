import numpy as np
import pytest
from pyspark.sql import functions as F

from gridloom.operators.learning import (
    CloudModel,
    classify_land_cover,
    fit_cloud_model,
    fit_land_cover,
)
from gridloom.operators.quantiles import quantile_breaks, integer_quantiles
from tests.support.frames import assert_rows
from tests.support.made_up import make_df

BANDS = "red int, nir int"


def test_land_cover_finds_imbalanced_clusters_and_classifies_new_cells(spark):
    centroids = np.array(
        [[900, 500], [4000, 3000], [700, 9000], [30000, 20000], [900, 60000]]
    )
    cluster_sizes = [9000, 300, 3000, 30, 3]
    rng = np.random.default_rng(0)
    cells = np.repeat(centroids, cluster_sizes, axis=0) + rng.integers(
        -300, 300, (sum(cluster_sizes), 2)
    )
    clusters_df = fit_land_cover(make_df(spark, BANDS, cells.tolist()), 5)
    assert [
        cluster.n_cells for cluster in sorted(clusters_df.collect())
    ] == cluster_sizes
    classified_df = classify_land_cover(
        make_df(spark, BANDS, centroids.tolist()), clusters_df
    )
    assert [row.cluster_id for row in classified_df.orderBy("nir").collect()] == list(
        range(5)
    )


def test_saturated_outlier_does_not_merge_nearby_clusters(spark):
    inliers_df = spark.range(300_000).selectExpr(
        "int(200 + 40 * (id % 3)) AS red", "100 AS nir"
    )
    cells_df = inliers_df.union(
        make_df(spark, BANDS, [(0, 100), (500, 100), (250, 500), (65535, 65535)])
    )
    assert fit_land_cover(cells_df, 5).agg(F.sum("sse")).first()[0] <= 88_400
    with pytest.raises(RuntimeError, match="not settled"):
        fit_land_cover(cells_df, 2, tolerance=-1, max_steps=1)


@pytest.mark.parametrize(
    "pairs",
    [
        [(7, 7)],
        [(2, 1), (1, 2), (2, 2)],
        [(0, 0), (1, 0), (0, 1), (1, 1), (65535, 65535)],
    ],
)
def test_at_most_k_distinct_points_become_centroids(spark, pairs):
    clusters_df = fit_land_cover(make_df(spark, BANDS, pairs * 3), 5)
    assert_rows(
        clusters_df,
        [(cluster_id, *pair, 3, 0) for cluster_id, pair in enumerate(pairs)],
    )


def test_cloud_model_generalizes_after_save_and_load(spark, tmp_path):
    def make_examples(seed):
        rng = np.random.default_rng(seed)
        cloudy = rng.random(2000) < 0.2
        bands = rng.normal(4000, 1200, (2000, 2)) + 5000 * cloudy[:, None]
        rows = zip(*bands.astype(int).T.tolist(), cloudy.tolist())
        return make_df(
            spark,
            f"{BANDS}, cloudy boolean",
            [*rows, (0, 0, None), (65535, 65535, None)],
        )

    fit_cloud_model(make_examples(1)).save(str(tmp_path / "model.json"))
    p_cloud = CloudModel.load(str(tmp_path / "model.json")).probability(
        F.col("red"), F.col("nir")
    )
    scored_df = make_examples(2).withColumn("p", p_cloud)
    assert scored_df.filter("(p > 0.5) = cloudy").count() > 1980
    assert scored_df.filter("p BETWEEN 0 AND 1").count() == 2002


def test_cloud_model_trained_on_single_class_predicts_null(spark):
    training_df = make_df(
        spark, f"{BANDS}, cloudy boolean", [(1, 2, False), (3, 4, None)]
    )
    assert_rows(
        training_df.select(
            fit_cloud_model(training_df).probability(F.col("red"), F.col("nir"))
        ),
        [(None,), (None,)],
    )


def test_quantiles_handle_small_groups_and_ties(spark):
    values_df = make_df(
        spark,
        "key int, v int",
        [(1, 5), (2, None), *((3, value) for value in [1] * 9 + [1000])],
    )
    assert_rows(
        integer_quantiles(values_df, ["key"], [90, 91]),
        [(1, 1, 90, 5), (1, 1, 91, 5), (3, 10, 90, 1), (3, 10, 91, 1000)],
    )
    assert_rows(
        quantile_breaks(values_df, "v", 3), [(1, 11, 1), (2, 11, 1), (3, 11, 1000)]
    )
