"""Jobs that train imagery models, save them to a given directory, and load them for inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.grid import Layout
from gridloom.operators import learning
from gridloom.operators.bands import (
    to_clear_observations,
    filter_complete_stacks,
    greenest_composite,
)
from gridloom.operators.tiles import to_tiles
from gridloom.sources.catalog import Catalog, LayerAttributes
from gridloom.sources.tables import StoredTable

LAND_COVER_LAYER = "land_cover"
LAND_COVER_CLASSES = 5


def _centres_table(spark: SparkSession, model_dir: str) -> StoredTable:
    return StoredTable(spark, model_dir, "centres")


def train_land_cover(
    bands: DataFrame,
    layout: Layout,
    model_dir: str,
    n_classes: int = LAND_COVER_CLASSES,
) -> DataFrame:
    """Fit land cover cluster centres on the cloud-free cells and save them to ``model_dir``."""
    centres = learning.fit_land_cover(
        to_clear_observations(filter_complete_stacks(bands), layout), n_classes
    )
    return _centres_table(bands.sparkSession, model_dir).replace(centres.coalesce(1))


def map_land_cover(
    bands: DataFrame,
    layout: Layout,
    model_dir: str,
    catalog: Catalog,
    name: str = LAND_COVER_LAYER,
) -> LayerAttributes:
    """Classify each year's greenest-pixel composite with a saved model and write the classes, dated 1 January."""
    yearly_composite = greenest_composite(
        filter_complete_stacks(bands).withColumn("year", F.year("ts")), layout, ["year"]
    )
    classified = learning.classify_land_cover(
        yearly_composite, _centres_table(bands.sparkSession, model_dir).read()
    )
    cells = classified.selectExpr(
        "make_timestamp_ntz(year, 1, 1, 0, 0, 0) AS ts", "x", "y", "cluster_id AS v"
    )
    return catalog.write(name, to_tiles(cells, layout, ["ts"]), layout, "int32")


def train_cloud_model(bands: DataFrame, layout: Layout, model_dir: str) -> None:
    """Train a cloud classifier on the red and NIR bands, with labels from the quality band, and save it to ``model_dir``."""
    learning.fit_cloud_model(learning.build_cloud_examples(bands, layout)).save(
        f"{model_dir}/clouds.json"
    )


def detect_clouds(bands: DataFrame, layout: Layout, model_dir: str) -> DataFrame:
    """Return each cell's cloud probability ``p_cloud`` from a saved model, with the quality band's ``cloudy`` label."""
    probability = learning.CloudModel.load(f"{model_dir}/clouds.json").probability(
        F.col("red"), F.col("nir")
    )
    return learning.build_cloud_examples(bands, layout).select(
        "ts", "x", "y", "cloudy", probability.alias("p_cloud")
    )
