"""Read satellite scenes delivered as one file per band, named ``<scene>_<band>.TIF``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.cell_types import INTEGER_TYPES
from gridloom.functions.columns import first_failed_check
from gridloom.functions.vegetation import SCENE_BANDS
from gridloom.operators.rasters import RasterSet
from gridloom.operators.tasks import repartition_by
from gridloom.sources.scan import Scan, with_profiles

_BAND_PATH_PATTERN = rf"(?s)\A(.*)_({'|'.join(SCENE_BANDS.values())})\.TIF\z"


def _pivot_by_band(value: Column) -> list[Column]:
    return [
        F.first(F.when(F.col("band") == band, value), True).alias(name)
        for name, band in SCENE_BANDS.items()
    ]


def scan_scenes(files: DataFrame) -> Scan:
    """Validate band files and group them into one row per scene. Other files are ignored.

    ``source`` is the path without the band suffix. A scene is accepted if all three band files are present, each has
    a single integer band, and they share one grid. Files are shuffled while still compressed, or as paths only if
    they have no inline content.
    """
    path = F.col("path")
    path_cols = (
        F.regexp_extract(path, _BAND_PATH_PATTERN, group).alias(name)
        for group, name in ((1, "source"), (2, "band"))
    )
    bands_df = files.filter(path.rlike(_BAND_PATH_PATTERN)).select(
        "path", "content", *path_cols
    )

    valid_grid = F.when(
        (F.col("bands") == 1) & F.col("cell_type").isin(*INTEGER_TYPES), F.col("grid")
    )
    scene_grids = with_profiles(bands_df).groupBy("source")
    scene_grids = scene_grids.agg(
        *_pivot_by_band(valid_grid),
        F.count("*").alias("n_files"),
        F.min("defect").alias("defect"),
    )
    red, nir, qa = map(F.col, SCENE_BANDS)
    reason = first_failed_check(
        incomplete=F.col("n_files") == len(SCENE_BANDS),
        unreadable=red.isNotNull() & nir.isNotNull() & qa.isNotNull(),
        grid_mismatch=(red == nir) & (red == qa),
    )
    scan = Scan.of_listed(scene_grids.withColumn("grid", red), reason)

    contents_df = (
        repartition_by(bands_df, ["source"])
        .groupBy("source")
        .agg(*_pivot_by_band(F.col("content")))
    )
    content = F.when(F.coalesce(red, nir, qa).isNotNull(), F.array(red, nir, qa))
    scenes_df = contents_df.join(
        scan.accepted.rows.select("source", "grid").hint("merge"), "source"
    )
    scenes_df = scenes_df.select("source", "grid", content.alias("content"))
    return Scan(RasterSet(scenes_df, scan.accepted.measured), scan.report)
