"""Input validation: identify usable rasters, collect their size metrics and record why other files are rejected."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from gridloom.formats.geotiff import CORRUPT_CELLS_ERROR, UnreadableGeoTiffError
from gridloom.functions.columns import with_pushdown_barrier, first_failed_check
from gridloom.operators.joins import with_join_hint
from gridloom.operators.layouts import extent_aggregates
from gridloom.operators.pieces import distribute_shares
from gridloom.operators.rasters import (
    PROFILE_SCHEMA,
    RasterSet,
    cells_per_task,
    open_geotiff,
)
from gridloom.operators.tasks import map_rows
from gridloom.session import materialize_with_metrics
from gridloom.sources.files import null_content_column
from gridloom.sources.tables import quarantine

IS_READABLE = "grid IS NOT NULL"
VERIFY_SETTING = "spark.gridloom.verifyCells"
_REPORT_ROWS_PER_TASK = 5000
_VERIFY_SPLITS_PER_BATCH = 8
_IS_CORRUPT = f"defect = '{CORRUPT_CELLS_ERROR}'"


def _parse_metadata_tags(metadata: str | None) -> list[str]:
    try:
        items = ElementTree.fromstring(metadata).iter("Item") if metadata else ()
    except ElementTree.ParseError:
        return []
    return sorted(
        f"{item.get('name')}={item.text or ''}"
        for item in items
        if "name" in item.attrib
    )


def _profile_file(
    path: str, content: bytes | None, verify: bool, max_cells: float
) -> dict:
    try:
        with open_geotiff(path, content) as reader:
            if verify and (
                content is not None or reader.profile.grid.box.n_cells <= max_cells
            ):
                reader.verify()
    except UnreadableGeoTiffError as error:
        return {"defect": str(error)}
    profile = reader.profile
    return dict(
        zip(profile._fields, profile.as_values()),
        tags=_parse_metadata_tags(profile.metadata),
    )


def with_profiles(
    files: DataFrame, verify: bool = True, max_cells: float = math.inf
) -> DataFrame:
    """Add each file's raster profile and ``name=value`` ``tags``, or the ``defect`` that makes it unreadable.

    Without ``verify``, only headers are read, which detects every defect except corrupt compressed cell data.
    The same applies to files that exceed ``max_cells`` and have no inline content.
    """
    schema = StructType.fromDDL(f"{PROFILE_SCHEMA}, tags array<string>, defect string")
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def read_headers(paths: pa.Array, contents: pa.Array) -> pa.Array:
        pairs = zip(paths.to_pylist(), contents)
        return pa.array(
            [
                _profile_file(path, content.as_py(), verify, max_cells)
                for path, content in pairs
            ],
            arrow_type,
        )

    return files.withColumn(
        "header", with_pushdown_barrier(read_headers("path", "content"))
    ).select(*files.columns, "header.*")


def _materialize_with_validation_metrics(
    validated_df: DataFrame, **extra_metrics: str
) -> tuple[DataFrame, dict]:
    return materialize_with_metrics(
        validated_df,
        n_rejected="count(reason)",
        n_corrupt=f"count_if({_IS_CORRUPT})",
        corrupt_bytes=f"sum(if({_IS_CORRUPT}, octet_length(source), 0))",
        **extent_aggregates("if(reason IS NULL, grid, NULL)"),
        **extra_metrics,
    )


def _find_corrupt_sources(
    large_files_df: DataFrame, max_cells: int
) -> tuple[DataFrame, dict]:
    """The sources with corrupt cells among files that are read by their path, each verified by many tasks."""

    def verify_split(file):
        try:
            with open_geotiff(file.path, None) as reader:
                reader.verify(file.share, file.n_shares)
        except UnreadableGeoTiffError:
            yield (CORRUPT_CELLS_ERROR,)

    splits_df = distribute_shares(
        large_files_df.selectExpr(
            "source", "path", f"ceil(grid.width * grid.height / {max_cells}) n_shares"
        )
    )
    return materialize_with_metrics(
        map_rows(splits_df, ["source"], verify_split, "defect string").distinct(),
        count="count(*)",
    )


def _mark_rejected(
    report: DataFrame, sources_df: DataFrame, reason: str, defect: str | None = None
) -> DataFrame:
    rejections_df = sources_df.select(
        "source", F.lit(reason).alias("new_reason"), F.lit(defect).alias("new_defect")
    )
    merged_cols = {
        name: F.coalesce(name, f"new_{name}") for name in ("reason", "defect")
    }
    return (
        report.join(rejections_df.hint("merge"), "source", "left")
        .withColumns(merged_cols)
        .select(*report.columns)
    )


@dataclass(frozen=True)
class Scan:
    """Raster validation result. ``report`` has one row per raster, with any rejection ``reason`` but no cell data."""

    accepted: RasterSet
    report: DataFrame

    @classmethod
    def of_listed(cls, rasters: DataFrame, reason: Column) -> Scan:
        """Validate rasters that already have profiles and contain no cell data."""
        defect = (
            F.col("defect")
            if "defect" in rasters.columns
            else F.lit(None).cast("string")
        )
        report, metrics = _materialize_with_validation_metrics(
            rasters.withColumns({"reason": reason, "defect": defect})
        )
        return cls(
            RasterSet(report.where("reason IS NULL").drop("reason", "defect"), metrics),
            report,
        )

    @property
    def rejected(self) -> DataFrame:
        n_validated = self.accepted.count + self.accepted.measured["n_rejected"]
        coalesced_df = self.report.coalesce(1 + n_validated // _REPORT_ROWS_PER_TASK)
        return coalesced_df.where("reason IS NOT NULL").select(
            "source", "reason", "defect"
        )

    def with_oversized(self, oversized_df: DataFrame) -> Scan:
        """Mark the given sources as ``too_large``, which can only be detected after their output is compressed."""
        return Scan(
            self.accepted, _mark_rejected(self.report, oversized_df, "too_large")
        )

    def quarantine(self, output: str, stage: str) -> None:
        """Write the rejected sources to a quarantine report next to a job's output, replacing any previous report."""
        quarantine(self.report.sparkSession, output, stage).replace(self.rejected)

    def with_rejected(self, results_df: DataFrame) -> DataFrame:
        """Set ``status`` to 'ok' on a job's results, and append a row per rejected source with its reason as status."""
        rejected_df = self.rejected.select("source", F.col("reason").alias("status"))
        return (
            results_df.drop("content")
            .withColumn("status", F.lit("ok"))
            .unionByName(rejected_df, allowMissingColumns=True)
        )


def scan_rasters(
    files: DataFrame,
    reason: Column | None = None,
    derive_columns: Callable[[DataFrame], DataFrame] = lambda rasters: rasters,
) -> Scan:
    """Validate files and collect metrics in one pass, without retaining cell data. The ``source`` key is the file path.

    ``derive_columns`` can add columns to the profiled files, and ``reason`` gives each row's rejection reason; by
    default only unreadable files are rejected. Accepted rows with inline content are re-read from the input,
    since joining the content back would shuffle it.
    """
    files = files.select("path", "content", F.col("path").alias("source"))
    reason = first_failed_check(unreadable=IS_READABLE) if reason is None else reason
    verify = files.sparkSession.conf.get(VERIFY_SETTING, "true").lower() != "false"
    max_cells = _VERIFY_SPLITS_PER_BATCH * cells_per_task(files.sparkSession)

    def validate(df: DataFrame, verify: bool) -> DataFrame:
        return derive_columns(
            with_profiles(df, verify, max_cells).drop("tags")
        ).withColumn("reason", reason)

    validated_df = (
        validate(files, verify)
        .withColumn("inline", F.isnotnull("content"))
        .drop("content")
    )
    report, metrics = _materialize_with_validation_metrics(
        validated_df, n_inline="count_if(inline)"
    )
    if verify and (metrics["most_cells"] or 0) > max_cells:
        large_files_df = report.where(
            f"reason IS NULL AND NOT inline AND grid.width * grid.height > {max_cells}"
        )
        large_corrupt_df, corrupt_metrics = _find_corrupt_sources(
            large_files_df, max_cells
        )
        if corrupt_metrics["count"]:
            updated_report = _mark_rejected(
                report, large_corrupt_df, "unreadable", CORRUPT_CELLS_ERROR
            )
            report, metrics = _materialize_with_validation_metrics(
                updated_report, n_inline="count_if(inline)"
            )
    report = report.drop("inline")

    if metrics["n_corrupt"]:
        corrupt_df = report.where(_IS_CORRUPT).select("source")
        files = files.join(
            with_join_hint(corrupt_df, metrics["n_corrupt"], metrics["corrupt_bytes"]),
            "source",
            "left_anti",
        )
    rasters = (
        validate(files, verify=False)
        if metrics["n_inline"]
        else report.select("*", null_content_column())
    )
    return Scan(
        RasterSet(rasters.where("reason IS NULL").drop("reason", "defect"), metrics),
        report,
    )
