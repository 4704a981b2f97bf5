"""Collections of rasters: one row each, with a profile and either a file or an array of cells.

The profile columns are ``grid``, ``bands``, ``cell_type``, ``nodata`` and ``metadata``. A file is ``path`` and
``content``, as in :mod:`gridloom.sources.files`; a raster that is already decoded has its cells in ``v``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.formats.geotiff import GeoTiffReader
from gridloom.functions.columns import to_aliased_columns
from gridloom.grid import GRID_FIELDS, GRID_TYPE, Grid
from gridloom.operators.layouts import extent_aggregates, nominal_cell_area
from gridloom.session import materialize_with_metrics
from gridloom.storage import BlockCachedFile

PROFILE_SCHEMA = (
    f"grid {GRID_TYPE}, bands int, cell_type string, nodata double, metadata string"
)
CELLS_PER_TASK_CONFIG = "spark.gridloom.cellsPerTask"
_DEFAULT_CELLS_PER_TASK = 1 << 22
_SHARES_PER_COPY = 8
_MAX_COPIES = 4


def cells_per_task(spark: SparkSession) -> int:
    """The size above which a raster is shared among tasks."""
    return int(spark.conf.get(CELLS_PER_TASK_CONFIG, str(_DEFAULT_CELLS_PER_TASK)))


@contextmanager
def open_geotiff(path: str, content: bytes | None) -> Iterator[GeoTiffReader]:
    with (
        BlockCachedFile(path) if content is None else pa.BufferReader(content)
    ) as source:
        yield GeoTiffReader(source)


@dataclass(frozen=True)
class RasterSet:
    """Rasters whose sizes and common extent have been measured.

    If they are to be resampled, ``cell_area`` is that of a new cell, since a coarse raster then grows.
    """

    rows: DataFrame
    measured: Mapping
    cell_area: float = float("inf")

    @classmethod
    def measure(cls, rows: DataFrame) -> RasterSet:
        """For rasters whose profiles are stored columns."""
        return cls(
            rows, rows.agg(*to_aliased_columns(extent_aggregates())).first().asDict()
        )

    @classmethod
    def materialize(cls, rows: DataFrame) -> RasterSet:
        """For rows that must be computed only once, such as those that list files as they are written."""
        return cls(*materialize_with_metrics(rows, **extent_aggregates()))

    @property
    def count(self) -> int:
        return self.measured["n_rasters"]

    def with_columns(self, **columns: Column) -> RasterSet:
        return replace(self, rows=self.rows.withColumns(columns))

    def aimed_at(self, target: Grid) -> RasterSet:
        """Give all the rasters one ``target`` to be resampled onto."""
        return replace(
            self.with_columns(target=target.as_column()),
            cell_area=nominal_cell_area(target),
        )

    def by_size(self, job: Callable[[DataFrame, bool], DataFrame]) -> DataFrame:
        """Run ``job(rows, large)`` on the rasters that one task can take, and on any that it cannot.

        Only the large ones are dealt out, in ``n_shares``, so a few huge files do not slow down a million small ones.
        A row that carries its file or its cells is copied for every share, and so gets fewer and larger shares.
        """
        limit = cells_per_task(self.rows.sparkSession)
        if (
            max(
                self.measured["most_cells"] or 0,
                (self.measured.get("most_area") or 0) / self.cell_area,
            )
            <= limit
        ):
            return job(self.rows, False)
        growth = F.greatest(
            F.lit(1.0), F.expr(nominal_cell_area("grid")) / self.cell_area
        )
        cells = F.expr("grid.width * grid.height")
        by_path = (
            F.isnull("content") if "content" in self.rows.columns else F.lit(False)
        )
        worth_a_copy = F.least(
            cells * _MAX_COPIES,
            F.greatest(F.lit(_SHARES_PER_COPY * limit), cells / _MAX_COPIES),
        )
        share = F.greatest(F.lit(limit), F.when(~by_path, worth_a_copy))
        rows = self.rows.withColumn("n_shares", F.ceil(cells * growth / share))
        return job(rows.filter("n_shares <= 1"), False).unionByName(
            job(rows.filter("n_shares > 1"), True)
        )


def with_raster_profile(table: DataFrame) -> DataFrame:
    """Give a profile to single-band rasters that have the grid's fields, ``cell_type``, ``nodata`` and ``v``."""
    profile = {
        "grid": Grid.of_columns().as_column(),
        "bands": F.lit(1),
        "metadata": F.lit(None).cast("string"),
    }
    return table.withColumns(profile).drop(*GRID_FIELDS)
