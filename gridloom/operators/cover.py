"""Zonal aggregation of a layer's tiles over the polygons that intersect them.

Shapes are rasterised once per tile position, never per day. The result is joined to the tiles by
position, so a layer is not shuffled as long as the cover can be broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from gridloom.grid import TILE_KEY
from gridloom.operators.fold import find_group_starts
from gridloom.operators.joins import JoinSide, skew_join, fits_broadcast
from gridloom.operators.packed import cells_column
from gridloom.operators.rasterise import concat_ranges, rasterise_zones
from gridloom.operators.summaries import (
    Measure,
    Planes,
    get_plane_columns,
    coalesce_batches,
    iter_plane_slices,
)
from gridloom.operators.tasks import extend_schema
from gridloom.operators.tiles import TileBounds, covering_rectangles, filter_by_bounds
from gridloom.operators.zones import ZoneSet
from gridloom.session import materialize_with_metrics

# Approximate maximum number of shapes per salt bucket at one tile position.
_SHAPES_PER_GROUP = 200_000
_PART_BYTES = 48
_MAX_GATHER_CELLS = 1 << 20
_MERGE_BUFFER_BYTES = 32 << 20
_BATCH_ROWS = 1 << 14
_ARROW_AGGREGATES = {np.add: "sum", np.fmax: "max", np.fmin: "min"}


class _ShapeParts(NamedTuple):
    """Flattened parts of a batch of joined rows: ``row``, ``shape`` and ``n_runs`` per part, and all run ``edges``."""

    row: np.ndarray
    shape: np.ndarray
    n_runs: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> _ShapeParts:
        shape, runs = column.flatten().flatten()
        row = np.repeat(np.arange(len(column)), pc.list_value_length(column).to_numpy())
        return cls(
            row,
            shape.to_numpy(),
            pc.list_value_length(runs).to_numpy() // 2,
            runs.flatten().to_numpy(),
        )

    def reduce(self, operation: np.ufunc, plane: np.ndarray) -> np.ndarray:
        """Reduce each part to one value. A fully covered tile is reduced once for all shapes that contain it."""
        cells = np.empty(plane.size + 1)
        cells[:-1], cells[-1] = plane.ravel(), 0
        results = operation.reduce(cells[:-1].reshape(plane.shape), axis=1)[self.row]
        if len(self.edges):
            edges = (
                self.edges.reshape(-1, 2)
                + np.repeat(self.row * plane.shape[1], self.n_runs)[:, None]
            )
            # Process the runs in reverse order so that reduceat skips the gaps between them.
            run_results = operation.reduceat(cells, edges[::-1].ravel())[-2::-2]
            is_partial = self.n_runs > 0
            results[is_partial] = operation.reduceat(
                run_results, (np.cumsum(self.n_runs) - self.n_runs)[is_partial]
            )
        return results


class _EncodedTileSeries(NamedTuple):
    """Integer tiles grouped by position, with the first row of each group in ``starts``.

    Each cell is encoded as its value minus ``base``, reserving code 0 for NoData. In the counting methods, a part's
    ``row`` is its group index. They yield arrays of shapes, values and counts.
    """

    codes: np.ndarray
    base: int
    starts: np.ndarray

    @classmethod
    def of(cls, cells: np.ndarray, starts: np.ndarray) -> _EncodedTileSeries:
        base = int(np.fmin.reduce(cells, axis=None, initial=0)) - 1
        return cls(np.fmax(cells - base, 0).astype(np.int64), base, starts)

    @property
    def n_days(self) -> np.ndarray:
        return np.diff(self.starts, append=len(self.codes))

    def _tally(
        self, group_ids: np.ndarray, codes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        n_codes = codes.max(initial=0) + 1
        pairs, counts = np.unique(group_ids * n_codes + codes, return_counts=True)
        group_ids, codes = np.divmod(pairs, n_codes)
        is_valid = codes > 0
        return group_ids[is_valid], codes[is_valid] + self.base, counts[is_valid]

    def count_whole_tiles(self, parts: _ShapeParts) -> Iterator[tuple[np.ndarray, ...]]:
        """Count values once per group and copy the counts to every shape that fully covers the tile."""
        group_of_row = np.repeat(np.arange(len(self.starts)), self.n_days)
        group, values, counts = self._tally(group_of_row[:, None], self.codes)
        is_full = parts.n_runs == 0
        begin, end = (
            np.searchsorted(group, parts.row[is_full], side)
            for side in ("left", "right")
        )
        indices = concat_ranges(begin, end - begin)
        yield np.repeat(parts.shape[is_full], end - begin), values[indices], counts[
            indices
        ]

    def count_runs(self, parts: _ShapeParts) -> Iterator[tuple[np.ndarray, ...]]:
        """Count values in partially covered tiles, with days as the innermost axis so that each run is contiguous."""
        by_cell = np.concatenate(
            [days.T.ravel() for days in np.split(self.codes, self.starts[1:])]
        )
        part_of_run = np.repeat(np.arange(len(parts.row)), parts.n_runs)
        group = parts.row[part_of_run]
        begin, end = (
            self.starts[group] * self.codes.shape[1]
            + parts.edges.reshape(-1, 2).T * self.n_days[group]
        )
        lengths = end - begin
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(lengths) // _MAX_GATHER_CELLS)) + 1
        )
        for runs in np.split(np.arange(len(lengths)), split_points):
            part_ids = np.repeat(part_of_run[runs], lengths[runs])
            part, values, counts = self._tally(
                part_ids, by_cell[concat_ranges(begin[runs], lengths[runs])]
            )
            yield parts.shape[part], values, counts


@dataclass(frozen=True)
class Cover:
    """The shapes at each tile position, as ``parts`` of ``shape`` and ``runs``. Skewed positions span many rows."""

    places: JoinSide
    bounds: TileBounds

    @classmethod
    def of(cls, tiles: DataFrame, zones: ZoneSet) -> Cover:
        """Rasterise the zones around the positions in ``tiles``. Only the tile key columns are read."""
        # The join duplicates a tile for every row of parts, so larger tiles get more shapes per row.
        group_keys = [*TILE_KEY, "salt"]
        shapes_per_row = 8 * zones.layout.tile_size
        salt = F.pmod(
            F.xxhash64("shape"), F.lit(zones.n_shapes // _SHAPES_PER_GROUP + 1)
        )
        chunk = F.ceil(
            F.row_number().over(Window.partitionBy(*group_keys).orderBy("shape"))
            / shapes_per_row
        )
        parts = (
            rasterise_zones(tiles, zones)
            .withColumn("salt", salt)
            .withColumn("chunk", chunk)
        )
        cover_df, metrics = materialize_with_metrics(
            parts.groupBy(*group_keys, "chunk").agg(
                F.expr("collect_list(struct(shape, runs)) AS parts")
            ),
            n_rows="count(*)",
            n_bytes=f"coalesce(sum({_PART_BYTES} * size(parts) + 4 * size(flatten(parts.runs))), 0)",
            most_rows="coalesce(max(chunk) * (max(salt) + 1), 0)",
            **TileBounds.measures(),
        )
        join_side = JoinSide(
            cover_df,
            metrics["n_rows"],
            metrics["n_bytes"],
            metrics["most_rows"],
            shapes_per_row,
        )
        return cls(join_side, TileBounds.of(metrics))

    def touched(self, tiles: DataFrame) -> DataFrame:
        """Filter out tiles that intersect no shape, as far as possible without a shuffle."""
        tiles = filter_by_bounds(tiles, self.bounds)
        positions = self.places.rows.select(*TILE_KEY)
        if not fits_broadcast(positions, self.places.n_rows):
            metrics = {"count": self.places.n_rows, **self.bounds._asdict()}
            return filter_by_bounds(tiles, *covering_rectangles(positions, metrics))
        return tiles.join(F.broadcast(positions), list(TILE_KEY), "left_semi")

    def join(self, tiles: DataFrame) -> DataFrame:
        """Inner join the tiles to their ``parts`` on the tile key."""
        return skew_join(filter_by_bounds(tiles, self.bounds), self.places, TILE_KEY)

    def measure(
        self,
        tiles: DataFrame,
        keys: Sequence[str],
        measures: Sequence[Measure],
        inputs: Sequence[str] = ("v",),
        prepare: Callable[[Planes], Planes] = dict,
    ) -> DataFrame:
        """Partially aggregate the cells inside each ``shape``, returning about one row per key, shape and task.

        Tiles with the same position and key are merged first, so a shape's runs are scanned once for all of them.
        """
        keys, inputs = list(keys), get_plane_columns(tiles, inputs)
        schema = extend_schema(
            tiles,
            keys,
            ", ".join(["shape bigint", *(f"`{m.name}` double" for m in measures)]),
        )
        merge_keys = (
            []
            if "ts" in keys
            else list(dict.fromkeys([*self.places.rows.drop("parts").columns, *keys]))
        )
        aggregations = [(m.name, _ARROW_AGGREGATES[m.operation]) for m in measures]

        def aggregate_parts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows, planes in iter_plane_slices(batches, inputs, order=merge_keys):
                starts, planes = (
                    find_group_starts(rows.select(merge_keys))
                    if merge_keys
                    else np.arange(len(rows))
                ), prepare(planes)
                parts = _ShapeParts.of(rows["parts"].take(starts))
                results = (
                    parts.reduce(m.operation, *m.merge(m.lift(planes), starts))
                    for m in measures
                )
                columns = [rows[key].take(starts[parts.row]) for key in keys]
                columns += [
                    parts.shape,
                    *(pa.array(result, mask=np.isnan(result)) for result in results),
                ]
                yield pa.record_batch(columns, schema.names)

        def aggregate_shapes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in coalesce_batches(
                aggregate_parts(batches), _MERGE_BUFFER_BYTES
            ):
                merged = (
                    pa.table(batch)
                    .group_by([*keys, "shape"], use_threads=False)
                    .aggregate(aggregations)
                )
                merged = merged.select(
                    [*keys, "shape", *map("_".join, aggregations)]
                ).rename_columns(schema.names)
                yield from merged.to_batches(_BATCH_ROWS)

        joined = self.join(tiles).select(
            *dict.fromkeys([*keys, *merge_keys, *inputs, "parts"])
        )
        return joined.mapInArrow(aggregate_shapes, schema)

    def count_values(self, tiles: DataFrame) -> DataFrame:
        """Return the count ``n`` of each distinct data value ``v`` per ``shape``. Requires an integer cell type."""
        value_type = tiles.schema[cells_column(tiles)].dataType.elementType
        if not isinstance(value_type, IntegralType):
            raise ValueError(
                f"cells of type {value_type.simpleString()} have too many distinct values to count"
            )
        inputs = get_plane_columns(tiles, ["v"])
        row_key = self.places.rows.drop("parts").columns

        def count_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, planes in iter_plane_slices(batches, inputs, order=row_key):
                starts = find_group_starts(rows.select(row_key))
                parts = _ShapeParts.of(rows["parts"].take(starts))
                series = _EncodedTileSeries.of(planes["v"], starts)
                for columns in chain(
                    series.count_whole_tiles(parts), series.count_runs(parts)
                ):
                    yield pa.record_batch(list(columns), ["shape", "v", "n"])

        joined = self.join(tiles).select(*self.places.rows.columns, *inputs)
        counts = joined.mapInArrow(count_parts, "shape bigint, v bigint, n bigint")
        return counts.groupBy("shape", F.col("v").cast(value_type).alias("v")).agg(
            F.sum("n").alias("n")
        )
