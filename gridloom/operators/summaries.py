"""Mergeable aggregates of cell values, vectorized over many tiles within a task.

The same aggregates serve both temporal and zonal aggregation. They operate on *planes*: one (tiles, cells) matrix
per input column, with NaN for NoData.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gridloom.operators.packed import (
    PACKED_COLUMNS,
    cells_per_tile,
    is_packed,
    unpack_matrix,
)

Planes = Mapping[str, np.ndarray]

# A task sorts this many bytes of tiles at a time, then processes them in slices that fit in the CPU cache
# or, for large tiles, in slices of SLICE_ROWS rows.
_SORT_BYTES = 32 << 20
_SLICE_CELLS = 1 << 17
SLICE_ROWS = 8


def _reduce_rows(
    operation: np.ufunc, matrix: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Compute ``operation.reduceat`` along axis 0, one group at a time because that is faster."""
    result = matrix[starts].astype(np.float64, copy=False)
    ends = np.append(starts[1:], len(matrix))
    for group in np.flatnonzero(ends - starts > 1).tolist():
        operation.reduce(
            matrix[starts[group] : ends[group]],
            axis=0,
            dtype=np.float64,
            out=result[group],
        )
    return result


class Measure(NamedTuple):
    """A sum, max or min aggregate (``np.add``, ``np.fmax``, ``np.fmin``) of a ``term`` computed from the planes."""

    name: str
    operation: np.ufunc
    term: Callable[[Planes], np.ndarray]

    @property
    def names(self) -> tuple[str, ...]:
        return (self.name,)

    def lift(self, planes: Planes) -> Sequence[np.ndarray]:
        return [self.term(planes)]

    def merge(
        self, terms: Sequence[np.ndarray], starts: np.ndarray
    ) -> Sequence[np.ndarray]:
        """Reduce each group of rows to one row, given the start index of each group."""
        return [_reduce_rows(self.operation, terms[0], starts)]


class MaxBy(NamedTuple):
    """An aggregate that selects, per cell, the values of the top tile, ranked by the first value with ties broken by the next.

    ``lift`` returns one plane per name. A tile is ignored in cells where its first value is NoData.
    """

    names: Sequence[str]
    lift: Callable[[Planes], Sequence[np.ndarray]]

    def merge(
        self, values: Sequence[np.ndarray], starts: np.ndarray
    ) -> Sequence[np.ndarray]:
        group_sizes = np.diff(starts, append=len(values[0]))
        is_candidate, maxima = True, []
        for plane in values:
            maxima.append(
                _reduce_rows(np.fmax, np.where(is_candidate, plane, np.nan), starts)
            )
            is_candidate = is_candidate & (
                plane == np.repeat(maxima[-1], group_sizes, axis=0)
            )
        return maxima


def count_of(
    name: str,
    predicate: Callable[[np.ndarray], np.ndarray] = lambda v: ~np.isnan(v),
    band: str = "v",
) -> Measure:
    """Count the values that satisfy ``predicate``; by default, those that are not NoData."""
    return Measure(name, np.add, lambda planes: predicate(planes[band]))


def sum_of(
    name: str,
    transform: Callable[[np.ndarray], np.ndarray] = lambda v: v,
    band: str = "v",
) -> Measure:
    """Sum the values after applying ``transform``, ignoring NoData. The sum is 0 if all values are NoData."""
    return Measure(
        name,
        np.add,
        lambda planes: np.where(np.isnan(planes[band]), 0.0, transform(planes[band])),
    )


def max_of(name: str, band: str = "v") -> Measure:
    return Measure(name, np.fmax, lambda planes: planes[band])


def min_of(name: str, band: str = "v") -> Measure:
    return Measure(name, np.fmin, lambda planes: planes[band])


def mean_of(total: np.ndarray, count: np.ndarray) -> np.ndarray:
    return np.divide(total, count, out=np.full(total.shape, np.nan), where=count > 0)


def get_plane_columns(tiles: DataFrame, inputs: Sequence[str]) -> list[str]:
    """Return the columns to select for ``inputs``: bands first, then any per-tile scalars."""
    return (
        [*PACKED_COLUMNS, *(name for name in inputs if name != "v")]
        if is_packed(tiles.columns)
        else list(inputs)
    )


def to_planes(batch: pa.RecordBatch, columns: Sequence[str]) -> Planes:
    def to_matrix(column: pa.Array) -> np.ndarray:
        values = column.flatten() if pa.types.is_list(column.type) else column
        return (
            values.to_numpy(zero_copy_only=False)
            .astype(np.float64, copy=False)
            .reshape(len(column), -1)
        )

    planes = (
        {"v": unpack_matrix(*map(batch.column, PACKED_COLUMNS))}
        if is_packed(columns)
        else {}
    )
    return planes | {
        name: to_matrix(batch[name])
        for name in columns
        if not (planes and name in PACKED_COLUMNS)
    }


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    pending, pending_bytes = [], 0
    for batch in batches:
        pending.append(batch)
        pending_bytes += batch.nbytes
        if pending_bytes >= target_bytes:
            yield pa.concat_batches(pending)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)


def iter_row_slices(
    batches: Iterator[pa.RecordBatch], columns: Sequence[str], order: Sequence[str] = ()
) -> Iterator[pa.RecordBatch]:
    """Yield a task's rows in small slices. ``order`` sorts rows only within each coalesced batch."""
    for batch in filter(
        len, coalesce_batches(batches, _SORT_BYTES) if order else batches
    ):
        first_column = batch[columns[0]]
        slice_size = max(
            SLICE_ROWS,
            _SLICE_CELLS
            // (
                cells_per_tile(first_column)
                if is_packed(columns)
                else len(first_column[0])
            ),
        )
        sorted_indices = (
            pc.sort_indices(batch, [(key, "ascending") for key in order])
            if order
            else None
        )
        for start in range(0, len(batch), slice_size):
            yield (
                batch.take(sorted_indices[start : start + slice_size])
                if order
                else batch[start : start + slice_size]
            )


def iter_plane_slices(
    batches: Iterator[pa.RecordBatch], columns: Sequence[str], order: Sequence[str] = ()
) -> Iterator[tuple[pa.RecordBatch, Planes]]:
    """Yield each slice from :func:`iter_row_slices` together with its planes."""
    return (
        (batch, to_planes(batch, columns))
        for batch in iter_row_slices(batches, columns, order)
    )
