"""Element-wise aggregation of tiles by key, without exploding them into one row per cell.

Spark has no element-wise aggregate over arrays, and exploding first would shuffle a keyed row per cell.
Instead, each task sorts its tiles and pre-aggregates them by key, the partial states are shuffled, and the same
merge produces the final result. A skewed key is therefore reduced before the shuffle and streamed after it. If a
task has so few tiles for a key that their partial state would be larger, it shuffles the raw tiles instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from gridloom.grid import TILE_KEY
from gridloom.operators.packed import cells_per_tile, is_packed
from gridloom.operators.summaries import (
    SLICE_ROWS,
    MaxBy,
    Measure,
    Planes,
    count_of,
    mean_of,
    get_plane_columns,
    to_planes,
    iter_row_slices,
    sum_of,
)
from gridloom.operators.tasks import extend_schema, to_list_array, repartition_by

_STATE_CELLS = 1 << 18


def find_group_starts(keys: pa.RecordBatch) -> np.ndarray:
    """Return the index of the first row in each run of equal keys."""
    codes = np.stack(
        [
            pc.dictionary_encode(key, null_encoding="encode").indices.to_numpy()
            for key in keys.columns
        ]
    )
    return np.flatnonzero(np.diff(codes, prepend=-1).any(axis=0))


def _serialize_states(states: np.ndarray) -> pa.Array:
    """Serialise each state to binary, prefixed with its item size. Downcast to float32 where that is lossless."""
    with np.errstate(over="ignore"):
        states_f32 = states.astype(np.float32)
    lossless = ((states_f32 == states) | np.isnan(states)).all(axis=(1, 2))
    compact_states = (
        state_f32 if is_lossless else state
        for state_f32, state, is_lossless in zip(states_f32, states, lossless.tolist())
    )
    return pa.array(
        [bytes([state.itemsize]) + state.tobytes() for state in compact_states],
        pa.binary(),
    )


def _deserialize_states(column: pa.Array) -> list[np.ndarray]:
    return [
        np.frombuffer(state, f"<f{state[0]}", offset=1) for state in column.to_pylist()
    ]


def _split_packed_batches(
    batches: Iterator[pa.RecordBatch], inputs: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Split batches that contain packed tiles, which take far more memory once unpacked."""
    for batch in filter(len, batches):
        packed = batch[inputs[0]].drop_null() if is_packed(inputs) else ()
        batch_size = (
            max(1, _STATE_CELLS // cells_per_tile(packed))
            if len(packed)
            else len(batch)
        )
        yield from (
            batch[start : start + batch_size]
            for start in range(0, len(batch), batch_size)
        )


class _SortedStateMerger:
    """Merges a stream of states sorted by key. The last key is buffered, since it may continue in the next batch."""

    def __init__(
        self,
        merge: Callable,
        emit: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    ):
        self._merged, self._emit = merge, emit
        self._last: tuple[pa.RecordBatch, np.ndarray] | None = None

    def add(self, keys: pa.RecordBatch, states: np.ndarray) -> Iterator[pa.RecordBatch]:
        if self._last:
            keys = pa.concat_batches([self._last[0], keys])
            states = np.concatenate([self._last[1], states])
        starts = find_group_starts(keys)
        keys = keys.take(starts)
        states = self._merged(states, starts)
        self._last = keys[-1:], states[-1:]
        if len(keys) > 1:
            yield self._emit(keys[:-1], states[:-1])

    def close(self) -> Iterator[pa.RecordBatch]:
        if self._last:
            yield self._emit(*self._last)


def aggregate_tiles(
    tiles: DataFrame,
    keys: Sequence[str],
    summaries: Sequence[Measure | MaxBy],
    inputs: Sequence[str] = ("v",),
    prepare: Callable[[Planes], Planes] = dict,
    finish: Callable[[Planes], Planes] = dict,
    columns: str | None = None,
) -> DataFrame:
    """Aggregate tiles element-wise by key and tile position, returning one array column per summary.

    ``inputs`` are the columns that the summaries read, and ``prepare`` can derive further planes from them. To
    return something other than the summaries as doubles, declare array ``columns`` and let ``finish`` derive them.
    """
    keys, inputs = [*keys, *TILE_KEY], get_plane_columns(tiles, inputs)
    names = [name for summary in summaries for name in summary.names]
    schema = extend_schema(
        tiles, keys, columns or ", ".join(f"`{name}` array<double>" for name in names)
    )
    result_fields = list(to_arrow_schema(schema))[len(keys) :]
    min_tiles_to_merge = min(2 * len(names), SLICE_ROWS)

    def build_states(rows: pa.RecordBatch, starts: np.ndarray) -> np.ndarray:
        planes = prepare(to_planes(rows, inputs))
        return np.stack(
            [
                plane
                for summary in summaries
                for plane in summary.merge(summary.lift(planes), starts)
            ],
            axis=1,
        )

    def merge_states(states: np.ndarray, starts: np.ndarray) -> np.ndarray:
        by_name = dict(zip(names, states.swapaxes(0, 1)))
        planes = [
            plane
            for summary in summaries
            for plane in summary.merge(
                [by_name[name] for name in summary.names], starts
            )
        ]
        return np.stack(planes, axis=1)

    def to_partial_batch(groups: pa.RecordBatch, states: np.ndarray) -> pa.RecordBatch:
        null_inputs = (
            pa.nulls(len(groups), partial_schema.field(name).type) for name in inputs
        )
        return pa.record_batch(
            [*groups.columns, *null_inputs, _serialize_states(states)], partial_schema
        )

    def aggregate_partial(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        merger = _SortedStateMerger(merge_states, to_partial_batch)
        for rows in iter_row_slices(batches, inputs, order=keys):
            group_sizes = np.diff(
                find_group_starts(rows.select(keys)), append=len(rows)
            )
            should_merge = np.repeat(group_sizes >= min_tiles_to_merge, group_sizes)
            if len(raw_tiles := rows.filter(~should_merge)):
                yield pa.record_batch(
                    [*raw_tiles.columns, pa.nulls(len(raw_tiles), pa.binary())],
                    partial_schema,
                )
            if len(to_merge := rows.filter(should_merge)):
                starts = find_group_starts(to_merge.select(keys))
                yield from merger.add(
                    to_merge.select(keys).take(starts), build_states(to_merge, starts)
                )
        yield from merger.close()

    def to_result_batch(groups: pa.RecordBatch, states: np.ndarray) -> pa.RecordBatch:
        derived = finish(dict(zip(names, states.swapaxes(0, 1))))
        for field in result_fields:
            matrix = derived[field.name]
            offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
            groups = groups.append_column(
                field.name, to_list_array(matrix.ravel(), offsets, field.type)
            )
        return groups

    def aggregate_final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = _SortedStateMerger(merge_states, to_result_batch)
        for rows in _split_packed_batches(batches, inputs):
            is_tile = rows["state"].is_null().to_numpy(zero_copy_only=False)
            row_indices, states = np.flatnonzero(~is_tile), _deserialize_states(
                rows["state"].drop_null()
            )
            if len(raw_tiles := rows.filter(is_tile)):
                starts = find_group_starts(raw_tiles.select(keys))
                row_indices = np.append(row_indices, np.flatnonzero(is_tile)[starts])
                states.extend(build_states(raw_tiles, starts).reshape(len(starts), -1))
            sorted_states = np.stack(
                [states[i] for i in np.argsort(row_indices)]
            ).reshape(len(row_indices), len(names), -1)
            yield from merger.add(
                rows.select(keys).take(np.sort(row_indices)), sorted_states
            )
        yield from merger.close()

    partial_spark_schema = extend_schema(tiles, [*keys, *inputs], "state binary")
    partial_schema = to_arrow_schema(partial_spark_schema)
    partials = (
        tiles.select(*keys, *inputs)
        .sortWithinPartitions(*keys)
        .mapInArrow(aggregate_partial, partial_spark_schema)
    )
    return (
        repartition_by(partials, keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(aggregate_final, schema)
    )


def average_tiles(tiles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the per-cell mean ``v`` and count ``n`` of the data values for each key."""
    return aggregate_tiles(
        tiles,
        keys,
        [count_of("n"), sum_of("total")],
        finish=lambda planes: {
            "n": planes["n"],
            "v": mean_of(planes["total"], planes["n"]),
        },
        columns="n array<int>, v array<double>",
    )
