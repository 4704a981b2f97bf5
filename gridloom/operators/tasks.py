"""Helpers for applying NumPy functions to rows that each hold a tile or block, exchanged with Spark in Arrow batches.

Spark partitions, shuffles and sorts the rows. The applied functions receive them one at a time, so a
group is streamed and never has to fit in memory. Numeric array columns are passed in and out as NumPy arrays,
with NaN representing null.
"""

from __future__ import annotations

import struct
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from gridloom.session import estimate_tasks_for_frame

_BATCH_BYTES = 2 << 20
_ROW_BYTES = 512
_ARRAY_HEADER_FORMAT = "<2c2x3I"


def pack_array(cells: np.ndarray) -> bytes:
    """Serialize a (bands, rows, columns) array to one binary value, which avoids per-cell overhead in Spark.

    Float64 arrays are stored as float32 when the downcast is lossless.
    """
    payload = cells
    if cells.dtype == np.float64:
        with np.errstate(over="ignore"):
            downcast = cells.astype(np.float32)
        if ((downcast == cells) | np.isnan(downcast)).all():
            payload = downcast
    dtype_codes = payload.dtype.char.encode(), cells.dtype.char.encode()
    return (
        struct.pack(_ARRAY_HEADER_FORMAT, *dtype_codes, *cells.shape)
        + payload.tobytes()
    )


def unpack_array(packed: bytes) -> np.ndarray:
    payload_dtype, original_dtype, *shape = struct.unpack_from(
        _ARRAY_HEADER_FORMAT, packed
    )
    cells = np.frombuffer(
        packed, payload_dtype.decode(), offset=struct.calcsize(_ARRAY_HEADER_FORMAT)
    )
    return cells.astype(original_dtype.decode(), copy=False).reshape(shape)


def _is_numeric_list(data_type: pa.DataType) -> bool:
    return pa.types.is_list(data_type) and (
        pa.types.is_integer(data_type.value_type)
        or pa.types.is_floating(data_type.value_type)
    )


def from_arrow(column: pa.Array) -> list:
    """Convert an Arrow column to a Python list, with numeric arrays as NumPy arrays."""
    if not column.null_count and (
        pa.types.is_integer(column.type) or column.type == pa.timestamp("us")
    ):
        return column.to_numpy().tolist()
    if not _is_numeric_list(column.type):
        return column.to_pylist()
    flat_values = column.values.to_numpy(zero_copy_only=False)
    offsets = column.offsets.to_numpy().tolist()
    validity = column.is_valid().to_numpy(zero_copy_only=False).tolist()
    return [
        flat_values[start:end] if is_valid else None
        for start, end, is_valid in zip(offsets, offsets[1:], validity)
    ]


def to_list_array(
    flat_values: np.ndarray,
    offsets: np.ndarray,
    list_type: pa.ListType,
    null_mask: list[bool] | None = None,
) -> pa.Array:
    """Build an Arrow list array from flattened values and offsets, converting NaN to null."""
    is_nan = np.isnan(flat_values)
    if pa.types.is_integer(list_type.value_type):
        flat_values = np.where(is_nan, 0, flat_values)
    values = pa.array(
        flat_values.astype(list_type.value_type.to_pandas_dtype(), copy=False),
        mask=is_nan,
    )
    mask = None if null_mask is None else pa.array(null_mask)
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values, type=list_type, mask=mask
    )


def to_arrow(values: Sequence, data_type: pa.DataType) -> pa.Array:
    """Convert values to an Arrow column; the inverse of :func:`from_arrow`."""
    if not _is_numeric_list(data_type):
        return pa.array(values, data_type)
    arrays = [
        np.empty(0, np.int8) if value is None else np.asarray(value).ravel()
        for value in values
    ]
    offsets = np.cumsum([0, *map(len, arrays)])
    return to_list_array(
        np.concatenate(arrays), offsets, data_type, [value is None for value in values]
    )


def _batches_to_rows(
    batches: Iterable[pa.RecordBatch], column_names: Sequence[str]
) -> Iterator[tuple]:
    row_type = namedtuple("Row", column_names)
    for batch in batches:
        yield from map(row_type, *map(from_arrow, batch.columns))


def _rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def build_batch(pending):
        return pa.record_batch(
            [to_arrow(*column) for column in zip(zip(*pending), schema.types)],
            schema=schema,
        )

    binary_indices = [
        i for i, data_type in enumerate(schema.types) if pa.types.is_binary(data_type)
    ]
    array_indices = [
        i for i, data_type in enumerate(schema.types) if _is_numeric_list(data_type)
    ]
    pending, pending_bytes = [], 0
    for row in rows:
        pending.append(row)
        pending_bytes += _ROW_BYTES
        for i in binary_indices:
            pending_bytes += len(row[i] or b"")
        for i in array_indices:
            pending_bytes += 0 if row[i] is None else 8 * np.size(row[i])
        if pending_bytes >= _BATCH_BYTES:
            yield build_batch(pending)
            pending, pending_bytes = [], 0
    if pending:
        yield build_batch(pending)


def get_row_values(row: tuple, column_names: Sequence[str]) -> tuple:
    return tuple([getattr(row, name) for name in column_names])


def extend_schema(
    df: DataFrame, passthrough_cols: Sequence[str], added_schema: str
) -> StructType:
    """Return a nullable schema of ``passthrough_cols`` followed by the fields in the DDL string ``added_schema``."""
    fields = [StructField(name, df.schema[name].dataType) for name in passthrough_cols]
    return StructType(fields + StructType.fromDDL(added_schema).fields).toNullable()


def map_partitions(
    df: DataFrame, passthrough_cols: Sequence[str], func: Callable, added_schema: str
) -> DataFrame:
    """Apply ``func(rows)`` to each partition. It must yield tuples of the passthrough columns, then the added ones."""
    schema = extend_schema(df, passthrough_cols, added_schema)
    column_names = df.columns
    arrow_schema = to_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: _rows_to_batches(
            func(_batches_to_rows(batches, column_names)), arrow_schema
        ),
        schema,
    )


def map_rows(
    df: DataFrame, passthrough_cols: Sequence[str], func: Callable, added_schema: str
) -> DataFrame:
    """Apply ``func(row)`` to each row. Each yielded tuple becomes an output row, prefixed with the passthrough columns."""

    def process_partition(rows):
        for row in rows:
            prefix = get_row_values(row, passthrough_cols)
            for result in func(row):
                yield prefix + result

    return map_partitions(df, passthrough_cols, process_partition, added_schema)


def map_consecutive_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable,
    added_schema: str,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func(rows)`` to each group of consecutive rows with equal keys, without a shuffle.

    Each yielded tuple becomes an output row, prefixed with the keys and passthrough columns of the group's first row.
    """
    prefix_cols = [*keys, *passthrough_cols]

    def process_partition(rows):
        for _, group in groupby(rows, attrgetter(*keys)):
            first_row, group = peek(group)
            prefix = get_row_values(first_row, prefix_cols)
            for result in func(group):
                yield prefix + result

    return map_partitions(df, prefix_cols, process_partition, added_schema)


def peek(rows: Iterator[tuple]) -> tuple[tuple, Iterator[tuple]]:
    """Return the first row and an iterator over all rows, including the first."""
    first_row = next(rows)
    return first_row, chain([first_row], rows)


def repartition_by(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    return df.repartition(estimate_tasks_for_frame(df), *keys)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable,
    added_schema: str,
    passthrough_cols: Sequence[str] = (),
    order: Sequence[str] = (),
) -> DataFrame:
    """Repartition by ``keys``, sort each group by ``order``, then apply :func:`map_consecutive_groups`."""
    return map_consecutive_groups(
        repartition_by(df, keys).sortWithinPartitions(*keys, *order),
        keys,
        func,
        added_schema,
        passthrough_cols,
    )
