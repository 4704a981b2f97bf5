"""Cell types and NoData handling. NoData is null in DataFrames, NaN inside tasks and a sentinel value only in files."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell types from narrowest to widest, each mapped to the smallest Spark type that can represent it.
SPARK_TYPES = {
    "uint8": "smallint",
    "int16": "smallint",
    "uint16": "int",
    "int32": "int",
    "uint32": "bigint",
    "float32": "float",
    "float64": "double",
}
CELL_TYPES = tuple(SPARK_TYPES)
INTEGER_TYPES = tuple(name for name in CELL_TYPES if "int" in name)

_RANGES = {
    **{
        name: (float(np.iinfo(name).min), float(np.iinfo(name).max))
        for name in INTEGER_TYPES
    },
    "float32": (float(np.finfo("float32").min), float(np.finfo("float32").max)),
    "float64": (-math.inf, math.inf),
}


def value_range(cell_type: str) -> tuple[float, float]:
    if cell_type not in _RANGES:
        raise ValueError(
            f"unknown cell type {cell_type!r}; choose from {', '.join(CELL_TYPES)}"
        )
    return _RANGES[cell_type]


def mask_nodata(value: Column, nodata: Column) -> Column:
    """Replace NaN and values equal to ``nodata`` with null. If ``nodata`` is null, only NaN is replaced."""
    return F.when(~F.isnan(value) & ~value.eqNullSafe(nodata), value)


def resolve_nodata(override: float, cell_type: Column) -> Column:
    """Return the NoData override for each row's cell type, truncated for integer types."""
    truncated = float(math.trunc(override)) if math.isfinite(override) else None
    return F.when(cell_type.isin(*INTEGER_TYPES), F.lit(truncated)).otherwise(
        F.lit(float(override))
    )


def convert_value(value: Column, cell_type: str) -> Column:
    """Cast a value to ``cell_type``. Integer types truncate towards zero; out-of-range values become NoData."""
    low, high = value_range(cell_type)
    in_range = (
        (value > low - 1) & (value < high + 1)
        if cell_type in INTEGER_TYPES
        else value.between(low, high)
    )
    return F.when(in_range, value.cast(SPARK_TYPES[cell_type]))


def convert_array(cells: np.ndarray, cell_type: str) -> np.ndarray:
    """NumPy equivalent of :func:`convert_value`, for use inside tasks."""
    low, high = value_range(cell_type)
    if cell_type in INTEGER_TYPES:
        cells = np.trunc(cells)
    cells = np.where((cells >= low) & (cells <= high), cells, np.nan)
    return (
        cells.astype(np.float32).astype(np.float64) if cell_type == "float32" else cells
    )


def round_to_cell_type(cells: np.ndarray, cell_type: str) -> np.ndarray:
    """Round half away from zero and clamp to an integer type's range. For float types, return the cells unchanged."""
    if cell_type not in INTEGER_TYPES:
        return cells
    return np.clip(np.trunc(cells + np.copysign(0.5, cells)), *value_range(cell_type))


def cast_nodata(cell_type: str, nodata: float | None) -> np.generic | None:
    """Cast a NoData value to ``cell_type``. Return ``None`` if it is unset or the integer type cannot represent it."""
    if nodata is None:
        return None
    if cell_type in INTEGER_TYPES:
        low, high = value_range(cell_type)
        return (
            np.dtype(cell_type).type(int(nodata))
            if low - 1 < nodata < high + 1
            else None
        )
    with np.errstate(over="ignore"):
        return np.dtype(cell_type).type(nodata)


def fill_value(cell_type: str, nodata: float | None) -> float:
    """Return the value written to files for NoData. Without a sentinel, this is NaN, or 0 for integer types."""
    sentinel = cast_nodata(cell_type, nodata)
    if sentinel is not None:
        return sentinel
    return 0 if cell_type in INTEGER_TYPES else math.nan


def valid_data_mask(raw_cells: np.ndarray, nodata: float | None) -> np.ndarray:
    """Return a boolean mask of the raw cells that are neither NaN nor the NoData sentinel."""
    sentinel = cast_nodata(raw_cells.dtype.name, nodata)
    not_nan = ~np.isnan(raw_cells)
    return not_nan if sentinel is None else not_nan & (raw_cells != sentinel)


def decode_cells(raw_cells: np.ndarray, nodata: float | None) -> np.ndarray:
    """Convert a file's raw cells to float64, replacing NoData with NaN."""
    return np.where(valid_data_mask(raw_cells, nodata), raw_cells, np.float64("nan"))


def encode_cells(cells: np.ndarray, cell_type: str, nodata: float | None) -> np.ndarray:
    """Inverse of :func:`decode_cells`. Values that round to an integer sentinel are shifted by one to remain valid."""
    cells = round_to_cell_type(cells, cell_type)
    sentinel = cast_nodata(cell_type, nodata)
    if sentinel is not None and cell_type in INTEGER_TYPES:
        cells[cells == sentinel] += -1 if sentinel == value_range(cell_type)[1] else 1
    return np.where(np.isnan(cells), fill_value(cell_type, nodata), cells).astype(
        cell_type
    )


def widest_cell_type(cell_type: Column) -> Column:
    """Return an aggregate expression for the widest cell type in a group."""
    ordered_types = F.lit(list(CELL_TYPES))
    return F.get(
        ordered_types, F.max(F.array_position(ordered_types, cell_type)).cast("int") - 1
    )
