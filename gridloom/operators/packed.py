"""Packed tiles: a sparse encoding that stores only the cells with data.

Sources rarely fill a large tile, and a null costs Spark as much as a value. A packed tile has three columns:
``data`` holds its data cells in order, while ``places`` and ``starts`` hold the offset of each contiguous run in
the tile and in ``data`` respectively. Each offset array ends with a sentinel equal to the length of what it
indexes. Aggregations need only ``data``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.functions.columns import with_pushdown_barrier
from gridloom.operators.tasks import from_arrow, map_rows, to_arrow

PACKED_COLUMNS = ("places", "starts", "data")
_BATCH_CELLS = 1 << 20


def packed_schema(value_type: str) -> str:
    return f"places array<int>, starts array<int>, data array<{value_type}>"


def is_packed(columns: Sequence[str]) -> bool:
    return set(PACKED_COLUMNS) <= set(columns)


def cells_column(tiles: DataFrame) -> str:
    """Return the name of the array column that holds the data cells, for packed or unpacked tiles."""
    return "data" if is_packed(tiles.columns) else "v"


def encode_runs(indexes: np.ndarray, n_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Run-length encode the ascending indexes of a tile's data cells as ``places`` and ``starts``."""
    starts = np.flatnonzero(np.diff(indexes, prepend=-2) > 1)
    return np.append(indexes[starts], n_cells), np.append(starts, len(indexes))


def decode_runs(places: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the indexes of a tile's data cells. This is the inverse of :func:`encode_runs`."""
    return np.arange(starts[-1]) + np.repeat((places - starts)[:-1], np.diff(starts))


def extract_cell_values(tiles: DataFrame, index_col: str, n_cells: int) -> DataFrame:
    """Set ``v`` to the value of the cell at the index in ``index_col``, for packed or unpacked tiles.

    The binary search for the cell's run is unrolled. A lambda would break whole-stage code generation, and after a
    join Spark would then copy the whole tile for every match.
    """
    if not is_packed(tiles.columns):
        return tiles.withColumn("v", F.get("v", index_col))
    tiles = tiles.withColumn("run", F.lit(0))
    for step in (1 << bit for bit in reversed(range((n_cells // 2).bit_length()))):
        tiles = tiles.withColumn(
            "run",
            F.expr(f"if(get(places, run + {step}) <= {index_col}, run + {step}, run)"),
        )
    offset = f"starts[run] + {index_col} - places[run]"
    value = f"if(places[run] <= {index_col} AND {offset} < get(starts, run + 1), get(data, {offset}), NULL)"
    return tiles.withColumn("v", with_pushdown_barrier(F.expr(value))).drop(
        "run", *PACKED_COLUMNS
    )


def pack_matrix(
    matrix: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``places``, ``starts`` and ``data`` for each row of an ``(n_tiles, n_cells)`` matrix."""
    n_tiles, n_cells = matrix.shape
    # Add an extra run just past the end of each tile, which becomes the sentinel entry.
    has_data = np.ones((n_tiles, n_cells + 1), bool)
    has_data[:, :-1] = ~np.isnan(matrix)
    is_run_start = has_data.copy()
    is_run_start[:, 1:-1] &= ~has_data[:, :-2]
    places = np.nonzero(is_run_start)[1]
    starts = np.cumsum(has_data, axis=1, dtype=np.int32)[is_run_start] - 1
    data = matrix[has_data[:, :-1]]
    sentinels = np.flatnonzero(places == n_cells)
    run_ranges, data_ranges = (
        pairwise([0, *ends.tolist()])
        for ends in (sentinels + 1, np.cumsum(starts[sentinels]))
    )
    for (run_start, run_end), (data_start, data_end) in zip(run_ranges, data_ranges):
        yield places[run_start:run_end], starts[run_start:run_end], data[
            data_start:data_end
        ]


def pack_tiles(tiles: DataFrame) -> DataFrame:
    """Replace ``v`` with the packed columns."""
    added_schema = packed_schema(tiles.schema["v"].dataType.elementType.simpleString())
    return map_rows(
        tiles,
        tiles.drop("v").columns,
        lambda tile: pack_matrix(tile.v[None]),
        added_schema,
    )


def cells_per_tile(places: pa.Array) -> int:
    return places[0][-1].as_py()


def unpack_matrix(places: pa.Array, starts: pa.Array, data: pa.Array) -> np.ndarray:
    """Decode a batch of packed columns into an ``(n_tiles, n_cells)`` matrix, with NaN for NoData."""
    matrix = np.full((len(data), cells_per_tile(places)), np.nan)
    for cells, *runs, values in zip(matrix, *map(from_arrow, (places, starts, data))):
        cells[decode_runs(*runs)] = values
    return matrix


def unpack_tiles(tiles: DataFrame) -> DataFrame:
    """Replace any packed columns with ``v``. This is a projection, so filters are still pushed down to the scan."""
    if not is_packed(tiles.columns):
        return tiles

    @F.arrow_udf(tiles.schema["data"].dataType)
    def unpack(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for places, starts, data in batches:
            chunk_size = max(1, _BATCH_CELLS // cells_per_tile(places))
            for chunk in (
                slice(offset, offset + chunk_size)
                for offset in range(0, len(data), chunk_size)
            ):
                yield to_arrow(
                    unpack_matrix(places[chunk], starts[chunk], data[chunk]), data.type
                )

    return tiles.withColumn("v", unpack(*PACKED_COLUMNS)).drop(*PACKED_COLUMNS)
