"""Piecewise raster processing, and the operators built directly on it.

Each piece is read, processed and encoded in a single task. A large raster's row is replicated once per share (a
subset of its pieces) and repartitioned across the cluster, so only metadata is shuffled for files read by path.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.formats.geotiff import RasterProfile, compress_segments
from gridloom.functions.cell_types import decode_cells, valid_data_mask
from gridloom.grid import Box, Grid
from gridloom.operators.rasters import PROFILE_SCHEMA, RasterSet, open_geotiff
from gridloom.operators.tasks import map_partitions, repartition_by, get_row_values

PIECE_SIDE = 1024
CELL_LIST_SCHEMA = "x0 bigint, y0 bigint, across int, v array<double>"
ENCODED_PIECE_SCHEMA = (
    f"{PROFILE_SCHEMA}, numbers array<int>, ends array<int>, segments binary, "
    "n_data array<bigint>, sum_v array<double>"
)
_CELL_LIST_SIDE = 256


class Piece(NamedTuple):
    """An output ``box``, the source ``window`` needed to compute it, and the raw ``cells`` in that window."""

    box: Box
    window: Box
    cells: np.ndarray


Splitter = Callable[[tuple], Iterable[Piece]]


def select_share_boxes(raster: tuple, boxes: Iterable[Box]) -> list[Box]:
    """Return the boxes assigned to this raster row's ``share``."""
    boxes = list(boxes)
    return boxes[
        len(boxes)
        * raster.share
        // raster.n_shares : len(boxes)
        * (raster.share + 1)
        // raster.n_shares
    ]


def read_pieces(
    raster: tuple,
    boxes: Iterable[Box],
    get_window: Callable[[Box], Box] = lambda box: box,
) -> Iterator[Piece]:
    """Read the window for each box in this row's share from a file or a decoded raster, in north-to-south order."""
    read_plan = sorted(
        ((box, get_window(box)) for box in select_share_boxes(raster, boxes)),
        key=lambda entry: entry[1].y0,
    )
    if "v" in raster._fields:
        raster_box = Grid(**raster.grid).box
        cells = raster.v.reshape(1, *raster_box.shape)
        yield from (
            Piece(box, window, cells[window.within(raster_box)])
            for box, window in read_plan
        )
    elif read_plan:
        with open_geotiff(raster.path, raster.content) as reader:
            yield from (
                Piece(box, window, reader.read(window)) for box, window in read_plan
            )


def split_into_squares(raster: tuple, side: int = PIECE_SIDE) -> Iterator[Box]:
    """Split the raster into non-overlapping boxes that cover every cell."""
    return (box for *_, box in Grid(**raster.grid).box.split(side))


def cut_squares(raster: tuple) -> Iterator[Piece]:
    return read_pieces(raster, split_into_squares(raster))


def distribute_shares(rasters: DataFrame) -> DataFrame:
    """Explode each raster into ``n_shares`` rows, one per ``share``, and repartition them across tasks."""
    return repartition_by(
        rasters.withColumn("share", F.expr("explode(sequence(0, n_shares - 1))")),
        ["source", "share"],
    )


def map_piece_partitions(
    rasters: DataFrame,
    is_large: bool,
    splitter: Splitter,
    kept_columns: Sequence[str],
    func: Callable,
    added_schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's ``(raster, piece)`` pairs. It must yield the kept columns, then the added ones."""
    shares = (
        distribute_shares(rasters)
        if is_large
        else rasters.withColumns({"share": F.lit(0), "n_shares": F.lit(1)})
    )
    return map_partitions(
        shares,
        kept_columns,
        lambda rows: func((row, piece) for row in rows for piece in splitter(row)),
        added_schema,
    )


def map_pieces(
    rasters: DataFrame,
    is_large: bool,
    splitter: Splitter,
    kept_columns: Sequence[str],
    func: Callable,
    added_schema: str,
) -> DataFrame:
    """Apply ``func(raster, piece)`` to each piece. Each yielded tuple becomes a row, prefixed with ``kept_columns``."""

    def process_partition(pairs):
        return (
            get_row_values(raster, kept_columns) + result
            for raster, piece in pairs
            for result in func(raster, piece)
        )

    return map_piece_partitions(
        rasters, is_large, splitter, kept_columns, process_partition, added_schema
    )


def encode_piece(
    profile: RasterProfile,
    box: Box,
    raw_cells: np.ndarray,
    data_mask: np.ndarray | None = None,
) -> tuple:
    """Encode a box of a file's cells as ``ENCODED_PIECE_SCHEMA`` values. ``data_mask`` selects the cells to count and sum."""
    data_mask = (
        valid_data_mask(raw_cells, profile.nodata) if data_mask is None else data_mask
    )
    segments = dict(compress_segments(profile, box, raw_cells))
    ends = list(accumulate(map(len, segments.values())))
    values = [band[band_mask] for band, band_mask in zip(raw_cells, data_mask)]
    totals = list(map(len, values)), [band.sum(dtype=np.float64) for band in values]
    return (
        *profile.as_values(),
        list(segments),
        ends,
        b"".join(segments.values()),
        *totals,
    )


def to_cell_list(box: Box, values: np.ndarray) -> tuple:
    """Return the ``CELL_LIST_SCHEMA`` values for a box of cells."""
    return box.x0, box.y0, box.shape[1], values


def explode_cell_lists(cell_lists: DataFrame) -> DataFrame:
    """Explode the ``CELL_LIST_SCHEMA`` columns into one row per cell, with ``x``, ``y`` and ``v``."""
    cells = cell_lists.select(
        *cell_lists.drop("v").columns, F.posexplode("v").alias("index", "v")
    )
    position = {
        "x": F.expr("x0 + index % across"),
        "y": F.expr("y0 + index div across"),
    }
    return cells.withColumns(position).drop("x0", "y0", "across", "index")


def raster_cells(
    rasters: RasterSet, kept_columns: Sequence[str], band: int = 0
) -> DataFrame:
    """Return one row per cell of a band: ``x`` and ``y`` within its raster, its centre ``map_x``, ``map_y``, and ``v``."""

    def decode_piece(raster, piece):
        # Keep the lists short, because Spark holds all the rows of one exploded list in memory.
        for *_, box in piece.box.split(_CELL_LIST_SIDE):
            yield to_cell_list(
                box,
                decode_cells(piece.cells[band][box.within(piece.box)], raster.nodata),
            )

    def build_cell_lists(df: DataFrame, is_large: bool) -> DataFrame:
        return map_pieces(
            df,
            is_large,
            cut_squares,
            [*kept_columns, "grid"],
            decode_piece,
            CELL_LIST_SCHEMA,
        )

    grid = Grid.of_columns("grid.")
    centre = grid.centre_x(F.col("x")).alias("map_x"), grid.centre_y(F.col("y")).alias(
        "map_y"
    )
    return explode_cell_lists(rasters.by_size(build_cell_lists)).select(
        *kept_columns, "x", "y", *centre, "v"
    )


def band_statistics(rasters: RasterSet, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_data``, ``n_nodata``, ``min_v``, ``max_v``, ``sum_v`` and the ``top_left`` value per key and ``band``."""

    def summarise_piece(raster, piece):
        for band, (cells, data_mask) in enumerate(
            zip(piece.cells, valid_data_mask(piece.cells, raster.nodata))
        ):
            values = cells[data_mask].astype(np.float64)
            summary = (
                (values.min(), values.max(), values.sum())
                if len(values)
                else (None, None, None)
            )
            top_left = (
                values[0] if piece.box[:2] == (0, 0) and data_mask[0, 0] else None
            )
            yield band, len(values), cells.size - len(values), *summary, top_left

    added_schema = "band int, n_data bigint, n_nodata bigint, min_v double, max_v double, sum_v double, top_left double"
    agg_funcs = {
        "n_data": F.sum,
        "n_nodata": F.sum,
        "min_v": F.min,
        "max_v": F.max,
        "sum_v": F.sum,
        "top_left": F.max,
    }
    partials = rasters.by_size(
        lambda df, is_large: map_pieces(
            df, is_large, cut_squares, keys, summarise_piece, added_schema
        )
    )
    return partials.groupBy(*keys, "band").agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    )
