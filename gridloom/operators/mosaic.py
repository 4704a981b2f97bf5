"""Tile overlapping rasters on a shared grid and merge them. Each cell takes its value from the lowest ``source`` with data.

The merge is associative and commutative, so each task combines its resampled output before the shuffle. A tile
covered by many rasters therefore receives about one tile's worth of cells per task. Skewed locations are first
pre-aggregated with a salt (``lane``), so that no single task receives data from all the others.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.cell_types import (
    SPARK_TYPES,
    convert_array,
    decode_cells,
    round_to_cell_type,
)
from gridloom.functions.times import z_order_block, z_order_sort_keys
from gridloom.grid import TILE_KEY, Box
from gridloom.operators.joins import JoinSide, find_skewed_keys, with_join_hint
from gridloom.operators.layouts import layer_extents, nominal_cell_area
from gridloom.operators.packed import (
    PACKED_COLUMNS,
    decode_runs,
    packed_schema,
    encode_runs,
)
from gridloom.operators.pieces import map_piece_partitions
from gridloom.operators.rasters import RasterSet
from gridloom.operators.tasks import (
    map_rows,
    map_consecutive_groups,
    pack_array,
    repartition_by,
    unpack_array,
    get_row_values,
)
from gridloom.operators.warp import GridTransform, make_covered_tile_splitter
from gridloom.session import materialize_with_metrics, estimate_tasks_for_frame

_CELLS_HELD_BY_A_TASK = 1 << 23
_OVERHEAD_CELLS = 256
_SMALL_SOURCE_COUNT = 16
_TILE_KEY_SCHEMA = "tile_col int, tile_row int"


class Mosaic(NamedTuple):
    """A box of cells merged from one or more ``sources``.

    For each data cell, ``owners`` holds the index of its source in that list and ``counts`` the number of sources
    with data. ``covered`` marks the cells within any source's footprint. All three broadcast against ``cells``.
    """

    box: Box
    sources: list
    cells: np.ndarray
    owners: np.ndarray = np.zeros((1, 1, 1), np.int32)
    counts: np.ndarray = np.ones((1, 1, 1), np.int32)
    covered: np.ndarray = np.ones((1, 1, 1), bool)

    @classmethod
    def of(cls, row: tuple) -> Mosaic:
        cells, *arrays = map(
            unpack_array, (row.cells, row.owners, row.counts, row.covered)
        )
        return cls(
            Box.at(row.x0, row.y0, cells.shape), list(row.sources), cells, *arrays
        )

    def as_values(self) -> tuple:
        box, sources, *arrays = self
        return box.x0, box.y0, sources, *map(pack_array, arrays)


def _merge_parts(parts: Sequence[Mosaic]) -> Mosaic:
    if len(parts) == 1:
        return parts[0]
    box = Box.enclosing(part.box for part in parts)
    sources = sorted({source for part in parts for source in part.sources})
    rank_by_source = {source: rank for rank, source in enumerate(sources)}
    shape = len(parts[0].cells), *box.shape
    cells = np.full(shape, np.nan)
    owners = np.zeros(shape, np.int32)
    counts = np.zeros(shape, np.int32)
    covered = np.zeros((1, *box.shape), bool)
    for part in parts:
        region = part.box.within(box)
        has_data = ~np.isnan(part.cells)
        ranks = np.array([rank_by_source[source] for source in part.sources], np.int32)[
            part.owners
        ]
        overwrite = has_data & ((counts[region] == 0) | (ranks < owners[region]))
        np.copyto(cells[region], part.cells, where=overwrite)
        np.copyto(owners[region], ranks, where=overwrite)
        counts[region] += has_data * part.counts
        covered[region] |= part.covered
    # Drop sources that own no cells, so the list length is bounded by the tile size.
    if len(sources) > _SMALL_SOURCE_COUNT:
        used_mask = np.bincount(owners.ravel(), minlength=len(sources)) > 0
        sources = [source for source, is_used in zip(sources, used_mask) if is_used]
        owners = (np.cumsum(used_mask, dtype=np.int32) - 1)[owners]
    return Mosaic(box, sources, cells, owners, counts, covered)


def _weight(parts: Iterable[Mosaic]) -> int:
    """Estimate the memory and shuffle cost of the parts, in cells."""
    return sum(part.cells.size + _OVERHEAD_CELLS for part in parts)


def _merge_if_smaller(parts: list[Mosaic]) -> list[Mosaic]:
    """Merge the parts into one, unless they are so far apart that the result would be over twice their size."""
    merged_size = (
        len(parts[0].cells) * Box.enclosing(part.box for part in parts).n_cells
    )
    return [_merge_parts(parts)] if merged_size <= 2 * _weight(parts) else parts


def _combine_by_key(keyed_parts: Iterable[tuple[tuple, Mosaic]]) -> Iterator[tuple]:
    """Combine parts by key on the map side, flushing whenever the buffer exceeds its size limit."""
    parts_by_key, buffered_cells = defaultdict(list), 0
    for key, part in keyed_parts:
        parts_by_key[key].append(part)
        buffered_cells += _weight([part])
        if buffered_cells > _CELLS_HELD_BY_A_TASK:
            # Keep the tile with the most parts buffered, so that the task emits it only once.
            hot_key = max(parts_by_key, key=lambda key: len(parts_by_key[key]))
            retained = [_merge_parts(parts_by_key.pop(hot_key))]
            yield from _rows(parts_by_key)
            parts_by_key, buffered_cells = defaultdict(list, {hot_key: retained}), 0
    yield from _rows(parts_by_key)


def _rows(parts_by_key: dict[tuple, list[Mosaic]]) -> Iterator[tuple]:
    return (
        key + part.as_values()
        for key, parts in parts_by_key.items()
        for part in _merge_if_smaller(parts)
    )


def _partial_mosaic_schema(source_type: str) -> str:
    array_fields = "cells binary, owners binary, counts binary, covered binary"
    return f"x0 bigint, y0 bigint, sources array<{source_type}>, {array_fields}"


def with_floating_targets(rasters: DataFrame, keys: Sequence[str]) -> RasterSet:
    """Set each raster's ``target`` to the floating grid that encloses all rasters with the same keys and ``epsg``."""
    grids, metrics = materialize_with_metrics(
        layer_extents(rasters, keys),
        n_layers="count(*)",
        n_rasters="coalesce(sum(n_rasters), 0)",
        most_cells=f"max(most_area / {nominal_cell_area('grid')})",
    )
    targets = with_join_hint(
        grids.select(*keys, "epsg", F.col("grid").alias("target")), metrics["n_layers"]
    )
    return RasterSet(
        rasters.select("*", "grid.epsg").join(targets, [*keys, "epsg"]), metrics
    )


def _locality_key(tile_size: int) -> Column:
    """Return the spatial bucket of a raster's corner: a square about the size of a target tile, or of the raster if larger."""
    tile_width = f"{tile_size} * grid.cell_w * sqrt({nominal_cell_area('target')} / {nominal_cell_area('grid')})"
    side = F.expr(
        f"pow(2, ceil(log2(greatest({tile_width}, grid.width * grid.cell_w, grid.height * grid.cell_h))))"
    )
    return F.struct(
        "grid.epsg",
        side,
        F.floor(F.col("grid.xmin") / side),
        F.floor(F.col("grid.ymax") / side),
    )


def build_partial_mosaics(
    rasters: RasterSet,
    keys: Sequence[str],
    tile_size: int,
    method: str,
    n_bands: int = 1,
    cell_type: str | None = None,
) -> DataFrame:
    """Resample the first ``n_bands`` of each raster onto the tiles of its ``target``, in the task that reads it.

    Rasters with the same keys must have the same target. If ``cell_type`` is given, values are converted before resampling.
    """
    splitter = make_covered_tile_splitter(method, tile_size)

    def resample_piece(raster, piece) -> tuple[tuple, Mosaic]:
        values = decode_cells(piece.cells[:n_bands], raster.nodata)
        values = values if cell_type is None else convert_array(values, cell_type)
        cells, outside = GridTransform.of(raster).resample(piece, values, method)
        part = Mosaic(piece.box, [raster.source], cells)
        tile_key = piece.box.x0 // tile_size, piece.box.y0 // tile_size
        return get_row_values(raster, keys) + tile_key, (
            part._replace(covered=~outside[None]) if outside.any() else part
        )

    def resample_partition(pairs):
        return _combine_by_key(resample_piece(*pair) for pair in pairs)

    def resample_rasters(df: DataFrame) -> DataFrame:
        return replace(rasters, rows=df).by_size(
            lambda *group: map_piece_partitions(
                *group, splitter, keys, resample_partition, added_schema
            )
        )

    part_schema = _partial_mosaic_schema(
        rasters.rows.schema["source"].dataType.simpleString()
    )
    added_schema = f"{_TILE_KEY_SCHEMA}, {part_schema}"
    bucketed = rasters.rows.withColumn(
        "site", F.xxhash64(*keys, _locality_key(tile_size))
    )
    skewed_keys = find_skewed_keys(JoinSide(bucketed, rasters.count), ["site"])
    if skewed_keys is None:
        return resample_rasters(rasters.rows)
    skewed, non_skewed = (
        resample_rasters(bucketed.join(skewed_keys[0], "site", how))
        for how in ("left_semi", "left_anti")
    )
    # Salt by partition ID rather than by row, because a retried task may group its rasters into different rows.
    salted = skewed.withColumn(
        "lane",
        F.spark_partition_id() % (math.isqrt(estimate_tasks_for_frame(skewed)) + 1),
    )
    return (
        merge_mosaics(salted, [*keys, "lane"], Mosaic.as_values, part_schema)
        .drop("lane")
        .unionByName(non_skewed)
    )


def merge_mosaics(
    partials: DataFrame,
    keys: Sequence[str],
    finalize: Callable[[Mosaic], tuple],
    added_schema: str,
    block: Column | None = None,
) -> DataFrame:
    """Merge partial mosaics into one row per key and tile, with the columns that ``finalize`` returns for the result.

    If a Z-order ``block`` is given, partition by it so that each task merges whole blocks in Z-order.
    """

    def merge_group(rows):
        parts, buffered_cells = [], 0
        for part in map(Mosaic.of, rows):
            parts.append(part)
            buffered_cells += _weight([part])
            if buffered_cells > _CELLS_HELD_BY_A_TASK:
                parts, buffered_cells = [_merge_parts(parts)], 0
        yield finalize(_merge_parts(parts))

    group_keys = [*keys, *TILE_KEY]
    partition_keys, sort_keys = (
        (group_keys, group_keys)
        if block is None
        else ([block], [*z_order_sort_keys(), *group_keys])
    )
    return map_consecutive_groups(
        repartition_by(partials, partition_keys).sortWithinPartitions(*sort_keys),
        group_keys,
        merge_group,
        added_schema,
    )


def mosaic_cells(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per covered cell: its tile, ``x``, ``y``, ``n_sources`` with data, the selected ``source`` and ``v``."""

    def to_cell_arrays(mosaic: Mosaic) -> tuple:
        has_data = ~np.isnan(mosaic.cells[0])
        covered = np.broadcast_to(mosaic.covered[0], has_data.shape)
        y, x = np.nonzero(covered)
        arrays = (
            mosaic.cells[0],
            np.where(has_data, mosaic.owners[0], -1),
            has_data * mosaic.counts[0],
        )
        return (
            mosaic.sources,
            x + mosaic.box.x0,
            y + mosaic.box.y0,
            *(array[covered] for array in arrays),
        )

    element_types = {
        "x": "bigint",
        "y": "bigint",
        "v": "double",
        "owner": "int",
        "n_sources": "int",
    }
    added_fields = [f"sources {partials.schema['sources'].dataType.simpleString()}"]
    added_fields += [
        f"{name} array<{element_type}>" for name, element_type in element_types.items()
    ]
    merged = merge_mosaics(partials, keys, to_cell_arrays, ", ".join(added_fields))
    cells = merged.select(
        *keys, *TILE_KEY, "sources", F.inline(F.arrays_zip(*element_types))
    )
    return cells.withColumn("source", F.get("sources", "owner")).drop(
        "sources", "owner"
    )


def mosaic_tiles(
    partials: DataFrame, tile_size: int, cell_type: str, keep_sources: bool = False
) -> DataFrame:
    """Return the first band of each ``ts`` as packed tiles, rounded to the cell type and partitioned by Z-order block.

    With ``keep_sources``, also store the source of each data cell, so that later rasters can be merged in.
    """

    def to_packed_tile(mosaic: Mosaic) -> tuple:
        has_data = ~np.isnan(mosaic.cells[0])
        y, x = np.nonzero(has_data)
        indexes = (
            (y + mosaic.box.y0 % tile_size) * tile_size + x + mosaic.box.x0 % tile_size
        )
        tile = *encode_runs(indexes, tile_size**2), round_to_cell_type(
            mosaic.cells[0][has_data], cell_type
        )
        return (
            (
                *tile,
                mosaic.sources,
                np.broadcast_to(mosaic.owners[0], has_data.shape)[has_data],
            )
            if keep_sources
            else tile
        )

    added_schema = packed_schema(SPARK_TYPES[cell_type])
    if keep_sources:
        added_schema += f", sources {partials.schema['sources'].dataType.simpleString()}, owners array<int>"
    return merge_mosaics(
        partials, ["ts"], to_packed_tile, added_schema, z_order_block(tile_size**2)
    )


def tiles_to_partials(
    tiles: DataFrame, keys: Sequence[str], tile_size: int
) -> DataFrame:
    """Convert tiles built with ``keep_sources`` back into partial mosaics."""

    def to_partial(tile):
        y, x = np.divmod(decode_runs(tile.places, tile.starts), tile_size)
        west, north = int(x.min()), int(y.min())
        shape = 1, int(y.max()) - north + 1, int(x.max()) - west + 1
        cells = np.full(shape, np.nan)
        owners = np.zeros(shape, np.int32)
        cells[0, y - north, x - west], owners[0, y - north, x - west] = (
            tile.data,
            tile.owners,
        )
        box = Box.at(
            tile.tile_col * tile_size + west, tile.tile_row * tile_size + north, shape
        )
        yield tile.tile_col, tile.tile_row, *Mosaic(
            box, tile.sources, cells, owners
        ).as_values()

    non_empty = tiles.filter(F.size("data") > 0).select(
        *keys, *TILE_KEY, *PACKED_COLUMNS, "sources", "owners"
    )
    source_type = tiles.schema["sources"].dataType.elementType.simpleString()
    return map_rows(
        non_empty,
        keys,
        to_partial,
        f"{_TILE_KEY_SCHEMA}, {_partial_mosaic_schema(source_type)}",
    )
