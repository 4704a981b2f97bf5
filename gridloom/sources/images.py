"""Sinks that write GeoTIFF and PNG files from the executors.

Pieces are compressed in the task that computes them, so only compressed bytes reach the task that streams out the
file. Each file has a deterministic ``name`` and is written atomically, which makes retries and reruns idempotent.
Writes are lazy: the returned DataFrames list the files and must be materialized for them to be written.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.formats.geotiff import (
    MAX_FILE_BYTES,
    RasterProfile,
    iter_geotiff_chunks,
    estimate_max_file_bytes,
)
from gridloom.formats.png import Strip, compress_strip, iter_png_chunks
from gridloom.functions.cell_types import valid_data_mask
from gridloom.functions.colors import ColorRamp
from gridloom.grid import GRID_TYPE, Box, Grid
from gridloom.operators.pieces import PIECE_SIDE, map_pieces, read_pieces
from gridloom.operators.rasters import RasterSet, open_geotiff
from gridloom.operators.tasks import (
    map_groups,
    map_rows,
    map_consecutive_groups,
    peek,
    repartition_by,
)
from gridloom.sources.files import null_content_column
from gridloom.storage import to_absolute_uri, write_file

FILE_BYTES_SETTING = "spark.gridloom.maxFileBytes"
_MAX_VALUE_BYTES = (2 << 30) - (16 << 20)
_PER_PIECE_COLUMNS = ("numbers", "ends", "segments", "n_data", "sum_v")


def _assemble_files(
    pieces: DataFrame,
    is_large: bool,
    key: str,
    counter_cols: Sequence[str],
    save_fn: Callable,
    result_field: str,
    max_bytes: int,
) -> DataFrame:
    """Return one row per file, with the result of ``save_fn(first_piece, chunks)`` and the summed piece counters.

    Files that would exceed ``max_bytes`` are not saved and get a null result.
    """
    max_bytes = min(
        max_bytes, int(pieces.sparkSession.conf.get(FILE_BYTES_SETTING, str(max_bytes)))
    )
    sum_cols = ["n_data", "sum_v", *counter_cols]
    passthrough_cols = pieces.drop(key, *_PER_PIECE_COLUMNS, *counter_cols).columns
    if is_large:
        # The header needs the total length. Compute it with a window so the task does not have to buffer the file.
        file_window = Window.partitionBy(key).orderBy("numbers")
        file_window = file_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        sized_df = repartition_by(pieces, [key]).withColumn(
            "file_bytes", F.sum(F.length("segments")).over(file_window)
        )
        pieces = sized_df.sortWithinPartitions(key, "numbers")

    def assemble_file(rows):
        totals = [0] * len(sum_cols)

        def iter_segments(rows) -> Iterator[tuple[int, bytes]]:
            for row in rows:
                totals[:] = [
                    total + getattr(row, name) for total, name in zip(totals, sum_cols)
                ]
                end_offsets = row.ends.tolist()
                for segment_index, start, end in zip(
                    row.numbers.tolist(), [0, *end_offsets], end_offsets
                ):
                    yield segment_index, row.segments[start:end]

        first_row, rows = peek(rows)
        rows = rows if is_large else list(rows)
        n_bytes = (
            first_row.file_bytes if is_large else sum(len(row.segments) for row in rows)
        )
        profile = RasterProfile.of(first_row)
        result = None
        if estimate_max_file_bytes(profile, n_bytes) <= max_bytes:
            result = save_fn(
                first_row, iter_geotiff_chunks(profile, iter_segments(rows), n_bytes)
            )
        yield result, *totals

    output_fields = [
        result_field,
        *(f"{name} {pieces.schema[name].dataType.simpleString()}" for name in sum_cols),
    ]
    return map_consecutive_groups(
        pieces, [key], assemble_file, ", ".join(output_fields), passthrough_cols
    )


def write_geotiffs(
    pieces: DataFrame, is_large: bool, folder: str, counter_cols: Sequence[str] = ()
) -> DataFrame:
    """Group encoded pieces by ``name`` and write each group as a deflate-compressed GeoTIFF under the folder.

    Unless ``is_large`` is set, a file's pieces must be consecutive within one partition. Returns a DataFrame of
    rasters readable by ``path``, with ``n_data`` and ``sum_v`` per band. Files that exceed the format's size limit
    are not written and get a null ``path``.
    """
    folder = to_absolute_uri(folder)

    def save_geotiff(first_row, chunks: Iterable[bytes]) -> str:
        write_file(f"{folder}/{first_row.name}", chunks)
        return f"{folder}/{first_row.name}"

    return _assemble_files(
        pieces,
        is_large,
        "name",
        counter_cols,
        save_geotiff,
        "path string",
        MAX_FILE_BYTES,
    ).select("*", null_content_column())


def encode_geotiffs(pieces: DataFrame, is_large: bool) -> DataFrame:
    """Like :func:`write_geotiffs`, but return each ``source``'s file as ``content`` if it fits in one binary value."""

    def concat_chunks(_, chunks: Iterable[bytes]) -> bytes:
        return b"".join(chunks)

    return _assemble_files(
        pieces,
        is_large,
        "source",
        (),
        concat_chunks,
        "content binary",
        _MAX_VALUE_BYTES,
    )


def raster_size_columns() -> list[Column]:
    """Return a raster's ``width`` and ``height`` columns, in cells."""
    return [
        F.col(f"grid.{dimension}").cast("int").alias(dimension)
        for dimension in ("width", "height")
    ]


def all_bands(total: str) -> Column:
    """Sum a written file's ``n_data`` or ``sum_v`` across all bands."""
    return F.aggregate(
        F.slice(total, 2, F.array_size(total)), F.get(total, 0), lambda acc, x: acc + x
    ).alias(total)


def read_back_stats(
    written_df: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Read back each written file and compute statistics from its actual contents.

    Returns the ``grid`` and, per band, the data cell count ``n_data``, the sum of values ``sum_v``, and the sums
    weighted by column and row index, ``sum_xv`` and ``sum_yv``.
    """

    def compute_stats(file):
        with open_geotiff(file.path, None) as reader:
            totals = np.zeros((4, reader.profile.bands))
            for band, y, x, values in reader.data_cells():
                totals += [
                    np.bincount(band, weights, totals.shape[1])
                    for weights in (None, values, x * values, y * values)
                ]
        yield reader.profile.grid.as_struct(), *totals

    sum_fields = ", ".join(
        f"{name} array<double>" for name in ("sum_v", "sum_xv", "sum_yv")
    )
    return map_rows(
        written_df.select("path", *passthrough_cols),
        passthrough_cols,
        compute_stats,
        f"grid {GRID_TYPE}, n_data array<bigint>, {sum_fields}",
    )


def read_back_cells(
    written_df: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Read back each written file and return one row per data cell, with ``band``, ``y``, ``x`` and value ``v``."""

    def read_cells(file):
        with open_geotiff(file.path, None) as reader:
            yield from reader.data_cells()

    element_types = {"band": "int", "y": "bigint", "x": "bigint", "v": "double"}
    output_schema = ", ".join(
        f"{name} array<{element_type}>" for name, element_type in element_types.items()
    )
    return map_rows(
        written_df.select("path", *passthrough_cols),
        passthrough_cols,
        read_cells,
        output_schema,
    ).select(*passthrough_cols, F.inline(F.arrays_zip(*element_types)))


def write_pngs(
    rasters: RasterSet,
    passthrough_cols: Sequence[str],
    folder: str,
    ramp: ColorRamp,
    formula: Callable[..., np.ndarray],
    bands: Sequence[int],
) -> DataFrame:
    """Apply the color ramp to ``formula(*bands)`` and write the PNG ``name``, transparent where any band is NoData.

    Returns one row per image and color used, with ``rgba``, ``n_pixels``, ``width`` and ``height``.
    """
    folder, palette, bands = to_absolute_uri(folder), ramp.palette, list(bands)

    def split_into_strips(raster):
        grid = Grid(**raster.grid)
        strip_height = max(1, PIECE_SIDE**2 // grid.width)
        strip_boxes = (
            Box(0, y0, grid.width, min(y0 + strip_height, grid.height))
            for y0 in range(0, grid.height, strip_height)
        )
        return read_pieces(raster, strip_boxes)

    def render_strip(raster, piece):
        band_cells = piece.cells[bands]
        valid_mask = valid_data_mask(band_cells, raster.nodata).all(axis=0)
        valid_classes = ramp.classify(
            formula(*(band[valid_mask].astype(np.float64) for band in band_cells))
        )
        classes = np.zeros(valid_mask.shape, np.uint8)
        counts = np.bincount(valid_classes, minlength=len(palette))
        classes[valid_mask] = valid_classes
        counts[0] += valid_mask.size - len(valid_classes)
        yield raster.grid["width"], raster.grid[
            "height"
        ], piece.box.y0, *compress_strip(classes), counts

    def save_png(rows):
        counts = np.zeros(len(palette), np.int64)

        def iter_strips(rows) -> Iterator[Strip]:
            for row in rows:
                counts[:] += row.counts
                yield Strip(row.deflated, row.length, row.checksum)

        first_row, rows = peek(rows)
        write_file(
            f"{folder}/{first_row.name}",
            iter_png_chunks(
                first_row.width, first_row.height, palette, iter_strips(rows)
            ),
        )
        return (
            (color, count) for color, count in zip(palette, counts.tolist()) if count
        )

    def render_images(df: DataFrame, is_large: bool) -> DataFrame:
        strip_schema = "width int, height int, y0 int, deflated binary, length bigint, checksum bigint, counts array<bigint>"
        strips_df = map_pieces(
            df,
            is_large,
            split_into_strips,
            ["name", *passthrough_cols],
            render_strip,
            strip_schema,
        )
        args = (
            strips_df,
            ["name"],
            save_png,
            "rgba string, n_pixels bigint",
            [*passthrough_cols, "width", "height"],
        )
        return (
            map_groups(*args, order=["y0"])
            if is_large
            else map_consecutive_groups(*args)
        )

    return rasters.by_size(render_images)
