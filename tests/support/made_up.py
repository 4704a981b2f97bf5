"""Helpers for building small synthetic test inputs."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridloom.sources.datasets import SCHEMAS
from tests.support.images import Raster, decode_tiff, encode_tiff


def noon_on_day(day):
    """Return the timestamp for noon, ``day`` days after 1 January 2012."""
    return datetime(2012, 1, 1, 12) + timedelta(days=day)


def make_arrow_table(schema, rows):
    """Build an Arrow table from rows. ``schema`` is a DDL string or a table name in ``SCHEMAS``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark, schema, rows):
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def make_random_raster(
    shape, cell_type="float32", seed=0, nodata=None, **raster_kwargs
):
    """Build a raster of random values from 1 to 200. If ``nodata`` is given, about 10% of cells are set to it."""
    rng = np.random.default_rng(seed)
    stored = (rng.integers(4, 800, shape) / 4).astype(cell_type)
    if nodata is not None:
        stored[rng.random(shape) < 0.1] = nodata
    return Raster(stored, nodata=nodata, **raster_kwargs)


def _to_file_content(item):
    return encode_tiff(item) if isinstance(item, Raster) else item


def make_file_rows(files):
    """Build file table rows from ``{path: raster or bytes}``."""
    return [
        (path, noon_on_day(0), _to_file_content(item)) for path, item in files.items()
    ]


def make_files_df(spark, files):
    return make_df(spark, "rain_files", make_file_rows(files))


def write_folder(folder, files):
    for name, item in files.items():
        assert (folder / name).resolve().is_relative_to(folder.resolve()), name
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(_to_file_content(item))
    return str(folder)


def read_folder_contents(folder):
    """Return ``{relative path: bytes}`` for all files, including hidden ones. Skips top-level ``_*`` entries."""
    names = (
        path.relative_to(folder)
        for path in sorted(Path(folder).rglob("*"))
        if path.is_file()
    )
    return {
        str(name): (folder / name).read_bytes()
        for name in names
        if not name.parts[0].startswith("_")
    }


def read_written_rasters(folder):
    return {
        name: decode_tiff(content)
        for name, content in read_folder_contents(folder).items()
    }


def make_tile_rows(cells, tile_size, ts=noon_on_day(0), corner=(0, 0), missing=()):
    """Split a matrix into layer rows, treating NaN as NoData. ``corner`` is the top-left tile's (col, row)."""
    rows = []
    for row, col in np.ndindex(
        cells.shape[0] // tile_size, cells.shape[1] // tile_size
    ):
        values = (
            cells[
                row * tile_size : (row + 1) * tile_size,
                col * tile_size : (col + 1) * tile_size,
            ]
            .ravel()
            .tolist()
        )
        if (col, row) not in missing:
            rows.append(
                (
                    ts,
                    corner[0] + col,
                    corner[1] + row,
                    [int(v) if v == v else None for v in values],
                )
            )
    return rows


def make_matrix_with_nodata(shape, seed=0, high=50, gaps=0.2):
    rng = np.random.default_rng(seed)
    return np.where(rng.random(shape) < gaps, np.nan, rng.integers(0, high, shape))


def polygon(*rings):
    """Build a GeoJSON polygon string, closing each ring by repeating its first vertex."""
    return json.dumps(
        {"type": "Polygon", "coordinates": [[*ring, ring[0]] for ring in rings]}
    )


def rectangle(west, south, east, north):
    return [(west, south), (east, south), (east, north), (west, north)]
