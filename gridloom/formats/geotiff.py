"""The part of classic GeoTIFF that the jobs need, for use inside tasks.

A file is a directory of tags plus *segments* (strips or tiles) that are compressed one by one. So a window
can be read without the rest, and segments compressed by different tasks can be joined into one file.
"""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Iterable, Iterator
from enum import IntEnum
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gridloom.functions.cell_types import CELL_TYPES, fill_value, valid_data_mask
from gridloom.grid import Box, Grid
from gridloom.storage import BlockCachedFile


class _Tag(IntEnum):
    """Tag numbers of the TIFF 6.0 and GeoTIFF specifications, and the customary ones for metadata and NoData."""

    WIDTH = 256
    HEIGHT = 257
    BITS = 258
    COMPRESSION = 259
    PHOTOMETRIC = 262
    STRIP_OFFSETS = 273
    BANDS = 277
    STRIP_ROWS = 278
    STRIP_LENGTHS = 279
    PLANAR = 284
    PREDICTOR = 317
    TILE_WIDTH = 322
    TILE_HEIGHT = 323
    TILE_OFFSETS = 324
    TILE_LENGTHS = 325
    EXTRA_BANDS = 338
    FORMAT = 339
    SCALE = 33550
    TIE_POINT = 33922
    GEO_KEYS = 34735
    METADATA = 42112
    NODATA = 42113


# Further numbers of the format: field types with a struct code of their width, sample formats, geo keys
# and compression schemes.
_FIELD_TYPE_FORMATS = {
    1: "B",
    2: "s",
    3: "H",
    4: "I",
    5: "Q",
    6: "b",
    7: "s",
    8: "h",
    9: "i",
    10: "q",
    11: "f",
    12: "d",
}
_TEXT, _SHORT, _LONG, _DOUBLE = 2, 3, 4, 12
_SAMPLE_FORMATS = {"uint": 1, "int": 2, "float": 3}
_MODEL_KEY = 1024
_RASTER_KEY = 1025
_GEOGRAPHIC_KEY = 2048
_PROJECTED_KEY = 3072
_UNCOMPRESSED, _DEFLATE = 1, 8

_MAX_DEFLATE_RATIO = 1032
_HEADER_BYTES = 8192
MAX_FILE_BYTES = (1 << 32) - 1

# Pieces of a file can be compressed apart if they are cut at multiples of this many cells.
SEGMENT_SIZE = 256

# The one defect that shows only when the cells are inflated.
CORRUPT_CELLS_ERROR = "corrupt cells"


class UnreadableGeoTiffError(Exception):
    """The bytes are not a complete GeoTIFF of a supported kind."""


class RasterProfile(NamedTuple):
    """All there is to a raster but its cells. ``metadata`` is the XML text that holds a file's tags."""

    grid: Grid
    bands: int
    cell_type: str
    nodata: float | None
    metadata: str | None = None

    @classmethod
    def of(cls, row: tuple) -> RasterProfile:
        return cls(Grid(**row.grid), row.bands, row.cell_type, row.nodata, row.metadata)

    def as_values(self) -> tuple:
        """The values of the columns of the same names."""
        return self.grid.as_struct(), *self[1:]


def _require(condition: object, defect: str) -> None:
    if not condition:
        raise UnreadableGeoTiffError(defect)


def _parse_float(text: str | None) -> float | None:
    try:
        return float(text)
    except (TypeError, ValueError):
        return None


class GeoTiffReader:
    """Reads windows of one file. Windows asked for from north to south inflate each segment only once."""

    def __init__(self, source: pa.BufferReader | BlockCachedFile):
        self._source, self._size = source, source.size()
        self._inflated: dict[tuple[int, int, int], np.ndarray] = {}
        try:
            tags = self._read_directory()
            self.profile = self._describe(tags)
            self._locate_segments(tags)
        except (LookupError, TypeError, ValueError, ArithmeticError) as error:
            raise UnreadableGeoTiffError("malformed directory") from error

    def _bytes(self, offset: int, length: int) -> bytes:
        _require(offset + length <= self._size, "cut short")
        return self._source.read_at(length, offset)

    def _read_directory(self) -> dict:
        signature = self._bytes(0, min(4, self._size))
        _require(signature in (b"II*\0", b"MM\0*"), "not a classic TIFF")
        self._order = order = "<" if signature.startswith(b"II") else ">"
        (start,) = struct.unpack(f"{order}I", self._bytes(4, 4))
        (n_entries,) = struct.unpack(f"{order}H", self._bytes(start, 2))
        entries = self._bytes(start + 2, 12 * n_entries + 4)[:-4]
        tags = {}
        for tag, field, count, value in struct.iter_unpack(f"{order}HHI4s", entries):
            if field in _FIELD_TYPE_FORMATS:
                length = count * struct.calcsize(_FIELD_TYPE_FORMATS[field])
                if length > 4:
                    value = self._bytes(*struct.unpack(f"{order}I", value), length)
                tags[tag] = struct.unpack_from(
                    f"{order}{count}{_FIELD_TYPE_FORMATS[field]}", value
                )
        return tags

    @staticmethod
    def _describe(tags: dict) -> RasterProfile:
        def text(tag: int) -> str | None:
            value = tags.get(tag, (None,))[0]
            return (
                value.partition(b"\0")[0].decode(errors="replace")
                if isinstance(value, bytes)
                else None
            )

        _require(
            {_Tag.SCALE, _Tag.TIE_POINT, _Tag.GEO_KEYS} <= tags.keys(),
            "not georeferenced",
        )
        keys = tags[_Tag.GEO_KEYS]
        codes = {
            keys[at]: keys[at + 3]
            for at in range(4, len(keys) - 3, 4)
            if keys[at + 1] == 0
        }
        epsg = codes.get(_PROJECTED_KEY, codes.get(_GEOGRAPHIC_KEY))
        _require(isinstance(epsg, int) and 0 <= epsg < 1 << 31, "no EPSG code")

        cell_w, cell_h = tags[_Tag.SCALE][:2]
        tie = tags[_Tag.TIE_POINT]
        place = tie[3] - tie[0] * cell_w, tie[4] + tie[1] * cell_h, cell_w, cell_h
        _require(
            all(map(math.isfinite, place)) and cell_w > 0 and cell_h > 0,
            "not georeferenced",
        )
        sizes = tags[_Tag.WIDTH][0], tags[_Tag.HEIGHT][0], tags.get(_Tag.BANDS, (1,))[0]
        _require(
            all(isinstance(size, int) and 0 < size < 1 << 31 for size in sizes),
            "no cells",
        )

        bits = set(tags[_Tag.BITS])
        formats = set(tags.get(_Tag.FORMAT, (1,)))
        names = [
            f"{kind}{width}"
            for kind, code in _SAMPLE_FORMATS.items()
            for width in bits
            if formats == {code}
        ]
        _require(len(names) == 1 and names[0] in CELL_TYPES, "unsupported cell type")
        grid = Grid(epsg, *map(float, place), *sizes[:2])
        return RasterProfile(
            grid,
            sizes[2],
            names[0],
            _parse_float(text(_Tag.NODATA)),
            text(_Tag.METADATA),
        )

    def _locate_segments(self, tags: dict) -> None:
        grid, bands, cell_type, *_ = self.profile
        compression = tags.get(_Tag.COMPRESSION, (_UNCOMPRESSED,))[0]
        predictor = tags.get(_Tag.PREDICTOR, (1,))[0]
        _require(
            compression in (_UNCOMPRESSED, _DEFLATE) and predictor == 1,
            "unsupported compression",
        )
        self._deflated = compression == _DEFLATE
        self._dtype = np.dtype(cell_type).newbyteorder(self._order)
        self._depth = 1 if tags.get(_Tag.PLANAR) == (2,) else bands
        if _Tag.TILE_WIDTH in tags:
            self._rows, self._cols = tags[_Tag.TILE_HEIGHT][0], tags[_Tag.TILE_WIDTH][0]
            offsets = tags[_Tag.TILE_OFFSETS]
            lengths = tags[_Tag.TILE_LENGTHS]
        else:
            self._rows, self._cols = (
                min(tags.get(_Tag.STRIP_ROWS, (grid.height,))[0], grid.height),
                grid.width,
            )
            offsets = tags[_Tag.STRIP_OFFSETS]
            lengths = tags[_Tag.STRIP_LENGTHS]

        corners = (
            range(0, bands, self._depth),
            range(0, grid.height, self._rows),
            range(0, grid.width, self._cols),
        )
        _require(
            0 < math.prod(map(len, corners)) == len(offsets) == len(lengths),
            "segments missing",
        )
        self._segments = dict(zip(product(*corners), zip(offsets, lengths)))
        most = _MAX_DEFLATE_RATIO if self._deflated else 1
        for (_, y0, _), (offset, length) in self._segments.items():
            _require(
                offset in range(self._size - length + 1)
                and length * most >= self._needed(y0),
                "cut short",
            )

    def _needed(self, y0: int) -> int:
        """Bytes of a segment that starts at this row, without any padding below the last row."""
        return (
            min(self._rows, self.profile.grid.height - y0)
            * self._cols
            * self._depth
            * self._dtype.itemsize
        )

    def _inflate(self, corner: tuple[int, int, int]) -> np.ndarray:
        data = self._bytes(*self._segments[corner])
        needed = self._needed(corner[1])
        try:
            data = zlib.decompress(data, bufsize=needed) if self._deflated else data
        except zlib.error as error:
            raise UnreadableGeoTiffError(CORRUPT_CELLS_ERROR) from error
        _require(len(data) >= needed, CORRUPT_CELLS_ERROR)
        cells = np.frombuffer(data, self._dtype, needed // self._dtype.itemsize)
        return cells.reshape(-1, self._cols, self._depth).transpose(2, 0, 1)

    def verify(self, share: int = 0, n_shares: int = 1) -> None:
        """Inflate all segments or one share of them, keeping none, to find damage that the directory does not show."""
        corners = list(self._segments) if self._deflated else []
        for corner in corners[
            len(corners) * share // n_shares : len(corners) * (share + 1) // n_shares
        ]:
            self._inflate(corner)

    def data_cells(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Band, ``y``, ``x`` and value of each segment's data cells. Blank bytes that segments share are read once."""
        blank = set()
        for corner, place in self._segments.items():
            if (content := (place, self._needed(corner[1]))) in blank:
                continue
            stored = self._inflate(corner)
            data = valid_data_mask(stored, self.profile.nodata)
            if data.any():
                found = np.nonzero(data[:, :, : self.profile.grid.width - corner[2]])
                yield *(axis + start for axis, start in zip(found, corner)), stored[
                    found
                ].astype(np.float64)
            else:
                blank.add(content)

    def read(self, window: Box) -> np.ndarray:
        """Bands by rows by columns, in the file's cell type and with its NoData marker."""
        cells = np.empty((self.profile.bands, *window.shape), self.profile.cell_type)
        top = window.y0 - window.y0 % self._rows
        left = window.x0 - window.x0 % self._cols
        self._inflated = {
            corner: segment
            for corner, segment in self._inflated.items()
            if corner[1] >= top
        }
        bands = range(0, self.profile.bands, self._depth)
        for corner in product(
            bands, range(top, window.y1, self._rows), range(left, window.x1, self._cols)
        ):
            if corner not in self._inflated:
                self._inflated[corner] = self._inflate(corner)
            band, y0, x0 = corner
            north = max(y0, window.y0)
            west = max(x0, window.x0)
            part = self._inflated[corner][
                :, north - y0 : window.y1 - y0, west - x0 : window.x1 - x0
            ]
            (depth, rows, cols), row, col = (
                part.shape,
                north - window.y0,
                west - window.x0,
            )
            cells[band : band + depth, row : row + rows, col : col + cols] = part
        return cells


def _segment_layout(grid: Grid) -> tuple[int, int, int]:
    """Side of a written file's square segments, and how many lie across and down. Small files get small ones."""
    longest = max(grid.width, grid.height)
    side = 32 if longest <= 32 else 64 if longest <= 512 else SEGMENT_SIZE
    return side, -(-grid.width // side), -(-grid.height // side)


def _nodata_segment(profile: RasterProfile, side: int) -> np.ndarray:
    dtype = np.dtype(profile.cell_type).newbyteorder("<")
    return np.full((side, side), fill_value(profile.cell_type, profile.nodata), dtype)


def compress_segments(
    profile: RasterProfile, box: Box, stored: np.ndarray
) -> Iterator[tuple[int, bytes]]:
    """The numbered segments under a box of cells, padded with NoData. Those with nothing else are left out."""
    side, across, down = _segment_layout(profile.grid)
    blank = _nodata_segment(profile, side)
    for col, row, part in box.split(side):
        segment = blank.copy()
        place = part.within(Box.of_tile(col, row, side))
        for band, cells in enumerate(stored[part.within(box)]):
            segment[place] = cells
            if segment.tobytes() != blank.tobytes():
                yield (band * down + row) * across + col, zlib.compress(
                    segment, zlib.Z_BEST_SPEED
                )


def _encode_ifd(
    profile: RasterProfile, offsets: list[int], lengths: list[int], start: int
) -> bytes:
    grid, bands, cell_type, nodata, metadata = profile
    side = _segment_layout(grid)[0]
    model, code_key = (
        (2, _GEOGRAPHIC_KEY) if grid.is_geographic else (1, _PROJECTED_KEY)
    )
    geo_keys = [
        1,
        1,
        0,
        3,
        _MODEL_KEY,
        0,
        1,
        model,
        _RASTER_KEY,
        0,
        1,
        1,
        code_key,
        0,
        1,
        grid.epsg,
    ]
    fields = {
        _Tag.WIDTH: (_LONG, [grid.width]),
        _Tag.HEIGHT: (_LONG, [grid.height]),
        _Tag.BITS: (_SHORT, [8 * np.dtype(cell_type).itemsize] * bands),
        _Tag.COMPRESSION: (_SHORT, [_DEFLATE]),
        _Tag.PHOTOMETRIC: (_SHORT, [1]),
        _Tag.BANDS: (_SHORT, [bands]),
        _Tag.PLANAR: (_SHORT, [min(bands, 2)]),
        _Tag.TILE_WIDTH: (_SHORT, [side]),
        _Tag.TILE_HEIGHT: (_SHORT, [side]),
        _Tag.TILE_OFFSETS: (_LONG, offsets),
        _Tag.TILE_LENGTHS: (_LONG, lengths),
        _Tag.EXTRA_BANDS: (_SHORT, [0] * (bands - 1)),
        _Tag.FORMAT: (
            _SHORT,
            [_SAMPLE_FORMATS[cell_type.rstrip("0123456789")]] * bands,
        ),
        _Tag.SCALE: (_DOUBLE, [grid.cell_w, grid.cell_h, 0]),
        _Tag.TIE_POINT: (_DOUBLE, [0, 0, 0, grid.xmin, grid.ymax, 0]),
        _Tag.GEO_KEYS: (_SHORT, geo_keys),
        _Tag.METADATA: (_TEXT, b"" if metadata is None else f"{metadata}\0".encode()),
        _Tag.NODATA: (
            _TEXT,
            b"" if nodata is None else f"{str(nodata).removesuffix('.0')}\0".encode(),
        ),
    }
    fields = {tag: field for tag, field in fields.items() if field[1]}
    entries, overflow = [], bytearray()
    for tag, (field, values) in fields.items():
        data = (
            values
            if field == _TEXT
            else struct.pack(f"<{len(values)}{_FIELD_TYPE_FORMATS[field]}", *values)
        )
        if len(data) > 4:
            overflow += bytes(len(overflow) % 2)
            place = start + 6 + 12 * len(fields) + len(overflow)
            overflow += data
            data = struct.pack("<I", place)
        entries.append(struct.pack("<HHI4s", tag, field, len(values), data))
    return b"".join([struct.pack("<H", len(entries)), *entries, bytes(4), overflow])


def estimate_max_file_bytes(profile: RasterProfile, n_bytes: int) -> int:
    """A close upper bound on the length of a file whose segments have ``n_bytes`` in all."""
    _, across, down = _segment_layout(profile.grid)
    return (
        n_bytes
        + profile.bands * (8 * across * down + 6)
        + 4 * len(profile.metadata or "")
        + _HEADER_BYTES
    )


def iter_geotiff_chunks(
    profile: RasterProfile, segments: Iterable[tuple[int, bytes]], n_bytes: int
) -> Iterator[bytes]:
    """Stream a file from numbered segments of ``n_bytes`` in all. Those not given share one segment of NoData."""
    side, across, down = _segment_layout(profile.grid)
    blank = zlib.compress(_nodata_segment(profile, side), zlib.Z_BEST_SPEED)
    count = profile.bands * across * down
    position = 8 + len(blank)
    padding = bytes((position + n_bytes) % 2)
    directory_start = position + n_bytes + len(padding)
    if estimate_max_file_bytes(profile, n_bytes) > MAX_FILE_BYTES:
        raise ValueError(
            "a classic GeoTIFF holds at most 4 GiB; cut the source into chunks first"
        )

    offsets = [8] * count
    lengths = [len(blank)] * count
    yield b"II*\0" + struct.pack("<I", directory_start) + blank
    for number, data in segments:
        offsets[number], lengths[number] = position, len(data)
        position += len(data)
        yield data
    yield padding + _encode_ifd(profile, offsets, lengths, directory_start)
