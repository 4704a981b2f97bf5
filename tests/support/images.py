"""In-memory TIFF and PNG codecs, independent of the library's so that the two cannot share a bug."""

import struct
import zlib
from dataclasses import dataclass

import numpy as np

_STRUCT_FORMATS = {2: "s", 3: "H", 4: "I", 12: "d"}


@dataclass
class Raster:
    """Raw cell values with shape (bands, rows, columns), plus their georeferencing."""

    stored: np.ndarray
    epsg: int = 3857
    xmin: float = 0.0
    ymax: float = 0.0
    cell_w: float = 1000.0
    cell_h: float = 1000.0
    nodata: float | None = None
    xml: str | None = None

    @property
    def width(self):
        return self.stored.shape[2]

    @property
    def height(self):
        return self.stored.shape[1]

    @property
    def values(self):
        values = self.stored.astype(float)
        if self.nodata is not None:
            nodata_value = (
                self.stored.dtype.type(self.nodata)
                if self.stored.dtype.kind == "f"
                else self.nodata
            )
            values[values == float(nodata_value)] = np.nan
        return values


def _read_tags(content, order):
    (ifd_offset,) = struct.unpack_from(order + "I", content, 4)
    tags = {}
    for entry in range(*struct.unpack_from(order + "H", content, ifd_offset)):
        entry_offset = ifd_offset + 2 + 12 * entry
        tag, field_type, count, value_offset = struct.unpack_from(
            order + "HHII", content, entry_offset
        )
        fmt = f"{order}{count}{_STRUCT_FORMATS[field_type]}"
        tags[tag] = struct.unpack_from(
            fmt, content, value_offset if struct.calcsize(fmt) > 4 else entry_offset + 8
        )
    return tags


def _decode(content):
    order = {b"II*\0": "<", b"MM\0*": ">"}[content[:4]]
    tags = _read_tags(content, order)
    (width,), (height,), (bands,) = tags[256], tags[257], tags[277]
    dtype = np.dtype(f"{order}{' uif'[tags[339][0]]}{tags[258][0] // 8}")
    block_w, block_h = (
        (tags[322][0], tags[323][0])
        if 322 in tags
        else (width, min(tags[278][0], height))
    )
    block_bands = 1 if tags[284] == (2,) else bands
    decompress = {1: bytes, 8: zlib.decompress}[tags[259][0]]
    byte_ranges = iter(
        zip(tags[324], tags[325]) if 322 in tags else zip(tags[273], tags[279])
    )
    padded = np.zeros((height + block_h, width + block_w, bands), dtype.name)
    for band in range(0, bands, block_bands):
        for y in range(0, height, block_h):
            for x in range(0, width, block_w):
                offset, length = next(byte_ranges)
                (data,) = struct.unpack_from(f"{length}s", content, offset)
                block = np.frombuffer(decompress(data), dtype).reshape(
                    -1, block_w, block_bands
                )
                padded[
                    y : y + len(block), x : x + block_w, band : band + block_bands
                ] = block
    geo_keys = dict(zip(tags[34735][::4], tags[34735][3::4]))
    nodata, xml = (
        tags[tag][0].rstrip(b"\0").decode() if tag in tags else None
        for tag in (42113, 42112)
    )
    stored = padded[:height, :width].transpose(2, 0, 1)
    return Raster(
        stored,
        geo_keys.get(3072) or geo_keys[2048],
        *tags[33922][3:5],
        *tags[33550][:2],
        nodata and float(nodata),
        xml,
    )


def decode_tiff(content):
    """Decode TIFF bytes into a ``Raster``, or return ``None`` if they are unreadable."""
    try:
        return _decode(bytes(content))
    except (KeyError, struct.error, zlib.error):
        return None


def encode_tiff(
    raster, order="<", tile=None, strip_rows=7, planar=False, deflate=True, changed=None
):
    """Encode a TIFF with its IFD before the image data. ``changed`` overrides tags; a ``None`` value removes one."""
    bands, height, width = raster.stored.shape
    cells = raster.stored.astype(raster.stored.dtype.newbyteorder(order)).transpose(
        1, 2, 0
    )
    block_w = tile or width
    block_h = tile or strip_rows
    block_bands = 1 if planar else bands
    if tile:
        cells = np.pad(cells, ((0, tile), (0, tile), (0, 0)), constant_values=77)
    blocks = [
        (zlib.compress if deflate else bytes)(
            cells[y : y + block_h, x : x + block_w, band : band + block_bands].tobytes()
        )
        for band in range(0, bands, block_bands)
        for y in range(0, height, block_h)
        for x in range(0, width, block_w)
    ]
    data_offset = 1024 + 8 * len(blocks) + 4 * len(raster.xml or "")
    offsets_tag, byte_counts_tag = (324, 325) if tile else (273, 279)
    tags = {
        256: (4, [width]),
        257: (3, [height]),
        258: (3, [8 * cells.itemsize] * bands),
        259: (3, [8 if deflate else 1]),
        262: (3, [1]),
        277: (3, [bands]),
        284: (3, [2 if planar else 1]),
        339: (3, [" uif".index(cells.dtype.kind)] * bands),
        offsets_tag: (4, np.cumsum([data_offset, *map(len, blocks[:-1])]).tolist()),
        byte_counts_tag: (4, list(map(len, blocks))),
        **({322: (3, [tile]), 323: (3, [tile])} if tile else {278: (4, [strip_rows])}),
        33550: (12, [raster.cell_w, raster.cell_h, 0]),
        33922: (12, [0, 0, 0, raster.xmin, raster.ymax, 0]),
        34735: (
            3,
            [1, 1, 0, 1, 2048 if raster.epsg == 4326 else 3072, 0, 1, raster.epsg],
        ),
        42112: raster.xml and (2, raster.xml.encode() + b"\0"),
        42113: None if raster.nodata is None else (2, f"{raster.nodata}\0".encode()),
        **(changed or {}),
    }
    tags = sorted((tag, field) for tag, field in tags.items() if field)
    header = (b"II*\0" if order == "<" else b"MM\0*") + struct.pack(
        order + "IH", 8, len(tags)
    )
    overflow = b""
    for tag, (field_type, values) in tags:
        data = (
            values
            if field_type == 2
            else struct.pack(
                f"{order}{len(values)}{_STRUCT_FORMATS[field_type]}", *values
            )
        )
        if len(data) > 4:
            data, overflow = (
                struct.pack(order + "I", 14 + 12 * len(tags) + len(overflow)),
                overflow + data,
            )
        header += struct.pack(order + "HHI4s", tag, field_type, len(values), data)
    return (header + bytes(4) + overflow).ljust(data_offset, b"\0") + b"".join(blocks)


def decode_png(content):
    """Decode a palette PNG into an array of ``RRGGBBAA`` hex strings, verifying every checksum."""
    assert content[:8] == b"\x89PNG\r\n\x1a\n"
    chunks, offset = {}, 8
    while offset < len(content):
        length, chunk_type = struct.unpack_from(">I4s", content, offset)
        data, checksum = struct.unpack_from(f">{length}sI", content, offset + 8)
        assert checksum == zlib.crc32(chunk_type + data)
        chunks[chunk_type], offset = (
            chunks.get(chunk_type, b"") + data,
            offset + length + 12,
        )
    assert list(chunks) == [b"IHDR", b"PLTE", b"tRNS", b"IDAT", b"IEND"]
    width, height, *format_codes = struct.unpack(">IIBBBBB", chunks[b"IHDR"])
    rows = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
        height, width + 1
    )
    assert format_codes == [8, 3, 0, 0, 0] and not rows[:, 0].any()
    palette = [
        f"{chunks[b'PLTE'][3 * i : 3 * i + 3].hex()}{alpha:02x}"
        for i, alpha in enumerate(chunks[b"tRNS"])
    ]
    return np.array(palette)[rows[:, 1:]]
