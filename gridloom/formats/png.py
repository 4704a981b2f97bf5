"""Indexed-colour PNG encoding from row strips that tasks compress independently."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Constants defined by the PNG and zlib specifications.
_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_ZLIB_HEADER = b"\x78\x01"
_FINAL_DEFLATE_BLOCK = b"\x03\x00"
_ADLER_MODULUS = 65521


class Strip(NamedTuple):
    """Compressed scanlines, with the length and Adler-32 checksum of the uncompressed bytes."""

    deflated: bytes
    length: int
    checksum: int


def compress_strip(classes: np.ndarray) -> Strip:
    """Compress full rows of palette indices, flushing to a byte boundary so that strips can be concatenated."""
    scanlines = np.zeros((classes.shape[0], classes.shape[1] + 1), np.uint8)
    scanlines[:, 1:] = classes
    compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=-zlib.MAX_WBITS)
    return Strip(
        compressor.compress(scanlines) + compressor.flush(zlib.Z_SYNC_FLUSH),
        scanlines.size,
        zlib.adler32(scanlines),
    )


def _encode_chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(data, zlib.crc32(chunk_type)))
    )


def iter_png_chunks(
    width: int, height: int, palette: Sequence[str], strips: Iterable[Strip]
) -> Iterator[bytes]:
    """Stream a PNG from strips ordered top to bottom. ``palette`` lists ``RRGGBBAA`` colours."""
    yield _SIGNATURE + _encode_chunk(
        b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 3, 0, 0, 0)
    )
    yield _encode_chunk(b"PLTE", bytes.fromhex("".join(color[:6] for color in palette)))
    yield _encode_chunk(b"tRNS", bytes.fromhex("".join(color[6:] for color in palette)))
    prefix, adler_low, adler_high = _ZLIB_HEADER, 1, 0
    for strip in strips:
        yield _encode_chunk(b"IDAT", prefix + strip.deflated)
        adler_high = (
            adler_high + (strip.checksum >> 16) + strip.length * (adler_low - 1)
        ) % _ADLER_MODULUS
        adler_low = (adler_low + (strip.checksum & 0xFFFF) - 1) % _ADLER_MODULUS
        prefix = b""
    yield _encode_chunk(
        b"IDAT", _FINAL_DEFLATE_BLOCK + struct.pack(">HH", adler_high, adler_low)
    ) + _encode_chunk(b"IEND", b"")
