"""Vectorised word splitting and hashing for a batch of texts stored in one UTF-8 byte buffer."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gridloom.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, mix64, concat_ranges

WHITESPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Texts(NamedTuple):
    """A batch of texts in one buffer, where text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | Sequence[str | bytes | None]) -> Texts:
        """Build a batch from string or binary values, treating nulls as empty."""
        if not isinstance(column, pa.Array):
            column = pa.array(column, pa.large_binary())
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0])

    @property
    def codes(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    def at(self, row: int) -> bytes:
        return self.data[self.bounds[row] : self.bounds[row + 1]]

    def lower(self) -> Texts:
        """Return a copy with only the ASCII letters lowercased."""
        return Texts(self.data.lower(), self.bounds)

    def among(self, byte_values: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``byte_values``."""
        return np.frombuffer(
            self.data.translate(bytes(code in byte_values for code in range(256))), bool
        )

    def octets(self) -> np.ndarray:
        """Return the little-endian uint64 starting at each byte offset, zero-padded past the last text."""
        return np.ndarray(
            len(self.data) + 9, "<u8", self.data + bytes(16), strides=(1,)
        )

    def words(self, separators: bytes = WHITESPACE) -> Words:
        """Split each text into words, defined as maximal runs of non-separator bytes."""
        in_word = ~self.among(separators)
        is_continuation = np.zeros(len(in_word) + 1, bool)
        np.logical_and(in_word[1:], in_word[:-1], out=is_continuation[1:-1])
        is_continuation[self.bounds] = False
        starts = np.flatnonzero(in_word > is_continuation[:-1])
        ends = np.flatnonzero(in_word > is_continuation[1:]) + 1
        return Words(self, starts, ends, np.searchsorted(starts, self.bounds))


class Words(NamedTuple):
    """Byte spans of the words in ``texts``. The words of text ``i`` have indices ``bounds[i]:bounds[i + 1]``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.texts, self.starts, self.ends - self.starts)


def read_prefix_bytes(
    octets: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read up to the first eight bytes of each span as a uint64."""
    return octets[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")


def hash_spans(texts: Texts, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of the full contents of each span."""
    octets = texts.octets()
    hashes = read_prefix_bytes(octets, starts, lengths)
    hashes += lengths.astype(np.uint64) * GOLDEN_GAMMA
    long_idx = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_idx] - 1) >> 3
    offsets = 8 * concat_ranges(np.ones_like(n_extra_chunks), n_extra_chunks)
    span_idx = np.repeat(long_idx, n_extra_chunks)
    chunk_hashes = mix64(
        read_prefix_bytes(
            octets, starts[span_idx] + offsets, lengths[span_idx] - offsets
        )
        ^ mix64(offsets)
    )
    hashes[long_idx] += np.add.reduceat(
        chunk_hashes, lengths_to_offsets(n_extra_chunks)[:-1]
    )
    return mix64(hashes)


def hash_runs(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash of each run ``hashes[start:end]``, using prefix sums for constant time per run."""
    powers, inverses = (
        np.cumprod(np.full(len(hashes), pow(int(GOLDEN_GAMMA), sign, 2**64), np.uint64))
        for sign in (1, -1)
    )
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverses[starts])


def hash_shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``size``-word shingles and their per-text offsets.

    A text with fewer than ``size`` words yields one shingle, or none if it has no words.
    """
    counts, hashes = words.counts(), words.hashes()
    n_shingles = np.where(counts, np.maximum(counts - size + 1, 1), 0)
    padded_starts = words.bounds[:-1] + size * np.arange(len(counts))
    padded = np.zeros(len(hashes) + size * (len(counts) + 1), np.uint64)
    padded[concat_ranges(padded_starts, counts)] = hashes
    rolling_hashes = padded[:-size].copy()
    for offset in range(1, size):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[offset : offset - size]
    return mix64(
        rolling_hashes[concat_ranges(padded_starts, n_shingles)]
    ), lengths_to_offsets(n_shingles)
