"""NumPy helpers for hashing and for ragged arrays, which are stored as flat values split into segments by ``offsets``."""

from __future__ import annotations

import numpy as np

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64, copy=False)
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def random_uint64(seed: int, count: int, skip: int = 0) -> np.ndarray:
    """Return a slice of a pseudorandom 64-bit stream that is reproducible across machines and NumPy versions."""
    return mix64(
        (
            np.arange(skip + 1, skip + count + 1, dtype=np.uint64)
            + mix64(np.array([seed]))
        )
        * GOLDEN_GAMMA
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or zero for an empty one. Booleans are summed as integers."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    sums = np.zeros(len(offsets) - 1, dtype)
    nonempty_segments = np.flatnonzero(np.diff(offsets))
    sums[nonempty_segments] = np.add.reduceat(
        values, offsets[nonempty_segments], dtype=dtype
    )
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


class KeyIndex:
    """Lookup index for uniformly distributed 64-bit keys.

    Keys are sorted and bucketed by their leading bits, so a lookup takes about one probe.
    """

    def __init__(self, keys: np.ndarray):
        order = np.argsort(keys, kind="stable")
        prefix_bits = max(len(keys).bit_length() + 1, 16)
        self._shift = np.uint64(64 - prefix_bits)
        self._keys = np.append(keys[order], np.uint64(2**64 - 1))
        self._places = np.append(order, -1).astype(np.int32)
        prefixes = self._keys[:-1] >> self._shift
        bucket_starts = np.flatnonzero(run_start_mask(prefixes))
        self._first = np.full(1 << prefix_bits, len(keys), np.int32)
        self._first[prefixes[bucket_starts]] = bucket_starts

    def find(self, query_keys: np.ndarray) -> np.ndarray:
        """Return the index of each query key's first occurrence in the original key array, or -1 if not found."""
        positions = self._first.take((query_keys >> self._shift).view(np.int64))
        pending = np.flatnonzero(self._keys.take(positions) < query_keys)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._keys.take(positions[pending]) < query_keys[pending]]
        return np.where(
            self._keys.take(positions) == query_keys, self._places.take(positions), -1
        )
