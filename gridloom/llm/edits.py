"""Exact edit distance, and the random-walk embedding of Chakraborty, Goldenberg and Koucký (2016).

At each step, a walk emits the current symbol, then advances or stays based on a random bit that depends only on that
symbol and the step. Walks over two texts share their randomness, so they quickly resynchronise after an edit. A small
edit distance between texts therefore maps to a small Hamming distance between their embeddings.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt

import numpy as np

from gridloom.llm.arrays import mix64, random_uint64

_RANDOM_BIT_SHIFT = np.uint32(31)
_INITIAL_STRIDE = 16
_MIN_BAND_WIDTH = 1024
_COLUMN_BATCH_SIZE = 64
_MIN_BATCH_TEXTS = 4
_SENTINEL_CHAR = 0xFFFFFFFF


def encode_walk_symbols(codes: np.ndarray) -> np.ndarray:
    """Hash character codes to odd integers. Zero is reserved as the end-of-text marker, which a walk never moves past."""
    return mix64(codes.astype(np.uint64) + np.uint64(1)).astype(np.uint32) | np.uint32(
        1
    )


def generate_walk_randomness(
    seed: int, n_walks: int, n_steps: int, first_step: int = 0
) -> np.ndarray:
    """Return shared random values of shape (n_steps, n_walks, 1). A walk's values do not depend on ``n_walks``."""
    random_values = [
        random_uint64((seed << 16) + walk, n_steps, first_step)
        for walk in range(n_walks)
    ]
    return np.stack(random_values, axis=1).astype(np.uint32)[:, :, None]


def advance_walks(
    symbols: np.ndarray, positions: np.ndarray, random_values: np.ndarray
) -> np.ndarray:
    """Return the symbols at ``positions``, of shape (walks, texts), and advance the positions in place."""
    current_symbols = symbols.take(positions)
    positions += (current_symbols * random_values) >> _RANDOM_BIT_SHIFT
    return current_symbols


def _common_prefix_length(left: str, i: int, right: str, j: int) -> int:
    limit = min(len(left) - i, len(right) - j)
    length = 0
    stride = _INITIAL_STRIDE
    while length < limit and left[i + length] == right[j + length]:
        if (
            left[i + length : i + length + stride]
            == right[j + length : j + length + stride]
        ):
            length, stride = length + stride, 2 * stride
        else:
            length, stride = length + 1, max(1, stride // 2)
    return min(length, limit)


def _ukkonen_distance(left: str, right: str, bound: int) -> int | None:
    """Return the edit distance, or None if it exceeds ``bound``, using furthest-reaching diagonals (Ukkonen, 1985)."""
    length_diff = len(right) - len(left)
    furthest = {0: -1}
    for edits in range(bound + 1 if abs(length_diff) <= bound else 0):
        budget = bound - edits
        previous = furthest
        furthest = {}
        for diagonal in range(
            max(-edits, length_diff - budget, -len(left)),
            min(edits, length_diff + budget, len(right)) + 1,
        ):
            row = max(
                previous.get(diagonal, -2) + 1,
                previous.get(diagonal + 1, -2) + 1,
                previous.get(diagonal - 1, -1),
            )
            row = min(row, len(left), len(right) - diagonal)
            furthest[diagonal] = row + _common_prefix_length(
                left, row, right, row + diagonal
            )
        if furthest.get(length_diff) == len(left):
            return edits
    return None


def _advance_bit_vectors(
    chars: str, char_masks: dict, vp: int, vn: int, mask: int, top_bits: int = 1
) -> tuple[int, int]:
    """Advance a column of the DP table over ``chars`` and return its positive and negative vertical deltas.

    In the usual notation, ``vp``/``vn`` and ``hp``/``hn`` are the positive/negative vertical and horizontal deltas, and
    ``d0`` marks zero diagonal deltas. ``top_bits`` marks the first row of each band.
    """
    for char in chars:
        eq = char_masks.get(char, 0) | vn
        d0 = (((eq & vp) + vp) ^ vp) | eq
        hp = (vn | (mask ^ (d0 | vp))) << 1 | top_bits
        hn = (vp & d0) << 1
        vp = mask & (hn | (mask ^ (d0 | hp)))
        vn = mask & hp & d0
    return vp, vn


def _myers_distance(left: str, right: str, bound: int) -> int | None:
    """Return the edit distance, or None if it exceeds ``bound``, using bit vectors (Myers, 1999).

    Only the band of the DP table that an alignment within the bound can cross is computed.
    """
    length_diff = len(right) - len(left)
    if abs(length_diff) > bound:
        return None
    char_masks, distance = {}, len(left)
    top = bottom = top_score = vp = vn = 0

    def score_at(row: int) -> int:
        above_mask = (1 << (row - top)) - 1
        return top_score + (vp & above_mask).bit_count() - (vn & above_mask).bit_count()

    for start in range(0, len(right), _COLUMN_BATCH_SIZE):
        end = min(start + _COLUMN_BATCH_SIZE, len(right))
        new_top = max(0, start - (bound + length_diff) // 2)
        new_bottom = min(len(left), end + (bound - length_diff) // 2)
        top_score, shift, mask = (
            score_at(new_top),
            new_top - top,
            (1 << (new_bottom - new_top)) - 1,
        )
        vp, vn = (vp >> shift) | (mask & (-1 << (bottom - new_top))), vn >> shift
        char_masks = {
            char: shifted
            for char, bits in char_masks.items()
            if (shifted := bits >> shift)
        }
        for position, char in enumerate(left[bottom:new_bottom], bottom - new_top):
            char_masks[char] = char_masks.get(char, 0) | (1 << position)
        vp, vn = _advance_bit_vectors(right[start:end], char_masks, vp, vn, mask)
        top, bottom, top_score = new_top, new_bottom, top_score + end - start
        # Scores never decrease along the diagonal that ends in the final cell, so it is safe to exit early.
        if (distance := score_at(max(0, end - length_diff))) > bound:
            return None
    return distance


def bounded_edit_distance(left: str, right: str, bound: int) -> int | None:
    """Return the Levenshtein distance, or None if it exceeds ``bound``.

    Smaller bounds are tried first, so similar texts are cheap to compare.
    """
    trial_bound = min(bound, isqrt(len(left)) // 2)
    distance = _ukkonen_distance(left, right, trial_bound)
    while distance is None and trial_bound < bound:
        trial_bound = min(bound, max(4 * trial_bound, _MIN_BAND_WIDTH))
        distance = _myers_distance(left, right, trial_bound)
    return distance


def _pack_bits(bits: np.ndarray) -> int:
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")


def _unpack_bits(packed: int, like: np.ndarray) -> np.ndarray:
    packed_bytes = np.frombuffer(
        packed.to_bytes(like.size // 8 + 1, "little"), np.uint8
    )
    return (
        np.unpackbits(packed_bytes, count=like.size, bitorder="little")
        .view(np.int8)
        .reshape(like.shape)
    )


def _batched_myers_distance(
    text: str, candidates: Sequence[str], bounds: np.ndarray
) -> np.ndarray:
    """Return whether each candidate is within its bound, using a batched version of :func:`_myers_distance`.

    The bands of all candidates are packed into one integer. Each ends with a guard bit that stops carry propagation.
    """
    length_diffs = len(text) - np.array(list(map(len, candidates)))
    padding = (bounds + length_diffs) // 2
    rows = np.arange(bounds.max() + _COLUMN_BATCH_SIZE + 1)
    active = np.flatnonzero(np.abs(length_diffs) <= bounds)
    codes = np.full((len(candidates), len(text) + len(rows)), _SENTINEL_CHAR, np.uint32)
    for i in active:
        codes[i, padding[i] :][: len(candidates[i])] = np.frombuffer(
            candidates[i].encode("utf-32-le"), "<u4"
        )

    # Bands start above the DP table, in padding rows that match nothing and whose scores decrease to zero, so that
    # all bands advance in lockstep.
    deltas = np.where(rows < padding[active, None], np.int8(-1), np.int8(1))
    top_scores = padding[active]
    for start in range(0, len(text), _COLUMN_BATCH_SIZE):
        if not len(active):
            break
        chars, bands = (
            text[start : start + _COLUMN_BATCH_SIZE],
            codes[active, start : start + len(rows)],
        )
        char_masks = {char: _pack_bits(bands == ord(char)) for char in set(chars)}
        in_band, top_bits = (
            np.broadcast_to(mask, bands.shape) for mask in (rows < rows[-1], rows == 0)
        )
        vp, vn = _advance_bit_vectors(
            chars,
            char_masks,
            *map(_pack_bits, (in_band & (deltas > 0), deltas < 0, in_band, top_bits)),
        )
        shifted_out, retained = np.hsplit(
            _unpack_bits(vp, bands) - _unpack_bits(vn, bands), [len(chars)]
        )
        top_scores = top_scores + len(chars) + shifted_out.sum(axis=1)
        deltas = np.hstack([retained, np.ones_like(shifted_out)])
        within_bound = (
            top_scores
            + (deltas * (rows < (padding - length_diffs)[active, None])).sum(axis=1)
            <= bounds[active]
        )
        active = active[within_bound]
        deltas = deltas[within_bound]
        top_scores = top_scores[within_bound]
    return np.isin(np.arange(len(candidates)), active)


def within_edit_bounds(
    text: str, candidates: Sequence[str], bounds: np.ndarray
) -> np.ndarray:
    """Return whether the Levenshtein distance from ``text`` to each candidate is within that candidate's bound."""
    if len(candidates) >= _MIN_BATCH_TEXTS and bounds.max() <= _MIN_BAND_WIDTH:
        return _batched_myers_distance(text, candidates, bounds)
    return np.array(
        [
            bounded_edit_distance(text, *pair) is not None
            for pair in zip(candidates, bounds.tolist())
        ],
        bool,
    )


def substring_edit_distance(pattern: bytes, text: bytes) -> int:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text``, using bit vectors (Myers, 1999)."""
    if pattern in text:
        return 0
    char_masks = [0] * 256
    for position, code in enumerate(pattern):
        char_masks[code] |= 1 << position
    mask = (1 << len(pattern)) - 1
    last_bit = 1 << (len(pattern) - 1)
    vp, vn = mask, 0
    min_distance = distance = len(pattern)
    for code in text:
        eq = char_masks[code] | vn
        d0 = (((eq & vp) + vp) ^ vp) | eq
        hp, hn = vn | (mask & ~(d0 | vp)), vp & d0
        distance += bool(hp & last_bit) - bool(hn & last_bit)
        min_distance = min(min_distance, distance)
        hp, hn = hp << 1, hn << 1
        vp, vn = mask & (hn | ~(d0 | hp)), mask & hp & d0
    return min_distance
