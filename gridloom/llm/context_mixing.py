"""Vectorised implementation of a context-mixing model (Mahoney, 2005).

Five predictors count zeros and ones under hashed contexts: the last one, two, three and four bytes, and the full prefix
of the piece. A gate selects a weight vector by position in the word, by prefix frequency and by whether the prefix has
always had the same continuation, and those weights mix the predictors' log-odds. An adaptive probability map then
refines the result using the preceding bits of the current byte and the mixer's confidence.

The short contexts share fixed-size counter tables. The number of prefixes grows with the vocabulary and would saturate
such a table, so each :class:`PieceShard` of the sorted pieces counts its prefixes locally, and only those at its two
boundaries use the shared counters.

The unit of work is a piece: three bytes of context followed by the bytes to encode. All quantities are computed for the
observed bit, and the opposite bit gets the complement, so the probabilities of all continuations sum to one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from gridloom.llm.arrays import (
    lengths_to_offsets,
    mix64,
    random_uint64,
    concat_ranges,
    run_start_mask,
    segment_sums,
)
from gridloom.llm.text import Texts, read_prefix_bytes

CONTEXT_BYTES = 3
_TABLE_BITS = (16, 19, 21, 22, 22)
_TABLE_OFFSETS = lengths_to_offsets([1 << bits for bits in _TABLE_BITS]).tolist()
N_COUNTERS = _TABLE_OFFSETS[-1]

_N_INPUTS = len(_TABLE_BITS)
_DEPTHS, _FAMILIARITIES, _CERTAINTIES = 16, 16, 16
_N_GATES = _DEPTHS * _FAMILIARITIES
_N_CELLS = 256 * _CERTAINTIES
_N_GATE_STATISTICS = _N_GATES * _N_INPUTS * (_N_INPUTS + 1)
N_STATISTICS = _N_GATE_STATISTICS + 2 * _N_CELLS

_PSEUDO_COUNT = np.float32(0.2)
_MAX_LOG_ODDS = 15
_RIDGE, _MAX_STEP = 20.0, 0.3
_STEP_BATCH_SIZE = 8192

# Indexed by byte value and bit position: a leading 1, then the preceding bits, then the bit itself.
_BIT_TREE_PATHS = (256 + np.arange(256))[:, None] >> np.arange(7, -1, -1)


def _slot_offsets() -> np.ndarray:
    """Return the counter offset of each bit of each byte, relative to its context. A nibble's slots are close together."""
    offsets = _BIT_TREE_PATHS.copy()
    low_nibble_paths = (16 + np.arange(256) % 16)[:, None] >> np.arange(3, -1, -1)
    high_nibble_hashes = (np.repeat(random_uint64(4, 16), 16) >> np.uint64(40)).astype(
        np.int64
    ) << 5
    offsets[:, 4:] = low_nibble_paths | high_nibble_hashes[:, None]
    return offsets


class _StepBatch(NamedTuple):
    """A batch of a shard's steps: their indices, byte values, positions in the word and counter slots.

    ``slots`` holds the shared counter indices for each short context. ``edges`` indexes the steps at the shard
    boundaries, and ``edge_slots`` holds the shared counter indices for their prefixes.
    """

    numbers: np.ndarray
    codes: np.ndarray
    depths: np.ndarray
    slots: list[np.ndarray]
    edges: np.ndarray
    edge_slots: np.ndarray


class PieceShard:
    """A contiguous range of the sorted distinct pieces, with their ``counts`` in the training texts.

    A step is a prefix plus the next byte. All contexts lie within the prefix, so each distinct step is predicted once
    for all the pieces that contain it; ``path`` maps every encoded byte to its step. Any prefix shared with another
    shard is a prefix of this shard's first or last piece.
    """

    def __init__(self, pieces: Texts, counts: np.ndarray):
        self.pieces, self.counts = pieces, counts
        codes = pieces.codes
        starts = pieces.bounds[:-1]
        sizes = np.diff(pieces.bounds)
        self._lengths = sizes - CONTEXT_BYTES
        positions = concat_ranges(starts + CONTEXT_BYTES, self._lengths)
        piece_starts = np.repeat(starts, self._lengths)
        byte_hashes = mix64((concat_ranges(np.ones_like(sizes), sizes) << 8) + codes)
        prefix_sums = np.cumsum(byte_hashes) - byte_hashes
        keys = (prefix_sums[positions] - prefix_sums[piece_starts]) << np.uint64(
            8
        ) | codes[positions]
        self._keys, self.path = np.unique(keys, return_inverse=True)
        self.n_steps = len(self._keys)
        self._places, self._origins = np.empty((2, self.n_steps), np.int64)
        self._places[self.path], self._origins[self.path] = positions, piece_starts

        # Count how often each step's prefix is followed by the first 0 to 8 bits of its byte.
        self._agreeing, step_counts = np.empty((9, self.n_steps)), self.by_step(counts)
        for n_bits in range(9):
            group_ids = np.cumsum(run_start_mask(self._keys >> np.uint64(8 - n_bits)))
            self._agreeing[n_bits] = np.bincount(group_ids, step_counts)[group_ids]
        boundary_keys = keys[(piece_starts == starts[0]) | (piece_starts == starts[-1])]
        self._at_edge = np.isin(
            self._keys >> np.uint64(8), boundary_keys >> np.uint64(8)
        )

    def by_step(self, piece_counts: np.ndarray) -> np.ndarray:
        """Aggregate per-piece counts into per-step counts."""
        return np.bincount(self.path, np.repeat(piece_counts, self._lengths))

    def by_piece(self, step_costs: np.ndarray) -> np.ndarray:
        """Sum per-step costs into per-piece costs."""
        return segment_sums(step_costs[self.path], lengths_to_offsets(self._lengths))

    def steps(self, step_ids: np.ndarray) -> Iterator[_StepBatch]:
        """Yield the given steps in batches of up to ``_STEP_BATCH_SIZE``."""
        codes = self.pieces.codes
        octets = self.pieces.octets()
        offsets = [_slot_offsets() & ((1 << bits) - 1) for bits in _TABLE_BITS]

        def compute_slots(
            table: int, contexts: np.ndarray, values: np.ndarray
        ) -> np.ndarray:
            hashes = (
                mix64(contexts + np.uint64(1))
                >> np.uint64(65 - _TABLE_BITS[table])
                << np.uint64(1)
            )
            slots = offsets[table].take(values, axis=0)
            slots ^= hashes.view(np.int64)[:, None]
            slots += _TABLE_OFFSETS[table]
            return slots

        for batch_start in range(0, len(step_ids), _STEP_BATCH_SIZE):
            batch_ids = step_ids[batch_start : batch_start + _STEP_BATCH_SIZE]
            positions, piece_starts = self._places[batch_ids], self._origins[batch_ids]
            values, is_word_boundary = codes[positions], codes[piece_starts + 2] == ord(
                " "
            )
            orders = *range(1, CONTEXT_BYTES + 1), np.minimum(
                positions - piece_starts, CONTEXT_BYTES + 1
            )
            contexts = [
                read_prefix_bytes(octets, positions - order, order) for order in orders
            ]
            # In a word-boundary piece, the order-4 context would duplicate the prefix. Mask its second byte to
            # condition on the cue alone.
            contexts[-1][is_word_boundary] |= np.uint64(0x1_0000_FF00)
            short_slots = [
                compute_slots(table, context, values).ravel()
                for table, context in enumerate(contexts)
            ]
            edges = np.flatnonzero(self._at_edge[batch_ids])
            edge_slots = compute_slots(
                len(short_slots),
                self._keys[batch_ids[edges]] >> np.uint64(8),
                values[edges],
            )
            yield _StepBatch(
                batch_ids,
                values,
                positions - piece_starts - np.where(is_word_boundary, CONTEXT_BYTES, 1),
                short_slots,
                edges,
                edge_slots,
            )

    def seen(
        self, counters: np.ndarray, batch: _StepBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, for each predictor, the counts of the observed bit and of the opposite bit in the same context."""
        for slots in batch.slots:
            yield counters.take(slots), counters.take(slots ^ 1)
        prefix_counts = self._agreeing.take(batch.numbers, axis=1).T
        n_same, n_opposite = (
            counts.astype(np.float32, "C")
            for counts in (prefix_counts[:, 1:], -np.diff(prefix_counts))
        )
        n_same[batch.edges], n_opposite[batch.edges] = counters.take(
            batch.edge_slots
        ), counters.take(batch.edge_slots ^ 1)
        yield n_same.ravel(), n_opposite.ravel()


def count_bits(counters: np.ndarray, shard: PieceShard) -> None:
    """Add a shard's training bit counts to the shared counters."""
    step_counts = shard.by_step(shard.counts).astype(counters.dtype)
    for batch in shard.steps(np.flatnonzero(step_counts)):
        weights = np.repeat(step_counts[batch.numbers], 8)
        for slots in batch.slots:
            np.add.at(counters, slots, weights)
        np.add.at(
            counters,
            batch.edge_slots.ravel(),
            np.repeat(step_counts[batch.numbers[batch.edges]], 8),
        )


class _Prediction(NamedTuple):
    inputs: np.ndarray
    gates: np.ndarray
    mixed: np.ndarray
    cells: np.ndarray
    refined: np.ndarray


def _error_probability(log_odds: np.ndarray) -> np.ndarray:
    """Return the probability assigned to the opposite of the observed bit."""
    return 1 / (1 + np.exp(log_odds))


def _split_statistics(statistics: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return statistics[:_N_GATE_STATISTICS].reshape(_N_GATES, _N_INPUTS, -1), statistics[
        _N_GATE_STATISTICS:
    ].reshape(2, -1)


@dataclass
class Mixer:
    """Gated mixing weights and an adaptive probability map, trained with online Newton steps."""

    weights: np.ndarray = field(
        default_factory=lambda: np.full(
            (_N_GATES, _N_INPUTS), 1 / _N_INPUTS, np.float32
        )
    )
    corrections: np.ndarray = field(
        default_factory=lambda: np.zeros(_N_CELLS, np.float32)
    )
    _gate_curvature: np.ndarray = field(
        default_factory=lambda: _RIDGE * np.eye(_N_INPUTS)
    )
    _cell_curvature: np.ndarray | float = _RIDGE

    def _predict(
        self,
        counters: np.ndarray,
        shard: PieceShard,
        batch: _StepBatch,
        n_held_out: int,
    ) -> _Prediction:
        """Predict each bit after subtracting ``n_held_out`` of its occurrences from the counts."""
        inputs = np.empty((len(batch.slots[0]), _N_INPUTS), np.float32)
        for predictor, (n_same, n_opposite) in enumerate(shard.seen(counters, batch)):
            n_same -= np.float32(n_held_out)
            inputs[:, predictor] = np.log(
                (n_same + _PSEUDO_COUNT) / (n_opposite + _PSEUDO_COUNT)
            )
        log2_counts = ((n_same + n_opposite + np.float32(1)).view(np.int32) >> 23) - 127
        gates = np.repeat(np.minimum(batch.depths, _DEPTHS - 1) * _FAMILIARITIES, 8)
        gates += np.minimum(2 * log2_counts, _FAMILIARITIES - 2) + (
            np.minimum(n_same, n_opposite) == 0
        )
        mixed = np.einsum("ij,ij->i", inputs, self.weights.take(gates, axis=0)).clip(
            -_MAX_LOG_ODDS, _MAX_LOG_ODDS
        )
        cells = (_BIT_TREE_PATHS >> 1).take(
            batch.codes, axis=0
        ).ravel() * _CERTAINTIES + np.abs(mixed).astype(np.int64)
        return _Prediction(
            inputs,
            gates,
            mixed,
            cells,
            mixed + np.sign(mixed) * self.corrections.take(cells),
        )

    def bits(self, counters: np.ndarray, shard: PieceShard) -> np.ndarray:
        """Return the code length of each piece in bits."""
        step_costs = np.empty(shard.n_steps)
        for batch in shard.steps(np.arange(shard.n_steps)):
            losses = np.log1p(np.exp(-self._predict(counters, shard, batch, 0).refined))
            step_costs[batch.numbers] = losses.reshape(-1, 8).sum(
                axis=1, dtype=np.float64
            )
        return shard.by_piece(step_costs) / np.log(2)

    def add_errors(
        self,
        statistics: np.ndarray,
        counters: np.ndarray,
        shard: PieceShard,
        counts: np.ndarray,
    ) -> None:
        """Accumulate the gradient and curvature of the leave-one-out loss on pieces already in the counts."""
        gate_stats, cell_stats = _split_statistics(statistics)
        step_counts = shard.by_step(counts).astype(np.float32)
        for batch in shard.steps(np.flatnonzero(step_counts)):
            prediction = self._predict(counters, shard, batch, 1)
            weights = np.repeat(step_counts[batch.numbers], 8)
            error = _error_probability(prediction.refined)
            cell_stats[0] += np.bincount(
                prediction.cells, weights * error * np.sign(prediction.mixed), _N_CELLS
            )
            cell_stats[1] += np.bincount(
                prediction.cells,
                weights * error * np.maximum(error, 1 - error),
                _N_CELLS,
            )

            order = np.argsort(prediction.gates.astype(np.uint8), kind="stable")
            inputs = prediction.inputs.take(order, axis=0)
            error = _error_probability(prediction.mixed.take(order))
            gradient = weights.take(order) * error
            curvature = gradient * np.maximum(error, 1 - error)
            offsets = lengths_to_offsets(
                np.bincount(prediction.gates, minlength=_N_GATES)
            )
            for gate in np.flatnonzero(np.diff(offsets)):
                rows = slice(offsets[gate], offsets[gate + 1])
                gate_stats[gate, :, :-1] += (inputs[rows].T * curvature[rows]) @ inputs[
                    rows
                ]
                gate_stats[gate, :, -1] += gradient[rows] @ inputs[rows]

    def learn(self, statistics: np.ndarray) -> None:
        """Apply one Newton step using the statistics accumulated over a mini-batch."""
        gate_stats, cell_stats = _split_statistics(statistics)
        self._gate_curvature = self._gate_curvature + gate_stats[:, :, :-1]
        self._cell_curvature = self._cell_curvature + cell_stats[1]
        updates = np.linalg.solve(self._gate_curvature, gate_stats[:, :, -1:])[:, :, 0]
        self.weights += updates / np.maximum(
            1, np.abs(updates).max(axis=1, keepdims=True) / _MAX_STEP
        )
        self.corrections += (cell_stats[0] / self._cell_curvature).clip(-1, 1)
