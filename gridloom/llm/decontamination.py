"""Detect exact and edited copies of benchmark items in training documents.

Items are grouped into size classes. For each class, a window of that size starts at every word of a document. Windows
are embedded with random walks (see :mod:`gridloom.llm.edits`), and several locality-sensitive hash tables per walk each
sample a few positions of the embedding as a key. A window that shares a key with an item is verified by exact edit
distance. Each class uses as many walks as it needs to reach the target recall on edited copies of its own items.

A window within ``k`` edits of an item retains all but ``k * q`` of the item's ``q``-grams. Windows with fewer
``q``-grams from their class cannot be such a copy, so they are filtered out before embedding.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.llm.arrays import (
    GOLDEN_GAMMA,
    KeyIndex,
    lengths_to_offsets,
    mix64,
    random_uint64,
    concat_ranges,
    segment_sums,
)
from gridloom.llm.edits import (
    substring_edit_distance,
    generate_walk_randomness,
    advance_walks,
    encode_walk_symbols,
)
from gridloom.llm.frames import apply_text_udf, share, unique_column_name
from gridloom.llm.text import NOT_ALPHANUMERIC, Texts
from gridloom.session import materialize_columns

SHARD_BYTES = 2 << 20
# Sixteen window sizes from 16 to 512 bytes, each about 25% larger than the previous one.
_WINDOW_SIZES = np.array([round(16 * 2 ** (step / 3)) for step in range(16)])
_NGRAM_SIZE = 12
_TABLES_PER_WALK = 8
_MAX_WALKS = 256
_CALIBRATION_TRIALS = 200
_LANES = 1 << 14
_FALSE_KEY_RATE = 2.0**-12
_BYTE_MATCH_PROBABILITY = 0.1
_MIN_WIDE_LEAD_BYTE = 0xE0
_SPACE = ord(" ")
_NORMALISATION_TABLE = bytes(
    _SPACE if code in NOT_ALPHANUMERIC else code for code in range(256)
).lower()
_LEAKS_SCHEMA = "array<struct<item_id long, edits int>>"


@dataclass(frozen=True)
class MatchTolerance:
    """Fuzzy matching thresholds.

    A match may have up to ``max_edit_rate`` edits per byte. ``recall`` is the target for copies edited at ``edit_rate``.
    """

    edit_rate: float = 0.05
    recall: float = 0.95
    max_edit_rate: float = 0.15


def normalise(texts: Texts) -> Texts:
    """Lowercase ASCII letters and collapse each run of whitespace and ASCII punctuation into one space."""
    codes = np.frombuffer(texts.data.translate(_NORMALISATION_TABLE), np.uint8)
    keep_mask = codes != _SPACE
    keep_mask[1:] |= codes[:-1] != _SPACE
    return Texts(
        codes[keep_mask].tobytes(),
        lengths_to_offsets(segment_sums(keep_mask, texts.bounds)),
    )


def _is_word_start(texts: Texts, positions: np.ndarray) -> np.ndarray:
    """Return whether each position starts a word. In scripts written without spaces, every character is a word."""
    codes = texts.codes
    return (
        (codes[positions - 1] == _SPACE)
        | (codes[positions] >= _MIN_WIDE_LEAD_BYTE)
        | np.isin(positions, texts.bounds)
    )


def _ngram_slots(texts: Texts, hash_bits: int) -> np.ndarray:
    octets = texts.octets()
    n_ngrams = max(0, len(texts.data) - _NGRAM_SIZE + 1)
    slots = octets[:n_ngrams] * GOLDEN_GAMMA
    slots += octets[_NGRAM_SIZE - 8 :][:n_ngrams]
    slots *= GOLDEN_GAMMA
    slots >>= np.uint64(64 - hash_bits)
    return slots.view(np.int64)


def _apply_random_edits(text: bytes, n_edits: int, rng: random.Random) -> bytes:
    """Return the text with ``n_edits`` random insertions, deletions and substitutions applied."""
    edited = bytearray(text)
    for _ in range(n_edits):
        position, (n_deleted, n_inserted) = rng.randrange(len(edited)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        edited[position : position + n_deleted] = [rng.choice(text)] * n_inserted
    return bytes(edited)


class _WindowIndex:
    """LSH index for one size class: passages at least as long as its window but shorter than the next window size."""

    def __init__(
        self,
        window_size: int,
        passage_ids: np.ndarray,
        passages: list[bytes],
        tolerance: MatchTolerance,
    ):
        self.window = window_size
        self._numbers = passage_ids
        sizes = np.array(list(map(len, passages)))
        edits = (sizes * tolerance.edit_rate).astype(int)
        self.least_grams = int((sizes - _NGRAM_SIZE + 1 - edits * _NGRAM_SIZE).min())
        self.reach = int((sizes + edits).max())
        self._samples = (
            math.ceil(
                math.log(_FALSE_KEY_RATE / len(passages), _BYTE_MATCH_PROBABILITY)
            )
            + 1
        )
        self.walks = self._walks_needed(passages, tolerance)

        keys, passage_indices = self._opening_keys(passages, self.walks)
        order = np.argsort(keys.ravel(), kind="stable")
        unique_keys, posting_starts = np.unique(keys.ravel()[order], return_index=True)
        self._keys = KeyIndex(unique_keys)
        self._postings = np.append(posting_starts, len(order)).astype(np.int32)
        self._passages = passage_indices[order % len(passage_indices)].astype(np.int32)

    def _window_keys(
        self, texts: Texts, starts: np.ndarray, n_walks: int
    ) -> np.ndarray:
        """Return hash keys of shape (walks, tables, windows). Each window is truncated at the end of its text."""
        indices = starts[:, None] + np.arange(self.window + 1)
        ends = np.minimum(
            starts + self.window,
            texts.bounds[np.searchsorted(texts.bounds, starts, "right")],
        )
        alphabet = encode_walk_symbols(np.arange(256))
        symbols = np.where(
            indices < ends[:, None], alphabet[texts.codes.take(indices, mode="clip")], 0
        ).ravel()
        positions = np.tile(np.arange(len(starts)) * (self.window + 1), (n_walks, 1))
        # A walk takes two steps per byte on average. Stop slightly early to avoid sampling the padding.
        n_steps = 2 * self.window - 2 * math.isqrt(self.window)
        embeddings = np.empty((n_steps, n_walks, len(starts)), np.uint16)
        for step, random_values in enumerate(
            generate_walk_randomness(self.window, n_walks, n_steps)
        ):
            embeddings[step] = advance_walks(symbols, positions, random_values)

        draws = random_uint64(
            self.window, n_walks * _TABLES_PER_WALK * self._samples
        ).reshape(n_walks, _TABLES_PER_WALK, -1)
        keys = np.repeat(draws[:, :, :1], len(starts), axis=2)
        for sampled_steps in np.moveaxis(draws % np.uint64(n_steps), 2, 0):
            keys *= GOLDEN_GAMMA
            keys += embeddings[sampled_steps, np.arange(n_walks)[:, None]]
        return mix64(keys)

    def _opening_keys(
        self, passages: list[bytes], n_walks: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys of two windows per passage, and the passage index of each window.

        One window starts at the first word and one at the second, in case the first is concatenated with other text.
        """
        texts = Texts.of(passages)
        word_starts = np.append(
            np.flatnonzero(_is_word_start(texts, np.arange(len(texts.data)))),
            len(texts.data),
        )
        first_starts = texts.bounds[:-1]
        second_starts = word_starts[np.searchsorted(word_starts, first_starts, "right")]
        starts = np.append(
            first_starts,
            np.where(
                second_starts - first_starts <= self.window // 4,
                second_starts,
                first_starts,
            ),
        )
        keys = [
            self._window_keys(texts, chunk, n_walks)
            for chunk in _chunk_starts(starts, n_walks)
        ]
        return np.concatenate(keys, axis=2), np.tile(np.arange(len(passages)), 2)

    def _walks_needed(self, passages: list[bytes], tolerance: MatchTolerance) -> int:
        """Return the minimum number of walks that reaches the target recall on randomly edited passages."""
        rng = random.Random(self.window)
        originals = rng.choices(passages, k=_CALIBRATION_TRIALS)
        edited = [
            _apply_random_edits(passage, int(len(passage) * tolerance.edit_rate), rng)
            for passage in originals
        ]
        n_walks = 16
        while n_walks <= _MAX_WALKS:
            original_keys, edited_keys = (
                self._opening_keys(sample, n_walks)[0] for sample in (originals, edited)
            )
            hits = (
                (original_keys == edited_keys)
                .reshape(n_walks, -1, _CALIBRATION_TRIALS)
                .any(axis=1)
            )
            recalls = np.logical_or.accumulate(hits).mean(axis=1)
            if recalls[-1] >= tolerance.recall:
                return int(np.argmax(recalls >= tolerance.recall)) + 1
            n_walks *= 2
        raise ValueError(
            f"{_MAX_WALKS} walks do not reach {tolerance} for items of {self.window} bytes"
        )

    def windows(self, texts: Texts, ngram_positions: np.ndarray) -> np.ndarray:
        """Return the start offsets of windows with at least ``least_grams`` matching n-grams within ``reach`` bytes."""
        if self.least_grams <= 0:
            starts = np.arange(len(texts.data))
        else:
            min_starts = np.maximum(
                ngram_positions[self.least_grams - 1 :] - (self.reach - _NGRAM_SIZE), 0
            )
            max_starts = ngram_positions[: len(min_starts)]
            min_starts, max_starts = (
                min_starts[min_starts <= max_starts],
                max_starts[min_starts <= max_starts],
            )
            min_starts[1:] = np.maximum(min_starts[1:], max_starts[:-1] + 1)
            starts = concat_ranges(min_starts, max_starts - min_starts + 1)
        return starts[_is_word_start(texts, starts)]

    def collisions(self, texts: Texts, starts: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield (passage id, window start) for every passage and window that share a hash key."""
        for chunk in _chunk_starts(starts, self.walks):
            key_indices = self._keys.find(
                self._window_keys(texts, chunk, self.walks).ravel()
            )
            hits = np.flatnonzero(key_indices >= 0)
            posting_starts = self._postings[key_indices[hits]]
            counts = self._postings[key_indices[hits] + 1] - posting_starts
            pairs = np.unique(
                np.repeat(hits % len(chunk), counts) << 32
                | self._passages[concat_ranges(posting_starts, counts)]
            )
            yield from zip(
                self._numbers[pairs & 0xFFFFFFFF].tolist(), chunk[pairs >> 32].tolist()
            )


def _chunk_starts(starts: np.ndarray, n_walks: int) -> list[np.ndarray]:
    chunk_size = _LANES // max(n_walks, 8)
    return [
        starts[offset : offset + chunk_size]
        for offset in range(0, len(starts), chunk_size)
    ]


def _passages(text: bytes) -> list[bytes]:
    """Split a normalised item into roughly equal passages that fit the largest window, dropping any that are too short."""
    parts, remaining = [], text.strip()
    while len(remaining) > _WINDOW_SIZES[-1]:
        size = math.ceil(len(remaining) / math.ceil(len(remaining) / _WINDOW_SIZES[-1]))
        positions = np.arange(size // 2, size + 1)
        split_at = max(
            positions[_is_word_start(Texts.of([remaining[: size + 1]]), positions)],
            default=size,
        )
        parts.append(remaining[:split_at].strip())
        remaining = remaining[split_at:]
    return [part for part in [*parts, remaining] if len(part) >= _WINDOW_SIZES[0]]


class BenchmarkIndex:
    """Self-contained index that tasks use to search texts for benchmark items, given as (item_id, text) pairs."""

    def __init__(
        self,
        items: list[tuple[int | None, str | None]],
        tolerance: MatchTolerance = MatchTolerance(),
    ):
        texts = normalise(Texts.of([text for _, text in items]))
        item_ids = {}
        for row, (item_id, _) in enumerate(items):
            for passage in _passages(texts.at(row)):
                item_ids.setdefault(passage, set()).add(item_id)
        self._passages = sorted(item_ids)
        self._item_ids = item_ids
        self._max_edit_rate = tolerance.max_edit_rate

        self._gram_bits = max(16, len(texts.data).bit_length() + 3)
        self._gram_classes = np.zeros(1 << self._gram_bits, np.uint16)
        self.classes: dict[int, _WindowIndex] = {}
        size_classes = (
            np.searchsorted(_WINDOW_SIZES, list(map(len, self._passages)), "right") - 1
        )
        for size_class in np.unique(size_classes).tolist():
            passage_ids = np.flatnonzero(size_classes == size_class)
            passages = [self._passages[passage_id] for passage_id in passage_ids]
            self.classes[size_class] = _WindowIndex(
                int(_WINDOW_SIZES[size_class]), passage_ids, passages, tolerance
            )
            self._gram_classes[_ngram_slots(Texts.of(passages), self._gram_bits)] |= (
                1 << size_class
            )

    def search(
        self, column: pa.Array | list[str]
    ) -> list[list[tuple[int | None, int]]]:
        """Return, for each text, the ids of the matching items, each with the smallest edit distance found."""
        texts = normalise(Texts.of(column))
        class_masks = self._gram_classes.take(_ngram_slots(texts, self._gram_bits))
        ngram_positions = np.flatnonzero(class_masks != 0)
        class_masks = class_masks[ngram_positions]
        candidates = []
        for size_class, index in self.classes.items():
            candidates += index.collisions(
                texts,
                index.windows(
                    texts, ngram_positions[class_masks & (1 << size_class) != 0]
                ),
            )

        leaks: list[dict] = [{} for _ in range(len(column))]
        for row, passage_id, start, end in self._regions(texts, candidates):
            passage = self._passages[passage_id]
            edits = substring_edit_distance(passage, texts.data[start:end])
            if edits <= self._max_edit_rate * len(passage):
                for item_id in self._item_ids[passage]:
                    leaks[row][item_id] = min(edits, leaks[row].get(item_id, edits))
        return [list(row_leaks.items()) for row_leaks in leaks]

    def _regions(
        self, texts: Texts, candidates: list[tuple[int, int]]
    ) -> list[list[int]]:
        """Return [row, passage id, start, end] for each region to verify, merging overlapping regions."""
        regions: list[list[int]] = []
        for passage_id, start in sorted(candidates):
            row = int(np.searchsorted(texts.bounds, start, "right")) - 1
            size = len(self._passages[passage_id])
            low = max(texts.bounds[row], start - size // 2)
            high = min(texts.bounds[row + 1], start + size + size // 2)
            if (
                regions
                and regions[-1][:2] == [row, passage_id]
                and low <= regions[-1][3]
            ):
                regions[-1][3] = high
            else:
                regions.append([row, passage_id, low, high])
        return regions


def _search_index(docs_df: DataFrame, index: BenchmarkIndex) -> Column:
    broadcast_index = share(docs_df.sparkSession, index)
    return apply_text_udf(
        docs_df, lambda column: broadcast_index.value.search(column), _LEAKS_SCHEMA
    )


def _leaks_by_shard(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    tolerance: MatchTolerance,
    shard_bytes: int,
) -> Iterator[Column]:
    """Yield one column per benchmark shard, holding the items of that shard found in each document."""
    items_df = (
        benchmark_df.select(F.col("item_id").cast("long"), "text")
        .filter("text IS NOT NULL")
        .distinct()
    )
    n_shards = max(
        1,
        math.ceil(
            (items_df.select(F.sum(F.octet_length("text"))).first()[0] or 0)
            / shard_bytes
        ),
    )
    for shard in range(n_shards):
        shard_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
        )
        yield _search_index(
            docs_df, BenchmarkIndex(list(map(tuple, shard_df.collect())), tolerance)
        )


def _with_leaks(
    docs_df: DataFrame,
    col_name: str,
    benchmark_df: DataFrame,
    tolerance: MatchTolerance,
    shard_bytes: int,
) -> DataFrame:
    leak_cols = _leaks_by_shard(docs_df, benchmark_df, tolerance, shard_bytes)
    result_df = docs_df.withColumn(col_name, next(leak_cols))
    for leak_col in leak_cols:
        result_df = materialize_columns(result_df, "leaks").withColumn(
            col_name, F.concat(col_name, leak_col)
        )
    return result_df.withColumn(col_name, F.sort_array(col_name))


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add a ``leaks`` column with the ``item_id`` and edit distance (``edits``) of each benchmark item in the full text.

    Both sides are compared as UTF-8 after :func:`normalise`. An exact copy that starts at a word boundary is always
    found. Items over 512 bytes are split into passages, and a match on any passage counts. Items under 16 bytes,
    including null and empty ones, are too short to indicate contamination and never match; nor do null or empty
    documents. Ids on either side may be null or duplicated. Other columns are preserved, but an existing ``leaks``
    column is overwritten.

    Documents are not shuffled. About ``shard_bytes`` of item text is indexed and broadcast at a time, so a larger
    benchmark requires one pass over the documents per shard.
    """
    return _with_leaks(docs_df, "leaks", benchmark_df, tolerance, shard_bytes)


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop documents in which :func:`find_leaks` finds a benchmark item, leaving the rest unchanged."""
    col_name = unique_column_name(docs_df, "leaks")
    return (
        _with_leaks(docs_df, col_name, benchmark_df, tolerance, shard_bytes)
        .filter(F.size(col_name) == 0)
        .drop(col_name)
    )
