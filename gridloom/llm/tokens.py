"""Batch encoding of texts to token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
from functools import cached_property
from itertools import chain

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from gridloom.llm.arrays import lengths_to_offsets, concat_ranges
from gridloom.llm.frames import share
from gridloom.llm.text import Texts, Words
from gridloom.storage import read_file

DEFAULT_VOCABULARY = "word_bpe_49k.json"
_SLOT_BITS = 22
_CACHED_IDS = 10 << 20
_ENCODE_BATCH_SIZE = 512
_WHITESPACE_PROBE = " It's  a\ttest,\n\nNo. 42 été\r\n"


class Encoder:
    """Encodes texts without special tokens.

    If the tokenizer discards whitespace, a text's ids are the concatenation of its words' ids. In that case each
    distinct word is tokenized once and stored in a fixed-size cache keyed by its 64-bit hash. Otherwise, texts are
    tokenized whole.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._slots: np.ndarray | None = None
        self._ids, self._used = np.empty(0, "<u4"), 0

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _goes_by_words(self) -> bool:
        probe = _WHITESPACE_PROBE.encode()
        return np.array_equal(
            self._tokenize([probe])[0], self._tokenize(probe.split())[0]
        )

    def _tokenize(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        parts, lengths = [np.empty(0, "<u4")], []
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = [
                text.decode(errors="replace")
                for text in texts[start : start + _ENCODE_BATCH_SIZE]
            ]
            ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            lengths += map(len, ids)
            parts.append(np.fromiter(chain.from_iterable(ids), "<u4"))
        return np.concatenate(parts), lengths_to_offsets(np.array(lengths, np.int64))

    def _look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the cache offset and length of each word's ids, tokenizing cache misses. A full cache is reset."""
        if self._slots is None or self._used > _CACHED_IDS:
            self._slots, self._used = (
                np.zeros(
                    1 << _SLOT_BITS, [("hash", "u8"), ("start", "i4"), ("length", "i4")]
                ),
                0,
            )
        hashes = words.hashes()
        shift = np.uint64(64 - _SLOT_BITS)
        entries = self._slots.take((hashes >> shift).view(np.int64))
        misses = np.flatnonzero(entries["hash"] != hashes)
        new_hashes, first_idx, inverse_idx = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        spans = zip(
            words.starts[misses[first_idx]].tolist(),
            words.ends[misses[first_idx]].tolist(),
        )
        ids, bounds = self._tokenize(
            [words.texts.data[start:end] for start, end in spans]
        )

        new_entries = np.rec.fromarrays(
            [new_hashes, self._used + bounds[:-1], np.diff(bounds)], self._slots.dtype
        )
        if self._used + len(ids) > len(self._ids):
            cached_ids, self._ids = self._ids[: self._used], np.empty(
                2 * _CACHED_IDS + len(ids), "<u4"
            )
            self._ids[: self._used] = cached_ids
        self._ids[self._used : self._used + len(ids)] = ids
        self._used += len(ids)
        self._slots[new_hashes >> shift], entries[misses] = (
            new_entries,
            new_entries[inverse_idx],
        )
        return entries["start"], entries["length"]

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids as little-endian uint32 values, and their per-text offsets."""
        if not self._goes_by_words:
            return self._tokenize(
                [texts.at(row) for row in range(len(texts.bounds) - 1)]
            )
        words = texts.words()
        starts, lengths = self._look_up(words)
        return (
            self._ids.take(concat_ranges(starts, lengths)),
            lengths_to_offsets(lengths)[words.bounds],
        )


def broadcast_encoder(spark: SparkSession, vocabulary: str | None = None) -> Broadcast:
    """Broadcast an :class:`Encoder`. If no path is given, load the default vocabulary from ``TOKENIZER_DIR``."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    return share(spark, Encoder(read_file(path).decode()))
