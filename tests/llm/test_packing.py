import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from gridloom.llm import tokens
from gridloom.llm.packing import SumOfSquaresPacker, assemble_sequences, pack_documents
from gridloom.llm.text import Texts
from tests.llm.made_up import BLANK_TEXTS, make_documents_df, prose
from tests.support.frames import assert_rows, assert_same_frame

EDGE_CASE_TEXTS = [
    "It's <|endoftext|> HE'LL",
    "a ́é ΟΔΟΣ İ",
    "x\xa0y z\x1c\x85w",
    "語😀 12.5\0",
    "' s\n's",
]


def load_tokenizer(name=tokens.DEFAULT_VOCABULARY):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.mark.parametrize("name", [tokens.DEFAULT_VOCABULARY, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer_with_small_cache(name, monkeypatch):
    monkeypatch.setattr(tokens, "_SLOT_BITS", 4)
    monkeypatch.setattr(tokens, "_CACHED_IDS", 1000)
    tokenizer = load_tokenizer(name)
    encoder = tokens.Encoder(tokenizer.to_str())
    for seed in range(8):
        texts = [*EDGE_CASE_TEXTS, *BLANK_TEXTS, prose(seed, 200)]
        token_ids, offsets = encoder.encode(Texts.of(texts))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            chunk.tolist() for chunk in np.split(token_ids, offsets[1:-1])
        ] == expected


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(fill_levels):
        return sum(
            count**2
            for level, count in Counter(fill_levels.values()).items()
            if level < 20
        )

    rng, packer, fill_levels = random.Random(0), SumOfSquaresPacker(20), {}
    for size in rng.choices(range(1, 21), k=300):
        candidates = [
            {**fill_levels, bin_id: fill_levels.get(bin_id, 0) + size}
            for bin_id in range(len(fill_levels) + 1)
        ]
        bin_id, offset = packer.place(size)
        assert offset == fill_levels.get(bin_id, 0) <= 20 - size
        fill_levels = candidates[bin_id]
        assert sum_of_squares(fill_levels) == min(
            sum_of_squares(candidate)
            for candidate in candidates
            if max(candidate.values()) <= 20
        )
    with pytest.raises(ValueError, match="does not go"):
        packer.place(21)


def first_fit_decreasing(sizes, capacity):
    """Return the number of sequences used by offline first-fit-decreasing bin packing."""
    fill_levels = [0] * len(sizes)
    for size in sorted(sizes, reverse=True):
        fill_levels[
            next(
                bin_id
                for bin_id, level in enumerate(fill_levels)
                if level + size <= capacity
            )
        ] += size
    return np.count_nonzero(fill_levels)


def test_documents_round_trip_through_packing_including_edge_cases(spark):
    rng = random.Random(0)
    tokenizer = load_tokenizer()
    texts = [
        *EDGE_CASE_TEXTS,
        *BLANK_TEXTS,
        prose(0, 40_000),
        *(prose(seed, rng.randrange(80)) for seed in range(800)),
    ]
    rows = [*enumerate(texts), (None, "no id")]
    packed_df = pack_documents(make_documents_df(spark, rows), 200)
    assert_same_frame(
        pack_documents(make_documents_df(spark, rows[::-1], 2), 200), packed_df
    )

    sequences = assemble_sequences(packed_df, 200, pad_id=7).collect()
    pieces_by_doc = defaultdict(dict)
    for sequence in sequences:
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        ends = np.cumsum([piece.length for piece in sequence.pieces]).tolist()
        assert [piece.offset for piece in sequence.pieces] == [0, *ends[:-1]] and ends[
            -1
        ] == sequence.n_tokens
        assert (
            token_ids[ends[-1] :]
            == [7] * (0 if ends[-1].bit_count() == 1 else 200 - ends[-1])
            and len(token_ids) <= 200
        )
        for piece in sequence.pieces:
            pieces_by_doc[piece.doc_id][piece.start] = token_ids[
                piece.offset : piece.offset + piece.length
            ]
    for doc_id, text in rows:
        reconstructed = [
            token
            for _, chunk in sorted(pieces_by_doc[doc_id].items())
            for token in chunk
        ]
        assert reconstructed == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            2,
        ]
    lengths = [piece.length for sequence in sequences for piece in sequence.pieces]
    assert len(sequences) <= 1.02 * first_fit_decreasing(lengths, 200)


def test_duplicate_rows_are_packed_separately(spark):
    packed_df = pack_documents(make_documents_df(spark, [(1, None)] * 3)).select(
        "doc_id", "length", "sequence_id", "offset"
    )
    assert_rows(packed_df, [(1, 1, 0, offset) for offset in range(3)])


def test_empty_input(spark):
    assert (
        assemble_sequences(pack_documents(make_documents_df(spark, []))).collect() == []
    )
