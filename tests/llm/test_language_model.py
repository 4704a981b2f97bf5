import math
import random
from collections import Counter
from itertools import batched

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridloom.llm.context_mixing import (
    CONTEXT_BYTES,
    N_COUNTERS,
    N_STATISTICS,
    Mixer,
    PieceShard,
    count_bits,
)
from gridloom.llm.language_model import _Pieces, score_documents
from gridloom.llm.text import Texts
from tests.llm.made_up import (
    BLANK_TEXTS,
    collect_by_id,
    make_documents_df,
    prose,
    split_tokens,
)
from tests.support.frames import assert_rows

HELD_OUT_ID = 1000


def make_phrase_text(seed, n_phrases=30):
    """Generate text from a fixed set of phrases, so that word order is predictable."""
    return " ".join(
        prose(phrase_seed, 4)
        for phrase_seed in random.Random(seed).choices(range(25), k=n_phrases)
    )


def extract_pieces(*texts):
    pieces = _Pieces.of(texts)
    return [
        pieces.spelled.data[start : start + length]
        for start, length in zip(pieces.starts, pieces.lengths)
    ]


TRAINING_PIECE_COUNTS = Counter(extract_pieces(make_phrase_text(0, 400)))


def build_counters_and_shards(extra_pieces=(), per_shard=10_000):
    """Return the shared counters and the shards holding the training pieces plus ``extra_pieces``."""
    sorted_pieces = sorted({*TRAINING_PIECE_COUNTS, *extra_pieces})
    counters = np.zeros(N_COUNTERS, np.float32)
    shards = [
        PieceShard(
            Texts.of(batch), np.array([TRAINING_PIECE_COUNTS[piece] for piece in batch])
        )
        for batch in batched(sorted_pieces, per_shard)
    ]
    for shard in shards:
        count_bits(counters, shard)
    return counters, shards


def compute_piece_costs(mixer, pieces, per_shard=10_000):
    counters, shards = build_counters_and_shards(pieces, per_shard)
    bits_by_piece = {
        shard.pieces.at(row): bits
        for shard in shards
        for row, bits in enumerate(mixer.bits(counters, shard))
    }
    return np.array([bits_by_piece[piece] for piece in pieces])


@pytest.fixture(scope="module")
def mixer():
    (counters, (shard,)), model = build_counters_and_shards(), Mixer()
    for _ in range(3):
        statistics = np.zeros(N_STATISTICS)
        model.add_errors(statistics, counters, shard, shard.counts)
        model.learn(statistics)
    return model


@pytest.mark.parametrize(
    "context",
    [
        b"\n\n ",
        b"en ",
        b" ka",
        b" \xff\0",
        *(piece[:-1] for piece in list(TRAINING_PIECE_COUNTS)[:3]),
    ],
)
def test_next_byte_probabilities_sum_to_one(mixer, context):
    context_bits, *bits = compute_piece_costs(
        mixer,
        [context, *(context + bytes([byte]) for byte in range(256))],
        per_shard=100,
    )
    assert (2 ** (context_bits - np.array(bits))).sum() == pytest.approx(1, abs=1e-5)


def test_pieces_encode_each_byte_once_using_only_preceding_context():
    text = f"a b, {make_phrase_text(1)} é 12 ab"
    pieces, words = extract_pieces(text), text.split()
    assert (
        b"".join(piece[CONTEXT_BYTES:] for piece in pieces)
        == f"{text} \n".encode().lower()
    )
    assert extract_pieces("of it", text) == [*extract_pieces("of it"), *pieces]
    for n_words in range(len(words)):
        *prefix_pieces, end_piece = extract_pieces(" ".join(words[:n_words]))
        assert (
            prefix_pieces == pieces[: len(prefix_pieces)]
            and end_piece[:CONTEXT_BYTES] == pieces[len(prefix_pieces)][:CONTEXT_BYTES]
        )


def test_training_reduces_encoding_cost(mixer):
    pieces = extract_pieces(f"a b {make_phrase_text(1)} ab")
    assert (
        compute_piece_costs(mixer, pieces).sum()
        < 0.9 * compute_piece_costs(Mixer(), pieces).sum()
    )


@pytest.mark.parametrize("per_shard", [1, 7, 10_000])
def test_prefix_counts_match_brute_force_for_any_shard_size(per_shard):
    def get_prefix_bit_pairs(piece):
        bits = "".join(f"{byte:08b}" for byte in piece)
        return [(bits[:i], int(bits[i])) for i in range(8 * CONTEXT_BYTES, len(bits))]

    expected = Counter(
        pair
        for piece in TRAINING_PIECE_COUNTS.elements()
        for pair in get_prefix_bit_pairs(piece)
    )
    counters, shards = build_counters_and_shards(
        extract_pieces(f"a {prose(99, 30)}"), per_shard
    )
    batch_counts = (
        list(shard.seen(counters, batch))
        for shard in shards
        for batch in shard.steps(shard.path)
    )
    actual = [
        pair for *_, prefix_counts in batch_counts for pair in zip(*prefix_counts)
    ]
    queried_pairs = [
        pair
        for shard in shards
        for row in range(len(shard.counts))
        for pair in get_prefix_bit_pairs(shard.pieces.at(row))
    ]
    overcount = np.array(actual) - [
        (expected[prefix, bit], expected[prefix, 1 - bit])
        for prefix, bit in queried_pairs
    ]
    # Prefixes at shard boundaries are stored in hashed counters, so a few collisions are possible.
    assert overcount.min() == 0 and (overcount > 0).mean() <= (
        0.005 if len(shards) > 1 else 0
    )


TRAINING_ROWS = [
    *((doc_id, make_phrase_text(doc_id)) for doc_id in range(150)),
    (0, make_phrase_text(0)),
    (200, None),
    (201, "A é É\xa0a"),
]
SHUFFLED_TEXT = " ".join(
    random.Random(0).sample(make_phrase_text(HELD_OUT_ID).split(), 120)
)
# The gibberish and the very long word are synthetic test data.
EVAL_TEXTS = [
    make_phrase_text(HELD_OUT_ID),
    SHUFFLED_TEXT,
    "qx7#k zz$9 w@@f",
    *BLANK_TEXTS,
    prose(0, 100_000),
    "k" * 50_000,
]
ROWS = [*TRAINING_ROWS, *enumerate(EVAL_TEXTS, HELD_OUT_ID), (None, "no id")]


@pytest.fixture(scope="module")
def scored(spark):
    return score_documents(
        make_documents_df(spark, ROWS), F.col("doc_id") < HELD_OUT_ID, common_pieces=150
    )


def test_unigram_stats_match_brute_force_including_edge_cases(scored):
    counts = Counter(
        token for _, text in TRAINING_ROWS for token in [*split_tokens(text), None]
    )
    total = counts.total()

    def compute_unigram_stats(tokens):
        unigram_log10 = math.fsum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in tokens
        )
        return (
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            unigram_log10,
        )

    expected = [
        (doc_id, *compute_unigram_stats([*split_tokens(text), None]))
        for doc_id, text in ROWS
    ]
    assert_rows(
        scored.select("doc_id", "n_tokens", "n_known", "train_tokens", "unigram_log10"),
        expected,
    )


def test_held_out_text_scores_better_than_unigram_baseline_shuffled_text_and_gibberish(
    scored,
):
    rows_by_id = collect_by_id(scored)
    fluent, shuffled, gibberish = (
        rows_by_id[HELD_OUT_ID + offset] for offset in range(3)
    )
    assert (
        fluent.bits_per_byte < 1 < shuffled.bits_per_byte < 6 < gibberish.bits_per_byte
    )
    assert fluent.unigram_log10 < fluent.log10_probability < 0
    assert (
        fluent.n_bytes == len(EVAL_TEXTS[0].encode()) + 2
        and not rows_by_id[None].trained_on
    )
    assert len({rows_by_id[HELD_OUT_ID + offset].bits for offset in (3, 4, 5)}) == 1


def test_scores_are_independent_of_held_out_texts_partitioning_and_broadcast(
    spark, scored
):
    subset_by_id = collect_by_id(
        score_documents(
            make_documents_df(spark, ROWS[: len(TRAINING_ROWS) + 3], 1),
            F.col("doc_id") < HELD_OUT_ID,
        )
    )
    baseline_by_id = collect_by_id(scored)
    assert all(
        row.bits == pytest.approx(baseline_by_id[doc_id].bits, rel=1e-3)
        for doc_id, row in subset_by_id.items()
    )


def test_untrained_model_uses_eight_bits_per_byte(spark):
    row = score_documents(
        make_documents_df(spark, [(1, "some text")]), F.lit(False)
    ).first()
    assert (row.bits_per_byte, row.n_known, row.train_tokens) == (
        pytest.approx(8),
        0,
        0,
    )


def test_empty_input(spark):
    assert score_documents(make_documents_df(spark, [])).collect() == []
