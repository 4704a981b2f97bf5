from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridloom.llm.edits import (
    bounded_edit_distance,
    generate_walk_randomness,
    advance_walks,
    encode_walk_symbols,
    within_edit_bounds,
)
from gridloom.llm.fingerprints import (
    add_fingerprint,
    cluster_by_edit_distance,
    fingerprint_similarity,
    sample_walks,
    verified_edit_distance,
    with_edit_distance_clusters,
)
from tests.llm.made_up import (
    BLANK_TEXTS,
    assert_extra_columns_preserved,
    collect_by_id,
    make_documents_df,
    edit_distance,
    add_typos,
    prose,
    connected_component_labels,
)
from tests.support.costs import measured
from tests.support.made_up import make_df


def test_walk_emits_symbols_in_order_and_stops_at_end():
    symbols = np.append(encode_walk_symbols(np.arange(200)), np.uint32(0))
    position = np.zeros((1, 1), np.int64)
    emitted = [
        advance_walks(symbols, position, randomness).item()
        for randomness in generate_walk_randomness(0, 1, 600)
    ]
    assert list(dict.fromkeys(emitted)) == symbols.tolist()
    assert 340 < emitted.index(0) < 460


def test_fingerprint_is_independent_of_other_texts_in_batch():
    texts = ["", "a", prose(1, 3), prose(2, 2000), prose(3, 60)]
    assert (
        sample_walks(texts) == np.concatenate([sample_walks([text]) for text in texts])
    ).all()


def test_similarity_tracks_edited_fraction_and_edit_distance_is_verified(spark):
    text = prose(1, 2000)[:8000]
    unrelated = prose(2, 2000)[:8000]
    variants = [
        text,
        text[:4000] + text[4001:],
        text[:6000] + unrelated[:2000],
        text[:2000] + unrelated[:6000],
        unrelated,
        None,
    ]
    pairs_df = make_df(
        spark, "doc_id long, edited string", enumerate(variants)
    ).withColumn("text", F.lit(text))
    fingerprint_cols = F.col("fingerprint"), F.col("second")
    comparison_df = add_fingerprint(
        add_fingerprint(pairs_df), "edited", "second"
    ).select(
        "doc_id",
        fingerprint_similarity(*fingerprint_cols),
        verified_edit_distance([F.col("text"), F.col("edited")]),
    )
    _, similarities, distances = zip(*sorted(comparison_df.collect()))
    assert (
        similarities == pytest.approx([1, 1, 0.77, 0.31, 0.08, 0], abs=0.12)
        and similarities[0] == 1
    )
    assert distances == (0, 1, None, None, None, None)


def test_clusters_contain_only_near_duplicates(spark):
    originals = [prose(seed, 150) for seed in range(100)]
    edited = [
        add_typos(text, 1 + seed % 8, seed) for seed, text in enumerate(originals)
    ]
    over_threshold = [text + "x" * (len(text) * 8 // 92 + 1) for text in originals[:20]]
    edge_case_rows = [
        *enumerate(BLANK_TEXTS[:2], 500),
        (None, originals[0]),
        (0, originals[0]),
        (600, originals[1]),
    ]
    rows_by_id = collect_by_id(
        cluster_by_edit_distance(
            make_documents_df(
                spark,
                [*enumerate(originals + edited + over_threshold), *edge_case_rows],
            )
        )
    )
    assert all(
        rows_by_id[100 + doc_id].class_id in (doc_id, 100 + doc_id)
        for doc_id in range(100)
    )
    assert (
        sum(rows_by_id[100 + doc_id].class_id == doc_id for doc_id in range(100)) >= 90
    )
    assert all(
        rows_by_id[doc_id].class_id == doc_id
        for doc_id in [*range(100), *range(200, 220), 500, 501, None]
    )
    assert rows_by_id[600].class_id == 1


def test_edit_threshold_scales_with_text_length_regardless_of_edit_position(spark):
    # Synthetic data: copies with 8% filler inserted at the start, middle or end, or with scattered typos.
    originals = [prose(seed, 900)[:4600] for seed in range(4)]
    copies = [
        text[:offset] + "x" * 400 + text[offset:]
        for text, offset in zip(originals, [0, 2300, 4600])
    ]
    copies.append(
        "".join(
            char if offset % 100 else "x" for offset, char in enumerate(originals[3])
        )
    )
    pairs_df = make_df(spark, "one string, other string", zip(originals, copies))
    distances = pairs_df.select(
        verified_edit_distance([F.col("one"), F.col("other")])
    ).collect()
    assert [row[0] for row in distances] == [400, 400, 400, 46]
    rows_by_id = collect_by_id(
        cluster_by_edit_distance(
            make_documents_df(spark, enumerate(originals + copies))
        )
    )
    assert [rows_by_id[doc_id].class_id for doc_id in range(8)] == [0, 1, 2, 3] * 2


@pytest.mark.parametrize("seed", range(12))
def test_bounded_edit_distance_is_exact_up_to_bound(seed):
    # Synthetic data: a copy with typos and a prefix removed.
    text = prose(seed, 50)
    edited = add_typos(text, 5 + 4 * seed, seed)[seed % 3 * 40 :]
    distance = edit_distance(text, edited)
    for pair in [(text, edited), (edited, text)]:
        assert [
            bounded_edit_distance(*pair, bound)
            for bound in (distance - 1, distance, 5000)
        ] == [None, distance, distance]


@pytest.mark.parametrize("length", [0, 1, 64, 65, 200])
def test_within_edit_bounds_matches_exact_distances(length):
    # Synthetic data: copies with typos, copies truncated or extended at one end, and an unrelated text.
    full_text = prose(length, 60)
    text = full_text[:length]
    typo_variants = [add_typos(full_text, 9 * seed, seed)[:length] for seed in range(4)]
    candidates = [
        *typo_variants,
        text[70:],
        text + "😀" * 70,
        "x" * 70 + text,
        "",
        prose("other", 20),
    ]
    distances = np.array([edit_distance(text, candidate) for candidate in candidates])
    for bounds in (
        distances,
        np.maximum(distances - 1, 0),
        np.full(len(candidates), 10),
    ):
        assert (
            within_edit_bounds(text, candidates, bounds).tolist()
            == (distances <= bounds).tolist()
        )


def make_stub_fingerprints(docs_df, *band_exprs):
    """Add stub fingerprints with one band per SQL expression, independent of the text."""
    fingerprint_hex = F.concat(
        *(F.lpad(F.expr(f"hex({band})"), 8, "0") for band in band_exprs)
    )
    return docs_df.withColumns(
        {"fingerprint": fingerprint_hex, "backward_fingerprint": F.lit("")}
    )


def test_texts_that_share_a_band_but_differ_in_length_are_not_shuffled(spark):
    texts = [prose(seed, 10_000 + seed % 2 * 3000) for seed in range(20)]
    docs_df = make_df(spark, "doc_id long, text string", enumerate(texts))
    with measured(spark) as metrics:
        result_rows = with_edit_distance_clusters(
            docs_df, make_stub_fingerprints(docs_df, "doc_id div 2")
        ).collect()
    assert sorted(row.class_id for row in result_rows) == list(range(20))
    assert metrics.shuffled_bytes < sum(map(len, texts)) / 10


def test_clusters_match_brute_force_with_overlapping_multi_tile_buckets(spark):
    # Synthetic data: copies that are longer by exactly the bound, longer by more than the bound, or contain typos.
    originals = [prose(seed, 60)[:184] for seed in range(12)]
    texts = [
        text + "x" * pad_length for pad_length in (0, 16, 34) for text in originals
    ]
    texts += [add_typos(text, 10 + seed, seed) for seed, text in enumerate(originals)]
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(enumerate(texts), 2)
        if bounded_edit_distance(left, right, max(len(left), len(right)) * 8 // 100)
        is not None
    ]
    docs_df = make_df(spark, "doc_id long, text string", enumerate(texts))
    fingerprints_df = make_stub_fingerprints(
        docs_df, "doc_id % 2", "doc_id % 3", "doc_id % 4"
    )
    cluster_ids = {
        row.doc_id: row.class_id
        for row in with_edit_distance_clusters(
            docs_df, fingerprints_df, tile_bytes=8000
        ).collect()
    }
    assert len(edges) > 12 and cluster_ids == connected_component_labels(
        range(len(texts)), edges
    )


def test_fingerprints_null_empty_and_long_texts(spark):
    long_text = prose(0, 30_000)
    rows_by_id = collect_by_id(
        add_fingerprint(
            make_documents_df(
                spark,
                enumerate(
                    [None, "", long_text, long_text, long_text[:-20_000] + "z" * 20_000]
                ),
            )
        )
    )
    assert_extra_columns_preserved(list(rows_by_id.values()))
    fingerprints = [rows_by_id[doc_id].fingerprint for doc_id in range(5)]
    assert (
        fingerprints[0] == fingerprints[1] == "0" * 256
        and fingerprints[2] == fingerprints[3] != fingerprints[4]
    )


def test_empty_input(spark):
    assert cluster_by_edit_distance(make_documents_df(spark, [])).collect() == []
