import random
from itertools import combinations

import numpy as np
import pytest

from gridloom.llm import linking
from gridloom.llm.arrays import random_uint64
from gridloom.llm.minhash import (
    CirculantHasher,
    Resemblance,
    drop_near_duplicates,
    cluster_by_jaccard,
)
from tests.llm.made_up import (
    BLANK_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    prose,
    connected_component_labels,
    split_tokens,
    replace_words,
    words,
)
from tests.support.frames import assert_rows

SIMILARITY_RULE = Resemblance(percent=85)


def brute_force_clusters(rows):
    def get_shingles(tokens):
        return (
            {
                tuple(tokens[start : start + 5])
                for start in range(max(1, len(tokens) - 4))
            }
            if tokens
            else set()
        )

    shingle_sets = [(doc_id, get_shingles(split_tokens(text))) for doc_id, text in rows]
    sets_with_id = [
        (doc_id, shingles) for doc_id, shingles in shingle_sets if doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(sets_with_id, 2)
        if x and 100 * len(x & y) >= 85 * len(x | y)
    ]
    cluster_ids = connected_component_labels(
        [doc_id for doc_id, _ in sets_with_id], edges
    )
    return [
        (
            doc_id,
            len(shingles),
            cluster_ids.get(doc_id),
            cluster_ids.get(doc_id) == doc_id,
        )
        for doc_id, shingles in shingle_sets
    ]


def test_signatures_use_two_permutations_and_estimate_jaccard_similarity():
    hasher = CirculantHasher(SIMILARITY_RULE)
    hashes = random_uint64(0, 1500)
    second_permutation = hasher.ranks[:, 0]
    assert all(
        (np.sort(permutation) == np.arange(1 << SIMILARITY_RULE.universe_bits)).all()
        for permutation in (hasher.scatter, second_permutation)
    )
    positions = hasher.scatter[hashes >> np.uint64(64 - SIMILARITY_RULE.universe_bits)]
    assert all(
        hasher.signature(hashes)[shift]
        == np.roll(second_permutation, -shift)[positions].min()
        for shift in (0, 1, 191)
    )
    matches = hasher.signature(hashes[:1200]) == hasher.signature(hashes[300:])
    assert matches.mean() == pytest.approx(0.6, abs=0.1)


def test_clusters_match_brute_force_across_tiles_including_edge_cases(spark):
    rng = random.Random(0)
    base_text = prose("family", 150)
    chain_words = words("chain", 400)
    long_text = prose("long", 100_000)
    variants = [
        replace_words(base_text, rng.sample(range(150), seed % 4), seed)
        for seed in range(120)
    ]
    chain = [" ".join(chain_words[start : start + 104]) for start in range(0, 200, 6)]
    boilerplate = [
        f"{prose('passage', 100)} {prose(seed, seed // 3)}" for seed in range(60)
    ]
    at_threshold = [" ".join(words("edge", 104)[:count]) for count in (104, 89, 76)]
    short_texts = [
        "One two",
        "one\tTWO ",
        "one two three",
        "É",
        "é",
        "a a a a a",
        "a a a a a a a",
    ]
    texts = [
        *variants,
        *chain,
        *boilerplate,
        *at_threshold,
        *short_texts,
        *BLANK_TEXTS * 2,
        long_text,
        long_text + " more",
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [
        rows[0],
        (None, base_text),
        (None, base_text),
        (900, prose("x", 50)),
        (900, prose("y", 50)),
        (901, prose("y", 51)),
    ]
    assert_rows(
        cluster_by_jaccard(
            make_documents_df(spark, rows), SIMILARITY_RULE, tile_bytes=40_000
        ),
        brute_force_clusters(rows),
    )


def test_work_is_linear_for_large_clusters_and_shared_boilerplate(spark, monkeypatch):
    replicated_row_counts = []
    original_meet = linking._meet

    def meet_spy(tile_assignments_df, *args):
        replicated_row_counts.append(
            tile_assignments_df.selectExpr(
                "sum(if(tile < n_visiting, n_tiles - 1, n_visiting))"
            ).first()[0]
            or 0
        )
        return original_meet(tile_assignments_df, *args)

    monkeypatch.setattr(linking, "_meet", meet_spy)
    base_text = prose("family", 150)
    near_duplicates = [
        replace_words(base_text, [seed % 150], seed) for seed in range(1500)
    ]
    below_threshold = [
        replace_words(base_text, range(seed % 20, 150, 40), seed)
        for seed in range(1500, 1800)
    ]
    boilerplate = [f"{prose('passage', 100)} {prose(seed, 25)}" for seed in range(1200)]
    clusters_df = cluster_by_jaccard(
        make_documents_df(
            spark, enumerate([*below_threshold, *near_duplicates, *boilerplate])
        ),
        SIMILARITY_RULE,
        tile_bytes=100_000,
    )
    assert clusters_df.filter("kept").count() == len(below_threshold) + 1 + len(
        boilerplate
    )
    assert sum(replicated_row_counts) < 2.5 * 3000


def test_keeps_one_unmodified_document_per_cluster(spark):
    text = prose(0, 100)
    rows = [
        (5, text),
        (2, replace_words(text, [10, 50])),
        (2, replace_words(text, [10, 50])),
        (7, None),
    ]
    deduplicated_rows = drop_near_duplicates(
        make_documents_df(spark, [*rows, (8, None), (None, text)])
    ).collect()
    assert_extra_columns_preserved(deduplicated_rows)
    assert sorted(str(row.doc_id) for row in deduplicated_rows) == [
        "2",
        "7",
        "8",
        "None",
    ]


def test_empty_input(spark):
    assert cluster_by_jaccard(make_documents_df(spark, [])).collect() == []
