import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridloom.llm.arrays import KeyIndex, random_uint64, segment_sums
from gridloom.llm.components import connected_components
from gridloom.llm.edits import bounded_edit_distance, substring_edit_distance
from gridloom.llm.frames import id_range_index, salted_join
from gridloom.llm.text import Texts, hash_runs
from tests.llm.made_up import edit_distance, connected_component_labels
from tests.support.frames import assert_rows, assert_same_frame
from tests.support.made_up import make_df

HYPOTHESIS_SETTINGS = settings(deadline=None, max_examples=200)


@HYPOTHESIS_SETTINGS
@given(st.lists(st.none() | st.text("aaaaabé語\0 \n\x0b\x1c", max_size=40), max_size=6))
def test_words_match_whitespace_split_and_hash_without_collisions(texts):
    words = Texts.of(pa.array(["sliced off", *texts])[1:]).words()
    expected = [(text or "").encode().split() for text in texts]
    tokens = [
        words.texts.data[start:end] for start, end in zip(words.starts, words.ends)
    ]
    assert tokens == sum(expected, []) and words.counts().tolist() == list(
        map(len, expected)
    )
    assert (
        len(set(zip(tokens, words.hashes())))
        == len(set(tokens))
        == len(set(words.hashes()))
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(0, 1), min_size=1, max_size=40))
def test_run_hashes_match_iff_runs_are_equal(symbols):
    starts, ends = np.triu_indices(len(symbols) + 1, 1)
    hashes = hash_runs(random_uint64(0, 2)[symbols], starts, ends)
    runs = [tuple(symbols[start:end]) for start, end in zip(starts, ends)]
    assert len(set(zip(runs, hashes))) == len(set(runs)) == len(set(hashes))


def test_key_index_returns_position_or_minus_one():
    keys = np.append(random_uint64(1, 100_000), np.array([0, 1, 2**64 - 1], np.uint64))
    index = KeyIndex(keys)
    assert (index.find(keys) == np.arange(len(keys))).all()
    assert (index.find(random_uint64(2, 100_000)) == -1).all()
    assert (KeyIndex(keys[:0]).find(keys) == -1).all()


def test_empty_segments_sum_to_zero():
    assert segment_sums(np.array([1, 2, 4]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        4,
        0,
    ]


@HYPOTHESIS_SETTINGS
@given(st.text("ab語", max_size=40), st.text("ab語", max_size=40), st.integers(0, 12))
def test_bounded_edit_distance_matches_reference(left, right, bound):
    expected = edit_distance(left, right)
    assert bounded_edit_distance(left, right, bound) == (
        expected if expected <= bound else None
    )
    assert (
        bounded_edit_distance("x" * 99 + left, "x" * 99 + right, expected) == expected
    )


@HYPOTHESIS_SETTINGS
@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=100))
def test_substring_edit_distance_matches_reference(pattern, text):
    assert substring_edit_distance(pattern.encode(), text.encode()) == edit_distance(
        pattern, text, anywhere=True
    )


def test_salted_join_spreads_skewed_key_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 12)
    skewed_df = spark.range(24_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    lookup_df = spark.range(0, 24_000, 3).selectExpr("id AS key", "-id AS value")
    joined_df = salted_join(skewed_df, lookup_df, ["key"], "id", "left")
    assert_same_frame(joined_df, skewed_df.join(lookup_df, "key", "left"))
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 4000
    )


def test_id_range_index_buckets_ids_by_boundaries(spark):
    ids_df = make_df(spark, "doc_id long", [(-9,), (3,), (4,), (7,), (8,), (None,)])
    assert_rows(
        ids_df.select("doc_id", id_range_index([3, 5, 8])),
        [(-9, 0), (3, 1), (4, 1), (7, 2), (8, 3), (None, 3)],
    )
    assert_rows(ids_df.select(id_range_index([])).distinct(), [(0,)])


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(-20, 20), 40)
    random_edges = [
        (rng.randrange(1000, 1080), rng.randrange(1000, 1080)) for _ in range(50)
    ]
    edges = [
        *zip(chain, chain[1:]),
        *((700, leaf) for leaf in range(100, 600)),
        *random_edges,
        *random_edges,
        (5000, 5000),
    ]
    expected = connected_component_labels(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(make_df(spark, "doc_id long, other long", edges))
    assert_rows(actual, [pair for pair in expected.items() if pair[0] != pair[1]])
