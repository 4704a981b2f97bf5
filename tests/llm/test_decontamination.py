import random

import pytest

from gridloom.llm.decontamination import (
    BenchmarkIndex,
    MatchTolerance,
    drop_contaminated,
    find_leaks,
    normalise,
)
from gridloom.llm.text import Texts
from tests.llm.made_up import (
    BLANK_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    edit_distance,
    add_typos,
    prose,
)
from tests.support.made_up import make_df

BENCHMARK_SCHEMA = "item_id long, text string"
BENCHMARK_ITEMS = [
    (item_id, prose(f"item {item_id}", 6 + item_id % 60)) for item_id in range(240)
]


@pytest.fixture(scope="module")
def index():
    return BenchmarkIndex(BENCHMARK_ITEMS)


def amid_prose(passage, seed=0):
    return f"{prose(seed, seed % 40)} {passage} {prose(-seed - 1, seed % 7)}".strip()


def test_exact_matches_are_found_regardless_of_case_and_punctuation(index):
    texts = [
        amid_prose(text.replace(" ", ",\n ", 3).replace("o", "O"), item_id)
        for item_id, text in BENCHMARK_ITEMS
    ]
    assert index.search(texts) == [[(item_id, 0)] for item_id, _ in BENCHMARK_ITEMS]


def test_fuzzy_matches_meet_recall_target_with_exact_edit_distance(index):
    texts = [
        amid_prose(add_typos(text, int(len(text) * 0.05), item_id), item_id)
        for item_id, text in BENCHMARK_ITEMS
    ]
    matches = index.search(texts)
    assert sum(map(bool, matches)) >= 0.9 * len(BENCHMARK_ITEMS)
    for (item_id, item_text), text, leaks in list(zip(BENCHMARK_ITEMS, texts, matches))[
        ::12
    ]:
        normalised = normalise(Texts.of([item_text, text]))
        assert leaks in (
            [],
            [
                (
                    item_id,
                    edit_distance(normalised.at(0), normalised.at(1), anywhere=True),
                )
            ],
        )


def test_clean_texts_fragments_and_shuffled_items_are_not_flagged(index):
    rng = random.Random(0)
    long_items = [text.split() for _, text in BENCHMARK_ITEMS if len(text) > 200]
    halves = [" ".join(tokens[: len(tokens) // 2]) for tokens in long_items]
    shuffled = [" ".join(rng.sample(tokens, len(tokens))) for tokens in long_items]
    assert not any(
        index.search(
            [
                *map(amid_prose, halves + shuffled),
                *(prose(seed, 500) for seed in range(200)),
            ]
        )
    )


def test_higher_recall_requires_more_walks():
    low_recall_classes, high_recall_classes = (
        BenchmarkIndex(
            BENCHMARK_ITEMS[30:32], MatchTolerance(recall=recall)
        ).classes.values()
        for recall in (0.5, 0.99)
    )
    assert sum(item_class.walks for item_class in low_recall_classes) < sum(
        item_class.walks for item_class in high_recall_classes
    )


@pytest.mark.parametrize("shard_bytes", [600, 1 << 20])
def test_handles_edge_cases_in_documents_and_benchmark(spark, shard_bytes):
    plain_text = BENCHMARK_ITEMS[20][1]
    long_text = prose("essay", 250)
    cjk_text = "".join(map(chr, range(0x4E00, 0x4E30)))
    items = [
        (1, plain_text),
        (1, plain_text),
        (2, plain_text),
        (None, long_text),
        (4, cjk_text),
        (5, "yes"),
        (6, None),
        (7, "?!"),
    ]
    rows = [
        *enumerate([*BLANK_TEXTS, "yes ?!"]),
        (10, f"{prose(0, 300_000)} {plain_text}"),
        (11, long_text[500:]),
        *[(None, f"語語{cjk_text}語")] * 2,
        (12, f"runinto{plain_text}andon"),
    ]
    docs = make_documents_df(spark, rows)
    benchmark = make_df(spark, BENCHMARK_SCHEMA, items)
    actual = find_leaks(docs, benchmark, shard_bytes=shard_bytes).collect()
    assert_extra_columns_preserved(actual)
    expected = {10: [1, 2], 11: [None], None: [4], 12: [1, 2]}
    assert len(actual) == len(rows)
    assert all(
        [leak.item_id for leak in row.leaks] == expected.get(row.doc_id, [])
        for row in actual
    )
    clean_df = drop_contaminated(docs, benchmark, shard_bytes=shard_bytes)
    assert clean_df.columns == docs.columns and sorted(
        row.doc_id for row in clean_df.collect()
    ) == [0, 1, 2, 3]


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_leaks(
            make_documents_df(spark, []),
            make_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS[:1]),
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, prose(0, 9))]),
            make_df(spark, BENCHMARK_SCHEMA, []),
        ).count()
        == 1
    )
