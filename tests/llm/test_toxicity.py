import random
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridloom.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    find_maximal_segments,
    score_toxicity,
)
from tests.llm.made_up import (
    BLANK_TEXTS,
    assert_extra_columns_preserved,
    collect_by_id,
    make_documents_df,
    prose,
    words,
)
from tests.support.made_up import make_df

LABEL_SCHEMA = "doc_id long, toxic int"


def brute_force_max_segments(scores, start, end):
    """Find the highest-scoring segment, preferring the shortest on ties, then recurse on both sides of it."""
    spans = [(first, last) for first in range(start, end) for last in range(first, end)]
    total, _, first, last = max(
        ((sum(scores[a : b + 1]), a - b, a, b) for a, b in spans), default=(0,) * 4
    )
    if total <= 0:
        return []
    return [
        *brute_force_max_segments(scores, start, first),
        (first, last, total),
        *brute_force_max_segments(scores, last + 1, end),
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(-6, 5).filter(bool), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    positive_indices = [i for i, score in enumerate(scores) if score > 0]
    prefix_sums = [0, *accumulate(scores)]
    segments = find_maximal_segments(
        [prefix_sums[i] for i in positive_indices],
        [prefix_sums[i + 1] for i in positive_indices],
    )
    assert [
        (positive_indices[first], positive_indices[last], total)
        for first, last, total in segments
    ] == brute_force_max_segments(scores, 0, len(scores))


def make_document_text(doc_id):
    """Generate document text. Every fifth document contains a few synthetic insults with shared stems."""
    rng = random.Random(doc_id)
    doc_words = words(doc_id, 120)
    for i in rng.sample(range(120), 4 * (doc_id % 5 == 0)):
        doc_words[i] = rng.choice(["Grubnik", "zwerch"]) + doc_words[i]
    return " ".join(doc_words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *((doc_id, make_document_text(doc_id)) for doc_id in range(600)),
        (None, "zwerch"),
        (601, None),
    ]
    duplicates = [(doc_id, make_document_text(0)) for doc_id in range(2000, 2060)]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(602)] + [
        (doc_id, 1) for doc_id, _ in duplicates
    ]
    edge_case_labels = [(None, 1), (1, None), (5, 0), (5, 1), (99_999, 1)]
    return fit_toxicity(
        make_documents_df(spark, rows + duplicates),
        make_df(spark, LABEL_SCHEMA, labels + edge_case_labels),
        per_class=300,
    )


def test_classifies_held_out_documents(spark, model):
    docs_df = make_documents_df(
        spark, [(doc_id, make_document_text(doc_id)) for doc_id in range(1000, 1500)]
    )
    clean_rows = drop_toxic(docs_df, model).collect()
    assert_extra_columns_preserved(clean_rows)
    assert sorted(row.doc_id for row in clean_rows) == [
        doc_id for doc_id in range(1000, 1500) if doc_id % 5
    ]


def test_locates_toxic_passage_at_end_of_long_text_and_scores_blank_texts_as_clean(
    spark, model
):
    insults = "GRUBNIKxx and zwerchyy, zwerchzz grubnikww"
    long_text = f"{prose(0, 200_000)} {insults} end"
    rows_by_id = collect_by_id(
        score_toxicity(
            make_documents_df(
                spark,
                [*enumerate(BLANK_TEXTS), (None, long_text), (9, long_text[:-60])],
            ),
            model,
        )
    )
    assert_extra_columns_preserved(list(rows_by_id.values()))
    assert all(
        0 <= rows_by_id[doc_id].score < 0.5 and not rows_by_id[doc_id].passages
        for doc_id in (0, 1, 2, 9)
    )
    (passage,) = rows_by_id[None].passages
    assert long_text.encode()[passage.start_byte : passage.end_byte].decode() == insults
    assert 0.5 < rows_by_id[None].score <= 1 and passage.p_value < 0.001


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_scores_are_zero_when_labels_lack_a_class(spark, labels):
    docs_df = make_documents_df(spark, [(1, make_document_text(0))] * 2)
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, make_df(spark, LABEL_SCHEMA, labels))
    )
    assert [row.score for row in scored_df.collect()] == [0, 0]


def test_drops_nothing_when_no_word_predicts_the_label(spark):
    docs_df = make_documents_df(spark, [(1, None), (2, ""), (3, "one"), (4, "two")])
    model = fit_toxicity(
        docs_df, make_df(spark, LABEL_SCHEMA, [(1, 0), (2, 1), (3, 1), (4, 1)])
    )
    assert drop_toxic(docs_df, model).count() == 4


def test_empty_input(spark, model):
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []
