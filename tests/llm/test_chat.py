"""Tests for chat formatting. All conversations are synthetic."""

from hypothesis import given, settings
from hypothesis import strategies as st

from gridloom.llm.chat import (
    TranscriptBuilder,
    escape,
    format_conversations,
    parse_turns,
    unescape,
    with_text_parts,
)
from tests.llm.made_up import prose
from tests.support.made_up import make_df

CONTROL_TOKENS = [
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "[SYS]",
    "[/SYS]",
    "[ROLE]",
    "[/ROLE]",
    "[/TURN]",
    "<image>",
]
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*CONTROL_TOKENS, *"<[\\/\n😀", "s>", "INST]"]), max_size=8
).map("".join)
PLAIN_TEXT_SCHEMA = "conv_id long, turn long, role string, text string"
TYPED_PARTS_SCHEMA = (
    "conv_id long, turn long, role string, "
    "parts array<struct<type string, text string, uri string, width int, height int, seconds double, pages int>>"
)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXT,
            st.lists(ADVERSARIAL_TEXT, max_size=3),
        )
    )
)
def test_turns_round_trip_and_loss_spans_cover_only_assistant_text(turns):
    transcript = TranscriptBuilder()
    expected = [(role, "".join(texts)) for role, texts in turns]
    for role, texts in turns:
        transcript.add_turn(
            role, [{"type": "text", "text": text, "uri": None} for text in texts]
        )
    formatted = "".join(transcript.chunks)
    assert list(parse_turns(formatted)) == expected
    loss_texts = [
        unescape(formatted[start:end]) for start, end in transcript.loss_spans
    ]
    assert loss_texts == [
        text for role, text in expected if role == "assistant" and text
    ]
    assert not any(
        token in escape(text) for _, text in expected for token in CONTROL_TOKENS
    )


def test_attachments_become_ordered_placeholders_with_token_counts(spark):
    question = [
        {"type": "text", "text": "see"},
        {"type": "image", "uri": "a.png", "width": 56, "height": 29},
        {"type": "image", "uri": "huge.png", "width": 13440, "height": 280},
        None,
        {"type": "audio", "uri": "b.wav", "seconds": 2.01},
        {"type": "audio", "seconds": float("nan")},
        {"type": "video", "uri": "c.mp4"},
    ]
    answer = [
        {"text": "this"},
        {"type": "document", "uri": "d.pdf", "pages": 3},
        {"type": "text", "text": "one"},
    ]
    turns = make_df(
        spark,
        TYPED_PARTS_SCHEMA,
        [(1, 1, "assistant", answer), (1, 0, "user", question)],
    )
    (row,) = format_conversations(turns).collect()
    assert (
        row.text
        == "<s>[INST]see<image><image><audio><audio><document>[/INST]this<document>one</s>"
    )
    expected = [
        ("a.png", 4),
        ("huge.png", 48),
        ("b.wav", 51),
        (None, 750),
        ("c.mp4", 512),
        ("d.pdf", 1536),
    ]
    assert [
        (attachment.uri, attachment.n_tokens) for attachment in row.attachments
    ] == expected
    assert all(
        row.text.startswith(f"<{attachment.type}>", attachment.position)
        for attachment in row.attachments
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["this", "one"]
    assert row.n_tokens == 4 + 3 + sum(n_tokens for _, n_tokens in expected)


def test_handles_nulls_duplicates_long_text_and_conflicting_columns(spark):
    long_text = prose(0, 200_000)
    rows = [
        (1, None, "user", "last"),
        *((1, 0, "user", text) for text in "baa"),
        (1, -1, None, None),
    ]
    turns = make_df(
        spark,
        PLAIN_TEXT_SCHEMA,
        [*rows, (None, 0, "tool", ""), (2, 0, "assistant", long_text)],
    )
    conflicting_df = with_text_parts(
        turns.selectExpr("*", "'x' AS section", "'x' AS piece", "'x' AS parts")
    )
    parsed_turns = {}
    for row in (
        format_conversations(conflicting_df).orderBy("section", "piece").collect()
    ):
        parsed_turns.setdefault(row.conv_id, []).extend(parse_turns(row.text))
    assert parsed_turns == {
        1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
        None: [("tool", "")],
        2: [("assistant", long_text)],
    }
    assert (
        format_conversations(make_df(spark, TYPED_PARTS_SCHEMA, [(1, 0, "user", None)]))
        .first()
        .text
        == "<s>[INST][/INST]"
    )


def test_long_conversation_is_split_across_partitions_into_bounded_rows(spark):
    turns = spark.range(3000).selectExpr(
        "1L AS conv_id", "id AS turn", "'user' AS role", "string(id) AS text"
    )
    formatted = format_conversations(
        with_text_parts(turns), section_turns=200, row_chars=1000
    )
    rows = sorted(
        formatted.selectExpr(
            "section", "piece", "text", "spark_partition_id() AS task"
        ).collect()
    )
    assert [text for row in rows for _, text in parse_turns(row.text)] == list(
        map(str, range(3000))
    )
    assert (
        max(len(row.text) for row in rows) < 1020
        and len({row.task for row in rows}) > 1
    )


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(make_df(spark, TYPED_PARTS_SCHEMA, [])).collect() == []
