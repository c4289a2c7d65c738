"""Tests that chat formatting round-trips losslessly. All turns and attachments are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from roadcast.llm.chat import format_conversations
from roadcast.llm.chat_template import (
    ChatTemplate,
    TextPart,
    TurnWriter,
    read_turns,
    unescape,
)
from tests.llm.texts import EDGE_CASE_TEXTS, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
adversarial_text = st.lists(
    st.sampled_from(["<", "|", "\\", "\n", "%", "a", "<|im_end|>\n", "<|image|>"])
).map("".join)


def extract_span_texts(row, spans):
    return [row.formatted[span.start : span.start + span.length] for span in spans]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(adversarial_text, st.lists(adversarial_text))
def test_escapes_control_tokens_in_role_and_text(role, texts):
    formatted = TurnWriter(ChatTemplate(), role).write(map(TextPart, texts))[
        "formatted"
    ]
    assert formatted.count("<|") == 2
    assert list(read_turns(formatted)) == [(role, "".join(texts))]


def test_replaces_attachments_with_placeholders_in_order(spark):
    question = [
        {"type": "image", "uri": "a.png", "width": 56, "height": 57},
        {"type": "text", "text": "😀 <|image|>?"},
        {"type": "audio", "uri": "b.wav", "seconds": 2.01},
        None,
    ]
    answer = [
        {"type": "text", "text": "See"},
        {"type": "document", "uri": "c.pdf", "pages": 3},
        {"text": "and"},
        {"type": "video", "uri": "d.mp4"},
    ]
    fields = (
        "type: string, text: string, uri: string, "
        "width: int, height: int, seconds: double, pages: int"
    )
    turns = spark.createDataFrame(
        [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "user", None)],
        f"conv_id long, turn long, role string, content array<struct<{fields}>>",
    )
    [row] = format_conversations(turns, col("content")).collect()
    assert row.formatted == (
        "<|im_start|>user\n<|image|>😀 <\\|image|>?<|audio|><|im_end|>\n"
        "<|im_start|>assistant\nSee<|document|>and<|document|><|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n"
    )
    assert extract_span_texts(row, row.loss_spans) == ["See", "and"]
    assert extract_span_texts(row, row.attachments) == [
        "<|image|>",
        "<|audio|>",
        "<|document|>",
        "<|document|>",
    ]
    token_counts = [
        (attachment.uri, attachment.n_tokens) for attachment in row.attachments
    ]
    assert token_counts == [
        ("a.png", 6),
        ("b.wav", 51),
        ("c.pdf", 1536),
        ("d.mp4", 256),
    ]
    assert row.attachment_tokens == 1849


@pytest.mark.parametrize("segment_turns", [4, 1000])
def test_edge_case_turns_round_trip_in_order(spark, segment_turns):
    rows = [
        (None, turn, "assistant", text)
        for turn, text in enumerate([*EDGE_CASE_TEXTS, "long " * 400_000])
    ]
    rows += [
        (None, 50, None, "no role"),
        (None, 50, "user", "a"),
        *[(None, 50, "user", "b")] * 6,
        (None, None, "tool", "z"),
    ]
    turns = spark.createDataFrame([(5, 0, "user", "other"), *rows[::-1]], TURNS_SCHEMA)
    result = format_conversations(
        with_conflicting_columns(turns, "parts", "segment", "key"),
        segment_turns=segment_turns,
    ).collect()
    segments = sorted(
        (row for row in result if row.conv_id is None), key=lambda row: row.segment
    )
    assert (
        len(result) - 1
        == len(segments)
        == segments[0].n_segments
        == -(-len(rows) // segment_turns)
    )
    assert list(read_turns("".join(row.formatted for row in segments))) == [
        (row[2] or "", row[3] or "") for row in rows
    ]
    loss_texts = [
        unescape(text)
        for row in segments
        for text in extract_span_texts(row, row.loss_spans)
    ]
    assert loss_texts == [
        text for _, _, role, text in rows if role == "assistant" and text
    ]


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(spark.createDataFrame([], TURNS_SCHEMA)).collect() == []
