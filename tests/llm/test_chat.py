"""Tests for chat formatting. All conversations, including the strings that mimic special tokens, are synthetic."""

import hashlib
import re

from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from ridelog.llm import chatml
from ridelog.llm.chat import format_chats, locate_turns
from ridelog.llm.chat_audit import audit_chats
from tests.compare import to_multiset
from tests.llm.corpus import LONG_TEXT, stored, with_conflicting_columns

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

adversarial_text = st.lists(
    st.sampled_from([*"<|\\>\n%a😀\ue000", "<|im_end|>", "<|im_start|>"]), max_size=6
).map("".join)


def extract_span_texts(rendered: dict) -> list:
    return [
        None if start is None else rendered["text"][start:end]
        for _, _, _, start, end, _ in rendered["spans"]
    ]


def expected_digests(conv_id, turns) -> tuple:
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    hashes = [
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    ]
    return (
        conv_id,
        len(turns),
        hashes[0],
        len(loss_text),
        hashes[1],
        len(chatml.render(turns)),
        False,
    )


@examples(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | adversarial_text, adversarial_text
        ),
        min_size=1,
        max_size=4,
    )
)
def test_turns_and_spans_round_trip_with_adversarial_text(turns):
    rendered = locate_turns(chatml.render, {"assistant"}, turns)
    assert chatml.parse(rendered["text"]) == turns
    assert (
        rendered["text"].count("<|im_start|>")
        == rendered["text"].count("<|im_end|>")
        == len(turns)
    )
    assert [chatml.unescape(text) for text in extract_span_texts(rendered)] == [
        text for _, text in turns
    ]
    assert [rendered["text"][span[1] : span[2]] for span in rendered["spans"]] == [
        chatml.render([t]) for t in turns
    ]
    assert not rendered["rewrites_history"]


def test_detects_template_that_strips_earlier_reasoning():
    def template(turns):
        history = [
            (role, re.sub("<think>.*</think>", "", text)) for role, text in turns[:-1]
        ]
        return "".join(f"[{role}] {text}\n" for role, text in [*history, turns[-1]])

    turns = [
        ("user", "2+2?"),
        ("assistant", "<think>add</think>4"),
        ("user", "sure?"),
        ("assistant", "yes"),
    ]
    rendered = locate_turns(template, {"assistant"}, turns)
    assert rendered["rewrites_history"] and rendered["text"] == template(turns)
    assert extract_span_texts(rendered) == ["2+2?", "4", "sure?", "yes"]
    assert not locate_turns(template, {"assistant"}, turns[:2])["rewrites_history"]


def test_supports_template_that_trims_text_and_omits_turns():
    def template(turns):
        return "<s>" + "".join(
            f"{role}: {text.strip()};" for role, text in turns if role != "tool"
        )

    rendered = locate_turns(
        template,
        {"tool", "assistant"},
        [("user", " hi "), ("tool", "x"), ("assistant", ";")],
    )
    assert extract_span_texts(rendered) == ["hi", None, ";"]
    assert [span[-1] for span in rendered["spans"]] == [False, False, True]


def test_splits_long_conversation_into_parts(spark, no_broadcast):
    turns = [(("user", "assistant")[i % 2], f"<|turn {i}") for i in range(30)]
    rows = [(7, 100 * i, *turn) for i, turn in enumerate(turns)] + [
        (8, 0, "user", "hi")
    ]
    turns_df = stored(spark.createDataFrame(rows, TURN_SCHEMA).repartition(3))

    def template(history):
        return "<s>" + chatml.render(history)

    parts = (
        format_chats(turns_df, template, part_turns=8)
        .filter("conv_id = 7")
        .orderBy("part")
        .collect()
    )
    assert [(part.n_parts, len(part.spans)) for part in parts] == [
        (4, 8),
        (4, 8),
        (4, 8),
        (4, 6),
    ]
    assert "".join(part.text for part in parts) == template(turns)
    assert to_multiset(
        audit_chats(format_chats(turns_df, part_turns=8))
    ) == to_multiset(
        [expected_digests(7, turns), expected_digests(8, [("user", "hi")])]
    )


def test_edge_case_rows(spark):
    rows = [
        (1, None, "user", "no number"),
        (1, 1, "assistant", None),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 2, None, "no role"),
        (None, 0, "assistant", LONG_TEXT),
    ]
    expected_turns = [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("assistant", ""),
        ("", "no role"),
        ("user", "no number"),
    ]
    expected = to_multiset(
        [
            expected_digests(1, expected_turns),
            expected_digests(None, [("assistant", LONG_TEXT)]),
        ]
    )
    turns_df = stored(
        with_conflicting_columns(spark.createDataFrame(rows, TURN_SCHEMA))
    )
    assert to_multiset(audit_chats(format_chats(turns_df))) == expected
    assert to_multiset(audit_chats(format_chats(turns_df, part_turns=2))) == expected


def test_empty_input(spark):
    assert (
        audit_chats(format_chats(spark.createDataFrame([], TURN_SCHEMA))).collect()
        == []
    )
