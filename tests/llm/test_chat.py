"""Tests for chat formatting and auditing. All chat turns here are synthetic."""

import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import make_df, collect_sorted_tuples
from wryscope.llm.chat import ChatTemplate, Message, audit_chats, format_chats

EVENTS_SCHEMA = "conv_id bigint, turn bigint, message_id bigint, seq bigint, kind string, role string, text string"
TEMPLATE = ChatTemplate()
ADVERSARIAL_TEXT_STRATEGY = st.lists(
    st.sampled_from([*TEMPLATE.control_strings, *"\\<[/|>s\n🙂", "<\\/s>", "assistant"])
).map("".join)


@given(
    st.lists(
        st.builds(
            Message,
            ADVERSARIAL_TEXT_STRATEGY | st.just("assistant"),
            ADVERSARIAL_TEXT_STRATEGY,
        )
    )
)
def test_escaping_prevents_turn_injection(messages):
    formatted, spans = TEMPLATE.render(messages)
    assert list(TEMPLATE.parse(formatted)) == messages
    assert [formatted.count(control) for control in TEMPLATE.control_strings] == [
        len(messages)
    ] * 3 + [0] * 4
    assistant_texts = [text for role, text in messages if role == "assistant"]
    assert [
        TEMPLATE.unescape(formatted[start:end]) for start, end in spans
    ] == assistant_texts


def test_rejects_unescapable_markers():
    with pytest.raises(ValueError, match="###"):
        ChatTemplate(turn_start="###")


def test_reconstructs_messages_from_out_of_order_events(spark):
    events = [
        (1, 0, 1, 1, "delta", "user", "helo"),
        (1, 1, 2, 2, "delta", "assistant", "Go "),
        (1, 1, 2, 3, "delta", None, "away"),
        (1, 0, 1, 4, "edit", None, "hello"),
        (1, 1, 2, 5, "regenerate", None, None),
        (1, 1, 2, 6, "delta", None, "Hi"),
        (1, 1, 2, 6, "delta", None, "Hi"),
        (1, 1, 2, 7, "delta", None, "!"),
        (1, 1, 2, 8, "delta", None, "!"),
        (1, 2, 3, 9, "delta", "user", "oops"),
        (1, 2, 3, 10, "delete", None, None),
        (1, 2, 3, 11, "delta", None, "late"),
        (1, 3, 4, 12, "typing", "user", "..."),
        (1, None, None, None, "delta", None, "b"),
        (1, None, None, None, "delta", None, "a"),
        (2, 0, 1, 1, "delete", "user", None),
        (3, 0, 1, 1, None, "user", "lost"),
        (None, 0, 1, 1, "delta", "user", None),
    ]
    random.Random(0).shuffle(events)
    events_df = make_df(
        spark, [(*event, "x") for event in events], f"{EVENTS_SCHEMA}, block string"
    )
    messages_by_block = {
        (row.conv_id, row.block): list(TEMPLATE.parse(row.text))
        for row in format_chats(events_df).collect()
    }
    assert messages_by_block == {
        (1, 0): [("user", "hello"), ("assistant", "Hi!!")],
        (1, None): [("", "ab")],
        (None, 0): [("user", "")],
    }


def test_splits_long_conversation_without_data_loss(spark):
    turns = [
        ("assistant" if turn % 2 else "user", f"é</s>{turn}" * (1 + turn % 7))
        for turn in range(2000)
    ]
    turns[11] = ("assistant", "long 🙂" * 200_000)
    events_df = make_df(
        spark,
        [(7, turn, 0, 0, "delta", *message) for turn, message in enumerate(turns)],
        EVENTS_SCHEMA,
    )
    formatted_df = format_chats(events_df, block_turns=100, part_chars=1500)
    assert formatted_df.select("block").distinct().count() == 20 < formatted_df.count()

    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for _, text in turns[1::2])
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, assistant_text)
    ]
    rendered, _ = TEMPLATE.render(turns)
    assert collect_sorted_tuples(audit_chats(formatted_df)) == [
        (7, 2000, digests[0], len(assistant_text), digests[1], len(rendered))
    ]


def test_audit_matches_for_split_and_unsplit_conversations(spark):
    turn_counts = {None: 5, 1: 1, 2: 2, 3: 7}
    turns = [
        (conv_id, turn)
        for conv_id, n_turns in turn_counts.items()
        for turn in range(n_turns)
    ]
    events_df = make_df(
        spark,
        [
            (conv_id, turn, 0, 0, "delta", "assistant", f"no. {turn}")
            for conv_id, turn in turns
        ],
        EVENTS_SCHEMA,
    )
    audits = collect_sorted_tuples(audit_chats(format_chats(events_df)))
    assert {conv_id: n_turns for conv_id, n_turns, *_ in audits} == turn_counts
    assert (
        collect_sorted_tuples(audit_chats(format_chats(events_df, block_turns=2)))
        == audits
    )


def test_empty_input_returns_no_rows(spark):
    assert audit_chats(format_chats(make_df(spark, [], EVENTS_SCHEMA))).collect() == []
