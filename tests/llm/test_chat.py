"""Tests for chat transcript formatting. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from tests.support import assert_rows_equal, read_table_rows
from tillworks.llm import chat

EVENTS_SCHEMA = (
    "conv_id long, turn long, seq long, kind string, role string, text string"
)
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from([*chat.CONTROL_STRINGS, *"<>[]/\\s\n😀", "INST", "SYS"]), max_size=8
).map("".join)


def expected_audits(turns: list[tuple]) -> list[tuple]:
    """Compute the expected audit rows, excluding `formatted_chars`, from completed turns without using a chat template."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    audits = []
    for conv_id, conv_turns in conversations.items():
        full_text = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        loss_text = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        full_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        audits.append(
            (conv_id, len(conv_turns), full_digest, len(loss_text), loss_digest)
        )
    return audits


def test_out_of_order_events_are_applied_in_sequence_order(spark):
    event_log = [
        (0, "message", "user", "Helo"),
        (1, "message", "assistant", None),
        (1, "delta", None, "Go "),
        (1, "delta", None, "away"),
        (0, "edit", None, "Hello"),
        (1, "regenerate", None, "Hi"),
        (1, "delta", None, " <"),
        (1, "heartbeat", None, "ignored"),
        (1, "delta", None, "/s>"),
        (2, None, "user", "Oops"),
        (2, "delete", None, None),
        (2, "delta", None, "late"),
        (3, "delete", None, None),
        (4, "delta", "tool", "42"),
    ]
    events = [(1, turn, seq, *rest) for seq, (turn, *rest) in enumerate(event_log)]
    random.Random(1).shuffle(events)
    [row] = chat.format_conversations(
        spark.createDataFrame(events, EVENTS_SCHEMA)
    ).collect()
    assert row.text == r"[INST]Hello[/INST]<s>Hi <\/s></s>[ROLE]tool[/ROLE]42[/TURN]"
    assert [row.text[span.start : span.end] for span in row.loss_spans] == [r"Hi <\/s>"]


@settings(deadline=None, max_examples=500, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([*chat.TURN_DELIMITERS]) | ADVERSARIAL_TEXTS,
            ADVERSARIAL_TEXTS,
        ),
        max_size=4,
    )
)
def test_escaping_prevents_turn_injection(messages):
    text, spans = chat.render(messages)
    assert [*chat.parse(text)] == messages
    assert [chat.unescape(text[start:end]) for start, end in spans] == [
        content for role, content in messages if role == "assistant"
    ]
    assert not any(
        control_string in chat.escape(content)
        for _, content in messages
        for control_string in chat.CONTROL_STRINGS
    )


def test_transcripts_round_trip_to_input_turns(spark, medium_dir):
    turns = [
        tuple(row.values()) for row in read_table_rows(medium_dir, "conversations")
    ]
    turns += [
        (-1, turn - 5, "assistant", text)
        for turn, text in enumerate([*corpus.EDGE_CASE_TEXTS, "\\" * 10**6])
    ]
    turns += [
        (None, None, None, "last"),
        (None, 3, "user", "b"),
        (None, 3, "user", "a"),
        (None, 3, "user", "a"),
    ]
    events_df = corpus.with_conflicting_columns(
        chat.events_from_turns(spark.createDataFrame(turns, TURNS_SCHEMA))
    )
    audits_df = chat.audit_transcripts(
        chat.format_conversations(events_df, turns_per_part=3)
    )
    assert_rows_equal(audits_df.drop("formatted_chars"), expected_audits(turns))


def test_long_conversation_is_rendered_in_parts(spark):
    turns = [
        (1, turn, ("user", "assistant")[turn % 2], f"turn {turn}")
        for turn in range(20_000)
    ]
    transcripts_df = chat.format_conversations(
        chat.events_from_turns(spark.createDataFrame(turns, TURNS_SCHEMA))
    )
    assert transcripts_df.count() == 20
    full_text, _ = chat.render(turn[2:] for turn in turns)
    assert_rows_equal(
        chat.audit_transcripts(transcripts_df),
        [(*expected_audits(turns)[0], len(full_text))],
    )


def test_empty_log_has_no_conversations(spark):
    assert chat.audit_transcripts(
        chat.format_conversations(spark.createDataFrame([], EVENTS_SCHEMA))
    ).isEmpty()
