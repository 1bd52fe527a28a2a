"""Tests for chat transcript formatting. All conversations are synthetic."""

import hashlib
import random

import pytest

from cobiota.llm.chat import (
    ChatTemplate,
    audit_transcripts,
    fold_events,
    format_events,
    render_transcripts,
)
from tests.helpers import assert_same_rows, make_df, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS

FRAGMENTS = [
    "</s>",
    "<|turn|>",
    "<|text|>",
    "[INST]",
    "[/INST]",
    "<",
    "/s>",
    "\\",
    "\\\\",
    "\n",
    " ",
    "🦠",
    "$0",
    "ok",
]


def make_events_df(spark, rows):
    events_df = make_df(
        spark,
        "conv_id bigint, seq bigint, message_id string, kind string, role string, text string",
        rows,
    )
    return events_df.selectExpr("*", "1 AS position", "2 AS part", "3 AS header")


def make_complete_messages(spark, conversations):
    """Create a messages DataFrame from conversations, using a single message event per turn."""
    rows = [
        (conv_id, seq, str(seq), "message", *turn)
        for conv_id, turns in conversations.items()
        for seq, turn in enumerate(turns)
    ]
    return fold_events(make_events_df(spark, rows))


def compute_expected_audit(turns):
    """Return the expected audit values for (role, text) turns, excluding the formatted length."""
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    full_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
    )
    return len(turns), full_digest, len(loss_text), loss_digest


def test_fold_events_handles_out_of_order_and_duplicate_events(spark):
    events = [
        (1, 0, "q", "message", "user", "Waht is it?"),
        (1, 1, "a", "delta", "assistant", "A wrong "),
        (1, 2, "a", "delta", None, "answer"),
        (1, 3, "aside", "message", "user", "Oops"),
        (1, 4, "q", "edit", None, "What is it?"),
        (1, 5, "a", "regenerate", None, None),
        (1, 6, "a", "delta", None, "It is "),
        (1, 7, "aside", "delete", None, None),
        (1, 8, "a", "delta", None, "so "),
        (1, 9, "a", "delta", None, "so "),
        (1, 10, "aside", "delta", None, "too late"),
        (1, 11, "a", "typing", None, "ignored"),
    ]
    unordered_events = random.Random(0).sample(events * 2, 2 * len(events))
    expected = [
        (1, "q", 0, "user", "What is it?"),
        (1, "a", 1, "assistant", "It is so so "),
    ]
    assert_same_rows(
        fold_events(make_events_df(spark, unordered_events).repartition(3)), expected
    )


def test_handles_nulls_and_sequence_ties(spark):
    events = [
        (None, None, None, "delta", None, "last"),
        (None, 1, None, "delta", None, "b"),
        (None, 1, None, "delta", None, "a"),
        (None, 1, None, "message", None, None),
        (None, None, "unplaced", "message", "user", "z"),
        (None, 1, "tied", "message", "user", "y"),
        (2, 0, "m", None, "user", "of no kind"),
    ]
    parts = collect_sorted_rows(
        render_transcripts(fold_events(make_events_df(spark, events)))
    )
    assert [
        (conv_id, ChatTemplate().parse(text), spans)
        for conv_id, _, text, spans in parts
    ] == [
        (None, [("", "ablast"), ("user", "y")], []),
        (None, [("user", "z")], []),
    ]


def test_renders_chat_template_and_loss_mask(spark):
    ((_, _, text, spans),) = collect_sorted_rows(
        render_transcripts(
            make_complete_messages(spark, {1: [("user", "🦠?"), ("assistant", "</s>")]})
        )
    )
    assert text == "<|turn|>user<|text|>🦠?</s><|turn|>assistant<|text|><\\/s></s>"
    assert [text[start:end] for start, end in spans] == ["<\\/s>"]


def test_round_trip_preserves_arbitrary_content(spark):
    rng = random.Random(1)

    def make_random_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(8)))

    conversations = {
        conv_id: [
            (rng.choice(["assistant", make_random_text()]), make_random_text())
            for _ in range(6)
        ]
        for conv_id in range(100)
    }
    conversations[100] = [("assistant", text or "") for text in EDGE_CASE_TEXTS]
    transcripts_df = render_transcripts(make_complete_messages(spark, conversations))
    for row in transcripts_df.collect():
        assert (
            row.text.count("</s>") == len(conversations[row.conv_id])
            and "[INST]" not in row.text
        )
    audit_df = audit_transcripts(transcripts_df).drop("formatted_chars")
    assert_same_rows(
        audit_df,
        [
            (conv_id, *compute_expected_audit(turns))
            for conv_id, turns in conversations.items()
        ],
    )


def test_large_conversation_is_rendered_in_bounded_parts(spark):
    turns = [(("user", "assistant")[i % 2], f"turn {i}") for i in range(3000)]
    parts_df = render_transcripts(
        make_complete_messages(spark, {1: turns}), part_chars=5000, part_positions=500
    )
    lengths = [len(row.text) for row in parts_df.collect()]
    assert max(lengths) < 5100
    assert_same_rows(
        audit_transcripts(parts_df), [(1, *compute_expected_audit(turns), sum(lengths))]
    )


@pytest.mark.parametrize("sizes", [{}, {"part_chars": 90, "part_positions": 7}])
def test_single_pass_formatting_matches_fold_then_render(spark, sizes):
    rng = random.Random(2)
    kinds = [
        "message",
        "edit",
        "regenerate",
        "delta",
        "delta",
        "delta",
        "delete",
        "typing",
        None,
    ]
    choices = [
        [None, *range(30)],
        [None, *range(-9, 30)],
        [None, *"abcde"],
        kinds,
        [None, "user", "assistant"],
    ]
    rows = [tuple(map(rng.choice, [*choices, [None, *FRAGMENTS]])) for _ in range(600)]
    events_df = make_events_df(spark, rows + rows[:100]).repartition(3)
    single_pass_df = format_events(events_df, **sizes)
    two_step_df = render_transcripts(fold_events(events_df), **sizes)
    content_columns = [
        "conv_id",
        "part.stretch",
        "part.piece",
        "text",
        "loss_spans.start",
        "loss_spans.end",
    ]
    assert_same_rows(
        single_pass_df.select(*content_columns),
        two_step_df.select(*content_columns).collect(),
    )
    assert_same_rows(
        audit_transcripts(single_pass_df), audit_transcripts(two_step_df).collect()
    )


def test_late_edit_updates_part_containing_original_message(spark):
    events = [
        (1, 0, "q", "message", "user", "draft"),
        (1, 15, "a", "message", "assistant", "answer"),
        (1, 27, "q", "edit", None, "question"),
        (2, 0, "q", "message", "user", "short"),
    ]
    parts = sorted(
        format_events(make_events_df(spark, events), part_positions=10).collect()
    )
    assert [
        (row.conv_id, row.part.only, ChatTemplate().parse(row.text)) for row in parts
    ] == [
        (1, False, [("user", "question")]),
        (1, False, [("assistant", "answer")]),
        (2, True, [("user", "short")]),
    ]


def test_format_events_shuffles_once(spark, capsys):
    format_events(
        make_events_df(spark, [(1, 0, "q", "message", "user", "Hello")])
    ).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_render_transcripts_handles_null_role_and_text(spark):
    schema = (
        "conv_id bigint, message_id string, position bigint, role string, text string"
    )
    messages_df = make_df(
        spark, schema, [(1, "a", 0, None, "x"), (1, "b", 1, "assistant", None)]
    )
    audit_df = audit_transcripts(render_transcripts(messages_df)).drop(
        "formatted_chars"
    )
    assert_same_rows(
        audit_df, [(1, *compute_expected_audit([("", "x"), ("assistant", "")]))]
    )


def test_empty_event_log(spark):
    assert (
        collect_sorted_rows(audit_transcripts(format_events(make_events_df(spark, []))))
        == []
    )
    assert (
        collect_sorted_rows(
            audit_transcripts(render_transcripts(make_complete_messages(spark, {})))
        )
        == []
    )
