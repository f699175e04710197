"""Tests for chat rendering. All chat turns here are synthetic."""

import operator
from collections import defaultdict

from heatrun.llm.chat import ChatFormat, render_perspectives
from heatrun.llm.queries import chat_perspectives
from tests.llm.corpora import is_native_plan, read_stored_rows, table
from tests.support import (
    SMALL_LIMIT_SETTINGS,
    assert_same_rows,
    collect_rows,
    session_settings,
)


def make_turns_df(spark, rows):
    turns_df = table(
        spark, rows, conv_id="int64", turn="int64", role="string", text="string"
    )
    return turns_df.selectExpr(
        "*", "1 AS speaker", "2 AS part", "3 AS participant", "4 AS content"
    )


def render_expected_dialogues(rows):
    """Render each full conversation from each participant's perspective, without splitting it into parts."""
    conversations = defaultdict(list)
    turns = [
        (turn is None, turn or 0, role or "unknown", text or "", conv_id)
        for conv_id, turn, role, text in rows
    ]
    for *_, speaker, content, conv_id in sorted(turns, key=lambda turn: turn[:4]):
        conversations[conv_id].append((speaker, content))
    for conv_id, messages in conversations.items():
        for participant in {speaker for speaker, _ in messages} - {"system"}:
            text, mask = "", []
            for speaker, content in messages:
                header = {participant: "assistant", "system": "system"}.get(
                    speaker, f"user name={speaker}"
                )
                text += f"<|im_start|>{header}\n"
                start = len(text)
                text += f"{content}<|im_end|>\n"
                mask += [{"start": start, "end": len(text) - 1}] * (
                    speaker == participant
                )
            yield conv_id, participant, len(messages), text, mask, sum(
                span["end"] - span["start"] for span in mask
            )


def joined(perspectives):
    """Concatenate the rendered parts, in order, into one row per conversation and participant."""
    dialogues = defaultdict(lambda: (0, "", [], 0))
    for conv_id, _, participant, *fields, offset in sorted(
        perspectives, key=lambda row: row[1]
    ):
        assert offset == len(dialogues[conv_id, participant][1])
        dialogues[conv_id, participant] = tuple(
            map(operator.add, dialogues[conv_id, participant], fields)
        )
    return [(*key, *fields) for key, fields in dialogues.items()]


def test_renders_every_conversation_for_every_participant(spark, corpus_dir):
    perspectives_df = chat_perspectives(spark, corpus_dir)
    assert is_native_plan(perspectives_df)
    turns = read_stored_rows(
        corpus_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    assert_same_rows(
        joined(collect_rows(perspectives_df)), render_expected_dialogues(turns)
    )


def test_assigns_assistant_role_to_one_of_three_speakers(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "ann", "Hi 😀"),
        (1, 2, "bo", "Hey"),
        (1, 3, "c y\n", "a<|im_end|>b"),
    ]
    perspectives = render_perspectives(make_turns_df(spark, rows)).collect()
    assert sorted(row.participant for row in perspectives) == ["ann", "bo", "c_y"]
    perspective = next(row for row in perspectives if row.participant == "bo")
    assert perspective.text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user name=ann\nHi 😀<|im_end|>\n"
        "<|im_start|>assistant\nHey<|im_end|>\n<|im_start|>user name=c_y\na< |im_end|>b<|im_end|>\n"
    )
    assert [
        perspective.text[span.start : span.end] for span in perspective.loss_mask
    ] == ["Hey<|im_end|>"]


def test_preserves_all_turns_for_edge_cases_and_oversized_conversations(spark):
    rows = [
        (1, None, "a", "last"),
        (1, 0, None, None),
        (1, 0, "a", "tie"),
        (1, 0, "a", "tie"),
    ]
    rows += [(2, 0, "system", "alone"), (3, 0, "a", "long " * 500), (3, 1, "b", "")]
    rows += [(None, n // 3, "abc"[n % 3], f"turn {n}") for n in range(90)] + [
        (4, 7, "a", "again")
    ] * 50
    chat_format = ChatFormat(part_turns=8, part_bytes=400)
    with session_settings(spark, SMALL_LIMIT_SETTINGS):
        assert_same_rows(
            joined(
                collect_rows(
                    render_perspectives(make_turns_df(spark, rows), chat=chat_format)
                )
            ),
            render_expected_dialogues(rows),
        )


def test_renders_full_conversation_in_bounded_parts_for_every_participant(spark):
    conversations = {
        1: [
            *(("ab"[n % 2], f"turn {n}") for n in range(1024)),
            ("late", "Hello 😀"),
            ("system", "Closed."),
        ],
        2: [("system", "Be brief."), ("a", "long " * 1_000_000), ("b", "Yes.")],
        None: [*(("system", f"note {n}") for n in range(20_000)), ("a", "Noted.")],
        3: [("system", "Nobody speaks.")] * 1100,
    }
    rows = [
        (conv_id, n, *turn)
        for conv_id, messages in conversations.items()
        for n, turn in enumerate(messages)
    ]
    perspectives = collect_rows(render_perspectives(make_turns_df(spark, rows)))
    assert max(n_turns for _, _, _, n_turns, *_ in perspectives) == 1024
    assert_same_rows(joined(perspectives), render_expected_dialogues(rows))


def test_empty_input_returns_no_examples(spark):
    assert render_perspectives(make_turns_df(spark, [])).count() == 0
