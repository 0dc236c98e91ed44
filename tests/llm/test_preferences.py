"""Tests for preference pair formatting. All chat turns are synthetic."""

from __future__ import annotations

import pyarrow as pa

from rollbook.llm.preferences import ChatTemplate, build_preference_pairs
from tests.llm.corpus import table
from tests.support import get_physical_plan

MINIMAL_TEMPLATE = ChatTemplate("<", ":", ">", " ", trained_role="bot")


def make_turns_df(spark, rows):
    int_type, string_type = pa.int64(), pa.string()
    return table(
        spark, rows, conv_id=int_type, turn=int_type, role=string_type, text=string_type
    )


def make_chat_rows(conv_id, *texts):
    return [(conv_id, n, ("me", "bot")[n % 2], text) for n, text in enumerate(texts)]


def extract_trained_spans(text, mask):
    return [text[span.start : span.end] for span in mask]


def test_builds_prompts_completions_and_loss_masks(spark):
    long_text = "🙂" * 200_000
    chosen = make_chat_rows(
        1, "hi", "hello", "why", "é🙂", "ok", "bye"
    ) * 2 + make_chat_rows(2, "hi", "same")
    rejected = make_chat_rows(1, "hi", "hello", "why", "no", "ok", "bye")[
        ::-1
    ] + make_chat_rows(2, "hi", "same")
    chosen += (
        make_chat_rows(3, "a", long_text)
        + make_chat_rows(4, "alone")
        + make_chat_rows(None, None, "x")
    )
    rejected += make_chat_rows(3, "b", long_text) + make_chat_rows(None, "")
    chosen += [(5, 0, "me", "b"), (5, 0, "me", "a"), (5, None, None, "first")]
    rejected += [(5, 0, "bot", "a"), (5, None, None, "first")]

    pairs_df = build_preference_pairs(
        make_turns_df(spark, chosen), make_turns_df(spark, rejected), MINIMAL_TEMPLATE
    )
    assert "Python" not in get_physical_plan(pairs_df)
    rows = {row.conv_id: row for row in pairs_df.collect()}
    assert {
        conv_id: (r.prompt, r.chosen, r.rejected, r.is_usable)
        for conv_id, r in rows.items()
    } == {
        1: (
            "<me:hi> <bot:hello> <me:why> ",
            "<bot:é🙂> <me:ok> <bot:bye> ",
            "<bot:no> <me:ok> <bot:bye> ",
            True,
        ),
        2: ("<me:hi> <bot:same> ", "", "", False),
        3: ("", f"<me:a> <bot:{long_text}> ", f"<me:b> <bot:{long_text}> ", True),
        4: ("", "<me:alone> ", "", False),
        5: ("<unknown:first> ", "<me:a> <me:b> ", "<bot:a> ", False),
        None: ("<me:> ", "<bot:x> ", "", False),
    }
    assert rows[1].prompt_turns == 3
    assert extract_trained_spans(rows[1].chosen, rows[1].chosen_mask) == [
        "é🙂>",
        "bye>",
    ]
    assert extract_trained_spans(rows[1].rejected, rows[1].rejected_mask) == [
        "no>",
        "bye>",
    ]


def test_conversation_parts_concatenate_to_unsplit_result(spark):
    texts = [str(n) for n in range(20)]
    turn_dfs = make_turns_df(spark, make_chat_rows(1, *texts)), make_turns_df(
        spark, make_chat_rows(1, *texts[:7], "other", *texts[8:])
    )
    (unsplit_pair,) = build_preference_pairs(*turn_dfs, MINIMAL_TEMPLATE).collect()
    parts = (
        build_preference_pairs(*turn_dfs, MINIMAL_TEMPLATE, turns_per_part=5)
        .orderBy("part")
        .collect()
    )
    assert [part.prompt_turns for part in parts] == [5, 2, 0, 0]
    for column in ("prompt", "chosen", "rejected"):
        assert "".join(part[column] for part in parts) == unsplit_pair[column]


def test_empty_input_returns_no_rows(spark):
    assert (
        build_preference_pairs(
            make_turns_df(spark, []), make_turns_df(spark, [])
        ).count()
        == 0
    )
