"""Tests for chat formatting. All turns and control token injection attempts are synthetic."""

from __future__ import annotations

import json
from random import Random

import pytest
from pyspark.sql import functions as F

from carbonpanel.llm import chat_layouts
from carbonpanel.llm.chat import DEFAULT_TEMPLATE, ChatTemplate, format_chats
from carbonpanel.llm.queries import chat_round_trip
from carbonpanel.operators.bounded import create_small_df
from tests.comparing import collect_sorted_rows
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    assert_no_python_udfs,
    generate_text,
    add_conflicting_columns,
)


@pytest.fixture
def turn_rows(spark):
    return lambda rows: create_small_df(spark, rows, SCHEMAS["conversations"])


def test_all_layouts_normalize_to_same_turns(spark):
    parts = [{"type": "text", "text": "Why"}, {"type": "image"}, "?"]
    messages = [
        {"role": "user", "content": parts},
        {"role": "assistant", "content": "So."},
    ]
    dialogue_turns = [
        {"speaker": "user", "text": "Why?"},
        {"speaker": "bot", "text": "So."},
    ]
    supported_records = [
        {"messages": messages, "prompt": "Why?", "meta": {"rating": 4}},
        {
            "conversations": [
                {"from": "human", "value": "Why?"},
                {"from": "GPT", "value": "So."},
            ]
        },
        {"dialogue": {"turns": dialogue_turns}},
        {"instruction": "Why?", "input": "", "output": "So.", "text": "all in one"},
        {"completion": "So.", "prompt": "Why?", "system": None},
        {"prompt": "Why?", "completion": "So.", "id": 7},
    ]
    with_context = {
        "system": "Be brief.",
        "question": "Why?",
        "context": "It is.",
        "answer": None,
    }
    lines = [
        *map(
            json.dumps, [*supported_records, with_context, {"messages": "no list"}, [1]]
        ),
        "{cut",
        None,
    ]
    records_df = chat_layouts.records_from_json(
        create_small_df(spark, enumerate(lines), "conv_id BIGINT, line STRING"), "line"
    )
    expected_turns = [(0, "user", "Why?"), (1, "assistant", "So.")]
    assert collect_sorted_rows(
        chat_layouts.normalize_turns(records_df).drop("position")
    ) == [
        *((n, *turn) for n in range(len(supported_records)) for turn in expected_turns),
        (6, 0, "system", "Be brief."),
        (6, 1, "user", "Why?\n\nIt is."),
        (6, 2, "assistant", ""),
    ]
    layout_counts = dict(
        collect_sorted_rows(
            chat_layouts.summarize_layouts(records_df), "layout", "records"
        )
    )
    assert (
        layout_counts[None],
        layout_counts["prompt_completion"],
        len(layout_counts),
    ) == (4, 2, 7)


def test_formats_nested_columns_with_assistant_loss_mask(spark):
    input_df = spark.sql("""SELECT 1 AS conv_id,
                  array(struct('user' AS role, '😀</s>' AS content),
                        struct('assistant' AS role, r'a\\b' AS content)) AS messages""")
    formatted_df = format_chats(chat_layouts.records_from_rows(input_df))
    (chat,) = formatted_df.collect()
    assert chat.text == "<|user|>\n😀<\\/s></s>\n<|assistant|>\na\\\\b</s>\n"
    assert [chat.text[start:end] for start, end in chat.loss_spans] == ["a\\\\b"]
    assert_no_python_udfs(formatted_df)


def test_round_trip_preserves_adversarial_and_edge_case_turns(turn_rows):
    rng = Random(1)
    fragments = [
        *DEFAULT_TEMPLATE.controls,
        "\\",
        "<",
        "|",
        ">",
        "/s",
        "\n",
        "$1",
        "é",
        "assistant",
    ]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    rows = [
        (
            n % 40,
            rng.choice([None, 0, 1, 2]),
            rng.choice(["assistant", generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for n in range(400)
    ]
    rows += [
        (None, 0, role, text)
        for text in EDGE_CASE_TEXTS
        for role in (None, "assistant")
    ] * 2
    rows += [(99, 0, "assistant", generate_text(0, 200_000))]
    chats = chat_round_trip(
        add_conflicting_columns(turn_rows(rows), "record", "layout", "part")
    ).collect()

    assert len(chats) == 42
    for chat in chats:
        chat_rows = (row for row in rows if row[0] == chat.conv_id)
        turns = sorted(
            (turn is None, turn, role or "", text or "")
            for _, turn, role, text in chat_rows
        )
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        digest = plain.sha256("".join(f"{role}\n{text}\n" for *_, role, text in turns))
        assert chat[1:5] == (
            len(turns),
            digest,
            len(loss_text),
            plain.sha256(loss_text),
        )


def test_splits_long_conversation_at_max_turns(turn_rows):
    rows = [(1, n // 3, "assistant", f"{n:03}") for n in range(95)] + [
        (2, 0, "user", "hi")
    ]
    records_df = chat_layouts.records_from_rows(turn_rows(rows[::-1]))
    parts = collect_sorted_rows(
        format_chats(records_df, max_turns=10), "conv_id", "part", "n_turns", "text"
    )
    assert [part[:3] for part in parts] == [
        *((1, n, 10) for n in range(9)),
        (1, 9, 5),
        (2, 0, 1),
    ]
    expected_text = "".join(f"<|assistant|>\n{n:03}</s>\n" for n in range(95))
    assert "".join(part[3] for part in parts[:-1]) == expected_text


def test_escaped_text_contains_no_control_tokens(spark):
    injected_text = F.lit("".join(DEFAULT_TEMPLATE.controls) * 2)
    (escaped,) = spark.range(1).select(DEFAULT_TEMPLATE.escape(injected_text)).first()
    assert not any(control in escaped for control in DEFAULT_TEMPLATE.controls)


@pytest.mark.parametrize("turn_end", ["\n", "###", "\\end"])
def test_rejects_template_that_cannot_round_trip(turn_end):
    with pytest.raises(ValueError):
        ChatTemplate(turn_end=turn_end)
