"""Tests for chat layouts and the chat template. All conversations are synthetic."""

from __future__ import annotations

import json
import random
from collections import Counter

from coplay.llm.chat_layouts import (
    FixedRoleTurn,
    to_records,
    canonical_turns,
    convert_records,
)
from coplay.llm.chat_template import format_conversations, parse_turns, with_loss_texts
from tests.helpers import row_multiset, make_df
from tests.llm.corpora import assert_no_python_udfs, make_docs_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
EXCHANGE = [("user", "Q"), ("assistant", "A")]


def make_records_df(spark, records):
    texts = [
        json.dumps(record) if isinstance(record, dict) else record for record in records
    ]
    return make_docs_df(spark, enumerate(texts), "conv_id long, record string")


def collect_conversations(formatted_df) -> dict:
    rows = (
        with_loss_texts(formatted_df)
        .select("conv_id", "part", parse_turns("formatted"), "loss_texts")
        .collect()
    )
    return {
        (conv_id, part): (list(map(tuple, turns)), loss_texts)
        for conv_id, part, turns, loss_texts in rows
    }


def test_all_layouts_normalize_to_same_turns(spark):
    records = {
        "messages": {
            "messages": [{"role": r, "content": t} for r, t in EXCHANGE],
            "prompt": "Q",
            "meta": {"id": 3},
        },
        "message_parts": {
            "messages": [
                {"role": r, "content": [{"text": t}, {"image": 1}]} for r, t in EXCHANGE
            ]
        },
        "speakers": {
            "conversations": [
                {"from": "Human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        "contents": {
            "contents": [
                {"role": r, "parts": [{"text": t}]}
                for r, t in zip(["user", "model"], "QA")
            ]
        },
        "instruction": {"instruction": "Q", "input": "", "output": "A"},
        "instruction_response": {"instruction": "Q", "context": None, "response": "A"},
        "prompt_completion": {"prompt": "Q", "completion": "A"},
        "prompt_response": {"prompt": "Q", "response": "A", "system": ""},
        "question_answer": {"question": "Q", "answer": "A"},
    }
    converted = (
        convert_records(make_records_df(spark, records.values()))
        .orderBy("conv_id")
        .collect()
    )
    assert [row.layout for row in converted] == list(records)
    assert all(
        [(turn.role, turn.text) for turn in row.turns] == EXCHANGE for row in converted
    )


def test_fingerprints_depend_on_json_paths_and_unknown_layouts_are_reported(spark):
    full = {"system": "S", "instruction": "Q", "input": "I", "output": 7}
    reordered = {"output": "x", "input": None, "instruction": "y", "system": "z"}
    mixed = {
        "messages": [
            {"role": "user", "content": [{"text": "Q"}]},
            {"role": "assistant", "content": "A"},
        ]
    }
    unknown = [
        {"data": {"ask": "Q", "reply": "A"}},
        {"messages": 3},
        "[1]",
        "{broken",
        "",
        None,
    ]
    rows = (
        convert_records(make_records_df(spark, [full, reordered, mixed, *unknown]))
        .orderBy("conv_id")
        .collect()
    )
    assert rows[0].fingerprint == rows[1].fingerprint != rows[2].fingerprint
    assert [turn[1:] for turn in rows[0].turns] == [
        ("system", "S"),
        ("user", "Q\n\nI"),
        ("assistant", "7"),
    ]
    assert [turn[1:] for turn in rows[2].turns] == EXCHANGE
    assert [(row.layout, row.turns) for row in rows[3:]] == [(None, [])] * len(unknown)

    custom_layouts = {
        "nested": [
            FixedRoleTurn("user", "data.ask"),
            FixedRoleTurn("assistant", "data.reply"),
        ]
    }
    assert row_multiset(
        canonical_turns(make_records_df(spark, unknown), custom_layouts), "role", "text"
    ) == Counter(EXCHANGE)


def test_template_round_trips_text_without_turn_injection(spark):
    rng = random.Random(0)
    fragments = [
        "<turn>",
        "</turn>",
        "<text>",
        "<",
        "turn>",
        "&",
        "amp;",
        "lt;",
        "\\",
        "$1",
        "\n",
        "### Assistant:",
    ]
    fragments += ["\N{GRINNING FACE}", "\N{ZERO WIDTH NO-BREAK SPACE}"]
    roles = ["user", "assistant", "assistant", "assistant<text>"]
    all_turns = [
        (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randint(0, 6))))
        for _ in range(400)
    ]
    chats = [all_turns[start::80] for start in range(80)]
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in enumerate(chats)
        for index, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    formatted_df = format_conversations(
        canonical_turns(to_records(make_docs_df(spark, rows, TURNS_SCHEMA)))
    )
    assert_no_python_udfs(formatted_df)
    assert collect_conversations(formatted_df) == {
        (n, 0): (turns, [text for role, text in turns if role == "assistant"])
        for n, turns in enumerate(chats)
    }


def test_handles_edge_case_rows_and_splits_long_conversations(spark, any_limits):
    long_text = "long " * 100_000
    rows = [
        (1, None, "user", "last"),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 0, None, None),
    ]
    rows += [(None, 0, "user", ""), *[(2, 0, "assistant", long_text)] * 2]
    formatted_df = format_conversations(
        canonical_turns(to_records(make_docs_df(spark, rows, TURNS_SCHEMA))),
        part_turns=3,
    )
    assert collect_conversations(formatted_df) == {
        (1, 0): ([("", ""), ("user", "a"), ("user", "b")], []),
        (1, 1): ([("user", "last")], []),
        (2, 0): ([("assistant", long_text)] * 2, [long_text] * 2),
        (None, 0): ([("user", "")], []),
    }


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(
        canonical_turns(to_records(make_df(spark, [], TURNS_SCHEMA)))
    ).isEmpty()
