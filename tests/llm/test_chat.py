"""Test that all chat layouts normalize to the same turns and that formatting round-trips exactly.

All conversations are synthetic.
"""

import json

import pytest
from pyspark.sql import functions as F

from ledgermart.llm.chat_format import (
    ChatTemplate,
    compute_chat_digests,
    format_chats,
    merge_conversation_parts,
    parse_chats,
)
from ledgermart.llm.chat_layouts import (
    LAYOUTS,
    PART_KEYS,
    Messages,
    Turn,
    normalize_turns,
    field_paths,
    turns_from_rows,
)
from tests.llm.corpora import Prose, sort_rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
PROMPT_MESSAGES = [{"role": "user", "content": "Q"}]
CONVERSATION_MESSAGES = [
    *PROMPT_MESSAGES,
    {"content": "A", "role": "assistant", "weight": 1},
]


def make_records(spark, records):
    rows = list(
        enumerate(
            record if isinstance(record, str | None) else json.dumps(record)
            for record in records
        )
    )
    df = spark.createDataFrame(rows, "conv_id long, record string")
    return df.selectExpr(
        "*", "0 AS layout", "0 AS turns", "0 AS parts", "0 AS fingerprint"
    )


def convert_and_collect(df, *layouts):
    rows = normalize_turns(df, *layouts).orderBy("conv_id").collect()
    return [
        (row.layout, row.turns and [tuple(turn) for turn in row.turns]) for row in rows
    ]


def test_detects_each_layout_ignoring_extra_fields(spark):
    examples = {
        "messages": {
            "messages": CONVERSATION_MESSAGES,
            "meta": {"prompt": "x", "a: B<": [1.5, {}]},
        },
        "speakers": {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        "instruction": {"output": "A", "input": "", "instruction": "Q", "system": None},
        "completion": {"prompt": "Q", "completion": "A"},
        "question": {"question": "Q", "answer": "A"},
        "request_log": {
            "request": {"messages": PROMPT_MESSAGES},
            "response": {"message": {"content": "A"}},
        },
    }
    expected = [(name, [("user", "Q"), ("assistant", "A")]) for name in LAYOUTS]
    assert convert_and_collect(make_records(spark, examples.values())) == expected


def test_handles_optional_fields_and_null_unknown_or_malformed_records(spark):
    records = [
        {"system": "S", "instruction": "Q", "input": "I", "output": 7},
        {"messages": [{"role": None, "content": "x"}, {"role": "tool"}]},
        {"prompt": "Q", "completion": "A", "answer": "B"},
        {"text": "unknown"},
        '{"prompt": ',
        "[1]",
        None,
    ]
    assert convert_and_collect(make_records(spark, records)) == [
        ("instruction", [("system", "S"), ("user", "Q\n\nI"), ("assistant", "7")]),
        ("messages", [("", "x"), ("tool", "")]),
        *[(None, None)] * 5,
    ]
    assert (
        compute_chat_digests(format_chats(make_records(spark, records)))
        .where("n_turns IS NULL")
        .count()
        == 5
    )


def test_accepts_custom_layouts_and_rejects_ambiguous_ones(spark):
    custom_layouts = {"note": [Turn("user", ["note.body"])]}
    assert convert_and_collect(
        make_records(spark, [{"note": {"body": "x"}}]), custom_layouts
    ) == [("note", [("user", "x")])]
    with pytest.raises(ValueError, match="look the same"):
        normalize_turns(
            make_records(spark, []), custom_layouts | {"again": custom_layouts["note"]}
        )


def test_field_paths_returns_all_leaf_paths(spark):
    record = F.parse_json(
        F.lit('{"a": [{"b": {"c": 1.5}}, {"d": [null]}], "e>: f": "g"}')
    )
    assert spark.range(1).select(field_paths(record)).first()[0] == [
        "a[].b.c",
        "a[].d[]",
        "e>: f",
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|turn|>", "<|role|>", "\n", "<|end|>")]
)
def test_text_containing_control_tokens_round_trips(spark, template):
    generator = Prose(13)
    fragments = ["<s>", "</s>", "[INST]", "[/INST]", "<|end|>", "&#60;", "&#38;", "/s>"]
    fragments += [*"<[&é😀\n\ufeff "]

    def make_random_turn():
        role = generator.choice(["user", "assistant", "assistant", "", "x[/INST]"])
        return role, "".join(generator.choices(fragments, k=generator.randint(0, 6)))

    chats = [
        [make_random_turn() for _ in range(size)] for size in [*range(1, 40), 3000]
    ]
    chats.append([("assistant", "long é " * 200_000)])
    records = [
        {"messages": [{"role": role, "content": text} for role, text in turns]}
        for turns in chats
    ]
    formatted_df = format_chats(make_records(spark, records), template)
    for row in parse_chats(formatted_df, template).collect():
        chat = chats[row.conv_id]
        assert [tuple(turn) for turn in row.turns] == chat
        assert row.learned == "".join(
            text for role, text in chat if role == "assistant"
        )
        assert (
            row.text.count(template.turn_end)
            == row.text.count(template.role_end)
            == len(chat)
        )
        for start, length in row.loss_spans:
            assert row.text.endswith(f"assistant{template.role_end}", 0, start)
            assert row.text.startswith(template.turn_end, start + length)


def test_rejects_overlapping_control_tokens():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(turn_start="###", turn_end="##")


def test_groups_rows_into_turns_in_deterministic_order(spark):
    rows = [
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, 2, "user", "a"),
        (1, None, None, None),
    ]
    df = spark.createDataFrame([*rows, (None, 0, "user", "c")], TURN_SCHEMA)
    actual_rows = turns_from_rows(
        df.selectExpr("*", "0 AS turns", "0 AS said")
    ).collect()
    assert {
        row.conv_id: [tuple(turn) for turn in row.turns] for row in actual_rows
    } == {
        1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b")],
        None: [("user", "c")],
    }


def format_in_parts(spark, rows, turns_per_part):
    df = spark.createDataFrame(rows, TURN_SCHEMA).selectExpr(
        "*", "9 AS part", "9 AS in_parts"
    )
    parts_df = turns_from_rows(df, turns_per_part)
    serialized_df = parts_df.withColumn("record", F.to_json(F.struct("turns")))
    layouts = {"turns": [Messages("turns", "role", "text")]}
    return format_chats(serialized_df, layouts=layouts, keys=PART_KEYS)


def test_long_conversation_splits_into_bounded_parts_and_merges_losslessly(spark):
    generator = Prose(18)
    roles = ["user", "assistant"]
    rows = [(1, i, roles[i % 2], f"{generator.text(i % 5)}</s>😀") for i in range(1000)]
    rows += [(None, i, "assistant", None if i else "x") for i in (None, -40, 3, 70, 70)]
    rows += [(2, 0, "user", "short"), (3, 500, "assistant", "starts late")]
    parts_df = format_in_parts(spark, rows, 16)
    assert parse_chats(parts_df).agg(F.max(F.size("turns"))).first()[0] == 16

    unsplit_df = format_in_parts(spark, rows, 1000).drop("part", "in_parts")
    assert sort_rows(merge_conversation_parts(parts_df).collect()) == sort_rows(
        unsplit_df.collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert merge_conversation_parts(format_in_parts(spark, [], 16)).isEmpty()
    assert compute_chat_digests(format_chats(make_records(spark, []))).isEmpty()
