"""Test chat layouts, escaping and loss masks. All conversations are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    get_executed_plan,
    generate_text,
    sha256,
)
from weirline.llm.chat import (
    TEMPLATE,
    Template,
    audit,
    format_conversations,
    turns_to_records,
)
from weirline.llm.chat_layouts import Fields, Layout, canonical_turns, layout_census
from weirline.llm.corpus import CONVERSATIONS

ASKED = ("user", "q")
ANSWERED = ("assistant", "a")
CONTENT_PARTS = [{"type": "text", "text": "q"}, {"type": "text", "text": "!"}]
RECORDS = [
    ({"prompt": "q", "completion": "a"}, "prompt_completion", [ASKED, ANSWERED]),
    ({"response": "a", "prompt": "q"}, "prompt_response", [ASKED, ANSWERED]),
    ({"question": "q", "answer": 4}, "question_answer", [ASKED, ("assistant", "4")]),
    (
        {"request": {"prompt": "q"}, "response": {"text": "a"}},
        "request_log",
        [ASKED, ANSWERED],
    ),
    (
        {"system": "s", "instruction": "q", "input": "i", "output": "a"},
        "instruction_output",
        [("system", "s"), ("user", "q\n\ni"), ANSWERED],
    ),
    (
        {"instruction": "q", "output": None, "response": "a", "meta": {"id": [1]}},
        "instruction_response",
        [ASKED, ANSWERED],
    ),
    (
        {
            "messages": [
                {"role": "user", "content": CONTENT_PARTS},
                {"role": "tool", "content": None},
            ]
        },
        "messages",
        [("user", "q!"), ("tool", "")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "q"},
                {"from": "gpt", "value": "a"},
            ]
        },
        "dialog",
        [ASKED, ANSWERED],
    ),
    ({"role": None, "text": None}, "turn", [("", "")]),
    ({"title": "no chat"}, None, []),
    ([1], None, []),
]


def make_records_df(spark, texts):
    rows = [(conv_id, 0, text) for conv_id, text in enumerate(texts)]
    return spark.createDataFrame(rows, "conv_id bigint, position bigint, record string")


def make_turn_records(spark, rows):
    df = spark.createDataFrame(rows, CONVERSATIONS.schema)
    conflicting_columns = ["record", "position", "turns", "layout", "content", "part"]
    return turns_to_records(
        df.withColumns(dict.fromkeys(conflicting_columns, F.lit("unrelated")))
    )


def digests(conv_id: int | None, turns: list[tuple]) -> tuple:
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    assistant_text = "".join(text or "" for role, text in turns if role == "assistant")
    return (
        conv_id,
        len(turns),
        sha256(transcript),
        len(assistant_text),
        sha256(assistant_text),
    )


def test_normalizes_each_layout_to_canonical_turns(spark):
    texts = [*(json.dumps(record) for record, _, _ in RECORDS), "{broken", None]
    actual = canonical_turns(make_records_df(spark, texts)).orderBy("conv_id").collect()
    expected = [*(case[1:] for case in RECORDS), (None, []), (None, [])]
    assert [(row.layout, list(map(tuple, row.turns))) for row in actual] == expected
    assert actual[6].paths == ["messages[].content", "messages[].role"]


def test_selects_custom_layout_by_fingerprint(spark):
    custom_layout = Layout(
        "own", (Fields("user", ("a.b.c",)), Fields("assistant", ("d",)))
    )
    texts = [
        '{"a": {"b": {"c": "x"}}, "d": "y"}',
        '{"d": 1, "a": {"b": {"c": 2}}}',
        '{"d": 1}',
    ]
    assert_rows(
        layout_census(make_records_df(spark, texts), [custom_layout]),
        [
            (*custom_layout.fingerprints(), ["a.b.c", "d"], "own", 2),
            (sha256("d"), ["d"], None, 1),
        ],
    )


def test_formatting_matches_hand_computed_example(spark):
    texts = [json.dumps({"prompt": "é</s>", "completion": "a\\b"}), "{}"]
    text = r"[user|é<\/s>][assistant|a\\b]".replace("[", "<A>").replace("|", "<B>")
    template = Template("<A>", "<B>", "<C>")
    assert_rows(
        format_conversations(make_records_df(spark, texts), template),
        [
            (0, 0, text.replace("]", "<C>"), [{"start": 35, "end": 39}], 0),
            (1, 0, "", [], 1),
        ],
    )


def test_adversarial_texts_round_trip_without_injecting_control_tokens(spark):
    rng = random.Random(0)
    markers = [TEMPLATE.start, TEMPLATE.body, TEMPLATE.end]
    fragments = [
        *markers,
        *TEMPLATE.reserved,
        "\\",
        "<",
        "<\\",
        "|im_end|>",
        "<|im_",
        "$1",
        "\n",
        "é🙂",
    ]
    texts = [
        *("".join(rng.choices(fragments, k=6)) for _ in range(300)),
        *EDGE_CASE_TEXTS,
        generate_text(1, 200_000),
    ]
    roles = ["user", "assistant", "assistant", None, f"odd{TEMPLATE.body}\n"]
    rows = [(i % 40, i, rng.choice(roles), text) for i, text in enumerate(texts)]
    formatted_df = format_conversations(
        make_turn_records(spark, rng.sample(rows, len(rows)))
    )
    expected = [
        digests(conv_id, [row[2:] for row in rows if row[0] == conv_id])
        for conv_id in range(40)
    ]
    assert_rows(audit(formatted_df).drop("formatted_chars"), expected)
    all_text = "".join(row.text for row in formatted_df.collect())
    assert [all_text.count(marker) for marker in markers] == [len(rows)] * 3
    assert not any(token in all_text for token in TEMPLATE.reserved)


def test_orders_ties_duplicates_and_nulls_deterministically(spark):
    turns = [
        (1, *ANSWERED),
        (1, *ANSWERED),
        (1, "user", "p"),
        (1, *ASKED),
        (None, "user", "a"),
    ]
    formatted_df = format_conversations(
        make_turn_records(spark, [(None, *turn) for turn in turns[::-1]])
    )
    expected = digests(None, [turn[1:] for turn in turns])
    assert_rows(audit(formatted_df).drop("formatted_chars"), [expected])
    assert audit(format_conversations(make_turn_records(spark, []))).collect() == []


def test_parts_of_large_conversation_concatenate_to_full_text(spark):
    records_df = make_turn_records(
        spark, [(1, i, "assistant", str(i)) for i in range(5000)]
    )
    parts = (
        format_conversations(records_df, positions_per_part=1000)
        .orderBy("part")
        .collect()
    )
    assert [len(part.loss_spans) for part in parts] == [1000] * 5
    assert (
        "".join(part.text for part in parts)
        == format_conversations(records_df).first().text
    )


@pytest.mark.parametrize(
    "markers", [("##", "<b>", "<c>"), ("<a>", "<a>", "<c>"), ("<a>", "|", "")]
)
def test_rejects_ambiguous_templates(markers):
    with pytest.raises(ValueError):
        Template(*markers)


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark, small_tables):
    formatted_df = format_conversations(
        turns_to_records(CONVERSATIONS.load(spark, small_tables))
    )
    assert_native_plan(formatted_df)
    assert get_executed_plan(formatted_df).count("Exchange") == 1
