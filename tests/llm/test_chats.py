"""Tests for chat normalization and templating. All conversations are synthetic."""

import json
import random

from pyspark.sql import functions as F

from reelkin.llm.chat_layouts import (
    TURNS_TYPE,
    Layout,
    Turn,
    normalize_turns,
    extract_field_paths,
    collect_turns,
)
from reelkin.llm.chat_template import format_chats, parse_turns, extract_trained_texts
from reelkin.sources.tables import create_local_df

EXCHANGE = [("user", "hi"), ("assistant", "yo")]

RECORDS = [
    ({"prompt": "hi", "completion": "yo"}, "prompt", EXCHANGE),
    ({"completion": "yo", "prompt": "hi", "system": None}, "prompt", EXCHANGE),
    (
        {"prompt": "hi", "completion": "yo", "system": "s", "meta": {"id": 1}},
        "prompt",
        [("system", "s"), *EXCHANGE],
    ),
    ({"instruction": "hi", "input": "", "output": "yo"}, "instruction", EXCHANGE),
    (
        {"instruction": "a", "context": "b", "response": ""},
        "context",
        [("user", "a\n\nb"), ("assistant", "")],
    ),
    (
        {"question": "hi", "answer": 42},
        "question",
        [("user", "hi"), ("assistant", "42")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "hi"},
                {"from": "gpt", "value": "yo"},
            ]
        },
        "speakers",
        EXCHANGE,
    ),
    (
        {"messages": [{"role": "user", "content": "[1]"}, {"role": None}]},
        "messages",
        [("user", "[1]"), ("", "")],
    ),
    (
        {"messages": [{"role": "user", "content": [{"text": "h"}, {"text": "i"}]}]},
        "messages",
        EXCHANGE[:1],
    ),
    ({"prompt": "hi"}, None, None),
    ([1, 2], None, None),
]


def make_records_df(spark, records):
    rows = [(index, 0, record, "extra") for index, record in enumerate(records)]
    return create_local_df(
        spark, rows, "conv_id long, part long, record string, layout string"
    )


def as_pairs(turns):
    return None if turns is None else list(map(tuple, turns))


def test_field_paths_include_nested_fields_and_skip_nulls():
    assert extract_field_paths('{"a": [{"b": 1}, {"c": null}], "d": {"e": []}}') == {
        "a",
        "a[]",
        "a[].b",
        "d",
        "d.e",
    }
    assert (
        extract_field_paths("{")
        == extract_field_paths(None)
        == extract_field_paths("[" * 100_000)
        == set()
    )


def test_detects_and_normalizes_each_layout(spark):
    records = [*(json.dumps(record) for record, *_ in RECORDS), "{broken", "", None]
    actual = sorted(normalize_turns(make_records_df(spark, records)).collect())
    expected = [*(case[1:] for case in RECORDS), *[(None, None)] * 3]
    assert [(row.layout, as_pairs(row.turns)) for row in actual] == expected
    assert actual[0].fingerprint == actual[1].fingerprint != actual[2].fingerprint


def test_most_specific_custom_layout_takes_precedence(spark):
    general = Layout("general", (Turn("user", ("ticket.body",)),))
    specific = Layout(
        "specific", (*general.sources, Turn("assistant", ("reply.body",)))
    )
    records_df = make_records_df(
        spark, [json.dumps({"ticket": {"body": "hi"}, "reply": {"body": "yo"}})]
    )
    assert (
        as_pairs(normalize_turns(records_df, [general, specific]).first().turns)
        == EXCHANGE
    )


def test_collect_turns_sorts_and_splits_into_parts(spark):
    rows = [
        (1, 1, "b", "x"),
        (1, None, "a", None),
        (1, 1, "b", "x"),
        (1, 1, None, "z"),
        (1, 0, "c", "y"),
        (None,) * 4,
    ]
    parts_df = collect_turns(
        create_local_df(
            spark, rows, "conv_id long, turn long, role string, text string, part long"
        ),
        3,
    )
    assert {
        (row.conv_id, row.part): as_pairs(row.turns) for row in parts_df.collect()
    } == {
        (1, 0): [("c", "y"), ("", "z"), ("b", "x")],
        (1, 1): [("b", "x"), ("a", "")],
        (None, 0): [("", "")],
    }


def test_format_chats_adds_turn_markers_and_assistant_loss_spans(spark):
    rows = [(0, EXCHANGE, 1), (1, [], 1), (2, None, 1)]
    chats_df = spark.createDataFrame(rows, f"id int, turns {TURNS_TYPE}, formatted int")
    actual = [
        (row.formatted, as_pairs(row.loss_spans))
        for row in sorted(format_chats(chats_df).collect())
    ]
    expected_text = (
        "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nyo<|im_end|>\n"
    )
    assert actual == [
        (expected_text, [(expected_text.index("yo"), expected_text.index("yo") + 2)]),
        ("", []),
        (None, None),
    ]


def test_adversarial_turns_round_trip_without_marker_injection(spark):
    rng = random.Random(0)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "\r",
        "%",
        "%0A",
        "assistant",
        "😀",
        "$1",
        "",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    chats = [
        [
            (
                rng.choice(["assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(n % 7)
        ]
        for n in range(300)
    ]
    chats.append([("assistant", "<" + "\\" * 200_000 + "| long " * 50_000)])
    formatted_df = format_chats(
        spark.createDataFrame(enumerate(chats), f"id int, turns {TURNS_TYPE}")
    )
    text_col = F.col("formatted")
    spans_col = F.col("loss_spans")
    parsed_df = formatted_df.select(
        "id",
        text_col,
        parse_turns(text_col),
        extract_trained_texts(text_col, spans_col),
    )
    for index, formatted_text, turns, trained_texts in parsed_df.collect():
        assert as_pairs(turns) == chats[index] and formatted_text.count(
            "<|"
        ) == 2 * len(turns)
        assert trained_texts == [
            content for role, content in chats[index] if role == "assistant"
        ]


def test_normalize_and_format_handle_empty_input(spark):
    assert format_chats(normalize_turns(make_records_df(spark, []))).isEmpty()
