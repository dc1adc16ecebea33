"""Tests for chat layouts and templates. All conversations are synthetic."""

import hashlib
import json
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, expr, format_string, lit, when

from tests.llm.corpus import get_executed_plan
from tillbook.llm.chat_layouts import (
    LAYOUTS,
    FixedRoleTurn,
    to_canonical_turns,
    parse_json_records,
    summarize_schemas,
    table_to_records,
)
from tillbook.llm.chat_template import (
    INSTRUCTION_TEMPLATE,
    ChatTemplate,
    format_conversations,
    compute_round_trip_digests,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string, record string, layout string, step string"
USER_ASSISTANT_TURNS = [("user", "q"), ("assistant", "a")]
EXAMPLES = [
    (
        {
            "messages": [
                {"role": "user", "content": "q"},
                {"content": "a", "role": "assistant"},
            ],
            "prompt": "x",
        },
        USER_ASSISTANT_TURNS,
    ),
    (
        {
            "messages": [
                {
                    "role": "user",
                    "content": [{"text": "a"}, {"image": 1}, {"text": "b"}],
                }
            ]
        },
        [("user", "ab")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "q"},
                {"from": "gpt", "value": "a"},
            ]
        },
        USER_ASSISTANT_TURNS,
    ),
    ({"turns": [{"prompt": "q", "response": "a"}] * 2}, USER_ASSISTANT_TURNS * 2),
    (
        {"instruction": "q", "input": "more", "output": "a"},
        [("user", "q\n\nmore"), ("assistant", "a")],
    ),
    ({"output": "a", "instruction": "q", "input": ""}, USER_ASSISTANT_TURNS),
    (
        {"instruction": "q", "response": "a", "system": "s"},
        [("system", "s"), *USER_ASSISTANT_TURNS],
    ),
    (
        {"prompt": "q", "completion": None, "meta": {"tags": ["t"]}},
        [("user", "q"), ("assistant", "")],
    ),
    ({"prompt": "q", "response": "a"}, USER_ASSISTANT_TURNS),
    ({"question": "q", "answer": 42}, [("user", "q"), ("assistant", "42")]),
    ({"role": "tool", "content": "c"}, [("tool", "c")]),
    ({"role": None, "text": "t"}, [("", "t")]),
    ({"messages": [{"speaker": "user"}]}, []),
]


def formatted(spark, rows, **options):
    df = spark.createDataFrame([(*row, "x", "y", "z") for row in rows], TURNS_SCHEMA)
    return format_conversations(
        to_canonical_turns(table_to_records(df, position="turn")), **options
    )


def test_normalizes_mixed_layouts_and_reports_unrecognized_records(spark):
    lines = [*(json.dumps(record) for record, _ in EXAMPLES), "{cut off", None]
    records = parse_json_records(
        spark.createDataFrame(list(enumerate(lines)), "conv_id long, line string"),
        "line",
    )
    turns = sorted(to_canonical_turns(records).collect())
    assert [(row.conv_id, row.role, row.text) for row in turns] == [
        (index, *turn)
        for index, (_, expected) in enumerate(EXAMPLES)
        for turn in expected
    ]
    schema_summary = summarize_schemas(records).collect()
    assert {row.layout for row in schema_summary} == {*LAYOUTS, None}
    assert sorted(
        (row.paths, row.records)
        for row in schema_summary
        if row.layout in (None, "instruction_output")
    ) == [
        ([], 2),
        (["input", "instruction", "output"], 2),
        (["messages", "messages[].speaker"], 1),
    ]


def test_typed_table_with_mixed_layouts_yields_same_turns_as_json(spark, tmp_path):
    # A column can have only one type, so exclude the example whose content is a list.
    examples = [EXAMPLES[0], *EXAMPLES[2:-1]]
    lines = (
        json.dumps({"conv_id": index, **record})
        for index, (record, _) in enumerate(examples)
    )
    (tmp_path / "chats.json").write_text("\n".join(lines))
    extra_columns = {
        "votes": expr("map(1, 2)"),
        "took": expr("INTERVAL 1 DAY"),
        "a.b": lit(1),
        "record": lit(None),
    }
    records = table_to_records(
        spark.read.json(str(tmp_path)).withColumns(extra_columns)
    )
    assert {row.layout for row in summarize_schemas(records).collect()} == set(LAYOUTS)
    assert [
        (row.conv_id, row.role, row.text)
        for row in sorted(to_canonical_turns(records).collect())
    ] == [
        (index, *turn)
        for index, (_, expected) in enumerate(examples)
        for turn in expected
    ]


def test_layout_detection_ignores_columns_not_in_fields(spark):
    df = spark.sql(
        "SELECT 1 AS conv_id, 'user' AS role, 'said' AS text, 'p' AS prompt, 'r' AS response"
    )
    turns = to_canonical_turns(table_to_records(df, fields=["role", "text"]))
    assert turns.select("role", "text").collect() == [("user", "said")]


def test_layout_supports_deeply_nested_paths(spark):
    line = json.dumps({"a": {"b": {"c": {"d": {"asked": "q"}}}}})
    records = parse_json_records(
        spark.createDataFrame([(1, line)], "conv_id long, line string"), "line"
    )
    turns = to_canonical_turns(
        records, {"deep": [FixedRoleTurn("user", "a.b.c.d.asked")]}
    )
    assert turns.select("role", "text").collect() == [("user", "q")]


def test_digests_match_python_reference_on_sample_conversations(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/conversations.parquet")
    turns_by_conv_id = defaultdict(list)
    for row in df.orderBy("turn", "role", "text").collect():
        turns_by_conv_id[row.conv_id].append((row.role, row.text or ""))
    actual = compute_round_trip_digests(
        format_conversations(to_canonical_turns(table_to_records(df, position="turn")))
    ).collect()
    assert len(actual) == len(turns_by_conv_id)
    for row in actual:
        full_text = "".join(
            f"{role}\n{text}\n" for role, text in turns_by_conv_id[row.conv_id]
        )
        loss_text = "".join(
            text for role, text in turns_by_conv_id[row.conv_id] if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]
        assert [row.turns_sha256, row.loss_sha256, row.loss_chars] == [
            *digests,
            len(loss_text),
        ]


def test_formatted_text_and_loss_mask(spark):
    rows = [
        (1, 2, "assistant", "é😀</s>"),
        (1, 1, "user", "[INST] a\\b"),
        (1, 0, "system", None),
        (1, None, None, ""),
    ]
    (row,) = formatted(spark, rows).collect()
    assert (
        row.formatted
        == "[SYS][/SYS][INST][\\INST] a\\b[/INST]<s>é😀<\\/s></s>[TURN][SAYS][/TURN]"
    )
    assert [row.formatted[start:stop] for start, stop in row.loss_spans] == [
        "é😀<\\/s>"
    ]
    (row,) = formatted(spark, rows, learn_closing=True).collect()
    assert [row.formatted[start:stop] for start, stop in row.loss_spans] == [
        "é😀<\\/s></s>"
    ]


def test_arbitrary_roles_and_texts_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        *INSTRUCTION_TEMPLATE.markers,
        "\\",
        "[",
        "<",
        "s>",
        "/INST]",
        "$1",
        "\n",
        "😀",
        " ",
    ]

    def generate_random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    roles = ["user", "assistant", "system"]
    rows = [
        (
            n % 40 or None,
            n // 80,
            rng.choice([*roles, generate_random_text()]),
            generate_random_text(),
        )
        for n in range(800)
    ]
    rows += [*rows[:50], (99, 0, "assistant", "long </s>" * 100_000)]
    conversations = formatted(spark, rows)
    assert "Python" not in get_executed_plan(conversations)
    text = col("formatted")
    spans = col("loss_spans")
    parsed_columns = INSTRUCTION_TEMPLATE.read_turns(
        text
    ), INSTRUCTION_TEMPLATE.read_masked(text, spans)
    actual = conversations.select("conv_id", *parsed_columns).collect()
    assert len(actual) == 41
    for conv_id, turns, masked in actual:
        expected = [
            turn[1:] for turn in sorted(row[1:] for row in rows if row[0] == conv_id)
        ]
        assert turns == expected
        assert masked == [content for role, content in expected if role == "assistant"]


def test_read_masked_handles_boundary_offsets(spark):
    text = "".join(random.Random(0).choices("aé😀\n\r\u2028", k=4096))
    offsets = [0, 1, 1023, 1024, 1025, 2048, 4095, 4096]
    spans = [(start, stop) for start in offsets for stop in offsets if start <= stop]
    schema = "formatted string, spans array<struct<start: long, stop: long>>"
    df = spark.createDataFrame([(text, spans), (text, []), ("", [(0, 0)])], schema)
    actual = df.select(
        INSTRUCTION_TEMPLATE.read_masked(col("formatted"), col("spans"))
    ).collect()
    assert [masked for (masked,) in actual] == [
        [text[start:stop] for start, stop in spans],
        [],
        [""],
    ]


def test_conversation_with_many_turns_round_trips(spark):
    role = when(col("id") % 2 == 0, "user").otherwise("assistant").alias("role")
    text = format_string("turn %d é</s>", "id").alias("text")
    df = spark.range(60_000).select(
        lit(1).alias("conv_id"), col("id").alias("turn"), role, text
    )
    (actual,) = compute_round_trip_digests(
        format_conversations(to_canonical_turns(table_to_records(df, position="turn")))
    ).collect()
    loss_text = "".join(f"turn {turn} é</s>" for turn in range(1, 60_000, 2))
    assert (actual.n_turns, actual.loss_chars) == (60_000, len(loss_text))
    assert actual.loss_sha256 == hashlib.sha256(loss_text.encode()).hexdigest()


def test_empty_input_returns_no_rows(spark):
    assert compute_round_trip_digests(formatted(spark, [])).collect() == []


@pytest.mark.parametrize("markers", [("<a<b>", "</a>"), ("<a>", "<a>b"), ("<", "</a>")])
def test_rejects_markers_that_cannot_be_escaped(markers):
    with pytest.raises(ValueError):
        ChatTemplate({"user": markers}, INSTRUCTION_TEMPLATE.other)
