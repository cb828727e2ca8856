"""All conversations in this file are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from kinfold.llm import json_values
from kinfold.llm.tool_calls import (
    TOOL_CALLS_TYPE,
    format_conversations,
    link_tool_calls,
)

SCHEMA = f"conv_id long, turn long, role string, text string, tool_calls {TOOL_CALLS_TYPE}, tool_call_id string"
TOOLS = {
    "add": {
        "type": "object",
        "properties": {"a": {"type": "number"}},
        "required": ["a"],
    },
    "any": True,
}


def calls(
    conv_id: int | None,
    turn: int | None,
    *tool_calls: tuple | None,
    text: str | None = None,
) -> tuple:
    return conv_id, turn, "assistant", text, list(tool_calls), None


def result(
    conv_id: int | None,
    turn: int | None,
    call_id: str | None,
    text: str | None = "done",
) -> tuple:
    return conv_id, turn, "tool", text, None, call_id


def make_dependent_call(call_id: str, *dependency_ids: str) -> tuple:
    return (
        call_id,
        "any",
        json.dumps([{"$result": dependency_id} for dependency_id in dependency_ids]),
    )


def test_transcript_is_canonical_and_in_dependency_order(spark):
    log = [
        result(1, 3, "x", "2"),
        (1, 4, "assistant", "Four.", [], None),
        calls(
            1,
            1,
            ("y", "add", '{"a": {"$result": "x"}}'),
            ("x", "add", '{ "b": "\\u00e9", "a": 1.0 }'),
        ),
        (1, 0, "user", 'Add "it"\x1f\n', None, None),
        result(1, 2, "y", "4"),
    ]
    (row,) = format_conversations(spark.createDataFrame(log, SCHEMA), TOOLS).collect()
    assert row[:4] == (1, 0, 2, [])
    assert row.transcript == (
        '[{"content":"Add \\"it\\"\\u001f\\n","role":"user","type":"message"},'
        '{"arguments":{"a":1,"b":"é"},"id":"x","name":"add","type":"tool_call"},'
        '{"content":"2","id":"x","type":"tool_result"},'
        '{"arguments":{"a":{"$result":"x"}},"id":"y","name":"add","type":"tool_call"},'
        '{"content":"4","id":"y","type":"tool_result"},'
        '{"content":"Four.","role":"assistant","type":"message"}]'
    )


def test_independent_calls_keep_their_order_and_cycles_come_last(spark):
    tool_calls = [
        make_dependent_call(*ids) for ids in ("pq", "dbc", "ca", "qp", "ba", "a", "rp")
    ]
    rows = link_tool_calls(
        spark.createDataFrame([calls(1, 0, *tool_calls)], SCHEMA), TOOLS
    ).orderBy("step")
    assert [
        (row.call_id, "dependency_cycle" in row.problems) for row in rows.collect()
    ] == [(call_id, call_id in "pqr") for call_id in "acbdpqr"]


def test_reports_all_validation_errors(either_spark):
    log = [
        calls(
            1,
            1,
            ("a", "nope", None),
            ("b", "add", "{"),
            ("c", "add", '{"a": "1"}'),
            make_dependent_call("d", "f"),
            make_dependent_call("e", "z"),
        ),
        *(result(1, 2, call_id) for call_id in "abcde"),
        calls(
            1,
            3,
            make_dependent_call("f", "b"),
            make_dependent_call("g"),
            make_dependent_call("h"),
            make_dependent_call("a"),
            (None, "any", ""),
        ),
        *(
            result(1, 4, "f"),
            result(1, 0, "h"),
            result(1, 5, "a", "again"),
            result(1, 6, None),
            result(2, 4, "g"),
        ),
    ]
    linked = link_tool_calls(either_spark.createDataFrame(log, SCHEMA), TOOLS)
    rows = linked.orderBy("conv_id", "turn", "step").collect()
    assert [
        (row.call_id, row.result, *row.problems, *row.violations) for row in rows
    ] == [
        ("a", "done", "unknown_tool"),
        ("b", "done", "malformed_arguments"),
        ("c", "done", "invalid_arguments", "$.a: type"),
        ("d", "done", "unresolved_reference"),
        ("e", "done", "unresolved_reference"),
        ("f", "done"),
        ("g", None, "unanswered"),
        ("h", "done", "result_before_call"),
        ("a", "again", "reused_id"),
        (None, None, "missing_id", "unanswered"),
        (None, "done", "orphan_result"),
        ("g", "done", "orphan_result"),
    ]


def test_handles_nulls_duplicates_long_texts_and_column_collisions(either_spark):
    log = [
        calls(None, None, make_dependent_call("a"), text="x" * 3_000_000),
        result(None, 1, "a", None),
        (None,) * 6,
        calls(2, 0, None),
    ] * 3
    df = either_spark.createDataFrame(log, SCHEMA).withColumns(
        dict.fromkeys(["part", "at", "step", "key"], F.lit("x"))
    )
    first, second = format_conversations(df, TOOLS).orderBy("conv_id").collect()
    assert first[:4] == (None, 0, 1, []) and second[:4] == (
        2,
        0,
        1,
        ["missing_id", "unanswered", "unknown_tool"],
    )
    assert sorted(
        len(item.get("content", "call")) for item in json.loads(first.transcript)
    ) == [0, 0, 4, 3_000_000]


def test_large_conversation_with_reused_call_id_is_linked_in_order_and_split(
    either_spark,
):
    log = [
        row
        for turn in range(0, 500, 2)
        for row in (
            calls(1, turn, ("a", "any", str(turn))),
            result(1, turn + 1, "a", str(turn)),
        )
    ]
    parts = format_conversations(
        either_spark.createDataFrame(log, SCHEMA), TOOLS, part_size=100
    )
    rows = parts.orderBy("part").collect()
    assert [(row.part, row.n_calls) for row in rows] == [(0, 100), (1, 100), (2, 50)]
    values = [
        item.get("arguments", item.get("content"))
        for row in rows
        for item in json.loads(row.transcript)
    ]
    assert values == [value for turn in range(0, 500, 2) for value in (turn, str(turn))]


def test_handles_missing_tool_columns_and_empty_input(spark):
    messages = spark.createDataFrame(
        [(1, 0, "user", "Hi")], "conv_id long, turn int, role string, text string"
    )
    assert (
        format_conversations(messages, {}).first().transcript
        == '[{"content":"Hi","role":"user","type":"message"}]'
    )
    assert link_tool_calls(messages, {}).collect() == []
    assert format_conversations(spark.createDataFrame([], SCHEMA), {}).collect() == []


def test_canonical_numbers_and_key_order():
    text = '{"\\ufb33": [1.0, -0.0, 1e21, 1E20, 0.000001, 1e-7, 4.50, 12345678901234567890], "\\ud83d\\ude00": true}'
    expected = '{"😀":true,"\ufb33":[1,0,1e+21,100000000000000000000,0.000001,1e-7,4.5,12345678901234567890]}'
    assert json_values.canonical(json_values.parse(text)) == expected


@pytest.mark.parametrize(
    "text",
    [
        '{"a": 1, "a": 2}',
        "NaN",
        "1e999",
        '"\\ud800"',
        "[" * 200 + "]" * 200,
        "[" * 10**5,
    ],
    ids=range(6),
)
def test_rejects_json_without_canonical_form(text):
    with pytest.raises(ValueError):
        json_values.parse(text)


@pytest.mark.parametrize(
    ("schema", "good", "bad"),
    [
        ({"type": "integer"}, 1, True),
        ({"type": ["number", "null"]}, 1, "1"),
        ({"enum": [1, "a"]}, 1, True),
        ({"const": {"a": 1.0}}, {"a": 1}, {"a": 2}),
        ({"exclusiveMinimum": 0, "maximum": 5}, 5, 0),
        ({"maxLength": 2, "pattern": "^a"}, "a🙂", "abc"),
        ({"items": {"type": "string"}, "minItems": 1}, ["a"], ["a", 1]),
        (
            {"properties": {"a": True}, "additionalProperties": False},
            {"a": 1},
            {"b": 1},
        ),
        ({"anyOf": [{"type": "string"}, {"required": ["a"]}]}, {"a": None}, {}),
    ],
)
def test_schemas_are_enforced(schema, good, bad):
    json_values.check_schema(schema)
    assert [
        len(list(json_values.violations(value, schema, lambda _: False)))
        for value in (good, bad)
    ] == [0, 1]


def test_rejects_unsupported_schema_keyword():
    with pytest.raises(ValueError, match="multipleOf"):
        json_values.check_schema({"properties": {"a": {"multipleOf": 2}}})
