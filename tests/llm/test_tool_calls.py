"""Tests for tool call linking and transcript building. All chat messages are synthetic."""

import json

import pytest
from pyspark.sql.functions import lit, parse_json

from cartlake.llm.tool_calls import (
    MESSAGES_SCHEMA,
    matches_json_schema,
    link_tool_calls,
    build_transcripts,
)

TOOLS = {
    "find": {
        "type": "object",
        "properties": {"q": {"type": "string"}},
        "required": ["q"],
    },
    "any": {},
}


def make_tool_call(call_id, *depends_on, name="any", arguments="{}"):
    return (call_id, name, arguments, list(depends_on))


def tool_call_message(conv_id, turn, *calls):
    return (conv_id, turn, "assistant", None, list(calls), None)


def tool_result_message(conv_id, turn, call_id, text="done"):
    return (conv_id, turn, "tool", text, None, call_id)


def text_message(conv_id, turn, text, role="user"):
    return (conv_id, turn, role, text, None, None)


def link_messages(spark, rows, **options):
    conflicting_columns = {
        name: lit(name) for name in ("place", "position", "json", "problems", "name")
    }
    return link_tool_calls(
        spark.createDataFrame(rows, MESSAGES_SCHEMA).withColumns(conflicting_columns),
        TOOLS,
        **options,
    )


def test_results_follow_their_calls_in_dependency_order(spark):
    arguments = '{ "z": [1.50, {"b": null, "a": "\\u00e9"}], "q": "x" }'
    rows = [
        tool_result_message(1, 0, "c", "third"),
        text_message(1, 1, 'say "hi"\n'),
        tool_call_message(
            1,
            2,
            make_tool_call("c", "b", "a"),
            make_tool_call("b", "a"),
            make_tool_call("a", name="find", arguments=arguments),
        ),
        text_message(1, 3, "thanks"),
        tool_result_message(1, 4, "b", "second"),
        tool_result_message(1, None, "a", "first"),
    ]
    [result] = build_transcripts(link_messages(spark, rows + rows)).collect()
    calls = [
        {"id": "a", "name": "find", "arguments": json.loads(arguments)},
        {"id": "b", "name": "any", "arguments": {}, "depends_on": ["a"]},
        {"id": "c", "name": "any", "arguments": {}, "depends_on": ["a", "b"]},
    ]
    expected = [
        {"role": "user", "content": 'say "hi"\n'},
        {"role": "assistant", "tool_calls": calls},
        {"role": "tool", "content": "first", "tool_call_id": "a", "name": "find"},
        {"role": "tool", "content": "second", "tool_call_id": "b", "name": "any"},
        {"role": "tool", "content": "third", "tool_call_id": "c", "name": "any"},
        {"role": "user", "content": "thanks"},
    ]
    assert result["json"] == json.dumps(
        expected, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )
    assert (result["n_messages"], result["n_calls"], result["problems"]) == (6, 3, [])


def test_reports_validation_errors_without_dropping_messages(spark):
    cases = {
        "unknown_role": [text_message(0, 0, None, role=None)],
        "unknown_tool": [
            tool_call_message(1, 0, make_tool_call("a", name=None)),
            tool_result_message(1, 1, "a"),
        ],
        "malformed_arguments": [
            tool_call_message(2, 0, make_tool_call("a", arguments='{"q":')),
            tool_result_message(2, 1, "a"),
        ],
        "invalid_arguments": [
            tool_call_message(
                3, 0, make_tool_call("a", name="find", arguments='{"q": 1}')
            ),
            tool_result_message(3, 1, "a"),
        ],
        "cyclic_dependency": [
            tool_call_message(4, 0, make_tool_call("a", "b"), make_tool_call("b", "a")),
            tool_result_message(4, 1, "a"),
            tool_result_message(4, 1, "b"),
        ],
        "unresolved_dependency": [
            tool_call_message(5, 0, make_tool_call("a", "b")),
            tool_call_message(5, 1, make_tool_call("b")),
            tool_result_message(5, 2, "a"),
            tool_result_message(5, 2, "b"),
        ],
        "duplicate_call_id": [
            tool_call_message(6, 0, make_tool_call("a")),
            tool_call_message(6, 1, make_tool_call("a")),
            tool_result_message(6, 2, "a"),
        ],
        "unanswered_call": [
            tool_call_message(7, 0, make_tool_call("a"), make_tool_call(None), None)
        ],
        "duplicate_result": [
            tool_call_message(8, 0, make_tool_call("a")),
            tool_result_message(8, 1, "a"),
            tool_result_message(8, 2, "a"),
        ],
        "orphan_result": [
            tool_result_message(9, 0, "a"),
            tool_result_message(9, 1, None),
        ],
        None: [
            tool_call_message(None, 0, make_tool_call("a")),
            tool_result_message(None, 1, "a"),
            tool_call_message(None, 2, make_tool_call("b", "a")),
            tool_result_message(None, 3, "b"),
        ],
    }
    transcripts = build_transcripts(
        link_messages(spark, [row for rows in cases.values() for row in rows])
    ).collect()
    assert {
        row["conv_id"]: (row["problems"], row["n_messages"]) for row in transcripts
    } == {
        rows[0][0]: ([problem] if problem else [], len(rows))
        for problem, rows in cases.items()
    }


def test_splits_long_conversation_into_ordered_parts(spark):
    texts = [f"turn {turn}" for turn in range(250)] + ["x" * 500_000, ""]
    rows = [text_message(1, turn, text) for turn, text in enumerate(texts)] + [
        text_message(2, 0, "tie"),
        text_message(2, 0, "other tie"),
    ]
    parts = (
        build_transcripts(link_messages(spark, rows, small_group=20), part_messages=100)
        .orderBy("conv_id", "part")
        .collect()
    )
    assert [row[:3] for row in parts] == [
        (1, 0, 100),
        (1, 1, 100),
        (1, 2, 52),
        (2, 0, 2),
    ]
    assert [
        message["content"] for row in parts[:3] for message in json.loads(row["json"])
    ] == texts


def test_empty_input_returns_no_transcripts(spark):
    assert build_transcripts(link_messages(spark, [])).collect() == []


def test_validates_json_schema_keywords(spark):
    schema = {
        "type": "object",
        "required": ["n"],
        "additionalProperties": False,
        "properties": {
            "n": {"type": "integer", "minimum": 1, "maximum": 9},
            "code": {
                "type": ["string", "null"],
                "pattern": "^[a-z]+$",
                "minLength": 2,
                "maxLength": 3,
            },
            "mode": {"enum": ["a", 2, True]},
            "rows": {
                "type": "array",
                "items": {"type": "object", "additionalProperties": {"type": "number"}},
            },
        },
    }
    valid_values = [
        {"n": 1},
        {"n": 9.0, "code": None},
        {"n": 2, "code": "abc", "mode": 2, "rows": [{"x": 1e300}, {}]},
    ]
    violations = [
        {"n": "1"},
        {"n": 1.5},
        {"n": 0},
        {"n": 10},
        {"n": None},
        {"code": "a"},
        {"code": "abcd"},
        {"code": "A1"},
    ]
    violations += [
        {"mode": "2"},
        {"rows": {}},
        {"rows": [None]},
        {"rows": [{"x": "1"}]},
        {"other": 1},
    ]
    values = [
        *valid_values,
        {},
        [],
        None,
        *({"n": 1} | violation for violation in violations),
    ]
    df = spark.createDataFrame(
        [(json.dumps(value),) for value in values], "value string"
    )
    actual = [
        row[0]
        for row in df.select(matches_json_schema(parse_json("value"), schema)).collect()
    ]
    assert actual == [True] * len(valid_values) + [False] * (
        len(values) - len(valid_values)
    )
    with pytest.raises(ValueError, match="oneOf"):
        matches_json_schema(parse_json("value"), {"oneOf": []})
