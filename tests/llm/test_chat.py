"""Tests for linking tool calls to their results, using synthetic chats and tools."""

import json

import pytest

from tests.llm.prose import collect_sorted_by_id, with_conflicting_columns
from tiedmix.errors import ArgumentError
from tiedmix.llm.chat import link_tool_calls, build_transcripts
from tiedmix.llm.json_values import canonical, check_schema, parse_json, iter_violations

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
NON_NEGATIVE_INT_SCHEMA = {"type": "integer", "minimum": 0}
TOOLS = {
    "f": {
        "properties": {"x": NON_NEGATIVE_INT_SCHEMA},
        "required": ["x"],
        "additionalProperties": False,
    }
}


def call(call_id: str, x=1, name: str = "f") -> str:
    payload = {"name": name, "arguments": {"x": x}, "id": call_id}
    return f"<tool_call> {json.dumps(payload, indent=1)} </tool_call>"


def result(call_id: str, content="ok") -> str:
    payload = {"tool_call_id": call_id, "content": content}
    return f"<tool_response>{json.dumps(payload)}</tool_response>"


def collect_transcripts(spark, rows, **options) -> list:
    turns_df = with_conflicting_columns(spark.createDataFrame(rows, TURNS_SCHEMA))
    return collect_sorted_by_id(
        build_transcripts(link_tool_calls(turns_df, TOOLS), **options), "conv_id"
    )


def test_results_follow_their_calls_in_dependency_order(spark):
    calls = call("c", {"$ref": "b"}) + call("b", {"$ref": "a"}) + call("a", 2.0)
    chat = [
        ("user", 'Go "é"\n'),
        ("assistant", f"On it. {calls}"),
        ("tool", result("c", [3])),
        ("user", "Well?"),
        ("tool", result("b", {"z": 1, "y": None}) + result("a")),
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id in (1, 2)
        for turn, message in enumerate(chat)
    ]
    first, second = collect_transcripts(spark, rows[::-1] + rows[:2])
    tool_results = {"a": "ok", "b": {"y": None, "z": 1}, "c": [3]}
    arguments = {"a": 2, "b": {"$ref": "a"}, "c": {"$ref": "b"}}
    ordered_calls = [
        {"arguments": {"x": x}, "id": call_id, "name": "f"}
        for call_id, x in arguments.items()
    ]
    messages = [
        {"content": 'Go "é"\n', "role": "user"},
        {"content": "On it.", "role": "assistant", "tool_calls": ordered_calls},
        *(
            {"content": content, "name": "f", "role": "tool", "tool_call_id": call_id}
            for call_id, content in tool_results.items()
        ),
        {"content": "Well?", "role": "user"},
    ]
    expected = json.dumps(
        {"messages": messages}, separators=(",", ":"), ensure_ascii=False
    )
    assert first.transcript == second.transcript == expected
    assert (first.n_messages, first.n_calls, first.n_linked, first.valid) == (
        6,
        3,
        3,
        True,
    )


def test_reports_each_validation_error(spark):
    a, t = "assistant", "tool"
    chats_by_error = {
        "missing_result": [(a, call("a"))],
        "orphan_result": [(t, result("a"))],
        "repeated_result": [
            (a, call("a")),
            (t, result("a")),
            (t, result("a", "later")),
        ],
        "repeated_call_id": [(a, call("a")), (t, result("a")), (a, call("a", 2))],
        "result_before_call": [(t, result("a")), (a, call("a"))],
        "unknown_tool": [(a, call("a", name="g")), (t, result("a"))],
        "bad_argument:minimum": [(a, call("a", -1)), (t, result("a"))],
        "bad_argument:type": [(a, call("a", True)), (t, result("a"))],
        "dependency_cycle": [(a, call("a", {"$ref": "a"})), (t, result("a"))],
        "unknown_dependency": [(a, call("a", {"$ref": "b"})), (t, result("a"))],
        "later_dependency": [
            (a, call("a", {"$ref": "b"})),
            (a, call("b")),
            (t, result("a") + result("b")),
        ],
        "malformed_tool_call": [
            (a, "<tool_call>[1]</tool_call><tool_call>" + "[" * 100_000)
        ],
        "unknown_role": [(None, None)],
    }
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(chats_by_error.values())
        for turn, message in enumerate(chat)
    ]
    transcripts = collect_transcripts(spark, rows)
    assert [row.problems for row in transcripts] == [
        [error] for error in chats_by_error
    ]
    assert all(
        canonical(parse_json(row.transcript)) == row.transcript for row in transcripts
    )
    assert "later" in transcripts[2].transcript


def test_splits_long_and_null_id_conversations_without_data_loss(spark):
    rows = [(1, n, "user", f"long {n}") for n in range(25)] + [
        (2, 0, "user", "x" * 1_000_000)
    ]
    rows += [(None, None, "user", f"unnumbered {n}") for n in range(100)]
    transcripts = collect_transcripts(spark, rows, turns_per_part=10)
    contents = [
        [m["content"] for m in json.loads(row.transcript)["messages"]]
        for row in transcripts
    ]
    assert sorted(sum(contents, [])) == sorted(text for *_, text in rows)
    assert [f"long {n}" for n in range(10, 20)] in contents and max(
        map(len, contents)
    ) < 40
    assert collect_transcripts(spark, []) == []


@pytest.mark.parametrize(
    ("value", "schema", "broken"),
    [
        ({"y": 1}, TOOLS["f"], ["required", "forbidden"]),
        (
            [1, -1, 1.5],
            {"items": NON_NEGATIVE_INT_SCHEMA, "maxItems": 2},
            ["maxItems", "minimum", "type"],
        ),
        (True, {"enum": [1]}, ["enum"]),
        (
            "ab",
            {"anyOf": [NON_NEGATIVE_INT_SCHEMA, {"type": "string", "pattern": "^b"}]},
            ["anyOf"],
        ),
        (None, {"type": ["null", "string"], "minLength": 3}, []),
    ],
)
def test_reports_schema_violations(value, schema, broken):
    check_schema(schema)
    assert list(iter_violations(value, schema)) == broken


def test_json_parsing_and_schema_checks_are_strict():
    assert (
        canonical(parse_json('{"b": 1e2, "a": "\\u00e9\\ud800"}'))
        == '{"a":"é\\ud800","b":100}'
    )
    for text in ("NaN", "1e999", "[" * 100 + "]" * 100):
        with pytest.raises(ValueError):
            parse_json(text)
    with pytest.raises(ArgumentError, match="oneOf"):
        check_schema({"items": {"oneOf": []}})
