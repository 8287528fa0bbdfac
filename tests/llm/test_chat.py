"""Tests for linking tool calls to their results. All turns, tools and results are synthetic."""

import json

import pytest
from pyspark.sql.functions import lit

from caretrail.llm import json_values
from caretrail.llm.chat import format_conversations
from tests.support import collect_tuples

MESSAGE_SCHEMA = (
    "conv_id long, turn long, role string, text string,"
    " tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string"
)
ADD_TOOL_SCHEMA = {
    "type": "object",
    "properties": {
        "terms": {
            "type": "array",
            "items": {"type": "integer", "minimum": 0},
            "maxItems": 2,
        },
        "unit": {"anyOf": [{"enum": ["m", 1]}, {"type": "null"}]},
    },
    "required": ["terms"],
    "additionalProperties": False,
}


def make_tool_call_message(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, list(calls), None


def add(call_id, *terms):
    terms = [{"$result": term} if isinstance(term, str) else term for term in terms]
    return call_id, "add", json.dumps({"terms": terms})


def result(conv_id, turn, call_id, text="ok"):
    return conv_id, turn, "tool", text, None, call_id


def format_rows(spark, rows, **options):
    conflicting_columns = dict.fromkeys(
        ["json", "place", "message", "position", "problems"], lit(1)
    )
    messages = (
        spark.createDataFrame(rows, MESSAGE_SCHEMA)
        .coalesce(2)
        .withColumns(conflicting_columns)
    )
    return format_conversations(messages, {"add": ADD_TOOL_SCHEMA}, **options)


def test_outputs_canonical_json_with_results_after_calls_in_dependency_order(spark):
    question = (1, 0, "user", 'Sum "é"\n', None, None)
    non_canonical_call = ("a", "add", '{ "unit": null, "terms": [1.0, 2e0] }')
    rows = [
        result(1, 9, "a", "3"),
        (1, 3, "assistant", "7", None, None),
        result(1, -1, "b", "7"),
        make_tool_call_message(1, 1, add("b", "a", 4), non_canonical_call),
        question,
        question,
    ]
    expected = (
        '[{"content":"Sum \\"é\\"\\n","role":"user"},'
        '{"content":"","role":"assistant","tool_calls":['
        '{"arguments":{"terms":[1,2],"unit":null},"id":"a","name":"add"},'
        '{"arguments":{"terms":[{"$result":"a"},4]},"id":"b","name":"add"}]},'
        '{"content":"3","role":"tool","tool_call_id":"a"},'
        '{"content":"7","role":"tool","tool_call_id":"b"},'
        '{"content":"7","role":"assistant"}]'
    )
    assert collect_tuples(format_rows(spark, rows)) == [
        (1, 0, 5, 2, expected, [], True)
    ]


def test_reports_validation_errors_without_dropping_messages(spark):
    def make_calls_with_results(*calls):
        return [
            make_tool_call_message(0, 1, *calls),
            *(result(0, 2, call[0]) for call in calls),
        ]

    cases = [
        ([make_tool_call_message(0, 1, add("a"))], ["a: no result"]),
        ([result(0, 1, "a")], ["a: no call"]),
        (
            [*make_calls_with_results(add("a")), result(0, 2, "a", "again")],
            ["a: repeated result"],
        ),
        (
            [
                *make_calls_with_results(add("a")),
                make_tool_call_message(0, 5, add("a")),
            ],
            ["a: repeated call"],
        ),
        (
            make_calls_with_results(add("a", "b"), add("b", "a"), add("c")),
            ["a: cycle", "b: cycle"],
        ),
        (make_calls_with_results(add("a", "z")), ["z: unknown dependency"]),
        (
            [
                *make_calls_with_results(add("a", "z")),
                make_tool_call_message(0, 5, add("z")),
                result(0, 6, "z"),
            ],
            ["z: later dependency"],
        ),
        (
            [
                *make_calls_with_results(add("a", "z")),
                make_tool_call_message(0, 0, add("z")),
                result(0, 6, "z"),
            ],
            [],
        ),
        (make_calls_with_results(("a", "divide", None)), ["a: unknown tool"]),
        (
            make_calls_with_results(("a", "add", '{"terms": [1')),
            ["a: malformed arguments"],
        ),
        (
            make_calls_with_results(("a", "add", '{"terms": "\\ud800"}')),
            ["a: malformed arguments"],
        ),
        (
            make_calls_with_results(("a", "add", "[" * 100_000)),
            ["a: malformed arguments"],
        ),
        (make_calls_with_results(add("a", -1)), ["a: $.terms[0] minimum"]),
        ([make_tool_call_message(0, 1, None)], ["None: no id", "None: unknown tool"]),
        (
            [result(0, 1, None), (0, 2, None, None, None, None)],
            ["turn 1: no id", "turn 2: no role"],
        ),
    ]
    rows = [
        (conv_id, *row[1:])
        for conv_id, (messages, _) in enumerate(cases)
        for row in messages
    ]
    actual = format_rows(spark, rows).orderBy("conv_id").collect()
    assert [
        (len(json.loads(row.json)), row.problems, row.is_valid) for row in actual
    ] == [(len(messages), problems, not problems) for messages, problems in cases]


def test_splits_long_conversation_with_null_id_into_ordered_parts(spark, tiny_tasks):
    long_text = "word " * 300_000
    rows = [(None, None, "system", long_text, None, None)]
    for turn in range(60):
        rows += [
            make_tool_call_message(None, turn, add(f"c{turn}")),
            result(None, 99, f"c{turn}", str(turn)),
        ]
    parts = format_rows(spark, rows, messages_per_part=50).orderBy("part").collect()
    assert [(part.n_messages, part.is_valid) for part in parts] == [(50, True)] * 2 + [
        (21, True)
    ]
    contents = [
        message["content"] for part in parts for message in json.loads(part.json)
    ]
    assert contents[::2] == [long_text, *map(str, range(60))]


def test_orders_tied_turns_independently_of_input_order(spark):
    rows = [(1, 0, "user", text) for text in "abcdef"]
    input_dfs = [
        spark.createDataFrame(r, "conv_id int, turn int, role string, text string")
        for r in (rows, rows[::-1])
    ]
    forward_result, reversed_result = (
        format_conversations(df, {}).collect() for df in input_dfs
    )
    assert forward_result == reversed_result and forward_result[0].n_messages == 6


def test_empty_input_returns_no_rows(spark):
    assert format_rows(spark, []).collect() == []


@pytest.mark.parametrize(
    "text, expected",
    [
        ('{"terms": [0, 2.0], "unit": 1.0}', []),
        ("[]", ["$ type"]),
        ('{"other": 1}', ["$ required", "$.other unexpected"]),
        (
            '{"terms": [true, 1.5, 2]}',
            ["$.terms maxItems", "$.terms[0] type", "$.terms[1] type"],
        ),
        ('{"terms": [], "unit": true}', ["$.unit anyOf"]),
    ],
)
def test_schema_violations_include_json_path(text, expected):
    assert (
        list(json_values.violations(json_values.parse(text), ADD_TOOL_SCHEMA))
        == expected
    )


@pytest.mark.parametrize("text", ['{"a": 1, "a": 2}', "NaN", "1e999"])
def test_rejects_ambiguous_json(text):
    with pytest.raises(ValueError):
        json_values.parse(text)


def test_rejects_unsupported_schema_keyword():
    with pytest.raises(ValueError, match="oneOf"):
        json_values.validate_schema_keywords({"properties": {"x": {"oneOf": []}}})
