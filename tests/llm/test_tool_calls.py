"""Tests for linking, ordering, validating and serialising tool calls. All chats are synthetic."""

import json
import random

import pytest
from corpora import assert_no_python_udf_or_rdd
from pyspark.sql.functions import lit, parse_json
from samples import make_dataframe, values
from support import settings

from geostrata.llm.json_schema import find_violations
from geostrata.llm.tool_calls import format_chats

MESSAGE_SCHEMA = (
    "conv_id long, turn int, role string, text string,"
    " call_id string, tool string, depends_on array<string>"
)
BOOKING_SCHEMA = {
    "type": "object",
    "required": ["seats", "legs"],
    "additionalProperties": False,
    "properties": {
        "seats": {"type": "integer", "minimum": 1, "maximum": 9},
        "cabin": {"enum": ["economy", 1, None]},
        "note": {"type": ["string", "null"]},
        "legs": {
            "type": "array",
            "items": {"required": ["to"], "additionalProperties": {"type": "string"}},
        },
    },
}


@pytest.fixture(scope="module")
def tools(spark):
    rows = [("book", json.dumps(BOOKING_SCHEMA))] * 2 + [
        ("any", None),
        ("broken", "{"),
        (None, "{}"),
    ]
    return make_dataframe(spark, rows, "tool string, parameters string")


def make_tool_call(turn, call_id, *depends_on, conv_id=1, tool="any", arguments="{}"):
    return conv_id, turn, "tool_call", arguments, call_id, tool, list(depends_on)


def result(turn, call_id, text="ok", conv_id=1):
    return conv_id, turn, "tool", text, call_id


def to_canonical_json(value):
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def test_chat_is_linked_ordered_and_serialised_as_canonical_json(
    spark, tools, either_join
):
    rows = [
        (1, 0, "user", 'Say "ñ"\n'),
        result(1, "b", '{"z": 1.50, "a": [ true, null ]}'),
        make_tool_call(
            2,
            "b",
            "a",
            "a",
            tool="book",
            arguments='{ "seats": 2, "legs": [{"to": "\\u00e9"}]}',
        ),
        make_tool_call(3, "a"),
        (1, 4, "assistant", "Done."),
        result(5, "a", "3 seats left"),
        result(0, "a", conv_id=2),
    ]
    booking = {"arguments": {"seats": 2, "legs": [{"to": "é"}]}, "depends_on": ["a"]}
    first_chat = [
        {"role": "user", "content": 'Say "ñ"\n'},
        {"role": "tool_call", "call_id": "a", "tool": "any", "arguments": {}},
        {"role": "tool", "call_id": "a", "tool": "any", "content": "3 seats left"},
        {"role": "tool_call", "call_id": "b", "tool": "book", **booking},
        {
            "role": "tool",
            "call_id": "b",
            "tool": "book",
            "content": {"z": 1.5, "a": [True, None]},
        },
        {"role": "assistant", "content": "Done."},
    ]
    second_chat = [{"role": "tool", "call_id": "a", "content": "ok"}]
    assert values(format_chats(make_dataframe(spark, rows, MESSAGE_SCHEMA), tools)) == [
        (1, 0, 6, 2, [], to_canonical_json(first_chat)),
        (2, 0, 1, 0, ["orphan_result"], to_canonical_json(second_chat)),
    ]


def test_random_call_graphs_are_sorted_topologically(spark, tools):
    rng, rows = random.Random(19), []
    for conv_id in range(30):
        call_ids = rng.sample("abcdefgh", 8)
        for index, call_id in enumerate(call_ids):
            dependencies = rng.sample(call_ids[:index], min(index, rng.randrange(3)))
            rows.append(
                make_tool_call(
                    rng.randrange(6), call_id, *dependencies, conv_id=conv_id
                )
            )
            rows.append(result(rng.randrange(6), call_id, conv_id=conv_id))

    completed = set()
    for conv_id, *_, problems, chat in values(
        format_chats(make_dataframe(spark, rows, MESSAGE_SCHEMA), tools, 4)
    ):
        messages = json.loads(chat)
        for call, response in zip(messages[::2], messages[1::2], strict=True):
            assert (response["role"], response["call_id"], problems) == (
                "tool",
                call["call_id"],
                [],
            )
            assert {
                (conv_id, call_id) for call_id in call.get("depends_on", ())
            } <= completed
            completed.add((conv_id, call["call_id"]))
    assert len(completed) == 30 * 8


def test_conversation_with_duplicate_turns_is_split_into_bounded_parts(spark, tools):
    skewed_rows = [(None, None, "user", "again")] * 250 + [
        result(1, "stuck", conv_id=None)
    ] * 149
    skewed_rows += [
        make_tool_call(2, "a", conv_id=None),
        result(3, "a", conv_id=None),
        (None, 4, "user", "end"),
    ]
    large_rows = [(1, turn, "user", str(turn) * 6000) for turn in range(4)]
    sparse_rows = [(2, turn * 10**6, "user", "hello") for turn in range(3)]
    messages_df = make_dataframe(
        spark, skewed_rows + large_rows + sparse_rows, MESSAGE_SCHEMA
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        chats_df = format_chats(
            messages_df, tools, part_messages=100, part_bytes=10_000
        )
        parts = {
            (row.conv_id, row.part): json.loads(row.chat) for row in chats_df.collect()
        }

    expected_sizes = {None: [100, 100, 100, 101, 1], 1: [2, 2], 2: [3]}
    assert {key: len(part) for key, part in parts.items()} == {
        (conv_id, part): size
        for conv_id, sizes in expected_sizes.items()
        for part, size in enumerate(sizes)
    }
    roles = [message["role"] for part in range(5) for message in parts[None, part]]
    assert roles == [row[2] for row in skewed_rows]
    assert [message["content"] for message in parts[1, 0] + parts[1, 1]] == [
        r[3] for r in large_rows
    ]


def test_reports_each_problem_without_dropping_messages(spark, tools):
    cases = {
        "dependency_cycle": [
            make_tool_call(0, "a", "c"),
            make_tool_call(1, "b", "a"),
            make_tool_call(2, "c", "b", "c"),
        ],
        "duplicate_call": [make_tool_call(0, "a"), make_tool_call(0, "a")],
        "unknown_dependency": [make_tool_call(0, "a", "never")],
        "unknown_tool": [
            make_tool_call(0, "a", tool="other"),
            make_tool_call(1, "b", tool=None),
        ],
        "unreadable_arguments": [
            make_tool_call(0, "a", arguments="{} {}"),
            make_tool_call(1, "b", arguments=None),
        ],
        "unreadable_schema": [make_tool_call(0, "a", tool="broken")],
        "$.legs: required": [
            make_tool_call(0, "a", tool="book", arguments='{"seats": 1}')
        ],
    }
    for calls in cases.values():
        calls += [result(9, call_id) for call_id in {row[4] for row in calls}]
    cases |= {
        "missing_result": [make_tool_call(0, "a"), make_tool_call(1, None)],
        "duplicate_result": [make_tool_call(0, "a"), result(1, "a"), result(2, "a")],
        "orphan_result": [result(0, "a"), result(1, None)],
    }
    rows = [
        (conv_id, *row[1:])
        for conv_id, case_rows in enumerate(cases.values())
        for row in case_rows
    ]
    chats_df = format_chats(make_dataframe(spark, rows, MESSAGE_SCHEMA), tools)
    actual = [row[1:] for row in values(chats_df, "conv_id", "problems", "n_messages")]
    assert actual == [
        ([problem], len(case_rows)) for problem, case_rows in cases.items()
    ]


def test_validates_nested_arguments(spark):
    expected = {
        '{"seats": 9.0, "legs": [], "cabin": null, "note": null}': [],
        '{"seats": 0, "legs": {}}': ["$.legs: type", "$.seats: minimum"],
        '{"seats": 1, "legs": [], "cabin": "1"}': ["$.cabin: enum"],
        '{"seats": 9.5, "legs": [7]}': ["$.seats: maximum", "$.seats: type"],
        '{"seats": "2", "legs": [], "pet": 1}': ["$.pet: not allowed", "$.seats: type"],
        '{"seats": null, "legs": [], "note": true}': ["$.note: type", "$.seats: type"],
        '{"legs": [{"to": "x"}, {"via": 1}]}': [
            "$.legs[1].to: required",
            "$.legs[1].via: type",
            "$.seats: required",
        ],
        "[]": ["$: type"],
    }
    arguments_df = make_dataframe(spark, [(text,) for text in expected], "text string")
    violations = find_violations(
        parse_json("text"), parse_json(lit(json.dumps(BOOKING_SCHEMA)))
    )
    assert dict(arguments_df.select("text", violations).collect()) == expected


def test_constraints_apply_only_to_matching_types(spark):
    cases = [
        ("const", {"a": [1]}, [{"a": [1.0]}], [{"a": []}, None]),
        ("const", None, [None], ["null", 0]),
        ("exclusiveMinimum", 0, [0.5, "-1"], [0, -1]),
        ("exclusiveMinimum", True, [0], []),
        ("exclusiveMaximum", 1, [0.5, True], [1, 2]),
        ("minLength", 2, ["ab", 7, []], ["", "🌳"]),
        ("maxLength", 1, ["🌳", 123, ["a", "b"]], ["ab"]),
        ("minItems", 1, [[None], "", {}], [[]]),
        ("maxItems", 1, [[[1, 2]], "ab"], [[1, 2]]),
    ]
    expected = {
        (json.dumps(value), json.dumps({keyword: bound})): violations
        for keyword, bound, valid, invalid in cases
        for inputs, violations in ((valid, []), (invalid, [f"$: {keyword}"]))
        for value in inputs
    }
    input_df = make_dataframe(spark, list(expected), "value string, schema string")
    validated_df = input_df.select(
        "*", find_violations(parse_json("value"), parse_json("schema"))
    )
    assert {
        (value, schema): violations
        for value, schema, violations in validated_df.collect()
    } == expected


def test_reports_unsupported_schema_keywords(spark):
    cases = [
        ("$ref", "#/$defs/leg", [{}, None], []),
        *(
            (name, [{"type": "string"}], [1], [])
            for name in ("anyOf", "oneOf", "allOf")
        ),
        ("pattern", "^a", ["b"], [1]),
        ("multipleOf", 2, [3], ["3"]),
        ("minProperties", 1, [{}], [[]]),
        ("uniqueItems", True, [[1, 1]], ["aa"]),
        ("uniqueItems", False, [], [[1, 1]]),
        ("items", [{"type": "string"}], [[1]], [1]),
        ("description", "pattern", [], ["b"]),
        ("properties", {"pattern": {}}, [], [{"pattern": "b"}]),
    ]
    expected = {
        (
            json.dumps({"a": value}),
            json.dumps({"properties": {"a": {keyword: setting}}}),
        ): violations
        for keyword, setting, flagged, unaffected in cases
        for inputs, violations in (
            (flagged, [f"$.a: unchecked keyword {keyword}"]),
            (unaffected, []),
        )
        for value in inputs
    }
    for bound, flag in (
        ("minimum", "exclusiveMinimum"),
        ("maximum", "exclusiveMaximum"),
    ):
        expected["0", json.dumps({bound: 0, flag: True})] = [
            f"$: unchecked keyword {flag}"
        ]
    input_df = make_dataframe(spark, list(expected), "value string, schema string")
    validated_df = input_df.select(
        "*", find_violations(parse_json("value"), parse_json("schema"))
    )
    assert {
        (value, schema): violations
        for value, schema, violations in validated_df.collect()
    } == expected


def test_plain_chats_handle_edge_cases_and_column_name_collisions(spark, tools):
    long_text = "wörd " * 200_000
    rows = [
        (None, None, None, None),
        (None, 3, "user", ""),
        *[(1, 0, "user", long_text)] * 2,
    ]
    messages_df = make_dataframe(
        spark, rows, "conv_id long, turn int, role string, text string"
    )
    colliding_columns = dict.fromkeys(
        ["conversation", "json", "place", "value", "part"], lit(1)
    )
    assert values(
        format_chats(messages_df.withColumns(colliding_columns), tools),
        "conv_id",
        "chat",
    ) == [
        (None, to_canonical_json([{"content": ""}, {"content": "", "role": "user"}])),
        (1, to_canonical_json([{"content": long_text, "role": "user"}] * 2)),
    ]
    assert (
        format_chats(
            make_dataframe(spark, [], MESSAGE_SCHEMA), tools.limit(0)
        ).collect()
        == []
    )


def test_linking_and_splitting_use_no_python_udf_or_rdd(spark, tools):
    messages_df = make_dataframe(
        spark,
        [make_tool_call(0, "a", "b"), make_tool_call(1, "b"), result(2, "a")],
        MESSAGE_SCHEMA,
    )
    assert_no_python_udf_or_rdd(
        lambda: format_chats(messages_df, tools, part_messages=2)
    )
