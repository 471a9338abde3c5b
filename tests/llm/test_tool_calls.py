"""Tests for linking, ordering, validating and serialising tool calls. All conversations are synthetic."""

import json
import random
import re
from graphlib import TopologicalSorter

import pytest
from pyspark.sql import functions as F

from holdfast.llm import tool_calls
from holdfast.llm.json_schema import collect_keywords_by_level, violations
from holdfast.llm.tool_calls import (
    CALL,
    RESULT,
    format_conversations,
    validate_tool_calls,
)
from holdfast.runtime import create_small_dataframe
from tests.llm.corpus import to_multiset, with_conflicting_columns

MESSAGE_SCHEMA = """conv_id long, turn long, role string, text string,
    call_id string, tool string, arguments string, after array<string>"""
STOP_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "properties": {"city": {"type": "string", "minLength": 2}},
}
ROUTE_SCHEMA = {
    "type": "object",
    "additionalProperties": False,
    "properties": {
        "seats": {"type": "integer", "minimum": 1, "maximum": 9},
        "mode": {"enum": ["rail", 2, None]},
        "note": {"type": ["string", "null"], "maxLength": 3},
        "stops": {"type": "array", "maxItems": 2, "items": STOP_SCHEMA},
    },
}


def make_text_message(conv_id, turn, role, text):
    return conv_id, turn, role, text, None, None, None, None


def call(conv_id, turn, call_id, *dependencies, tool="any", arguments="{}"):
    return conv_id, turn, CALL, None, call_id, tool, arguments, list(dependencies)


def result(conv_id, turn, call_id, text="done"):
    return conv_id, turn, RESULT, text, call_id, None, None, None


@pytest.fixture
def tools(spark):
    return create_small_dataframe(
        spark,
        [("any", "{}"), ("route", json.dumps(ROUTE_SCHEMA)), (None, None)],
        "tool string, schema string",
    )


def validate_cases(spark, cases, **limits):
    """Validate (schema, JSON text, ...) cases; return the keywords by level and (schema, text, violations) per case."""
    cases_df = create_small_dataframe(
        spark,
        [(json.dumps(schema), text) for schema, text, *_ in cases],
        "schema string, text string",
    )
    levels = collect_keywords_by_level(cases_df, **limits)
    violation_rows = cases_df.select(
        violations(F.parse_json("text"), F.parse_json("schema"), levels)
    ).collect()
    return levels, [
        (schema, text, errors)
        for (schema, text, *_), (errors,) in zip(cases, violation_rows, strict=True)
    ]


def test_validates_keywords_at_every_nesting_level(spark):
    expected = {
        '{"seats": 2.0, "mode": null, "note": null, "stops": [{"city": "Åre", "x": 1}]}': [],
        '{"seats": 1.5, "mode": "2"}': ["$.mode: enum", "$.seats: type"],
        '{"seats": "20"}': ["$.seats: type"],
        '{"seats": 0, "note": "long"}': ["$.note: maxLength", "$.seats: minimum"],
        '{"seats": 10, "pets": true}': ["$.pets: not allowed", "$.seats: maximum"],
        '{"stops": [{}, {"city": "A"}]}': [
            "$.stops[0]: required",
            "$.stops[1].city: minLength",
        ],
        '{"stops": [null, {"city": "Au"}, {"city": "Ax"}]}': [
            "$.stops: maxItems",
            "$.stops[0]: type",
        ],
        '{"stops": [{"city": null}]}': ["$.stops[0].city: type"],
        "[1]": ["$: type"],
    }
    levels, actual = validate_cases(spark, [(ROUTE_SCHEMA, text) for text in expected])
    assert len(levels) == 4 and levels[-1] == {"type", "minLength"}
    assert {text: errors for _, text, errors in actual} == expected


def test_each_keyword_accepts_valid_and_rejects_invalid_values(spark):
    rules = [
        ("const", {"a": 1, "b": [None]}, '{"b": [null], "a": 1.0}', '{"a": 1}'),
        ("const", None, "null", "0"),
        ("enum", [100], "1e2", '"100"'),
        ("exclusiveMinimum", 0, "0.001", "0"),
        ("exclusiveMaximum", 5, '"7"', "5"),
        ("multipleOf", 0.1, "0.3", "0.35"),
        ("pattern", "^[A-Z]{3}$", '"OSL"', '"Oslo"'),
        ("pattern", "(broken", "7", '"any text"'),
        ("uniqueItems", True, '[1, "1", true]', '[{"a": 1, "b": 2}, {"b": 2, "a": 1}]'),
        ("minProperties", 1, "[]", "{}"),
        ("maxProperties", 1, '{"a": 1}', '{"a": 1, "b": null}'),
        ("anyOf", [{"type": "null"}, STOP_SCHEMA], '{"city": "Au"}', '{"city": "A"}'),
        ("oneOf", [{"type": "integer"}, {"minimum": 2}], "2.5", "3"),
        ("not", {"type": "string"}, "1", '"1"'),
    ]
    cases = [
        ({keyword: constraint}, valid_json, [])
        for keyword, constraint, valid_json, _ in rules
    ]
    cases += [
        ({keyword: constraint}, invalid_json, [f"$: {keyword}"])
        for keyword, constraint, _, invalid_json in rules
    ]
    assert validate_cases(spark, cases)[1] == cases


def test_resolves_references_and_reports_unchecked_rules(spark):
    item_schemas = [{"type": "integer"}, {"type": "string"}]
    type_errors = ["$[1]: type"]
    escaped_ref_schema = {
        "$defs": {"a/b c": {"allOf": [STOP_SCHEMA]}},
        "$ref": "#/$defs/a~1b%20c/allOf/0",
    }
    recursive_schema = {"type": "object", "properties": {"next": {"$ref": "#"}}}
    cases = [
        (
            {"prefixItems": item_schemas, "items": False},
            "[1, 2, 3]",
            [*type_errors, "$[2]: not allowed"],
        ),
        ({"items": item_schemas}, "[1, 2, 3]", type_errors),
        (
            {"allOf": [{"minimum": 2}, {"multipleOf": 2}]},
            "1",
            ["$: minimum", "$: multipleOf"],
        ),
        (escaped_ref_schema, '{"city": 1}', ["$.city: type"]),
        *(
            ({"$ref": pointer}, "1", ["$: $ref"])
            for pointer in ("#/nowhere", "other.json", '#/"?', "#/%")
        ),
        (recursive_schema, '{"next": {}}', []),
        (recursive_schema, '{"next": 1}', ["$.next: type"]),
        (recursive_schema, '{"next": {"next": {}}}', ["$.next.next: too deep"]),
        (
            {"not": {"contains": {}}, "format": "date", "made up": 1},
            "[]",
            ["$: contains is not checked"],
        ),
    ]
    assert validate_cases(spark, cases, max_levels=4)[1] == cases


def test_validates_calls_against_recursive_schema(spark):
    optional_step = {"anyOf": [{"$ref": "#/$defs/Step"}, {"type": "null"}]}
    step = {
        "type": "object",
        "properties": {"code": {"pattern": "^[A-Z]+$"}, "then": optional_step},
    }
    schema = json.dumps({"$defs": {"Step": step}, "$ref": "#/$defs/Step"})
    expected = {
        '{"code": "A", "then": {"code": "B", "then": null}}': [],
        '{"code": "a", "then": {"code": "b"}}': [
            "c: $.code: pattern",
            "c: $.then: anyOf",
        ],
    }
    rows = [
        row
        for n, text in enumerate(expected)
        for row in (call(n, 0, "c", arguments=text), result(n, 0, "c"))
    ]
    tools_df = create_small_dataframe(
        spark, [("any", schema)], "tool string, schema string"
    )
    formatted_df = format_conversations(
        create_small_dataframe(spark, rows, MESSAGE_SCHEMA), tools_df
    )
    assert [row.problems for row in sorted(formatted_df.collect())] == list(
        expected.values()
    )


def test_serialises_canonical_json_without_python_udfs(spark, tools, capsys):
    arguments = '{ "z": [1, {"b": null, "a": "é\\n\\""}],\n"a": true }'
    rows = [
        result(1, 5, "c", "42"),
        make_text_message(1, 0, "user", 'Say "hi"\n'),
        call(1, 1, "c", arguments=arguments),
    ]
    rows += [
        make_text_message(1, 2, "assistant", "x" * 200_000),
        make_text_message(1, None, None, None),
        rows[1],
    ]
    formatted_df = format_conversations(
        with_conflicting_columns(create_small_dataframe(spark, rows, MESSAGE_SCHEMA)),
        tools,
    )
    messages = [
        {"role": "user", "content": 'Say "hi"\n'},
        {
            "role": CALL,
            "call_id": "c",
            "tool": "any",
            "arguments": json.loads(arguments),
        },
        {"role": RESULT, "call_id": "c", "content": "42"},
        {"role": "assistant", "content": "x" * 200_000},
        {},
    ]
    canonical_json = json.dumps(
        messages, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )
    assert formatted_df.collect() == [(1, 0, 5, 1, [], canonical_json)]
    formatted_df.explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_long_conversation_is_topologically_sorted_across_parts(spark, tools):
    rng = random.Random(0)
    call_ids = [f"call {number}" for number in rng.sample(range(40), 40)]
    graph = {
        call_id: rng.sample(call_ids[: index // 8 * 8], min(index // 8, 2))
        for index, call_id in enumerate(call_ids)
    }
    rows = [
        row
        for call_id, dependencies in graph.items()
        for row in (call(None, 3, call_id, *dependencies), result(None, 0, call_id))
    ]
    expected, sorter = [], TopologicalSorter(graph)
    sorter.prepare()
    while ready := sorted(sorter.get_ready()):
        expected += [(role, call_id) for role in (CALL, RESULT) for call_id in ready]
        sorter.done(*ready)
    parts = (
        format_conversations(
            create_small_dataframe(spark, rows, MESSAGE_SCHEMA), tools, max_messages=30
        )
        .orderBy("part")
        .collect()
    )
    assert [(part.part, part.n_messages, part.problems) for part in parts] == [
        (0, 30, []),
        (1, 30, []),
        (2, 20, []),
    ]
    assert [
        (message["role"], message["call_id"])
        for part in parts
        for message in json.loads(part.json)
    ] == expected


def test_in_row_and_distributed_topological_sorts_match(spark, tools, monkeypatch):
    rng, names = random.Random(1), "abcde"
    turns = [(conv_id, turn) for conv_id in (None, *range(20)) for turn in (None, 1)]
    rows = [
        call(
            conv_id,
            turn,
            f"{name}{turn}",
            *(
                f"{dependency}{turn}"
                for dependency in rng.sample(names, rng.randint(0, 2))
            ),
        )
        for conv_id, turn in turns
        for name in names
    ]
    messages_df = create_small_dataframe(spark, rows, MESSAGE_SCHEMA)
    in_row_positions = to_multiset(
        validate_tool_calls(messages_df, tools), "conv_id", "place"
    )
    assert {position.wave for _, position in in_row_positions} >= {None, 0, 1, 2, 3}
    monkeypatch.setattr(tool_calls, "_DEPENDENCIES_PER_ROW", 3)
    assert (
        to_multiset(validate_tool_calls(messages_df, tools), "conv_id", "place")
        == in_row_positions
    )


def test_handles_long_dependency_chain_and_wide_fan_out(spark, tools):
    chain_calls = [
        call(1, 0, "0"),
        *(call(1, 0, str(step + 1), str(step)) for step in range(120)),
    ]
    fan_out_calls = [
        call(2, 0, "hub"),
        *(call(2, 0, str(leaf), "hub") for leaf in range(2000)),
    ]
    call_depths = to_multiset(
        validate_tool_calls(
            create_small_dataframe(spark, chain_calls + fan_out_calls, MESSAGE_SCHEMA),
            tools,
        ),
        "conv_id",
        "call_id",
        "place.wave",
    )
    expected = {(1, str(step), step) for step in range(121)} | {
        (2, str(leaf), 1) for leaf in range(2000)
    }
    assert set(call_depths) == expected | {(2, "hub", 0)}


def test_reports_invalid_and_unmatched_messages_without_dropping_rows(spark, tools):
    def with_results(conv_id, *calls):
        return [*calls, *(result(conv_id, 9, row[4]) for row in calls)]

    rows = [call(1, 0, "a"), result(2, 0, "a"), call(3, 0, None), result(3, 0, None)]
    rows += [*with_results(4, call(4, 0, "a")), call(4, 1, "a"), result(4, 10, "a")]
    rows += with_results(
        5,
        call(5, 0, "a", "b"),
        call(5, 0, "b", "a"),
        call(5, 0, "c", "b"),
        call(5, 0, "d"),
    )
    rows += with_results(
        6,
        call(6, 0, "a", "later"),
        call(6, 1, "later", "a", None),
        call(6, 1, "b", "nowhere"),
    )
    rows += with_results(
        7,
        call(7, 0, "a", tool=None),
        call(7, 0, "b", arguments="{"),
        call(7, 0, "c", arguments=None),
    )
    rows += with_results(8, call(8, 0, "a", tool="route", arguments='{"seats": 0}'))
    validated_rows = validate_tool_calls(
        create_small_dataframe(spark, rows, MESSAGE_SCHEMA), tools
    ).collect()
    assert len(validated_rows) == len(rows)
    assert sorted(
        f"{row.conv_id} {row.call_id}: {problem}"
        for row in validated_rows
        for problem in row.problems
    ) == [
        "1 a: no result",
        "2 a: no call",
        "3 None: no call",
        "3 None: no result",
        "4 a: duplicate call",
        "4 a: duplicate result",
        "5 a: waits in a cycle",
        "5 b: waits in a cycle",
        "5 c: waits in a cycle",
        "6 a: waits for a missing call",
        "6 b: waits for a missing call",
        "7 a: unknown tool",
        "7 b: arguments are not JSON",
        "7 c: arguments are not JSON",
        "8 a: $.seats: minimum",
    ]


def test_empty_input_produces_no_rows(spark, tools):
    assert format_conversations(
        create_small_dataframe(spark, [], MESSAGE_SCHEMA), tools.limit(0)
    ).isEmpty()
