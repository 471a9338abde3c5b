"""Chat formatting: link tool calls to their results, order and validate them, and serialize to canonical JSON.

The input has one row per message: ``conv_id``, ``turn``, ``role`` and ``text``. A message with role
``tool_call`` also has a ``call_id``, the ``tool``, its ``arguments`` as a JSON string and, in ``after``,
the ids of the calls it depends on. A ``tool_result`` message references its call by ``call_id``.
Other columns are ignored. Only built-in Spark functions are used.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.json_schema import MAX_LEVELS, collect_keywords_by_level, violations
from holdfast.llm.rows import with_row_numbers
from holdfast.operators.joins import (
    MeasuredTable,
    fits_broadcast,
    join_lookup,
    materialize_and_measure,
)
from holdfast.runtime import materialize

CALL, RESULT = "tool_call", "tool_result"
MESSAGE_COLUMNS = (
    "conv_id",
    "turn",
    "role",
    "text",
    "call_id",
    "tool",
    "arguments",
    "after",
)

_JSON_OPTIONS = {"ignoreNullFields": "true"}
# Turns with more dependencies than this use a distributed sort instead of an in-row one. The result is the same.
_DEPENDENCIES_PER_ROW = 128


def validate_tool_calls(
    messages: DataFrame, tools: DataFrame, schema_levels: int = MAX_LEVELS
) -> DataFrame:
    """Return ``conv_id``, ``role``, ``call_id``, ``place``, ``json`` and validation ``problems`` for every message.

    ``tools`` has one row per ``tool``, with the JSON Schema for its arguments in ``schema``; see
    :mod:`holdfast.llm.json_schema` for supported keywords. Arguments nested deeper than ``schema_levels`` are reported.

    ``place`` is the sort key within a conversation: by turn, nulls last; within a turn, plain messages, then
    calls with no dependencies in that turn, their results, the calls that depend on those, and so on.
    A result is ordered with its call regardless of its original position. Calls in or downstream of a cycle
    and results without a call sort last in their turn. Ties are broken by message content.

    The JSON has sorted keys at every level, no whitespace and no null fields. Arguments that are null or
    invalid JSON, such as those with duplicate keys, are kept as ``raw_arguments``. If calls or results share
    an id, the first is used; null ids never match. A null ``conv_id`` is treated like any other value.
    """
    return _validate_messages(
        messages, _build_call_links(messages), tools, schema_levels
    )


def format_conversations(
    messages: DataFrame,
    tools: DataFrame,
    max_messages: int = 1000,
    schema_levels: int = MAX_LEVELS,
) -> DataFrame:
    """Serialize each conversation to a canonical ``json`` array of messages, ordered as in :func:`validate_tool_calls`.

    The other columns are ``conv_id``, ``part``, ``n_messages``, ``n_calls`` and ``problems``, with each
    problem prefixed by its call id. Conversations longer than ``max_messages`` are split into parts to
    bound row and task size. Duplicate rows count once, and empty input produces empty output.
    """
    links = _build_call_links(messages)
    chunked_df = _with_parts(
        _validate_messages(messages, links, tools, schema_levels),
        messages,
        links,
        max_messages,
    )
    message_struct = F.struct("place", "role", "call_id", "json", "problems")
    grouped_df = chunked_df.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_set(message_struct)).alias("messages")
    )

    def format_problems(message: Column) -> Column:
        return F.transform(
            message["problems"],
            lambda problem: F.concat_ws(": ", message["call_id"], problem),
        )

    return grouped_df.select(
        "conv_id",
        "part",
        F.array_size("messages").alias("n_messages"),
        F.array_size(F.filter("messages.role", lambda role: role == CALL)).alias(
            "n_calls"
        ),
        F.flatten(F.transform("messages", format_problems)).alias("problems"),
        F.concat(F.lit("["), F.array_join("messages.json", ","), F.lit("]")).alias(
            "json"
        ),
    )


def _validate_messages(
    messages: DataFrame, links: MeasuredTable, tools: DataFrame, schema_levels: int
) -> DataFrame:
    tool_rows, plain_rows = _assign_message_positions(messages, links)
    is_call = F.col("role").eqNullSafe(CALL)
    is_result = F.col("role").eqNullSafe(RESULT)
    schemas, _, can_broadcast = materialize_and_measure(
        tools.groupBy("tool").agg(F.max("schema").alias("schema"))
    )
    keywords_by_level = collect_keywords_by_level(schemas, schema_levels)

    tool_rows = join_lookup(tool_rows, schemas, ["tool"], "left", can_broadcast)
    parsed_cols = {
        "value": F.when(is_call, F.try_parse_json("arguments")),
        "schema": F.try_parse_json("schema"),
    }
    tool_rows = tool_rows.withColumns(parsed_cols)
    is_first_call, is_first_result = (
        F.col("stamp").eqNullSafe(F.col(name)) for name in ("call", "result")
    )
    error_conditions = {
        "duplicate call": is_call & F.col("call").isNotNull() & ~is_first_call,
        "no result": is_call & F.col("result").isNull(),
        "unknown tool": is_call & F.col("schema").isNull(),
        "arguments are not JSON": is_call & F.col("value").isNull(),
        "waits for a missing call": is_first_call & F.col("waits_in_vain"),
        "waits in a cycle": is_first_call & F.col("wave").isNull(),
        "no call": is_result & F.col("call").isNull(),
        "duplicate result": is_result & F.col("result").isNotNull() & ~is_first_result,
    }
    schema_errors = F.when(F.isnull("value"), F.array()).otherwise(
        violations(F.col("value"), F.col("schema"), keywords_by_level)
    )
    problems = F.concat(
        F.array_compact(
            F.array(
                *(
                    F.when(condition, error)
                    for error, condition in error_conditions.items()
                )
            )
        ),
        schema_errors,
    )
    tool_json = F.struct(
        F.when(is_call & (F.array_size("after") > 0), F.col("after")).alias("after"),
        F.col("value").alias("arguments"),
        "call_id",
        F.col("text").alias("content"),
        F.when(is_call & F.col("value").isNull(), F.col("arguments")).alias(
            "raw_arguments"
        ),
        "role",
        F.when(is_call, F.col("tool")).alias("tool"),
    )
    plain_json = F.struct(F.col("text").alias("content"), "role")
    return _select_message_output(tool_rows, tool_json, problems).unionByName(
        _select_message_output(plain_rows, plain_json, F.array())
    )


def _assign_message_positions(
    messages: DataFrame, links: MeasuredTable
) -> tuple[DataFrame, DataFrame]:
    """Split into tool messages (joined to ``links``) and plain messages, adding the ``place`` sort key to both."""
    rows = _with_message_keys(messages)
    is_tool_use = F.coalesce(F.col("role").isin(CALL, RESULT), F.lit(False))
    tool_rows = join_lookup(
        rows.filter(is_tool_use), links.rows, ["link"], "left", links.small
    )
    turn = F.when(
        (F.col("role") == RESULT) & F.col("call").isNotNull(), F.col("call.turn")
    ).otherwise(F.col("turn"))
    return (
        tool_rows.withColumn("place", _message_sort_key(turn, F.col("wave"))),
        rows.filter(~is_tool_use).withColumn(
            "place", _message_sort_key(F.col("turn"), F.lit(-1))
        ),
    )


def _with_parts(
    validated_df: DataFrame,
    messages: DataFrame,
    links: MeasuredTable,
    max_messages: int,
) -> DataFrame:
    """Add each message's ``part`` number. Only messages in long conversations need to be sorted and numbered."""
    conversation_key = F.struct("conv_id").alias("conversation")
    long_conversations = materialize_and_measure(
        messages.groupBy("conv_id")
        .count()
        .filter(F.col("count") > max_messages)
        .select(conversation_key)
    )
    if not long_conversations.row_count:
        return validated_df.withColumn("part", F.lit(0).cast("long"))
    messages = messages.select(*MESSAGE_COLUMNS, conversation_key)
    messages_to_split = join_lookup(
        messages,
        long_conversations.rows,
        ["conversation"],
        "left_semi",
        long_conversations.small,
    )
    tool_positions, plain_positions = (
        rows.select(conversation_key, "place")
        for rows in _assign_message_positions(messages_to_split, links)
    )
    positions = tool_positions.union(plain_positions).distinct()
    numbered_df = with_row_numbers(positions, positions.columns, "number")
    first_row_numbers = numbered_df.groupBy("conversation").agg(
        F.min("number").alias("first")
    )
    numbered_df = join_lookup(numbered_df, first_row_numbers, ["conversation"])
    parts = numbered_df.select(
        *positions.columns,
        F.expr(f"(number - first) div {max_messages:d}").alias("part"),
    )
    return join_lookup(
        validated_df.select("*", conversation_key), parts, positions.columns, "left"
    ).fillna({"part": 0})


def _with_message_keys(messages: DataFrame) -> DataFrame:
    """Add ``link``, the join key between calls and results, and ``stamp``, a sort key of turn and content hash."""
    dependency_ids = F.sort_array(F.array_distinct(F.array_compact("after")))
    rows = messages.select(*MESSAGE_COLUMNS).withColumn("after", dependency_ids)
    content_hash = F.xxhash64(*(F.xxhash64(name) for name in MESSAGE_COLUMNS)).alias(
        "content"
    )
    sort_key = F.struct(F.isnull("turn").alias("is_last"), "turn", content_hash)
    return rows.withColumns({"link": _call_join_key("call_id"), "stamp": sort_key})


def _call_join_key(call_id: str) -> Column:
    return F.struct("conv_id", F.col(call_id).alias("call_id"))


def _build_call_links(messages: DataFrame) -> MeasuredTable:
    """Build a lookup by ``link``: the sort keys of its first ``call`` and ``result``, ``wave`` and ``waits_in_vain``."""
    rows = _with_message_keys(messages).filter(F.col("call_id").isNotNull())
    first_call = F.min(F.struct(F.col("stamp").alias("call"), "after")).alias("first")
    calls = materialize(
        rows.filter(F.col("role") == CALL)
        .groupBy("link")
        .agg(first_call)
        .select("link", "first.*")
    )
    results = (
        rows.filter(F.col("role") == RESULT)
        .groupBy("link")
        .agg(F.min("stamp").alias("result"))
    )

    deps = materialize(_unresolved_dependencies(calls))
    calls_with_missing_deps = (
        deps.filter("waits_in_vain")
        .select(_call_join_key("call_id").alias("link"), "waits_in_vain")
        .distinct()
    )
    waves = _waves(deps.filter("NOT waits_in_vain"))

    calls = calls.join(waves.withColumn("waits", F.lit(True)), "link", "left").join(
        calls_with_missing_deps, "link", "left"
    )
    calls = calls.withColumn(
        "wave", F.when(F.col("waits"), F.col("wave")).otherwise(0)
    ).drop("after", "waits")
    return materialize_and_measure(
        calls.join(results.hint("shuffle_hash"), "link", "full")
    )


def _unresolved_dependencies(calls: DataFrame) -> DataFrame:
    """Return dependencies not met by an earlier turn. ``waits_in_vain`` flags those also missing from the call's turn."""
    deps = calls.select("link.*", "call", F.explode("after").alias("needed_id"))
    deps = deps.withColumn("needed", _call_join_key("needed_id"))
    known_calls = calls.drop("after").toDF("needed", "needed_call")
    deps = join_lookup(
        deps, known_calls, ["needed"], "left", fits_broadcast(known_calls)
    )
    call_turn, dep_turn = (
        F.col(name).dropFields("content") for name in ("call", "needed_call")
    )
    is_missing = F.col("needed_call").isNull() | (dep_turn > call_turn)
    deps = deps.filter(is_missing | (dep_turn == call_turn))
    return deps.select(
        "conv_id",
        "call.turn",
        "call_id",
        "needed_id",
        is_missing.alias("waits_in_vain"),
    )


def _waves(deps: DataFrame) -> DataFrame:
    """Run Kahn's algorithm per turn to get each ``link``'s topological level (``wave``), null if blocked by a cycle."""
    turn_key = F.struct("conv_id", "turn").alias("own_turn")
    dep_counts = deps.groupBy("conv_id", "turn").count()
    large_turns, n_large, can_broadcast = materialize_and_measure(
        dep_counts.filter(F.col("count") > _DEPENDENCIES_PER_ROW).select(turn_key)
    )
    if not n_large:
        return _compute_waves_in_arrays(deps)
    deps = deps.select("*", turn_key)
    small_turn_deps, large_turn_deps = (
        join_lookup(deps, large_turns, ["own_turn"], how, can_broadcast)
        for how in ("left_anti", "left_semi")
    )
    return _compute_waves_in_arrays(small_turn_deps).unionByName(
        _compute_waves_iteratively(large_turn_deps)
    )


def _compute_waves_in_arrays(deps: DataFrame) -> DataFrame:
    """Compute waves with array functions, using one shuffle regardless of dependency depth."""

    def resolve_next_wave(state: Column, _: Column) -> Column:
        blocked_ids = state["waiting"]["call_id"]
        remaining_deps = F.filter(
            state["waiting"],
            lambda dep: F.array_contains(blocked_ids, dep["needed_id"]),
        )
        waves = F.array_append(
            state["waves"], F.array_except(blocked_ids, remaining_deps["call_id"])
        )
        return F.struct(remaining_deps.alias("waiting"), waves.alias("waves"))

    turns = deps.groupBy("conv_id", "turn").agg(
        F.collect_list(F.struct("call_id", "needed_id")).alias("waiting")
    )
    initial_state = F.struct(
        "waiting", F.array().cast("array<array<string>>").alias("waves")
    )
    final_states = turns.select(
        "conv_id",
        F.inline(F.array(F.aggregate("waiting", initial_state, resolve_next_wave))),
    )
    unresolved_and_waves = F.array_prepend("waves", F.array_distinct("waiting.call_id"))
    waves = final_states.select(
        "conv_id", F.posexplode(unresolved_and_waves).alias("wave", "call_ids")
    )
    calls = waves.withColumn("call_id", F.explode("call_ids"))
    return calls.select(
        _call_join_key("call_id").alias("link"), F.nullifzero("wave").alias("wave")
    )


def _compute_waves_iteratively(deps: DataFrame) -> DataFrame:
    """Compute waves with distributed joins, using one pass per wave regardless of the number of calls in a turn."""
    wave_dfs = []
    deps = deps.select(
        _call_join_key("call_id").alias("link"),
        _call_join_key("needed_id").alias("needed"),
    )
    while True:
        calls = materialize(deps.select("link").distinct())
        deps = materialize(
            join_lookup(deps, calls.toDF("needed"), ["needed"], "left_semi")
        )
        ready_calls = calls.join(deps.select("link").distinct(), "link", "left_anti")
        if ready_calls.isEmpty():
            return reduce(
                DataFrame.unionByName,
                wave_dfs,
                calls.withColumn("wave", F.lit(None).cast("int")),
            )
        wave_dfs.append(ready_calls.withColumn("wave", F.lit(len(wave_dfs) + 1)))


def _message_sort_key(turn: Column, wave: Column) -> Column:
    sort_fields = {
        "has_no_turn": turn.isNull(),
        "turn": turn,
        "has_no_wave": wave.isNull(),
        "wave": wave,
        "is_result": F.col("role").eqNullSafe(RESULT),
        "call_id": F.col("call_id"),
        "content": F.col("stamp.content"),
    }
    return F.struct(*(field.alias(name) for name, field in sort_fields.items()))


def _select_message_output(
    rows: DataFrame, fields: Column, problems: Column
) -> DataFrame:
    json = F.to_json(fields, _JSON_OPTIONS)
    return rows.select(
        "conv_id",
        "role",
        "call_id",
        "place",
        json.alias("json"),
        problems.alias("problems"),
    )
