"""Format conversations with tool calls as canonical JSON.

Each message stays a separate row until the final aggregation. Calls and results are hash-joined on
the call id and ordered with a partitioned sort, so conversations can be of any length.
"""

import heapq
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    isnotnull,
    lit,
    make_valid_utf8,
    posexplode,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from caretrail.functions.columns import first_match
from caretrail.llm import json_values
from caretrail.llm.documents import Batches, map_batches, text_or_empty
from caretrail.operators.ordered import group_and_order
from caretrail.operators.reshape import union_by_name
from caretrail.sources.staging import releases_staged, stage

TOOL_ROLE = "tool"
CALL_FIELDS = ("id", "name", "arguments")

_STRING_LIST_TYPE = pa.list_(pa.string())
_RENDERED_SCHEMA = pa.schema(
    [
        *[(name, pa.int64()) for name in ("conv_id", "turn")],
        ("json", pa.string()),
        *[
            (name, _STRING_LIST_TYPE)
            for name in ("makes", "needs", "answers", "problems")
        ],
    ]
)


class ToolCall(NamedTuple):
    """A tool call's output ``fields``, dependency ids (``needs``) and validation ``problems``."""

    fields: dict
    needs: set[str]
    problems: list[str]


def format_conversations(
    messages: DataFrame,
    tools: Mapping[str, json_values.Schema],
    messages_per_part: int = 1024,
) -> DataFrame:
    """Build a JSON message array per ``conv_id`` and ``part``, with ``n_messages`` and ``n_calls``.

    Conversations longer than ``messages_per_part`` are split into multiple parts. ``problems``
    lists the part's validation errors from ``link_messages``; ``is_valid`` is true if it is empty.
    """
    part = expr(f"position div {int(messages_per_part)}").alias("part")
    sorted_messages = array_sort(collect_list(struct("position", "json", "problems")))
    problems = flatten(sorted_messages["problems"])
    return (
        link_messages(messages, tools)
        .groupBy("conv_id", part)
        .agg(
            count("*").alias("n_messages"),
            F.sum("n_calls").alias("n_calls"),
            concat(lit("["), array_join(sorted_messages["json"], ","), lit("]")).alias(
                "json"
            ),
            problems.alias("problems"),
            (size(problems) == 0).alias("is_valid"),
        )
    )


@releases_staged
def link_messages(
    messages: DataFrame, tools: Mapping[str, json_values.Schema]
) -> DataFrame:
    """Return ``conv_id``, 0-based ``position``, ``json``, ``n_calls`` and ``problems`` per message.

    ``messages`` must have integer ``conv_id`` and ``turn`` columns, a ``role`` and a ``text``.
    Optional columns are ``tool_calls`` (an array of ``id``, ``name`` and JSON ``arguments``) and
    ``tool_call_id`` (the call that a "tool" message responds to). ``tools`` maps each tool name to
    its JSON Schema.

    Ordering is topological. Within a message, each call follows the calls it depends on. Results
    come directly after that message in the same order, regardless of the turn they were logged at.
    All other messages stay in turn order.

    Invalid messages are flagged, never dropped. ``problems`` reports unknown tools, malformed or
    invalid arguments, cycles, dependencies on later or unknown calls, and calls and results that
    are duplicated, unmatched or missing an id. Only the first of any duplicates is linked.

    Null text is treated as empty, null turns sort first, null conversation ids form one
    conversation, and a null role is flagged. Identical rows are deduplicated, and ties on turn are
    broken by a hash of the message JSON. Extra columns are ignored. Empty input returns no rows.
    """
    for schema in tools.values():
        json_values.validate_schema_keywords(schema)
    rendered = map_batches(
        _normalize_messages(messages),
        partial(_render_batches, tools=dict(tools)),
        _RENDERED_SCHEMA,
    )
    sort_key = struct("turn", xxhash64("json").alias("digest"))
    rendered = rendered.distinct().withColumn("place", sort_key)
    rendered = stage(rendered.withColumn("message", struct("conv_id", "place")))

    linked = rendered.join(_resolve_call_links(rendered), "message", "left").select(
        "conv_id",
        coalesce("follows.place", "place").alias("anchor"),
        col("follows.rank").alias("rank"),
        "json",
        size("makes").alias("n_calls"),
        concat("problems", coalesce("link_problems", array())).alias("problems"),
    )
    numbered = (
        group_and_order(linked, ["conv_id"], ["anchor", "rank"])
        .numbered("position")
        .rows
    )
    position = (col("position") - 1).alias("position")
    return numbered.select("conv_id", position, "json", "n_calls", "problems")


def _normalize_messages(messages: DataFrame) -> DataFrame:
    """Select and cast the input columns, filling missing optional columns with nulls."""

    def to_utf8(value: Column) -> Column:
        return make_valid_utf8(value.cast("string"))

    def normalize_call(call: Column) -> Column:
        return struct(*[to_utf8(call[name]).alias(name) for name in CALL_FIELDS])

    null_string = lit(None).cast("string")
    calls = (
        transform("tool_calls", normalize_call)
        if "tool_calls" in messages.columns
        else null_string
    )
    tool_call_id = (
        to_utf8(col("tool_call_id"))
        if "tool_call_id" in messages.columns
        else null_string
    )
    key_columns = [col(name).cast("long") for name in ("conv_id", "turn")]
    normalized = messages.select(
        *key_columns,
        to_utf8(col("role")),
        to_utf8(text_or_empty()),
        calls,
        tool_call_id,
    )
    return normalized.toDF("conv_id", "turn", "role", "text", "calls", "answered")


def _resolve_call_links(rendered: DataFrame) -> DataFrame:
    """Return ``link_problems`` and the matched call (``follows``) per message with a call id."""
    call_refs = union_by_name(
        rendered.select(
            "message", lit(kind).alias("kind"), posexplode(kind).alias("rank", "id")
        )
        for kind in ("makes", "needs", "answers")
    )
    call_refs = call_refs.where(isnotnull("id")).withColumns(
        {"key": struct("message.conv_id", "id"), "own": struct("message.place", "rank")}
    )
    kind, ref_pos, call_pos, result_pos = map(col, ("kind", "own", "call", "result"))
    calls = (
        call_refs.where(kind == "makes")
        .groupBy("key")
        .agg(F.min(ref_pos).alias("call"))
    )
    results = (
        call_refs.where(kind == "answers")
        .groupBy("key")
        .agg(F.min(ref_pos).alias("result"))
    )
    # Both sides have one row per join key, even if the log contains duplicate ids.
    call_lookup = stage(calls.join(results.hint("shuffle_hash"), "key", "full"))

    problem = first_match(
        {
            "repeated call": (kind == "makes") & (ref_pos != call_pos),
            "no result": (kind == "makes") & result_pos.isNull(),
            "unknown dependency": (kind == "needs") & call_pos.isNull(),
            "later dependency": (kind == "needs")
            & (call_pos["place"] > ref_pos["place"]),
            "no call": (kind == "answers") & call_pos.isNull(),
            "repeated result": (kind == "answers") & (ref_pos != result_pos),
        }
    )
    problems = array_sort(collect_list(concat("id", lit(": "), problem)))
    matched_call = F.min(when((kind == "answers") & (ref_pos == result_pos), call_pos))
    return (
        call_refs.join(call_lookup, "key", "left")
        .groupBy("message")
        .agg(problems.alias("link_problems"), matched_call.alias("follows"))
    )


def _render_batches(batches: Batches, tools: dict) -> Batches:
    for batch in batches:
        rows = [_render_message(tools, **message) for message in batch.to_pylist()]
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_RENDERED_SCHEMA))
        )


def _render_message(tools: dict, conv_id, turn, role, text, calls, answered) -> tuple:
    sorted_calls = _topological_sort(
        [_validate_call(call, tools) for call in calls or []]
    )
    message = {"role": role, "content": text}
    problems = [
        f"{call.fields['id']}: {problem}"
        for call in sorted_calls
        for problem in call.problems
    ]
    if sorted_calls:
        message["tool_calls"] = [call.fields for call in sorted_calls]
    if role == TOOL_ROLE:
        message["tool_call_id"] = answered
    if role is None or role == TOOL_ROLE and answered is None:
        problems.append(f"turn {turn}: no {'id' if role else 'role'}")
    call_ids = [call.fields["id"] for call in sorted_calls]
    dependency_ids = sorted(
        {id_ for call in sorted_calls for id_ in call.needs}.difference(call_ids)
    )
    answered_ids = [answered] if role == TOOL_ROLE else []
    return (
        conv_id,
        turn,
        json_values.canonical(message),
        call_ids,
        dependency_ids,
        answered_ids,
        problems,
    )


def _validate_call(call: dict, tools: dict) -> ToolCall:
    """Parse and validate a tool call, keeping malformed arguments as the raw string."""
    problems = ["no id"] * (call["id"] is None) + ["unknown tool"] * (
        call["name"] not in tools
    )
    try:
        arguments = json_values.parse(call["arguments"] or "{}")
        json_values.canonical(arguments).encode()
        schema_errors = list(
            json_values.violations(arguments, tools.get(call["name"], True))
        )
        dependency_ids = set(json_values.iter_references(arguments))
    except (ValueError, RecursionError):
        return ToolCall(call, set(), [*problems, "malformed arguments"])
    return ToolCall(
        call | {"arguments": arguments}, dependency_ids, problems + schema_errors
    )


def _topological_sort(calls: list[ToolCall]) -> list[ToolCall]:
    """Sort calls with Kahn's algorithm, breaking ties by input order. Blocked calls come last."""
    first_index_by_id = {
        call.fields["id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    pending_deps = [
        {first_index_by_id[id_] for id_ in call.needs if id_ in first_index_by_id}
        for call in calls
    ]
    dependents = [[] for _ in calls]
    for index, deps in enumerate(pending_deps):
        for dep in deps:
            dependents[dep].append(index)
    ready = [index for index, deps in enumerate(pending_deps) if not deps]
    sorted_calls = []
    while ready:
        sorted_calls.append(calls[current := heapq.heappop(ready)])
        for index in dependents[current]:
            pending_deps[index].remove(current)
            if not pending_deps[index]:
                heapq.heappush(ready, index)
    blocked = [call for call, deps in zip(calls, pending_deps) if deps]
    return sorted_calls + [
        call._replace(problems=[*call.problems, "cycle"]) for call in blocked
    ]
