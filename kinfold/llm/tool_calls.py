"""Convert chat logs to training transcripts: link tool calls to results, then order, validate and serialise them.

A log has one row per message: conv_id, turn, role and text. An assistant message may have `tool_calls`, an array
of (id, name, arguments as JSON text). A message with the role "tool" has the `tool_call_id` that it responds to.
Within arguments, {"$result": id} references the result of another call, which must therefore come first.

Invalid calls are flagged with these problem codes, and are never repaired or dropped:

    missing_id, reused_id     the call has no id, or its id was already used in the conversation
    unknown_tool              there is no schema for the tool name
    malformed_arguments       the arguments are not strict JSON, and are kept as a JSON string
    invalid_arguments         the arguments fail schema validation; `violations` lists where
    dependency_cycle          the call is part of a dependency cycle, or depends on a call that is
    unresolved_reference      the call references an id that is in neither its own message nor an earlier one
    unanswered                no result matches the call's id
    result_before_call        the result was logged in an earlier turn than the call
    orphan_result             the row is a result with no matching call
"""

from __future__ import annotations

import heapq
import json
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.llm import json_values
from kinfold.llm.corpus import column_or_null
from kinfold.llm.json_values import Schema, canonical
from kinfold.llm.tasks import Columns, derive_columns
from kinfold.operators.lookup import MeasuredTable
from kinfold.operators.numbering import running_total
from kinfold.sources.scratch import checkpoint

TOOL_CALLS_TYPE = "array<struct<id: string, name: string, arguments: string>>"

_REFERENCE_KEY = "$result"
_STEPS_SCHEMA = (
    "steps array<struct<call_id: string, name: string, arguments: string, "
    "needs: array<string>, problems: array<string>, violations: array<string>>>"
)


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Return one row per call and per orphan result, validating arguments against each tool's JSON Schema.

    The columns are conv_id, turn, step, call_id, name, arguments (canonical JSON), result, problems and violations.
    `step` is the call's index in the topological order of its message; independent calls keep their logged order.

    If an id is reused, its n-th call matches its n-th result. Null ids never match. Rows with a null conv_id form one
    conversation, null turns sort first, and a content hash breaks ties within a turn. Identical messages are
    deduplicated. Null arguments and null results are treated as empty; arguments and results are never truncated.
    An empty log, or one without the two tool columns, produces no rows. Other columns are ignored.
    """
    linked_df = _join_calls_to_results(_prepare_messages(messages), tools)
    return linked_df.select(
        "conv_id",
        "at.turn",
        "step",
        "call_id",
        "name",
        "arguments",
        "result",
        "problems",
        "violations",
    )


def format_conversations(
    messages: DataFrame, tools: Mapping[str, Schema], part_size: int = 1000
) -> DataFrame:
    """Return conv_id, part, n_calls, the distinct `problems` and the `transcript` as a canonical JSON array.

    Messages are in turn order. Each is followed by its calls in topological order, and each call by its result,
    wherever that was logged. A conversation with more than `part_size` messages and calls is split into parts numbered
    from 0, so it never has to fit in one task. Null text is treated as empty, and a message with calls but no text
    emits only its calls. Other edge cases are handled as in `link_tool_calls`.
    """
    messages = _prepare_messages(messages)

    def build_item(item_type: str, **fields: Column) -> Column:
        columns = (value.alias(name) for name, value in fields.items())
        return F.to_json(
            F.struct(F.lit(item_type).alias("type"), *columns),
            {"ignoreNullFields": "false"},
        )

    text_df = messages.filter(
        ~F.col("is_result") & ~(F.col("has_calls") & (F.col("text") == ""))
    ).select(
        "conv_id",
        "at",
        F.lit(-1).alias("step"),
        build_item("message", role=F.col("role"), content=F.col("text")).alias("items"),
        F.array().cast("array<string>").alias("problems"),
    )
    call = build_item(
        "tool_call",
        id=F.col("call_id"),
        name=F.col("name"),
        arguments=F.col("arguments"),
    )
    result = build_item("tool_result", id=F.col("call_id"), content=F.col("result"))
    items = F.concat_ws(
        ",",
        F.when(F.col("step").isNotNull(), call),
        F.when(F.col("result").isNotNull(), result),
    )
    linked_df = _join_calls_to_results(messages, tools).select(
        "conv_id", "at", "step", items.alias("items"), "problems"
    )
    parts_df = (
        _assign_parts(
            text_df.unionByName(checkpoint(linked_df)),
            ["conv_id"],
            ["at", "step"],
            part_size,
        )
        .groupBy("conv_id", "part")
        .agg(
            F.sort_array(
                F.collect_set(F.struct("at", "step", "items", "problems"))
            ).alias("entries")
        )
        .select(
            "conv_id",
            "part",
            F.size(F.filter("entries.step", lambda step: step >= 0))
            .cast("long")
            .alias("n_calls"),
            F.sort_array(F.array_distinct(F.flatten("entries.problems"))).alias(
                "problems"
            ),
            F.array_join("entries.items", ",").alias("items"),
        )
    )
    return derive_columns(
        parts_df, "items", _serialize_transcripts, "transcript string"
    )


def _prepare_messages(messages: DataFrame) -> DataFrame:
    """Normalise the required columns and add `at`, a per-conversation sort key shared only by exact duplicates."""
    calls = column_or_null(messages, "tool_calls", TOOL_CALLS_TYPE)
    if "tool_calls" in messages.columns:
        fields = ("id", "name", "arguments")
        calls = F.transform(
            "tool_calls",
            lambda call: F.struct(*(call[name].alias(name) for name in fields)),
        )
    normalized_df = messages.select(
        "conv_id",
        "turn",
        "role",
        F.coalesce("text", F.lit("")).alias("text"),
        F.when(F.size(calls) > 0, F.to_json(calls)).alias("calls"),
        column_or_null(messages, "tool_call_id", "string"),
    )
    content_hash = F.xxhash64(
        F.to_json(F.struct("role", "text", "calls", "tool_call_id"))
    )
    return normalized_df.withColumns(
        {
            "at": F.struct("turn", content_hash.alias("content")),
            "is_result": F.col("role").eqNullSafe("tool"),
            "has_calls": F.col("calls").isNotNull(),
        }
    )


def _join_calls_to_results(
    messages: DataFrame, tools: Mapping[str, Schema]
) -> DataFrame:
    tools = dict(tools)
    for schema in tools.values():
        json_values.check_schema(schema)

    def sort_calls(column: pa.Array) -> Columns:
        return [
            [
                _sort_calls_topologically(json.loads(calls_json), tools)
                for calls_json in column.to_pylist()
            ]
        ]

    steps_df = derive_columns(
        messages.filter("has_calls").select("conv_id", "at", "calls"),
        "calls",
        sort_calls,
        _STEPS_SCHEMA,
    )
    calls = steps_df.select(
        "conv_id", "at", F.posexplode("steps").alias("step", "call")
    )
    calls = checkpoint(calls.select("conv_id", "at", "step", "call.*"))
    results = messages.filter("is_result").select(
        "conv_id", F.col("tool_call_id").alias("call_id"), "at", "text"
    )

    def add_join_key(df: DataFrame, order_cols: list[str], side: int) -> DataFrame:
        """Add a join key that numbers each occurrence of an id, so the join is one-to-one and has no hot key."""
        null_salt = F.when(F.col("call_id").isNull(), side).otherwise(0).alias("apart")
        numbered_df = _assign_parts(df, ["conv_id", "call_id"], order_cols, 1)
        key_cols = "conv_id", "call_id", "part"
        return numbered_df.withColumn("key", F.struct(*key_cols, null_salt)).drop(
            *key_cols
        )

    calls = add_join_key(calls, ["at", "step"], 1)
    results = add_join_key(results, ["at"], 2).withColumnsRenamed(
        {"at": "result_at", "text": "result"}
    )
    is_call = F.col("step").isNotNull()
    problem_checks = {
        "missing_id": is_call & F.col("key.call_id").isNull(),
        "reused_id": is_call
        & F.col("key.call_id").isNotNull()
        & (F.col("key.part") > 0),
        "unresolved_reference": F.col("unresolved"),
        "unanswered": F.col("result").isNull(),
        "result_before_call": F.col("result_at.turn") < F.col("at.turn"),
        "orphan_result": ~is_call,
    }
    problems = F.array_compact(
        F.array(
            *(F.when(condition, name) for name, condition in problem_checks.items())
        )
    )
    return (
        calls.join(_find_unresolved_calls(calls).hint("shuffle_hash"), "key", "left")
        .hint("shuffle_hash")
        .join(results, "key", "full")
        .select(
            "key.conv_id",
            F.coalesce("at", "result_at").alias("at"),
            "step",
            "key.call_id",
            "name",
            "arguments",
            "result",
            F.sort_array(F.concat(F.coalesce("problems", F.array()), problems)).alias(
                "problems"
            ),
            F.coalesce("violations", F.array()).alias("violations"),
        )
    )


def _find_unresolved_calls(calls: DataFrame) -> DataFrame:
    """Return the keys of calls that reference an id found in neither their own message nor an earlier one."""
    first_occurrences = calls.filter(F.col("key.part") == 0).select(
        F.struct("key.conv_id", "key.call_id").alias("needed"),
        F.col("at").alias("first_at"),
    )
    return (
        calls.select("key", "at", F.explode("needs").alias("call_id"))
        .withColumn("needed", F.struct("key.conv_id", "call_id"))
        .join(first_occurrences.hint("shuffle_hash"), "needed", "left")
        .filter(F.col("first_at").isNull() | (F.col("first_at") > F.col("at")))
        .select("key", F.lit(True).alias("unresolved"))
        .distinct()
    )


def _assign_parts(
    df: DataFrame, group_cols: list[str], order_cols: list[str], size: int
) -> DataFrame:
    """Add a `part` column splitting each group into chunks of `size` distinct rows. Only larger groups are sorted."""
    key = F.struct(*group_cols)
    single_part_df = df.withColumn("part", F.lit(0).cast("long"))
    large_keys = MeasuredTable(
        df.groupBy(key.alias("large"))
        .count()
        .filter(F.col("count") > size)
        .select("large")
    )
    if not large_keys.count:
        return single_part_df
    is_large = key == F.col("large")
    numbered_df = running_total(
        df.join(large_keys.join_side, is_large, "left_semi").distinct(),
        group_cols,
        order_cols,
        "part",
    )
    split_df = numbered_df.withColumn(
        "part", F.call_function("div", F.col("part") - 1, F.lit(size))
    )
    return single_part_df.join(large_keys.join_side, is_large, "left_anti").unionByName(
        split_df
    )


def _is_reference(value: Any) -> bool:
    return (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get(_REFERENCE_KEY), str)
    )


def _iter_references(value: Any) -> Iterator[str]:
    if _is_reference(value):
        yield value[_REFERENCE_KEY]
    elif isinstance(value, dict | list):
        for child in value.values() if isinstance(value, dict) else value:
            yield from _iter_references(child)


def _validate_call(call: dict[str, str], tools: dict[str, Schema]) -> dict[str, Any]:
    problems = [] if call.get("name") in tools else ["unknown_tool"]
    violations = []
    try:
        arguments = json_values.parse(call.get("arguments") or "{}")
    except ValueError:
        arguments = call["arguments"]
        problems.append("malformed_arguments")
    else:
        violations += json_values.violations(
            arguments, tools.get(call.get("name"), True), _is_reference
        )
    return {
        "call_id": call.get("id"),
        "name": call.get("name"),
        "arguments": canonical(arguments),
        "needs": sorted(set(_iter_references(arguments))),
        "problems": problems + ["invalid_arguments"] * bool(violations),
        "violations": violations,
    }


def _sort_calls_topologically(
    raw_calls: list[dict[str, str]], tools: dict[str, Schema]
) -> list[dict[str, Any]]:
    """Sort one message's calls with Kahn's algorithm, placing calls blocked by a cycle last.

    In the result, `needs` contains only ids from outside the message.
    """
    calls = [_validate_call(call, tools) for call in raw_calls]
    index_by_id = {
        call["call_id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    in_degrees, dependents = [], defaultdict(list)
    for index, call in enumerate(calls):
        local_deps = [
            index_by_id[dep_id] for dep_id in call["needs"] if dep_id in index_by_id
        ]
        call["needs"] = [
            dep_id for dep_id in call["needs"] if dep_id not in index_by_id
        ]
        in_degrees.append(len(local_deps))
        for dep_index in local_deps:
            dependents[dep_index].append(index)
    ready = [index for index, in_degree in enumerate(in_degrees) if not in_degree]
    steps = []
    while ready:
        index = heapq.heappop(ready)
        steps.append(calls[index])
        for dependent in dependents[index]:
            in_degrees[dependent] -= 1
            if not in_degrees[dependent]:
                heapq.heappush(ready, dependent)
    blocked_calls = (call for call, in_degree in zip(calls, in_degrees) if in_degree)
    return steps + [
        call | {"problems": [*call["problems"], "dependency_cycle"]}
        for call in blocked_calls
    ]


def _serialize_transcripts(column: pa.Array) -> Columns:
    def parse_arguments(item: dict[str, Any]) -> dict[str, Any]:
        return (
            item | {"arguments": json.loads(item["arguments"])}
            if "arguments" in item
            else item
        )

    transcripts = (json.loads(f"[{items_json}]") for items_json in column.to_pylist())
    return [
        [
            canonical(list(map(parse_arguments, transcript)))
            for transcript in transcripts
        ]
    ]
