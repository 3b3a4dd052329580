"""Chats with tool calls as ordered, checked and canonical JSON records.

Messages, tool calls and tool results become one event each. Results are joined to their calls by
conversation and call identifier. The order is topological: a message comes before the calls it makes,
and a call directly before its results, however late or early those arrived; otherwise turns keep
their order. Call arguments are checked against the tool's JSON schema.

Joins and row numbers spread over conversation and call, so one conversation may hold any share
of all rows. An event is one row, and no conversation is ever put together in one place.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rdfloom.llm.workers import map_batches
from rdfloom.operators.ids import number_rows

_TYPES = {"string": str, "object": dict, "array": list, "boolean": bool, "integer": int, "number": (int, float), "null": type(None)}
_CHECKED = frozenset(
    "type enum const required properties additionalProperties items minimum maximum exclusiveMinimum exclusiveMaximum minLength maxLength pattern "
    "minItems maxItems uniqueItems anyOf oneOf allOf not".split()
)
_REMARKS = frozenset("title description default examples format deprecated readOnly writeOnly $schema $id $comment".split())  # say nothing about validity
_SURROGATE = re.compile("[\ud800-\udfff]")
# What a keyword compares, for which types, and when that breaks it.
_LIMITS = {
    "minimum": ("number", lambda value, limit: value < limit),
    "maximum": ("number", lambda value, limit: value > limit),
    "exclusiveMinimum": ("number", lambda value, limit: value <= limit),
    "exclusiveMaximum": ("number", lambda value, limit: value >= limit),
    "minLength": ("string", lambda value, limit: len(value) < limit),
    "maxLength": ("string", lambda value, limit: len(value) > limit),
    "pattern": ("string", lambda value, limit: not re.search(limit, value)),
    "minItems": ("array", lambda value, limit: len(value) < limit),
    "maxItems": ("array", lambda value, limit: len(value) > limit),
    "uniqueItems": ("array", lambda value, limit: limit and len({*map(canonical, value)}) < len(value)),
}


def _escaped(text: str) -> str:
    """``text`` with halves of surrogate pairs, which no file can hold, written as JSON escapes."""
    return _SURROGATE.sub(lambda half: f"\\u{ord(half[0]):04x}", text)


def canonical(value) -> str:
    """JSON with sorted keys and no spare white space."""
    return _escaped(json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False))


def check_schema(schema: Mapping | bool, at: str = "$") -> None:
    """Raise ``ValueError`` when a schema has a keyword that ``schema_errors`` doesn't check."""
    if isinstance(schema, bool):
        return
    if unknown := sorted(schema.keys() - _CHECKED - _REMARKS):
        raise ValueError(f"{at}: schema keywords that cannot be checked: {', '.join(unknown)}")
    inner = [*schema.get("properties", {}).items(), *((k, schema[k]) for k in ("items", "additionalProperties", "not") if k in schema)]
    inner += [(key, part) for key in ("anyOf", "oneOf", "allOf") for part in schema.get(key, ())]
    for name, part in inner:
        check_schema(part, f"{at}.{name}")


def _is(value, kind: str) -> bool:
    if isinstance(value, bool):
        return kind == "boolean"
    return isinstance(value, _TYPES[kind]) or (kind == "integer" and isinstance(value, float) and value.is_integer())


def schema_errors(value, schema: Mapping | bool, at: str = "$") -> Iterator[str]:
    """What in ``value`` breaks a JSON schema that ``check_schema`` accepts."""
    if isinstance(schema, bool):
        if not schema:
            yield f"{at}: not allowed"
        return
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_is(value, kind) for kind in kinds):
        yield f"{at}: not of type {' or '.join(kinds)}"
        return
    allowed = [*map(canonical, schema.get("enum", [schema["const"]] if "const" in schema else []))]
    if ("enum" in schema or "const" in schema) and canonical(value) not in allowed:
        yield f"{at}: not one of the allowed values"
    for keyword, (kind, broken) in _LIMITS.items():
        if keyword in schema and _is(value, kind) and broken(value, schema[keyword]):
            yield f"{at}: breaks {keyword} {schema[keyword]}"
    fitting = {key: sum(not any(schema_errors(value, part)) for part in schema[key]) for key in ("anyOf", "oneOf") if key in schema}
    if fitting.get("anyOf") == 0 or fitting.get("oneOf", 1) != 1:
        yield f"{at}: does not fit {'one' if 'oneOf' in fitting else 'any'} of the alternatives"
    for part in schema.get("allOf", ()):
        yield from schema_errors(value, part, at)
    if "not" in schema and not any(schema_errors(value, schema["not"])):
        yield f"{at}: fits what it must not"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", ()):
            if name not in value:
                yield f"{at}.{name}: missing"
        for name in sorted(value):
            if name in known:
                yield from schema_errors(value[name], known[name], f"{at}.{name}")
            elif schema.get("additionalProperties") is False:
                yield f"{at}.{name}: unknown"
            else:
                yield from schema_errors(value[name], schema.get("additionalProperties", True), f"{at}.{name}")
    if isinstance(value, list) and "items" in schema:
        for i, item in enumerate(value):
            yield from schema_errors(item, schema["items"], f"{at}[{i}]")


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


def _number(text: str) -> float:
    """A number with a fraction or exponent; one too large to be written back is refused."""
    value = float(text)
    return value if math.isfinite(value) else _refuse(text)


def call_record(call_id: str | None, name: str | None, arguments: str | None, tools: Mapping[str, Mapping]) -> tuple[str, list[str]]:
    """The record of one call and what is wrong with it. Arguments that are no JSON stay a string."""
    try:
        values = json.loads(arguments or "{}", parse_constant=_refuse, parse_float=_number)
        errors = list(schema_errors(values, tools[name])) if name in tools else [f"no tool named {name}"]
    except (ValueError, RecursionError):
        values, errors = arguments, ["$: not JSON"]
    return canonical({"type": "call", "id": call_id, "name": name, "arguments": values}), [*map(_escaped, errors)]


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """``conv_id, position, turn, kind, call_id, status, errors, record``: the events of all conversations.

    ``messages`` has ``conv_id, turn, role, text``, ``calls`` (an array of ``id, name, arguments``) and
    ``answers`` (the call that a result belongs to, null for other messages). ``tools`` maps names to JSON schemas.
    ``position`` counts the events of a conversation from 0. ``status`` is ``said`` for messages, ``answered`` or
    ``unanswered`` for calls, ``repeated`` for a call whose identifier an earlier call of the conversation has,
    ``linked`` or ``orphan`` for results. ``errors`` is empty but for faulty calls. A schema with keywords that are not
    checked raises ``ValueError`` at once.

    Nulls: messages without ``conv_id`` form one conversation, a null turn comes first, a null text is written as
    null, and a call without identifier stays unanswered. Repeated rows give repeated events. An empty table gives
    an empty result; other columns are ignored.
    """
    for name, schema in tools.items():
        check_schema(schema, name)
    # Null conversations must meet in joins, so the key is kept beside a stand-in that is never null.
    rows = messages.select(
        "conv_id", F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv"), F.col("turn").cast("long").alias("turn"), "role", "text", "calls", "answers"
    )
    said = rows.where("answers IS NULL").select(
        "conv_id", "turn", F.lit("message").alias("kind"), F.lit(None).cast("string").alias("call_id"), F.lit("said").alias("status"),
        F.col("turn").alias("after"), F.lit(0).alias("step"), "role", "text", F.lit(None).cast("string").alias("arguments"),
    )
    calls = rows.select("conv_id", "conv", "turn", F.posexplode("calls").alias("index", "call")).select(
        "conv_id", "conv", "turn", (2 * F.col("index") + 1).alias("step"), F.col("call.id").alias("call_id"), F.col("call.name").alias("name"), "call.arguments"
    )
    first = calls.where("call_id IS NOT NULL").groupBy("conv", "call_id").agg(F.min(F.struct("turn", "step")).alias("first"))
    results = rows.where("answers IS NOT NULL").withColumnRenamed("answers", "call_id")
    answered = results.select("conv", "call_id", F.lit(True).alias("answered")).distinct()
    called = calls.join(first, ["conv", "call_id"], "left").join(answered, ["conv", "call_id"], "left").select(
        "conv_id", "turn", F.lit("call").alias("kind"), "call_id",
        F.when(F.struct("turn", "step") > F.col("first"), "repeated").when(F.col("answered"), "answered").otherwise("unanswered").alias("status"),
        F.col("turn").alias("after"), "step", F.col("name").alias("role"), F.lit(None).cast("string").alias("text"), "arguments",
    )
    linked = results.join(first, ["conv", "call_id"], "left").select(
        "conv_id", "turn", F.lit("result").alias("kind"), "call_id",
        F.when(F.col("first").isNull(), "orphan").otherwise("linked").alias("status"),
        F.when(F.col("first").isNull(), F.col("turn")).otherwise(F.col("first.turn")).alias("after"),
        F.coalesce(F.col("first.step") + 1, F.lit(0)).alias("step"), "role", "text", F.lit(None).cast("string").alias("arguments"),
    )
    events, _ = number_rows(said.unionByName(called).unionByName(linked), ["conv_id", "after", "step", "turn", "text"], id_col="place")
    starts = events.groupBy(F.col("conv_id").alias("conv")).agg(F.min("place").alias("start"))
    placed = events.join(starts, F.col("conv_id").eqNullSafe(F.col("conv"))).withColumn("position", F.col("place") - F.col("start"))
    kept = placed.select("conv_id", "position", "turn", "kind", "call_id", "status", "role", "text", "arguments")
    tools = dict(tools)

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            errors, records = [], []
            for row in batch.select(["kind", "call_id", "role", "text", "arguments"]).to_pylist():
                wrong: list[str] = []
                if row["kind"] == "call":
                    record, wrong = call_record(row["call_id"], row["role"], row["arguments"], tools)
                elif row["kind"] == "result":
                    record = canonical({"type": "result", "id": row["call_id"], "content": row["text"]})
                else:
                    record = canonical({"type": "message", "role": row["role"], "content": row["text"]})
                errors.append(wrong)
                records.append(record)
            columns = [batch.column(i) for i in range(6)]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(errors, pa.list_(pa.string())), pa.array(records, pa.string())],
                [*batch.schema.names[:6], "errors", "record"],
            )

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept.schema[:6])
    return map_batches(kept, written, f"{fields}, errors array<string>, record string")
