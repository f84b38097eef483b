"""Linking tool calls of conversations with their results, ready for training text.

Calls and results are joined by identifier, ordered so that a call follows the one whose result it
builds on, checked against the tool's argument schema, and written as canonical JSON.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.session import checkpoint_root

_KINDS = {
    "string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None),
}


def _is_kind(value: object, kind: str) -> bool:
    return isinstance(value, _KINDS[kind]) and not (isinstance(value, bool) and kind in ("integer", "number"))


def argument_errors(value: object, schema: dict, at: str = "$") -> list[str]:
    """Departures of a value from a JSON schema: type, enum, required, properties and items."""
    kinds = schema.get("type") or []
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_is_kind(value, kind) for kind in kinds):
        return [f"{at}: not of type {' or '.join(kinds)}"]
    found = [] if "enum" not in schema or value in schema["enum"] else [f"{at}: not an allowed value"]
    if isinstance(value, dict):
        properties = schema.get("properties", {})
        found += [f"{at}.{name}: missing" for name in schema.get("required", []) if name not in value]
        for name, inner in sorted(value.items()):
            if name in properties:
                found += argument_errors(inner, properties[name], f"{at}.{name}")
            elif schema.get("additionalProperties") is False:
                found.append(f"{at}.{name}: unknown")
    if isinstance(value, list) and "items" in schema:
        found += [e for i, inner in enumerate(value) for e in argument_errors(inner, schema["items"], f"{at}[{i}]")]
    return found


def canonical(value: object) -> str:
    """JSON with sorted keys, no blanks and characters as they are; a ValueError where JSON has no such value."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def _read(arguments: str) -> object:
    """The value of a JSON text that can be written again: no NaN, no half characters, no endless nesting."""
    value = json.loads(arguments)
    canonical(value).encode()
    return value


def _write(schemas: dict[str, dict]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def message(call: dict) -> tuple[list[str], str]:
        try:
            arguments = _read(call["arguments"] or "")
        except (ValueError, RecursionError):
            arguments, errors = call["arguments"], ["$: not JSON"]
        else:
            known = call["tool"] in schemas
            errors = argument_errors(arguments, schemas[call["tool"]]) if known else ["unknown tool"]
        body = {"id": call["call_id"], "tool": call["tool"], "arguments": arguments, "result": call["result"]}
        return errors, canonical(body)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [message(row) for row in batch.select(["call_id", "tool", "arguments", "result"]).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["conv_id"],
                    batch["call_id"],
                    batch["step"],
                    batch["answered"],
                    pa.array([e for e, _ in found], pa.list_(pa.string())),
                    pa.array([m for _, m in found], pa.string()),
                ],
                ["conv_id", "call_id", "step", "answered", "errors", "message"],
            )

    return run


def _key(call_id: str) -> Column:
    """A call's identifier with its conversation, as identifiers may start anew in each; no conversation counts as one."""
    return F.struct(F.col("conv_id").alias("conv_id"), F.col(call_id).alias("call_id"))


def _steps(calls: DataFrame) -> DataFrame:
    """How many calls come before each one in its chain; null for calls in a circle.

    Every call knows the call before it; each round doubles the stretch that it looks back.
    """
    jumps = calls.select("key", F.when(F.col("after").isNotNull(), _key("after")).alias("back"))
    known = jumps.select(F.col("key").alias("back")).distinct()
    jumps = jumps.join(known.withColumn("there", F.lit(1)), "back", "left")
    jumps = jumps.select("key", F.when(F.col("there") == 1, F.col("back")).alias("back"))
    jumps = jumps.withColumn("step", F.when(F.col("back").isNull(), 0).otherwise(1).cast("long")).checkpoint()
    reach, longest = 1, jumps.count()
    while reach <= longest and not jumps.where("back is not null").isEmpty():
        further = jumps.select(F.col("key").alias("back"), F.col("back").alias("next"), F.col("step").alias("more"))
        jumps = (
            jumps.join(further, "back", "left")
            .select("key", F.col("next").alias("back"), (F.col("step") + F.coalesce("more", F.lit(0))).alias("step"))
            .checkpoint()
        )
        reach *= 2
    return jumps.select("key", F.when(F.col("back").isNull(), F.col("step")).alias("step"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per call: conv_id, call_id, step, answered, errors and message.

    `calls` has conv_id, call_id, after (the call whose result it uses, or null), tool and
    arguments (JSON text); `results` has conv_id, call_id and result. Sorting a conversation by step and
    call_id puts every call behind the one that it builds on. A call after one that doesn't exist
    starts a chain; calls in a circle have a null step. Of several calls or results under one
    identifier of a conversation the first in text order counts; those without one are left out. `errors` lists what
    is wrong with the arguments; `message` is written all the same.
    """
    checkpoint_root(calls.sparkSession)
    one = F.min(F.struct("after", "tool", "arguments")).alias("call")
    calls = calls.where("call_id is not null").groupBy(_key("call_id").alias("key")).agg(one).select("key", "key.*", "call.*")
    results = results.where("call_id is not null").groupBy(_key("call_id").alias("key"))
    results = results.agg(F.min("result").alias("result"), F.lit(True).alias("answered"))
    linked = calls.join(results.hint("shuffle_hash"), "key", "left").join(_steps(calls), "key")
    return linked.select(
        "conv_id", "call_id", "step", F.coalesce("answered", F.lit(False)).alias("answered"), "tool", "arguments", "result"
    ).mapInArrow(_write(schemas), "conv_id long, call_id string, step long, answered boolean, errors array<string>, message string")
