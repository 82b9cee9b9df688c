"""Chat messages with tool calls as canonical JSON, in an order that training can follow.

Calls and results are joined by identifier, calls are put behind the calls whose
results they use, and arguments are checked against the tool's schema.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemtidy.llm.tables import saved

_KINDS = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict}


def call_order(calls: DataFrame) -> DataFrame:
    """Add ``step`` and ``depth`` to ``calls`` (``conv_id``, ``call_id``, ``turn``, ``after``: ids of calls whose results it uses).

    Sorted by step and depth, each call comes after those it needs. Rounds go on
    as long as a call can be placed, so there is one for each link of the longest
    chain. Calls in or behind a circle, or behind an unknown call, have no depth.
    """
    needs = saved(calls.select("conv_id", "call_id", F.explode("after").alias("needed")).distinct(), "call-needs")
    placed = calls.where(F.coalesce(F.size("after"), F.lit(0)) <= 0).select("conv_id", "call_id", F.col("turn").alias("step"), F.lit(0).alias("depth"))
    rest = saved(calls.where(F.size("after") > 0).select("conv_id", "call_id", "turn"), "open-calls")
    done = placed = saved(placed, "placed-calls")
    while not rest.isEmpty():
        known = needs.join(done.select("conv_id", F.col("call_id").alias("needed"), "step", "depth"), ["conv_id", "needed"], "left")
        ready = known.groupBy("conv_id", "call_id").agg(F.max("step").alias("_s"), F.max("depth").alias("_d"), F.count("depth").alias("_k"), F.count("*").alias("_n")).where("_k = _n")
        fresh = saved(rest.join(ready, ["conv_id", "call_id"]).select("conv_id", "call_id", F.greatest("turn", "_s").alias("step"), (F.col("_d") + 1).alias("depth")), "placed-calls")
        if fresh.isEmpty():
            break
        done = done.union(fresh)
        rest = saved(rest.join(fresh, ["conv_id", "call_id"], "left_anti"), "open-calls")
    return calls.join(done, ["conv_id", "call_id"], "left").withColumn("step", F.coalesce("step", "turn"))


def problem(arguments: object, schema: dict | None) -> str | None:
    """What is wrong with a call's arguments, in a word or two; None if nothing is."""
    if schema is None:
        return "unknown tool"
    if not isinstance(arguments, dict):
        return "not an object"
    return _unfit(arguments, {"additionalProperties": False} | schema, "")


def _is(value: object, kind: str) -> bool:
    if kind == "null":
        return value is None
    if kind == "integer" and isinstance(value, float):
        return value.is_integer()
    return isinstance(value, _KINDS.get(kind, ())) and (kind == "boolean" or not isinstance(value, bool))


def _unfit(value: object, schema: dict, name: str) -> str | None:
    """The first place where a value departs from its schema: types, fixed values, fields and items, at any depth."""
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_is(value, kind) for kind in kinds):
        return f"{name or 'value'} is not {' or '.join(kinds)}"
    if "enum" in schema and canonical(value) not in map(canonical, schema["enum"]):
        return f"{name or 'value'} is not allowed"
    inner = f"{name}." if name else ""
    if isinstance(value, dict):
        fields, more = schema.get("properties", {}), schema.get("additionalProperties", True)
        for field in schema.get("required", []):
            if field not in value:
                return f"missing {inner}{field}"
        for field, part in value.items():
            if field not in fields and more is False:
                return f"unknown {inner}{field}"
            own = fields.get(field, more)
            if isinstance(own, dict) and (wrong := _unfit(part, own, inner + field)):
                return wrong
    if isinstance(value, list) and isinstance(schema.get("items"), dict):
        return next((wrong for part in value if (wrong := _unfit(part, schema["items"], f"{name}[]"))), None)
    return None


def canonical(value: object) -> str:
    """JSON with sorted names and no needless space: equal values give equal texts."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def formatted(messages: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """One row per message with its place in the conversation and its canonical JSON.

    ``messages``: ``conv_id``, ``turn``, ``role``, ``text``; calls (role assistant) also have
    ``call_id``, ``name``, ``arguments`` (JSON text) and ``after``; results (role tool) have
    ``call_id``. ``tools`` maps a tool's name to its JSON schema of arguments.

    Sort by ``step``, ``depth``, ``call_id`` and ``part`` for the training order; a result
    comes right behind its call. ``problem`` names why a message is unfit: bad
    arguments, a call without result, a result without call, a repeated
    identifier, or a circle of calls. Null texts are empty; identifiers count within
    one conversation, and null ones match nothing.
    """
    rows = messages.select("conv_id", "turn", "role", "text", "call_id", "name", "arguments", "after")
    calls = rows.where("role = 'assistant' AND call_id IS NOT NULL AND conv_id IS NOT NULL")
    results = rows.where("role = 'tool' AND call_id IS NOT NULL").groupBy("conv_id", "call_id").agg(F.count("*").alias("_results"))
    own = calls.groupBy("conv_id", "call_id").agg(F.min(F.struct("turn", "after")).alias("_c"), F.count("*").alias("_calls")).select("conv_id", "call_id", "_c.*", "_calls")
    linked = saved(call_order(saved(own, "calls")).join(results, ["conv_id", "call_id"], "left").drop("turn", "after"), "linked-calls")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = [], []
            for m in batch.to_pylist():
                out, wrong = {"role": m["role"], "content": m["text"] or ""}, None
                if m["call_id"] is not None and m["role"] in ("assistant", "tool"):
                    out["call_id"] = m["call_id"]
                    wrong = ("no call" if not m["_calls"] else "repeated call" if m["_calls"] > 1 else "no result" if not m["_results"]
                             else "repeated result" if m["_results"] > 1 else "circular" if m["depth"] is None else None)
                    if m["role"] == "assistant":
                        try:
                            arguments = json.loads(m["arguments"] or "")
                            canonical(arguments).encode()  # half a character can't be stored
                        except (ValueError, RecursionError):
                            arguments = None
                        wrong = problem(arguments, tools.get(m["name"])) or wrong
                        out |= {"name": m["name"], "arguments": arguments}
                texts.append(canonical(out))
                found.append(wrong)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(texts, pa.string()), pa.array(found, pa.string())], [*keep, "message", "problem"])

    keep = ["conv_id", "turn", "role", "call_id", "step", "depth", "part"]
    joined = (rows.drop("after").join(linked, ["conv_id", "call_id"], "left").withColumn("step", F.coalesce("step", "turn").cast("long"))
              .withColumn("depth", F.when(F.col("_calls").isNull(), 0).otherwise(F.col("depth")).cast("int")).withColumn("part", (F.col("role") == "tool").cast("int"))
              .withColumn("turn", F.col("turn").cast("long")).withColumn("conv_id", F.col("conv_id").cast("long")))
    return joined.select(*keep, "text", "name", "arguments", "_calls", "_results").mapInArrow(
        write, "conv_id long, turn long, role string, call_id string, step long, depth int, part int, message string, problem string")
