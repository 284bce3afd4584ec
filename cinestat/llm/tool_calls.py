"""Link tool calls with their results and format them for chat training.

Calls and results meet by identifier.  Calls that use the result of another
call get a level above it, so sorting a conversation by (level, turn, call_id)
puts every call after what it needs.  Arguments are checked against the tool's
schema, and each exchange is written as canonical JSON.
"""

from __future__ import annotations

import json
import re
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestat.llm.storage import stored

TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}
KEY = ["conv_id", "call_id"]


def canonical(value: object) -> str:
    """JSON with sorted keys and no spaces, so equal values give equal text."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


NUMBER = (int, float)
# Per keyword the values it speaks of, and whether one meets it.
CHECKS = {
    "enum": (object, lambda value, allowed: canonical(value) in map(canonical, allowed)),
    "const": (object, lambda value, only: canonical(value) == canonical(only)),
    "minimum": (NUMBER, lambda value, least: value >= least),
    "maximum": (NUMBER, lambda value, most: value <= most),
    "exclusiveMinimum": (NUMBER, lambda value, bound: value > bound),
    "exclusiveMaximum": (NUMBER, lambda value, bound: value < bound),
    "multipleOf": (NUMBER, lambda value, step: Decimal(str(value)) % Decimal(str(step)) == 0),
    "minLength": (str, lambda value, least: len(value) >= least),
    "maxLength": (str, lambda value, most: len(value) <= most),
    "pattern": (str, lambda value, pattern: re.search(pattern, value) is not None),
    "minItems": (list, lambda value, least: len(value) >= least),
    "maxItems": (list, lambda value, most: len(value) <= most),
    "uniqueItems": (list, lambda value, unique: not unique or len(set(map(canonical, value))) == len(value)),
    "minProperties": (dict, lambda value, least: len(value) >= least),
    "maxProperties": (dict, lambda value, most: len(value) <= most),
}
FAULTS = {"enum": "not an allowed value", "const": "not an allowed value"}
NESTED = {"type", "required", "properties", "additionalProperties", "items", "anyOf", "oneOf", "allOf", "not"}
REMARKS = {"title", "description", "default", "examples", "$schema", "$id", "$comment", "deprecated", "readOnly", "writeOnly"}
UNCHECKED = " is not checked"
MALFORMED = object()


def _has_type(value: object, kind: str) -> bool:
    return isinstance(value, TYPES[kind]) and not (isinstance(value, bool) and kind in ("integer", "number"))


def _check(value: object, keyword: str, wanted: object, path: str) -> list[str]:
    """What one keyword of ``CHECKS`` finds; a keyword that makes no sense is reported as unchecked."""
    kind, meets = CHECKS[keyword]
    if not isinstance(value, kind) or (isinstance(value, bool) and kind is NUMBER):
        return []
    try:
        if isinstance(wanted, bool) and keyword not in ("const", "uniqueItems"):
            return [f"{path}: {keyword}{UNCHECKED}"]
        return [] if meets(value, wanted) else [f"{path}: {FAULTS.get(keyword, 'breaks ' + keyword)}"]
    except (TypeError, ArithmeticError, re.error):
        return [f"{path}: {keyword}{UNCHECKED}"]


def _combined(value: object, schema: dict, path: str) -> list[str]:
    """What anyOf, oneOf, allOf and not find; where unchecked keywords decide, these are reported."""
    found = [e for part in schema.get("allOf", []) for e in schema_errors(value, part, path)]
    for keyword in ("anyOf", "oneOf", "not"):
        if keyword not in schema:
            continue
        parts = [schema[keyword]] if keyword == "not" else schema[keyword]
        results = [schema_errors(value, part, path) for part in parts]
        met = results.count([])
        open_points = [e for errors in results if errors and all(e.endswith(UNCHECKED) for e in errors) for e in errors]
        sound = {"anyOf": met > 0, "oneOf": met == 1 and not open_points, "not": met == 0 and not open_points}[keyword]
        broken = {"anyOf": not open_points, "oneOf": met > 1 or not open_points, "not": met > 0}[keyword]
        if not sound:
            found += [f"{path}: breaks {keyword}"] if broken else open_points
    return found


def schema_errors(value: object, schema: dict | bool, path: str = "arguments") -> list[str]:
    """What breaks the JSON schema, and which of its keywords are not checked."""
    if isinstance(schema, bool):
        return [] if schema else [f"{path}: not allowed"]
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    found = [f"{path}: type {kind}{UNCHECKED}" for kind in kinds if kind not in TYPES]
    if kinds and not found and not any(_has_type(value, kind) for kind in kinds):
        return [f"{path}: not of type {' or '.join(kinds)}"]
    found += [e for keyword in CHECKS if keyword in schema for e in _check(value, keyword, schema[keyword], path)]
    if isinstance(value, dict):
        known, others = schema.get("properties", {}), schema.get("additionalProperties", True)
        found += [f"{path}.{name}: missing" for name in schema.get("required", []) if name not in value]
        if others is False:
            found += [f"{path}.{name}: unknown" for name in sorted(value.keys() - known.keys())]
        for name in sorted(value.keys() if isinstance(others, dict) else value.keys() & known.keys()):
            found += schema_errors(value[name], known.get(name, others), f"{path}.{name}")
    items = schema.get("items", True)
    if isinstance(items, list):
        found.append(f"{path}: items as a list{UNCHECKED}")
    elif isinstance(value, list):
        found += [e for k, item in enumerate(value) for e in schema_errors(item, items, f"{path}[{k}]")]
    found += _combined(value, schema, path)
    return found + [f"{path}: {keyword}{UNCHECKED}" for keyword in sorted(schema.keys() - CHECKS.keys() - NESTED - REMARKS)]


def _parsed(text: str | None) -> object:
    """The value of a JSON text, ``MALFORMED`` where it has none; None where the text is missing.

    Numbers beyond all bounds, NaN and halves of surrogate pairs cannot be
    written as JSON again, so they count as malformed.
    """
    try:
        value = json.loads(text) if text is not None else None
        canonical(value).encode()
    except (ValueError, RecursionError):
        return MALFORMED
    return value


def _format(call_id: pd.Series, name: pd.Series, arguments: pd.Series, result: pd.Series, schema: pd.Series) -> pd.DataFrame:
    schemas = {text: _parsed(text) for text in schema.unique()}
    rows = []
    for own_id, tool, given, answer, expected in zip(call_id, name, arguments, result, schema, strict=True):
        value = _parsed(given)
        errors = [] if isinstance(schemas[expected], dict) else ["name: unknown tool"]
        if value is MALFORMED:
            value, errors = None, [*errors, "arguments: not JSON"]
        elif not errors:
            errors = schema_errors(value, schemas[expected])
        rows.append((errors, canonical({"id": own_id, "name": tool, "arguments": value, "result": answer})))
    return pd.DataFrame(rows, columns=["errors", "message"])


def _result_message(call_id: pd.Series, content: pd.Series) -> pd.Series:
    return pd.Series([canonical({"id": own_id, "name": None, "arguments": None, "result": answer}) for own_id, answer in zip(call_id, content, strict=True)], dtype=object)


def call_levels(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, level): one more than the highest level among the calls it needs.

    There is one round per level.  Calls in a circle, or behind one, have no
    row, nor have calls without identifier; needs that name no call are ignored here.
    """
    open_calls = stored(calls.select(KEY).dropna().distinct(), "calls")
    needs = calls.select(*KEY, F.explode("needs").alias("need")).distinct()
    needs = stored(needs.join(open_calls.withColumnRenamed("call_id", "need"), ["conv_id", "need"]), "needs")
    levels = open_calls.select(*KEY, F.lit(0).alias("level")).limit(0)
    level = 0
    while not (ready := stored(open_calls.join(needs, KEY, "left_anti"), "ready")).isEmpty():
        levels = levels.union(ready.select(*KEY, F.lit(level).alias("level")))
        open_calls = stored(open_calls.join(ready, KEY, "left_anti"), "calls")
        needs = stored(needs.join(ready.withColumnRenamed("call_id", "need"), ["conv_id", "need"], "left_anti"), "needs")
        level += 1
    return levels


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call and per result without a call, in the order (conv_id, level, turn, call_id) when sorted so.

    ``calls``: conv_id, call_id, turn, name, arguments (JSON), needs (ids of the
    calls whose results it uses).  ``results``: conv_id, call_id, turn, content.
    ``schemas``: name, schema (JSON); the smallest text counts if a name repeats.

    ``answered`` tells whether a result exists; of several, the earliest counts
    and ``further_results`` is the number of the others.  A result that matches
    no call is a row of its own with an error, its turn and its content.
    ``errors`` lists what is wrong with the arguments, needs that name no call,
    and circles; it is empty for a sound call.  Repeated calls stay repeated
    rows.  A call without identifier is never answered.  Other columns of the
    inputs are ignored.
    """
    calls = stored(calls.select(*KEY, "turn", "name", "arguments", F.coalesce("needs", F.array().cast("array<string>")).alias("needs")), "calls")
    first = results.groupBy(*KEY).agg(F.min(F.struct(F.col("turn").isNull(), "turn", "content")).alias("first"), (F.count("*") - 1).alias("further"))
    schemas = schemas.groupBy("name").agg(F.min("schema").alias("schema"))
    known = calls.select("conv_id", F.col("call_id").alias("need")).distinct()
    missing = calls.select(*KEY, F.explode("needs").alias("need")).distinct().join(known, ["conv_id", "need"], "left_anti")
    missing = missing.groupBy(*KEY).agg(F.count("*").alias("missing"))
    rows = calls.join(first, KEY, "left").join(stored(schemas, "schemas"), "name", "left").join(missing, KEY, "left").join(call_levels(calls), KEY, "left")
    checked = F.pandas_udf(_format, "errors array<string>, message string")
    rows = rows.withColumn("found", checked("call_id", "name", "arguments", "first.content", "schema"))
    extra = F.array_compact(F.array(
        F.when(F.col("missing") > 0, F.lit("needs: unknown call")),
        F.when(F.col("conv_id").isNull() | F.col("call_id").isNull(), F.lit("call_id: missing")).when(F.col("level").isNull(), F.lit("needs: circle")),
    ))
    linked = rows.select(
        "conv_id", "call_id", "turn", "level", "name", F.col("first").isNotNull().alias("answered"),
        F.concat("found.errors", extra).alias("errors"), F.col("found.message").alias("message"),
        F.coalesce("further", F.lit(0)).cast("long").alias("further_results"),
    )
    lost = results.join(calls.select(*KEY).distinct(), KEY, "left_anti")
    message = F.pandas_udf(_result_message, "string")
    return linked.unionByName(lost.select(
        "conv_id", "call_id", "turn", F.lit(None).cast("int").alias("level"), F.lit(None).cast("string").alias("name"), F.lit(True).alias("answered"),
        F.array(F.lit("result: no such call")).alias("errors"), message("call_id", "content").alias("message"), F.lit(0).cast("long").alias("further_results"),
    ))
