"""Chat messages with tool calls, linked to their results and written as canonical JSON.

Calls and results are hash-joined by identifier.  A call may need the results of other
calls of its conversation; its step is one more than the largest step among them, found
level by level.  Arguments are checked against the tool's declared parameters.  All of it
is Spark SQL; no step gathers a conversation in one row or task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import stored

CALL = ["conv_id", "call_id"]


def add_steps(calls: DataFrame) -> DataFrame:
    """Adds ``step``: 0 for a call that needs no other, else one more than those it needs.

    ``needs`` is an array of call ids; ids that the conversation does not hold are ignored.
    One round is run per level.  Calls in a cycle, or behind one, get step NULL.
    """
    wanted = calls.select(*CALL, F.explode("needs").alias("needed")).distinct()
    names = calls.select("conv_id", F.col("call_id").alias("needed")).distinct()
    links = stored(wanted.join(names, ["conv_id", "needed"]), "call-links")
    waiting = links.select(*CALL).distinct()
    done = stored(calls.select(*CALL).distinct().join(waiting, CALL, "left_anti").withColumn("step", F.lit(0)), "call-steps")
    latest, level, n_waiting = done, 0, waiting.count()
    while n_waiting:
        level += 1
        ready = (links.join(done.select("conv_id", F.col("call_id").alias("needed"), F.lit(1).alias("ok")), ["conv_id", "needed"], "left")
                 .groupBy(*CALL).agg(F.count(F.lit(1)).alias("n"), F.count("ok").alias("n_ok")).filter("n = n_ok").select(*CALL))
        latest = stored(ready.join(done, CALL, "left_anti").withColumn("step", F.lit(level)), "call-steps")
        found = latest.count()
        if not found:
            break
        done, n_waiting = done.union(latest), n_waiting - found
    return calls.join(done, CALL, "left")


def argument_errors(arguments: Column, parameters: Column) -> Column:
    """Sorted problems of parsed arguments: ``missing:x``, ``type:x`` or ``unknown:x``.

    ``parameters`` is an array of (name, type, required); types are those of JSON: string,
    integer, number, boolean, array, object.
    """
    fits = {"string": "^STRING$", "integer": "^BIGINT$", "number": "^(BIGINT|DOUBLE|DECIMAL.*)$",
            "boolean": "^BOOLEAN$", "array": "^ARRAY", "object": "^OBJECT"}

    def given(p: Column) -> Column:
        return F.map_contains_key(arguments, p["name"])

    def fitting(p: Column) -> Column:
        found = F.schema_of_variant(F.element_at(arguments, p["name"]))
        return F.regexp_like(found, F.coalesce(F.element_at(pattern, p["type"]), F.lit("")))

    pattern = F.create_map(*[F.lit(x) for pair in fits.items() for x in pair])
    missing = F.transform(F.filter(parameters, lambda p: p["required"] & ~given(p)), lambda p: F.concat(F.lit("missing:"), p["name"]))
    wrong = F.transform(F.filter(parameters, lambda p: given(p) & ~fitting(p)),
                        lambda p: F.concat(F.lit("type:"), p["name"]))
    unknown = F.transform(F.array_except(F.map_keys(arguments), F.transform(parameters, lambda p: p["name"])),
                          lambda name: F.concat(F.lit("unknown:"), name))
    return F.sort_array(F.concat(missing, wrong, unknown))


def link_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """Every call with its step, canonical arguments, errors and result.

    ``calls``: conv_id, call_id, turn, name, arguments (JSON text), needs; ``results``: conv_id,
    call_id, content; ``schemas``: name, parameter, type, required.  Repeated calls and results
    count once (the smallest).  Arguments that are no JSON object give the error ``not an
    object``, a tool without schema ``unknown tool``, a call without result ``no result``.
    Rows with a NULL conv_id or call_id are left out, as are results without a call.
    """
    calls = calls.filter("conv_id IS NOT NULL AND call_id IS NOT NULL").groupBy(*CALL).agg(
        F.min(F.struct("turn", "name", "arguments", F.coalesce("needs", F.array().cast("array<string>")).alias("needs"))).alias("c")).select(*CALL, "c.*")
    answers = results.filter("call_id IS NOT NULL").groupBy(*CALL).agg(F.min(F.coalesce("content", F.lit(""))).alias("content"))
    tools = schemas.groupBy("name").agg(F.collect_set(F.struct(F.col("parameter").alias("name"), "type", "required")).alias("parameters"))
    parsed = add_steps(stored(calls, "calls")).withColumn("json", F.try_parse_json("arguments"))
    is_object = F.coalesce(F.schema_of_variant("json").startswith("OBJECT"), F.lit(False))
    fields = F.when(is_object, F.col("json").cast("map<string,variant>"))
    linked = parsed.withColumn("fields", fields).join(tools, "name", "left").join(answers, CALL, "left")
    errors = (F.when(F.col("parameters").isNull(), F.array(F.lit("unknown tool")))
              .when(F.col("fields").isNull(), F.array(F.lit("not an object")))
              .otherwise(argument_errors(F.col("fields"), F.col("parameters"))))
    no_result = F.when(F.col("content").isNull(), F.array(F.lit("no result"))).otherwise(F.array().cast("array<string>"))
    return linked.select(*CALL, "turn", "step", "name", F.coalesce(F.to_json("json"), F.lit("{}")).alias("arguments"),
                         F.concat(errors, no_result).alias("errors"), "content")


def chat_lines(messages: DataFrame, linked: DataFrame) -> DataFrame:
    """(conv_id, turn, step, call_id, part, message, valid): conversations as JSON messages.

    Sorting by turn, step, call_id and part gives the order of a conversation.  A call without
    errors gives two messages, the call and its result; other calls are kept as one message
    with valid = false.  Object keys are sorted and no space is written.
    """
    text = F.to_json(F.struct(F.coalesce("text", F.lit("")).alias("content"), F.coalesce("role", F.lit("user")).alias("role")))
    plain = messages.select("conv_id", "turn", F.lit(-1).alias("step"), F.lit("").alias("call_id"), F.lit(0).alias("part"),
                            text.alias("message"), F.lit(True).alias("valid"))

    def quoted(value: Column) -> Column:
        return F.regexp_extract(F.to_json(F.array(value)), r"(?s)^\[(.*)\]$", 1)

    call = F.concat(F.lit('{"role":"assistant","tool_calls":[{"arguments":'), F.col("arguments"), F.lit(',"id":'), quoted(F.col("call_id")),
                    F.lit(',"name":'), quoted(F.coalesce("name", F.lit(""))), F.lit("}]}"))
    result = F.to_json(F.struct("content", F.lit("tool").alias("role"), F.col("call_id").alias("tool_call_id")))
    valid = (F.size("errors") == 0) & F.col("step").isNotNull()
    parts = F.posexplode(F.when(valid, F.array(call, result)).otherwise(F.array(call))).alias("part", "message")
    tools = linked.select("conv_id", "turn", "step", "call_id", parts, valid.alias("valid"))
    return plain.unionByName(tools)
