"""Formatting of tool use in chats: link calls with their results and put them in order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alphaframe.llm.storage import materialise

#: Per tool its arguments: name, JSON type (string, integer, number, boolean) and whether it is needed.
Schemas = dict[str, dict[str, tuple[str, bool]]]
_VARIANT_TYPES = {"string": ["STRING"], "integer": ["BIGINT"], "boolean": ["BOOLEAN"]}


def _argument_error(schemas: Schemas) -> Column:
    """What is wrong with a call's ``parsed`` arguments by its tool's schema; null if nothing."""
    error = F.lit("unknown tool")
    for tool, arguments in schemas.items():
        wrong = [F.when(F.col("parsed").isNull() | ~F.schema_of_variant("parsed").startswith("OBJECT"),
                        F.lit("arguments are no JSON object"))]
        for name, (kind, needed) in arguments.items():
            value = F.schema_of_variant(F.try_variant_get("parsed", f"$['{name}']", "variant"))
            fits = value.isin(_VARIANT_TYPES[kind]) if kind in _VARIANT_TYPES else value.rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)")
            if needed:
                wrong.append(F.when(value.isNull(), F.lit(f"{name} is missing")))
            wrong.append(F.when(value.isNotNull() & ~fits, F.lit(f"{name} is no {kind}")))
        extra = F.array_except(F.json_object_keys(F.to_json("parsed")), F.array(*map(F.lit, arguments)))
        wrong.append(F.when(F.size(extra) > 0, F.concat(F.array_min(extra), F.lit(" is not an argument"))))
        error = F.when(F.col("tool") == tool, F.coalesce(*wrong)).otherwise(error)
    return error


def call_depths(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id``, ``depth`` (how many calls come before it by ``after``) and the
    latest ``position`` among it and those calls.

    ``after`` names the call whose result a call builds on. Each pass doubles the distance
    that a call has looked back, so a chain of n calls takes log2(n) passes. ``depth`` is null
    for calls that wait for each other.
    """
    names = calls.select("conv_id", F.col("call_id").alias("after"), F.lit(True).alias("known"))
    state = materialise(calls.select("conv_id", "call_id", "after", "position").join(
        names, ["conv_id", "after"], "left").select(
        "conv_id", "call_id", F.when(F.col("known"), F.col("after")).alias("after"),
        F.when(F.col("known"), 1).otherwise(0).cast("long").alias("depth"), "position"), "depths")
    reach, total = 1, state.count()
    while reach <= total and not state.where("after is not null").isEmpty():
        further = state.select("conv_id", F.col("call_id").alias("after"), F.col("after").alias("before"),
                               F.col("depth").alias("more"), F.col("position").alias("other"))
        state = materialise(state.join(further, ["conv_id", "after"], "left").select(
            "conv_id", "call_id", F.col("before").alias("after"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.greatest("position", "other").alias("position")), "depths")
        reach *= 2
    return state.select("conv_id", "call_id", F.when(F.col("after").isNull(), F.col("depth")).alias("depth"), "position")


def _with_position(rows: DataFrame) -> DataFrame:
    """``rows`` with a whole-number ``position``, null where they have none."""
    own = F.col("position") if "position" in rows.columns else F.lit(None)
    return rows.withColumn("position", own.cast("long"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: Schemas,
                    opening: DataFrame | None = None) -> DataFrame:
    """One message per call and result, in an order in which each result follows its call.

    ``calls`` has conv_id, call_id, after (the call whose result it builds on, or null), tool
    and arguments (JSON text); ``results`` has conv_id, call_id and content. Returns conv_id,
    position, depth, call_id, kind (call, then result), status and message: canonical JSON, with keys in
    order and no blanks. All three tables may have a ``position`` in the conversation, which orders
    the messages; only a call that builds on a later one moves behind it. Messages of one position,
    or without any, are ordered by depth. So a call always comes after all it builds on.

    A call's status is ``linked``, ``unanswered``, or what is wrong with its arguments; a
    result's is ``linked`` or ``no call``. Calls that wait for each other have no depth and
    ``waits for itself``. Of rows with one id the first by content counts, so repeated rows
    do no harm; rows without a conversation or call id are dropped, as nothing can link them.

    ``opening`` has conv_id, role and content of messages before the first call. They come first
    among messages of their position, by role, with depth 0, no call id, the role as kind and status ``plain``.
    """
    keys = ["conv_id", "call_id"]
    calls = _with_position(calls).select(*keys, F.struct("tool", "arguments", "after", "position").alias("call")).dropna(subset=keys)
    results = _with_position(results).select(*keys, "position", F.coalesce("content", F.lit("")).alias("content")).dropna(subset=keys)
    calls = materialise(calls.groupBy(keys).agg(F.min("call").alias("call")).select(*keys, "call.*"), "calls")
    results = results.groupBy(keys).agg(F.min("content").alias("content"), F.min("position").alias("answered_at"))
    both = calls.drop("position").withColumn("called", F.lit(True)).join(results, keys, "full").join(
        call_depths(calls), keys, "left").withColumn("position", F.when(F.col("called"), F.col("position")).otherwise(F.col("answered_at")))
    both = both.withColumn("parsed", F.try_parse_json("arguments")).withColumn("error", _argument_error(schemas))

    called, answered = F.col("called").isNotNull(), F.col("content").isNotNull()
    call_json = F.to_json(F.struct(
        F.coalesce(F.to_json("parsed"), F.col("arguments")).alias("arguments"), F.col("call_id").alias("id"),
        F.col("tool").alias("name"), F.lit("tool_call").alias("type")))
    result_json = F.to_json(F.struct("content", F.col("call_id").alias("id"), F.lit("tool_result").alias("type")))
    status = F.when(F.col("depth").isNull(), "waits for itself").when(
        F.col("error").isNotNull(), F.col("error")).when(answered, "linked").otherwise("unanswered")
    messages = F.array_compact(F.array(
        F.when(called, F.struct(F.lit("call").alias("kind"), status.alias("status"), call_json.alias("message"))),
        F.when(answered, F.struct(F.lit("result").alias("kind"),
                                  F.when(called, "linked").otherwise("no call").alias("status"),
                                  result_json.alias("message")))))
    linked = both.select("conv_id", "position", "depth", "call_id", F.inline(messages))
    if opening is not None:
        linked = linked.unionByName(_with_position(opening).select(
            "conv_id", "position", F.lit(0).cast("long").alias("depth"), F.lit(None).cast("string").alias("call_id"),
            F.col("role").alias("kind"), F.lit("plain").alias("status"),
            F.to_json(F.struct(F.coalesce("content", F.lit("")).alias("content"), F.col("role").alias("type"))).alias("message")))
    return linked.orderBy("conv_id", "position", F.col("call_id").isNotNull(), "depth", "call_id", "kind")
