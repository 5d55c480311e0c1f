"""Linking of tool calls: order, chains, circles, orphans and repeated ids. All calls are made up."""

from __future__ import annotations

from alphaframe.llm.tool_calls import link_tool_calls

CALLS = "conv_id long, call_id string, after string, tool string, arguments string, position long"
RESULTS = "conv_id long, call_id string, content string, position long"
SCHEMAS = {"add": {"n": ("integer", True)}}


def linked(spark, calls, results):
    found = link_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS), SCHEMAS)
    return [(r["call_id"], r["kind"], r["status"]) for r in found.collect()]


def test_messages_keep_their_order_but_wait_for_what_they_build_on(spark):
    call = lambda name, after, position: (1, name, after, "add", '{"n": 1}', position)
    calls = [call("z", None, 0), call("b", "y", 2), call("y", None, 4), call("a", None, 6), call("c", "b", 8)]
    found = linked(spark, calls, [(1, "z", "one", 1), (1, "gone", "two", 5), (1, "a", None, 7)])
    assert found == [
        ("z", "call", "linked"), ("z", "result", "linked"), ("y", "call", "unanswered"), ("b", "call", "unanswered"),
        ("gone", "result", "no call"), ("a", "call", "linked"), ("a", "result", "linked"), ("c", "call", "unanswered")]


def test_circles_wrong_arguments_and_repeated_ids(spark):
    calls = [(1, "p", "q", "add", '{"n": 1}', 0), (1, "q", "p", "add", '{"n": 1}', 1), (1, "r", None, "add", '{"n": "x"}', 2),
             (1, "s", None, "add", None, 3), (1, "t", None, "none", "{}", 4), (1, "u", None, "add", '{"n": 1}', 5),
             (1, "u", None, "add", '{"n": 1}', 5), (None, "v", None, "add", "{}", 6), (1, None, None, "add", "{}", 7)]
    assert linked(spark, calls, []) == [
        ("p", "call", "waits for itself"), ("q", "call", "waits for itself"), ("r", "call", "n is no integer"),
        ("s", "call", "arguments are no JSON object"), ("t", "call", "unknown tool"), ("u", "call", "unanswered")]
    assert linked(spark, [], []) == []
