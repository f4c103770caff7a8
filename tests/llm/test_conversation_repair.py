"""Repairs of made-up conversations that were worked out by hand."""

import pytest

from trendlens.llm import conversation_repair as repair

SCHEMA = "conv_id bigint, turn bigint, role string, text string, at string, edit string"


@pytest.fixture(scope="module")
def repaired(spark):
    turns = {
        1: [(0, "system", "Be kind."), (1, "user", "Hello."), (2, "assistant", "Hi!")],
        2: [(0, "assistant", "Hi!")],  # deleting costs 3, a question in front of it 2
        3: [(0, "user", "Yes?"), (1, "user", "No?")],  # the second becomes an answer
        4: [(0, "user", "Yes?"), (1, "user", "Yes?"), (3, "assistant", "Well")],
        5: [(0, "system", "Be kind."), (None, None, None)],
        None: [(7, "user", "Who?"), (2**60, "assistant", "Me.")],
    }
    rows = [(conv, *turn, "x", "y") for conv, found in turns.items() for turn in found]
    edits, report = repair.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3))
    found = {}
    for r in edits.orderBy("at", "step").collect():
        found.setdefault(r.conv_id, []).append((r.edit, r.role, r.text))
    return found, {r.conv_id: tuple(r)[1:] for r in report.collect()}


def test_cheapest_edits(repaired):
    edits = repaired[0]
    assert "".join(e for e, _, _ in edits[1]) == "KKK"
    assert edits[2] == [("I", "user", ""), ("K", "assistant", "Hi!")]
    assert edits[3] == [("K", "user", "Yes?"), ("R", "assistant", "No?")]
    assert edits[4] == [("K", "user", "Yes?"), ("D", None, None), ("K", "assistant", "Well")]
    assert edits[5] == [("D", None, None)] * 2
    assert [e for e, _, _ in edits[None]] == ["K", "K"]


def test_report(repaired):
    # gaps, blank, duplicate, truncated, illegal, cost
    report = repaired[1]
    assert report[1] == (0, 0, 0, 0, 0, 0) and report[3] == (0, 0, 0, 0, 1, 2)
    assert report[4] == (1, 0, 1, 1, 1, 4) and report[5] == (0, 1, 0, 0, 1, 6)
    assert report[None] == (2**60 - 8, 0, 0, 0, 0, 0)


def test_no_conversations(spark):
    edits, report = repair.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert edits.count() == report.count() == 0


def test_blocks_give_the_costs_of_the_whole():
    turns = [a + b for a, b in zip("sauu-aauasua" * 9, ".tx.t..x" * 20)]
    whole = repair.walk(turns, repair.END, True)[0]
    left, right = turns[:50], turns[50:]
    costs = repair.crossing(right)
    behind = tuple(min(costs[4 * s + e] + repair.END[e] for e in repair.STATES) for s in repair.STATES)
    first, state, cost = repair.walk(left, behind, False)[0]
    second = repair.walk(right, repair.END, True)[state]
    assert (first + second[0], cost + second[2]) == (whole[0], whole[2])
