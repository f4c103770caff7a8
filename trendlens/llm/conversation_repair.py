"""Repairing the structure of conversations at least cost.

A well-formed conversation is empty, or has an optional system turn followed by
pairs of a user and an assistant turn. Each turn can be kept, deleted (3) or get
another role (2), and turns with an empty text can be inserted (2). Blank and
repeated turns must go; a truncated turn that stays costs 1.

The cheapest edits come from dynamic programming over four states: nothing yet,
and after a system, user or assistant turn. The cost from a state to the end is
computed backwards, but kept only at checkpoints, one about every square root of
the conversation's length. The turns between two checkpoints form a block. Walking
forwards, a block computes its own costs again from the checkpoint behind it and
emits the edits; among equally cheap ones it takes the alphabetically first.

Conversations may be of any length: turns are sorted by range, so a long one
spreads over many tasks, and blocks are worked on in parallel. Only one short row
per block, never a text, goes through a task in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.corpus import SPACES, stored

DELETE, RELABEL, INSERT, TRUNCATED = 3, 2, 2, 1
# States, by the turn before: none, system, user, assistant.
STATES = range(4)
END = (0, 2 * INSERT, INSERT, 0)
# The one role that may be inserted or given in each state, and the state after it.
NEXT = (2, 2, 3, 2)
ROLES = {2: "user", 3: "assistant"}
KEPT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
LEGAL = frozenset(["su", "ua", "au"])
FAR = 1 << 40
# A block has at least 2 to the power of this many turns.
LEAST_BITS = 6


@lru_cache(maxsize=1 << 14)
def _before(turn: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least cost from each state in front of a turn, given those behind it."""
    initial, fault = turn
    best = [DELETE + after[s] for s in STATES]
    if fault != "x":
        extra = TRUNCATED * (fault == "t")
        for s in STATES:
            best[s] = min(best[s], extra + RELABEL + after[NEXT[s]])
            if s in KEPT.get(initial, ()):
                best[s] = min(best[s], extra + after[KEPT[initial][s]])
    user, assistant = min(best[2], INSERT + best[3]), min(best[3], INSERT + best[2])
    return min(best[0], INSERT + user), min(best[1], INSERT + user), user, assistant


def before(turn: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """As above; costs are shifted so that few different ones are computed."""
    least = min(after)
    return tuple(min(FAR, c + least) for c in _before(turn, tuple(c - least for c in after)))


def crossing(turns: list[str]) -> list[int]:
    """Least cost to cross a block from each state to each state, row by row."""
    columns = []
    for end in STATES:
        costs = tuple(0 if s == end else FAR for s in STATES)
        for turn in reversed(turns):
            costs = before(turn, costs)
        columns.append(costs)
    return [columns[end][start] for start in STATES for end in STATES]


def walk(turns: list[str], after: tuple[int, ...], last: bool) -> list[tuple[str, int, int]]:
    """For each state in front of a block: the edits, the state behind it and the
    cost. Inserted and relabelled turns carry the initial of their new role."""
    costs = [after]
    for turn in reversed(turns):
        costs.append(before(turn, costs[-1]))
    costs.reverse()
    found = []
    for start in STATES:
        state, edits = start, []
        for i, (initial, fault) in enumerate(turns):
            here, there = costs[i], costs[i + 1]
            extra = TRUNCATED * (fault == "t")
            while here[state] != DELETE + there[state] and here[state] == INSERT + here[NEXT[state]]:
                state = NEXT[state]
                edits.append("I" + ROLES[state][0])
            if here[state] == DELETE + there[state]:
                edits.append("D")
            elif state in KEPT.get(initial, ()) and here[state] == extra + there[KEPT[initial][state]]:
                state = KEPT[initial][state]
                edits.append("K")
            else:
                state = NEXT[state]
                edits.append("R" + ROLES[state][0])
        cost = costs[0][start] - after[state]
        while last and END[state]:
            cost += INSERT
            state = NEXT[state]
            edits.append("I" + ROLES[state][0])
        found.append(("".join(edits), state, cost))
    return found


def _turns(initials: str, faults: str) -> list[str]:
    return [i + f for i, f in zip(initials, faults)]


def _crossings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        costs = [crossing(_turns(i, f)) for i, f in zip(b["initials"], b["faults"])]
        yield b[["conversation", "first"]].assign(costs=costs)


def _checkpoints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks come last one first; each gets the costs behind it."""
    conversation, after = None, END
    for b in batches:
        behind, last = [], []
        for key, costs in zip(b["conversation"], b["costs"]):
            last.append(key != conversation)
            conversation, after = key, END if last[-1] else after
            behind.append(list(after))
            after = tuple(min(int(costs[4 * s + e]) + after[e] for e in STATES) for s in STATES)
        yield b[["first"]].assign(behind=behind, last=last)


def _walks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        rows = []
        for initials, faults, behind, last in zip(b["initials"], b["faults"], b["behind"], b["last"]):
            edits, states, costs = zip(*walk(_turns(initials, faults), tuple(map(int, behind)), last))
            legal = sum(a + z in LEGAL for a, z in zip(initials, initials[1:]))
            rows.append((edits, states, costs, len(initials) - 1 - legal, initials[0], initials[-1]))
        found = pd.DataFrame(rows, columns=["edits", "states", "costs", "illegal", "head", "tail"], index=b.index)
        yield pd.concat([b[["conversation", "first"]], found], axis=1)


def _chosen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks come in order; each is entered in the state that the one before it left."""
    conversation, state, tail = None, 0, ""
    for b in batches:
        rows = []
        for r in b.itertuples(index=False):
            if r.conversation != conversation:
                conversation, state, tail = r.conversation, 0, ""
            seam = bool(tail) and tail + r.head not in LEGAL
            rows.append((r.conversation, r.first, r.edits[state], int(r.costs[state]), r.illegal + seam))
            state, tail = int(r.states[state]), r.tail
        yield pd.DataFrame(rows, columns=["conversation", "first", "edits", "cost", "illegal"])


def find_faults(rows: DataFrame) -> DataFrame:
    """Every turn with its ``fault`` (blank, duplicate, truncated or null) and its
    place ``at``, which ascends within a conversation.

    ``rows`` needs conv_id, turn, role and text; other columns are ignored. Turns
    are ordered by number, null first; those that share a number by role and then
    by a hash of the text. Rows without conv_id form one conversation. A null text
    is blank. A duplicate has role and text of an earlier turn, and a truncated
    turn doesn't end in a full stop, exclamation or question mark.
    """
    order = ["conv_id", "turn", "role", F.xxhash64("text")]
    placed = stored(
        rows.select("conv_id", "turn", "role", "text").repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("at", F.monotonically_increasing_id()),
        "conversations",
    )
    # Places are unique, so this join has no frequent key, however often a text repeats.
    earliest = placed.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("at").alias("at"))
    text = F.rtrim("text", F.lit(SPACES))
    fault = (
        F.when(F.coalesce(text, F.lit("")) == "", "blank").when(F.col("_new").isNull(), "duplicate")
        .when(~F.right(text, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    return stored(
        placed.join(earliest.select("at", F.lit(True).alias("_new")), "at", "left").withColumn("fault", fault).drop("_new"),
        "conversations",
    )


def plan_edits(turns: DataFrame) -> DataFrame:
    """The edits of every block of turns that ``find_faults`` returned: conv_id,
    ``first`` (the place of its first turn), edits, cost and ``illegal``, the number
    of neighbouring turns whose roles may not follow each other."""
    sizes = turns.groupBy("conv_id").agg(F.min("at").alias("conversation"), F.count("*").alias("_n")).select(
        F.col("conv_id").alias("_id"), "conversation",
        F.greatest(F.lit(LEAST_BITS), F.ceil(F.log2(F.sqrt("_n")))).cast("int").alias("_bits"),
    )
    initial = F.substring("role", 1, 1)
    # Places are consecutive within a sorted partition, so a block's rows are, too.
    blocks = stored(
        turns.select(
            "conv_id", "at", F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("_initial"),
            F.when(F.col("fault") == "truncated", "t").when(F.col("fault").isNull(), ".").otherwise("x").alias("_fault"),
        ).join(sizes, F.col("conv_id").eqNullSafe(F.col("_id")))
        .groupBy("conversation", F.expr("shiftright(at, _bits)").alias("_block"))
        .agg(F.min("at").alias("first"), F.array_sort(F.collect_list(F.struct("at", "_initial", "_fault"))).alias("_rows"))
        .select(
            "conversation", "first", F.array_join("_rows._initial", "").alias("initials"),
            F.array_join("_rows._fault", "").alias("faults"),
        ),
        "conversations",
    )
    costs = blocks.mapInPandas(_crossings, "conversation bigint, first bigint, costs array<bigint>")
    behind = (
        costs.repartition("conversation").sortWithinPartitions("conversation", F.desc("first"))
        .mapInPandas(_checkpoints, "first bigint, behind array<bigint>, last boolean")
    )
    walks = blocks.join(behind, "first").mapInPandas(
        _walks,
        "conversation bigint, first bigint, edits array<string>, states array<int>, costs array<bigint>, "
        "illegal bigint, head string, tail string",
    )
    chosen = (
        walks.repartition("conversation").sortWithinPartitions("conversation", "first")
        .mapInPandas(_chosen, "conversation bigint, first bigint, edits string, cost bigint, illegal bigint")
    )
    return stored(
        chosen.join(sizes, "conversation").select(F.col("_id").alias("conv_id"), "first", "edits", "cost", "illegal"),
        "conversations",
    )


def apply_edits(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """One row per edit, in the order of ``at`` and ``step`` within a conversation:
    conv_id, at, step, edit (Keep, Relabel, Insert or Delete, as initial), and the
    role and text of the turn after it. Deleted turns have neither."""
    each = edits.select(
        "first", F.posexplode(F.regexp_extract_all("edits", F.lit("((?:I[ua])*(?:D|K|R[ua])(?:(?:I[ua])+$)?)"), 1)).alias("_i", "_of_turn")
    ).select(
        (F.col("first") + F.col("_i")).alias("at"),
        F.posexplode(F.regexp_extract_all("_of_turn", F.lit("([DIKR][ua]?)"), 1)).alias("step", "_edit"),
    )
    edit, given = F.substring("_edit", 1, 1), F.substring("_edit", 2, 1)
    role = F.when(given == "u", "user").when(given == "a", "assistant").when(edit == "K", F.col("role"))
    text = F.when(edit == "I", "").when(edit != "D", F.col("text"))
    return turns.join(each, "at").select("conv_id", "at", "step", edit.alias("edit"), role.alias("role"), text.alias("text"))


def report(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, gaps in its turn numbers, blank,
    duplicate and truncated turns, illegal neighbours, and the cost of the repair."""
    both = turns.select("conv_id", "turn", "fault").unionByName(
        edits.select("conv_id", "cost", "illegal"), allowMissingColumns=True
    )
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    return both.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).alias("gaps"),
        *[F.count(F.when(F.col("fault") == f, 1)).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
    )


def repair_conversations(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The edits with the turns they give (see ``apply_edits``) and the report per
    conversation. An empty table gives two empty tables."""
    turns = find_faults(rows)
    edits = plan_edits(turns)
    return apply_edits(turns, edits), report(turns, edits)
