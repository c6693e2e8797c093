"""Repairs conversations with the cheapest edits that make their roles alternate.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn; roles count by their first letter.  Turns are
kept (cost 0), given another role (3) or deleted (4), and empty turns are
inserted (3).  A blank turn and the repeat of an earlier one must be deleted; a
turn that is cut off inside a sentence costs 3 more unless it is deleted.  Of
equally cheap edits the first in ASCII order wins, written D, I, K and R.

The edits are found by dynamic programming from the end, with the cheapest cost
from each of four states.  These costs are stored only at checkpoints, about as
many turns apart as the square root of the longest conversation; each segment
between two of them is then recomputed while its edits are read off forwards.
Segments are worked on side by side: one is summed up by its costs from every
state to every other, so that no task holds a whole conversation.
"""

from __future__ import annotations

from functools import cache
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.saved import written
from tidelog.llm.turns import ordered

DELETE, INSERT, REROLE, CUT_OFF = 4, 3, 3, 3
#: State (start, after system, after user, after assistant) -> role -> next state.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The role of a turn that is inserted, or given another role, in each state.
WANTED = ("u", "u", "a", "u")
#: The cost from each state when no turns are left: insertions that complete a pair.
END = (0, 6, 3, 0)
SPACE = " \t\n\x0b\f\r"
LEAST_SEGMENT_BITS = 6


def _choices(role: str, fault: str, state: int) -> list[tuple[str, int, int]]:
    """Edits of one turn in ASCII order: name with new role, cost, next state."""
    wanted, extra = WANTED[state], CUT_OFF * (fault == "t")
    found = [("D-", DELETE, state)]
    if fault not in "bd":
        if role in NEXT[state]:
            found.append(("K-", extra, NEXT[state][role]))
        found.append(("R" + wanted, REROLE + extra, NEXT[state][wanted]))
    return found


@cache
def _earlier(role: str, fault: str, after: tuple) -> tuple:
    """Costs before a turn from those ``after`` it."""
    costs = [min(cost + after[to] for _, cost, to in _choices(role, fault, state)) for state in range(4)]
    for _ in range(3):
        costs = [min(cost, INSERT + costs[NEXT[state][WANTED[state]]]) for state, cost in enumerate(costs)]
    return tuple(costs)


def backward(roles: str, faults: str, end: tuple) -> tuple[list[tuple], tuple]:
    """The costs from each state after every turn, relative to the smallest of
    the four, and the full costs before the first turn."""
    after, total = [], 0
    for role, fault in zip(reversed(roles), reversed(faults)):
        least = min(end)
        total += least
        after.append(tuple(cost - least for cost in end))
        end = _earlier(role, fault, after[-1])
    return after[::-1], tuple(cost + total for cost in end)


def crossing(roles: str, faults: str) -> list[list[float]]:
    """For every state after the segment, the costs from each state before it."""
    return [[float(c) for c in backward(roles, faults, tuple(0 if s == end else inf for s in range(4)))[1]] for end in range(4)]


def checkpoints(segments: list) -> tuple[float, int, list]:
    """The cost of a conversation, its illegal neighbours between segments, and
    ``segment, end``: the costs from each state after every segment."""
    end, ends, illegal, following = END, [], 0, None
    for s in reversed(segments):
        ends.append((s["segment"], [float(c) for c in end]))
        end = tuple(min(s["costs"][q][p] + end[q] for q in range(4)) for p in range(4))
        if following is not None:
            illegal += s["last"] + following not in ("su", "ua", "au")
        following = s["first"]
    return end[0], illegal, ends


def walks(roles: str, faults: str, end: list, final: bool) -> list[tuple[int, str]]:
    """For every state before the segment, the state after it and the edits of
    its turns: two letters an edit, and a space between turns."""
    costs, _ = backward(roles, faults, tuple(end))
    found = []
    for state in range(4):
        turns = []
        for role, fault, after in zip(roles, faults, costs):
            here, edits, kept = _earlier(role, fault, after), "", False
            while not kept:
                choices = [(name, to) for name, cost, to in _choices(role, fault, state) if cost + after[to] == here[state]]
                added = NEXT[state][WANTED[state]]
                if INSERT + here[added] == here[state]:
                    choices.append(("I" + WANTED[state], added))
                name, state = min(choices)
                edits += name
                kept = name[0] != "I"
            turns.append(edits)
        while final and END[state]:
            turns[-1] += "I" + WANTED[state]
            state = NEXT[state][WANTED[state]]
        found.append((state, " ".join(turns)))
    return found


def entries(segments: list) -> list[tuple[int, int]]:
    """``segment, state``: where the way through the whole conversation enters each."""
    state, found = 0, []
    for s in segments:
        found.append((s["segment"], state))
        state = s["exits"][state]
    return found


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repairs ``turns (conv_id, turn, role, text)``.

    The first result is ``conv_id, place, step, edit, role, text``: every edit in
    the order of ``place, step``; deleted turns are among them with their old
    role and text.  The second has a row for each conversation: ``gaps`` in its
    turn numbers, ``blank``, ``duplicate`` and ``truncated`` turns (the first that
    applies), ``illegal`` neighbours, the ``cost`` of the edits and their initials
    (``audit``).

    Turns are taken in the order of :func:`tidelog.llm.turns.ordered`, which also
    says what NULL means; an empty table gives no rows.
    """
    rows = ordered(turns)
    longest = rows.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    bits = max(LEAST_SEGMENT_BITS, (longest.bit_length() + 1) // 2)

    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    initial = F.left("role", F.lit(1))
    seen = F.md5(F.concat_ws("\0", "role", "text"))
    facts = rows.select(
        "conv_id", "place", "turn", F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("role"), seen.alias("seen"),
        F.when(last == "", "b").when(last.isin(".", "!", "?"), "-").otherwise("t").alias("fault"))
    firsts = facts.groupBy("conv_id", "seen").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_first"))
    facts = facts.join(firsts, "place", "left").withColumn(
        "fault", F.when((F.col("fault") != "b") & F.col("is_first").isNull(), "d").otherwise(F.col("fault")))

    part = F.sort_array(F.collect_list(F.struct("place", "role", "fault")))
    segments = facts.groupBy("conv_id", F.shiftright("place", bits).alias("segment")).agg(
        part.alias("turns"), *(F.count_if(F.col("fault") == f).alias(n) for f, n in (("b", "blank"), ("d", "duplicate"), ("t", "truncated"))))
    pairs = F.expr("size(filter(sequence(1, length(roles)), i -> substr(roles, i, 2) not in ('su', 'ua', 'au'))) - 1")
    segments = written(
        segments.withColumns({k: F.array_join(f"turns.{k[:-1]}", "") for k in ("roles", "faults")}).withColumns(
            {"places": F.col("turns.place"), "illegal": pairs, "first": F.left("roles", F.lit(1)), "last": F.right("roles", F.lit(1))}
        ).drop("turns"), "segments")

    costs = F.udf(crossing, "array<array<double>>", useArrow=True)("roles", "faults")
    chain = segments.withColumn("costs", costs).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("segment", "first", "last", "costs"))).alias("segments"),
        *(F.sum(n).alias(n) for n in ("blank", "duplicate", "truncated", "illegal")))
    plan = F.udf(checkpoints, "struct<cost: double, illegal: long, ends: array<struct<segment: long, after: array<double>>>>", useArrow=True)
    chain = written(chain.withColumn("plan", plan("segments")).drop("segments"), "checkpoints")
    ends = chain.select("conv_id", F.posexplode("plan.ends").alias("later", "end")).select(
        "conv_id", "end.*", (F.col("later") == 0).alias("final"))
    ways = F.udf(walks, "array<struct<to: int, edits: string>>", useArrow=True)("roles", "faults", "after", "final")
    walked = written(segments.join(ends, ["conv_id", "segment"]).select(
        "conv_id", "segment", "places", ways.alias("walks")), "walks")
    enter = F.udf(entries, "array<struct<segment: long, state: int>>", useArrow=True)
    states = walked.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("segment", F.col("walks.to").alias("exits")))).alias("segments"))
    states = states.select("conv_id", F.inline(enter("segments")))
    chosen = written(walked.join(states, ["conv_id", "segment"]).select(
        "conv_id", "segment", "places", F.expr("walks[state].edits").alias("edits")), "edits")

    steps = chosen.select("conv_id", F.explode(F.arrays_zip("places", F.split("edits", " ").alias("edits"))).alias("one"))
    steps = steps.select("conv_id", F.col("one.places").alias("place"), F.col("one.edits").alias("edits"))
    edit = F.expr("substr(edits, 2 * step + 1, 1)")
    wanted = F.when(F.expr("substr(edits, 2 * step + 2, 1)") == "u", "user").otherwise("assistant")
    edited = steps.join(rows.select("place", "role", "text"), "place").select(
        "*", F.explode(F.expr("sequence(0, length(edits) div 2 - 1)")).alias("step")).select(
        "conv_id", "place", "step", edit.alias("edit"), F.when(edit.isin("K", "D"), F.col("role")).otherwise(wanted).alias("role"),
        F.when(edit == "I", "").otherwise(F.col("text")).alias("text"))

    audits = chosen.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("segment", "edits"))).alias("all"))
    audits = audits.select("conv_id", F.regexp_replace(F.array_join("all.edits", " "), "(.). ?", "$1").alias("audit"))
    gaps = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    report = gaps.join(chain, "conv_id").join(audits, "conv_id").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", (F.col("illegal") + F.col("plan.illegal")).alias("illegal"),
        F.col("plan.cost").cast("long").alias("cost"), "audit")
    return edited, report
