"""Repair and trie of conversations against plain versions, on turns made up for the tests."""

import hashlib
import heapq
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidelog.llm import conversation_repair, conversation_trie
from tidelog.llm.turns import digests

SCHEMA = "conv_id long, turn long, role string, text string, place string"
AFTER = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def invented(seed, lengths):
    rng = random.Random(seed)
    for conv_id, length in enumerate(lengths):
        for turn in range(length):
            role = rng.choice(["user", "assistant"] * 4 + ["system", "tool", None, ""])
            text = rng.choice(["One.", "Two!", "Is it?\n", "cut off", " \t", "", None, f"Only {turn}.", f"Only {turn}"])
            yield conv_id, rng.choice([turn, turn, turn, None, turn + 3]), role, text, "clash"


def in_order(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        conversations[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {c: sorted(turns) for c, turns in conversations.items()}


def cheapest(turns):
    """Faults, cost, initials and repaired turns by a search over whole edit lists."""
    seen, faults = set(), []
    for *_, role, text in turns:
        end = text.strip(" \t\n\x0b\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, state, out = heapq.heappop(queue)
        if at == len(turns) and state in ("", "a"):
            return Counter(faults), cost, audit, list(out)
        if (at, state) in done:
            continue
        done.add((at, state))
        step = lambda more, edit, to, role, text: heapq.heappush(queue, (cost + more, audit + edit, to, AFTER[state, role[:1]], (*out, (role, text))))
        for role in ("user", "assistant"):
            if (state, role[0]) in AFTER:
                step(3, "I", at, role, "")
        if at < len(turns):
            *_, own, text = turns[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, state, out))
            if faults[at] not in ("blank", "duplicate"):
                extra = 3 * (faults[at] == "truncated")
                for role in ("user", "assistant"):
                    if (state, role[0]) in AFTER:
                        step(3 + extra, "R", at + 1, role, text)
                if (state, own[:1]) in AFTER:
                    step(extra, "K", at + 1, own, text)


@pytest.mark.parametrize("segment_bits", [1, 6])
def test_repair_is_the_cheapest_and_first(spark, monkeypatch, segment_bits):
    monkeypatch.setattr(conversation_repair, "LEAST_SEGMENT_BITS", segment_bits)
    rows = list(invented(segment_bits, [1, 2, 3, 4, 5, 7, 9, 30] * 5))
    edits, report = conversation_repair.repair(spark.createDataFrame(rows, SCHEMA))
    got, out = {r["conv_id"]: r for r in report.collect()}, defaultdict(list)
    for r in edits.orderBy("conv_id", "place", "step").collect():
        if r["edit"] != "D":
            out[r["conv_id"]].append((r["role"], r["text"]))
    conversations = in_order(rows)
    assert set(got) == set(conversations)
    for c, turns in conversations.items():
        faults, cost, audit, repaired = cheapest(turns)
        numbers = [n for known, n, *_ in turns if known]
        row = got[c]
        assert (row["cost"], row["audit"], out[c]) == (cost, audit, repaired)
        assert [row[f] for f in ("blank", "duplicate", "truncated")] == [faults[f] for f in ("blank", "duplicate", "truncated")]
        assert row["illegal"] == sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        assert row["gaps"] == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)


def test_nothing_to_repair(spark):
    edits, report = conversation_repair.repair(spark.createDataFrame([], SCHEMA))
    assert edits.count() == report.count() == 0


@pytest.mark.parametrize("task_nodes", [3, 1000])
def test_trie_matches_plain_prefixes(spark, task_nodes):
    rng = random.Random(task_nodes)
    # Many conversations begin alike; one is much longer than the others.
    rows = [(c, t, "user", f"{rng.randrange(1 + t // 2)}é", "clash") for c in range(12) for t in range(rng.randrange(1, 7))]
    rows += [(20, t, None, "a" * (t % 3), "clash") for t in range(25)]
    nodes, ends = conversation_trie.trie(
        spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(3,), (30,), (None,)], "conv_id long"), task_nodes)
    conversations = {30: [], **{c: [turn[2:] for turn in turns] for c, turns in in_order(rows).items()}}
    members = defaultdict(list)
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:d])].append(c)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for p, through in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += not children[p]
            saved[p[:d]] += (len(through) - 1) * len(p[-1][1].encode()) if p else 0
    want = Counter((m[0], len(p), members[p[:-1]][0] if p else None, len(m), children[p], leaves[p], saved[p]) for p, m in members.items())
    assert Counter(tuple(r)[1:] for r in nodes.collect()) == want
    depth = {r["node"]: r["depth"] for r in nodes.collect()}
    assert {r["conv_id"]: depth[r["node"]] for r in ends.collect()} == {c: len(turns) for c, turns in conversations.items()}


def test_no_conversations_no_trie(spark):
    nodes, ends = conversation_trie.trie(spark.createDataFrame([], SCHEMA))
    assert nodes.count() == ends.count() == 0


def test_subtree_totals_of_random_forests():
    rng = np.random.default_rng(4)
    for n in (1, 2, 40, 300):
        parent = np.array([int(rng.integers(-1, max(i, 1))) if i else -1 for i in range(n)])
        depth = np.zeros(n, int)
        for i in range(n):
            depth[i] = depth[parent[i]] + 1 if parent[i] >= 0 else 0
        order = np.argsort(depth, kind="stable")
        place = np.append(np.argsort(order), -1)
        parent, depth = place[parent[order]], depth[order]
        values, weight = rng.integers(0, 99, (n, 2)), rng.integers(1, 9, n)
        want, whole = values.copy(), weight.copy()
        for i in range(n - 1, -1, -1):
            if parent[i] >= 0:
                want[parent[i]] += want[i]
                whole[parent[i]] += whole[i]
        assert (conversation_trie.subtree_totals(parent, depth, whole, values) == want).all()


def test_digests_join_texts_in_order(spark):
    rows = [(k, i, f"t{i}é") for k in range(3) for i in range(k * 5000 + 1)]
    got = {r["k"]: r["sha256"] for r in digests(spark.createDataFrame(rows, "k long, i long, t string").repartition(5), "k", ["i"], "t", "\n").collect()}
    assert got == {k: hashlib.sha256("\n".join(t for j, _, t in rows if j == k).encode()).hexdigest() for k in range(3)}
