"""Skew-safe neighbour and position operators equal a brute-force answer."""

import random

from pyspark.sql import functions as F

from tidelog import session
from tidelog.operators import sequence
from tidelog.operators.sequence import with_next, with_position, with_previous


def _data():
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        # One hot key holds about a third of the rows; NULL is a key too.
        k = "hot" if rng.random() < 0.34 else rng.choice([None, "a", "b", "c", str(rng.randint(0, 50))])
        rows.append((k, f"{rng.randint(0, 10**6):08d}-{i:05d}", i))
    return rows


def test_with_next_and_previous(spark):
    rows = _data()
    df = spark.createDataFrame(rows, "k string, seq string, v long")
    span, order = F.substring("seq", 1, 3), [F.col("seq")]
    both = with_previous(with_next(df, ["k"], span, order, ["v"]), ["k"], span, order, ["v"])
    got = {r["v"]: (r["next_v"], r["prev_v"]) for r in both.collect()}
    by_key = {}
    for k, s, v in rows:
        by_key.setdefault(k, []).append((s, v))
    want = {}
    for evs in by_key.values():
        evs.sort()
        for i, (_, v) in enumerate(evs):
            nxt = evs[i + 1][1] if i + 1 < len(evs) else None
            prv = evs[i - 1][1] if i > 0 else None
            want[v] = (nxt, prv)
    assert got == want


def test_neighbours_across_the_spans_of_a_large_group(spark, monkeypatch):
    monkeypatch.setattr(sequence, "GROUP_ROWS", 500)
    test_with_next_and_previous(spark)


def test_rows_are_moved_once_for_their_neighbours(spark, plan_of):
    df = spark.createDataFrame(_data() * 2, "k string, seq string, v long")
    got = with_previous(df, ["k"], F.substring("seq", 1, 3), [F.col("seq")], ["v"])
    assert got.count() == 3000
    moved = [x for x in plan_of(got).splitlines() if x.startswith("Arguments: hashpartitioning(_group") and "_span" in x]
    assert sum("REPARTITION" in x for x in moved) == 1 and len(moved) == 3  # the others: edges of spans


def test_large_tables_get_more_tasks(spark):
    df = spark.range(10)
    assert session.dealt_out(df, 40 * session.TASK_ROWS, "id").rdd.getNumPartitions() == 41


def test_with_position(spark):
    rows = _data()
    df = spark.createDataFrame(rows, "k string, seq string, v long")
    got = {r["v"]: r["position"] for r in with_position(df, [(F.col("seq"), True)], partitions=6).collect()}
    want = {v: i + 1 for i, (_, _, v) in enumerate(sorted(rows, key=lambda r: r[1]))}
    assert got == want


def test_heavy_hitters_exact(spark):
    from collections import Counter

    from tidelog.operators.heavy_hitters import heavy_hitters

    rows = _data()
    df = spark.createDataFrame(rows, "k string, seq string, v long").repartition(7)
    for share in (0.01, 0.05, 0.2):
        got = {r["k"]: r["rows"] for r in heavy_hitters(df, "k", share).collect()}
        counts = Counter(k for k, _, _ in rows if k is not None)
        want = {k: c for k, c in counts.items() if c >= share * len(rows)}
        assert got == want
