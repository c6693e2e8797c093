"""Properties over generated event logs (rows made up for the test).

* Advancing any base by replaying from any start at or before the base date
  equals a rebuild, for single, composite and no key.
* A keyed snapshot has at most one row per key, and its rows are winners.
* The per-key history links every event to the next one of its key.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests import rules as ref
from tidelog.operators import history, snapshot as snap

SCHEMA = ("Op string, K1 string, K2 string, V string, cdc_filename string, cdc_file_seq string, "
          "cdc_last_modified string, cdc_year int, cdc_month int, cdc_day int")

event = st.tuples(
    st.sampled_from(["L", "I", "U", "D", "u", "X", None]),
    st.sampled_from(["1", "2", "10", None]),
    st.sampled_from(["a", "b", None]),
    st.integers(1, 6),           # change day in March
    st.sampled_from(["x", "y"]),  # two files per day
    st.integers(0, 3),           # ordinal; repeats give exact copies
)


def _rows(events):
    out = []
    for op, k1, k2, day, f, n in events:
        stamp = f"202403{day:02d}-{'08' if f == 'x' else '17'}0000000"
        out.append((op, k1, k2, f"{op}{k1}{k2}{n}", f"s3a://b/t/{stamp}.csv",
                    stamp + str(n).zfill(64), f"2024-03-{day:02d} 00:00:00.000", 2024, 3, day))
    return out


def _key(rows, cols):
    return sorted((tuple(r[c] for c in cols) for r in rows), key=str)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(event, min_size=1, max_size=30), st.integers(1, 5), st.integers(0, 3))
def test_advance_equals_rebuild(spark, events, base_day, back):
    log = spark.createDataFrame(_rows(events), SCHEMA)
    as_of = dt.date(2024, 3, 6)
    base_date = dt.date(2024, 3, base_day)
    replay = base_date - dt.timedelta(days=back)
    cols = ["Op", "K1", "K2", "V", "cdc_file_seq", "cdc_snapshot_date"]
    for keys in (["K1"], ["K1", "K2"], None):
        base = snap.rebuild(log, keys, base_date)
        want = _key(snap.rebuild(log, keys, as_of).collect(), cols)
        got = snap.advance(base, log, keys, replay, as_of)
        assert _key(got.collect(), cols) == want


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(event, min_size=1, max_size=30))
def test_keyed_snapshot_matches_plain_rules(spark, events):
    rows = _rows(events)
    got = snap.rebuild(spark.createDataFrame(rows, SCHEMA), ["K1", "K2"], "2024-03-06").collect()
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    want = ref.snapshot([dict(zip(names, r)) for r in rows], ["K1", "K2"])
    assert len(got) == len({(r["K1"], r["K2"]) for r in got})
    assert sorted((((r["K1"], r["K2"]), r["cdc_file_seq"]) for r in got), key=str) == sorted(
        ((k, e["cdc_file_seq"]) for k, e in want.items()), key=str)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(event, min_size=1, max_size=40))
def test_history_links_events(spark, events):
    rows = _rows(events)
    got = history.versions(spark.createDataFrame(rows, SCHEMA), "K1").collect()
    by_key = {}
    for r in {(r[1], r[5], r[4], r[6]) for r in rows if r[1] is not None}:
        by_key.setdefault(r[0], []).append(r)
    want = set()
    for evs in by_key.values():
        evs.sort(key=lambda e: (e[1], e[2]))
        for i, e in enumerate(evs):
            want.add((e[0], e[1], evs[i + 1][3] if i + 1 < len(evs) else None))
    assert {(r["K1"], r["cdc_file_seq"], r["valid_to"]) for r in got} == want
