"""Staging-driven queries against plain-Python statements of the rules."""

import datetime as dt

import pytest

from tests import rules as ref
from tidelog.plans import staging_queries as sq
from tidelog.plans import store_queries as stq

SIZES = ["sf0.001", "odd"]


def _root(size):
    from tests.conftest import data_dir

    return f"{data_dir()}/{size}"


def _key(*vals):
    return tuple("\x00" if v is None else str(v) for v in vals)


@pytest.mark.parametrize("size", SIZES)
def test_scan_change_files(spark, size):
    root = _root(size)
    df = sq.scan_change_files(spark, root)
    cols = [c for c in df.columns if c not in ("file_path", "record_no")]
    got = sorted(_key(*[r[c] for c in df.columns]) for r in df.collect())
    want = sorted(_key(e["file_path"], e["record_no"], *[e.get(c) for c in cols])
                  for e in ref.staged_events(root, "erp/sales/ACCOUNT"))
    assert got == want


@pytest.mark.parametrize("size", SIZES)
def test_ingest_changes(spark, size):
    root = _root(size)
    df = sq.ingest_changes(spark, root)
    got = sorted(_key(*[r[c] for c in df.columns]) for r in df.collect())
    want = sorted(_key(*[e.get(c) for c in df.columns]) for e in ref.staged_events(root, "erp/sales/ACCOUNT"))
    assert got == want


@pytest.mark.parametrize("size", SIZES)
def test_ingest_full_load(spark, size):
    root = _root(size)
    df = sq.ingest_full_load(spark, root)
    got = sorted(_key(*[r[c] for c in df.columns]) for r in df.collect())
    want = sorted(_key(*[e.get(c) for c in df.columns])
                  for e in ref.staged_events(root, "crm/core/CONTACT", kinds=("load",)))
    assert got == want


def _log(root):
    return ref.rows(root, "account_events")


@pytest.mark.parametrize("size", SIZES)
def test_current_table_upsert_equals_rebuild(spark, size):
    root = _root(size)
    df = sq_current = stq.current_table_upsert(spark, root)
    got = sorted(_key(r["ID"], r["cdc_file_seq"], r["cdc_filename"]) for r in sq_current.collect())
    events = _log(root) + ref.staged_events(root, "erp/sales/ACCOUNT")
    want = sorted(_key(k[0], e["cdc_file_seq"], e["cdc_filename"]) for k, e in ref.snapshot(events, ["ID"]).items())
    assert got == want
    assert "TIER" in df.columns


@pytest.mark.parametrize("size", SIZES)
def test_daily_cycle_equals_rebuild(spark, size):
    root = _root(size)
    df = stq.daily_cycle(spark, root)
    got = sorted(_key(r["ID"], r["cdc_file_seq"], r["Op"], r["cdc_snapshot_date"]) for r in df.collect())
    events = _log(root) + ref.staged_events(root, "erp/sales/ACCOUNT")
    snap = ref.snapshot(events, ["ID"], dt.date(2024, 4, 2))
    want = sorted(_key(k[0], e["cdc_file_seq"], "S", dt.date(2024, 4, 2)) for k, e in snap.items())
    assert got == want


@pytest.mark.parametrize("size", SIZES)
def test_late_change_impact(spark, size):
    root = _root(size)
    got = sorted(_key(*r) for r in stq.late_change_impact(spark, root).collect())
    before = ref.snapshot(_log(root), ["ID"], dt.date(2024, 3, 31))
    after = ref.snapshot(_log(root) + ref.staged_events(root, "erp/sales/ACCOUNT", stamp_until="20240331"),
                         ["ID"], dt.date(2024, 3, 31))
    want = []
    for k in set(before) | set(after):
        o = before[k]["cdc_file_seq"] if k in before else None
        n = after[k]["cdc_file_seq"] if k in after else None
        if o != n:
            change = "appeared" if o is None else "vanished" if n is None else "replaced"
            want.append(_key(k[0], change, o, n))
    assert got == sorted(want)


@pytest.mark.parametrize("size", SIZES)
def test_ingest_ledger_report(spark, size):
    from collections import defaultdict

    from tidelog.plans import monitoring

    root = _root(size)
    got = {r["table_path"]: tuple(r)[1:] for r in monitoring.ingest_ledger_report(spark, root).collect()}
    recs = defaultdict(int)
    for r in ref.rows(root, "staged_records"):
        recs[r["file_path"]] += 1
    acc = defaultdict(lambda: [0, 0, 0, None, None, 0])
    for o in ref.rows(root, "staged_files"):
        kind, stamp = ref.classify(o)
        t = acc[ref.table_path(o["file_path"])]
        if kind in ("load", "change"):
            t[0 if kind == "load" else 1] += 1
            t[2] += recs[o["file_path"]]
            t[3] = stamp if t[3] is None else min(t[3], stamp)
            t[4] = stamp if t[4] is None else max(t[4], stamp)
        elif kind == "rejected":
            t[5] += 1
    want = {k: tuple(v) for k, v in acc.items() if v[0] + v[1] + v[5] > 0}
    assert got == want


@pytest.mark.parametrize("size", SIZES)
@pytest.mark.parametrize("query, table, kind", [
    (sq.scan_full_load, "crm/core/CONTACT", "load"),
    (sq.tag_full_load, "erp/stock/SHIPMENT", "load"),
    (sq.enrich_events, "erp/sales/ORDER_LINE", "change"),
])
def test_parsed_records(spark, size, query, table, kind):
    root = _root(size)
    df = query(spark, root)
    got = sorted(_key(*r) for r in df.collect())
    want = sorted(_key(*[e.get(c) for c in df.columns]) for e in ref.staged_events(root, table, kinds=(kind,)))
    assert got == want and got
    assert ("Op" in df.columns) == (query is not sq.scan_full_load)


@pytest.mark.parametrize("size", SIZES)
def test_quarantine_bad_records(spark, size):
    root = _root(size)
    fields = {o["file_path"]: len(ref.parse(o["header"])) for o in ref.rows(root, "staged_files")
              if ref.classify(o)[0] in ("load", "change") and o["header"] is not None}
    want = [_key(r["file_path"], r["record_no"], fields[r["file_path"]], len(ref.parse(r["text"])))
            for r in ref.rows(root, "staged_records")
            if r["file_path"] in fields and len(ref.parse(r["text"])) != fields[r["file_path"]]]
    assert sorted(_key(*r) for r in sq.quarantine_bad_records(spark, root).collect()) == sorted(want)


@pytest.mark.parametrize("size", SIZES)
def test_scan_event_log_merges_schemas(spark, size):
    root = _root(size)
    df = stq.scan_event_log(spark, root)
    events = _log(root) + ref.staged_events(root, "erp/sales/ACCOUNT")
    assert "TIER" in df.columns
    assert sorted(_key(*r) for r in df.collect()) == sorted(_key(*[e.get(c) for c in df.columns]) for e in events)


@pytest.mark.parametrize("size", SIZES)
def test_primary_key_lookup(spark, size):
    root = _root(size)
    got = {r["table_path"]: (r["key_columns"], r["status"]) for r in stq.primary_key_lookup(spark, root).collect()}
    status = {"erp/sales/ACCOUNT": "keyed", "erp/sales/ORDER_LINE": "keyed", "erp/stock/WAREHOUSE": "keyed",
              "erp/stock/SHIPMENT": "unknown_column", "crm/core/CONTACT": "keyless", "erp/audit/ACCOUNT_LOG": "keyless"}
    keys = {path: list(dict.fromkeys(r["COLUMN_NAME"] for r in ref.rows(root, "key_catalog")
                                     if r["TABLE_NAME"] == path.rsplit("/", 1)[1])) for path in status}
    assert got == {path: (keys[path], status[path]) for path in status}
