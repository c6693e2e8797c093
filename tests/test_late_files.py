"""Late files, deletes before a table's start, and files as exports write them.
Events and records are made up for the test."""

import contextlib
import datetime as dt
from pathlib import Path

import pytest
from tidelog import session
from tidelog.operators import snapshot as snap
from tidelog.plans import daily, dataset as ds, ingest, store_queries
from tidelog.sources import catalog, eventlog


def _rows(df):
    return sorted((r["ID"], r["V"]) for r in df.collect())


def test_files_as_exports_write_them(spark, tmp_path):
    for name, text in {
        "with space/T/20240101-000000000.csv": "Op,ID,V\r\nI,1,x\r\nI,2,\"a\r\nb\"\r\nI,3,\r\n",
        "20240101-000000001.csv": "Op,ID,V\nI,4,y\n",
    }.items():
        file = Path(tmp_path, "stage", name)
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(text.encode())
    lake = session.work_dir(spark, "export-lake")
    done = ingest.ingest_staging_root(spark, f"{tmp_path}/stage", lake, uri_root="s3a://b")["ingested"]
    assert {r["table_path"]: r["records"] for r in done.collect()} == {"with space/T": 3, "": 1}
    log = eventlog.read_log(spark, f"{lake}/with space/T")
    assert "V" in log.columns and _rows(log) == [("1", "x"), ("2", "a\r\nb"), ("3", None)]


def test_files_without_records(spark, tmp_path):
    Path(tmp_path, "stage", "T").mkdir(parents=True)
    Path(tmp_path, "stage", "T", "20240101-000000000.csv").write_text("Op,ID\n")
    done = ingest.ingest_staging_root(spark, f"{tmp_path}/stage", session.work_dir(spark, "empty-lake"), uri_root="s3a://b")["ingested"]
    assert [r["records"] for r in done.collect()] == [0]


def test_a_backfill_replays_only_the_last_days(spark, sf001, monkeypatch):
    lake = store_queries.write_lake(spark, sf001, session.work_dir(spark, "lake"), ["account_events"])
    replayed, advance = [], snap.advance
    monkeypatch.setattr(snap, "advance", lambda base, log, keys, start, day, *more: replayed.append((start, day)) or advance(base, log, keys, start, day, *more))
    days = [dt.date(2024, 3, d) for d in range(10, 14)]
    daily.backfill(spark, f"{lake}/{ds.ACCOUNT}", session.work_dir(spark, "snapshots"), ds.ACCOUNT_KEY, days[0], days[-1])
    assert replayed == list(zip(days, days[1:]))
