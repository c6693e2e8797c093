"""A small hand-worked table, ingested from CSV files and snapshotted.

The rows are made up for the test.  Files land in two waves: the first
snapshot is taken before the late file ``20240101-230000000.csv`` arrives.
"""

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tidelog.plans import daily, ingest
from tidelog.sources import eventlog, staging

WAVE1 = {
    "FULLLOAD-20240101-080000000-LOAD00000001.csv":
        'ID,NAME,QTY\n1,bolt,10\n2,nut,20\n3,"two\nlines",30\n10,washer,40\n',
    "20240101-120000000.csv": "Op,ID,NAME,QTY\nU,1,bolt,11\nU,1,bolt,12\nD,2,nut,20\n",
}
WAVE2 = {
    "20240101-230000000.csv": "Op,ID,NAME,QTY\nU,3,rivet,31\n",
    "20240102-090000000.csv": "Op,ID,NAME,QTY\nI,2,nut,21\nI,4,pin,\nD,4,pin,\nX,10,washer,41\n",
}
D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def _stage(root, files):
    os.makedirs(f"{root}/inv/stock/ITEM", exist_ok=True)
    for name, text in files.items():
        with open(f"{root}/inv/stock/ITEM/{name}", "w", newline="") as fh:
            fh.write(text)


def _rows(df):
    return sorted((r["ID"], r["NAME"], r["QTY"]) for r in df.collect())


def _file_order(path):
    files = sorted(glob.glob(f"{path}/*.parquet"))
    return [i for f in files for i in pq.read_table(f, columns=["ID"]).column("ID").to_pylist()]


def test_golden_table(spark, tmp_path):
    stage, lake, snaps = str(tmp_path / "staging"), str(tmp_path / "lake"), str(tmp_path / "snap")
    _stage(stage, WAVE1)
    st = staging.from_directory(spark, stage, uri_root="s3a://bucket")
    out = ingest.ingest_lake(spark, st, lake)
    assert sorted(r["file_path"] for r in out["ingested"].collect()) == sorted(
        f"s3a://bucket/inv/stock/ITEM/{n}" for n in WAVE1)
    log_path = f"{lake}/inv/stock/ITEM"
    store = f"{snaps}/inv/stock/ITEM"
    daily.snapshot_table(spark, log_path, store, ["ID"], D1, files=1)
    first = eventlog.read_snapshot(spark, store, D1)
    assert _rows(first) == [("1", "bolt", "12"), ("10", "washer", "40"), ("3", "two\nlines", "30")]
    assert _file_order(eventlog.snapshot_partition(store, D1)) == ["1", "10", "3"]

    # Second wave: the late file and the next day; files already recorded
    # in the ledger are not read again.
    _stage(stage, WAVE2)
    st = staging.from_directory(spark, stage, uri_root="s3a://bucket")
    out = ingest.ingest_lake(spark, st, lake)
    assert sorted(r["stamp"] for r in out["ingested"].collect()) == ["20240101-230000000", "20240102-090000000"]
    assert eventlog.read_log(spark, log_path).count() == 12

    # Replaying only the new day misses the late file.
    narrow = daily.build_snapshot(spark, eventlog.read_log(spark, log_path), store, ["ID"], D2, D2)[0]
    assert _rows(narrow) == [("1", "bolt", "12"), ("2", "nut", "21"), ("3", "two\nlines", "30")]

    run = daily.snapshot_table(spark, log_path, store, ["ID"], D2, replay_from=D1)
    assert run.method == "advanced"
    assert _rows(eventlog.read_snapshot(spark, store, D2)) == [
        ("1", "bolt", "12"), ("2", "nut", "21"), ("3", "rivet", "31")]
    rebuilt = daily.build_snapshot(spark, eventlog.read_log(spark, log_path), f"{snaps}/none", ["ID"], D2)
    assert rebuilt[1] == "rebuilt" and _rows(rebuilt[0]) == _rows(eventlog.read_snapshot(spark, store, D2))

    # Writing the same date again replaces it.
    daily.snapshot_table(spark, log_path, store, ["ID"], D2, replay_from=D1)
    assert eventlog.read_snapshot(spark, store, D2).count() == 3

    keyless = daily.build_snapshot(spark, eventlog.read_log(spark, log_path), f"{snaps}/k", None, D2)[0]
    assert keyless.count() == 9

    # A rerun over the same staging adds nothing.
    again = ingest.ingest_lake(spark, st, lake)
    assert again["ingested"].count() == 0
    assert eventlog.read_log(spark, log_path).count() == 12


def test_sequence_keys_and_lineage(spark, tmp_path):
    stage = str(tmp_path / "staging")
    _stage(stage, WAVE1)
    st = staging.from_directory(spark, stage, uri_root="s3a://bucket")
    ev = ingest.table_events(st, staging.accepted(st.objects))
    rows = {(r["cdc_filename"].rsplit("/", 1)[1], r["cdc_file_seq"]): r for r in ev.collect()}
    r = rows[("20240101-120000000.csv", "20240101-120000000" + "0" * 63 + "2")]
    assert (r["Op"], r["ID"], r["cdc_last_modified"], r["cdc_year"], r["cdc_month"], r["cdc_day"]) == (
        "D", "2", "2024-01-01 12:00:00.000", 2024, 1, 1)
    loads = [v for (f, _), v in rows.items() if f.startswith("FULLLOAD")]
    assert {v["Op"] for v in loads} == {"L"} and len(loads) == 4


def test_drifting_headers_match_by_name(spark, tmp_path):
    stage = str(tmp_path / "staging")
    _stage(stage, {
        "20240101-100000000.csv": "Op,ID,NAME\nI,1,a\n",
        "20240101-110000000.csv": "Op,NAME,ID,EXTRA\nU,b,1,x\nU,c\n",
    })
    st = staging.from_directory(spark, stage, uri_root="s3a://bucket")
    ev = ingest.table_events(st, staging.accepted(st.objects))
    got = sorted(((r["Op"], r["ID"], r["NAME"], r["EXTRA"]) for r in ev.collect()), key=str)
    assert got == sorted([("I", "1", "a", None), ("U", "1", "b", "x"), ("U", None, "c", None)], key=str)


def test_second_load_part_and_bad_names(spark, tmp_path):
    stage = str(tmp_path / "staging")
    _stage(stage, {
        "FULLLOAD-20240101-080000000-LOAD00000001.csv": "ID\n1\n",
        "FULLLOAD-20240101-080000000-LOAD00000002.csv": "ID\n2\n",
        "notes.csv": "remark\nx\n",
        "20181320-082810410.csv": "Op,ID\nI,3\n",
    })
    st = staging.from_directory(spark, stage, uri_root="s3a://bucket")
    lake = str(tmp_path / "lake")
    out = ingest.ingest_lake(spark, st, lake)
    assert sorted(r["reason"] for r in out["rejected"].collect()) == ["bad_name", "bad_stamp"]
    log = eventlog.read_log(spark, f"{lake}/inv/stock/ITEM")
    assert sorted(r["ID"] for r in log.collect()) == ["1", "2"]
    assert log.select(F.countDistinct("cdc_file_seq")).first()[0] == 1


def test_advance_equals_rebuild(spark, sf001):
    from tidelog.operators import snapshot as snap
    from tidelog.plans import dataset as ds

    log = ds.log(spark, sf001, "account_events")
    want = sorted((tuple(r) for r in snap.rebuild(log, ["ID"], "2024-03-31").collect()), key=str)
    base = snap.rebuild(log, ["ID"], "2024-03-27")
    got = snap.advance(base, log, ["ID"], "2024-03-26", "2024-03-31")
    cols = snap.rebuild(log, ["ID"], "2024-03-31").columns
    assert sorted((tuple(r) for r in got.select(*cols).collect()), key=str) == want
    # A day without changes carries the base forward.
    same = snap.advance(base, log, ["ID"], "2024-04-05", "2024-04-05")
    assert same.count() == base.count()


def test_command_line_runs_the_daily_jobs(spark, tmp_path, capsys):
    import pyarrow as pa

    from tidelog.__main__ import main

    stage, lake, snaps = str(tmp_path / "staging"), str(tmp_path / "lake"), str(tmp_path / "snap")
    _stage(stage, WAVE1)
    cat = str(tmp_path / "keys.parquet")
    pq.write_table(pa.table({"TABLE_NAME": ["ITEM"], "COLUMN_NAME": ["ID"]}), cat)
    main(["ingest", "--staging", stage, "--lake", lake, "--uri-root", "s3a://bucket"])
    main(["snapshot", "--lake", lake, "--snapshots", snaps, "--catalog", cat, "--as-of", "2024-01-01"])
    out = capsys.readouterr().out
    assert "inv/stock/ITEM" in out
    got = eventlog.read_snapshot(spark, f"{snaps}/inv/stock/ITEM", D1)
    assert _rows(got) == [("1", "bolt", "12"), ("10", "washer", "40"), ("3", "two\nlines", "30")]
