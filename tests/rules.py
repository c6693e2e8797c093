"""Plain-Python statements of the staging and snapshot rules, for tests."""

from __future__ import annotations

import csv as pycsv
import datetime as dt
import io
import re

import pyarrow.parquet as pq

LOAD = re.compile(r"^FULLLOAD-(\d{8}-\d{9})-LOAD(\d{8})\.csv$")
CHANGE = re.compile(r"^(\d{8}-\d{9})\.csv$")
LIVE = {"L", "S", "I", "U"}


def rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def valid_stamp(s):
    try:
        dt.datetime.strptime(s[:15] + s[15:], "%Y%m%d-%H%M%S%f")
        return len(s) == 18
    except ValueError:
        return False


def classify(obj):
    p = obj["file_path"]
    key = re.sub(r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/]*/", "", p)
    base = p.rsplit("/", 1)[1]
    if obj["size_bytes"] == 0 or any(seg.startswith("_") for seg in key.split("/")):
        return "ignored", None
    m = LOAD.match(base) or CHANGE.match(base)
    if m and valid_stamp(m.group(1)):
        return ("load" if base.startswith("FULLLOAD") else "change"), m.group(1)
    return "rejected", None


def table_path(p):
    m = re.match(r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/]*/(.*)/[^/]*$", p)
    return m.group(1) if m else ""


def parse(text):
    row = next(pycsv.reader(io.StringIO(text), strict=False)) if text else [""]
    return [x if x != "" else None for x in row]


def staged_events(root, table, kinds=("change",), stamp_until=None):
    """Ingested rows of one table's accepted staged files."""
    files = {}
    for o in rows(root, "staged_files"):
        kind, stamp = classify(o)
        if kind in kinds and table_path(o["file_path"]) == table:
            if stamp_until is None or stamp[:8] <= stamp_until:
                files[o["file_path"]] = (kind, stamp, parse(o["header"]))
    out = []
    for r in rows(root, "staged_records"):
        if r["file_path"] not in files:
            continue
        kind, stamp, names = files[r["file_path"]]
        vals = parse(r["text"])
        ev = {n: (vals[i] if i < len(vals) else None) for i, n in enumerate(names)}
        ev["Op"] = "L" if kind == "load" else ev.get("Op")
        ev.update({
            "cdc_filename": r["file_path"],
            "cdc_file_seq": stamp + str(r["record_no"]).zfill(64),
            "cdc_last_modified": dt.datetime.strptime(stamp, "%Y%m%d-%H%M%S%f").strftime("%Y-%m-%d %H:%M:%S.%f")[:23],
            "cdc_year": int(stamp[:4]), "cdc_month": int(stamp[4:6]), "cdc_day": int(stamp[6:8]),
            "file_path": r["file_path"], "record_no": r["record_no"],
        })
        out.append(ev)
    return out


def snapshot(events, keys, as_of=None):
    """Winner per key (greatest sequence key, ties to the smaller base name),
    kept when live."""
    best = {}
    for e in events:
        if as_of is not None and dt.date(e["cdc_year"], e["cdc_month"], e["cdc_day"]) > as_of:
            continue
        k = tuple(e.get(c) for c in keys)
        rank = (e["cdc_file_seq"], _neg(e["cdc_filename"].rsplit("/", 1)[1]))
        if k not in best or rank > best[k][0]:
            best[k] = (rank, e)
    return {k: e for k, (_, e) in best.items() if e["Op"] in LIVE}


def _neg(s):
    return tuple(-ord(c) for c in s) + (1,)
