"""Physical plans and file layout: what the jobs promise about execution."""

import contextlib
import glob
import io

import pyarrow.parquet as pq
import pytest

from tidelog import session
from tidelog.operators import snapshot as snap
from tidelog.plans import dataset as ds
from tidelog.plans import log_queries, staging_queries
from tidelog.sources import eventlog


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _lake_log(spark, root):
    path = session.work_dir(spark, "plan-lake") + "/" + ds.ACCOUNT
    eventlog.append_log(ds.log(spark, root, "account_events"), path)
    return path


def test_no_python_in_hot_paths(spark, sf001):
    for df in (log_queries.snapshot_keyed(spark, sf001), log_queries.key_history(spark, sf001),
               staging_queries.scan_change_files(spark, sf001), staging_queries.ingest_changes(spark, sf001)):
        text = plan(df)
        assert "PythonUDF" not in text and "EvalPython" not in text


def test_winner_is_limited_before_the_shuffle(spark, sf001):
    text = plan(log_queries.snapshot_keyed(spark, sf001))
    partial = text.index("WindowGroupLimit")
    assert "Partial" in text and "Final" in text
    # The physical tree prints top-down: the last Exchange sits above the
    # partial limit that feeds it.
    assert text.rfind("Exchange") < text.rfind("WindowGroupLimit") and partial >= 0


def test_replaced_events_are_dropped_before_whole_rows_move(spark):
    rows = [(str(i % 50) if i % 50 else None, f"{i:05}" if i % 7 else None, f"f{i % 3}", i) for i in range(5000)]
    rows += [("1", "09999", name, n) for n, name in enumerate(("b", "a"))] + [("none", None, "a", 0)]
    log = spark.createDataFrame(rows, "ID string, cdc_file_seq string, cdc_filename string, n int")
    left = snap.without_replaced(log, ["ID"])
    assert left.columns == log.columns and left.count() < 60
    assert sorted(map(str, snap.winners(left, ["ID"]).collect())) == sorted(map(str, snap.winners(log, ["ID"]).collect()))


def test_day_filters_prune_log_partitions(spark, sf001):
    log = eventlog.read_log(spark, _lake_log(spark, sf001))
    text = plan(snap.rebuild(log, ["ID"], "2024-03-15"))
    line = next(x for x in text.splitlines() if x.startswith("PartitionFilters"))
    assert "make_date" in line and "2024-03-15" in line


def test_live_filter_reaches_the_scan(spark, sf001):
    log = eventlog.read_log(spark, _lake_log(spark, sf001))
    text = plan(snap.live_rows(log))
    assert "PushedFilters: [In(Op, [I,L,S,U])]" in text


@pytest.mark.parametrize("report", ["file_inventory", "duplicate_appends", "change_counts_daily"])
def test_large_logs_are_grouped_by_more_tasks(spark, sf001, monkeypatch, report):
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    text = plan(getattr(log_queries, report)(spark, sf001))
    assert "REPARTITION_BY_NUM" in text


def test_column_pruning(spark, sf001):
    text = plan(log_queries.file_lineage(spark, sf001))
    schema = next(x for x in text.splitlines() if x.startswith("ReadSchema"))
    assert schema == "ReadSchema: struct<cdc_filename:string>"


def test_snapshot_files_hold_sorted_disjoint_key_ranges(spark, sf001):
    store = session.work_dir(spark, "plan-snap")
    log = ds.log(spark, sf001, "account_events")
    eventlog.write_snapshot(snap.rebuild(log, ["ID"], "2024-03-31"), store, "2024-03-31", ["ID"], files=4)
    ranges = []
    for f in sorted(glob.glob(eventlog.snapshot_partition(store, "2024-03-31").replace("file:", "") + "/*.parquet")):
        ids = pq.read_table(f, columns=["ID"]).column("ID").to_pylist()
        if ids:
            keyed = ["" if i is None else i for i in ids]
            assert keyed == sorted(keyed)
            ranges.append((keyed[0], keyed[-1]))
    assert len(ranges) > 1
    for (_, hi), (lo, _) in zip(sorted(ranges), sorted(ranges)[1:]):
        assert hi < lo


def test_stored_order_is_not_sorted_again(spark, sf001, plan_of):
    store = session.work_dir(spark, "plan-order")
    log = ds.log(spark, sf001, "account_events")
    eventlog.write_snapshot(snap.rebuild(log, ["ID"], "2024-03-31"), store, "2024-03-31", ["ID"], files=3)
    ranked = eventlog.in_stored_order(spark, store, "2024-03-31").select("position", "ID")
    rows = sorted((r["position"], r["ID"] or "") for r in ranked.collect())
    assert [p for p, _ in rows] == list(range(1, len(rows) + 1)) and [i for _, i in rows] == sorted(i for _, i in rows)
    text = plan_of(ranked)
    assert "rangepartitioning" not in text and "SortMergeJoin" not in text


def test_no_pairwise_joins(spark, sf001):
    from tidelog.plans import store_queries

    for df in (log_queries.approx_top_keys(spark, sf001), log_queries.reload_missing_keys(spark, sf001),
               log_queries.orphan_order_lines(spark, sf001), store_queries.snapshot_diff(spark, sf001),
               log_queries.key_history(spark, sf001)):
        text = plan(df)
        assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


def test_heavy_hitters_broadcast_candidates(spark, sf001):
    text = plan(log_queries.approx_top_keys(spark, sf001))
    assert "MapInPandas" in text
    assert "BroadcastExchange" in text and "LeftSemi" in text
