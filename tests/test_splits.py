"""Tables and logs are read in small splits, whatever the session's own setting.
The rows are made up for the test."""

import glob

import pytest

from tidelog import session
from tidelog.operators import snapshot as snap
from tidelog.plans import dataset as ds
from tidelog.sources import eventlog


def test_tables_and_logs_are_read_in_small_splits(spark, tmp_path, monkeypatch):
    events = spark.range(20_000).selectExpr(
        "'I' AS Op", "uuid() AS ID", "'s3a://b/t/20240101-000000000.csv' AS cdc_filename",
        "concat('20240101-000000000', lpad(id, 64, '0')) AS cdc_file_seq", "'x' AS cdc_last_modified",
        "2024 AS cdc_year", "1 AS cdc_month", "1 AS cdc_day").coalesce(1)
    events.write.parquet(f"{tmp_path}/t.parquet")
    eventlog.append_log(events, f"{tmp_path}/log")
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    monkeypatch.setattr(session, "SPLIT_BYTES", 10_000)
    for rows in (ds.table(spark, str(tmp_path), "t"), eventlog.read_log(spark, f"{tmp_path}/log")):
        assert rows.rdd.getNumPartitions() > 50
        assert rows.count() == 20_000
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == usual


def _events(spark, days):
    return spark.range(3000).selectExpr(
        "'I' AS Op", "cast(id % 1000 AS string) AS ID", "'s3a://b/t/20240101-000000000.csv' AS cdc_filename",
        "concat('20240101-000000000', lpad(id, 64, '0')) AS cdc_file_seq", "'x' AS cdc_last_modified",
        "2024 AS cdc_year", "1 AS cdc_month", f"cast(1 + id % {days} AS int) AS cdc_day")


@pytest.mark.parametrize("folders", [2, 100])
def test_appends_do_not_sort_events_by_day(spark, tmp_path, monkeypatch, folders):
    monkeypatch.setattr(session, "OPEN_FOLDERS", folders)
    events = _events(spark, 9)
    own = session.for_writing(events).sparkSession
    assert own.conf.get("spark.sql.maxConcurrentOutputFileWriters") == str(folders)
    assert eventlog.append_log(events, f"{tmp_path}/log") == 3000
    stored = eventlog.read_log(spark, f"{tmp_path}/log")
    assert stored.exceptAll(events.select(stored.columns)).isEmpty() and stored.count() == 3000


def test_snapshots_are_written_by_more_tasks_than_the_session_has_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "SPLIT_BYTES", 1000)
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "100b")
    try:
        log, store = _events(spark, 9), f"{tmp_path}/store"
        assert eventlog.write_snapshot(snap.rebuild(log, ["ID"], "2024-01-31"), store, "2024-01-31", ["ID"]) == 1000
        assert len(glob.glob(f"{store}/cdc_snapshot_date=2024-01-31/*.parquet")) > 2
        assert eventlog.store_buckets(spark, store, log) == 31
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.minPartitionSize")
