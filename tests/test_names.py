"""File-name, stamp and classification rules."""

import datetime as dt

from tidelog.functions import names
from tidelog.sources import staging


def test_stamp_validity(spark):
    stamps = ["20240310-023000002", "20241301-082000004", "20240230-000000000",
              "20240101-240000000", "20240229-235959999", "20240132-000000000"]
    df = spark.createDataFrame([(s,) for s in stamps], "s string")
    got = {r["s"]: r["t"] for r in df.select("s", names.change_timestamp("s").alias("t")).collect()}
    assert got == {
        "20240310-023000002": "2024-03-10 02:30:00.002",
        "20241301-082000004": None,
        "20240230-000000000": None,
        "20240101-240000000": None,
        "20240229-235959999": "2024-02-29 23:59:59.999",
        "20240132-000000000": None,
    }


def test_stamp_is_zone_free(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("20240310-023000000",)], "s string")
        assert df.select(names.change_timestamp("s")).first()[0] == "2024-03-10 02:30:00.000"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_classification(spark):
    b = "s3a://bucket/db/sch/T/"
    rows = [
        (b + "20240401-012921008.csv", 10, "change", None, None),
        (b + "FULLLOAD-20240401-010000002-LOAD00000002.csv", 10, "load", None, 2),
        (b + "20241301-082000004.csv", 10, "rejected", "bad_stamp", None),
        (b + "notes.csv", 10, "rejected", "bad_name", None),
        (b + "README.txt", 0, "ignored", None, None),
        (b + "_SUCCESS", 0, "ignored", None, None),
        (b + "_temporary/0/20240401-000820008.csv", 5, "ignored", None, None),
        (b + "20240402-110640005.csv", 0, "ignored", None, None),
        (b + "fullload-20240401-010000002-LOAD00000001.csv", 3, "rejected", "bad_name", None),
    ]
    objs = spark.createDataFrame(
        [(p, s, dt.datetime(2024, 4, 1), "h") for p, s, *_ in rows],
        "file_path string, size_bytes long, landed_at timestamp, header string")
    got = {r["file_path"]: (r["kind"], r["reason"], r["load_part"], r["table_path"])
           for r in staging.classify(objs).collect()}
    for p, _, kind, reason, part in rows:
        assert got[p][:3] == (kind, reason, part), p
    assert got[b + "notes.csv"][3] == "db/sch/T"
