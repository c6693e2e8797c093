"""CSV record parsing with native expressions equals Python's csv module."""

import csv as pycsv
import io

import pytest

from tidelog.functions import csv


def py_fields(text):
    if text == "":
        return [None]
    row = next(pycsv.reader(io.StringIO(text), strict=False))
    return [x if x != "" else None for x in row]


# Made-up records for the test: quoting, embedded newlines, empty fields.
ODD = [
    'a,"b""c",,"","x\ny",z',
    ",1,two",
    "a,b,",
    '"only"',
    'say,"""hi"", ok"',
    '"ends with newline\n",next',
    "",
    ",,,",
    '"a,b",c',
]


def test_odd_records(spark):
    df = spark.createDataFrame([(t,) for t in ODD], "text string")
    got = [list(r[0]) for r in df.select(csv.fields("text")).collect()]
    assert got == [py_fields(t) for t in ODD]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_staged_records_parse_like_python(spark, size):
    from tests.conftest import data_dir

    recs = spark.read.parquet(f"{data_dir()}/{size}/staged_records.parquet")
    rows = recs.select("text", csv.fields("text").alias("f"), csv.field_count("text").alias("n")).collect()
    for r in rows:
        exp = py_fields(r["text"])
        assert list(r["f"]) == exp, r["text"][:200]
        assert r["n"] == len(exp)


def test_file_split_into_records(spark):
    content = 'H1,H2\n1,"two\nlines"\n2,"a ""q"""\n3,\n'
    df = spark.createDataFrame([(content,)], "v string")
    got = df.select(csv.records("v")).first()[0]
    assert got == ["H1,H2", '1,"two\nlines"', '2,"a ""q"""', "3,"]
    # A missing final newline is tolerated.
    df2 = spark.createDataFrame([(content.rstrip("\n"),)], "v string")
    assert df2.select(csv.records("v")).first()[0] == got


def test_long_quoted_field_does_not_overflow(spark):
    big = '"' + ("x" * 200_000 + '""') * 3 + '",tail'
    df = spark.createDataFrame([(big,)], "t string")
    f = df.select(csv.fields("t")).first()[0]
    assert len(f) == 2 and f[1] == "tail" and f[0].count('"') == 3


def test_line_reader_across_splits(spark, tmp_path):
    import random

    from tidelog.sources import staging

    rng = random.Random(3)
    # Made-up records: quoted fields with newlines, doubled quotes, commas.
    rows = [["Op", "ID", "NOTE"]]
    for i in range(400):
        note = rng.choice(["plain", 'say ""hi""', "two\nlines", "a,b", "", "x\n\ny", '"q"'])
        rows.append([rng.choice(["I", "U", "D"]), str(i), note])
    text = "\n".join(
        ",".join(f'"{v.replace(chr(34), chr(34) * 2)}"' if any(c in v for c in ',"\n') else v for v in r)
        for r in rows) + "\n"
    folder = tmp_path / "stage" / "db" / "T"
    folder.mkdir(parents=True)
    (folder / "20240101-000000000.csv").write_text(text)
    (folder / "20240102-000000000.csv").write_text("Op,ID,NOTE\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        st = staging.from_directory(spark, str(tmp_path / "stage"), uri_root="s3a://b")
        got = {(r["file_path"].rsplit("/", 1)[1], r["record_no"]): r["text"] for r in st.records.collect()}
        heads = {r["file_path"].rsplit("/", 1)[1]: (r["header"], r["size_bytes"]) for r in st.objects.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    body = text.split("\n", 1)[1]
    want = {}
    for n, rec in enumerate(pycsv.reader(io.StringIO(body))):
        want[("20240101-000000000.csv", n)] = rec
    assert {k: py_fields(v) for k, v in got.items()} == {
        k: [x if x != "" else None for x in v] for k, v in want.items()}
    assert heads["20240101-000000000.csv"] == ("Op,ID,NOTE", len(text.encode()))
    assert heads["20240102-000000000.csv"][0] == "Op,ID,NOTE"


def test_carriage_returns_are_kept(spark, tmp_path):
    from tidelog.sources import staging

    # Made-up file: a quoted field holding a bare carriage return.
    folder = tmp_path / "stage" / "db" / "T"
    folder.mkdir(parents=True)
    (folder / "20240101-000000000.csv").write_bytes(b'Op,ID,NOTE\nI,1,"a\rb"\nU,2,"c\r\nd"\n')
    st = staging.from_directory(spark, str(tmp_path / "stage"), uri_root="s3a://b")
    got = sorted((r["record_no"], r["text"]) for r in st.records.collect())
    assert got == [(0, 'I,1,"a\rb"'), (1, 'U,2,"c\r\nd"')]


def test_stray_quotes_end_with_their_line(spark, tmp_path):
    from tidelog.sources import staging

    # Made-up file: quotes inside unquoted fields, a doubled quote at a line's end.
    text = 'Op,ID,NOTE\nI,1,5" pipe\nI,2,x\nI,3,"a""\nb"" ,"\nI,4,6" and 7"\nI,5,"5"" pipe"\nU,6,\n'
    folder = tmp_path / "stage" / "db" / "T"
    folder.mkdir(parents=True)
    (folder / "20240101-000000000.csv").write_text(text)
    want = ['I,1,5" pipe', "I,2,x", 'I,3,"a""\nb"" ,"', 'I,4,6" and 7"', 'I,5,"5"" pipe"', "U,6,"]
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in ("16", old):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            records = staging.from_directory(spark, str(tmp_path / "stage")).records.collect()
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", old)
        assert [r["text"] for r in sorted(records, key=lambda r: r["record_no"])] == want
    whole = spark.createDataFrame([(text,), ('Op,ID\nI,"1\nI,2\n',)], "v string").select(csv.records("v")).collect()
    assert [r[0] for r in whole] == [["Op,ID,NOTE", *want], ["Op,ID", 'I,"1\nI,2']]


def test_ingested_files_are_not_opened_again(spark, tmp_path):
    from tidelog.plans import ingest
    from tidelog.sources import eventlog, staging

    # Made-up files.
    stage, lake = tmp_path / "stage", str(tmp_path / "lake")
    folder = stage / "db" / "a table"
    folder.mkdir(parents=True)
    (folder / "20240101-000000000.csv").write_text("Op,ID\nI,1\nI,2\n")
    ingest.ingest_staging_root(spark, str(stage), lake, uri_root="s3a://b")
    (folder / "20240101-000000001.csv").write_text("Op,ID,NEW\nI,3,x\n")
    ledger = ingest.read_ledger(spark, f"{lake}/_ingest_ledger")
    st = staging.from_directory(spark, str(stage), "s3a://b", ledger)
    assert [r["file_path"] for r in st.objects.collect()] == ["s3a://b/db/a table/20240101-000000001.csv"]
    assert [r["text"] for r in st.records.collect()] == ["I,3,x"]
    again = ingest.ingest_staging_root(spark, str(stage), lake, uri_root="s3a://b")
    assert [r["records"] for r in again["ingested"].collect()] == [1]
    log = eventlog.read_log(spark, f"{lake}/db/a table")
    assert sorted((r["ID"], r["NEW"]) for r in log.collect()) == [("1", None), ("2", None), ("3", "x")]


def test_records_across_splits_and_batches(spark, tmp_path):
    import random

    from tidelog.sources import staging

    # Made-up files: quoted fields over many lines, one never closed, one file without any quote.
    rng = random.Random(8)
    folder = tmp_path / "stage" / "db" / "T"
    folder.mkdir(parents=True)
    want = {}
    for f in range(4):
        records = [f"I,{n}," + ("plain" if f == 3 else rng.choice(["x", '"a\nb"', '"' + "\n" * 9 + '"', '"q""\n,\n"""', 'stray "']))
                   for n in range(60)] + ['I,60,"open\nto the end\nI,61,x'] * (f == 2)
        (folder / f"2024010{f + 1}-000000000.csv").write_text("Op,ID,NOTE\n" + "\n".join(records) + "\n")
        want |= {(f"2024010{f + 1}", n): text for n, text in enumerate(records)}
    settings = {"spark.sql.files.maxPartitionBytes": "97", "spark.sql.files.openCostInBytes": "1", "spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    old = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        st = staging.from_directory(spark, str(tmp_path / "stage"), uri_root="s3a://b")
        got = {(r["file_path"].rsplit("/", 1)[1][:8], r["record_no"]): r["text"] for r in st.records.collect()}
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert got == want
    assert {r["header"] for r in st.objects.collect()} == {"Op,ID,NOTE"}


def test_a_backlog_is_read_in_groups(spark, tmp_path):
    from tidelog.plans import ingest
    from tidelog.sources import eventlog, staging

    # Made-up files, one of them with a name that is never accepted.
    folder = tmp_path / "stage" / "T"
    folder.mkdir(parents=True)
    for n in range(5):
        (folder / f"20240101-00000000{n}.csv").write_text(f"Op,ID\nI,{n}\n")
    (folder / "notes.csv").write_text("Op,ID\nI,9\n")
    st = staging.from_directory(spark, str(tmp_path / "stage"), uri_root="s3a://b", limit=2)
    assert st.more and st.records.count() == 2 and st.objects.count() == 3
    done = ingest.ingest_staging_root(spark, str(tmp_path / "stage"), str(tmp_path / "lake"), uri_root="s3a://b", group_files=2)
    assert done["ingested"].count() == 5 and done["rejected"].count() == 1
    assert sorted(r["ID"] for r in eventlog.read_log(spark, f"{tmp_path}/lake/T").collect()) == list("01234")
