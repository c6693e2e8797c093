"""WARC archives whose records can be read one by one.

Spark's text writer compresses a whole file as one gzip stream, so reading any
record means inflating all before it.  :func:`normalise` inflates such a stream
once, writes every record as a gzip member of its own, and puts an index of
their offsets beside the archive.  :func:`read` then divides archives among
tasks by these offsets.

Pages with equal content are stored once: the record of the smallest id is the
``response``, and the others are ``revisit`` records that refer to it.

Archives are opened with ``pyarrow.fs``: local or mounted folders, S3, GCS, HDFS.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog import session
from tidelog.llm.hot import lookup

#: Shorter payloads are always stored: a reference would take as much room.
LEAST_SHARED_BYTES = 100
ARCHIVE_RECORDS = 50_000
CHUNK = 1 << 20
TASK_BYTES = 64 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID = "<urn:page:%s>"
INDEX = "archive string, offset long, length long"
RECORD = "record_id string, record_type string, uri string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def write(pages: DataFrame, folder: str, archive_records: int = ARCHIVE_RECORDS) -> None:
    """Writes ``pages (id, url, payload)`` as compressed WARC files, one stream each.

    A NULL payload is empty, a NULL url is left out, and line ends in a url are
    percent-encoded.  Rows that repeat an id and its payload are of one type."""
    pages = pages.select("id", "url", F.coalesce("payload", F.lit("")).alias("payload")).withColumns(
        {"digest": F.sha2("payload", 256), "bytes": F.octet_length("payload")})
    shared = pages.where(F.col("bytes") >= LEAST_SHARED_BYTES).groupBy("digest").agg(
        F.min("id").alias("first"), F.count("*").alias("members")).where("members > 1")
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("id"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "bytes", F.lit("\r\n\r\n"))
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    line = lambda key, value: F.coalesce(F.concat(F.lit(f"{key}: "), value, F.lit("\r\n")), F.lit(""))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.format_string(ID, F.coalesce(F.col("id").cast("string"), F.lit("")))),
        line("WARC-Date", F.lit(now)), line("WARC-Target-URI", url), line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        line("WARC-Refers-To", F.when(revisit, F.format_string(ID, F.col("first")))), line("WARC-Profile", F.when(revisit, PROFILE)),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))), F.lit("\r\n"),
        http, F.when(revisit, "").otherwise(F.col("payload")))
    lookup(pages, shared, "digest", "members").select(record.alias("record")).write.options(
        compression="gzip", lineSep="\r\n\r\n", maxRecordsPerFile=archive_records).text(folder)


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The store of a path as Spark writes it, and the path there."""
    path = re.sub("^s3[an]:", "s3:", re.sub("^file:/*", "/", path))
    return fs.FileSystem.from_uri(path)


def inflated(source) -> Iterator[bytes]:
    """The content of a gzip file of one or more members, piece by piece."""
    inflate = zlib.decompressobj(31)
    while data := source.read(CHUNK):
        while data:
            yield inflate.decompress(data, CHUNK)
            data = inflate.unconsumed_tail
            if inflate.eof:
                data = inflate.unused_data
                inflate = zlib.decompressobj(31)
    yield inflate.flush()


def records(pieces: Iterable[bytes]) -> Iterator[bytes]:
    """Whole records, the blank lines at their end included."""
    data = bytearray()
    for piece in pieces:
        data += piece
        start = 0
        while (head := data.find(b"\r\n\r\n", start)) >= 0:
            end = head + 8 + int(re.search(rb"(?i)\r\nContent-Length: *(\d+)", data[start:head])[1])
            if end > len(data):
                break
            yield bytes(data[start:end])
            start = end
        del data[:start]
    if data:
        raise ValueError("an archive ends inside a record")


def normalise(spark: SparkSession, source: str, folder: str) -> None:
    """Rewrites the archives in ``source`` into ``folder`` with a gzip member for
    each record, and an index ``<archive>.json`` with ``archive, offset, length``.

    An archive and its index appear under their names only when complete, the
    index last, so a task that is repeated or cut off leaves nothing half done."""
    session.make_folder(spark, folder)

    def run(batches):
        target, into = opened(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, at = opened(path)
                name, draft, offset, lines = at.rsplit("/", 1)[-1].split(".")[0] + ".warc.gz", f"{into}/_{uuid.uuid4().hex}", 0, []
                with store.open_input_stream(at, compression=None) as old, target.open_output_stream(draft, compression=None) as new:
                    for record in records(inflated(old)):
                        pack = zlib.compressobj(wbits=31)
                        member = pack.compress(record) + pack.flush()
                        new.write(member)
                        lines.append(json.dumps({"archive": name, "offset": offset, "length": len(member)}))
                        offset += len(member)
                target.move(draft, f"{into}/{name}")
                with target.open_output_stream(draft, compression=None) as index:
                    index.write("\n".join(lines).encode())
                target.move(draft, f"{into}/{name}.json")
                yield pa.RecordBatch.from_pydict({"records": [len(lines)]})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    files.mapInArrow(run, "records long").agg(F.sum("records")).collect()


def parsed(record: bytes) -> dict:
    """The fields of a record as :func:`read` returns them."""
    head, _, block = record[:-4].partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block.partition(b"\r\n\r\n")
    page = lambda key: fields[key].removeprefix(ID[:10]).removesuffix(">") if key in fields else None
    stored = fields["WARC-Type"] == "response"
    return {
        "record_id": page("WARC-Record-ID"), "record_type": fields["WARC-Type"], "uri": fields.get("WARC-Target-URI"),
        "refers_to": page("WARC-Refers-To"),
        "payload_bytes": len(payload) if stored else int(re.search(rb"\r\nContent-Length: (\d+)", http)[1]),
        "payload_digest": hashlib.sha256(payload).hexdigest() if stored else fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "payload": payload if stored else None,
    }


def read(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All records of the normalised archives in ``folder``, read by their offsets.

    Size and digest of a response are those of the payload that was read; a
    revisit has those that it was written with, and no payload."""
    index = spark.read.schema(INDEX).option("pathGlobFilter", "*.json").json(folder).withColumn("block", F.expr(f"offset div {TASK_BYTES}"))
    tasks = max(index.select("archive", "block").distinct().count(), spark.sparkContext.defaultParallelism)
    schema = RECORD if payloads else RECORD.removesuffix(", payload binary")
    arrow = pa.schema([(name, {"long": pa.int64(), "binary": pa.binary()}.get(kind, pa.string())) for name, kind in map(str.split, schema.split(", "))])

    def run(batches):
        store, at = opened(folder)
        name, source, rows, size = None, None, [], 0
        for batch in batches:
            for archive, offset, length in zip(*(column.to_pylist() for column in batch.columns)):
                if archive != name:
                    name, source = archive, store.open_input_file(f"{at}/{archive}")
                row = parsed(zlib.decompress(source.read_at(length, offset), 31))
                size += row["payload_bytes"] * payloads
                rows.append(row)
                if size > CHUNK or len(rows) == 1000:
                    yield pa.RecordBatch.from_pylist(rows, arrow)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow)

    return index.repartition(tasks, "archive", "block").sortWithinPartitions("archive", "offset").select(
        "archive", "offset", "length").mapInArrow(run, schema)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page as its record in an archive of all ``pages`` has it."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    streams, archive = session.work_dir(spark, "warc-streams"), session.work_dir(spark, "warc")
    write(pages.select(F.col("page_id").alias("id"), "url", F.col("html").alias("payload")), streams)
    normalise(spark, streams, archive)
    session.remove_run_folder(spark, streams)
    page = lambda key: F.nullif(key, F.lit("")).cast("long")
    return read(spark, archive, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "uri")
