"""Archives are read back, record by record, as they were written."""

import gzip
import hashlib
import zlib

import pytest

from tidelog import session
from tidelog.llm import warc

# Made-up pages: copies, a payload too short to share, markers inside a payload, odd urls.
LONG = "<p>Grüße</p>\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 9
PAGES = [
    (5, "http://a.example/1", LONG), (3, "http://a.example/2", LONG), (9, None, LONG), (4, "http://b.example/", "short"),
    (6, "http://b.example/\r\nX: y", "short"), (7, "", None), (8, "u", ""), (None, "v", LONG), (10, "w", "x" * 3_000_000),
]


@pytest.fixture(scope="module")
def folders(spark):
    streams, archive = session.work_dir(spark, "streams"), session.work_dir(spark, "archive")
    warc.write(spark.createDataFrame(PAGES, "id long, url string, payload string").coalesce(2), streams, archive_records=4)
    warc.normalise(spark, streams, archive)
    return streams, archive


def test_round_trip(spark, folders):
    got = {(r["record_id"], r["uri"]): r for r in warc.read(spark, folders[1]).collect()}
    assert len(got) == len(PAGES)
    for page_id, url, payload in PAGES:
        row, data = got[str(page_id or ""), url.replace("\r\n", "%0D%0A") if url is not None else None], (payload or "").encode()
        copy = payload == LONG and page_id != 3
        assert (row["record_type"], row["refers_to"]) == (("revisit", "3") if copy else ("response", None))
        assert (row["payload_bytes"], row["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert row["payload"] == (None if copy else data)


def test_every_record_is_a_member_of_its_own(spark, folders):
    index = spark.read.schema(warc.INDEX).option("pathGlobFilter", "*.json").json(folders[1]).collect()
    store, at = warc.opened(folders[1])
    for name in {r["archive"] for r in index}:
        data = store.open_input_file(f"{at}/{name}").read()
        members = sorted((r["offset"], r["length"]) for r in index if r["archive"] == name)
        assert sum(length for _, length in members) == len(data)
        for offset, length in members:
            member = zlib.decompressobj(31)
            assert member.decompress(data[offset : offset + length]).startswith(b"WARC/1.1\r\n")
            assert member.eof and not member.unused_data


def test_streams_of_several_members_and_cut_off_ones():
    record = b"WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"

    class Source:
        def __init__(self, data):
            self.data = data

        def read(self, size):
            piece, self.data = self.data[:7], self.data[7:]
            return piece

    assert list(warc.records(warc.inflated(Source(gzip.compress(record * 2) + gzip.compress(record))))) == [record] * 3
    with pytest.raises(ValueError):
        list(warc.records([record, record[:-9]]))


def test_no_pages(spark):
    streams, archive = session.work_dir(spark, "streams"), session.work_dir(spark, "archive")
    warc.write(spark.createDataFrame([], "id long, url string, payload string"), streams)
    warc.normalise(spark, streams, archive)
    assert warc.read(spark, archive).count() == 0
