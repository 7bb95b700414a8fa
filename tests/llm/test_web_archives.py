"""Archives that are cut, damaged or written by other tools; all of them are made up for the tests."""

import base64
import gzip
import hashlib

import pytest

from launchcohort.llm import web_archives
from launchcohort.runtime import fresh_dir

HEAD = b"1 0 test\nURL IP-address Archive-date Content-type Archive-length\n"


def arc_parts(pages, date=b"20080102030405"):
    yield b"filedesc://x 0.0.0.0 20080102030405 text/plain %d\n%s\n" % (len(HEAD), HEAD)
    for i, page in enumerate(pages):
        yield b"http://a/%d 1.2.3.4 %s text/plain %d\n%s\n" % (i, date, len(page), page)


def noise(n):
    return b"".join(hashlib.sha256(b"%d %d" % (n, i)).hexdigest().encode() for i in range(3000))


def test_cut_archive_keeps_what_can_be_read(spark):
    pages = [noise(i) for i in range(4)]
    whole = gzip.compress(b"".join(arc_parts(pages)))
    files = [("whole.arc.gz", whole), ("cut.arc.gz", whole[: len(whole) * 5 // 8]), ("header.arc.gz", whole[:12])]
    rows = web_archives.read_arc(spark.createDataFrame(files, "path string, content binary")).collect()
    assert [bytes(r.payload) for r in rows[:4]] == pages and not any(r.rejected for r in rows[:4])
    assert [bytes(r.payload) for r in rows if not r.rejected][4:] == pages[:2]
    cut = [r for r in rows if r.rejected]
    assert len(cut) == 1 and pages[2][:1000] in bytes(cut[0].payload)


def test_damaged_stream_loses_no_other_record():
    pages = [noise(i) for i in range(4)]
    streams = [gzip.compress(part) for part in arc_parts(pages)]
    streams[2] = streams[2][:30] + b"\xff" * 60 + streams[2][90:]
    records = list(web_archives.arc_records("x.arc.gz", b"".join(streams)))
    assert [r[6] for r in records if not r[-1]] == [pages[0], pages[2], pages[3]]
    assert any(r[-1] for r in records) and len({r[0] for r in records}) == len(records)
    assert web_archives.unpacked(gzip.compress(b"a") + gzip.compress(b"b") + bytes(100)) == (b"ab", [])


@pytest.mark.parametrize("date, written", [
    (b"20080102030405", "2008-01-02T03:04:05Z"), (b"20080102", "2008-01-02T00:00:00Z"), (b"200801020304", "2008-01-02T03:04:00Z"),
    (b"200801021", "2008-01-02T00:00:00Z"), (b"20081302030405", "1970-01-01T00:00:00Z"),
])
def test_dates(spark, date, written):
    path = fresh_dir(spark, "warc-test")
    files = spark.createDataFrame([("x.arc", b"".join(arc_parts([b"page"], date)))], "path string, content binary")
    web_archives.write_warc(web_archives.read_arc(files), path, "url")
    assert [r.captured for r in web_archives.read_warc(spark, path).collect()] == [written]


def test_warc_of_another_tool():
    page = b"HTTP/1.1 200 OK\r\nA: b\r\n\r\npage"
    digest = base64.b32encode(hashlib.sha1(b"page").digest()).decode()
    record = lambda kind, media, block, *more: gzip.compress("\r\n".join([
        "WARC/1.0", f"WARC-Type: {kind}", f"warc-record-id: <urn:{kind}>", "WARC-Date: 2008-01-02T03:04:05Z", f"Content-Type:{media}", *more, f"Content-Length: {len(block)}", "", "",
    ]).encode() + block + b"\r\n\r\n")
    http = "application/http; msgtype=response"
    records = [
        record("warcinfo", "application/warc-fields", b"software: other\r\n\r\n"), record("response", http, page, f"WARC-Payload-Digest: sha1:{digest}"),
        record("revisit", http, page[:-4], f"WARC-Payload-Digest: sha1:{digest}", "WARC-Refers-To: <urn:response>"), record("metadata", "text/plain", b""),
    ]
    found = list(web_archives.warc_records(b"".join(records)))
    assert [(r[1], r[6], r[4]) for r in found] == [("warcinfo", 19, None), ("response", 4, None), ("revisit", None, "<urn:response>"), ("metadata", 0, None)]
    assert found[1][7] == found[2][7] == hashlib.sha1(b"page").hexdigest() and found[1][5] == page[:-4]
    damaged = record("response", http, page + b"!", f"WARC-Payload-Digest: sha1:{digest}")
    with pytest.raises(ValueError, match="damaged payload"):
        list(web_archives.warc_records(damaged))
