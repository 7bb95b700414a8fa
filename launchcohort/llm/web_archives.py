"""Converts legacy ARC web archives to WARC and reads WARC archives back.

An ARC file starts with a version block that names the fields of all later header lines; each of
those ends with the length of what follows. A WARC record needs more than ARC has: its identifier is made from
the archive and position it comes from, its time from the ARC date, and its digests from the content.
A payload that another record also holds is written once; the others become ``revisit`` records.

Archives are whole files of bounded size, read by Spark's ``binaryFile`` source and written by its
text sink: a record is one row, and the blank lines after a record are the line separator. So they can
lie in any store that Spark reaches, and a lost task is simply written again. A written file is one gzip
stream; tools that seek single records need it compressed again record by record.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from launchcohort.llm.corpus import sent, staged

# Equal payloads of fewer bytes are each written in full.
SHARED_BYTES = 1000
# Up to this many payloads that several records hold are sent to every task (some 50 MB there).
SENT_PAYLOADS = 200_000
# Size that WARC files are cut to, before compression.
FILE_BYTES = 32 << 20
_END = "\r\n\r\n"
_GZIP = b"\x1f\x8b\x08"
_ARC = "record_id string, url string, ip string, captured string, media_type string, http_header binary, payload binary, payload_bytes bigint, payload_digest string, rejected boolean"
_WARC = "record_id string, record_type string, url string, captured string, refers_to string, http_header binary, payload_bytes bigint, payload_digest string, content_type string"


def _http(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP header with its blank line, if the block starts with one, and the rest."""
    end = block.find(b"\r\n\r\n") if block.startswith(b"HTTP/") else -1
    return (block[: end + 4], block[end + 4 :]) if end >= 0 else (b"", block)


def unpacked(content: bytes) -> tuple[bytes, list[tuple[int, bytes]]]:
    """What can be read of a file that may be compressed, and the stretches that can't, with their places.

    A compressed file is one or more gzip streams. Of a stream that is cut short or damaged everything before that is
    read, and reading goes on at the next stream.
    """
    if not content.startswith(_GZIP):
        return content, []
    read, lost, at = [], [], 0
    while at < len(content):
        stream, start = zlib.decompressobj(wbits=31), at
        try:
            while at < len(content) and not stream.eof:
                read.append(stream.decompress(content[at : at + (1 << 16)]))
                at = min(at + (1 << 16), len(content)) - len(stream.unused_data)
        except zlib.error:
            following = content.find(_GZIP, max(at, start + 1))
            end = following if following >= 0 else len(content)
            if content[at:end].strip(b"\0"):  # zeros fill up a last block
                lost.append((at, content[at:end]))
            at = end
    return b"".join(read), lost


def arc_records(name: str, content: bytes) -> Iterator[tuple]:
    """The records of one ARC file, which may be compressed; its version block isn't one.

    The URL may hold spaces: the other fields are counted from the end of the line. Where no header line with
    a fitting length stands, all up to the next one is returned as one ``rejected`` record, whose URL is its
    place in the file. So are compressed stretches that can't be read.
    """
    content, lost = unpacked(content)
    for place, stretch in lost:
        url = f"{name}#compressed-{place}"
        yield (uuid.uuid5(uuid.NAMESPACE_URL, url).urn, url, None, None, "application/octet-stream", b"", stretch, len(stretch), hashlib.sha1(stretch).hexdigest(), True)
    first = re.match(rb"[\r\n]*[^\n]* (\d+)\r?\n", content)
    version = content[first.end() : first.end() + int(first[1])] if first else b""
    fields = (version.decode("utf-8", "replace").splitlines() + ["", ""])[1].split(" ")
    at = first.end() + len(version) if len(fields) > 1 else 0
    forms = [{"URL": rb"[^\r\n]*", "Archive-date": rb"\d{8,14}"}.get(f, rb"[^ \r\n]+") for f in fields[:-1]]
    line = re.compile(b"^" + b" ".join(b"(%s)" % form for form in [*forms, rb"\d+"]) + rb"\r?\n", re.MULTILINE)

    def end_of(found: re.Match | None) -> int | None:
        """Where the record of a header line ends, if a line break, a header line or nothing follows there."""
        end = found.end() + int(found[len(fields)]) if found else len(content) + 1
        fits = end == len(content) or content[end : end + 1] in (b"\r", b"\n") or end < len(content) and line.match(content, end)
        return end if fits else None

    while at < len(content):
        if content[at : at + 1] in b"\r\n":
            at += 1
            continue
        found = line.match(content, at) if len(fields) > 1 else None
        end = end_of(found)
        rejected = end is None
        if rejected:
            later = line.finditer(content, at + 1) if len(fields) > 1 else ()
            end = next((one.start() for one in later if end_of(one) is not None), len(content))
            known = {"URL": f"{name}#{at}", "Content-type": "application/octet-stream"}
            header, payload = b"", content[at:end]
        else:
            known = dict(zip(fields, (value.decode("utf-8", "replace") for value in found.groups())))
            header, payload = _http(content[found.end() : end])
        record = uuid.uuid5(uuid.NAMESPACE_URL, f"{name}#{at}").urn
        yield (record, known.get("URL"), known.get("IP-address"), known.get("Archive-date"), known.get("Content-type"), header, payload, len(payload), hashlib.sha1(payload).hexdigest(), rejected)
        at = end


def _sha1(digest: str | None) -> str | None:
    """A labelled SHA-1 digest in base 16 or 32 as lower-case base 16; None for other ones."""
    name, _, value = (digest or "").partition(":")
    if name.lower() != "sha1" or len(value) not in (32, 40):
        return None
    return value.lower() if len(value) == 40 else base64.b32decode(value.upper()).hex()


def warc_records(content: bytes) -> Iterator[tuple]:
    """The records of one WARC file, which may be compressed, also of other tools.

    Payloads are checked against the lengths and digests given. A revisit has the length and digest of the payload
    that it refers to, if the file tells them.
    """
    content, lost = unpacked(content)
    if lost:
        raise ValueError(f"damaged compression at byte {lost[0][0]}")
    at = 0
    while (end := content.find(b"\r\n\r\n", at)) >= 0:
        lines = re.sub(r"\r\n[ \t]+", " ", content[at:end].decode("utf-8", "replace")).split("\r\n")[1:]
        named = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        block = content[end + 4 : end + 4 + int(named["content-length"])]
        at = end + 8 + len(block)
        kind, media = named["warc-type"], named.get("content-type")
        header, payload = _http(block) if (media or "").startswith("application/http") else (b"", block)
        size, digest = named.get("warc-payload-length"), _sha1(named.get("warc-payload-digest"))
        if kind != "revisit":
            real = len(payload), hashlib.sha1(payload).hexdigest()
            if real != (int(size or real[0]), digest or real[1]):
                raise ValueError(f"damaged payload in {named['warc-record-id']}")
            size, digest = real
        yield (named["warc-record-id"], kind, named.get("warc-target-uri"), named["warc-date"], named.get("warc-refers-to"), header, None if size is None else int(size), digest, media)


def _each_file(files: DataFrame, records, fields: str) -> DataFrame:
    schema = StructType.fromDDL(fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows, held = [], 0
                for row in records(batch.column(0)[i].as_py(), batch.column(1)[i].as_py() or b""):
                    rows.append(row)
                    held += sum(len(v) for v in row if isinstance(v, bytes))
                    if held > FILE_BYTES // 8:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

    return files.select("path", "content").mapInArrow(run, schema)


def read_arc(files: DataFrame) -> DataFrame:
    """All records of ARC files, given as ``path`` and ``content``; null and empty files have none."""
    return _each_file(files, arc_records, _ARC)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files in a folder."""
    files = spark.read.format("binaryFile").load(path)
    return _each_file(files, lambda _, content: warc_records(content), _WARC)


def _date(captured: Column) -> Column:
    """An ARC date of 8 to 14 digits as a WARC date, with missing parts as zeros; the start of 1970 if there is no such time."""
    whole = F.substring(captured, F.lit(1), F.length(captured) - F.length(captured) % 2)
    parts = F.regexp_replace(F.rpad(whole, 14, "0"), r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6")
    return F.concat(F.when(parts.try_cast("timestamp_ntz").isNotNull(), parts).otherwise("1970-01-01T00:00:00"), F.lit("Z"))


def write_warc(records: DataFrame, path: str, rank: str) -> None:
    """Writes the rows of :func:`read_arc` as compressed WARC files into the new folder ``path``.

    Of records with equal payloads of at least ``SHARED_BYTES``, the one with the largest ``rank`` (an SQL
    expression over the records; ties: the larger record id) is the response and the others revisit it.
    Records without an HTTP header are resources of their own media type, and always written in full.
    The records are read twice: once for their digests and sizes, and once to be written.
    """
    ranked = F.struct(F.expr(rank).alias("rank"), "record_id").alias("_rank")
    sizes = (F.length("http_header") + F.col("payload_bytes")).alias("size")
    named = staged(records.select("payload_digest", "payload_bytes", ranked, sizes), "payloads")
    held = named.filter(F.col("payload_bytes") >= SHARED_BYTES).groupBy("payload_digest").agg(F.max("_rank").alias("_first"), F.count("*").alias("_n"))
    shared = held.filter("_n > 1").select(F.col("payload_digest").alias("_digest"), F.col("_first.record_id").alias("_first"))
    on = (F.col("payload_digest") == F.col("_digest")) & (F.col("payload_bytes") >= SHARED_BYTES)
    known = records.join(sent(staged(shared, "shared-payloads"), SENT_PAYLOADS), on, "left")
    http = F.length("http_header") > 0
    revisit = http & F.coalesce(F.col("_first") != F.col("record_id"), F.lit(False))
    block = F.when(revisit, F.col("http_header")).otherwise(F.concat("http_header", "payload"))
    line = lambda name, value: F.concat(F.lit(f"\r\n{name}: "), value.cast("string"))
    optional = lambda name, value: F.coalesce(line(name, value), F.lit(""))
    header = F.concat(
        F.lit("WARC/1.1"),
        line("WARC-Type", F.when(revisit, "revisit").when(http, "response").otherwise("resource")),
        line("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        line("WARC-Date", _date(F.col("captured"))),
        optional("WARC-Target-URI", F.col("url")),
        optional("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("WARC-Payload-Length", F.col("payload_bytes")),
        F.when(revisit, F.concat(line("WARC-Refers-To", F.concat(F.lit("<"), "_first", F.lit(">"))), F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))).otherwise(F.lit("")),
        line("Content-Type", F.when(http, "application/http; msgtype=response").otherwise(F.coalesce("media_type", F.lit("application/octet-stream")))),
        line("Content-Length", F.length(block)),
        F.lit(_END),
    )
    size = named.agg(F.sum("size")).first()[0] or 0
    rows = known.select(F.concat(header.cast("binary"), block).cast("string").alias("value"), F.col("record_id"))
    rows.repartition(int(size // FILE_BYTES) + 1, "record_id").select("value").write.option("lineSep", _END).option("compression", "gzip").text(path)
