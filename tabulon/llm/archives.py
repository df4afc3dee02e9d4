"""Web archives (WARC): write pages as compressed records, and read archives in parallel.

Every record is a gzip member of its own.  A reading task owns the records that start inside
its byte range.  It scans the range for the first bytes of a member, decodes the header there
and accepts the place only if members follow one another from it up to the end of the range.
So a large archive needs no index, and an archive inside a page doesn't mislead the scan.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from .common import read_documents, stored

MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
STEP = 1 << 16  # bytes given to the decoder at once
BATCH_BYTES = 8 << 20
RECORD_ID = "urn:x-page:"
DUPLICATE_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def opened(uri: str) -> tuple[fs.FileSystem, str]:
    """(file system, path) of a location that any executor may open."""
    return fs.FileSystem.from_uri(re.sub(r"^(\w+):/(?!/)", r"\1:///", uri))


# ---- writing -------------------------------------------------------------------------------------

def record(page_id: int | None, url: str, payload: bytes, digest: str, original: int | None, date: str) -> bytes:
    """One record.  With ``original``, it has the headers of the answer but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    target = quote(url, safe="%/:=&?~#+!$,;'@()*[]")
    more = [] if original is None else [f"WARC-Profile: {DUPLICATE_PROFILE}", f"WARC-Refers-To: <{RECORD_ID}{original}>"]
    head = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}",
            f"WARC-Record-ID: <{RECORD_ID}{'' if page_id is None else page_id}>", f"WARC-Target-URI: {target}", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha256:{digest}", *more, "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def repeated_payloads(pages: DataFrame, min_bytes: int) -> DataFrame:
    """(digest, original): payloads that several pages have, and the smallest page_id of each."""
    text = F.coalesce("html", F.lit(""))
    return (pages.filter(F.octet_length(text) >= min_bytes).groupBy(F.sha2(text, 256).alias("digest"))
            .agg(F.min(F.col("page_id").cast("bigint")).alias("original"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 100, max_bytes: int = 1 << 30, level: int = 6,
                   date: str | None = None) -> DataFrame:
    """Write a record per page below ``folder``; returns (path, size) of every archive.

    Of pages with an equal payload of ``min_bytes`` or more, the one with the smallest page_id
    keeps it and the others refer to that record.  Each task writes archives of about
    ``max_bytes`` under names of its own; ``date`` is the time of all records, by default now.
    Only archives in the returned table count, since a lost executor leaves unfinished ones behind.

    NULL html is an empty payload and NULL url an empty address.  Rows without page_id refer to
    a copy that has one, or stay whole if none has; rows that repeat the smallest page_id stay
    whole too.  Other columns are not read, and an empty table gives no archives.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    repeated = stored(repeated_payloads(pages, min_bytes), "repeated-payloads")
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"),
                        F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256)).join(repeated, "digest", "left").select(
        "page_id", "url", "html", "digest", F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")).alias("original"))

    def write(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = opened(folder)
        system.create_dir(base, recursive=True)
        out, name, done = None, "", []
        for part in parts:
            for page_id, url, html, digest, original in zip(*(part.column(c) for c in range(5))):
                if out is None:
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    out = system.open_output_stream(f"{base}/{name}", compression=None)
                packer = zlib.compressobj(level, zlib.DEFLATED, 31)
                whole = record(page_id.as_py(), url.as_py(), html.as_buffer().to_pybytes(), digest.as_py(), original.as_py(), date)
                out.write(packer.compress(whole) + packer.flush())
                if out.tell() >= max_bytes:
                    done.append((f"{folder}/{name}", out.tell()))
                    out.close()
                    out = None
        if out is not None:
            done.append((f"{folder}/{name}", out.tell()))
            out.close()
        if done:
            yield pa.record_batch([pa.array(c) for c in zip(*done)], ["path", "size"])

    return stored(rows.mapInArrow(write, "path string, size bigint"), "archive-list")


# ---- reading -------------------------------------------------------------------------------------

class Span:
    """Bytes of an archive from ``start`` on, held up to ``end`` and read beyond it when needed."""

    def __init__(self, file: pa.NativeFile, start: int, end: int, size: int):
        self.file, self.start, self.end, self.size = file, start, end, size
        self.held = file.read_at(min(end + len(MAGIC) - 1, size) - start, start)  # a member may start at the last byte

    def at(self, place: int) -> bytes:
        """Up to STEP bytes from ``place``; empty at the end of the archive."""
        if place < self.end:
            return self.held[place - self.start:place - self.start + STEP]
        return self.file.read_at(min(STEP, self.size - place), place) if place < self.size else b""


def decode_member(span: Span, place: int, most: int | None = None) -> tuple[bytes, int]:
    """(content, end) of the gzip member at ``place``, or just the beginning of its content if ``most`` is set."""
    decoder, out, length = zlib.decompressobj(31), [], 0
    while not decoder.eof and (most is None or length < most):
        data = span.at(place)
        if not data:
            raise zlib.error("the archive ends inside a record")
        out.append(decoder.decompress(data, most or 0))
        length += len(out[-1])
        place += len(data)
    return b"".join(out), place - len(decoder.unused_data)


def first_record(span: Span) -> int | None:
    """Where the first record that starts inside the span does so, if any does.

    An archive inside a payload has members too, but behind its last one no member follows,
    so the search goes on from there.
    """
    at = span.start
    while (found := span.held.find(MAGIC, at - span.start)) >= 0:
        first = at = span.start + found
        try:
            while at < span.end and decode_member(span, at, len(VERSION))[0].startswith(VERSION):
                at = decode_member(span, at)[1]
        except zlib.error:
            pass
        if at >= span.end:
            return first
        at += 1
    return None


def header_fields(head: bytes) -> dict[str, str]:
    """Fields below the first line of a header, names in lower case; repeated ones are joined by commas."""
    fields: dict[str, str] = {}
    for line in head.decode("utf-8", "replace").replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        name, value = name.strip().lower(), value.strip()
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def parse_record(content: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """(fields of the record, fields of the HTTP answer, payload)."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = header_fields(head)
    block = rest[:int(fields["content-length"])]
    if not fields.get("content-type", "").startswith("application/http"):
        return fields, {}, block
    head, _, payload = block.partition(b"\r\n\r\n")
    return fields, header_fields(head), payload


READ_SCHEMA = "path string, offset bigint, fields map<string,string>, http map<string,string>, payload binary"


def read_archives(archives: DataFrame, split_bytes: int = 64 << 20) -> DataFrame:
    """(path, offset, fields, http, payload) of every record in the archives (path, size).

    A task reads about ``split_bytes``.  ``fields`` and ``http`` are the headers of the record
    and of the HTTP answer inside, names in lower case; the payload comes as it was stored.
    An archive that doesn't begin with a compressed record is an error; an empty one has no records.
    """
    splits = F.ceil(F.col("size") / split_bytes)
    n = archives.agg(F.sum(splits)).first()[0] or 1
    ranges = archives.filter("size > 0").select("path", "size", F.explode(F.sequence(F.lit(0), splits - 1)).alias("part")).repartition(n)

    def records(path: str, size: int, part: int) -> Iterator[tuple]:
        system, name = opened(path)
        with system.open_input_file(name) as file:
            span = Span(file, part * split_bytes, min((part + 1) * split_bytes, size), size)
            at = first_record(span) if part else 0
            while at is not None and at < span.end:
                content, after = decode_member(span, at)
                if not content.startswith(VERSION):
                    raise ValueError(f"{path}: no record at byte {at}")
                yield (path, at, *parse_record(content))
                at = after

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text = pa.map_(pa.string(), pa.string())
        types = [pa.string(), pa.int64(), text, text, pa.binary()]

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            columns = [[list(v.items()) if isinstance(v, dict) else v for v in c] for c in zip(*rows)]
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["path", "offset", "fields", "http", "payload"])

        rows, held = [], 0
        for place in (r for p in parts for r in p.to_pylist()):
            for row in records(**place):
                rows.append(row)
                held += len(row[-1])
                if held >= BATCH_BYTES or len(rows) >= 10_000:
                    yield batch(rows)
                    rows, held = [], 0
        if rows:
            yield batch(rows)

    return ranges.mapInArrow(read, READ_SCHEMA)


def page_records(records: DataFrame) -> DataFrame:
    """What the archives say about each page: its payload's size and digest, and whether it is a copy.

    The size and digest of a stored payload are taken from its bytes, those of a copy from its headers.
    """
    whole = F.col("fields.`warc-type`") == "response"

    def number(field: str):
        return F.regexp_extract(F.col(f"fields.`{field}`"), r"(-?\d+)>$", 1).try_cast("bigint")

    return records.select(
        number("warc-record-id").alias("page_id"),
        F.when(whole, F.octet_length("payload").cast("bigint")).otherwise(F.col("http.`content-length`").cast("bigint")).alias("payload_bytes"),
        F.when(whole, F.sha2("payload", 256)).otherwise(F.substring_index("fields.`warc-payload-digest`", ":", -1)).alias("payload_digest"),
        F.col("fields.`warc-type`").alias("record_type"), number("warc-refers-to").alias("refers_to"))


def run_archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the pages as web archives, read these back and report every record."""
    archives = write_archives(read_documents(spark, tables_dir, "pages"), new_run_dir(spark, "web-archives"))
    return page_records(read_archives(archives))


ARCHIVED_PAGES_SQL = """
WITH p AS (SELECT page_id, encode(coalesce(html, '')) AS body FROM pages),
d AS (SELECT page_id, octet_length(body) AS payload_bytes, sha256(body) AS payload_digest FROM p),
f AS (SELECT *, CASE WHEN payload_bytes >= 100 THEN min(page_id) OVER (PARTITION BY payload_digest) ELSE page_id END AS first FROM d)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN page_id IS DISTINCT FROM first AND first IS NOT NULL THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN page_id IS DISTINCT FROM first THEN first END AS refers_to
FROM f"""
