"""Web archives (WARC 1.1) written by Spark and read back past damage.

Every record is written as a gzip member of its own, as crawlers do.  Executors
write through Spark's text sink, so archives may lie in any storage that Spark
reaches: a member always ends in a zero byte, which the sink puts there as its
line separator, and the files are plain, complete ``.warc.gz`` content.  Each
writing task makes one archive, sized like a partition.

The reader checks every record (gzip checksum, lengths, payload digest).  Where
a check fails it searches for the next member or version line that starts a
valid record, goes on from there, and reports the bytes in between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = re.compile(rb"WARC/1\.[01]\r\n")
START = re.compile(rb"\x1f\x8b\x08|" + VERSION.pattern)
CHUNK = 1 << 16
RECORD_COLUMNS = (
    "archive string, start long, length long, status string, record_type string, page_id long,"
    " refers_to long, payload_bytes long, payload_digest string, payload binary"
)


def warc_record(
    page_id: int | None, url: str | None, payload: bytes, sha1: bytes, refers_to: int | None, date: str
) -> bytes:
    """One response record, or a revisit record (headers only) when ``refers_to`` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    name = "" if page_id is None else page_id
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{name}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {re.sub(r'[\x00-\x20]', '%20', url or '')}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(sha1).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        fields[2:2] = [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{refers_to}>",
        ]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def gzip_member(data: bytes) -> bytes:
    """``data`` as gzip ending in a zero byte; from 16 MiB on an empty member is added for that."""
    c = zlib.compressobj(6, zlib.DEFLATED, 31)
    out = c.compress(data) + c.flush()
    return out if out[-1] == 0 else out + gzip_member(b"")


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.split(b":", 1) for line in head.split(b"\r\n")[1:] if b":" in line)
    return {k.strip().lower().decode("latin-1"): v.strip().decode("utf-8", "replace") for k, v in pairs}


def parse_record(data: bytes, at: int = 0) -> tuple[dict, int]:
    """The record at place ``at`` of ``data`` and where it ends; ValueError when any check fails."""
    if not VERSION.match(data, at):
        raise ValueError("no version line")
    head = data.find(b"\r\n\r\n", at)
    fields = _fields(data[at:head])
    if head < 0 or not fields.get("content-length", "").isdigit():
        raise ValueError("no content length")
    end = head + 4 + int(fields["content-length"])
    if data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("record is cut or its length is wrong")
    block = data[head + 4 : end]
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    digest = base64.b32decode(digest).hex() if digest else None
    kind, size = fields.get("warc-type"), len(payload)
    if kind == "revisit":
        size, payload = int(_fields(http).get("content-length") or 0), None
    elif kind == "response":
        found = hashlib.sha1(payload).hexdigest()
        if digest not in (None, found):
            raise ValueError("payload digest differs")
        digest = found
    number = lambda k: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(k, ""))) else None
    record = {
        "record_type": kind,
        "page_id": number("warc-record-id"),
        "refers_to": number("warc-refers-to"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }
    return record, end + 4


def _member(data: memoryview, start: int) -> tuple[bytes, int]:
    """Content and end of the gzip member at ``start``, fed in chunks so that the rest is never copied."""
    d, out, at = zlib.decompressobj(31), [], start
    while not d.eof:
        if at >= len(data):
            raise ValueError("member is cut")
        out.append(d.decompress(data[at : at + CHUNK]))
        at += CHUNK
    return b"".join(out), min(at, len(data)) - len(d.unused_data)


def _records(data: bytes) -> Iterator[tuple[int, int, dict | None]]:
    """(start, end, record) through the content of a gzip member; what cannot be read between records has None."""
    at, gap = 0, None
    while at < len(data):
        try:
            record, end = parse_record(data, at)
        except ValueError:
            gap = at if gap is None else gap
            following = VERSION.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield gap, at, None
            gap = None
        yield at, end, record
        at = end
    if gap is not None:
        yield gap, at, None


def read_records(data: bytes) -> Iterator[tuple[int, int, dict | None]]:
    """(start, length, record) through one archive; a gap between valid records has None.

    Records that share a gzip member have its place and length.  So has a gap
    inside a member that also holds valid records.
    """
    view, at, gap = memoryview(data), 0, None
    while at < len(data):
        try:
            if data[at : at + 3] == b"\x1f\x8b\x08":
                content, end = _member(view, at)
                records = [record for _, _, record in _records(content)]
                if content and not any(records):
                    raise ValueError("no record in this member")
            else:
                record, end = parse_record(data, at)
                records = [record]
        except (ValueError, zlib.error):
            gap = at if gap is None else gap
            following = START.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield gap, at - gap, None
            gap = None
        for record in records:
            yield at, end - at, record
        at = end
    if gap is not None:
        yield gap, len(data) - gap, None


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url: str = "url", html: str = "html", min_revisit: int = 1000
) -> None:
    """Write a record per row of ``pages`` below ``folder``.

    Of rows with equal payloads of at least ``min_revisit`` bytes the one with
    the largest id is stored and the others refer to it.  A null payload is an
    empty one.  Rows that repeat the largest id are all stored.
    """
    rows = pages.select(
        pages[id_col].cast("long").alias("page_id"),
        pages[url].cast("string").alias("url"),
        F.encode(F.coalesce(pages[html], F.lit("")), "UTF-8").alias("payload"),
    ).withColumn("content", F.when(F.octet_length("payload") >= min_revisit, F.sha2("payload", 256)))
    shared = rows.where("content IS NOT NULL").groupBy("content").agg(
        F.max("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies")
    )
    rows = rows.join(shared.where("copies > 1").drop("copies"), "content", "left").select(
        "page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")).alias("refers_to")
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        whole = lambda x: None if pd.isna(x) else int(x)
        for batch in batches:
            for i in range(0, len(batch), 200):
                part = batch[i : i + 200]
                yield pd.DataFrame(
                    {
                        "member": [
                            gzip_member(warc_record(whole(p), u, b, hashlib.sha1(b).digest(), whole(r), date))[:-1]
                            for p, u, b, r in zip(part["page_id"], part["url"], part["payload"], part["refers_to"])
                        ]
                    }
                )

    written = rows.mapInPandas(members, "member binary").select(F.col("member").cast("string"))
    written.write.option("lineSep", "\x00").text(folder)


def read_archives(spark: SparkSession, folder: str, with_payload: bool = False) -> DataFrame:
    """One row per record or gap of the archives below ``folder``.

    ``status`` is ``record`` or ``gap``; ``start`` and ``length`` are bytes in
    the archive.  Size and digest are those of the full payload, also for a
    revisit.  A task holds the archives of one input partition, so they should
    stay well below the memory of an executor.
    """
    names = [c.split()[0] for c in RECORD_COLUMNS.split(", ")]

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = []
                for start, length, record in read_records(content):
                    found = {"archive": path, "start": start, "length": length, "status": "record" if record else "gap"}
                    rows.append(found | (record or {}) | ({} if with_payload else {"payload": None}))
                    if len(rows) == 200:
                        yield pd.DataFrame(rows, columns=names).astype(object)
                        rows = []
                if rows:
                    yield pd.DataFrame(rows, columns=names).astype(object)

    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("path", "content")
    return files.mapInPandas(records, RECORD_COLUMNS)
