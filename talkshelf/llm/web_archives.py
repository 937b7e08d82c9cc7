"""Web pages written to WARC archives and read back as a table of chunks.

Archives are written by Spark's text writer: a WARC record ends with two line
ends, so they are the line separator, and records reach any storage that Spark
writes to, compressed and committed like other output. A page whose payload
equals that of an earlier page is a revisit record without payload. A payload
above the segment size is written as a first record and continuations.

Reading streams through the archives the same way. A reader follows the declared
lengths, updates the digest with every piece, and returns a long payload as
several rows with record identifier and chunk number, so no task holds more than
a chunk of it.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkshelf.llm.storage import saved

END = "\r\n\r\n"
_BREAKS = re.compile(r"[\x00-\x20\x7f]")


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _segments(payload: bytes, size: int) -> list[bytes]:
    """Pieces of about ``size`` bytes that end between characters."""
    out, start = [], 0
    while len(payload) - start > size:
        stop = start + size
        while stop > start + 1 and payload[stop] & 0xC0 == 0x80:
            stop -= 1
        out.append(payload[start:stop])
        start = stop
    return [*out, payload[start:]]


def page_records(page_id: str | None, url: str | None, html: str | None, response: str | None, segment_bytes: int, date: str) -> list[str]:
    """The records of one page, without their final line ends. ``response``: the page that a revisit refers to."""
    payload = (html or "").encode()
    name = f"<urn:page:{quote(page_id, safe='')}>" if page_id is not None else "<urn:page>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}{END}"
    parts = [b""] if response is not None else _segments(payload, segment_bytes)
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if response is None else 'revisit'}", f"WARC-Record-ID: {name}", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{_base32(hashlib.sha1(payload).digest())}", "Content-Type: application/http; msgtype=response",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + _BREAKS.sub(lambda m: quote(m[0]), url))
    if response is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{quote(response, safe='')}>"]
    if len(parts) > 1:
        head.append("WARC-Segment-Number: 1")
    head.append(f"Content-Length: {len(http) + len(parts[0])}")
    records = ["\r\n".join(head) + END + http + parts[0].decode()]
    for number, part in enumerate(parts[1:], 2):
        head = [
            "WARC/1.1", "WARC-Type: continuation", f"WARC-Record-ID: {name[:-1]}:{number}>", f"WARC-Date: {date}",
            f"WARC-Segment-Origin-ID: {name}", f"WARC-Segment-Number: {number}",
        ]
        if number == len(parts):
            head.append(f"WARC-Segment-Total-Length: {len(http) + len(payload)}")
        records.append("\r\n".join([*head, f"Content-Length: {len(part)}"]) + END + part.decode())
    return records


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, segment_bytes: int = 16 << 20, captured: datetime | None = None) -> None:
    """Write a WARC record for every row of ``pages`` (page_id, url, html, any others) to gzip archives in a new folder.

    The payload is the html; null counts as empty. Of pages with equal payloads
    of at least ``least_bytes`` bytes, that with the smallest page_id is the
    response and the others revisit it. A page without page_id is a response.
    ``captured`` is the date of all records, by default the time of the call.
    """
    date = (captured or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    digest = F.sha1(F.encode(F.coalesce("html", F.lit("")), "UTF-8"))
    repeated = saved(
        pages.filter(F.coalesce(F.octet_length("html"), F.lit(0)) >= least_bytes).select(digest.alias("digest"), "page_id")
        .groupBy("digest").agg(F.min("page_id").alias("response"), F.max("page_id").alias("last"))
        .filter("response != last").select("digest", "response"),
        "repeated-pages",
    )
    known = pages.select("page_id", "url", "html", digest.alias("digest")).join(repeated, "digest", "left").select(
        F.col("page_id").cast("string"), "url", "html", F.when(F.col("page_id") != F.col("response"), F.col("response").cast("string")).alias("response")
    )

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                rows = zip(*(c.to_pylist() for c in batch.slice(first, 200).columns))
                found = [r for row in rows for r in page_records(*row, segment_bytes, date)]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], names=["value"])

    known.mapInArrow(records, "value string").write.option("lineSep", END).option("compression", "gzip").text(path)


class ArchiveReader:
    """Follows the records of one archive through its pieces between double line ends."""

    def __init__(self, chunk_bytes: int):
        self._chunk_bytes = chunk_bytes
        self._left = 0  # bytes of the current record's block that are still to come
        self._http = False  # whether the block starts with HTTP headers
        self._page: dict = {}

    @staticmethod
    def _fields(head: str) -> dict[str, str]:
        return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head.split("\r\n")[1:])}

    @staticmethod
    def _name(uri: str | None) -> str | None:
        return unquote(uri[len("<urn:page:") : -1]) if uri and uri.startswith("<urn:page:") else None

    def read(self, piece: str) -> Iterator[dict]:
        """The chunks that end in this piece."""
        if self._left == 0:
            head = piece.lstrip("\r\n")
            if head:
                fields = self._fields(head)
                self._left = int(fields["content-length"])
                self._http = fields["warc-type"] != "continuation"
                if self._http:
                    self._page = {
                        "page_id": self._name(fields["warc-record-id"]), "record_type": fields["warc-type"], "refers_to": self._name(fields.get("warc-refers-to")),
                        "declared": fields["warc-payload-digest"].removeprefix("sha1:"), "sha1": hashlib.sha1(), "chunk": 0, "seen": 0, "held": [], "held_bytes": 0,
                    }
            return
        data, page = (piece + END).encode()[: self._left], self._page
        self._left -= len(data)
        if self._http:
            self._http = False
            page["total"], data = int(self._fields(piece)["content-length"]), b""
        start = 0
        while True:
            part = data[start : start + self._chunk_bytes - page["held_bytes"]]
            start += len(part)
            page["sha1"].update(part)
            page["seen"] += len(part)
            page["held"].append(part)
            page["held_bytes"] += len(part)
            last = page["record_type"] == "revisit" or page["seen"] == page["total"]
            if last or page["held_bytes"] == self._chunk_bytes:
                yield {
                    **{k: page[k] for k in ("page_id", "record_type", "refers_to", "chunk")}, "payload": b"".join(page["held"]), "last": last, "payload_bytes": page["total"],
                    "payload_digest": page["declared"] if page["record_type"] == "revisit" else _base32(page["sha1"].digest()), "declared_digest": page["declared"],
                }
                page.update(chunk=page["chunk"] + 1, held=[], held_bytes=0)
            if start == len(data):
                return


CHUNK_SCHEMA = (
    "page_id string, record_type string, refers_to string, chunk long, payload binary, last boolean, payload_bytes long, "
    "payload_digest string, declared_digest string"
)


def read_archives(spark: SparkSession, path: str, chunk_bytes: int = 1 << 20) -> DataFrame:
    """The pages of archives that :func:`write_archives` wrote, in chunks of at most ``chunk_bytes`` of their payload.

    A row has page_id, record_type, refers_to, the chunk's number and its part of
    the payload. ``payload_digest`` is the SHA-1 in base32 of the payload up to
    the chunk's end, so in the row marked ``last`` it covers all; that row exists
    for every page. Revisits have no payload, but its full length and digest.
    """

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, reader = None, ArchiveReader(chunk_bytes)
        kinds = pa.schema([
            ("page_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("chunk", pa.int64()), ("payload", pa.binary()),
            ("last", pa.bool_()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("declared_digest", pa.string()),
        ])
        for batch in batches:
            found, size = [], 0
            for file, piece in zip(batch.column(0), batch.column(1)):
                if (file := file.as_py()) != archive:
                    archive, reader = file, ArchiveReader(chunk_bytes)
                for row in reader.read(piece.as_py()):
                    found.append(row)
                    size += len(row["payload"])
                if size > 16 << 20:
                    yield pa.RecordBatch.from_pylist(found, kinds)
                    found, size = [], 0
            yield pa.RecordBatch.from_pylist(found, kinds)

    pieces = spark.read.option("lineSep", END).text(path).select("_metadata.file_path", "value")
    return pieces.mapInArrow(chunks, CHUNK_SCHEMA)
