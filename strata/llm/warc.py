"""Web pages as WARC archives, written and read in bounded chunks.

A record is a run of chunk rows that carry its identifier and a number, so a
payload of any size passes in pieces.  In the archives, each chunk is a
segment: the record itself and then its ``continuation`` records.  Equal
payloads are stored once; later records revisit the first.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import bound_batches, written

#: Bytes of a record's content in one segment.
CHUNK_BYTES = 1 << 20

_END = b"\r\n\r\n"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + _END
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNKS = (
    "record_id string, chunk_number int, is_last boolean, record_type string, refers_to string, target_uri string, "
    "payload binary, payload_bytes long, payload_digest string"
)


def base32_digest(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def find_revisits(pages: DataFrame, id_col: str = "page_id", payload_col: str = "html", min_bytes: int = 0) -> DataFrame:
    """``_id`` and ``_digest`` of the pages whose payload an earlier one has too, and that page as ``_first``.

    The earliest is the smallest id.  Payloads of fewer than ``min_bytes`` are never matched.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    digests = pages.select(F.col(id_col).alias("_id"), F.sha1(payload).alias("_digest"), F.octet_length(payload).alias("size"))
    digests = written(digests.where((F.col("size") >= min_bytes) & F.col("_id").isNotNull()).drop("size").distinct(), "payload-digests")
    firsts = digests.groupBy("_digest").agg(F.min("_id").alias("_first"), F.count("*").alias("pages")).where("pages > 1")
    return digests.join(firsts.drop("pages"), "_digest").where("_id <> _first")


def _segments(batches: Iterator[pa.RecordBatch], date: str, chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    def record(fields: dict[str, object], block: bytes) -> bytes:
        fields["Content-Length"] = len(block)
        lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items() if v is not None)]
        return "\r\n".join(lines).encode() + _END + block

    def records(page: dict) -> Iterator[bytes]:
        name = f"<urn:page:{page['id']}>"
        payload = (page["payload"] or "").encode()
        fields = {
            "WARC-Type": "revisit" if page["first"] is not None else "response",
            "WARC-Record-ID": name,
            "WARC-Date": date,
            "WARC-Target-URI": None if page["uri"] is None else quote(page["uri"], safe=":/?#[]@!$&'()*+,;=%~"),
            "WARC-Payload-Digest": f"sha1:{base32_digest(hashlib.sha1(payload).digest())}",
            "Content-Type": "application/http; msgtype=response",
        }
        if page["first"] is not None:
            told = {"WARC-Profile": _PROFILE, "WARC-Refers-To": f"<urn:page:{page['first']}>", "X-Payload-Length": len(payload)}
            yield record(fields | told, _HTTP)
            return
        size, number = len(_HTTP) + len(payload), 1
        cuts = range(max(1, chunk_bytes - len(_HTTP)), len(payload), chunk_bytes)
        first = _HTTP + payload[: cuts[0] if cuts else None]
        yield record(fields | ({"WARC-Segment-Number": 1} if cuts else {}), first)
        for number, at in enumerate(cuts, 2):
            told = {"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:page:{page['id']}:{number}>", "WARC-Date": date}
            told |= {"WARC-Segment-Origin-ID": name, "WARC-Segment-Number": number}
            told |= {"WARC-Segment-Total-Length": size} if at == cuts[-1] else {}
            yield record(told, payload[at : at + chunk_bytes])

    for batch in batches:
        for at in range(batch.num_rows):
            for data in records(batch.slice(at, 1).to_pylist()[0]):
                yield pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["value"])


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    uri_col: str = "url",
    payload_col: str = "html",
    min_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
    date: dt.datetime | None = None,
) -> None:
    """Write a WARC record for each row into gzipped archives below ``path``, which must not exist.

    The payload is the text in UTF-8; a null one is empty.  Of records with
    equal payloads of at least ``min_bytes``, that with the smallest id is a
    ``response`` and the others are ``revisit`` records without content.  Rows
    without an id are always responses.  ``date`` is when the pages were
    fetched; by default, now.
    """
    bound_batches()
    stamp = (date or dt.datetime.now(dt.UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(uri_col).alias("uri"), F.col(payload_col).alias("payload"), F.sha1(payload).alias("digest"))
    revisits = find_revisits(pages, id_col, payload_col, min_bytes)
    same = (F.col("id") == F.col("_id")) & (F.col("digest") == F.col("_digest"))
    rows = rows.join(revisits, same, "left").select("id", "uri", "payload", F.col("_first").alias("first"))
    records = rows.mapInArrow(lambda batches: _segments(batches, stamp, chunk_bytes), "value binary")
    lines = records.select(F.col("value").cast("string"))
    lines.write.option("lineSep", _END.decode()).option("maxRecordsPerFile", 0).text(path, compression="gzip")


class _Reader:
    """Turns the pieces of an archive, cut at blank lines, into chunk rows; holds one piece at a time."""

    def __init__(self) -> None:
        self.fields: dict[str, str] | None = None
        self.left = 0
        self.rest = b""

    def feed(self, piece: bytes) -> Iterator[tuple]:
        data = self.rest + piece + _END
        self.rest = b""
        while data:
            if self.fields is None:
                data = data.lstrip(b"\r\n")  # the last piece of a file may have had no blank line behind it
                end = data.find(_END)
                if end < 0:
                    self.rest = data
                    return
                head, data = data[:end].decode().split("\r\n"), data[end + len(_END) :]
                if not head[0].startswith("WARC/"):
                    raise ValueError(f"expected a WARC record, found {head[0][:80]!r}")
                self.fields = {k.lower(): v for k, _, v in (line.partition(": ") for line in head[1:])}
                self.left = int(self.fields["content-length"]) + len(_END)
                self.begin()
            taken, data = data[: self.left], data[self.left :]
            yield from self.content(taken[: max(0, self.left - len(_END))])
            self.left -= len(taken)
            if self.left == 0:
                yield from self.end()
                self.fields = None

    def begin(self) -> None:
        if self.fields["warc-type"] != "continuation":
            self.record, self.number, self.size, self.sha, self.http = self.fields, 0, 0, hashlib.sha1(), b""
        self.total = self.fields.get("warc-segment-total-length")

    def content(self, data: bytes) -> Iterator[tuple]:
        if self.http is not None:
            self.http += data
            end = self.http.find(_END)
            if end < 0:
                return
            data, self.http = self.http[end + len(_END) :], None
        if data:
            self.size += len(data)
            self.sha.update(data)
            yield self.row(data, False)

    def end(self) -> Iterator[tuple]:
        if "warc-segment-number" not in self.fields or self.total is not None:
            yield self.row(b"", True)

    def row(self, data: bytes, last: bool) -> tuple:
        self.number += 1
        record = self.record
        revisit = record["warc-type"] == "revisit"
        digest = record["warc-payload-digest"].removeprefix("sha1:") if revisit else base32_digest(self.sha.copy().digest())
        size = int(record["x-payload-length"]) if revisit else self.size
        name, first = record["warc-record-id"], record.get("warc-refers-to")
        return name, self.number, last, record["warc-type"], first, record.get("warc-target-uri"), data, size, digest


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives below ``path`` as rows of ``record_id`` and ``chunk_number``.

    ``payload`` is the chunk's part of the payload.  ``payload_bytes`` and
    ``payload_digest`` (base32 SHA-1) cover it and all chunks before; a
    record's last row has ``is_last`` and covers all of it.  Revisits have no
    payload; theirs are the size and digest of the record they refer to.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, names = _Reader(), [c.split()[0] for c in _CHUNKS.split(", ")]
        kinds = [pa.string(), pa.int32(), pa.bool_(), *[pa.string()] * 3, pa.binary(), pa.int64(), pa.string()]
        for batch in batches:
            for piece in batch.column(0):
                if rows := list(reader.feed(piece.as_py())):
                    columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, names)

    pieces = spark.read.option("lineSep", _END.decode()).text(path)
    return pieces.select(F.col("value").cast("binary")).mapInArrow(parse, _CHUNKS)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record below ``path``, with the size and digest of its whole payload but not the payload."""
    return read_chunks(spark, path).where("is_last").drop("chunk_number", "is_last", "payload")


def page_of(record_id: Column) -> Column:
    """The page's id, as text, in a record's identifier."""
    return F.regexp_extract(record_id, "^<urn:page:(.*)>$", 1)
