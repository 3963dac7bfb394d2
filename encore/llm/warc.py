"""Web archives: write pages as WARC records, and read chosen records back by an index.

Every record is a gzip member of its own, so it can be read alone. The index
holds each record's file, offset and length; a read sorts the wanted ranges of a
file and fetches those that lie close together in one piece.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.tables import written

GAP = 64 << 10  # unwanted bytes that are read along rather than starting another read
PIECE = 8 << 20  # bytes fetched at once, unless one record is longer
ARCHIVE = 256 << 20  # an archive is closed beyond so many bytes

_INDEX = "page_id long, url string, file string, offset long, length long, payload_digest string, record_type string"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _line(value: str) -> str:
    return " ".join(value.split())  # a header's value is one line


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record; with ``refers_to`` it is a revisit, which names that page and leaves its payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",  # pages carry no fetch time
        "WARC-Target-URI": _line(url or ""),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    block = http + (payload if refers_to is None else b"")
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + f"Content-Length: {len(block)}\r\n\r\n"
    return f"WARC/1.1\r\n{head}".encode() + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """A record's own fields, its HTTP fields, and the payload that it holds."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(x.split(": ", 1) for x in http.decode().split("\r\n")[1:]), payload


def _write(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        out, name, at = None, "", 0
        try:
            for batch in batches:
                rows = []
                for page in batch.to_pylist():
                    if out is None or at > ARCHIVE:
                        if out:
                            out.close()
                        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{path}/{name}", compression=None)
                    payload = (page["html"] or "").encode()
                    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
                    data = packer.compress(record(page["page_id"], page["url"], payload, page["refers_to"])) + packer.flush()
                    out.write(data)
                    rows.append((page["page_id"], page["url"], name, at, len(data), payload_digest(payload), "response" if page["refers_to"] is None else "revisit"))
                    at += len(data)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [()] * 7, (
                    pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()), strict=True)],
                    [x.split()[0] for x in _INDEX.split(", ")])
        finally:
            if out:
                out.close()

    return write


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write a record for each of ``pages`` (``page_id``, ``url``, ``html``) and return the index.

    Of pages with equal payloads of at least ``least_bytes`` the one with the
    least id is a response and the others revisit it. A null payload is empty.
    Pages without an id are left out. Rows that repeat an id share a response.
    Each task writes archives of its own names in ``folder``, which all
    executors must share; those of a failed attempt are never in the index.
    """
    pages = pages.where("page_id is not null").select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    html = F.coalesce("html", F.lit(""))
    digests = written(pages.where(F.octet_length(html) >= least_bytes).select("page_id", F.unhex(F.sha1(html)).alias("digest")), "warc")
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = digests.join(first, "digest").where("page_id > refers_to").select("page_id", "refers_to").distinct()
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    return written(pages.join(revisits, "page_id", "left").mapInArrow(_write(folder), _INDEX), "warc")


def _pieces(wanted: list[dict]) -> Iterator[list[dict]]:
    """Ranges in the order of their offsets, those that are read together in one list."""
    piece: list[dict] = []
    for row in sorted(wanted, key=lambda r: (r["file"], r["offset"])):
        if piece and (row["file"] != piece[0]["file"] or row["offset"] > piece[-1]["offset"] + piece[-1]["length"] + GAP
                      or row["offset"] + row["length"] > piece[0]["offset"] + PIECE):
            yield piece
            piece = []
        piece.append(row)
    if piece:
        yield piece


def _read(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        name, file = None, None
        for batch in batches:
            for piece in _pieces(batch.to_pylist()):
                if piece[0]["file"] != name:
                    if file:
                        file.close()
                    name = piece[0]["file"]
                    file = store.open_input_file(f"{path}/{name}")
                start = piece[0]["offset"]
                data = file.read_at(piece[-1]["offset"] + piece[-1]["length"] - start, start)
                rows = []
                for row in piece:
                    fields, http, payload = parse(zlib.decompress(data[row["offset"] - start :][: row["length"]], 31))
                    page, refers_to = (int(v.strip("<>").rpartition(":")[2]) if v else None for v in (fields["WARC-Record-ID"], fields.get("WARC-Refers-To")))
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if refers_to is None and digest != payload_digest(payload):
                        raise ValueError(f"the record of page {page} in {name} is damaged")
                    rows.append((page, fields["WARC-Target-URI"], int(http["Content-Length"]), digest, fields["WARC-Type"], refers_to, None if refers_to is not None else payload.decode()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (
                    pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()), strict=True)],
                    ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "html"])
        if file:
            file.close()

    return read


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index``, all or some rows of it, names.

    ``payload_bytes`` and ``payload_digest`` are of the full payload; ``html`` is
    null for revisits, whose payload is that of the page in ``refers_to``.
    """
    return index.select("file", "offset", "length").repartition("file", F.floor(F.col("offset") / PIECE)).sortWithinPartitions("file", "offset").mapInArrow(
        _read(folder), "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, html string")
