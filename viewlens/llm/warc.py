"""WARC archives from a table of pages, and a chunked record table from archives.

Writing: of pages with equal payloads, the one with the largest id becomes a
``response`` record with the payload; the others become ``revisit`` records
that refer to it. Each task writes one archive of gzip members, one for
each record, and only archives of tasks that succeeded are listed.

Reading: each record becomes rows of (record id, chunk number), with at most
``chunk_bytes`` of payload in each. Every row carries the length and the SHA-1 of
the payload up to its end, so the last row has those of the whole payload and no
record is ever held as a whole.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.session import scratch_path

CHUNK_BYTES = 1 << 20
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def _digest(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def _record(kind: str, headers: dict[str, str], http: bytes, payload: memoryview, out: io.RawIOBase) -> None:
    """One gzip member with the record; the payload is passed on in pieces."""
    head = {"WARC-Type": kind, **headers, "Content-Type": "application/http;msgtype=response", "Content-Length": str(len(http) + len(payload))}
    with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=1, mtime=0) as member:
        member.write(b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + http)
        for start in range(0, len(payload), CHUNK_BYTES):
            member.write(payload[start : start + CHUNK_BYTES])
        member.write(b"\r\n\r\n")


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Write a record for each row of ``pages`` to new archives in ``folder`` and list them.

    ``folder`` is a path or URI that all executors reach. Payloads under
    ``min_bytes`` are always ``response``. A null payload is written as an empty one.
    Rows that repeat the id of a response are responses too; a payload that only
    rows without an id have is a response in each. Returns (path, records).
    """
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), F.coalesce(F.encode(F.col(payload_col), "UTF-8"), F.lit(b"")).alias("payload")
    ).withColumn("sha1", F.unhex(F.sha1("payload")))
    first = rows.where(F.octet_length("payload") >= min_bytes).groupBy("sha1").agg(F.max("id").alias("first"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        path, count, out = f"{root}/pages-{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for id_, url, payload, sha1, first_id in zip(*batch.columns, strict=True):
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(path, compression=None)
                own, refers = id_.as_py(), first_id.as_py()
                data = memoryview(payload.as_buffer())
                headers = {"WARC-Record-ID": f"<urn:page:{'' if own is None else own}>", "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{_digest(sha1.as_py())}"}
                if url.as_py():
                    headers["WARC-Target-URI"] = "".join(url.as_py().split())
                if refers is None or refers == own:
                    _record("response", headers, HTTP, data, out)
                else:
                    headers |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": f"<urn:page:{refers}>", "X-Payload-Length": str(len(data))}
                    _record("revisit", headers, HTTP, data[:0], out)
                count += 1
        if out is not None:
            out.close()
            yield pa.record_batch({"path": [path], "records": pa.array([count], pa.int64())})

    joined = rows.join(first, "sha1", "left").select("id", "url", "payload", "sha1", F.when(F.octet_length("payload") >= min_bytes, F.col("first")).alias("first"))
    listed = joined.mapInArrow(write, "path string, records long")
    # A lost executor must not make the archives be written again after they were listed.
    return listed.checkpoint()


def _headers(stream) -> dict[str, str]:
    found = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _page(urn: str | None) -> int | None:
    own = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(own) if own else None


SCHEMA = "page_id long, chunk int, last boolean, record_type string, refers_to long, url string, data binary, payload_bytes long, payload_digest string"
_ROWS = pa.schema(
    [("page_id", pa.int64()), ("chunk", pa.int32()), ("last", pa.bool_()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()), ("data", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
)


def _chunks(stream, chunk_bytes: int) -> Iterator[tuple]:
    """Rows of each record of an archive, read forward only."""
    while line := stream.readline():
        if not line.strip():
            continue
        head = _headers(stream)
        left = int(head["content-length"])
        while left and (line := stream.readline()):
            left -= len(line)
            if not line.strip():
                break
        own = _page(head.get("warc-record-id")), head["warc-type"], _page(head.get("warc-refers-to")), head.get("warc-target-uri")
        if own[1] == "revisit":
            yield own[0], 0, True, *own[1:], b"", int(head["x-payload-length"]), head["warc-payload-digest"].removeprefix("sha1:")
            continue
        sha1, size, number = hashlib.sha1(), 0, 0
        while True:
            data = stream.read(min(left, chunk_bytes))
            left -= len(data)
            size += len(data)
            sha1.update(data)
            last = not left or not data
            yield own[0], number, last, *own[1:], data, size, _digest(sha1.digest())
            if last:
                break
            number += 1


def read_archives(archives: DataFrame, folder: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunked record table of the archives that ``archives`` lists by ``path``.

    A revisit has one row without data, with the length and digest of the payload it refers to.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with store.open_input_stream(path, compression=None) as raw, io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 16) as stream:
                    rows, size = [], 0
                    for row in _chunks(stream, chunk_bytes):
                        rows.append(row)
                        size += len(row[6]) + 100
                        if size > 4 * CHUNK_BYTES:
                            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _ROWS, strict=True)], schema=_ROWS)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _ROWS, strict=True)], schema=_ROWS)

    return archives.select("path").mapInArrow(read, SCHEMA)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's record after writing all pages to archives and reading those back."""
    archives = scratch_path(spark, "warc")
    listed = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), archives)
    return read_archives(listed, archives).where("last").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
