"""Web archives of pages, written and read as tables of record chunks.

A payload is handled as rows of record and chunk number, never as a whole: each
chunk carries the digest and length of the payload up to its end. In the archive
a payload of several chunks becomes a record with continuation segments, as the
WARC format provides. Each record is a gzip member of its own, and the members are
written by Spark's text writer: an empty gzip member serves as the line separator.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promosight.llm.shared import broadcast_bounded
from promosight.session import materialize, work_path

_SEPARATOR = gzip.compress(b"", mtime=0)


def chunks(payload: memoryview, size: int) -> Iterator[tuple[int, memoryview, int, str]]:
    """Number, bytes, length so far and digest so far of each chunk; an empty payload is one empty chunk."""
    state = hashlib.sha1()
    for number, start in enumerate(range(0, max(len(payload), 1), size)):
        part = payload[start:start + size]
        state.update(part)
        yield number, part, start + len(part), base32(state)


def base32(state) -> str:
    return base64.b32encode(state.digest()).decode()


def _payload_digest() -> F.Column:
    return F.sha1(F.coalesce(F.col("html"), F.lit("")).cast("binary")).alias("hex")


def repeated_payloads(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``hex``, the SHA-1 of each payload of at least ``min_bytes`` that several pages have, and ``first``, the largest of their ids."""
    large = pages.where(F.coalesce(F.octet_length("html"), F.lit(0)) >= min_bytes)
    return (large.select(_payload_digest(), "page_id").groupBy("hex")
            .agg(F.max("page_id").alias("first"), F.min("page_id").alias("last")).where("first <> last").select("hex", "first"))


def write_archive(pages: DataFrame, path: str, min_bytes: int = 0, chunk: int = 1 << 20) -> None:
    """Write a response or revisit record for each row of ``page_id``, ``url`` and ``html``; a null payload is empty.

    Of pages with equal payloads of at least ``min_bytes`` the one with the largest id keeps its payload, and the
    others refer to it. The list of repeated payloads is stored first: a short one goes to all executors, so that no
    page is shuffled; a longer one is joined by two plain shuffles, of which adaptive execution splits a frequent payload's.
    """
    repeated = broadcast_bounded(materialize(repeated_payloads(pages, min_bytes)))
    rows = (pages.select("page_id", "url", "html", _payload_digest()).join(repeated, "hex", "left")
            .select("page_id", "url", "html", F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")).alias("refers_to")))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number, held, size = TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            for i in range(batch.num_rows):
                page, url, refers = (batch.column(c)[i].as_py() for c in (0, 1, 3))
                html = batch.column(2)[i]
                payload = memoryview(html.as_buffer() or b"") if html.is_valid else memoryview(b"")
                number += 1
                for member in _members(f"{task}-{number}", page, url, refers, payload, chunk):
                    held.append(member)
                    size += len(member)
                    if size >= chunk:
                        yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], names=["value"])
                        held, size = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], names=["value"])

    (rows.mapInArrow(records, "value binary").select(F.col("value").cast("string")).write
     .option("encoding", "ISO-8859-1").option("lineSep", _SEPARATOR.decode("latin-1")).text(path))


def _members(row: str, page, url, refers, payload: memoryview, size: int) -> Iterator[bytes]:
    """The compressed records of one page, made one by one: a payload's chunks, or a reference to another page's record.

    A record's id consists of page id, payload digest and chunk number, so that a reference to another page can be built from its id.
    """
    total, digest = len(payload), base32(hashlib.sha1(payload))

    def name(page_id, number: int) -> str:
        return f"<urn:page:{'' if page_id is None else page_id}:{digest}:{number}>"

    for number, part, _, so_far in chunks(payload, size) if refers is None else [(0, b"", 0, digest)]:
        kind = "revisit" if refers is not None else "continuation" if number else "response"
        head = {"WARC-Type": kind, "WARC-Record-ID": name(page, number), "WARC-Date": "1970-01-01T00:00:00Z",
                "WARC-Target-URI": " ".join(str(url or "").split()), "WARC-Payload-Digest": f"sha1:{digest}",
                "WARC-Block-Digest": f"sha1:{base32(hashlib.sha1(part))}", "Payload-Length": total, "Digest-So-Far": so_far,
                "Page-ID": "" if page is None else page, "Page-Row": row, "Chunk": number}
        if refers is not None:
            head |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                     "WARC-Refers-To": name(refers, 0), "Refers-To-Page": refers}
        else:
            head["Content-Type"] = "text/html; charset=utf-8"
        if refers is None and total > size:
            head |= {"WARC-Segment-Number": number + 1}
            if number:
                head |= {"WARC-Segment-Origin-ID": name(page, 0)}
        head["Content-Length"] = len(part)
        lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
        yield gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + bytes(part) + b"\r\n\r\n", 6, mtime=0)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive as chunk rows: ``record`` names the page's row, ``chunk`` the place in its payload.

    Spark splits the files at the separators between records, so a task holds a few chunks
    at a time, however large files and payloads are. ``digest_so_far`` covers the payload up to the chunk's end, and
    ``intact`` tells whether the chunk's bytes have the length and digest that its header names.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for member in batch.column(0):
                content = gzip.decompress(member.as_buffer())
                start = content.index(b"\r\n\r\n") + 4
                head = dict(line.split(": ", 1) for line in content[:start].decode().split("\r\n")[1:-2])
                part = memoryview(content)[start:-4]
                rows.append({"record": head["Page-Row"], "chunk": int(head["Chunk"]), "page_id": int(head["Page-ID"]) if head["Page-ID"] else None,
                             "type": head["WARC-Type"], "length": len(part), "payload_bytes": int(head["Payload-Length"]),
                             "payload_digest": head["WARC-Payload-Digest"][5:], "digest_so_far": head["Digest-So-Far"],
                             "refers_to": int(head["Refers-To-Page"]) if "Refers-To-Page" in head else None,
                             "intact": (int(head["Content-Length"]), head["WARC-Block-Digest"]) == (len(part), f"sha1:{base32(hashlib.sha1(part))}")})
            yield pa.RecordBatch.from_pylist(rows, schema=kinds)

    kinds = pa.schema([("record", pa.string()), ("chunk", pa.int32()), ("page_id", pa.int64()), ("type", pa.string()), ("length", pa.int64()),
                       ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("digest_so_far", pa.string()), ("refers_to", pa.int64()),
                       ("intact", pa.bool_())])
    schema = ("record string, chunk int, page_id long, type string, length long, payload_bytes long, payload_digest string, "
              "digest_so_far string, refers_to long, intact boolean")
    members = spark.read.option("encoding", "ISO-8859-1").option("lineSep", _SEPARATOR.decode("latin-1")).text(path)
    return members.select(F.col("value").cast("binary")).mapInArrow(parse, schema)


def archive_pages(pages: DataFrame, path: str | None = None, min_bytes: int = 0) -> DataFrame:
    """Write all pages to an archive, read it back and return one row per record.

    Without ``path`` the archive goes to a new folder below the shared checkpoint
    folder. A response whose bytes read back differ in number or digest raises an error.
    Rows with equal page ids are records of their own, and a page without an id gives a row without one.
    """
    spark = pages.sparkSession
    path = path or work_path(spark, "archive", fresh=True)
    write_archive(pages, path, min_bytes)
    found = read_archive(spark, path).groupBy("record").agg(
        F.first("page_id").alias("page_id"), F.first("payload_bytes").alias("payload_bytes"), F.first("payload_digest").alias("payload_digest"),
        F.when(F.first("refers_to").isNull(), "response").otherwise("revisit").alias("record_type"), F.first("refers_to").alias("refers_to"),
        (F.min("intact") & ((F.sum("length") == F.first("payload_bytes")) | F.first("refers_to").isNotNull())).alias("intact"))
    broken = F.raise_error(F.concat(F.lit("damaged record "), "record")).cast("long")
    return found.select(F.when(F.col("intact"), F.col("page_id")).otherwise(broken).alias("page_id"),
                        "payload_bytes", "payload_digest", "record_type", "refers_to")
