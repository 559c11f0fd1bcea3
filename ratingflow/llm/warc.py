"""Web pages as WARC records inside ZIP packages, and back.

A package holds two stored members: ``archive/data.warc.gz`` with the records
one after the other, each compressed by itself, and ``indexes/index.cdx`` with
one line per record: its offset and length.  The reader finds the members through the ZIP
directory, also the ZIP64 one, and reads each record by its range; nothing is
extracted.

Packages are written by Spark's text writer, one row per file, so they go to
any store that Spark reaches, and a lost task is simply repeated.  The writer
ends each file with a line feed, which the ZIP format allows as a comment.
"""

from __future__ import annotations

import base64
import gzip
import io
import struct
import zipfile
from collections.abc import Iterator
from hashlib import sha1
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.llm.batches import map_batches, slices
from ratingflow.operators import share_join
from ratingflow.session import stored

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
PACKAGE_BYTES = 16 << 20


def warc_record(page: str, url: str | None, payload: bytes, digest: bytes, refers_to: str | None) -> bytes:
    """A response record, or a revisit record without the payload if ``refers_to`` names another page."""
    response = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = response + (b"" if refers_to is not None else payload)
    head = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{page}>"),
            ("WARC-Date", "1970-01-01T00:00:00Z"),
            ("WARC-Target-URI", "".join(c if c.isprintable() else f"%{ord(c):02X}" for c in url or "about:blank"))]
    if refers_to is not None:
        head += [("WARC-Refers-To", f"<urn:page:{refers_to}>"),
                 ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head += [("WARC-Payload-Digest", "sha1:" + base64.b32encode(digest).decode()),
             ("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head).encode() + b"\r\n" + block + b"\r\n\r\n"


def package(records: list[bytes]) -> bytes:
    """A ZIP package of the records, without the line feed that ends the file."""
    out, offset, index = io.BytesIO(), 0, []
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as file:
        with file.open(zipfile.ZipInfo(DATA), "w", force_zip64=True) as data:
            for record in records:
                data.write(record)
                index.append(f"{offset} {len(record)}\n")
                offset += len(record)
        file.writestr(zipfile.ZipInfo(INDEX), "".join(index))
        file.comment = b"\n"
    return out.getvalue()[:-1]


def _range(file: BinaryIO, offset: int, length: int) -> bytes:
    file.seek(offset)
    data = file.read(length)
    if len(data) != length:
        raise ValueError("the package ends too early")
    return data


def stored_members(file: BinaryIO) -> dict[str, tuple[int, int]]:
    """Name, first byte and length of every stored member of a ZIP package."""
    size = file.seek(0, io.SEEK_END)
    tail = min(size, 65_557)  # the directory's end record and the longest comment
    end = _range(file, size - tail, tail)
    at = end.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("no ZIP directory")
    count, _, start = struct.unpack_from("<HII", end, at + 10)
    locator = size - tail + at - 20
    if locator >= 0 and (found := _range(file, locator, 20)).startswith(b"PK\x06\x07"):
        count, _, start = struct.unpack_from("<QQQ", _range(file, struct.unpack_from("<Q", found, 8)[0], 56), 32)
    members = {}
    for _ in range(count):
        head = _range(file, start, 46)
        if not head.startswith(b"PK\x01\x02"):
            raise ValueError("damaged ZIP directory")
        method, packed, whole, name_size, extra_size, comment_size, local = struct.unpack("<10xH8xIIHHH8xI", head)
        name, extra = _range(file, start + 46, name_size), _range(file, start + 46 + name_size, extra_size)
        while len(extra) >= 4:
            kind, length = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit numbers, only those that are full here, in this order
                numbers = iter(struct.unpack_from(f"<{length // 8}Q", extra, 4))
                whole, packed, local = (next(numbers) if n == 0xFFFFFFFF else n for n in (whole, packed, local))
            extra = extra[4 + length:]
        if method == 0:
            own_name, own_extra = struct.unpack("<HH", _range(file, local + 26, 4))
            members[name.decode()] = (local + 30 + own_name + own_extra, packed)
        start += 46 + name_size + extra_size + comment_size
    return members


def read_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """WARC header fields and block of every record that the index lists."""
    members = stored_members(file)
    data, length = members[DATA]
    for line in _range(file, *members[INDEX]).splitlines():
        offset, size = map(int, line.split())
        if offset + size > length:
            raise ValueError("a record ends behind its archive")
        head, _, rest = gzip.decompress(_range(file, data + offset, size)).partition(b"\r\n\r\n")
        fields = dict(f.split(": ", 1) for f in head.decode().split("\r\n")[1:])
        yield fields, rest[:int(fields["Content-Length"])]


def write_packages(pages: DataFrame, folder: str, id: str = "page_id", url: str = "url", html: str = "html",
                   least: int = 1000) -> None:
    """Write a record per page into packages in a new ``folder``.

    Of pages with equal payloads of at least ``least`` bytes, the one with the
    largest id is written in full and the others revisit it.  A null page has
    an empty payload.  A page without an id is written in full.  Rows that repeat
    an id with another payload are pages of their own.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(pages[id].alias("id"), pages[url].alias("url"), pages[html].alias("html")) \
        .withColumn("bytes", F.octet_length("html")).withColumn("digest", F.unhex(F.sha1(payload)))
    copies = stored(rows.filter((F.col("bytes") >= least) & F.col("id").isNotNull()).groupBy("digest").agg(
        F.count(F.lit(1)).alias("copies"), F.max("id").alias("latest")).filter("copies > 1"), "copies")
    repeated = share_join(rows.select("id", "digest"), copies, "digest", "copies", rows.count(), "inner") \
        .filter(F.col("id") < F.col("latest")).groupBy("id", "digest").agg(F.max("latest").alias("latest"))
    marked = rows.join(repeated, ["id", "digest"], "left").select("id", "url", "html", "digest", "latest")

    def pack(batches):
        records, size = [], 0
        for part in slices(batches, "html"):
            for row in part.to_pylist():
                payload = (row["html"] or "").encode()
                latest = None if row["latest"] is None or len(payload) < least else str(row["latest"])
                records.append(gzip.compress(warc_record(str(row["id"]), row["url"], payload, row["digest"], latest), 1, mtime=0))
                size += len(records[-1])
                if size >= PACKAGE_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([package(records)], pa.binary())], ["value"])
                    records, size = [], 0
        if records:
            yield pa.RecordBatch.from_arrays([pa.array([package(records)], pa.binary())], ["value"])

    map_batches(marked, pack, "value binary").select(F.col("value").cast("string").alias("value")).write \
        .option("maxRecordsPerFile", 1).text(folder)


def read_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Per record: ``page``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to``, ``url`` and ``payload`` (null for a revisit)."""
    files = spark.read.format("binaryFile").load(folder).filter("length > 0").select("content")

    def page_of(name: str | None) -> str | None:
        return name and name.removeprefix("<urn:page:").removesuffix(">")

    def run(batches):
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for fields, block in read_records(pa.BufferReader(content.as_buffer())):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    size = int(head.rpartition(b"Content-Length: ")[2])
                    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
                    full = fields["WARC-Type"] == "response"
                    if full and (len(payload) != size or sha1(payload).digest() != digest):
                        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
                    rows.append((page_of(fields["WARC-Record-ID"]), size, digest.hex(), fields["WARC-Type"],
                                 page_of(fields.get("WARC-Refers-To")), fields["WARC-Target-URI"],
                                 payload if full else None))
                    if len(rows) == 256:
                        yield batch_of(rows)
                        rows = []
                if rows:
                    yield batch_of(rows)

    names = ["page", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "payload"]
    kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(), pa.binary()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return map_batches(files, run, "page string, payload_bytes bigint, payload_digest string, record_type string, "
                                   "refers_to string, url string, payload binary")
