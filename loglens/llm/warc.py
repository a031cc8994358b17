"""Web archives (WARC 1.1): writing with an index, and reading selected records through it.

Every task writes the pages it holds into one archive file and returns the index of its records:
file, offset, length, URL and digest. Only files of finished tasks are in the index, so a repeated
task leaves nothing that a reader could find. Of pages with equal payloads, one is stored as a response;
the others are revisit records that refer to it. To read, select rows of the index: their byte ranges
are sorted, and ranges that lie close together are read at once.

Archives lie in any folder that both Spark and Arrow reach by the same address. A null page is an
empty one; a null URL is written as an empty one.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ranges closer than the gap are read together, as long as the whole stays below the limit.
GAP_BYTES, READ_BYTES = 64 << 10, 8 << 20
# Records of one file that start within as many bytes are read by one task.
TASK_BYTES = 64 << 20
OUT_BYTES = 8 << 20
ID = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()),
                   ("page_id", pa.int64()), ("url", pa.string()), ("digest", pa.string()),
                   ("record_type", pa.string())])
INDEX_COLUMNS = "file string, offset long, length long, page_id long, url string, digest string, record_type string"
RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                    ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("payload", pa.binary())])
RECORD_COLUMNS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                  "payload_digest string, payload binary")


def opened(address: str) -> tuple[FileSystem, str]:
    """The file system of an address, and the path in it."""
    return FileSystem.from_uri(re.sub(r"^file:/+", "file:///", address))


def header(first: str, fields: dict[str, object]) -> bytes:
    """A header block; control characters in values are percent-encoded, so they can't add lines."""
    clean = lambda value: re.sub(r"[\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", str(value))
    return "\r\n".join([first, *(f"{k}: {clean(v)}" for k, v in fields.items()), "", ""]).encode()


def record(page_id: int | None, url: str, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member. Revisits keep the HTTP header, with the full payload's length."""
    block = header("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    fields = {"WARC-Type": "response", "WARC-Record-ID": f"<{ID}{'' if page_id is None else page_id}>",
              "WARC-Date": date, "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha1:{digest}",
              "Content-Type": "application/http;msgtype=response"}
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Type": "revisit", "WARC-Refers-To": f"<{ID}{refers_to}>", "WARC-Profile": PROFILE}
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    start = header("WARC/1.1", fields | {"Content-Length": len(block)})
    return packer.compress(start + block + b"\r\n\r\n") + packer.flush()


def parsed(data: bytes) -> dict[str, object]:
    """The contents of one record; raises ``ValueError`` if a payload doesn't have its digest."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"\r\nContent-Length: (\d+)", http)[1])
    number = lambda name: int(fields[name][len(ID) + 1:-1]) if fields.get(name, "")[len(ID) + 1:-1] else None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response":
        found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if found != digest or len(payload) != size:
            raise ValueError(f"the payload of {fields['WARC-Record-ID']} doesn't match its digest {digest}")
    return {"page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"),
            "payload_bytes": size, "payload_digest": digest, "payload": payload}


def write(pages: DataFrame, folder: str, least_bytes: int = 0, id_column: str = "page_id",
          url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Archive pages in ``folder``, and return the index, which is stored there too.

    Of pages with equal payloads of at least ``least_bytes``, that with the largest id becomes the
    response. Rows that repeat this id are responses as well.
    """
    payload = F.coalesce(F.col(f"`{html_column}`"), F.lit("")).cast("binary")
    rows = pages.select(F.col(f"`{id_column}`").cast("long").alias("page_id"),
                        F.coalesce(F.col(f"`{url_column}`"), F.lit("")).alias("url"),
                        payload.alias("payload"), F.sha1(payload).alias("digest"))
    latest = (rows.where(F.length("payload") >= least_bytes)
              .groupBy("digest").agg(F.max("page_id").alias("latest"), F.count("*").alias("pages"))
              .where("pages > 1").drop("pages"))
    rows = rows.join(latest, "digest", "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("latest")), F.col("latest")))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, offset = None, 0
        for batch in batches:
            index = []
            for page_id, url, payload, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    name = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                    system, path = opened(name)
                    out = system.open_output_stream(path, compression=None)
                digest = base64.b32encode(bytes.fromhex(digest)).decode()
                data = record(page_id, url, payload, digest, refers_to, date)
                out.write(data)
                index.append((name, offset, len(data), page_id, url, digest,
                              "response" if refers_to is None else "revisit"))
                offset += len(data)
            yield pa.RecordBatch.from_pylist([dict(zip(INDEX.names, row)) for row in index], INDEX)
        if out is not None:
            out.close()

    system, path = opened(folder)
    system.create_dir(path)
    columns = ["page_id", "url", "payload", "digest", "refers_to"]
    rows.select(columns).mapInArrow(write_file, INDEX_COLUMNS).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def runs(places: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Sorted ``(file, offset, length)`` joined to reads: file, start, end, and the places in it."""
    now: tuple | None = None
    for file, offset, length in places:
        end = offset + length
        if now and now[0] == file and offset - now[2] <= GAP_BYTES and end - now[1] <= READ_BYTES:
            now[3].append((offset, end))
            now = (file, now[1], max(now[2], end), now[3])
        else:
            if now:
                yield now
            now = (file, offset, end, [(offset, end)])
    if now:
        yield now


def read(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records that the given rows of an index name. Revisits have an empty payload of their own."""
    sorted_index = (index.select("file", "offset", "length", F.floor(F.col("offset") / TASK_BYTES).alias("part"))
                    .repartition("file", "part").sortWithinPartitions("file", "offset"))

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source = None, None
        for batch in batches:
            found, size = [], 0
            for file, start, end, places in runs(list(zip(*(c.to_pylist() for c in batch.columns)))):
                if file != name:
                    system, path = opened(file)
                    name, source = file, system.open_input_file(path)
                data = source.read_at(end - start, start)
                for a, b in places:
                    row = parsed(data[a - start:b - start])
                    if not with_payload:
                        row["payload"] = None
                    size += len(row["payload"] or b"") + 200
                    found.append(row)
                    if size > OUT_BYTES:
                        yield pa.RecordBatch.from_pylist(found, RECORD)
                        found, size = [], 0
            yield pa.RecordBatch.from_pylist(found, RECORD)

    return sorted_index.select("file", "offset", "length").mapInArrow(read_ranges, RECORD_COLUMNS)
