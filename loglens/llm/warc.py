"""Web archives (WARC 1.1) written and read in parallel, with payloads as tables of chunks.

A page can be larger than a task should hold. Payloads are therefore written and read
piece by piece, and the reader returns one row per chunk: record, chunk number, place,
bytes, and the SHA-1 of everything up to there. The last chunk of a record thus has the
digest and length of its whole payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import time
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20
ARCHIVE_BYTES = 1 << 30  # a new file begins after this many bytes
RECORD = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# how Spark and pyarrow name the same storage
SCHEMES = {"s3a://": "s3://", "s3n://": "s3://", "dbfs:/": "/dbfs/"}
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
CHUNK_SCHEMA = (
    "record_id string, record_type string, refers_to string, target_uri string, declared_digest string, "
    "chunk_no long, start long, data binary, digest string, is_last boolean"
)


def base32_sha1(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the place there."""
    for theirs, ours in SCHEMES.items():
        if path.startswith(theirs):
            path = ours + path.removeprefix(theirs).lstrip("/")
    return fs.FileSystem.from_uri(path)


class ArchiveWriter:
    """Writes records to one file, each as a gzip member of its own."""

    def __init__(self, folder: str):
        self.system, root = storage(folder)
        self.system.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        self.path, self.size = f"{folder}/{name}", 0
        self.out = self.system.open_output_stream(f"{root}/{name}", compression=None)

    def add(self, headers: dict[str, str | None], head: bytes, payload: bytes | memoryview) -> None:
        fields = headers | {"Content-Length": str(len(head) + len(payload))}
        lines = [f"{k}: {v}" for k, v in fields.items() if v is not None]
        squeeze = zlib.compressobj(1, wbits=31)
        self._put(squeeze.compress("\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + head))
        for at in range(0, len(payload), CHUNK_BYTES):
            self._put(squeeze.compress(payload[at : at + CHUNK_BYTES]))
        self._put(squeeze.compress(b"\r\n\r\n") + squeeze.flush())

    def _put(self, data: bytes) -> None:
        self.out.write(data)
        self.size += len(data)


def one_line(text: str | None) -> str | None:
    """A header value; line breaks and spaces in it are percent-encoded."""
    return text and text.replace("\r", "%0D").replace("\n", "%0A").replace(" ", "%20")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id, url, html``) below ``folder`` and
    return the list of files, ``path`` and ``records``.

    Of rows with the same payload of at least ``least_bytes`` bytes, the one with the
    smallest id becomes a response; the others only refer to it. Null html is an empty
    payload; other columns are left out. Repeated rows become one record each, of the same
    kind. Tasks that are repeated write new files, and the list, itself stored below
    ``folder``, names those that count.
    """
    html = F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").alias("url"), html.alias("html"))
    rows = rows.withColumn("sha1", F.sha1("html"))
    first = rows.groupBy(F.col("sha1").alias("same")).agg(F.min("page_id").alias("first_id"))
    # payloads go by page, so a page that the web repeats a million times does not meet in one task
    origins = rows.select("page_id", "sha1").distinct().join(first, F.col("sha1") == F.col("same")).select(
        F.col("page_id").alias("_page"), F.col("sha1").alias("_sha1"), "first_id"
    )
    same_row = F.col("page_id").eqNullSafe(F.col("_page")) & (F.col("sha1") == F.col("_sha1"))
    marked = rows.join(origins, same_row).select(
        "page_id", "url", "html", "sha1", F.when(F.octet_length("html") >= least_bytes, F.col("first_id")).alias("first_id")
    )
    date = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, count = None, 0
        for batch in batches:
            for page, url, payload, sha1, first_id in zip(
                batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2),
                batch.column(3).to_pylist(), batch.column(4).to_pylist(), strict=True,
            ):
                if writer is None:
                    writer, count = ArchiveWriter(f"{folder}/archives"), 0
                revisit = first_id is not None and first_id != page
                headers = {
                    "WARC-Type": "revisit" if revisit else "response",
                    "WARC-Record-ID": f"<{RECORD}{'' if page is None else page}>",
                    "WARC-Date": date,
                    "WARC-Target-URI": one_line(url),
                    "WARC-Payload-Digest": f"sha1:{base32_sha1(bytes.fromhex(sha1))}",
                    "WARC-Refers-To": f"<{RECORD}{first_id}>" if revisit else None,
                    "WARC-Profile": REVISIT_PROFILE if revisit else None,
                    "Content-Type": "application/http; msgtype=response",
                }
                writer.add(headers, HTTP_HEAD, b"" if revisit else memoryview(payload.as_buffer()))
                count += 1
                if writer.size >= ARCHIVE_BYTES:
                    writer.out.close()
                    yield pa.RecordBatch.from_pydict({"path": [writer.path], "records": [count]})
                    writer = None
        if writer is not None:
            writer.out.close()
            yield pa.RecordBatch.from_pydict({"path": [writer.path], "records": [count]})

    marked.mapInArrow(write, "path string, records long").write.parquet(f"{folder}/files")
    return pages.sparkSession.read.schema("path string, records long").parquet(f"{folder}/files")


def read_records(stream: io.BufferedIOBase) -> Iterator[tuple]:
    """Rows of ``CHUNK_SCHEMA`` for the records of one archive."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        left = int(fields["content-length"])
        while left:  # the HTTP head comes before the payload
            line = stream.readline()
            left -= len(line)
            if not line.strip():
                break
        about = (
            fields["warc-record-id"].strip("<>"),
            fields["warc-type"],
            fields.get("warc-refers-to", "").strip("<>") or None,
            fields.get("warc-target-uri"),
            fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        )
        digest, number, start = hashlib.sha1(), 0, 0
        while True:
            data = stream.read(min(left, CHUNK_BYTES))
            digest.update(data)
            left -= len(data)
            yield (*about, number, start, data, base32_sha1(digest.digest()), not left)
            number, start = number + 1, start + len(data)
            if not left:
                break


def read_archives(files: DataFrame) -> DataFrame:
    """The chunks of all records in the archives that ``files`` lists by ``path``. A record
    without payload, such as a revisit, has one empty chunk."""
    names = [part.strip().split(" ")[0] for part in CHUNK_SCHEMA.split(",")]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string()] * 5 + [pa.int64(), pa.int64(), pa.binary(), pa.string(), pa.bool_()]
        return pa.RecordBatch.from_arrays(
            [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names=names
        )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, place = storage(path)
                rows, held = [], 0
                with system.open_input_stream(place, compression=None) as raw:
                    for row in read_records(io.BufferedReader(gzip.GzipFile(fileobj=raw, mode="rb"), 1 << 17)):
                        rows.append(row)
                        held += len(row[7]) + 200
                        if held >= 4 * CHUNK_BYTES:
                            yield table(rows)
                            rows, held = [], 0
                if rows:
                    yield table(rows)

    spread = max(1, files.count())
    return files.select("path").repartition(spread, "path").mapInArrow(read, CHUNK_SCHEMA)


def archive_index(chunks: DataFrame) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` per record, from
    what the archives hold: revisits have the length of the payload they refer to."""

    def page(column: str):
        return F.regexp_extract(column, r"(-?\d+)$", 1).try_cast("long")

    last = chunks.where("is_last").select(
        page("record_id").alias("page_id"),
        (F.col("start") + F.octet_length("data")).alias("payload_bytes"),
        F.when(F.col("record_type") == "revisit", F.col("declared_digest")).otherwise(F.col("digest")).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )
    return last


def archived_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Archive all pages, then report per row of ``pages`` what reading the archives back
    gives."""
    spark: SparkSession = pages.sparkSession
    archive_index(read_archives(write_archives(pages, folder))).write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    responses = (
        index.where("record_type = 'response'").groupBy(F.col("page_id").alias("origin"), F.col("payload_digest").alias("same"))
        .agg(F.first("payload_bytes").alias("origin_bytes"))
    )
    revisits = index.where("record_type = 'revisit'").join(
        responses, (F.col("refers_to") == F.col("origin")) & (F.col("payload_digest") == F.col("same")), "left"
    )
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return index.where("record_type = 'response'").select(*columns).unionByName(
        revisits.drop("payload_bytes").withColumnRenamed("origin_bytes", "payload_bytes").select(*columns)
    )
