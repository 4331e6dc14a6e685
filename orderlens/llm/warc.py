"""Web archives: a Spark data source that writes and reads WARC 1.1 files.

Payloads are stored gzip-compressed as HTTP content, while all headers stay
plain.  A reader therefore takes a record's headers first and, by its
Content-Length, steps over every record that the query's filters turn away
without decoding its payload.
"""

from __future__ import annotations

import gzip
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

#: Column and WARC header of each field.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "payload_bytes": "X-Payload-Bytes",
}
SCHEMA = ", ".join(f"{c} {'long' if c == 'payload_bytes' else 'string'}" for c in HEADERS) + ", payload binary"

#: Name of the list of files that a finished write leaves beside them.
MANIFEST = "_files"

#: Bytes of archive files that one task reads; a larger file is a task of its own.
TASK_BYTES = 64 << 20

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass
class Written(WriterCommitMessage):
    file: str | None


@dataclass
class Files(InputPartition):
    paths: list[str]


def _line(value: object) -> str:
    """A header value without line breaks."""
    return " ".join(str(value).splitlines())


class WarcWriter(DataSourceArrowWriter):
    """Writes one file for each task; only files of successful tasks are listed."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        files, folder = fs.FileSystem.from_uri(self.path)
        files.create_dir(folder, recursive=True)
        name, out = f"{uuid.uuid4().hex}.warc", None
        for batch in iterator:
            for at in range(len(batch)):
                out = out or files.open_output_stream(f"{folder}/{name}")
                out.write(self._record({c: batch[c][at].as_py() for c in batch.schema.names}))
        if out:
            out.close()
        return Written(out and name)

    def _record(self, row: dict) -> bytes:
        payload = row["payload"]
        head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        body = b""
        if payload is not None:
            body = gzip.compress(payload, 6, mtime=0)
            head += f"Content-Encoding: gzip\r\nContent-Length: {len(body)}\r\n"
        content = head.encode() + b"\r\n" + body
        lines = [f"{h}: {_line(row[c])}" for c, h in HEADERS.items() if row.get(c) is not None]
        if row["record_type"] == "revisit":
            lines.append(f"WARC-Profile: {REVISIT_PROFILE}")
        lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(content)}"]
        return ("WARC/1.1\r\n" + "\r\n".join(lines) + "\r\n\r\n").encode() + content + b"\r\n\r\n"

    def commit(self, messages: list[Written | None]) -> None:
        files, folder = fs.FileSystem.from_uri(self.path)
        files.create_dir(folder, recursive=True)
        with files.open_output_stream(f"{folder}/{MANIFEST}") as out:
            out.write("".join(f"{m.file}\n" for m in messages if m and m.file).encode())


def _payload(content: bytes) -> bytes | None:
    """The decoded payload of an HTTP response; null if it has none or cannot be decoded."""
    http, _, body = content.partition(b"\r\n\r\n")
    try:
        return gzip.decompress(body) if b"Content-Encoding: gzip" in http else None
    except (OSError, EOFError, zlib.error):
        return None


class WarcReader(DataSourceReader):
    """Reads whole files; equality filters on header fields are applied before payloads are decoded."""

    def __init__(self, path: str, schema: StructType):
        self.path, self.columns = path, schema.fieldNames()
        self.wanted: list[tuple[str, set[str] | None]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, In, IsNotNull)) else None
            if column not in HEADERS or column == "payload_bytes":
                yield f
            elif isinstance(f, IsNotNull):
                self.wanted.append((column, None))
            else:
                self.wanted.append((column, {f.value} if isinstance(f, EqualTo) else set(f.value)))

    def partitions(self) -> list[Files]:
        files, folder = fs.FileSystem.from_uri(self.path)
        found = {i.base_name: i for i in files.get_file_info(fs.FileSelector(folder))}
        names = found
        if MANIFEST in found:
            with files.open_input_stream(f"{folder}/{MANIFEST}") as listed:
                names = listed.read().decode().split()
        out, size = [Files([])], 0
        for name in sorted(n for n in names if n.endswith(".warc")):
            if out[-1].paths and size + found[name].size > TASK_BYTES:
                out, size = [*out, Files([])], 0
            out[-1].paths.append(f"{folder}/{name}")
            size += found[name].size
        return out

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        files, _ = fs.FileSystem.from_uri(self.path)
        types = {c: pa.int64() if c == "payload_bytes" else pa.binary() if c == "payload" else pa.string() for c in self.columns}
        rows, held = [], 0
        for path in partition.paths:
            with files.open_input_file(path) as archive:
                for row in self._records(archive):
                    rows.append(row)
                    held += len(row.get("payload") or b"") + 200
                    if held > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, pa.schema(types.items()))
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, pa.schema(types.items()))

    def _records(self, archive: pa.NativeFile) -> Iterator[dict]:
        at, size, buffer, base = 0, archive.size(), b"", 0

        def take(start: int, length: int) -> bytes:
            """Bytes of the file through a buffer of a few hundred KB."""
            nonlocal buffer, base
            if start < base or start + length > base + len(buffer):
                archive.seek(start)
                buffer, base = archive.read(max(length, 1 << 18)), start
            return buffer[start - base : start - base + length]

        while at < size:
            length = 2048
            while (end := (head := take(at, length)).find(b"\r\n\r\n")) < 0:
                if at + length > size:
                    raise ValueError(f"the record at byte {at} has no end of headers")
                length *= 2
            fields = dict(line.split(": ", 1) for line in head[:end].decode().split("\r\n")[1:])
            start, length = at + end + 4, int(fields["Content-Length"])
            at = start + length + 4
            row = {c: fields.get(h) for c, h in HEADERS.items()}
            if all(row[c] is not None and (some is None or row[c] in some) for c, some in self.wanted):
                row["payload_bytes"] = row["payload_bytes"] and int(row["payload_bytes"])
                if "payload" in self.columns:
                    row["payload"] = _payload(take(start, length))
                yield {c: row[c] for c in self.columns}


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(folder)`` and ``df.write.format("warc").mode("append").save(folder)``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known to the session and let Spark hand filters to it."""
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


#: Payloads of fewer bytes are always stored in full.
LEAST_REVISIT_BYTES = 100


def write_pages(pages: DataFrame, path: str) -> None:
    """Write one record for each page (``page_id``, ``url``, ``html``) under ``path``, a new folder.

    A payload that a page of smaller id has too becomes a ``revisit`` of that
    page's record, without the payload.  A null html is empty.  A page without an
    id gets a record of its own name, which no other page refers to.  Repeated
    rows each get a record.
    """
    register(pages.sparkSession)
    rows = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumns({"digest": F.sha2("payload", 256), "size": F.octet_length("payload").cast("long")})
    first = rows.where(F.col("size") >= LEAST_REVISIT_BYTES).groupBy("digest")
    first = first.agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    rows = rows.join(first, "digest", "left")
    again = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    name = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    rows.select(
        F.coalesce(name(F.col("page_id")), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))).alias("record_id"), F.when(again, "revisit").otherwise("response").alias("record_type"), F.col("url").alias("target_uri"),
        F.lit("1970-01-01T00:00:00Z").alias("date"), F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.when(again, name(F.col("first"))).alias("refers_to"), F.col("size").alias("payload_bytes"), F.when(~again, F.col("payload")).alias("payload"),
    ).write.format("warc").mode("append").save(path)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """All records under ``path`` with their ``page_id`` and that of the page they refer to.

    Spark keeps the filters of a loaded source, so call this once for each set of
    filters in a query.  Two differently filtered uses of one result would mix.
    """
    register(spark)
    number = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return spark.read.format("warc").load(path).withColumns({"page_id": number("record_id"), "refers_to": number("refers_to")})


def check_pages(spark: SparkSession, path: str) -> DataFrame:
    """All records under ``path``, each ``response`` with the size and digest of the payload that was read.

    ``intact`` tells whether that digest is the one in the record's headers.  A
    payload that cannot be decoded has neither size nor digest.  A ``revisit``
    holds no payload, so its headers give both, and ``intact`` is null.
    """
    digest = F.concat(F.lit("sha256:"), F.sha2("payload", 256))
    full = read_pages(spark, path).where("record_type = 'response'").withColumn("intact", F.coalesce(digest == F.col("payload_digest"), F.lit(False)))
    full = full.withColumns({"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": digest})
    again = read_pages(spark, path).where("record_type = 'revisit'").withColumn("intact", F.lit(None).cast("boolean"))
    return full.union(again).drop("payload")
