"""WARC web archives as a Spark data source: format `warc`.

Writing gives one archive per task, every record a gzip member of its own. The member's header
notes its length (the `sl` extra field), so a reader can step over a record without inflating it.
Reading plans one partition per archive. A record's headers are parsed first; filters on the
record type and other header columns are applied to them, and only the payloads of the records
that pass are inflated and returned.
"""

from __future__ import annotations

import base64
import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    In,
    InputPartition,
    IsNotNull,
    IsNull,
    WriterCommitMessage,
)

from tablelearn.operators.joins import join_small
from tablelearn.session import new_work_dir

SCHEMA = ("record_id string, record_type string, target_uri string, payload_digest string, "
          "refers_to string, payload_bytes bigint, payload binary")
HEADER_COLUMNS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
                  "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to"}
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FIXED = struct.Struct("<4sIBBH2sHII")  # gzip header with one 8-byte extra field
_READ = 1 << 16


def _open(path: str) -> tuple[fs.FileSystem, str]:
    if "://" in path or path.startswith("file:"):
        return fs.FileSystem.from_uri("file://" + path[5:] if path.startswith("file:/") and not path.startswith("file://") else path)
    return fs.LocalFileSystem(), path


def _member(data: bytes) -> bytes:
    """`data` as a gzip member that notes its own length."""
    packer = zlib.compressobj(4, zlib.DEFLATED, -15)
    body = packer.compress(data) + packer.flush()
    total = _FIXED.size + len(body) + 8
    head = _FIXED.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, 12, b"sl", 8, total & 0xFFFFFFFF, len(data) & 0xFFFFFFFF)
    return head + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


def _record(row: dict, date: str) -> bytes:
    """One WARC record; a revisit has the HTTP headers only. The digest comes as SHA-1 in hex."""
    digest = base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
    payload = row["payload"] or b""
    size = len(payload) if row["payload_bytes"] is None else row["payload_bytes"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (b"" if row["record_type"] == "revisit" else payload)
    lines = ["WARC/1.1", f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: <{row['record_id']}>", f"WARC-Date: {date}",
             "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha1:{digest}"]
    if row["target_uri"] is not None:
        lines.append("WARC-Target-URI: " + "".join(row["target_uri"].splitlines()))
    if row["refers_to"] is not None:
        lines += [f"WARC-Refers-To: <{row['refers_to']}>", f"WARC-Profile: {IDENTICAL}"]
    head = "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode()
    return head + block + b"\r\n\r\n"


class _Written(WriterCommitMessage):
    def __init__(self, name: str):
        self.name = name


class WarcWriter(DataSourceArrowWriter):
    """Each task writes one archive; only archives named in the commit list count as written."""

    def __init__(self, folder: str, date: str):
        self.folder, self.date = folder, date

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        store, folder = _open(self.folder)
        store.create_dir(folder, recursive=True)
        name = f"part-{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{folder}/{name}", compression=None) as out:
            for batch in iterator:
                for k in range(batch.num_rows):
                    row = {c: batch.column(c)[k].as_py() for c in batch.schema.names}
                    out.write(_member(_record(row, self.date)))
        return _Written(name)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        store, folder = _open(self.folder)
        store.create_dir(folder, recursive=True)
        names = [m.name for m in messages if m is not None]
        with store.open_output_stream(f"{folder}/_written-{uuid.uuid4().hex}.json", compression=None) as out:
            out.write(json.dumps(names).encode())

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        store, folder = _open(self.folder)
        for message in messages:
            if message is not None:
                store.delete_file(f"{folder}/{message.name}")


class _Archive(InputPartition):
    def __init__(self, path: str):
        self.path = path


class _Stream:
    """Bytes of a file, or of one gzip member in it, read as far as asked for."""

    def __init__(self, file):
        self.file, self.buffer, self.at = file, b"", 0
        self.packed = self._peek(2) == b"\x1f\x8b"

    def _peek(self, n: int) -> bytes:
        data = self.file.read(n)
        self.file.seek(self.at)
        return data

    def begin(self) -> bool:
        """Go to the next record; false at the end of the file."""
        self.buffer, self.start = b"", self.at
        if not self.packed:
            while self._peek(1) in (b"\r", b"\n"):
                self.at += 1
                self.file.seek(self.at)
            return bool(self._peek(1))
        head = self._peek(_FIXED.size)
        if not head:
            return False
        noted = len(head) == _FIXED.size and head[3] == 4 and head[12:14] == b"sl"
        self.length = _FIXED.unpack(head)[7] if noted else 0
        self.inflater = zlib.decompressobj(31)
        return True

    def need(self, n: int) -> bytes:
        """The record's first n bytes, or all if there are fewer."""
        parts, held = [self.buffer], len(self.buffer)
        while held < n:
            data = self.file.read(_READ)
            if not data or self.packed and self.inflater.eof:
                break
            self.at += len(data)
            more = self.inflater.decompress(data) if self.packed else data
            parts.append(more)
            held += len(more)
            if self.packed and self.inflater.eof:
                self.at -= len(self.inflater.unused_data)
                break
        self.buffer = b"".join(parts)
        return self.buffer[:n]

    def leave(self, size: int) -> None:
        """Step over the rest of a record of `size` bytes, inflating only if its length isn't noted."""
        if not self.packed:
            self.at = self.start + size
        elif self.length:
            self.at = self.start + self.length
        else:
            while not self.inflater.eof:
                data = self.file.read(_READ)
                if not data:
                    break
                self.at += len(data)
                self.inflater.decompress(data)
                if self.inflater.eof:
                    self.at -= len(self.inflater.unused_data)
        self.file.seek(self.at)


def _headers(stream: _Stream) -> tuple[dict[str, str], int]:
    """The headers of the record at hand by lower-case name, and their length in bytes."""
    size = 2048
    while (end := stream.need(size).find(b"\r\n\r\n")) < 0:
        if len(stream.buffer) < size:
            raise ValueError("a WARC record ends within its headers")
        size *= 2
    lines = stream.buffer[:end].decode("utf-8", "replace").split("\r\n")[1:]
    pairs = (line.partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}, end + 4


class WarcReader(DataSourceReader):
    def __init__(self, folder: str, payloads: bool):
        self.folder, self.payloads = folder, payloads
        self.filters: list = []

    def pushFilters(self, filters: list) -> Iterator:
        """Take over equality, membership and null checks on the header columns."""
        for f in filters:
            if isinstance(f, (EqualTo, In, IsNull, IsNotNull)) and f.attribute[0] in HEADER_COLUMNS:
                self.filters.append(f)
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        store, folder = _open(self.folder)
        found = store.get_file_info(fs.FileSelector(folder))
        lists = [f.path for f in found if f.base_name.startswith("_written-")]
        if lists:
            names = [n for path in lists for n in json.loads(store.open_input_stream(path).read())]
        else:
            names = [f.base_name for f in found if f.base_name.endswith((".warc", ".warc.gz"))]
        return [_Archive(f"{self.folder.rstrip('/')}/{name}") for name in sorted(names)]

    def _wanted(self, row: dict) -> bool:
        def holds(f) -> bool:
            value = row[f.attribute[0]]
            if isinstance(f, (IsNull, IsNotNull)):
                return (value is None) == isinstance(f, IsNull)
            return value is not None and (value in f.value if isinstance(f, In) else value == f.value)

        return all(holds(f) for f in self.filters)

    def read(self, partition: _Archive) -> Iterator[tuple]:
        store, path = _open(partition.path)
        with store.open_input_file(path) as file:
            stream = _Stream(file)
            while stream.begin():
                headers, start = _headers(stream)
                size = start + int(headers.get("content-length", 0))
                row = {column: headers.get(name) for column, name in HEADER_COLUMNS.items()}
                for column in ("record_id", "refers_to"):
                    row[column] = row[column] and row[column].strip("<>")
                row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha1:")
                if self._wanted(row):
                    yield (*row.values(), *self._payload(stream, headers, start, size))
                stream.leave(size + 4)

    def _payload(self, stream: _Stream, headers: dict, start: int, size: int) -> tuple[int, bytes | None]:
        """Length of the full payload, and the payload if the record has it and it is asked for."""
        body = start
        length = size - start
        if "application/http" in headers.get("content-type", ""):
            ask = start + 1024
            while (end := stream.need(min(ask, size)).find(b"\r\n\r\n", start)) < 0 and ask < size:
                ask *= 2
            if end >= 0:
                body = end + 4
                noted = [line for line in stream.buffer[start:end].lower().split(b"\r\n") if line.startswith(b"content-length:")]
                length = int(noted[0].split(b":")[1]) if noted else size - body
        held = headers.get("warc-type") != "revisit"
        return length, stream.need(size)[body:size] if held and self.payloads else None


class WarcSource(DataSource):
    """Options: path; `payloads` = false leaves payloads out when reading; `date` sets WARC-Date
    when writing (default: now)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(self.options["path"], self.options.get("payloads", "true").lower() != "false")

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are only added; write to a new folder or use mode append")
        now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        return WarcWriter(self.options["path"], self.options.get("date", now))


def register_warc(spark: SparkSession) -> None:
    """Make the format `warc` known to the session and let it take over filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def page_records(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """WARC records of (page_id, url, html) as the writer takes them, each payload stored once.

    Of pages with equal payloads of at least `min_bytes`, the one with the largest page_id is a
    response and the others revisit it. Smaller payloads are all stored. A null html is an empty
    payload; a null url leaves the target out.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    known = pages.select("page_id", "url", payload.alias("payload")).withColumn("sha1", F.sha1("payload"))
    sizeable = known.where(F.length("payload") >= min_bytes)
    shared = sizeable.groupBy("sha1").agg(F.max("page_id").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1")
    marked = join_small(known, shared.select("sha1", "kept"), "sha1", "left", row_bytes=80)
    again = F.coalesce(F.col("kept") != F.col("page_id"), F.lit(False))
    name = lambda c: F.concat(F.lit("urn:page:"), c.cast("string"))
    return marked.select(
        name(F.col("page_id")).alias("record_id"),
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.col("sha1").alias("payload_digest"),
        F.when(again, name(F.col("kept"))).alias("refers_to"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.when(~again, F.col("payload")).alias("payload"),
    )


def archive_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write `pages` to WARC archives in `folder` (by default a new one below the session's
    checkpoint folder) and return the records read back."""
    spark = pages.sparkSession
    register_warc(spark)
    folder = folder or new_work_dir(spark, "warc")
    page_records(pages).write.format("warc").mode("append").save(folder)
    return spark.read.format("warc").load(folder)
