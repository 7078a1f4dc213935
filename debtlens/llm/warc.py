"""Web archives (WARC) as a Spark data source.

Writing turns rows into WARC records, each compressed on its own, one file per
task. Files appear under their final name only when Spark commits the write, so
failed or repeated tasks leave nothing to read.

Reading plans partitions of whole files by size. Filters on header columns are
pushed down: a record's header is read first, and if the record or its payload
isn't wanted, the rest is jumped over without decompressing it. Payloads are
only decoded if the schema asks for them.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import Any, BinaryIO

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
    StringStartsWith,
    WriterCommitMessage,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMA = (
    "record_type string, record_id string, target_uri string, date string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)
#: The columns that come from WARC headers of the same meaning.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
}
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Bytes of files in one partition; a larger file is a partition of its own.
PARTITION_BYTES = 64 << 20
BATCH_RECORDS = 256
#: Parts into which the pages with one payload are dealt when they learn which of them is the response.
SALTS = 32
#: A gzip header with an extra field "sl" that holds the compressed and the plain length of what follows.
MEMBER = struct.Struct("<4sIBBH2sHII")
MEMBER_START, SKIP = b"\x1f\x8b\x08\x04", b"sl"


def payload_digest(payload: bytes) -> str:
    """The label and digest of a payload: upper-case base32 of its SHA-1."""
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encoded_record(row: dict[str, Any], date: str) -> bytes:
    """One compressed WARC record: an HTTP response, or a revisit with the response's header only."""
    payload = (row["payload"] or b"") if row["record_type"] != "revisit" else b""
    length = len(payload) if row["payload_bytes"] is None else row["payload_bytes"]
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode() + payload
    values = row | {"date": row["date"] or date, "payload_digest": row["payload_digest"] or payload_digest(payload)}
    lines = [f"{header}: {values[column]}" for column, header in HEADERS.items() if values[column] is not None]
    if row["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {PROFILE}")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    plain = ("WARC/1.1\r\n" + "\r\n".join(lines) + "\r\n\r\n").encode() + block + b"\r\n\r\n"
    deflate = zlib.compressobj(wbits=-15)
    body = deflate.compress(plain) + deflate.flush()
    head = MEMBER.pack(MEMBER_START, 0, 0, 255, 12, SKIP, 8, len(body), len(plain))
    return head + body + struct.pack("<II", zlib.crc32(plain), len(plain) & 0xFFFFFFFF)


def parsed_headers(head: bytes) -> dict[str, str]:
    """Header names in lower case with their values; the first line is left out."""
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs if name}


class Inflated(io.RawIOBase):
    """The plain bytes of one gzip member, decompressed only as far as they are read."""

    def __init__(self, source: BinaryIO) -> None:
        self.source, self.inflate, self.rest = source, zlib.decompressobj(wbits=31), b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self.rest and not self.inflate.eof:
            data = self.inflate.unconsumed_tail or self.source.read(8192)
            if not data:
                raise EOFError("a WARC record ends within its compressed data")
            self.rest = self.inflate.decompress(data, 65536)
        n = min(len(buffer), len(self.rest))
        buffer[:n], self.rest = self.rest[:n], self.rest[n:]
        return n


def read_records(file: BinaryIO, wanted: Callable[[dict[str, str]], bool], payloads: bool) -> Iterator[tuple[dict, dict, bytes | None]]:
    """The WARC headers, HTTP headers and payload of each wanted record of an archive, plain or compressed.

    The payload is None unless ``payloads`` is set.
    """
    at = 0
    while True:
        file.seek(at)
        start = file.read(MEMBER.size)
        if not start:
            return
        compressed = start[:2] == b"\x1f\x8b"
        jump = MEMBER.unpack(start)[7] if start[:4] == MEMBER_START and start[12:14] == SKIP else None
        file.seek(at)
        member = Inflated(file) if compressed else None
        plain = io.BufferedReader(member, 8192) if member else file
        head = _head(plain)
        if not head.strip():
            return
        headers = parsed_headers(head)
        length = int(headers.get("content-length", 0))
        if wanted(headers):
            http, left = {}, length
            if headers.get("content-type", "").startswith("application/http"):
                inner = _head(plain)
                http, left = parsed_headers(inner), length - len(inner)
            yield headers, http, plain.read(left) if payloads else None
        if jump is not None:
            at += MEMBER.size + jump + 8
        elif member:
            while plain.read(65536):
                pass
            at = file.tell() - len(member.inflate.unused_data)
        else:
            at += len(head) + length + 4


def _head(plain: BinaryIO) -> bytes:
    """The lines up to and including the next empty one."""
    lines = []
    while line := plain.readline():
        lines.append(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def header_test(filters: list[Filter]) -> tuple[Callable[[dict[str, str]], bool], list[Filter]]:
    """A test of WARC headers for the filters on header columns, and the filters it can't decide."""
    tests, others = [], []
    for f in filters:
        column = f.attribute[0] if hasattr(f, "attribute") and len(f.attribute) == 1 else None
        header = HEADERS.get(column, "").lower()
        if header and isinstance(f, EqualTo):
            tests.append((header, {f.value}.__contains__))
        elif header and isinstance(f, In):
            tests.append((header, set(f.value).__contains__))
        elif header and isinstance(f, StringStartsWith):
            tests.append((header, lambda value, start=f.value: value is not None and value.startswith(start)))
        else:
            others.append(f)
    return lambda headers: all(test(headers.get(header)) for header, test in tests), others


class WarcReader(DataSourceReader):
    """Reads the archives below a path."""

    def __init__(self, path: str, schema: StructType) -> None:
        self.path, self.schema, self.filters = path, schema, []

    def pushFilters(self, filters: list[Filter]) -> list[Filter]:
        _, others = header_test(filters)
        self.filters = [f for f in filters if f not in others]
        return others

    def partitions(self) -> list[InputPartition]:
        """Groups of files of at most PARTITION_BYTES together."""
        store, root = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(root)
        files = [found] if found.is_file else store.get_file_info(fs.FileSelector(root))
        groups, size = [[]], 0
        for file in sorted((f for f in files if f.path.endswith((".warc", ".warc.gz"))), key=lambda f: f.path):
            if groups[-1] and size + file.size > PARTITION_BYTES:
                groups, size = [*groups, []], 0
            groups[-1].append(file.path)
            size += file.size
        return [InputPartition(group) for group in groups]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(self.path)
        wanted, _ = header_test(self.filters)
        names, arrow, rows = self.schema.names, to_arrow_schema(self.schema), []
        for path in partition.value:
            with io.BufferedReader(store.open_input_file(path)) as file:
                for headers, http, payload in read_records(file, wanted, "payload" in names):
                    row = {column: headers.get(header.lower()) for column, header in HEADERS.items()}
                    row |= {"payload": payload, "payload_bytes": int(http.get("content-length", headers["content-length"]))}
                    rows.append({name: row[name] for name in names})
                    if len(rows) == BATCH_RECORDS:
                        yield pa.RecordBatch.from_pylist(rows, schema=arrow)
                        rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=arrow)


class Written(WriterCommitMessage):
    """A file that a task has written under a temporary name; None if it had no rows."""

    def __init__(self, path: str | None) -> None:
        self.path = path


class WarcWriter(DataSourceArrowWriter):
    """Writes one archive per task below a path."""

    def __init__(self, path: str) -> None:
        self.path, self.date = path, datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        batches = (batch for batch in iterator if batch.num_rows)
        first = next(batches, None)
        if first is None:
            return Written(None)
        store, root = fs.FileSystem.from_uri(self.path)
        store.create_dir(root)
        path = f"{root}/records-{uuid.uuid4().hex}.warc.gz.unfinished"
        with store.open_output_stream(path, compression=None) as file:
            for batch in chain([first], batches):
                for i in range(batch.num_rows):
                    file.write(encoded_record(batch.slice(i, 1).to_pylist()[0], self.date))
        return Written(path)

    def commit(self, messages: list[Written | None]) -> None:
        store, root = fs.FileSystem.from_uri(self.path)
        store.create_dir(root)  # also when there were no rows, so that the empty archive can be read
        for path in (m.path for m in messages if m and m.path):
            store.move(path, path.removesuffix(".unfinished"))

    def abort(self, messages: list[Written | None]) -> None:
        store, _ = fs.FileSystem.from_uri(self.path)
        for path in (m.path for m in messages if m and m.path):
            store.delete_file(path)


class WarcSource(DataSource):
    """``spark.read.format("warc")`` and ``df.write.format("warc")``; the option path names a folder or a file."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to; write to a new folder instead")
        return WarcWriter(self.options["path"])


def write_pages(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write one record per page, its html in UTF-8 as the payload.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the largest page_id is the response and the others refer to it. A null html
    is an empty payload. Rows that repeat the largest page_id are all responses;
    a null page_id counts as smallest, and its record id ends without a number.
    Other columns are ignored.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    pages = pages.withColumn("payload_bytes", F.octet_length("payload").cast("long"))
    # Only ids and digests are compared, and the pages of a very common payload are dealt over several tasks.
    salt = F.pmod(F.xxhash64("page_id"), F.lit(SALTS)).cast("int").alias("salt")
    ids = pages.filter(F.col("payload_bytes") >= least_bytes).select("page_id", "digest", salt)
    newest = ids.groupBy("digest").agg(F.max("page_id").alias("newest"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    newest = newest.select("digest", "newest", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    older = ids.join(newest, ["digest", "salt"]).filter(~F.col("page_id").eqNullSafe(F.col("newest")))
    older = older.select(F.col("page_id").alias("older_id"), F.col("digest").alias("older_digest"), "newest").distinct()
    same = pages["page_id"].eqNullSafe(older["older_id"]) & (pages["digest"] == older["older_digest"])
    pages = pages.join(older, same, "left")
    revisit = F.col("older_digest").isNotNull()
    record_id = F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))
    records = pages.select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        record_id.alias("record_id"),
        F.col("url").alias("target_uri"),
        F.lit(None).cast("string").alias("date"),
        F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("newest").cast("string"), F.lit(">"))).alias("refers_to"),
        F.concat(F.lit("sha1:"), base32(F.col("digest"))).alias("payload_digest"),
        "payload_bytes",
        F.when(~revisit, F.col("payload")).alias("payload"),
    )
    pages.sparkSession.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").save(path)


def base32(digest: F.Column) -> F.Column:
    """Upper-case base32 of a hexadecimal SHA-1: each five bits of its 160 are a letter or digit."""
    bits = F.concat(*(F.lpad(F.conv(F.substring(digest, at, 10), 16, 2), 40, "0") for at in range(1, 41, 10)))
    letters = F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
    return F.concat(*(F.substring(letters, F.conv(F.substring(bits, at, 5), 2, 10).cast("int") + 1, F.lit(1)) for at in range(1, 161, 5)))


def read_archives(spark: SparkSession, path: str, columns: str = SCHEMA) -> DataFrame:
    """The records of the archives in a folder; name only the columns needed, so that payloads can stay unread.

    Pushing filters into a Python data source is a session setting, which this
    turns on.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").schema(columns).load(path)
