"""WARC archives as a Spark data source.

``register(spark)`` makes the format ``warc`` known to a session for reading and writing.
Every file is one partition. A record is a gzip member of its own whose header gives the
member's length (the ``sl`` field of the WARC standard), so a reader parses the WARC headers
first and steps over records that a pushed-down filter on record type or another header
column excludes, without unpacking their payloads.

Archives of other programs can be read too, one gzip member for each record. Theirs has no
length, so every record is unpacked, one at a time, to find the next.

Folders are opened through pyarrow's file systems, which reach local and shared folders, HDFS
and object stores alike. A folder written here has a list of finished tasks, and only the files
named there are read, so what a lost or repeated task left behind doesn't count.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage)
from pyspark.sql.types import StructType

from cinerank.llm.texts import read_table, text_blocks
from cinerank.session import work_dir

SCHEMA = ("page_id long, url string, record_type string, payload_digest string, payload_bytes long, "
          "refers_to long, payload binary")
HEADERS = ("page_id", "url", "record_type", "payload_digest", "payload_bytes", "refers_to")
DONE = "_finished.json"
PART = "task-"
BATCH_BYTES = 4 << 20
_HEAD = struct.Struct("<4sIBBH2sHII")  # gzip header with one extra field: packed and full length
# What the WARC standard calls a record whose payload was stored before.
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(row: dict) -> bytes:
    """A record as a gzip member. Pages are named by URN; a null page_id or url has no header."""
    payload = row["payload"] or b""
    lines = ["WARC/1.1", f"WARC-Type: {row['record_type']}",
             f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>", "WARC-Date: 1970-01-01T00:00:00Z"]
    if row["page_id"] is not None:
        lines.append(f"WARC-Page-ID: {row['page_id']}")
    if row["url"] is not None:
        lines.append("WARC-Target-URI: " + quote(row["url"], safe="%:/?#[]@!$&'()*+,;=-._~|"))
    if row["refers_to"] is not None:
        lines.append(f"WARC-Refers-To-Page-ID: {row['refers_to']}")
    if row["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {_SAME_PAYLOAD}")
    lines += [f"WARC-Payload-Digest: sha1:{row['payload_digest']}",
              f"WARC-Payload-Length: {row['payload_bytes']}", f"Content-Length: {len(payload)}"]
    record = "\r\n".join(lines).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"
    packer = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = packer.compress(record) + packer.flush()
    head = _HEAD.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, 12, b"sl", 8, _HEAD.size + len(body) + 8, len(record))
    return head + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def _parse(head: bytes) -> dict:
    """Header columns and ``length``; ``http`` says whether HTTP headers precede the payload."""
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    fields = {name.lower(): value.strip() for name, _, value in lines}
    number = lambda name: int(fields[name]) if name in fields else None
    return {"page_id": number("warc-page-id"), "url": fields.get("warc-target-uri"),
            "record_type": fields["warc-type"],
            "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "payload_bytes": number("warc-payload-length"), "refers_to": number("warc-refers-to-page-id"),
            "length": number("content-length"), "http": fields.get("content-type", "").startswith("application/http")}


def _other_records(file: pa.NativeFile, start: bytes) -> Iterator[bytes]:
    """The unpacked gzip members of an archive without record lengths."""
    while start or (start := file.read(1 << 20)):
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            if not start and not (start := file.read(1 << 20)):
                raise ValueError("the archive ends within a record")
            parts.append(unpacker.decompress(start))
            start = unpacker.unused_data
        yield b"".join(parts)


@dataclass
class WarcFile(InputPartition):
    path: str


@dataclass
class _Written(WriterCommitMessage):
    name: str


class WarcReader(DataSourceReader):
    def __init__(self, folder: str, payloads: bool):
        self.folder, self.payloads = folder, payloads
        self.wanted: list[tuple[str, frozenset]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take over ``=`` and ``IN`` on header columns; leave the rest to Spark."""
        for one in filters:
            name = one.attribute[0] if len(getattr(one, "attribute", ())) == 1 else None
            if name in HEADERS and isinstance(one, EqualTo):
                self.wanted.append((name, frozenset([one.value])))
            elif name in HEADERS and isinstance(one, In):
                self.wanted.append((name, frozenset(one.value)))
            else:
                yield one

    def partitions(self) -> Sequence[WarcFile]:
        files, root = fs.FileSystem.from_uri(self.folder)
        if files.get_file_info(f"{root}/{DONE}").type == fs.FileType.NotFound:
            found = files.get_file_info(fs.FileSelector(root))
            # Files of tasks without a list belong to a write that did not end.
            names = sorted(x.base_name for x in found
                           if x.base_name.endswith(".warc.gz") and not x.base_name.startswith(PART))
            if not names:
                raise FileNotFoundError(f"{self.folder} holds no complete WARC archive")
            return [WarcFile(f"{self.folder}/{name}") for name in names]
        with files.open_input_stream(f"{root}/{DONE}") as done:
            return [WarcFile(f"{self.folder}/{name}") for name in json.loads(done.read())] or [WarcFile("")]

    def read(self, partition: WarcFile) -> Iterator[pa.RecordBatch]:
        names = [*HEADERS, "payload"]
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                            ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                            ("refers_to", pa.int64()), ("payload", pa.binary())])
        rows, size = [], 0
        for row in self._records(partition.path) if partition.path else ():
            rows.append({k: row[k] for k in names})
            size += len(row["payload"] or b"") + 500
            if size > BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _records(self, path: str) -> Iterator[dict]:
        files, path = fs.FileSystem.from_uri(path)
        with files.open_input_stream(path, compression=None, buffer_size=1 << 20) as file:
            head = file.read(_HEAD.size)
            if head[12:14] != b"sl":
                yield from self._unpacked(_other_records(file, head))
                return
            while head:
                *_, packed, _ = _HEAD.unpack(head)
                body = file.read(packed - _HEAD.size)
                unpacker = zlib.decompressobj(-15)
                text = unpacker.decompress(body, 1 << 10)
                while b"\r\n\r\n" not in text:  # a long URL
                    text += unpacker.decompress(unpacker.unconsumed_tail, 1 << 10)
                lines, _, start = text.partition(b"\r\n\r\n")
                row = _parse(lines)
                head = file.read(_HEAD.size)
                if not self._is_wanted(row):
                    continue
                row["payload"] = None
                if self.payloads and row["record_type"] == "response":
                    rest = unpacker.decompress(unpacker.unconsumed_tail) + unpacker.flush()
                    row["payload"] = (start + rest)[:row["length"]]
                    if digest(row["payload"]) != row["payload_digest"]:
                        raise ValueError(f"damaged record of page {row['page_id']} in {path}")
                yield row

    def _is_wanted(self, row: dict) -> bool:
        return all(row[name] in values for name, values in self.wanted)

    def _unpacked(self, records: Iterator[bytes]) -> Iterator[dict]:
        """Rows of records that are unpacked already; HTTP headers are not part of a payload."""
        for record in records:
            lines, _, block = record.partition(b"\r\n\r\n")
            row = _parse(lines)
            payload = block[:row["length"]]
            if row["http"]:
                payload = payload.partition(b"\r\n\r\n")[2]
            if row["payload_bytes"] is None and row["record_type"] != "revisit":
                row["payload_bytes"] = len(payload)
            if self._is_wanted(row):
                yield row | {"payload": payload if self.payloads and row["record_type"] != "revisit" else None}


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, folder: str):
        self.folder = folder

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        files, root = fs.FileSystem.from_uri(self.folder)
        files.create_dir(root, recursive=True)
        name = f"{PART}{uuid.uuid4()}.warc.gz"
        with files.open_output_stream(f"{root}/{name}", compression=None) as file:
            for batch in iterator:
                for k in range(batch.num_rows):
                    file.write(_record(batch.slice(k, 1).to_pylist()[0]))
        return _Written(name)

    def commit(self, messages: list[_Written | None]) -> None:
        files, root = fs.FileSystem.from_uri(self.folder)
        files.create_dir(root, recursive=True)
        with files.open_output_stream(f"{root}/{DONE}") as done:
            done.write(json.dumps([m.name for m in messages if m]).encode())

    def abort(self, messages: list[_Written | None]) -> None:
        """Leave the folder without a list of finished tasks: it can't be read."""


class WarcSource(DataSource):
    """``load(path)`` and ``save(path)``; with option ``payloads`` = false, payloads stay packed."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payloads", "true") != "false")

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format known to a session and let its filters reach the reader."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def to_records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """WARC rows for ``pages`` (page_id, url, html): one response per payload, the rest revisits.

    Of pages with equal payloads of ``least_bytes`` or more, that with the smallest page_id
    holds the payload and the others refer to it; rows that also share that page_id all hold
    it. Shorter payloads are never shared. A null html is an empty payload. Payloads are
    hashed before the shuffle and counted per hash, so a common one doesn't weigh on one task.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "html"):
            payloads = [(x or "").encode() for x in block.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [block.column("page_id"), block.column("url"), pa.array(map(digest, payloads), pa.string()),
                 pa.array([len(x) for x in payloads], pa.int64()), pa.array(payloads, pa.binary())],
                names=["page_id", "url", "payload_digest", "payload_bytes", "payload"])

    rows = pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        measure, "page_id long, url string, payload_digest string, payload_bytes long, payload binary")
    first = (rows.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
             .where("copies > 1").drop("copies"))
    holds = F.col("first").isNull() | F.col("page_id").eqNullSafe(F.col("first"))
    return rows.join(first, "payload_digest", "left").select(
        "page_id", "url", F.when(holds, "response").otherwise("revisit").alias("record_type"),
        "payload_digest", "payload_bytes", F.when(~holds, F.col("first")).alias("refers_to"),
        F.when(holds, F.col("payload")).alias("payload"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and report what the archives hold."""
    register(spark)
    path = work_dir(spark, "warc", fresh=True)
    to_records(read_table(spark, data_dir, "pages")).write.format("warc").mode("append").save(path)
    return spark.read.format("warc").load(path).select(
        "page_id", F.coalesce(F.octet_length("payload"), "payload_bytes").cast("long").alias("payload_bytes"),
        "payload_digest", "record_type", "refers_to", "url")
