"""WARC archives as a Spark data source, and deduplicated archives of crawled pages."""

from __future__ import annotations

import datetime as dt
import json
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from gridpulse.llm.files import open_file
from gridpulse.llm.storage import small_side
from gridpulse.streaming.runner import run_dir

#: Columns that come from a record's header, and the header's names for them.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "payload_length": "X-Payload-Length",
}
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload binary"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 8 << 20
#: A gzip member begins with this; its extra field holds the member's compressed and plain length.
MEMBER = struct.Struct("<4sIBBHccHII")


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packer.compress(data) + packer.flush()
    head = MEMBER.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, 12, b"s", b"l", 8, MEMBER.size + len(body) + 8, len(data))
    return head + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


def _record(row: dict, date: str) -> bytes:
    headers = {name: row.get(column) for column, name in HEADERS.items()}
    for name in ("WARC-Record-ID", "WARC-Refers-To"):
        headers[name] = headers[name] and f"<{headers[name]}>"
    payload = row.get("payload") or b""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    headers |= {"WARC-Date": date, "Content-Type": "application/http; msgtype=response", "Content-Length": len(http + payload)}
    if row.get("record_type") == "revisit":
        headers["WARC-Profile"] = SAME_PAYLOAD
    lines = "".join(f"{name}: {' '.join(str(value).split())}\r\n" for name, value in headers.items() if value is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + http + payload + b"\r\n\r\n"


@dataclass
class Written(WriterCommitMessage):
    path: str


class WarcWriter(DataSourceWriter):
    """Each task writes a file of its own; a list of the files of successful tasks makes them part of the archive."""

    def __init__(self, folder: str):
        self.folder = folder

    def write(self, iterator: Iterator) -> Written:
        path = f"{self.folder}/{uuid.uuid4().hex}.warc.gz"
        date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        with open_file(path, "w") as file:
            for row in iterator:
                file.write(_member(_record(row.asDict(), date)))
        return Written(path)

    def commit(self, messages: list) -> None:
        with open_file(f"{self.folder}/files-{uuid.uuid4().hex}.json", "w") as file:
            file.write(json.dumps([message.path for message in messages if message]).encode())


class WarcFile(InputPartition):
    def __init__(self, path: str):
        super().__init__(path)


class WarcReader(DataSourceReader):
    """One partition a file. Record types and other headers are tested before a payload is unpacked."""

    def __init__(self, folder: str, schema: StructType):
        self.folder, self.names = folder, schema.names
        self.schema = pa.schema([(name, pa.binary() if name == "payload" else pa.string()) for name in self.names])
        self.wanted: dict[str, list[set]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for one in filters:
            column = one.attribute[0] if hasattr(one, "attribute") else None
            if column in HEADERS and isinstance(one, (EqualTo, In)):
                self.wanted.setdefault(column, []).append({one.value} if isinstance(one, EqualTo) else set(one.value))
            elif column in HEADERS and isinstance(one, IsNotNull):
                self.wanted.setdefault(column, [])
            else:
                yield one

    def partitions(self) -> list[InputPartition]:
        system, inner = FileSystem.from_uri(self.folder)
        found = system.get_file_info(FileSelector(inner, allow_not_found=True))
        lists = [x.path for x in found if x.type == FileType.File and x.base_name.startswith("files-")]
        return [WarcFile(path) for name in lists for path in json.loads(system.open_input_stream(name).read())]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for row in self._records(partition.value):
            rows.append(row)
            size += len(row.get("payload") or b"") + 200
            if size >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self.schema)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _records(self, path: str) -> Iterator[dict]:
        with open_file(path) as file:
            at, end = 0, file.size()
            while at < end:
                data = file.read_at(min(4096, end - at), at)
                length = MEMBER.unpack_from(data)[-2]
                unpacker, block, taken = zlib.decompressobj(-15), b"", MEMBER.size
                feed = data[MEMBER.size :]
                while b"\r\n\r\n" not in block:
                    block += unpacker.decompress(feed, 1024)
                    feed = unpacker.unconsumed_tail
                    if not feed and b"\r\n\r\n" not in block:
                        taken = len(data)
                        data += file.read_at(min(4096, end - at - taken), at + taken)
                        feed = data[taken:]
                head, _, block = block.partition(b"\r\n\r\n")
                headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                row = {column: headers.get(name) for column, name in HEADERS.items()}
                row |= {c: row[c] and row[c][1:-1] for c in ("record_id", "refers_to")}
                if all(row[c] is not None and all(row[c] in some for some in sets) for c, sets in self.wanted.items()):
                    if "payload" in self.names:
                        more = file.read_at(max(0, length - len(data)), at + len(data))
                        block += unpacker.decompress(feed + more)
                        row["payload"] = block[: int(headers["Content-Length"])].partition(b"\r\n\r\n")[2]
                    yield {name: row[name] for name in self.names}
                at += length


class WarcSource(DataSource):
    """Format `warc`: a folder of compressed WARC files. Read only the columns you need: without `payload`, none is unpacked."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceWriter:
        if overwrite:
            raise ValueError("an archive is only appended to")
        return WarcWriter(self.options["path"])


def read_warc(spark: SparkSession, path: str, columns: str = SCHEMA) -> DataFrame:
    """The records of an archive; `columns` is a part of SCHEMA. Turns on filter pushdown for Python sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").schema(columns).load(path)


def archive_pages(pages: DataFrame, path: str, id: str = "page_id", url: str = "url", html: str = "html", least: int = 1000) -> None:
    """Append a record for each page to the archive at `path`.

    Of pages with equal payloads of `least` bytes or more, the one with the largest id is stored as a response; the
    others become revisits that refer to it. A null html is an empty payload, a null url is left out. Rows that repeat
    the largest id are all responses, and so are copies that all lack an id.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(id).cast("long").alias("id"), F.col(url).alias("target_uri"), payload.alias("payload"))
    rows = rows.withColumns({"digest": F.sha1("payload"), "length": F.octet_length("payload")})
    copies = rows.where(F.col("length") >= least).groupBy("digest").agg(F.max("id").alias("first"), F.count("*").alias("rows"))
    rows = rows.join(small_side(copies.where("rows > 1 AND first IS NOT NULL").select("digest", "first")), "digest", "left")
    again = F.col("first").isNotNull() & (F.col("id").isNull() | (F.col("id") < F.col("first")))
    name = lambda number: F.concat(F.lit("urn:page:"), F.coalesce(number.cast("string"), F.lit("")))
    records = rows.select(
        name(F.col("id")).alias("record_id"),
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        F.when(again, name(F.col("first"))).alias("refers_to"),
        F.concat(F.lit("sha1:"), "digest").alias("payload_digest"),
        F.col("length").cast("string").alias("payload_length"),
        F.when(~again, F.col("payload")).alias("payload"),
    )
    pages.sparkSession.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").save(path)


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every page as it stands in a deduplicated archive: payloads are checked by their content, revisits by their header."""
    path = run_dir(spark, "warc")
    archive_pages(spark.read.parquet(f"{base}/pages.parquet"), path)
    number = lambda name: F.substring_index(name, ":", -1).try_cast("long")
    full = read_warc(spark, path, "record_id string, record_type string, payload binary").where("record_type = 'response'")
    full = full.select("record_id", F.octet_length("payload"), F.sha1("payload"), "record_type", F.lit(None).cast("string"))
    revisits = read_warc(spark, path, SCHEMA.removesuffix(", payload binary")).where("record_type = 'revisit'")
    digest = F.substring_index("payload_digest", ":", -1)
    revisits = revisits.select("record_id", F.col("payload_length").cast("int"), digest, "record_type", "refers_to")
    rows = full.union(revisits).toDF("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    return rows.withColumns(
        {"page_id": number(F.col("page_id")), "payload_bytes": F.col("payload_bytes").cast("long"), "refers_to": number(F.col("refers_to"))}
    )
