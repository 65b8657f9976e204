"""WARC archives as a Spark data source.

Every record is a gzip member of its own. Its gzip header carries the member's
compressed length, so a reader that doesn't want a record goes on to the next one
without inflating it. The WARC headers are flushed before the payload and parsed
first; payloads are inflated only for records that pass the pushed predicates.

Archives of other tools lack that length. They are inflated from start to end, and
the content of unwanted records is passed over. The payload is a record's whole content
block, which for a stored HTTP response begins with the HTTP headers.
"""

from __future__ import annotations

import gzip
import io
import re
import struct
import time
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition, WriterCommitMessage

SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"
)
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "payload_bytes": "X-Payload-Length",
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SUFFIX = ".warc.gz"
PARTITION_BYTES = 64 << 20
BATCH_BYTES = 8 << 20


def encode_record(fields: dict, payload: bytes, level: int = 1) -> bytes:
    """One record as a gzip member, dated now. A header value can't hold a line break; any becomes a blank."""
    lines = ["WARC/1.1", time.strftime("WARC-Date: %Y-%m-%dT%H:%M:%SZ", time.gmtime())]
    lines += [f"{HEADERS[k]}: {' '.join(str(v).splitlines())}" for k, v in fields.items() if v is not None]
    if fields.get("record_type") == "revisit":
        lines.append(f"WARC-Profile: {REVISIT_PROFILE}")
    head = ("\r\n".join([*lines, f"Content-Length: {len(payload)}"]) + "\r\n\r\n").encode()
    tail = b"\r\n\r\n"
    packer = zlib.compressobj(level, zlib.DEFLATED, -15)
    body = packer.compress(head) + packer.flush(zlib.Z_FULL_FLUSH) + packer.compress(payload + tail) + packer.flush()
    crc = zlib.crc32(tail, zlib.crc32(payload, zlib.crc32(head)))
    size = 10 + 2 + 12 + len(body) + 8
    extra = b"sl" + struct.pack("<HQ", 8, size)
    return b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H", len(extra)) + extra + body + struct.pack("<II", crc, (len(head) + len(payload) + 4) & 0xFFFFFFFF)


def _parse_head(head: bytes) -> tuple[dict, int]:
    """Known header fields of a record and the length of its content."""
    lines = re.sub(r"\r?\n[ \t]+", " ", head.decode(errors="replace")).splitlines()[1:]
    found = {name.strip().lower(): value.removeprefix(" ") for name, _, value in (line.partition(":") for line in lines)}
    fields = {k: found[v.lower()] for k, v in HEADERS.items() if v.lower() in found}
    return {"payload_bytes": found["content-length"], **fields}, int(found["content-length"])


class _PutBack(io.RawIOBase):
    """A stream with bytes that were read from it put back in front."""

    def __init__(self, start: bytes, file) -> None:
        self.start, self.file = start, file

    def readable(self) -> bool:
        return True

    def readinto(self, space) -> int:
        part = self.start[: len(space)] or self.file.read(len(space))
        self.start = self.start[len(space) :]
        space[: len(part)] = part
        return len(part)


def _ordinary_records(stream, wanted, payloads: bool) -> Iterator[tuple[dict, bytes | None]]:
    """The same as ``read_records`` for an inflated archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        head = [line]
        while (line := stream.readline()).strip():
            head.append(line)
        fields, left = _parse_head(b"".join(head))
        chosen, parts = wanted(fields), []
        while left:
            part = stream.read(min(left, 1 << 20))
            if not part:
                raise ValueError("a WARC record ends within its content")
            left -= len(part)
            if chosen and payloads:
                parts.append(part)
        if chosen:
            yield fields, b"".join(parts) if payloads else None


def read_records(file, wanted=lambda fields: True, payloads: bool = True) -> Iterator[tuple[dict, bytes | None]]:
    """Headers and payload of the wanted records of a compressed archive."""
    while start := file.read(24):
        if start[3:4] != b"\x04" or start[12:16] != b"sl\x08\0":
            yield from _ordinary_records(gzip.open(io.BufferedReader(_PutBack(start, file), 1 << 20)), wanted, payloads)
            return
        size = struct.unpack("<Q", start[16:24])[0]
        body, unpacker, text = io.BytesIO(file.read(size - 24)), zlib.decompressobj(-15), b""
        while b"\r\n\r\n" not in text:
            part = unpacker.unconsumed_tail or body.read(4096)
            if not part:
                raise ValueError("a WARC record ends within its headers")
            text += unpacker.decompress(part, 4096)
        head, _, begun = text.partition(b"\r\n\r\n")
        fields, length = _parse_head(head)
        if not wanted(fields):
            continue
        payload = None
        if payloads:
            payload = (begun + unpacker.decompress(unpacker.unconsumed_tail + body.read()))[:length]
        yield fields, payload


@dataclass
class _Files(InputPartition):
    paths: tuple[str, ...]

    def __init__(self, paths: tuple[str, ...]) -> None:
        super().__init__(paths)
        self.paths = paths


class _Reader(DataSourceReader):
    def __init__(self, path: str, payloads: bool) -> None:
        self.path, self.payloads, self.tests = path, payloads, []

    def pushFilters(self, filters):
        """Take equality and membership tests on header columns; leave the rest to Spark."""
        for test in filters:
            name = test.attribute[0] if isinstance(test, (EqualTo, In)) else None
            if name in HEADERS and name != "payload_bytes" and len(test.attribute) == 1:
                self.tests.append((name, {test.value} if isinstance(test, EqualTo) else set(test.value)))
            else:
                yield test

    def partitions(self):
        """Archives in groups of about ``PARTITION_BYTES``."""
        system, root = fs.FileSystem.from_uri(self.path)
        files = sorted((f.path, f.size) for f in system.get_file_info(fs.FileSelector(root)) if f.path.endswith(SUFFIX))
        groups, size = [[]], 0
        for path, length in files:
            if groups[-1] and size + length > PARTITION_BYTES:
                groups.append([])
                size = 0
            groups[-1].append(path)
            size += length
        return [_Files(tuple(g)) for g in groups]

    def read(self, partition):
        system, _ = fs.FileSystem.from_uri(self.path)
        tests = self.tests
        wanted = lambda fields: all(fields.get(name) in values for name, values in tests)
        names = [x.split()[0] for x in SCHEMA.split(", ")]
        kinds = [pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string() for n in names]
        rows, held = [], 0

        def batch():
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

        for path in partition.paths:
            with system.open_input_stream(path, compression=None, buffer_size=1 << 20) as file:
                for fields, payload in read_records(file, wanted, self.payloads):
                    fields["payload_bytes"] = int(fields["payload_bytes"])
                    rows.append((*(fields.get(n) for n in names[:-1]), payload))
                    held += len(payload or b"") + 200
                    if held > BATCH_BYTES:
                        yield batch()
                        rows, held = [], 0
        if rows:
            yield batch()


@dataclass
class _Written(WriterCommitMessage):
    path: str | None


class _Writer(DataSourceArrowWriter):
    """Each task writes an archive under a name readers pass over; the commit renames those of the tasks that count."""

    def __init__(self, path: str) -> None:
        self.path = path

    def write(self, iterator):
        system, root = fs.FileSystem.from_uri(self.path)
        path, out = f"{root}/part-{uuid.uuid4().hex}", None
        for batch in iterator:
            if out is None and batch.num_rows:
                system.create_dir(root)
                out = system.open_output_stream(path + ".pending", compression=None)
            for row in range(batch.num_rows):
                fields = {n: batch.column(i)[row].as_py() for i, n in enumerate(batch.schema.names)}
                out.write(encode_record({k: v for k, v in fields.items() if k != "payload"}, fields["payload"] or b""))
        if out is not None:
            out.close()
        return _Written(path if out is not None else None)

    def commit(self, messages):
        system, root = fs.FileSystem.from_uri(self.path)
        system.create_dir(root)
        for message in messages:
            if message and message.path:
                system.move(message.path + ".pending", message.path + SUFFIX)

    def abort(self, messages):
        system, _ = fs.FileSystem.from_uri(self.path)
        for message in messages:
            if message and message.path:
                system.delete_file(message.path + ".pending")


class WarcDataSource(DataSource):
    """``format("warc")`` with the folder as path; option ``payloads`` ("false" reads headers only).

    Load the folder anew for every query: Spark keeps the predicates that one query
    pushed down and applies them to later unfiltered reads of the same DataFrame.
    """

    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return _Reader(self.options["path"], str(self.options.get("payloads", "true")).lower() != "false")

    def writer(self, schema, overwrite):
        return _Writer(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make ``format("warc")`` known to the session and let it receive predicates."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def archive_records(pages: DataFrame, key: str = "page_id", uri: str = "url", body: str = "html", least: int = 100) -> DataFrame:
    """WARC records of pages, with repeated payloads of at least ``least`` bytes as revisits.

    The row with the smallest key keeps the payload; the others refer to it. A
    NULL body is an empty payload. A row with a NULL key keeps its payload under a
    generated record id.
    """
    rows = pages.select(
        F.col(f"`{key}`").alias("key"), F.col(f"`{uri}`").alias("target_uri"), F.coalesce(F.col(f"`{body}`").cast("binary"), F.lit(b"")).alias("payload")
    )
    rows = rows.withColumns({"payload_digest": F.sha2("payload", 256), "payload_bytes": F.octet_length("payload").cast("long")})
    firsts = rows.where(F.col("payload_bytes") >= least).groupBy("payload_digest").agg(F.min("key").alias("first"), F.count("*").alias("copies"))
    rows = rows.join(firsts.where("copies > 1").drop("copies"), "payload_digest", "left")
    revisit = F.coalesce(F.col("first") != F.col("key"), F.lit(False))
    name = lambda column: F.format_string("<urn:page:%s>", column.cast("string"))
    return rows.select(
        F.when(F.col("key").isNull(), F.format_string("<urn:uuid:%s>", F.uuid())).otherwise(name(F.col("key"))).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        F.when(revisit, name(F.col("first"))).alias("refers_to"),
        F.concat(F.lit("sha256:"), "payload_digest").alias("payload_digest"),
        "payload_bytes",
        F.when(~revisit, F.col("payload")).alias("payload"),
    )
