"""WARC archives as a Spark data source, and crawled pages archived with revisit records.

Each record written here is a gzip member of its own that carries its compressed length, so a reader can
inflate the headers alone and jump over payloads that nobody asked for. Other archives, compressed or plain,
are read from start to end, and only wanted payloads are kept.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition)

from hirelens.llm.storage import stored
from hirelens.session import run_dir
from hirelens.sources.tables import read_table

# Payloads below this size are archived whole each time; a revisit record would save nothing.
REVISIT_BYTES = 100
PARTITION_BYTES = 128 << 20
PREFIX = "urn:page:"
FIELDS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
          "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest",
          "payload_bytes": "WARC-Payload-Length"}
SCHEMA = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, " \
         "payload_bytes long, payload binary"
_HEAD_BYTES = 4096


def pack_record(headers: dict[str, str], payload: bytes) -> bytes:
    """One WARC record as a gzip member whose extra field ``sl`` holds its compressed and full size."""
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    record = f"WARC/1.1\r\n{lines}Content-Length: {len(payload)}\r\n\r\n".encode() + payload + b"\r\n\r\n"
    packer = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = packer.compress(record) + packer.flush()
    size = 12 + 12 + len(body) + 8
    head = b"\x1f\x8b\x08\x04" + bytes(6) + struct.pack("<H", 12) + b"sl" + struct.pack("<HII", 8, size, len(record) % 2**32)
    return head + body + struct.pack("<II", zlib.crc32(record), len(record) % 2**32)


def read_records(file, wanted: dict[str, set[str]], payloads: bool) -> Iterator[tuple]:
    """The FIELDS and payload of each record whose headers have the wanted values.

    Payloads are null unless asked for. ``file`` is seekable and holds gzip members with ``sl`` fields.
    """
    place, end = 0, file.size()
    while place < end:
        file.seek(place)
        head = file.read(24)
        if len(head) < 24 or head[:4] != b"\x1f\x8b\x08\x04" or head[12:14] != b"sl":
            raise ValueError(f"no WARC record with a length field at byte {place}")
        size = struct.unpack("<I", head[16:20])[0]
        inflate, text = zlib.decompressobj(-15), b""
        data = file.read(min(size - 24, _HEAD_BYTES))
        while b"\r\n\r\n" not in text:
            if not data and not (data := file.read(_HEAD_BYTES)):
                raise ValueError(f"a WARC record is cut off at byte {place}")
            text += inflate.decompress(data, _HEAD_BYTES)
            data = inflate.unconsumed_tail
        top, _, rest = text.partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in top.decode().split("\r\n")[1:])
        values = {column: headers.get(name) for column, name in FIELDS.items()}
        if all(values[c] in allowed for c, allowed in wanted.items()):
            payload = None
            if payloads:
                file.seek(place + 24)
                length = int(headers["Content-Length"])
                payload = zlib.decompress(file.read(size - 32), -15)[len(top) + 4:len(top) + 4 + length]
            values["payload_bytes"] = int(values["payload_bytes"]) if values["payload_bytes"] else None
            yield *values.values(), payload
        place += size


def read_stream(stream: io.BufferedIOBase, wanted: dict[str, set[str]], payloads: bool) -> Iterator[tuple]:
    """What ``read_records`` returns, from the text of any WARC file; payload_bytes is the content's length."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {line[:40]!r}")
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        length = int(headers["content-length"])
        values = {column: headers.get(name.lower()) for column, name in FIELDS.items()}
        if payloads and all(values[c] in allowed for c, allowed in wanted.items()):
            payload = stream.read(length)
        else:
            stream.seek(length, io.SEEK_CUR)
            payload = None
        if all(values[c] in allowed for c, allowed in wanted.items()):
            values["payload_bytes"] = int(values["payload_bytes"] or length)
            yield *values.values(), payload


def read_file(file, wanted: dict[str, set[str]], payloads: bool) -> Iterator[tuple]:
    """The records of one file, whichever way it is written."""
    head = file.read(14)
    file.seek(0)
    if head[:4] == b"\x1f\x8b\x08\x04" and head[12:] == b"sl":
        return read_records(file, wanted, payloads)
    return read_stream(gzip.GzipFile(fileobj=file) if head[:2] == b"\x1f\x8b" else io.BufferedReader(file), wanted, payloads)


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(path if ":" in path else f"file://{path}")


@dataclass
class Files(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    """Deals whole files to tasks and drops records by their headers before their payloads."""

    def __init__(self, options: dict[str, str]):
        self.path, self.payloads = options["path"], options.get("payloads", "true").lower() != "false"
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take over equality and membership tests on header columns."""
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in FIELDS \
                    and f.attribute[0] != "payload_bytes":
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[f.attribute[0]] = self.wanted.get(f.attribute[0], values) & values
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        store, root = _store(self.path)
        groups, room = [], 0
        for info in sorted(store.get_file_info(fs.FileSelector(root, recursive=True)), key=lambda i: i.path):
            if info.is_file and info.path.endswith((".warc.gz", ".warc")):
                if info.size > room or not groups:
                    groups.append(Files([]))
                    room = PARTITION_BYTES
                groups[-1].paths.append(info.path)
                room -= info.size
        return groups or [Files([])]

    def read(self, partition: Files) -> Iterator[tuple]:
        store, _ = _store(self.path)
        for path in partition.paths if partition else []:
            with store.open_input_file(path) as file:
                yield from read_file(file, self.wanted, self.payloads)


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``; the option payloads=false leaves payloads out."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all ``.warc.gz`` and ``.warc`` files under ``path``; none for empty files."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").option("payloads", str(payloads).lower()).load(path)


def _record(page_id: int, url: str | None, html: str | None, refers_to: int | None) -> bytes:
    payload = (html or "").encode()
    headers = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{PREFIX}{page_id}>",
               "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
               "WARC-Payload-Length": str(len(payload))}
    if url and url.isprintable():
        headers["WARC-Target-URI"] = url
    if refers_to is None:
        return pack_record(headers, payload)
    headers["WARC-Refers-To"] = f"<{PREFIX}{refers_to}>"
    headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    return pack_record(headers, b"")


def _archived(path: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(path)
        store.create_dir(root)
        # One file per task, named for it: a task that runs again replaces its file.
        name, n = f"part-{TaskContext.get().partitionId():05d}.warc.gz", 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as file:
            for batch in batches:
                for row in batch.to_pylist():
                    file.write(_record(**row))
                n += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([n])], names=["file", "n"])
    return run


def archive_pages(pages: DataFrame, path: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC files under ``path``; returns (file, n).

    Of pages with equal html of at least REVISIT_BYTES bytes, that of the smallest page_id is archived
    whole and the others as revisits of it. A null html is an empty payload; a null url is left out.
    """
    store, root = _store(path)
    store.create_dir(root)  # without pages no task would
    pages = pages.select("page_id", "url", "html")
    long = (pages.where(F.octet_length("html") >= REVISIT_BYTES)
            .select("page_id", F.sha2(F.col("html").cast("binary"), 256).alias("digest")))
    firsts = stored(long.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
                    .where("n > 1").drop("n"), "first_pages")
    revisits = long.join(firsts, "digest").where("page_id <> refers_to").select("page_id", "refers_to").distinct()
    return stored(pages.join(revisits, "page_id", "left").select("page_id", "url", "html", "refers_to").mapInArrow(_archived(path), "file string, n long"),
                  "archived_files")


def _page(column: str):
    return F.regexp_extract(column, rf"<{PREFIX}(-?\d+)>", 1).cast("long")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all crawled pages and list the records read back, with the digest of what was read."""
    path = f"{run_dir(spark, 'llm/warc')}/files"
    archive_pages(read_table(spark, data_dir, "pages"), path)
    response = F.col("record_type") == "response"
    return read_warc(spark, path).select(
        _page("record_id").alias("page_id"),
        F.when(response, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(response, F.sha2("payload", 256)).otherwise(F.replace("payload_digest", F.lit("sha256:"), F.lit("")))
        .alias("payload_digest"),
        "record_type", F.when(~response, _page("refers_to")).alias("refers_to"))
