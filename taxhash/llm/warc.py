"""Web archives (WARC 1.1) as a Spark data source, and pages written without repeats.

``register(spark)`` adds the format ``warc``. Every record is a gzip member of
its own. Archives are read as streams: one record at a time is in memory,
framed by its content length and checked against its digests.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition,
                                    WriterCommitMessage)

from taxhash.llm.storage import stored

ARCHIVE_BYTES = 128 << 20    # a task starts a new archive beyond this size
CHUNK_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID = "urn:page:"

FIELDS = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("date", pa.string()),
                    ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("intact", pa.bool_()),
                    ("payload", pa.binary())])
COLUMNS = ("record_id string, record_type string, target_uri string, date string, refers_to string, "
           "payload_bytes long, payload_digest string, intact boolean")


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path there; Hadoop writes local ones as file:/folder."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def agrees(stated: str | None, data: bytes) -> bool:
    """False when a stated SHA-1 digest is not that of the data; other kinds are not checked."""
    return stated is None or not stated.startswith("sha1:") or stated == f"sha1:{digest(data)}"


# ---------------------------------------------------------------- records

def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed record: a response with its payload, or a revisit with the HTTP header alone."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    headers = {"WARC-Type": "response" if refers_to is None else "revisit",
               "WARC-Record-ID": f"<{PAGE_ID}{'' if page_id is None else page_id}>", "WARC-Date": date,
               "WARC-Payload-Digest": f"sha1:{digest(payload)}", "WARC-Block-Digest": f"sha1:{digest(block)}",
               "Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    if url is not None:
        headers["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<{PAGE_ID}{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers.items()) + "\r\n"
    deflate = zlib.compressobj(6, zlib.DEFLATED, 31)
    return deflate.compress(head.encode() + block + b"\r\n\r\n") + deflate.flush()


class Inflated:
    """The content of consecutive gzip members, decompressed only as far as it is asked for."""

    def __init__(self, source):
        self.source, self.member, self.ready, self.raw = source, None, bytearray(), b""

    def more(self) -> bool:
        """Decompress another chunk; False at the end of the archive."""
        self.raw = self.raw or self.source.read(CHUNK_BYTES)
        if self.member is None:
            if not self.raw:
                return False
            self.member = zlib.decompressobj(31)
        found = self.member.decompress(self.raw, CHUNK_BYTES)
        if not (found or self.raw or self.member.eof):
            raise ValueError("the archive ends inside a record")
        self.ready += found
        self.raw = self.member.unused_data if self.member.eof else self.member.unconsumed_tail
        if self.member.eof:
            self.member = None
        return True

    def take(self, size: int) -> bytes:
        while len(self.ready) < size:
            if not self.more():
                raise ValueError("the archive ends inside a record")
        out = bytes(self.ready[:size])
        del self.ready[:size]
        return out

    def head(self) -> dict[str, str] | None:
        """The header lines up to an empty line, by lower-case name; None at the end."""
        seen = 0
        while (end := self.ready.find(b"\r\n\r\n", max(0, seen - 3))) < 0:
            seen = len(self.ready)
            if not self.more():
                if self.ready:
                    raise ValueError("the archive ends inside a header")
                return None
        return header_fields(self.take(end + 4))


def header_fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")
    pairs = [line.partition(":") for line in lines[1:] if ":" in line]
    return {"": lines[0]} | {name.strip().lower(): value.strip() for name, _, value in pairs}


def records(source) -> Iterator[dict]:
    """Read the records of an archive in order, as rows with the columns of ``FIELDS``.

    ``payload`` is what follows the HTTP header, or the whole block of records
    that hold no HTTP message. ``payload_bytes`` and ``payload_digest`` are
    measured on it; those of a revisit, whose payload is elsewhere, are the
    ones that it states. ``intact`` is false where a stated digest differs.
    """
    inflated = Inflated(source)
    while (head := inflated.head()) is not None:
        if not head[""].startswith("WARC/"):
            raise ValueError(f"not a WARC record: {head['']!r:.60}")
        block = inflated.take(int(head["content-length"]))
        if inflated.take(4) != b"\r\n\r\n":
            raise ValueError(f"{head.get('warc-record-id')} does not end at its content length")
        payload, http = block, {}
        if head.get("content-type", "").startswith("application/http"):
            http_head, _, payload = block.partition(b"\r\n\r\n")
            http = header_fields(http_head)
        revisit, stated = head.get("warc-type") == "revisit", head.get("warc-payload-digest")
        yield {"record_id": head.get("warc-record-id", "").strip("<>"), "record_type": head.get("warc-type"),
               "target_uri": head.get("warc-target-uri"), "date": head.get("warc-date"),
               "refers_to": head["warc-refers-to"].strip("<>") if "warc-refers-to" in head else None,
               "payload_bytes": int(http["content-length"]) if revisit and "content-length" in http else None if revisit else len(payload),
               "payload_digest": stated and stated.rpartition(":")[2] if revisit else digest(payload),
               "intact": agrees(head.get("warc-block-digest"), block) and (revisit or agrees(stated, payload)),
               "payload": None if revisit else payload}


# ---------------------------------------------------------------- data source

@dataclass
class Written(WriterCommitMessage):
    archives: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Writes rows (page_id, url, payload, refers_to) as archives.

    Only archives of tasks that ended well are listed in the folder's
    ``_archives-*.json``; what a lost task left behind is never read.
    """

    def __init__(self, options: dict[str, str]):
        self.folder = options["path"]
        self.date = options.get("date") or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        files, folder = file_system(self.folder)
        files.create_dir(folder)
        names, out = [], None
        for batch in iterator:
            for page_id, url, payload, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "refers_to")), strict=True):
                if out is None:
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    out = files.open_output_stream(f"{folder}/{names[-1]}", compression=None)
                out.write(record(page_id.as_py(), url.as_py(), payload.as_py() or b"", refers_to.as_py(), self.date))
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        return Written(names)

    def commit(self, messages: list[Written | None]) -> None:
        files, folder = file_system(self.folder)
        files.create_dir(folder)
        with files.open_output_stream(f"{folder}/_archives-{uuid.uuid4().hex}.json") as out:
            out.write(json.dumps([name for m in messages if m is not None for name in m.archives]).encode())


@dataclass
class Archive(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    """Reads every archive of a folder, one task each."""

    def __init__(self, options: dict[str, str]):
        self.folder = options["path"]
        self.fields = pa.schema([f for f in FIELDS if f.name != "payload" or options.get("payload", "true") == "true"])

    def partitions(self) -> list[Archive]:
        files, folder = file_system(self.folder)
        found = [f.path for f in files.get_file_info(fs.FileSelector(folder))]
        lists = [p for p in found if re.search(r"/_archives-\w+\.json$", p)]
        listed = {f"{folder}/{name}" for p in lists for name in json.loads(files.open_input_stream(p).read())}
        return [Archive(p) for p in sorted(found) if p.endswith(".warc.gz") and (p in listed or not lists)]

    def read(self, partition: Archive) -> Iterator[pa.RecordBatch]:
        files, _ = file_system(self.folder)
        rows, size = [], 0
        if partition is None:    # a folder without archives
            return
        with files.open_input_stream(partition.path, compression=None) as source:
            try:
                for row in records(source):
                    rows.append(row)
                    size += 500 + len(row["payload"] or b"")
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, self.fields)
                        rows, size = [], 0
            except (ValueError, KeyError, zlib.error) as problem:
                raise ValueError(f"{partition.path}: {problem}") from problem
        yield pa.RecordBatch.from_pylist(rows, self.fields)


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``; option ``payload`` = false leaves the payloads out."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return COLUMNS + (", payload binary" if self.options.get("payload", "true") == "true" else "")

    def reader(self, schema) -> WarcReader:
        return WarcReader(dict(self.options))

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(dict(self.options))


def register(spark: SparkSession) -> None:
    spark.dataSource.register(WarcSource)


# ---------------------------------------------------------------- pages

def with_first_page(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """(page_id, url, payload, refers_to) of pages (page_id, url, html).

    ``refers_to`` is the smallest page_id with an equal payload; it is null for
    that page itself and for payloads under ``least_bytes``. A null html is an
    empty payload. Repeated rows of one page are equal to each other, so none of
    them refers to another. Pages without an id refer to one that has an id.
    """
    payload = F.coalesce(F.col("html").cast("string").cast("binary"), F.lit(b""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    # only ids and hashes are dealt out by payload
    keys = pages.where(F.length("payload") >= least_bytes).select("page_id", F.sha2("payload", 256).alias("key")).distinct()
    first = keys.groupBy("key").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    repeats = stored(keys.join(first, "key").where("refers_to is not null and not (page_id <=> refers_to)")
                     .withColumnRenamed("page_id", "repeat"), "repeats")
    same = F.col("page_id").eqNullSafe(F.col("repeat")) & (F.sha2("payload", 256) == F.col("key"))
    return pages.join(repeats, same, "left").select("page_id", "url", "payload", "refers_to")


def write_pages(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Archive pages (page_id, url, html) in ``folder``, each payload once; see ``with_first_page``."""
    register(pages.sparkSession)
    with_first_page(pages, least_bytes).write.format("warc").mode("append").save(folder)


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to, intact) of archived pages."""
    register(spark)
    page = lambda column: F.nullif(F.substring_index(column, ":", -1), F.lit("")).cast("long")
    return spark.read.format("warc").option("payload", "false").load(folder).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "intact")
