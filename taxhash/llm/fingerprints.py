"""Quartile bucket digests of documents, and how alike two digests are.

Byte triplets are hashed into 128 buckets. Each bucket keeps two bits: the
quartile of its count among all buckets. A digest is the text's length on a
logarithmic scale (two hexadecimal digits) and the 128 quartiles (64 digits).
Small edits move few counts over a quartile, so the digests of a text and its
edited copy stay close.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxhash.llm.repeats import NO_ID, keyed
from taxhash.llm.textscan import text_slices

BUCKETS = 128
# Bucket differences of unrelated texts; a difference of this size or more is likeness 0.
FAR = 1.25 * BUCKETS
# Consecutive ids handled together when each document is paired with the next.
IDS_PER_GROUP = 1024


def quartiles(data: np.ndarray) -> np.ndarray:
    """Length class and the quartile (0 to 3) of each bucket."""
    out = np.zeros(BUCKETS + 1, np.int16)
    out[0] = round(log(len(data) + 1, 1.3))
    if len(data) < 3:
        return out
    b = data.astype(np.uint32)
    near = b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA77)
    counts = np.bincount((near + b[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(25), minlength=BUCKETS)
    if len(data) > 3:
        counts += np.bincount((near[:-1] + b[3:] * np.uint32(0x27D4EB2F)) >> np.uint32(25), minlength=BUCKETS)
    ordered = np.sort(counts)
    for q in (1, 2, 3):
        out[1:] += counts > ordered[BUCKETS * q // 4 - 1]
    return out


def digest(codes: np.ndarray) -> str:
    q = codes[1:].reshape(-1, 4)
    packed = (q[:, 0] << 6 | q[:, 1] << 4 | q[:, 2] << 2 | q[:, 3]).astype(np.uint8)
    return bytes([min(255, int(codes[0]))]).hex() + packed.tobytes().hex()


def codes_of(fingerprint: str) -> np.ndarray:
    """The quartile codes that a digest string holds."""
    raw = np.frombuffer(bytes.fromhex(fingerprint), np.uint8)
    return np.concatenate((raw[:1], (raw[1:, None] >> np.array([6, 4, 2, 0], np.uint8) & 3).ravel())).astype(np.int16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """1 for equal digests, 0 for a difference of FAR or more.

    Quartiles one or two apart count as that; opposite ends count double. A
    length class apart counts one, up to 12.
    """
    apart = np.abs(a - b)
    total = int(apart[1:].sum()) + 3 * int((apart[1:] == 3).sum()) + min(12, int(apart[0]))
    return 1.0 - min(total, FAR) / FAR


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) of every document; a null text is an empty one."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [digest(quartiles(data[a:b])) for _, _, data, offsets in text_slices(batch.column("text"))
                     for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.string())], ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, fingerprint string")


def with_next_document(texts: DataFrame, heads_path: str) -> DataFrame:
    """Deal keyed documents into groups of near ids, each followed by the next group's first.

    Returns (part, guest, doc, sig, text), sorted within partitions; the last
    group is followed by the first document of all. The first id of each group
    is written to ``heads_path``, in ranges that find their neighbours each on its own.
    """
    part = F.floor(F.col("doc") / IDS_PER_GROUP)
    (texts.groupBy(part.alias("part")).agg(F.min("doc").alias("doc")).repartitionByRange("part")
     .withColumn("range", F.spark_partition_id()).write.parquet(heads_path))
    heads = texts.sparkSession.read.parquet(heads_path)
    ends = (heads.groupBy("range").agg(F.max("part").alias("last"))    # one row per range
            .selectExpr("range", "coalesce(lag(last) over (order by range), max(last) over ()) as earlier"))
    heads = heads.join(F.broadcast(ends), "range").selectExpr(
        "doc", "coalesce(lag(part) over (partition by range order by part), earlier) as host")
    return (texts.join(heads, "doc", "left")
            .select(F.explode(F.filter(F.array(F.struct(part.alias("part"), F.lit(False).alias("guest")),
                                               F.struct(F.col("host").alias("part"), F.lit(True).alias("guest"))),
                                       lambda x: x["part"].isNotNull())).alias("at"), "doc", "sig", "text")
            .select("at.part", "at.guest", "doc", "sig", "text")
            .repartition("part").sortWithinPartitions("part", "guest", "doc", "sig"))


def half_replaced(text: str, following: str) -> str:
    """The text with its last half replaced by the start of the following text."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def compare_with_edits(documents: DataFrame, heads_path: str) -> DataFrame:
    """Fingerprint every document and a copy whose last half comes from the next one.

    Next is by ascending doc_id; the first document follows the last. Returns
    doc_id, n_chars, edited (the edited text), edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next, the likeness to the edited
    text's and the next document's fingerprint. A null text is empty. Rows
    without an id come first; rows with equal ids follow in the order of their
    texts' hashes. Other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # (part, doc, text, codes) of a row that still waits for the next
        for batch in batches:
            out = []
            for part, guest, doc, text in zip(*(batch.column(n) for n in ("part", "guest", "doc", "text")), strict=True):
                part, guest, doc, text = part.as_py(), guest.as_py(), doc.as_py(), text.as_py() or ""
                if guest and (held is None or held[0] != part):
                    continue
                codes = quartiles(np.frombuffer(text.encode(), np.uint8))
                if held is not None:
                    _, own, before, old = held
                    edited = half_replaced(before, text)
                    raw = edited.encode()
                    new = quartiles(np.frombuffer(raw, np.uint8))
                    out.append((None if own == NO_ID else own, len(before), edited, hashlib.sha256(raw).hexdigest(),
                                digest(old), digest(new), likeness(old, new), likeness(old, codes)))
                held = None if guest else (part, doc, text, codes)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)

    names = ["doc_id", "n_chars", "edited", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), *[pa.string()] * 4, pa.float64(), pa.float64()]
    return with_next_document(keyed(documents), heads_path).mapInArrow(
        scan, "doc_id long, n_chars long, edited string, edited_sha256 string, fingerprint string, "
              "edited_fingerprint string, near_edited double, near_next double")
