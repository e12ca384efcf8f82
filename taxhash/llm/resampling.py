"""Draw the documents that are most like a target corpus, by hashed n-grams.

Runs of consecutive words are hashed into buckets. A bucket's gain is the
logarithm of how much more often the target corpus fills it than the documents
do; a document's weight is the mean gain of its n-grams. Gumbel noise, fixed by
the document's id, turns the highest scores into a random draw in which a
document's chance grows with its weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxhash.llm.storage import stored

# Words are letters, digits and everything beyond ASCII, with A-Z lowered; all else becomes a space.
LOWERED = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or bytes([b]).isalnum() else 0x20 for b in range(256))


@dataclass(frozen=True)
class Resampling:
    """How documents are compared and drawn."""

    longest: int = 1        # words of the longest n-gram
    buckets: int = 10_000
    least_words: int = 20   # shorter documents are never drawn
    percent: int = 10       # share of the others to draw
    seed: str = "2024"


def ngram_patterns(longest: int) -> list[regex.Pattern]:
    """One pattern per n-gram length, for text whose words are single-spaced.

    The lookarounds tie a match to whole words; possessive words never backtrack.
    """
    return [regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}(?![^ ])" % (n - 1)) for n in range(1, longest + 1)]


def ngram_buckets(text: bytes, patterns: list[regex.Pattern], buckets: int) -> tuple[int, np.ndarray]:
    """The number of words and the bucket of every n-gram, repeats included."""
    spaced = b" ".join(text.translate(LOWERED).split())
    found = [np.fromiter((crc32(m[0]) for m in p.finditer(spaced, overlapped=True)), np.uint32) for p in patterns]
    return len(found[0]), np.concatenate(found) % np.uint32(buckets)


def bucket_counts(rows: DataFrame, how: Resampling) -> DataFrame:
    """``id``, n_words, n_features and the filled buckets with their counts, packed as 32-bit integers."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = ngram_patterns(how.longest)
        for batch in batches:
            words, features, packed = [], [], []
            for text in batch.column("text"):
                n, found = ngram_buckets((text.as_py() or "").encode(), patterns, how.buckets)
                words.append(n)
                features.append(len(found))
                packed.append(np.concatenate(np.unique(found, return_counts=True)).astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(words, pa.int64()), pa.array(features, pa.int64()),
                                              pa.array(packed, pa.binary())], ["id", "n_words", "n_features", "packed"])

    return rows.select("id", F.col("text").cast("string").alias("text")).mapInArrow(
        scan, "id long, n_words long, n_features long, packed binary")


def unpacked(packed: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    both = np.frombuffer(packed.as_py(), "<u4").astype(np.int64)
    return both[:len(both) // 2], both[len(both) // 2:]


def bucket_totals(counted: DataFrame, buckets: int) -> np.ndarray:
    """How often the rows of ``bucket_counts`` fill each bucket; as many numbers as there are buckets."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for packed in batch.column("packed"):
                at, n = unpacked(packed)
                total[at] += n
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for r in counted.select("packed").mapInArrow(add, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r["bucket"]] = r["n"]
    return out


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of the smoothed bucket shares, floored."""
    size, s_all, t_all = len(own), float(own.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + size) / ((s + 1) * (t_all + size))))
                     for s, t in zip(own.astype(float).tolist(), target.astype(float).tolist(), strict=True)], np.int64)


def document_weights(counted: DataFrame, gains: np.ndarray) -> DataFrame:
    """(id, n_words, n_features, weight): the floored mean gain of all n-grams, 0 without any."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = []
            for packed in batch.column("packed"):
                at, n = unpacked(packed)
                weights.append(int((gains[at] * n).sum()) // max(1, int(n.sum())))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "n_words", "n_features")), pa.array(weights, pa.int64())],
                                             ["id", "n_words", "n_features", "weight"])

    return counted.mapInArrow(weigh, "id long, n_words long, n_features long, weight long")


def gumbel_noise(doc_id: Column, seed: str) -> Column:
    """1000 times a standard Gumbel variable, floored; fixed by seed and id (a missing id is empty text)."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(text.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(F.lit(-1000) * F.log(-F.log((h + 0.5) / 4294967296.0)))


def ranked(scored: DataFrame, percent: int) -> DataFrame:
    """Add ``rank`` to the highest ``percent`` of the rows that are ``eligible``, ties to the smaller id.

    The noise spreads the scores over some ten thousand whole numbers, so the
    table of counts per score is small at every size; it gives each score its
    first rank, and rows of one score are ordered among themselves.
    """
    counts = scored.where("eligible").groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("score", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("before"),
                           F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("drawn"))
    within = F.row_number().over(Window.partitionBy("score", "eligible").orderBy("id"))
    rank = F.col("before") + F.col("within")
    return (scored.withColumn("within", within).join(F.broadcast(before), "score", "left")
            .withColumn("rank", F.when(F.col("eligible") & (rank <= F.col("drawn")), rank)))


def resample(documents: DataFrame, target: DataFrame, how: Resampling = Resampling()) -> DataFrame:
    """Score every document by its likeness to ``target`` and draw the best.

    Returns doc_id, n_words, n_features (n-grams of 1 to ``how.longest`` words,
    repeats counted), weight, score and rank (1 for the highest score; null for
    documents not drawn). Texts are scanned whole. A null or empty text has no
    n-grams and weight 0; an empty target or document table counts as zero
    everywhere. Rows with equal ids share their noise and are scored one by one;
    rows without an id rank first among equal scores. Other columns are ignored.
    """
    counted = stored(bucket_counts(documents.select(F.col("doc_id").cast("long").alias("id"), "text"), how), "ngrams")
    wanted = bucket_counts(target.select(F.lit(None).cast("long").alias("id"), "text"), how)
    gains = bucket_gains(bucket_totals(counted, how.buckets), bucket_totals(wanted, how.buckets))
    scored = (document_weights(counted, gains)
              .withColumn("score", F.col("weight") + gumbel_noise(F.col("id"), how.seed))
              .withColumn("eligible", F.col("n_words") >= how.least_words))
    return ranked(scored, how.percent).select(F.col("id").alias("doc_id"), "n_words", "n_features", "weight", "score", "rank")
