"""Find benchmark passages in documents by winnowed fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxhash.llm.repeats import NO_ID, column, keyed
from taxhash.llm.textscan import BASES, RollingHash, byte_table, minimiser_runs, owner, text_slices, word_codes, word_spans

WINDOW_WORDS = 13
GRAM_WORDS = 5
# A document is contaminated when 1 / HIT_SHARE of its words or more are hit.
HIT_SHARE = 20

# Words are letters, digits and everything beyond ASCII; A-Z count as a-z.
WORD_BYTES = byte_table(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

# Fingerprints of the benchmark as a bit table of fixed size, sent to all tasks.
# It only saves work: fingerprints that share a bit go on to the exact join.
FILTER_BITS = 23

WINDOW = "length int, hash long, check long"


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all lower-cased words and the word offsets of each text."""
    starts, ends, words = word_spans(data, offsets, WORD_BYTES)
    return word_codes(LOWER[data], starts, ends), words


def slot(fingerprints: np.ndarray) -> np.ndarray:
    return (fingerprints >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def benchmark_windows(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    """(item, length, hash, check, slot) of every window of every item.

    An item of fewer words than a window is one window of its own length.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, _, data, offsets in text_slices(batch.column("text")):
                codes, words = words_of(data, offsets)
                one, two = RollingHash(codes), RollingHash(codes, BASES[1])
                first, end, _, key = minimiser_runs(codes, words, window, gram)
                begin = np.repeat(first - (np.cumsum(end - first) - (end - first)), end - first) + np.arange(int((end - first).sum()))
                mark, length = np.repeat(key, end - first), np.full(len(begin), window)
                sizes = np.diff(words)
                short = np.flatnonzero((sizes > 0) & (sizes < window))
                begin = np.concatenate((begin, words[short]))
                length = np.concatenate((length, sizes[short]))
                mark = np.concatenate((mark, one.spans(words[short], words[short + 1])))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("item").take(pa.array(owner(words, begin) + first_row)), pa.array(length.astype(np.int32)),
                     pa.array(one.spans(begin, begin + length).view(np.int64)), pa.array(two.spans(begin, begin + length).view(np.int64)),
                     pa.array(slot(mark))], ["item", "length", "hash", "check", "slot"])

    return (benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string").alias("text"))
            .mapInArrow(scan, f"item string, {WINDOW}, slot long"))


def document_windows(texts: DataFrame, taken: np.ndarray, short_lengths: list[int], window: int, gram: int) -> DataFrame:
    """(doc, sig, n_words, at, length, hash, check) of the windows worth a join.

    Winnowing keeps the least gram of every window. Where its bit is ``taken``
    by the benchmark, the windows around it go on. A document without such
    windows has one row of length 0.
    """
    shared = texts.sparkSession.sparkContext.broadcast(np.packbits(taken))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(shared.value).view(bool)
        for batch in batches:
            doc, sig = column(batch, "doc"), column(batch, "sig")
            for first_row, end_row, data, offsets in text_slices(batch.column("text")):
                codes, words = words_of(data, offsets)
                first, end, _, key = minimiser_runs(codes, words, window, gram)
                kept = bits[slot(key)]
                first, count = first[kept], (end - first)[kept]
                begin = [np.repeat(first - (np.cumsum(count) - count), count) + np.arange(int(count.sum()))]
                length = [np.full(len(begin[0]), window)]
                one = RollingHash(codes)
                for size in short_lengths:
                    at = np.flatnonzero(bits[slot(one.windows(size))])
                    at = at[at + size <= words[owner(words, at) + 1]]
                    begin.append(at)
                    length.append(np.full(len(at), size))
                begin, length = np.concatenate(begin), np.concatenate(length)
                row = owner(words, begin)
                hashes = [h.spans(begin, begin + length).view(np.int64) for h in (one, RollingHash(codes, BASES[1]))]
                none = np.setdiff1d(np.arange(end_row - first_row), row)
                row, at = np.concatenate((row, none)), np.concatenate((begin - words[row], np.zeros(len(none), np.int64)))
                length = np.concatenate((length, np.zeros(len(none), np.int64)))
                hashes = [np.concatenate((h, sig[none + first_row])) for h in hashes]  # spread, and of no window's length
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc[row + first_row]), pa.array(sig[row + first_row]), pa.array(np.diff(words)[row].astype(np.int64)),
                     pa.array(at.astype(np.int32)), pa.array(length.astype(np.int32)), *map(pa.array, hashes)],
                    ["doc", "sig", "n_words", "at", "length", "hash", "check"])

    return texts.mapInArrow(scan, f"doc long, sig long, n_words long, at int, {WINDOW}")


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, gram: int = GRAM_WORDS) -> DataFrame:
    """Which words of each document lie in a window of a benchmark item.

    Words are letters, digits and characters beyond ASCII, with A-Z lowered. A
    window is ``window`` consecutive words of an item; a shorter item is one
    window. Returns doc_id, sig (hash of the text), n_words, n_hit (words
    inside any occurrence of a window), items (ids of the items found, as
    sorted strings) and contaminated: n_hit > 0 and at least a twentieth of
    the words.

    Each window of a document keeps its least gram; those that the benchmark
    also has are extended to whole windows, which are joined exactly. Every
    shared span of ``window`` words is found. Null or empty texts have no words
    and are never hit. Rows with equal id and text are reported once. Items
    without an id hit words but are not listed. Other columns are ignored.
    """
    items = benchmark_windows(benchmark, window, gram)
    taken = np.zeros(1 << FILTER_BITS, bool)
    words = items.groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int))) as bits")).collect()
    for r in words:  # at most 2^23 / 64 rows
        taken[r["word"] * 64:(r["word"] + 1) * 64] = np.unpackbits(np.array([r["bits"]], "<i8").view(np.uint8), bitorder="little")
    short_lengths = sorted(r["length"] for r in items.where(F.col("length") < window).select("length").distinct().collect())

    found = items.groupBy("length", "hash", "check").agg(F.collect_set("item").alias("items"), F.lit(True).alias("hit"))
    spans = F.array_sort(F.collect_list(F.when(F.col("hit"), F.struct("at", "length"))))
    union = F.aggregate(spans, F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")), lambda s, w: F.struct(
        F.greatest(s["end"], (w["at"] + w["length"]).cast("long")).alias("end"),
        (s["n"] + F.greatest(F.lit(0), w["at"] + w["length"] - F.greatest(s["end"], w["at"]))).alias("n")), lambda s: s["n"])
    return (document_windows(keyed(documents), taken, short_lengths, window, gram)
            .join(found, ["length", "hash", "check"], "left")
            .groupBy("doc", "sig").agg(F.max("n_words").alias("n_words"), union.alias("n_hit"),
                                       F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
            .select(F.when(F.col("doc") != NO_ID, F.col("doc")).alias("doc_id"), "sig", "n_words", "n_hit", "items",
                    ((F.col("n_hit") > 0) & (HIT_SHARE * F.col("n_hit") >= F.col("n_words"))).alias("contaminated")))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns, that ``find_contamination`` does not mark."""
    marked = find_contamination(documents, benchmark).where("contaminated").select(
        F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "sig")
    rows = documents.select(F.struct("*").alias("row"))
    same = (F.coalesce(F.col("row.doc_id").cast("long"), F.lit(NO_ID)) == marked["doc_id"]) & (F.xxhash64("row.text") == marked["sig"])
    return rows.join(marked, same, "left_anti").select("row.*")
