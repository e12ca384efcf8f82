"""Find and cut windows of text that occur more than once in a corpus.

Shared steps of the substring operators. A window is a fixed number of
consecutive units (bytes or words) of one document. Consecutive windows that
share their least gram form a run, and equal windows always meet in runs with
the same gram. The operators differ in how they pick the runs worth comparing;
from there on:

1. ``packed_runs`` sends each such run as one string to the bucket of its gram.
   Equal runs of one batch are settled on the spot, so a passage that a large
   share of the corpus repeats reaches its bucket once per batch.
2. ``repeated_spans`` compares the windows of a bucket, sorted by gram.
3. ``cut`` brings the repeated spans back to their documents.

A document is known by its id and a hash of its text. Rows without an id are
ordered before all others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxhash.llm.textscan import (BASES, BYTE_CODES, RollingHash, binary_slices, byte_table, covered,
                                  inside_text, minimiser_runs, mix, owner, text_slices, true_runs, word_codes, word_spans)

NO_ID = -(1 << 63)
WORD_BYTES = byte_table(b" \t\n\v\f\r")

# (codes, offsets per text, byte starts, byte ends) of the units of a slice
Units = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def byte_units(data: np.ndarray, offsets: np.ndarray) -> Units:
    at = np.arange(len(data) + 1)
    return BYTE_CODES[data], offsets, at[:-1], at[1:]


def word_units(data: np.ndarray, offsets: np.ndarray) -> Units:
    starts, ends, words = word_spans(data, offsets, WORD_BYTES)
    return word_codes(data, starts, ends), words, starts, ends


def keyed(documents: DataFrame) -> DataFrame:
    """(doc, sig, text): id, hash of the text, text."""
    return documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"),
                            F.xxhash64("text").alias("sig"), F.col("text").cast("string").alias("text"))


def column(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).to_numpy(zero_copy_only=False)


def packed_runs(texts: DataFrame, chosen: DataFrame, units: Callable[..., Units], window: int, gram: int,
                first_stays: bool) -> DataFrame:
    """(key, doc, sig, start, windows, packed) for the chosen runs of each document.

    ``chosen``: (doc, sig, run), the first window of each run to compare.
    ``packed`` is null where the batch alone shows that all windows of the run
    are repeats.
    """
    wanted = chosen.groupBy("doc", "sig").agg(F.collect_list("run").alias("runs"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, sig, runs = column(batch, "doc"), column(batch, "sig"), batch.column("runs")
            listed, ends = runs.flatten().to_numpy(zero_copy_only=False), np.cumsum(runs.value_lengths().to_numpy())
            keys, rows, starts, counts, digests, packed = [], [], [], [], [], []
            for first_row, end_row, data, offsets in text_slices(batch.column("text")):
                codes, unit_offsets, byte_starts, byte_ends = units(data, offsets)
                first, end, _, key = minimiser_runs(codes, unit_offsets, window, gram)
                row = owner(unit_offsets, first)
                start = first - unit_offsets[row]
                low = ends[first_row - 1] if first_row else 0
                of = np.searchsorted(ends, np.arange(low, ends[end_row - 1]), "right") - first_row
                kept = np.isin((row << 32) | start, (of << 32) | listed[low:ends[end_row - 1]])
                first, end, key, row, start = first[kept], end[kept], key[kept], row[kept], start[kept]
                last = end + window - 1
                keys.append(key)
                rows.append(row + first_row)
                starts.append(start)
                counts.append(end - first)
                digests.append(RollingHash(codes, BASES[1]).spans(first, last) + (end - first).astype(np.uint64))
                packed.append(binary_slices(data, byte_starts[first], byte_ends[last - 1]))
            if not keys:
                continue
            key, row, start, count, digest = map(np.concatenate, (keys, rows, starts, counts, digests))
            if not len(key):
                continue
            order = np.lexsort((start, sig[row], doc[row], digest, key))
            fresh = np.ones(len(order), bool)
            fresh[1:] = (digest[order][1:] != digest[order][:-1]) | (key[order][1:] != key[order][:-1])
            group = np.cumsum(fresh) - 1
            leader = order[fresh][group]
            same_place = (doc[row[order]] == doc[row[leader]]) & (sig[row[order]] == sig[row[leader]]) & (start[order] == start[leader])
            settled = ~fresh & ~same_place if first_stays else np.bincount(group)[group] > 1
            sent = pa.chunked_array(packed).combine_chunks().take(pa.array(order[fresh]))
            yield _rows(key[order[fresh]], row[order[fresh]], start, count, order[fresh], doc, sig, sent)
            done = order[settled]
            if len(done):
                yield _rows(mix(digest[done] + row[done].astype(np.uint64)), row[done], start, count, done, doc, sig,
                            pa.nulls(len(done), pa.binary()))

    def _rows(key, row, start, count, at, doc, sig, packed):
        return pa.RecordBatch.from_arrays(
            [pa.array(key.view(np.int64)), pa.array(doc[row]), pa.array(sig[row]), pa.array(start[at].astype(np.int64)),
             pa.array(count[at].astype(np.int32)), packed], ["key", "doc", "sig", "start", "windows", "packed"])

    return texts.join(wanted, ["doc", "sig"]).mapInArrow(
        pack, "key long, doc long, sig long, start long, windows int, packed binary")


def repeated_spans(runs: DataFrame, units: Callable[..., Units], window: int, first_stays: bool) -> DataFrame:
    """(doc, sig, start, length) in units, for windows that occur more than once.

    ``first_stays``: the occurrence with the least (doc, sig, start) is not a
    repeat; otherwise all occurrences are.
    """
    names = ("hash", "check", "doc", "sig", "at", "told", "key", "row")

    def spans(w: dict[str, np.ndarray], hit: np.ndarray) -> pa.RecordBatch:
        at, row = w["at"][hit], w["row"][hit]
        edge = np.flatnonzero((row[1:] != row[:-1]) | (at[1:] != at[:-1] + 1)) + 1
        first = np.concatenate(([0], edge))
        last = np.concatenate((edge, [len(at)])) - 1
        return pa.RecordBatch.from_arrays(
            [pa.array(w["doc"][hit][first]), pa.array(w["sig"][hit][first]), pa.array(at[first]),
             pa.array(at[last] - at[first] + window)], ["doc", "sig", "start", "length"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # distinct windows of the last gram so far: its rows may go on
        for batch in batches:
            settled = batch.filter(batch.column("packed").is_null())
            if settled.num_rows:
                yield pa.RecordBatch.from_arrays(
                    [settled.column("doc"), settled.column("sig"), settled.column("start"),
                     pa.array(column(settled, "windows").astype(np.int64) + window - 1)], ["doc", "sig", "start", "length"])
            batch = batch.filter(batch.column("packed").is_valid())
            key, doc, sig, start = (column(batch, n) for n in ("key", "doc", "sig", "start"))
            for first_row, _, data, offsets in text_slices(batch.column("packed"), 1 << 20):
                codes, unit_offsets, _, _ = units(data, offsets)
                at = np.flatnonzero(inside_text(unit_offsets, window))
                inner = owner(unit_offsets, at)
                row = inner + first_row
                w = dict(zip(names, (RollingHash(codes).windows(window)[at], RollingHash(codes, BASES[1]).windows(window)[at],
                                     doc[row], sig[row], start[row] + at - unit_offsets[inner], np.zeros(len(at), bool), key[row], row)))
                if held is not None and held["key"][0] == key[first_row]:
                    w = {n: np.concatenate((held[n], w[n])) for n in names}
                order = np.argsort(w["hash"], kind="stable")
                fresh = np.ones(len(order), bool)
                for n in ("hash", "check"):
                    same = w[n][order]
                    fresh[1:] = (same[1:] != same[:-1]) | (fresh[1:] if n == "check" else False)
                group = np.cumsum(fresh) - 1
                leader = order[fresh][group]
                if first_stays:
                    repeat = (w["doc"][order] != w["doc"][leader]) | (w["sig"][order] != w["sig"][leader]) | (w["at"][order] != w["at"][leader])
                else:
                    repeat = np.bincount(group)[group] > 1
                hit = np.zeros(len(order), bool)
                hit[order] = repeat
                new = np.flatnonzero(hit & ~w["told"])
                if len(new):
                    yield spans(w, new)
                distinct = np.sort(order[fresh])
                distinct = distinct[w["key"][distinct] == w["key"][-1]]
                held = {n: w[n][distinct] for n in names}
                held["told"] = hit[distinct] | held["told"]
                held["row"] = -1 - np.arange(len(distinct))

    return (runs.repartition("key").sortWithinPartitions("key", "doc", "sig", "start")
            .mapInArrow(compare, "doc long, sig long, start long, length long"))


def cut(texts: DataFrame, spans: DataFrame, units: Callable[..., Units], joined_by: bytes | None) -> DataFrame:
    """Remove the spans from their documents.

    Returns per document: doc_id, n_units, n_removed, n_spans (maximal removed
    runs), kept (the units left, as bytes; joined by ``joined_by`` where that
    is given) and kept_sha256.
    """
    listed = spans.groupBy("doc", "sig").agg(F.collect_list("start").alias("starts"), F.collect_list("length").alias("lengths"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, starts, lengths = column(batch, "doc"), batch.column("starts"), batch.column("lengths")
            counts = np.nan_to_num(starts.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
            ends = np.cumsum(counts)
            starts, lengths = (x.flatten().to_numpy(zero_copy_only=False) for x in (starts, lengths))
            for first_row, end_row, data, offsets in text_slices(batch.column("text")):
                _, unit_offsets, byte_starts, byte_ends = units(data, offsets)
                low, high = (ends[first_row - 1] if first_row else 0), ends[end_row - 1]
                begin = starts[low:high] + np.repeat(unit_offsets[:-1], counts[first_row:end_row])
                gone = covered(int(unit_offsets[-1]), begin, begin + lengths[low:high])
                n_removed = np.diff(np.concatenate(([0], np.cumsum(gone)))[unit_offsets])
                kept, n_spans = [], []
                for a, b in zip(unit_offsets[:-1].tolist(), unit_offsets[1:].tolist(), strict=True):
                    inside = gone[a:b]
                    n_spans.append(len(true_runs(inside)[0]) if inside.any() else 0)
                    if joined_by is None:
                        kept.append(data[a:b][~inside].tobytes())
                    else:
                        left = np.flatnonzero(~inside) + a
                        kept.append(joined_by.join([data[s:e].tobytes() for s, e in zip(byte_starts[left].tolist(), byte_ends[left].tolist(), strict=True)]))
                ids = doc[first_row:end_row]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, mask=ids == NO_ID), pa.array(np.diff(unit_offsets).astype(np.int64)), pa.array(n_removed.astype(np.int64)),
                     pa.array(n_spans, pa.int64()), pa.array(kept, pa.binary()), pa.array([hashlib.sha256(k).hexdigest() for k in kept])],
                    ["doc_id", "n_units", "n_removed", "n_spans", "kept", "kept_sha256"])

    return texts.join(listed, ["doc", "sig"], "left").select("doc", "text", "starts", "lengths").mapInArrow(
        remove, "doc_id long, n_units long, n_removed long, n_spans long, kept binary, kept_sha256 string")
