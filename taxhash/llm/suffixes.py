"""Remove repeated byte strings, found by sorting a sparse set of suffixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from taxhash.llm.repeats import byte_units, column, cut, keyed, packed_runs, repeated_spans
from taxhash.llm.textscan import binary_slices, minimiser_runs, owner, text_slices

LENGTH_BYTES = 400
# Leading bytes by which suffixes are ordered; a multiple of 8.
LEAD_BYTES = 64


def anchored_suffixes(texts: DataFrame, length: int, lead: int) -> DataFrame:
    """(lead, doc, sig, run): one suffix per run of windows, by its leading bytes.

    Each window of ``length`` bytes has one suffix start inside it, chosen by
    its content, so two equal windows hold the same suffix start.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, sig = column(batch, "doc"), column(batch, "sig")
            for first_row, _, data, offsets in text_slices(batch.column("text")):
                codes, _, _, _ = byte_units(data, offsets)
                first, _, at, _ = minimiser_runs(codes, offsets, length, lead)
                row = owner(offsets, first)
                yield pa.RecordBatch.from_arrays(
                    [binary_slices(data, at, at + lead), pa.array(doc[row + first_row]), pa.array(sig[row + first_row]),
                     pa.array((first - offsets[row]).astype(np.int64))], ["lead", "doc", "sig", "run"])

    return texts.mapInArrow(scan, "lead binary, doc long, sig long, run long")


def multikey_sort(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order rows of 64-bit words; only ties go on to the next word.

    Returns the order and, in that order, the group of equal rows of each.
    """
    order = np.argsort(words[:, 0], kind="stable")
    value = words[order, 0]
    group = np.concatenate(([0], np.cumsum(value[1:] != value[:-1])))
    for level in range(1, words.shape[1]):
        tied = np.flatnonzero(np.bincount(group)[group] > 1)
        if not len(tied):
            break
        value = words[order[tied], level]
        inner = np.lexsort((value, group[tied]))
        order[tied] = order[tied][inner]
        edge = np.ones(len(group), bool)
        edge[1:] = group[1:] != group[:-1]
        value = value[inner]
        split = np.flatnonzero(value[1:] != value[:-1]) + 1
        edge[tied[split]] = True
        group = np.cumsum(edge) - 1
    return order, group


def repeated_suffixes(suffixes: DataFrame) -> DataFrame:
    """(doc, sig, run) of the suffixes that share their leading bytes with another.

    Spark samples the splitters and deals the suffixes out by range. Suffixes
    with equal leading bytes may lie on both sides of a splitter, so the
    groups at the two ends of a partition are kept for the exact comparison.
    """

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        leads = b"".join(table.column("lead").to_pylist())
        words = np.frombuffer(leads, ">u8").reshape(table.num_rows, -1).astype(np.uint64)
        order, group = multikey_sort(words)
        kept = order[(np.bincount(group)[group] > 1) | (group == 0) | (group == group[-1])]
        yield from table.select(["doc", "sig", "run"]).take(pa.array(np.sort(kept))).combine_chunks().to_batches()

    return (suffixes.repartitionByRange("lead", "doc", "run")
            .mapInArrow(neighbours, "doc long, sig long, run long"))


def remove_repeated_strings(documents: DataFrame, length: int = LENGTH_BYTES, lead: int = LEAD_BYTES) -> DataFrame:
    """Cut each byte covered by a ``length``-byte string that also starts elsewhere.

    Elsewhere includes the same document, and occurrences may overlap; no
    string crosses documents, and strings are judged on the input. All
    occurrences go, the first too.

    A sparse suffix array finds the candidates: suffixes start at places chosen
    by content, sampled splitters deal them out by their leading bytes, and
    each partition sorts its own by multikey quicksort. Around suffixes whose
    leading bytes repeat, all ``length``-byte strings are then compared.

    Returns doc_id, n_units (bytes), n_removed, n_spans, kept (bytes; a cut may
    fall inside a character) and kept_sha256. A null text is empty; a text
    shorter than ``length`` stays whole. Repeated rows are copies of each
    other. Other columns are ignored.
    """
    texts = keyed(documents)
    chosen = repeated_suffixes(anchored_suffixes(texts, length, lead))
    packed = packed_runs(texts, chosen, byte_units, length, lead, first_stays=False)
    return cut(texts, repeated_spans(packed, byte_units, length, first_stays=False), byte_units, None)
