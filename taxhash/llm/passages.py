"""Remove repeated passages of words: every occurrence but the first."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxhash.llm.repeats import column, cut, keyed, packed_runs, repeated_spans, word_units
from taxhash.llm.textscan import minimiser_runs, owner, text_slices

WINDOW_WORDS = 20
MINIMISER_WORDS = 4


def super_windows(texts: DataFrame, window: int, gram: int) -> DataFrame:
    """(key, doc, sig, run, shared): every run of windows that share their minimiser.

    ``shared`` tells that the same batch has the minimiser again.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, sig, found = column(batch, "doc"), column(batch, "sig"), []
            for first_row, _, data, offsets in text_slices(batch.column("text")):
                codes, words, _, _ = word_units(data, offsets)
                first, _, _, key = minimiser_runs(codes, words, window, gram)
                row = owner(words, first)
                found.append((key.view(np.int64), row + first_row, first - words[row]))
            if found:
                key, row, run = map(np.concatenate, zip(*found, strict=True))
                _, which, count = np.unique(key, return_inverse=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(doc[row]), pa.array(sig[row]), pa.array(run), pa.array((count > 1)[which])],
                                                 ["key", "doc", "sig", "run", "shared"])

    return texts.mapInArrow(scan, "key long, doc long, sig long, run long, shared boolean")


def repeated_minimisers(runs: DataFrame) -> DataFrame:
    """The runs whose minimiser occurs more than once.

    Runs that know it from their own batch are dealt out by document instead of
    by minimiser, so a minimiser that much of the corpus has does not meet in
    one task.
    """
    repeated = runs.groupBy("key").count().where("count > 1").select(F.col("key").alias("repeated"))
    at = F.when(F.col("shared"), F.xxhash64("doc", "run")).otherwise(F.col("key"))
    return runs.join(repeated, at == F.col("repeated"), "left").where("shared or repeated is not null").select("doc", "sig", "run")


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW_WORDS, gram: int = MINIMISER_WORDS) -> DataFrame:
    """Cut each word covered by a window of words that also starts earlier.

    Words are runs of bytes other than ASCII white space, taken unchanged.
    Earlier means a smaller doc_id, or the same document and an earlier start;
    windows are judged on the input, not on what is left.

    Consecutive windows that share a minimiser (the least of their
    ``gram``-word hashes) travel as one packed string to the bucket of that
    minimiser, where sorting finds the equal windows. Minimisers that occur
    once in the corpus cannot repeat a window and do not travel.

    Returns doc_id, n_units (words), n_removed, n_spans, kept (bytes, words
    joined by one space) and kept_sha256. A null or empty text has no words;
    a text shorter than a window stays whole. Rows with equal id and text are
    one document and get the same result each. Rows without an id come first
    in the order. Other columns are ignored.
    """
    texts = keyed(documents)
    chosen = repeated_minimisers(super_windows(texts, window, gram))
    packed = packed_runs(texts, chosen, word_units, window, gram, first_stays=True)
    return cut(texts, repeated_spans(packed, word_units, window, first_stays=True), word_units, b" ")
