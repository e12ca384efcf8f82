"""Tell the language of texts with a small convolutional network over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxhash.llm.textscan import text_slices

WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
EMBEDDING = 6
# Bounds of the training sample: documents of each language, windows of each document.
DOCUMENTS_PER_LANGUAGE = 1000
WINDOWS_PER_DOCUMENT = 4
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Per tap and byte the output of each filter, and the layer above the pools."""

    languages: list[str]
    taps: dict[int, np.ndarray]    # filter width -> (width, 256, FILTERS)
    bias: np.ndarray               # (len(WIDTHS) * FILTERS,)
    dense: np.ndarray              # (len(bias) + 1, languages)

    def pools(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The largest output of each filter in each window, and where it is."""
        top, at = [], []
        for width, taps in self.taps.items():
            size = windows.shape[1] - width + 1
            out = taps[0][windows[:, :size]]
            for j in range(1, width):
                out += taps[j][windows[:, j:j + size]]
            where = out.argmax(axis=1)
            at.append(where)
            top.append(np.take_along_axis(out, where[:, None], axis=1)[:, 0])
        return np.concatenate(top, axis=1), np.concatenate(at, axis=1)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        out = [np.empty((0, len(self.languages)), np.float32)]
        for i in range(0, len(windows), 64):
            top = []
            for width, taps in self.taps.items():
                size = windows.shape[1] - width + 1
                total = taps[0].take(windows[i:i + 64, :size], axis=0)
                for j in range(1, width):
                    total += taps[j].take(windows[i:i + 64, j:j + size], axis=0)
                top.append(total.max(axis=1))
            out.append(softmax(np.maximum(np.concatenate(top, axis=1) + self.bias, 0) @ self.dense[:-1] + self.dense[-1]))
        return np.concatenate(out)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def windows_of(data: np.ndarray, offsets: np.ndarray, size: int = WINDOW_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a slice cut into windows, the last of each padded with zeros.

    Returns the windows and the number of windows of each text, at least one.
    """
    lengths = np.diff(offsets)
    counts = np.maximum(1, -(-lengths // size))
    begins = (np.cumsum(counts) - counts) * size
    padded = np.zeros(int(counts.sum()) * size, np.uint8)
    padded[np.arange(len(data)) + np.repeat(begins - offsets[:-1], lengths)] = data
    return padded.reshape(-1, size), counts


def sample_windows(examples: DataFrame, per_language: int, per_document: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows and languages of a bounded sample, spread by the hash of doc_id."""
    counts = {r["lang"]: r["count"] for r in examples.groupBy("lang").count().collect()}
    if not counts:
        return np.empty((0, WINDOW_BYTES), np.uint8), np.empty(0, object)
    share = F.create_map(*[x for lang, n in counts.items() for x in (F.lit(lang), F.lit(per_language / n))])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_003)) / 1_000_003

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, windows = batch.column("lang").to_pylist(), []
            for first_row, _, data, offsets in text_slices(batch.column("text")):
                cut, counts = windows_of(data, offsets)
                begin = np.cumsum(counts) - counts
                for row, (b, n) in enumerate(zip(begin, counts, strict=True)):
                    chosen = b + np.arange(min(n, per_document)) * n // min(n, per_document)
                    windows += [(langs[first_row + row], cut[i].tobytes()) for i in chosen]
            yield pa.RecordBatch.from_arrays([pa.array([w[0] for w in windows], pa.string()), pa.array([w[1] for w in windows], pa.binary())],
                                             ["lang", "window"])

    rows = (examples.where(draw < share[F.col("lang")]).select("lang", "text")
            .mapInArrow(scan, "lang string, window binary").orderBy("lang", "window").collect())
    return (np.frombuffer(b"".join(r["window"] for r in rows), np.uint8).reshape(-1, WINDOW_BYTES),
            np.array([r["lang"] for r in rows], object))


def fit_network(windows: np.ndarray, labels: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.01) -> LanguageModel:
    """Train by Adam on cross entropy; languages weigh the same however many windows they have."""
    rng = np.random.default_rng(7)
    languages, target = np.unique(labels.astype(str), return_inverse=True)
    weight = (len(target) / (len(languages) * np.bincount(target)))[target].astype(np.float32)
    params = {"embed": rng.normal(0, 0.5, (256, EMBEDDING)), "bias": np.zeros(len(WIDTHS) * FILTERS),
              "dense": np.vstack((rng.normal(0, 0.2, (len(WIDTHS) * FILTERS, len(languages))), np.zeros(len(languages))))}
    params |= {w: rng.normal(0, 0.4, (w, EMBEDDING, FILTERS)) for w in WIDTHS}
    moment = {n: [np.zeros_like(p), np.zeros_like(p)] for n, p in params.items()}

    def model() -> LanguageModel:
        taps = {w: np.einsum("be,jef->jbf", params["embed"], params[w]).astype(np.float32) for w in WIDTHS}
        return LanguageModel(languages.tolist(), taps, params["bias"].astype(np.float32), params["dense"].astype(np.float32))

    step = 0
    for _ in range(epochs):
        for chosen in np.array_split(rng.permutation(len(windows)), max(1, len(windows) // batch)):
            x, y, net = windows[chosen], target[chosen], model()
            top, at = net.pools(x)
            hidden = np.maximum(top + net.bias, 0)
            error = softmax(hidden @ net.dense[:-1] + net.dense[-1])
            error[np.arange(len(y)), y] -= 1
            error *= weight[chosen, None] / len(y)
            back = (error @ net.dense[:-1].T) * (hidden > 0)
            grads = {"dense": np.vstack((hidden.T @ error, error.sum(0))), "bias": back.sum(0), "embed": np.zeros_like(params["embed"])}
            for k, w in enumerate(WIDTHS):
                own = slice(k * FILTERS, (k + 1) * FILTERS)
                grads[w] = np.zeros_like(params[w])
                for j in range(w):
                    by_byte = np.zeros((256, FILTERS))
                    np.add.at(by_byte, (np.take_along_axis(x, at[:, own] + j, axis=1), np.arange(FILTERS)), back[:, own])
                    grads[w][j] = params["embed"].T @ by_byte
                    grads["embed"] += by_byte @ params[w][j].T
            step += 1
            for n, g in grads.items():
                m, v = moment[n]
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                params[n] -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return model()


def train_language_model(examples: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE,
                         per_document: int = WINDOWS_PER_DOCUMENT) -> LanguageModel | None:
    """Fit the network on (doc_id, text, lang); None without labelled texts.

    At most about ``per_language`` documents of each language and
    ``per_document`` windows of each document are used.
    """
    usable = examples.where("lang is not null and text is not null")
    windows, labels = sample_windows(usable, per_language, per_document)
    return fit_network(windows, labels) if len(windows) else None


def predict_language(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """(doc_id, lang_pred, score) of every document, from its whole text.

    The text is cut into fixed-length windows; their class probabilities are
    averaged, and the highest one is the score. A text that is null or has no
    letter is ``und`` with score 0, as is every text without a model. Repeated
    rows get a row each. Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        for batch in batches:
            names, scores = [], []
            for _, _, data, offsets in text_slices(batch.column("text")) if net else ():
                windows, counts = windows_of(data, offsets)
                mean = np.add.reduceat(net.probabilities(windows), np.cumsum(counts) - counts, axis=0) / counts[:, None]
                names += [net.languages[i] for i in mean.argmax(axis=1)]
                scores += np.minimum(1, mean.max(axis=1)).tolist()
            if not net:
                names, scores = [UNDETERMINED] * batch.num_rows, [0.0] * batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("letters"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "letters", "lang", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return (documents.select(F.col("doc_id").cast("long"), letters.alias("letters"), F.col("text").cast("string"))
            .mapInArrow(scan, "doc_id long, letters boolean, lang string, score double")
            .select("doc_id", F.when(F.col("letters"), F.col("lang")).otherwise(UNDETERMINED).alias("lang_pred"),
                    F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score")))
