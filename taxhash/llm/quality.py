"""Score text quality with a support vector machine on Naive Bayes features."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxhash.llm.repeats import word_units
from taxhash.llm.textscan import owner, text_slices

# Hashed byte n-grams, and word n-grams that repeat one word; each is an
# indicator: in the text or not.
GRAM_BYTES = (2, 4)
SAME_WORDS = range(2, 10)
FEATURES = 1 << 16
# Bound of the sample that the support vector machine is fitted on, per class.
FIT_DOCUMENTS = 4000


@dataclass
class QualityModel:
    ratios: np.ndarray    # log-count ratio of each feature
    weights: np.ndarray   # of the scaled, normalised features; the last is the bias
    slope: float          # from margin to log odds
    shift: float

    def score(self, features: np.ndarray) -> float:
        scaled = self.ratios[features]
        margin = self.weights[-1] + float(scaled @ self.weights[features]) / (float(np.sqrt(scaled @ scaled)) or 1.0)
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -50, 50))))


def indicators(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """The distinct features of each text of a slice, ascending."""
    wide = data.astype(np.uint32)
    hashes = []
    for size in GRAM_BYTES:
        code = np.full(max(0, len(data) - size + 1), size, np.uint32)
        for j in range(size):
            code = code * np.uint32(0x01000193) + wide[j:j + len(code)]
        hashes.append((code * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(np.intp))
    codes, words, _, _ = word_units(data, offsets)
    same = codes[1:] == codes[:-1]
    same[words[(words > 0) & (words < len(codes))] - 1] = False
    repeats: dict[int, list[int]] = {}
    for size in SAME_WORDS:
        for text in np.unique(owner(words, np.flatnonzero(same))).tolist():
            repeats.setdefault(text, []).append(FEATURES - size)
        same = same[1:] & same[:-1]
    seen = np.zeros(FEATURES, bool)
    for text, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        for size, code in zip(GRAM_BYTES, hashes, strict=True):
            seen[code[a:max(a, b - size + 1)]] = True
        seen[repeats.get(text, [])] = True
        found = np.flatnonzero(seen)
        seen[found] = False
        yield found


def class_counts(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Texts of each class (0, 1) that hold each feature, over all of (text, label)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, FEATURES), np.int64)
        for batch in batches:
            labels = batch.column("label").to_numpy()
            for first_row, _, data, offsets in text_slices(batch.column("text")):
                for row, found in enumerate(indicators(data, offsets), first_row):
                    counts[labels[row], found] += 1
        held = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[0, held]), pa.array(counts[1, held])], ["feature", "low", "high"])

    counts = np.zeros((2, FEATURES))
    for r in (labelled.select("text", "label").mapInArrow(scan, "feature long, low long, high long")
              .groupBy("feature").agg(F.sum("low").alias("low"), F.sum("high").alias("high")).collect()):
        counts[:, r["feature"]] = r["low"], r["high"]
    return counts[0], counts[1]


def fit_hinge(rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, cost: float = 1.0, passes: int = 15) -> np.ndarray:
    """Dual coordinate descent for a linear machine with hinge loss.

    Rows are feature lists, scaled by ``ratios`` and normalised; a constant
    feature carries the bias.
    """
    rng = np.random.default_rng(3)
    scaled = [(s / (np.sqrt(s @ s) or 1.0)).astype(np.float32) for s in (ratios[r] for r in rows)]
    square = np.array([s @ s + 1.0 for s in scaled])
    weights, alpha = np.zeros(len(ratios) + 1), np.zeros(len(rows))
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            gradient = labels[i] * (weights[rows[i]] @ scaled[i] + weights[-1]) - 1
            new = min(max(alpha[i] - gradient / square[i], 0.0), cost)
            if new != alpha[i]:
                step = (new - alpha[i]) * labels[i]
                weights[rows[i]] += step * scaled[i]
                weights[-1] += step
                alpha[i] = new
    return weights


def fit_odds(margins: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Logistic slope and shift from margins to labels (-1, 1), lightly held to (2, 0)."""
    at, held = np.array([2.0, 0.0]), 1e-2 * len(margins)
    x = np.column_stack((margins, np.ones(len(margins))))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ at))
        gradient = x.T @ (p - (labels > 0)) + held * (at - [2.0, 0.0])
        at = at - np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + held * np.eye(2), gradient)
    return float(max(at[0], 0.1)), float(at[1])


def train_quality_model(documents: DataFrame, labels: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> QualityModel | None:
    """Fit on the documents that ``labels`` (doc_id, label 0 or 1) marks.

    The log-count ratios come from all labelled texts. The machine itself is
    fitted on about ``fit_documents`` documents of each class, spread by the
    hash of their ids. None if a class has no document.
    """
    known = labels.where("doc_id is not null and label in (0, 1)").select("doc_id", F.col("label").cast("int").alias("label")).distinct()
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None
    # labels grow with the corpus, so they are never broadcast here
    low, high = class_counts(texts.join(known.hint("merge"), "doc_id"))
    if not low.any() or not high.any():
        return None
    ratios = np.log((high + 1) / (high + 1).sum()) - np.log((low + 1) / (low + 1).sum())

    share = F.when(F.col("label") == 1, fit_documents / sizes[1]).otherwise(fit_documents / sizes[0])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1_000_003)) / 1_000_003

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [f.astype(np.uint16).tobytes() for _, _, data, offsets in text_slices(batch.column("text")) for f in indicators(data, offsets)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), pa.array(found, pa.binary())], ["doc_id", "label", "features"])

    # bounded: about twice fit_documents ids
    sample = (texts.join(F.broadcast(known.where(draw < share)), "doc_id").select("doc_id", "label", "text")
              .mapInArrow(scan, "doc_id long, label int, features binary").orderBy("doc_id", "features").collect())
    rows = [np.frombuffer(r["features"], np.uint16) for r in sample]
    signs = np.array([1.0 if r["label"] else -1.0 for r in sample])
    if len(np.unique(signs)) < 2:
        return None
    model = QualityModel(ratios, fit_hinge(rows, signs, ratios), 1.0, 0.0)
    odds = np.array([model.score(r) for r in rows])
    model.slope, model.shift = fit_odds(np.log(odds / (1 - odds)), signs)
    return model


def quality_scores(column: pa.Array, model: QualityModel | None) -> np.ndarray:
    """The score of every text of a column; 1 for all without a model."""
    if model is None:
        return np.ones(len(column))
    return np.array([model.score(f) for _, _, data, offsets in text_slices(column) for f in indicators(data, offsets)], float)


def score_quality(documents: DataFrame, model: QualityModel | None) -> DataFrame:
    """(doc_id, score) of every document: near 1 for good text, near 0 for bad.

    The whole text counts. A null text is an empty one, whose score is that of
    the bias. Without a model every score is 1. Repeated rows get a row each.
    Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(quality_scores(batch.column("text"), shared.value))], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, "doc_id long, score double")


def keep_good_documents(documents: DataFrame, model: QualityModel | None, least: float = 0.5) -> DataFrame:
    """The documents, all columns, whose score is ``least`` or more."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    at = documents.columns.index("text")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(quality_scores(batch.column(at), shared.value) >= least))

    return documents.mapInArrow(scan, documents.schema)
