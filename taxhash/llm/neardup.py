"""Group near-duplicate documents by weighted minwise signatures made of darts.

Every element of a document owns a region as wide as its weight. Darts hit the
regions at random ranks; which darts, and where, depends on the element alone,
so documents that share an element share its darts. Each dart belongs to one
coordinate of the signature, which keeps its earliest dart. Two signatures
agree in a coordinate with a probability equal to the weighted Jaccard
similarity. The work for a document is its elements plus a fixed number of
darts, however long the signature.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxhash.llm.repeats import NO_ID, keyed, word_units
from taxhash.llm.storage import stored
from taxhash.llm.textscan import RollingHash, inside_text, mix, owner, text_slices
from taxhash.operators.graph import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
COORDINATES = 256
# 24 bands of 5 coordinates: a pair of similarity 0.8 shares one with probability 0.9999.
BANDS, BAND_WIDTH = 24, 5
# A group of more members is first compared in blocks; each block also gets about
# ANCHORS members common to all blocks of the group. What stays apart from the
# largest class of the group is then compared with all its members.
BLOCK, ANCHORS = 4096, 32

_STEP = np.uint64(0x9E3779B97F4A7C15)
_HIGH = np.uint64(0xFFFFFFFF00000000)


def dart_signatures(elements: np.ndarray, rows: np.ndarray, n_rows: int, weights: np.ndarray | None = None,
                    darts: float = COORDINATES * (log(COORDINATES) + 4)) -> np.ndarray:
    """One byte per coordinate for each of ``n_rows`` sets.

    ``elements`` are 64-bit hashes, ``rows`` the set of each, ``weights`` above
    0 (all 1 by default; then repeated elements count once). A set without
    elements gets zeros. ``darts``: how many to throw at each set; sets that
    have an empty coordinate then are thrown at again with twice as many.
    """
    layer = np.zeros(len(elements))
    width = np.ones(len(elements)) if weights is None else weights.astype(float)
    totals = np.bincount(rows, width, minlength=n_rows)
    if weights is not None:  # a region is a stack of layers of width 1 or less
        layers = np.ceil(width).astype(np.int64)
        layer = np.arange(int(layers.sum())) - np.repeat(np.cumsum(layers) - layers, layers)
        elements, rows, width = (np.repeat(x, layers) for x in (elements, rows, width))
    best = np.full(n_rows * COORDINATES, ~np.uint64(0))
    seed = mix(elements + layer.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
    limit, rank = darts / totals[rows], np.zeros(len(rows))
    open_width, at, count = width - layer, rows, 2
    number = np.uint64(1)
    while len(seed):
        draws = mix(seed[:, None] + (number + np.arange(count, dtype=np.uint64)) * _STEP)
        ranks = rank[:, None] + np.cumsum(-np.log(((draws >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)), axis=1)
        hit = ranks <= limit[:, None]
        where = mix(draws[hit] + _STEP)
        if weights is not None:
            inside = (mix(where) >> np.uint64(11)).astype(float) / (1 << 53) < np.broadcast_to(open_width[:, None], hit.shape)[hit]
        else:
            inside = slice(None)
        cell = np.broadcast_to(at[:, None] * COORDINATES, hit.shape)[hit] + (where >> np.uint64(56)).astype(np.int64)
        np.minimum.at(best, cell[inside], ((ranks[hit].view(np.uint64) & _HIGH) | (where & ~_HIGH))[inside])
        going = hit[:, -1]
        seed, limit, at, open_width, rank = seed[going], limit[going], at[going], open_width[going], ranks[going, -1]
        number, count = number + np.uint64(count), min(64, count * 2)
    out = (best & np.uint64(0xFF)).astype(np.uint8).reshape(n_rows, COORDINATES)
    lacking = (best == ~np.uint64(0)).reshape(n_rows, -1).any(axis=1)
    out[totals == 0] = 0
    again = np.flatnonzero(lacking & (totals > 0))
    if len(again):
        renumber = np.full(n_rows, -1)
        renumber[again] = np.arange(len(again))
        chosen = (renumber[rows] >= 0) & (layer == 0)
        out[again] = dart_signatures(elements[chosen], renumber[rows[chosen]], len(again), None if weights is None else width[chosen], darts * 2)
    return out


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word shingles of a slice and their texts; a shorter text is one shingle."""
    codes, words, _, _ = word_units(data, offsets)
    hashes = RollingHash(codes)
    at = np.flatnonzero(inside_text(words, size))
    sizes = np.diff(words)
    short = np.flatnonzero((sizes > 0) & (sizes < size))
    return (np.concatenate((hashes.windows(size)[at], hashes.spans(words[short], words[short + 1]))),
            np.concatenate((owner(words, at), short)))


def signatures(texts: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """(doc, sig, signature) of keyed documents; null where a text has no words."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for first_row, end_row, data, offsets in text_slices(batch.column("text")):
                elements, rows = shingles(data, offsets, size)
                some = np.bincount(rows, minlength=end_row - first_row) > 0
                made = dart_signatures(elements, rows, end_row - first_row)
                found += [s.tobytes() if ok else None for s, ok in zip(made, some, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("sig"), pa.array(found, pa.binary())], ["doc", "sig", "signature"])

    return texts.mapInArrow(scan, "doc long, sig long, signature binary")


def groups_of(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """The least row of each row's group, when rows are linked that ``near`` finds alike.

    ``near(i, others)`` tells which of the others are like row i. Each row is
    compared only with rows that no group has yet.
    """
    least, left = np.zeros(count, np.int64), np.arange(count)
    while len(left):
        first, waiting = left[0], [int(left[0])]
        least[first], left = first, left[1:]
        while waiting and len(left):
            alike = near(waiting.pop(), left)
            least[left[alike]] = first
            waiting += left[alike].tolist()
            left = left[~alike]
    return least


def runs_of_groups(batches: Iterator[pa.RecordBatch], by: list[str]) -> Iterator[pa.Table]:
    """Sorted batches cut anew so that each table holds whole groups of equal ``by``."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch])
        values = [table.column(n).to_numpy() for n in by]
        edges = np.flatnonzero(np.any([v[1:] != v[:-1] for v in values], axis=0)) + 1
        if len(edges):
            yield table.slice(0, edges[-1])
            table = table.slice(edges[-1])
        rest = table
    if rest is not None and rest.num_rows:
        yield rest


def bounds(*values: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each run of equal values."""
    edges = np.flatnonzero(np.any([v[1:] != v[:-1] for v in values], axis=0)) + 1
    return list(zip([0, *edges.tolist()], [*edges.tolist(), len(values[0])], strict=True))


def dealt_in_blocks(members: DataFrame, by: str, size: str) -> DataFrame:
    """Add ``block``: 0 for groups of up to BLOCK members, else a share of the group.

    Each block of a larger group also gets the same few members, so that its
    groups join up with those of the other blocks.
    """
    draw = F.pmod(F.xxhash64("rep", by), F.lit(1_000_003))
    blocks = F.ceil(F.col(size) / BLOCK).cast("int")
    return members.select("*", F.explode(
        F.when((blocks > 1) & (draw / 1_000_003 < ANCHORS / F.col(size)), F.sequence(F.lit(0), blocks - 1))
        .otherwise(F.array(F.pmod(draw, blocks).cast("int")))).alias("block"))


def candidate_links(distinct: DataFrame, similarity: float) -> DataFrame:
    """(a, b): links between texts that share a band and whose signatures look alike.

    The bound is four standard errors below ``similarity``. The texts of a band
    that more than BLOCK share are all linked, without a look at their signatures.
    """
    bands = distinct.select("rep", F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(
        F.substring("signature", i * BAND_WIDTH + 1, F.lit(BAND_WIDTH)), i))).alias("band", "key")).select("rep", "key")
    crowds = bands.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("rep").alias("first")).where("n > 1")
    shared = bands.join(crowds, "key")
    least = similarity - 4 * sqrt(similarity * (1 - similarity) / COORDINATES)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs_of_groups(batches, ["key"]):
            rep, key = (table.column(n).to_numpy() for n in ("rep", "key"))
            made = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(-1, COORDINATES)
            first = np.arange(len(rep))
            for i, j in bounds(key):
                own = made[i:j]
                first[i:j] = i + groups_of(j - i, lambda m, others, own=own: (own[others] == own[m]).mean(axis=1) >= least)
            pairs = np.unique(np.column_stack((rep[first], rep))[first != np.arange(len(rep))], axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    compared = (shared.where(F.col("n") <= BLOCK).join(distinct.select("rep", "signature"), "rep")
                .repartition("key").sortWithinPartitions("key", "rep")
                .select("rep", "key", "signature").mapInArrow(compare, "a long, b long"))
    return compared.union(shared.where(F.col("n") > BLOCK).select("first", "rep")).distinct()


def alike_texts(texts: pa.ChunkedArray, similarity: float, size: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """``near(i, others)``: which of the other texts have a shingle set like that of text i."""
    found = [(e, r + first) for first, _, data, offsets in text_slices(texts.combine_chunks())
             for e, r in [shingles(data, offsets, size)]]
    _, element = np.unique(np.concatenate([e for e, _ in found]), return_inverse=True)
    row = np.concatenate([r for _, r in found])
    row, element = np.divmod(np.unique(row * (len(element) + 1) + element), len(element) + 1)
    begin, count = np.searchsorted(row, np.arange(len(texts) + 1)), np.bincount(row, minlength=len(texts))
    held = np.zeros(len(element) + 1, bool)

    def near(i: int, others: np.ndarray) -> np.ndarray:
        own = element[begin[i]:begin[i + 1]]
        held[own] = True
        shared = np.diff(np.concatenate(([0], np.cumsum(held[element])))[begin])[others]
        held[own] = False
        return shared >= similarity * (count[i] + count[others] - shared) - 1e-9

    return near


def link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])


def with_text(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Members (doc, sig, ...) with the text of each; equal texts without an id are taken once."""
    unnamed = texts.where(F.col("doc") == NO_ID).dropDuplicates(["sig"])
    return members.join(texts.where(F.col("doc") != NO_ID).union(unnamed), ["doc", "sig"])


def exact_links(texts: DataFrame, candidates: DataFrame, similarity: float, size: int) -> DataFrame:
    """(a, b): links that connect the texts of a candidate group whose shingles are similar enough.

    ``candidates``: (rep, doc, sig, component, n), n being the size of the group. The
    shingle sets themselves are compared, within blocks of a group.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs_of_groups(batches, ["component", "block"]):
            rep, component, block = (table.column(n).to_numpy() for n in ("rep", "component", "block"))
            links = []
            for i, j in bounds(component, block):
                first = groups_of(j - i, alike_texts(table.column("text").slice(i, j - i), similarity, size))
                links += [(rep[i + f], rep[i + m]) for m, f in enumerate(first.tolist()) if f != m]
            yield link_batch(links)

    return (with_text(dealt_in_blocks(candidates, "component", "n"), texts)
            .select("component", "block", "rep", "text").repartition("component", "block")
            .sortWithinPartitions("component", "block", "rep").mapInArrow(compare, "a long, b long").distinct())


def links_across_blocks(texts: DataFrame, large: DataFrame, classes: DataFrame, similarity: float, size: int) -> DataFrame:
    """(a, b): the links that a comparison within blocks leaves out.

    ``large``: the candidates of groups of several blocks; ``classes``: (node,
    component) by the links known so far. Each text outside the largest class of
    its group is compared with all texts of the group that are in other classes.
    """
    known = large.join(classes.select(F.col("node").alias("rep"), F.col("component").alias("known")), "rep", "left")
    known = known.withColumn("class", F.coalesce("known", "rep")).drop("known")
    counts = known.groupBy("component", "class").agg(F.count(F.lit(1)).alias("size"))
    apart = (counts.groupBy("component").agg(F.max_by("class", F.struct("size", "class")).alias("main"),
                                             (F.sum("size") - F.max("size")).alias("others")).where("others > 0"))
    draw = F.xxhash64("rep", "component")
    rows, columns = F.ceil(F.col("others") / BLOCK).cast("int"), F.ceil(F.col("n") / BLOCK).cast("int")
    members = known.join(apart, "component")
    asking = (members.where("class != main").withColumn("row", F.pmod(draw, rows).cast("int"))
              .withColumn("column", F.explode(F.sequence(F.lit(0), columns - 1))).withColumn("asks", F.lit(True)))
    asked = (members.withColumn("row", F.explode(F.sequence(F.lit(0), rows - 1)))
             .withColumn("column", F.pmod(draw, columns).cast("int")).withColumn("asks", F.lit(False)))
    cell = ["component", "row", "column"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs_of_groups(batches, cell):
            rep, of, asks = (table.column(n).to_numpy() for n in ("rep", "class", "asks"))
            links = []
            for i, j in bounds(*(table.column(n).to_numpy() for n in cell)):
                near = alike_texts(table.column("text").slice(i, j - i), similarity, size)
                for m in np.flatnonzero(asks[i:j]):
                    others = np.flatnonzero(~asks[i:j] & (of[i:j] != of[i + m]))
                    alike = i + others[near(m, others)]
                    links += [(rep[i + m], rep[o]) for o in alike[np.unique(of[alike], return_index=True)[1]]]
            yield link_batch(links)

    return (with_text(asking.unionByName(asked), texts).select(*cell, "rep", "class", "asks", "text")
            .repartition(*cell).sortWithinPartitions(*cell, "rep").mapInArrow(compare, "a long, b long").distinct())


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of the nodes of (a, b)."""
    edges = stored(edges.where("a != b").select(F.lit(0).alias("set"), "a", "b"), "links")
    nodes = edges.select("set", F.col("a").alias("node")).union(edges.select("set", "b")).distinct()
    return connected_components(nodes, edges, group="set").select("node", "component")


def distinct_texts(made: DataFrame) -> DataFrame:
    """(sig, signature, doc, rep): each text once, its least id and a number of its own.

    That number is the id, unless the text has none or another text has the same
    one; then it is made from the text's hash and lies above 2^62.
    """
    texts = made.groupBy("sig", "signature").agg(F.min(F.when(F.col("doc") != NO_ID, F.col("doc"))).alias("doc"))
    hashed = F.col("sig").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    nth = F.row_number().over(Window.partitionBy(F.coalesce("doc", hashed)).orderBy(F.col("doc").isNull(), "sig"))
    return texts.select("sig", "signature", F.coalesce("doc", F.lit(NO_ID)).alias("doc"),
                        F.when(F.col("doc").isNotNull() & (nth == 1), F.col("doc")).otherwise(hashed).alias("rep"))


def classes_of_texts(documents: DataFrame, similarity: float = SIMILARITY, size: int = SHINGLE_WORDS) -> DataFrame:
    """(doc, sig, class_id, first) of every keyed document, repeated rows once.

    ``first`` marks the one document of each class that stands for it. See
    ``near_duplicate_classes``.
    """
    texts = keyed(documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")))
    made = stored(signatures(texts, size), "signatures")
    distinct = stored(distinct_texts(made), "distinct")
    coarse = components(candidate_links(distinct.where("signature is not null"), similarity))
    sizes = coarse.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    candidates = (distinct.join(coarse, F.col("rep") == F.col("node")).join(sizes, "component")
                  .select("rep", "doc", "sig", "component", "n"))
    links = stored(exact_links(texts, candidates, similarity, size), "links")
    large = candidates.where(F.col("n") > BLOCK)
    if not large.isEmpty():
        links = links.union(links_across_blocks(texts, large, components(links), similarity, size))
    same_text = (made.join(distinct.select("sig", F.col("signature").alias("same"), F.col("doc").alias("least"), "rep"), "sig")
                 .where(F.col("signature").eqNullSafe(F.col("same"))).select("doc", "sig", "least", "rep").distinct())
    merged = components(links).withColumnRenamed("node", "rep")
    class_id = F.coalesce("component", "rep")
    return same_text.join(merged, "rep", "left").select(
        "doc", "sig", class_id.alias("class_id"), ((class_id == F.col("rep")) & (F.col("doc") == F.col("least"))).alias("first"))


def near_duplicate_classes(documents: DataFrame, similarity: float = SIMILARITY, size: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, class_id) of every document; a class is named by its least doc_id.

    Documents are linked when the Jaccard similarity of their word shingles is
    ``similarity`` or more, or their texts are equal; classes are the connected
    groups. Signatures find the candidates, whose shingles are then compared
    exactly. A document without a partner is a class of its own. Texts without
    words (null, empty, white space) only match equal texts; null equals
    empty. A document is known by its id and its text: different texts with one
    id have a row and a class each, and rows without an id are compared like all
    others. A class without an id of its own is named by a number above 2^62.
    Other columns are ignored.

    Equal texts are reduced to one before anything is compared.
    """
    return classes_of_texts(documents, similarity, size).select(F.when(F.col("doc") != NO_ID, F.col("doc")).alias("doc_id"), "class_id")


def keep_one_of_each_class(documents: DataFrame) -> DataFrame:
    """The documents, all columns, less those that repeat another.

    One document of each class stays, once: the one that the class is named after.
    """
    gone = classes_of_texts(documents).where("not first").select("doc", F.col("sig").alias("gone"))
    rows = documents.select(F.struct("*").alias("row"))
    doc, sig = F.coalesce(F.col("row.doc_id").cast("long"), F.lit(NO_ID)), F.xxhash64(F.coalesce(F.col("row.text").cast("string"), F.lit("")))
    kept = rows.join(gone, (doc == F.col("doc")) & (sig == F.col("gone")), "left_anti")
    nth = F.row_number().over(Window.partitionBy(doc, sig).orderBy(F.col("row.text").isNull()))
    return kept.select("row", nth.alias("nth")).where("nth = 1").select("row.*")
