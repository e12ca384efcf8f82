"""The prefix trie of a table of conversations, and what sharing prefixes saves.

A node is a distinct sequence of first turns. Subtree totals come from an Euler
tour: every node has an arc into it and one out of it, each arc names the arc
that follows, and a node's subtree is what lies between its two arcs. The tour
is ranked as a linked list: blocks of neighbouring arcs first follow their links
on their own, then pointer jumping joins the few links between blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxhash.llm.ordering import in_order, running
from taxhash.llm.repeats import NO_ID
from taxhash.llm.storage import stored

BLOCK_ARCS = 1 << 20
NODE = ["depth", "p1", "p2"]
ARC = "arc long, next long, leaves long, saved long"


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """(conv, depth, p1, p2, q1, q2, chars): the prefix that ends with each turn.

    p1 and p2 are a 128-bit hash of the prefix, q1 and q2 that of the prefix one
    turn shorter: each turn adds a hash of its place and content.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.select(F.coalesce(F.col("conv_id").cast("long"), F.lit(NO_ID)).alias("conv"), "turn", F.xxhash64(role, text).alias("h1"),
                        F.xxhash64(F.lit(1), role, text).alias("h2"), F.char_length(text).cast("long").alias("chars"))
    placed = running(in_order(rows, [F.col("conv"), F.asc_nulls_first("turn"), F.col("h1"), F.col("h2")], "turns"),
                     ["conv"], sums={"depth": F.lit(1)})
    added = placed.withColumn("a1", F.xxhash64("depth", "h1", "h2")).withColumn("a2", F.xxhash64(F.lit(1), "depth", "h1", "h2"))
    return running(added, ["conv"], xors={"p1": F.col("a1"), "p2": F.col("a2")}).select(
        "conv", *NODE, F.col("p1").bitwiseXOR(F.col("a1")).alias("q1"), F.col("p2").bitwiseXOR(F.col("a2")).alias("q2"), "chars")


def end_digests(ends: DataFrame) -> DataFrame:
    """(depth, p1, p2, ends_sha256): the SHA-256 of the ids that end at each node.

    Ids are sorted and joined into short texts in parallel; one task then only
    hashes the texts of a node, one after the other.
    """

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for *key, text in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids")), strict=True):
                if key == node:
                    state.update(b",")
                else:
                    if node is not None:
                        done.append((*node, state.hexdigest()))
                    node, state = key, hashlib.sha256()
                state.update(text.encode())
            if done:
                yield row_batch(done)
        if node is not None:
            yield row_batch([(*node, state.hexdigest())])

    def row_batch(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64()] * 3 + [pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], [*NODE, "ends_sha256"])

    dealt = in_order(ends, [F.col(c) for c in (*NODE, "conv")], "ends")
    ids = F.transform(F.array_sort(F.collect_list("conv")), lambda c: F.when(c == NO_ID, F.lit("")).otherwise(c.cast("string")))
    texts = dealt.groupBy(*NODE, F.shiftright("at", 10).alias("piece")).agg(F.array_join(ids, ",").alias("ids"))
    return texts.repartition(*NODE).sortWithinPartitions(*NODE, "piece").mapInArrow(
        hash_texts, "depth long, p1 long, p2 long, ends_sha256 string")


def tree(nodes: DataFrame) -> DataFrame:
    """The nodes with parent_conv, n_children and ``at``, numbered so that relatives are near each other."""
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("p1").alias("q1"), F.col("p2").alias("q2"), F.col("conv").alias("parent_conv"))
    families = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("q1").alias("p1"), F.col("q2").alias("p2")).agg(
        F.count(F.lit(1)).alias("n_children"))
    rows = (nodes.join(parents, ["depth", "q1", "q2"], "left").join(families, NODE, "left")
            .select("conv", *NODE, "parent_conv", "n_convs", "chars", F.coalesce("n_children", F.lit(0)).alias("n_children")))
    return in_order(rows, [F.col("parent_conv"), F.col("depth"), F.col("conv")], "tree")


def tour_arcs(nodes: DataFrame) -> DataFrame:
    """(arc, next, leaves, saved): arc 2 * at leads into a node, 2 * at + 1 out of it.

    The tour visits children by conv_id. Weights lie on the arcs into nodes.
    """
    into, out = F.col("at") * 2, F.col("at") * 2 + 1
    placed = running(nodes, ["parent_conv", "depth"], sums={"place": F.lit(1)})
    saved, zero, unknown = (F.col("n_convs") - 1) * F.col("chars"), F.lit(0).cast("long"), F.lit(None).cast("long")

    def look_up(family, depth, place, arc, following, weight):
        """Ask for a node by its place among the children of a family; the arc not given is that node's."""
        return F.struct(family.alias("family"), depth.alias("depth"), place.cast("long").alias("place"),
                        arc.alias("arc"), following.alias("next"), weight.alias("saved"))

    below = F.col("depth") + 1
    parent = F.when(F.col("n_children") > 0, F.col("conv"))
    sought = placed.select(F.explode(F.array(
        look_up(parent, below, F.lit(1), into, unknown, saved),                                       # down to the first child
        look_up(parent, below, F.col("n_children"), unknown, out, zero),                              # up from the last child
        look_up(F.col("parent_conv"), F.col("depth"), F.col("place") + 1, out, unknown, zero)))       # on to the next sibling
        .alias("s")).select("s.*")
    found = placed.select(F.col("parent_conv").alias("family"), "depth", "place", "at")
    linked = sought.join(found, ["family", "depth", "place"]).select(
        F.coalesce("arc", out).alias("arc"), F.coalesce("next", into).alias("next"), zero.alias("leaves"), "saved")
    turns = nodes.where("n_children = 0").select(into.alias("arc"), out.alias("next"), F.lit(1).cast("long").alias("leaves"), saved.alias("saved"))
    end = nodes.where("depth = 0").select(out.alias("arc"), unknown.alias("next"), zero.alias("leaves"), zero.alias("saved"))
    return linked.unionByName(turns).unionByName(end)


def follow(arc: np.ndarray, following: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Follow the links of a block until they leave it; a negative link is the end.

    Returns where each arc's chain leads and the weights along it.
    """
    order = np.argsort(arc)
    at = np.minimum(np.searchsorted(arc[order], following), len(arc) - 1)
    step = np.where(arc[order][at] == following, order[at], -1)
    while len(going := np.flatnonzero(step >= 0)):
        to = step[going]
        weights[going] += weights[to]
        following[going] = following[to]
        step[going] = step[to]
    return following, weights


def contracted(arcs: DataFrame) -> DataFrame:
    """The arcs with each link led on as far as its block of neighbouring arcs goes."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= BLOCK_ARCS:
                yield pa.Table.from_batches(held)
                held = []
        if held:
            yield pa.Table.from_batches(held)

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            if not block.num_rows:
                continue
            arc, following, leaves, saved = (block.column(c).fill_null(-1).to_numpy() for c in ("arc", "next", "leaves", "saved"))
            following, weights = follow(arc, following.copy(), np.column_stack((leaves, saved)))
            yield pa.RecordBatch.from_arrays([pa.array(arc), pa.array(following, mask=following < 0), pa.array(weights[:, 0]), pa.array(weights[:, 1])],
                                             ["arc", "next", "leaves", "saved"])

    return arcs.repartitionByRange("arc").sortWithinPartitions("arc").mapInArrow(contract, ARC)


def jumped(arcs: DataFrame, ahead: DataFrame) -> DataFrame:
    """Lead every link on by the link of the arc that it points to, adding up the weights."""
    ahead = ahead.select(F.col("arc").alias("next"), F.col("next").alias("far"), *[F.col(c).alias(f"{c} ahead") for c in ("leaves", "saved")])
    return arcs.join(ahead, "next", "left").select("arc", F.col("far").alias("next"), *[
        (F.col(c) + F.coalesce(F.col(f"{c} ahead"), F.lit(0))).alias(c) for c in ("leaves", "saved")])


def ranked_tour(arcs: DataFrame) -> DataFrame:
    """(arc, leaves, saved): the weights from each arc to the end of the tour."""
    arcs = stored(contracted(arcs), "arcs")
    heads = stored(arcs.join(arcs.select(F.col("next").alias("arc")).distinct(), "arc", "left_semi"), "heads")
    while not heads.where("next is not null").isEmpty():
        heads = stored(jumped(heads, heads), "heads")
    return jumped(arcs, heads).drop("next")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All distinct sequences of first turns, from the root without turns to whole conversations.

    ``turns``: (conv_id, turn, role, text), ordered by ``turn``, nulls first; turns
    of equal rank are ordered by a hash of their content. A null role or text is
    empty. Rows without a conv_id are one conversation. ``conversations``
    (conv_id) names conversations that may have no turns. Members of a node are
    the conversations that start with its turns.

    Returns per node: conv_id (its least member), depth, parent_conv_id (null for
    the root), n_convs, n_children, n_leaves (childless nodes in its subtree),
    saved_tokens (over its subtree, characters of the last turn that all members
    but one need not store) and ends_sha256 (of the ids of members that end
    here, sorted and comma-joined; empty for an id that is missing). Without
    conversations there are no nodes. Other columns are ignored.
    """
    prefixes = stored(turn_prefixes(turns), "prefixes")
    last = prefixes.groupBy("conv").agg(F.max_by(F.struct(*NODE), "depth").alias("end"))
    if conversations is not None:
        named = conversations.select(F.coalesce(F.col("conv_id").cast("long"), F.lit(NO_ID)).alias("conv"))
        last = named.unionByName(last.select("conv")).distinct().join(last, "conv", "left")
    zero = F.lit(0).cast("long")
    ends = stored(last.select("conv", *[F.coalesce(F.col("end")[c], zero).alias(c) for c in NODE]), "ends")
    root = ends.agg(F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        *[zero.alias(c) for c in (*NODE, "q1", "q2")], "conv", "n_convs", zero.alias("chars"))
    nodes = stored(prefixes.groupBy(*NODE).agg(
        *[F.any_value(c).alias(c) for c in ("q1", "q2")], F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs"),
        F.any_value("chars").alias("chars")).unionByName(root), "nodes")
    numbered = tree(nodes)
    sign = F.when(F.col("arc") % 2 == 0, 1).otherwise(-1)
    subtrees = ranked_tour(tour_arcs(numbered)).groupBy(F.shiftright("arc", 1).alias("at")).agg(
        F.sum(sign * F.col("leaves")).alias("n_leaves"), F.sum(sign * F.col("saved")).alias("saved_tokens"))
    known = lambda c: F.when(F.col(c) != NO_ID, F.col(c))
    return (numbered.join(subtrees, "at").join(end_digests(ends), NODE, "left")
            .select(known("conv").alias("conv_id"), "depth", known("parent_conv").alias("parent_conv_id"), "n_convs", "n_children",
                    "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
