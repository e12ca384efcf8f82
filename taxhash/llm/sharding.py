"""Place documents in shards by descending a weighted tree of regions and racks.

At every level each child draws a straw whose length depends on the document's
key, the child's name and its weight, and the best straw wins. A child's draw
does not depend on its siblings, so a change of weight moves documents only
into or out of the subtree that changed. A shard that joins as a region of its
own therefore takes documents only into itself.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# region -> rack -> shard -> weight
Tree = dict[str, dict[str, dict[int, float]]]

ROWS_PER_SLOT_GROUP = 50_000


def even_tree(regions: int = 3, racks: int = 2, shards: int = 4) -> Tree:
    """Shards numbered from 0, all of weight 1."""
    ids = iter(range(regions * racks * shards))
    return {f"region{r}": {f"region{r}/rack{k}": {next(ids): 1.0 for _ in range(shards)} for k in range(racks)}
            for r in range(regions)}


def with_own_region(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard, alone in a new region."""
    shard = 1 + max(s for racks in tree.values() for shards in racks.values() for s in shards)
    name = f"region-of-{shard}"
    return {**tree, name: {f"{name}/rack0": {shard: weight}}}


def document_key() -> Column:
    """The hash that places a row: of its id, or of its text where it has no id."""
    return F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))


def _winner(key: Column, children: Column) -> Column:
    """The child with the least -ln(u) / weight, u uniform from key and name."""
    def straw(child: Column) -> Column:
        draw = F.xxhash64(key, child["name"])
        uniform = (F.shiftrightunsigned(draw, 11).cast("double") + 0.5) / F.lit(float(1 << 53))
        return F.struct((-F.log(uniform) / child["weight"]).alias("straw"), child["name"].alias("name"))
    return F.array_min(F.transform(children, straw))["name"]


def _children(level: dict[str, dict]) -> Column:
    """A literal map: node name -> array of (name, weight) of its children."""
    def weight(node) -> float:
        return sum(map(weight, node.values())) if isinstance(node, dict) else float(node)
    return F.create_map(*[x for name, below in level.items() for x in (
        F.lit(name), F.array(*[F.struct(F.lit(str(c)).alias("name"), F.lit(weight(v)).alias("weight")) for c, v in below.items()]))])


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard (int) that the key's draws lead to."""
    region = _winner(key, _children({"": tree})[""])
    rack = _winner(key, _children(tree)[region])
    racks = {name: shards for below in tree.values() for name, shards in below.items()}
    return _winner(key, _children(racks)[rack]).cast("int")


def place_documents(documents: DataFrame, tree: Tree, grown: Tree | None = None) -> DataFrame:
    """Give every document a shard and a slot in it.

    Returns doc_id, size (UTF-8 bytes of the text plus 8), text_crc32, shard,
    slot (0, 1, 2... without gaps in each shard) and grown_shard, the shard
    under the ``grown`` tree (null without one). A null text has no bytes and
    the checksum of an empty text. Rows without an id are placed by their text.
    Repeated rows share a shard and take a slot each. Other columns are ignored.

    Slots follow the order of the rows' hashes. Ranges of that order are
    numbered apart and then shifted by the counts before them, so no task
    holds a whole shard.
    """
    key = document_key()
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    n_rows = documents.select("doc_id").count()
    n_shards = sum(len(s) for racks in tree.values() for s in racks.values())
    bits = max(6, ceil(log2(max(1, n_rows / n_shards / ROWS_PER_SLOT_GROUP))))
    spot = F.xxhash64(key, F.lit("slot"))
    keys = documents.select(F.col("doc_id"), text.alias("text"), key.alias("key"), spot.alias("spot"))
    placed = keys.select(
        "doc_id", (F.octet_length("text") + 8).cast("long").alias("size"), F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        shard_of(F.col("key"), tree).alias("shard"), "spot", F.shiftrightunsigned("spot", 64 - bits).alias("part"),
        (shard_of(F.col("key"), grown) if grown else F.lit(None).cast("int")).alias("grown_shard"))
    before = (placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
              .selectExpr("shard", "part", "sum(n) over (partition by shard order by part) - n as before"))
    return (placed.selectExpr("*", "row_number() over (partition by shard, part order by spot, doc_id, size, text_crc32) - 1 as inner_slot")
            .join(before, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("inner_slot")).cast("long").alias("slot"), "grown_shard"))
