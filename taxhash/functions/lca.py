"""Lowest common ancestor (LCA) of lineage strings.

A lineage is ranks joined by ';'. The LCA of a list of lineages is their
longest common prefix of ';'-separated elements. Two forms are offered:

* list form: expressions over an ``array<string>`` column, used where the list
  itself is part of the output (the export table, the merge);
* aggregate form: each lineage carries one 64-bit id per prefix depth and the
  common depth of a group is found with ``min``/``max``/``count``-free
  aggregates. It needs no list, is idempotent under repeated rows and runs in
  Spark's hash aggregate, so it suits summaries over all postings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from taxhash.functions.ranks import MAX_PREFIX_DEPTH, NO_LCA, RANKS, UNCLASSIFIED


def _rank_array() -> Column:
    return F.array(*[F.lit(r) for r in RANKS])


def split_lineage(lineage: Column) -> Column:
    """Split on ';' keeping empty parts."""
    return F.split(lineage, ";", -1)


def _common_prefix_len(a: Column, b: Column) -> Column:
    """Number of leading positions where two arrays hold equal elements."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    first_diff = F.array_position(same, False)
    return F.when(first_diff == 0, F.size(same)).otherwise(first_diff - 1).cast("int")


def _prefix_depth(lineages: Column) -> tuple[Column, Column]:
    first = split_lineage(F.get(lineages, 0))
    depth = F.aggregate(
        lineages, F.size(first).cast("int"),
        lambda acc, t: F.least(acc, _common_prefix_len(first, split_lineage(t))))
    return first, depth


def rank_name(depth: Column) -> Column:
    """Rank name at a 1-based depth; null for depth 0 or deeper than species."""
    return F.get(_rank_array(), depth - 1)


def lca_depth(lineages: Column) -> Column:
    """Length of the common prefix of all lineages; 0 for an empty list."""
    _, depth = _prefix_depth(lineages)
    return F.when(F.coalesce(F.size(lineages), F.lit(0)) == 0, F.lit(0)).otherwise(depth)


def lca_lineage(lineages: Column) -> Column:
    """Common prefix joined by ';'; '' when the list is empty or nothing is shared."""
    first, depth = _prefix_depth(lineages)
    return (F.when(F.coalesce(F.size(lineages), F.lit(0)) == 0, F.lit(""))
            .otherwise(F.array_join(F.slice(first, 1, depth), ";")))


def lca_rank(lineages: Column) -> Column:
    """Rank name of the common prefix by position (domain ... species)."""
    return rank_name(lca_depth(lineages))


def non_empty(lineages: Column) -> Column:
    """The list without '' elements."""
    return F.filter(lineages, lambda t: t != "")


def lca_lineage_code(lineages: Column) -> Column:
    """Merge-style LCA lineage: '' elements ignored, null when nothing is shared."""
    kept = non_empty(lineages)
    first, depth = _prefix_depth(kept)
    return (F.when((F.coalesce(F.size(kept), F.lit(0)) == 0) | (depth == 0), F.lit(None))
            .otherwise(F.array_join(F.slice(first, 1, depth), ";")))


def lca_rank_code(lineages: Column) -> Column:
    """Merge-style LCA rank: text before '__' of the last shared element ('c', 's')."""
    kept = non_empty(lineages)
    first, depth = _prefix_depth(kept)
    last = F.get(first, depth - 1)
    return (F.when((F.coalesce(F.size(kept), F.lit(0)) == 0) | (depth == 0), F.lit(None))
            .when(last.contains("__"), F.substring_index(last, "__", 1)))


def bucket_of(taxonomy_list: Column, rank: Column) -> Column:
    """Classification of an export row: rank, 'no_lca' or 'unclassified'."""
    return (F.when(F.coalesce(F.size(taxonomy_list), F.lit(0)) == 0, F.lit(UNCLASSIFIED))
            .otherwise(F.coalesce(rank, F.lit(NO_LCA))))


# ---------------------------------------------------------------- aggregate form

def prefix_id_columns(lineage: Column) -> list[Column]:
    """One id per prefix depth 1..8 of a lineage, null beyond its length.

    Ids are xxhash64 of the prefix text; ``prefix_id_collisions`` checks on the
    taxonomy that no two distinct prefixes of one depth share an id.
    """
    parts = split_lineage(lineage)
    cols = []
    for d in range(1, MAX_PREFIX_DEPTH + 1):
        prefix = F.array_join(F.slice(parts, 1, d), ";")
        cols.append(F.when(F.size(parts) >= d, F.xxhash64(prefix)).alias(f"p{d}"))
    return cols


def prefix_texts(lineage: Column) -> Column:
    """Array of (depth, prefix text) structs, for the id collision check."""
    parts = split_lineage(lineage)
    return F.transform(
        F.sequence(F.lit(1), F.least(F.size(parts), F.lit(MAX_PREFIX_DEPTH))),
        lambda d: F.struct(d.alias("depth"), F.array_join(F.slice(parts, 1, d), ";").alias("prefix")))


def lca_partial_exprs(version: str = "") -> dict[str, Column]:
    """Aggregates per group whose combination gives the common depth, by name.

    Read are the columns ``lineage`` and ``p1`` to ``p8``. Rows that carry the
    lineages of several taxonomies tell them apart by a ``version``, which ends the
    names of these columns and of the aggregates.

    ``has_lin``: some row has a lineage. For each depth d: ``all_d`` every
    lineage reaches depth d; ``mn_d``/``mx_d`` min and max prefix id. All are
    min/max, so repeated rows and partial aggregation change nothing. Use
    them in ``agg`` (``lca_partial_aggs``) or over a window.
    """
    has = F.col(f"lineage{version}").isNotNull()
    exprs = {f"has_lin{version}": F.max(has)}
    for d in range(1, MAX_PREFIX_DEPTH + 1):
        p = F.col(f"p{d}{version}")
        exprs[f"all{d}{version}"] = F.min(F.when(has, p.isNotNull()))
        exprs[f"mn{d}{version}"] = F.min(p)
        exprs[f"mx{d}{version}"] = F.max(p)
    return exprs


def lca_partial_aggs(version: str = "") -> list[Column]:
    """``lca_partial_exprs`` as named aggregate columns."""
    return [e.alias(name) for name, e in lca_partial_exprs(version).items()]


def lca_depth_from_aggs(version: str = "") -> Column:
    """Common prefix depth (capped at 8) from ``lca_partial_aggs`` columns."""
    terms = [F.when(F.coalesce(F.col(f"all{d}{version}"), F.lit(False))
                    & (F.col(f"mn{d}{version}") == F.col(f"mx{d}{version}")), 1).otherwise(0)
             for d in range(1, MAX_PREFIX_DEPTH + 1)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total.cast("int")


def lca_id_from_aggs(version: str = "") -> Column:
    """Prefix id of the common ancestor from ``lca_partial_aggs`` columns; null without one."""
    ids = F.array(*[F.col(f"mn{d}{version}") for d in range(1, MAX_PREFIX_DEPTH + 1)])
    return F.get(ids, lca_depth_from_aggs(version) - 1)


def bucket_from_aggs(version: str = "") -> Column:
    """Classification bucket from ``lca_partial_aggs`` columns."""
    return (F.when(~F.coalesce(F.col(f"has_lin{version}"), F.lit(False)), F.lit(UNCLASSIFIED))
            .otherwise(F.coalesce(rank_name(lca_depth_from_aggs(version)), F.lit(NO_LCA))))
