"""The export: one row per (index, hash) with datasets, lineages and LCA.

Plan: the distinct postings are dealt out by hash as bare ids, join the dataset
dimension (manifest joined to the taxonomy map, a small table broadcast behind a
size check) and are grouped per (index, hash) where they lie.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxhash.functions.lca import (bucket_from_aggs, lca_depth, lca_depth_from_aggs, lca_id_from_aggs,
                                   lca_partial_aggs, prefix_id_columns, prefix_texts, rank_name, split_lineage)
from taxhash.functions.ranks import MAX_PREFIX_DEPTH
from taxhash.operators.joins import dataset_columns, join_datasets

EXPORT_COLUMNS = ["hash", "dataset_names", "taxonomy_list", "lca_lineage", "lca_rank",
                  "ksize", "scaled", "source"]

PREFIX_COLUMNS = [f"p{d}" for d in range(1, MAX_PREFIX_DEPTH + 1)]
LINEAGE_COLUMNS = ["lineage", *PREFIX_COLUMNS]


class PrefixIdCollision(RuntimeError):
    """Two distinct lineage prefixes of one depth share a 64-bit id."""


def dataset_dimension(manifest: DataFrame, taxonomy: DataFrame | None,
                      prefix_ids: bool = False) -> DataFrame:
    """Manifest records with the taxonomy lineage of their accession.

    Columns: source, dir_id, dataset_idx, display_name, accession, lineage,
    ksize, scaled (and p1..p8 prefix ids when ``prefix_ids``). ``lineage`` is
    null without taxonomy or without a matching accession (exact match).
    """
    base = manifest.select("source", "dir_id", "dataset_idx", "display_name", "accession",
                           "ksize", "scaled")
    if taxonomy is None:
        dim = base.withColumn("lineage", F.lit(None).cast("string"))
    else:
        tax = taxonomy.select("accession", "lineage")
        dim = base.join(tax, "accession", "left")
    if prefix_ids:
        dim = dim.select("*", *prefix_id_columns(F.col("lineage")))
    return dim


def check_prefix_ids(taxonomy: DataFrame) -> None:
    """Raise ``PrefixIdCollision`` if the aggregate LCA ids are not exact."""
    prefixes = (taxonomy.select(F.explode(prefix_texts(F.col("lineage"))).alias("x"))
                .select("x.depth", "x.prefix").distinct()
                .withColumn("id", F.xxhash64("prefix")))
    clash = prefixes.groupBy("depth", "id").count().where(F.col("count") > 1).limit(1).collect()
    if clash:
        raise PrefixIdCollision(f"lineage prefix ids collide at depth {clash[0].depth}")


def dataset_members(postings: DataFrame, keys: tuple[str, ...] = ("source", "dir_id", "hash"), parts: int | None = None,
                    ranges: bool = False, bucket: F.Column | None = None, sources: DataFrame | None = None) -> DataFrame:
    """The distinct postings (keys, dir_id, dataset_idx), all of a key group in one task.

    Repeated entries (even a run of copies holding a large share of all rows)
    collapse before the first shuffle. The distinct postings are then dealt out
    by ``keys``, or by ranges of ``hash``; later broadcast joins keep that
    partitioning, so a following aggregation by ``keys`` needs no shuffle.

    ``parts`` is the number of tasks (``ExportInputs.parts``). Spark merges small
    partitions by the bytes that it has shuffled, and these are bare ids: names,
    lineages and aggregates come later and make each row many times larger. A
    given number is kept, so a task's rows fit its memory. ``bucket``, computed from
    ``keys``, is added as a column and its buckets are dealt out whole.

    ``sources`` (dir_id, source) names the indexes, one row each. Their names are then
    joined to the rows as these lie, and the tasks that drop repeats, which hold
    millions of postings each, keep numbers only.
    """
    if sources is not None:
        numbers = dataset_members(postings, tuple(k for k in keys if k != "source"), parts, ranges, bucket)
        return numbers.join(F.broadcast(sources.distinct()), "dir_id")
    members = postings.select(*dict.fromkeys([*keys, "dir_id", "dataset_idx"])).distinct()
    given = [] if parts is None else [parts]
    if bucket is not None:
        return members.withColumn("bucket", bucket).repartition(*given, "bucket")
    return members.repartitionByRange(*given, "hash") if ranges else members.repartition(*given, *keys)


def export_table(postings: DataFrame, datasets: DataFrame, stamps: DataFrame,
                 with_taxonomy: bool = True, keep_ids: bool = False, ranges: bool = False, merging: bool = False,
                 parts: int | None = None, bucket: F.Column | None = None, sources: DataFrame | None = None,
                 watch: Callable[[DataFrame], DataFrame] = lambda members: members) -> DataFrame:
    """Export rows from postings (source, dir_id, hash, dataset_idx).

    Postings may repeat. ``parts``, ``sources`` and ``bucket``, which becomes the last column: as in ``dataset_members``.

    ``dataset_names``: display names of the manifest-backed positions by
    ascending position; ``taxonomy_list``: lineages of those that matched, in
    the same order, repeats kept, never null; LCA by position names.
    Without taxonomy the list is empty and both LCA columns are null.
    ``datasets`` is joined as given: broadcast it, or add ``with_copies``.
    ``keep_ids`` adds ``dir_id`` and ``dataset_ids``, the sorted positions
    incl. those without a manifest row. ``ranges`` deals the rows out by ranges
    of ``hash``. ``watch`` is given the distinct postings (dir_id, hash,
    dataset_idx, and ``backed``, null for unknown positions) and returns them,
    observed. ``merging``: postings also have the ``ksize`` of their index and are
    dealt out by (hash, ksize), so that ``merge_duplicates`` needs no exchange.

    Only ids are shuffled (``dataset_members``); names and lineages are
    joined to the distinct positions after the exchange, and with a broadcast
    dimension the final grouping reuses the partitioning.
    """
    dim = dataset_columns(datasets, "display_name", "lineage", F.lit(True).alias("backed"))
    item = F.when(F.col("backed"), F.struct("dataset_idx", "display_name", "lineage"))
    aggs = [F.sort_array(F.collect_list(item)).alias("ds")]
    if keep_ids:
        aggs.append(F.sort_array(F.collect_list("dataset_idx")).alias("dataset_ids"))
    if merging:
        members = dataset_members(postings, ("hash", "ksize"), parts).join(F.broadcast(stamps.select("dir_id", "source")), "dir_id")
    else:
        members = dataset_members(postings, parts=parts, ranges=ranges, bucket=bucket, sources=sources)
    ksize, buckets = ["ksize"] if merging else [], [] if bucket is None else ["bucket"]
    grouped = watch(join_datasets(members, dim)).groupBy("source", "dir_id", "hash", *ksize, *buckets).agg(*aggs)
    names = F.transform("ds", lambda x: x["display_name"])
    extra = ["dir_id", "dataset_ids"] if keep_ids else []
    extra += buckets
    kept = ksize + extra[1:] if keep_ids else ksize + buckets
    st = F.broadcast(stamps.drop("source", "datasets", *ksize))  # one row per index
    if with_taxonomy:
        tl = F.filter(F.transform("ds", lambda x: x["lineage"]), lambda t: t.isNotNull())
        rows = (grouped.select("source", "dir_id", "hash", names.alias("dataset_names"),
                               tl.alias("taxonomy_list"), *kept)
                .select("*", lca_depth(F.col("taxonomy_list")).alias("_depth"),
                        split_lineage(F.get(F.col("taxonomy_list"), 0)).alias("_first"))
                .select("*", F.when(F.col("_depth") > 0,
                                    F.array_join(F.slice("_first", 1, F.col("_depth")), ";"))
                        .otherwise(F.lit("")).alias("lca_lineage"),
                        rank_name(F.col("_depth")).alias("lca_rank")))
    else:
        rows = grouped.select("source", "dir_id", "hash", names.alias("dataset_names"),
                              F.array().cast("array<string>").alias("taxonomy_list"),
                              F.lit(None).cast("string").alias("lca_lineage"),
                              F.lit(None).cast("string").alias("lca_rank"), *kept)
    return rows.join(st, "dir_id", "left").select(*EXPORT_COLUMNS, *extra)


def hash_buckets(postings: DataFrame, datasets: DataFrame,
                 keys: tuple[str, ...] = ("source", "dir_id", "hash"),
                 more: dict[str, F.Column] | None = None, versions: tuple[str, ...] = ("",), parts: int | None = None,
                 sources: DataFrame | None = None) -> DataFrame:
    """Classification bucket per group of postings, without building lists.

    ``datasets`` must carry prefix ids (``dataset_dimension(prefix_ids=True)``)
    and is joined as given: broadcast it, or add ``with_copies``.
    Postings may hold repeats, which count once. Columns:
    ``keys`` + bucket + depth + lca_id (the prefix id of the common ancestor,
    null without one) + the aggregates of ``more``, by name; these may read
    ``dir_id``, ``lineage`` and ``backed``, null for positions without a manifest record.
    ``versions``: endings of the lineage columns of ``datasets`` where it carries
    several taxonomies (``with_versions``); bucket, depth and lca_id then come once
    for each, with that ending.

    Only bare ids are shuffled (``dataset_members``, also for ``parts`` and ``sources``): most hashes
    are held by one or two datasets, so aggregates made before the shuffle would
    be many times larger than the postings that they stand for.
    """
    lineages = [f"{c}{v}" for v in versions for c in LINEAGE_COLUMNS]
    joined = join_datasets(dataset_members(postings, keys, parts, sources=sources), dataset_columns(datasets, *lineages, F.lit(True).alias("backed")))
    more = more or {}
    found = [c for v in versions for c in (bucket_from_aggs(v).alias(f"bucket{v}"), lca_depth_from_aggs(v).alias(f"depth{v}"),
                                           lca_id_from_aggs(v).alias(f"lca_id{v}"))]
    return (joined.groupBy(*keys).agg(*[a for v in versions for a in lca_partial_aggs(v)], *[a.alias(name) for name, a in more.items()])
            .select(*keys, *found, *more))


def with_versions(**dimensions: DataFrame) -> DataFrame:
    """One dataset dimension from several, whose lineage columns end in ``_`` and their names.

    Each is a ``dataset_dimension`` with prefix ids of the same manifest under
    another taxonomy.
    """
    tagged = [d.select("dir_id", "dataset_idx", *[F.col(c).alias(f"{c}_{name}") for c in LINEAGE_COLUMNS])
              for name, d in dimensions.items()]
    return reduce(lambda a, b: a.join(b, ["dir_id", "dataset_idx"]), tagged)


def prefix_names(datasets: DataFrame) -> DataFrame:
    """(depth, lca_id, lca_lineage): the text of every prefix of the datasets' lineages."""
    return (datasets.where(F.col("lineage").isNotNull()).select(F.explode(prefix_texts(F.col("lineage"))).alias("p"))
            .select("p.depth", F.xxhash64("p.prefix").alias("lca_id"), F.col("p.prefix").alias("lca_lineage")).distinct())


def posting_buckets(postings: DataFrame, datasets: DataFrame, parts: int | None = None, sources: DataFrame | None = None) -> DataFrame:
    """Each distinct manifest-backed posting with the bucket of its hash.

    ``postings``: (source, dir_id, hash, dataset_idx), repeats allowed;
    ``datasets`` carries prefix ids. The distinct positions per hash come
    from ``dataset_members`` (one shuffle of ids); the LCA aggregates then run
    over a window per (source, dir_id, hash) on that partitioning, so every
    posting learns its hash's bucket without joining a per-hash table back.
    Columns: source, dir_id, hash, dataset_idx, bucket.
    """
    from pyspark.sql import Window
    from taxhash.functions.lca import lca_partial_exprs
    dim = dataset_columns(datasets, "lineage", *PREFIX_COLUMNS, F.lit(True).alias("backed"))
    w = Window.partitionBy("source", "dir_id", "hash")
    per_hash = [e.over(w).alias(name) for name, e in lca_partial_exprs().items()]
    return (join_datasets(dataset_members(postings, parts=parts, sources=sources), dim)
            .select("source", "dir_id", "hash", "dataset_idx", "backed", *per_hash)
            .where(F.col("backed"))
            .select("source", "dir_id", "hash", "dataset_idx", bucket_from_aggs().alias("bucket")))
