"""Merge jobs over the export: collapse hashes shared by indexes of one ksize."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxhash.functions.ranks import NO_LCA, UNCLASSIFIED
from taxhash.functions.lca import bucket_from_aggs
from taxhash.operators.export import export_table, hash_buckets
from taxhash.operators.merge import duplicate_keys, merge_counts as count_merge, merge_duplicates
from taxhash.operators.summary import percent_of
from taxhash.plans.context import ExportInputs, export_inputs
from pyspark.sql import Window
from taxhash.plans.sql_fragments import CTE_EXPORT, CTE_INDEX, CTE_TAXONOMY, RANK_LIST, with_ctes


def merged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merge of a whole export; only ids are dealt out, once, by (hash, ksize)."""
    inputs = export_inputs(spark, data_dir)
    stamps = F.broadcast(inputs.stamps.select("dir_id", "ksize"))  # one row per index
    return merge_duplicates(export_table(inputs.raw_postings.join(stamps, "dir_id"), inputs.datasets, inputs.stamps, merging=True, parts=inputs.parts))


def exported_keys(inputs: ExportInputs) -> DataFrame:
    """(source, hash, ksize, scaled) of every export row; names and lineages are never read."""
    stamps = F.broadcast(inputs.stamps.select("dir_id", "ksize", "scaled"))  # one row per index
    return inputs.raw_postings.select("source", "dir_id", "hash").distinct().join(stamps, "dir_id", "left")


def merged_buckets(inputs: ExportInputs) -> DataFrame:
    """(hash, ksize, bucket, sources) of every merged hash, sources being the text that names its indexes."""
    stamps = F.broadcast(inputs.stamps.select("dir_id", "ksize"))  # one row per index
    found = hash_buckets(inputs.raw_postings.join(stamps, "dir_id", "left"), inputs.datasets_with_ids,
                         keys=("hash", "ksize"), more={"dirs": F.collect_set("dir_id")}, parts=inputs.parts)
    names = F.create_map(*[F.lit(x) for r in inputs.sources.collect() for x in (r.dir_id, r.source)])    # one entry per index
    sources = F.array_join(F.array_sort(F.transform("dirs", lambda d: names[d])), ";")
    return found.select("hash", "ksize", "bucket", sources.alias("sources"))


def merge_duplicated_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (hash, ksize) over all indexes, LCA recomputed for merged keys."""
    return merged_rows(spark, data_dir)


def duplicate_hash_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """(hash, ksize) keys exported from two or more indexes."""
    return duplicate_keys(exported_keys(export_inputs(spark, data_dir, with_taxonomy=False)))


def merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ksize: rows a merge keeps, rows it collapses and the keys they form."""
    return count_merge(exported_keys(export_inputs(spark, data_dir, with_taxonomy=False)))


def merge_source_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged hashes per combination of indexes they occur in."""
    return (merged_buckets(export_inputs(spark, data_dir)).groupBy("ksize", F.col("sources").alias("source"))
            .agg(F.count(F.lit(1)).alias("hashes"), F.count_if(F.col("bucket") != UNCLASSIFIED).alias("classified")))


def merged_lca_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """LCA buckets with each hash counted once per ksize over all indexes.

    Postings of all indexes of one ksize are grouped by (hash, ksize); the
    list-free LCA over all their lineages is that of the concatenated lists.
    """
    inputs = export_inputs(spark, data_dir)
    stamps = F.broadcast(inputs.stamps.select("dir_id", "ksize"))  # one row per index
    posts = inputs.raw_postings.join(stamps, "dir_id", "left")
    if inputs.taxonomy is None:
        keys = posts.select("hash", "ksize").distinct().withColumn("bucket", F.lit(UNCLASSIFIED))
    else:
        keys = hash_buckets(posts, inputs.datasets_with_ids, keys=("hash", "ksize"), parts=inputs.parts)
    counts = keys.groupBy("ksize", F.col("bucket").alias("lca_rank")).agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy("ksize"))
    return counts.select("ksize", "lca_rank", "count", percent_of(F.col("count"), total).alias("percent"))


def merged_lca_summary_by_source_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """``merged_lca_summary`` split by the set of indexes that hold a hash.

    ``percent`` is the share within the set of indexes, ``rank_percent`` the
    share of the set in all hashes of that bucket and ksize.
    """
    counts = merged_buckets(export_inputs(spark, data_dir)).groupBy("ksize", "sources", F.col("bucket").alias("lca_rank")).agg(F.count(F.lit(1)).alias("count"))
    of_set = F.sum("count").over(Window.partitionBy("ksize", "sources"))
    of_rank = F.sum("count").over(Window.partitionBy("ksize", "lca_rank"))
    return counts.select("ksize", "sources", "lca_rank", "count", percent_of(F.col("count"), of_set).alias("percent"),
                         percent_of(F.col("count"), of_rank).alias("rank_percent"))


__all__ = ["merged_lca_summary_by_source_set", "merge_duplicated_hashes", "duplicate_hash_keys", "merge_counts",
           "merge_source_combinations", "merged_lca_summary", "NO_LCA", "bucket_from_aggs"]


# ---------------------------------------------------------------- reference SQL
_EX = with_ctes(CTE_INDEX, CTE_TAXONOMY, CTE_EXPORT)

CTE_MERGE = """
mk AS (SELECT hash, ksize, count(*) AS n FROM export GROUP BY hash, ksize),
multi AS (
  SELECT hash, ksize, list_sort(list_distinct(flatten(list(dataset_names)))) AS names,
         flatten(list(taxonomy_list ORDER BY source)) AS tl,
         CASE WHEN min(scaled) = max(scaled) AND count(scaled) = count(*) THEN min(scaled) END AS scaled,
         array_to_string(list_sort(list(DISTINCT source)), ';') AS source
  FROM export GROUP BY hash, ksize HAVING count(*) > 1),
ml AS (SELECT hash, ksize, string_split(l, ';') AS parts
       FROM (SELECT hash, ksize, list_filter(tl, lambda t: t <> '') AS kept FROM multi), unnest(kept) AS t(l)),
mn AS (SELECT hash, ksize, len(list_filter(tl, lambda t: t <> '')) AS n FROM multi),
mp AS (SELECT hash, ksize, d, array_to_string(parts[1:d], ';') AS prefix, parts[d] AS last
       FROM (SELECT hash, ksize, parts, unnest(range(1, len(parts) + 1)) AS d FROM ml)),
md AS (SELECT p.hash, p.ksize, arg_max(p.prefix, p.d) AS prefix, arg_max(p.last, p.d) AS last
       FROM (SELECT hash, ksize, d, count(*) AS n, count(DISTINCT prefix) AS k, any_value(prefix) AS prefix,
                    any_value(last) AS last FROM mp GROUP BY hash, ksize, d) p
       JOIN mn c ON c.hash = p.hash AND c.ksize = p.ksize
       WHERE p.n = c.n AND p.k = 1 GROUP BY p.hash, p.ksize),
merged AS (
  SELECT e.hash, e.dataset_names, e.taxonomy_list, e.lca_lineage, e.lca_rank, e.ksize, e.scaled, e.source
  FROM export e JOIN mk k ON e.hash = k.hash AND e.ksize = k.ksize WHERE k.n = 1
  UNION ALL
  SELECT m.hash, m.names, CASE WHEN len(m.tl) > 0 THEN m.tl END, d.prefix,
         CASE WHEN contains(d.last, '__') THEN split_part(d.last, '__', 1) END, m.ksize, m.scaled, m.source
  FROM multi m LEFT JOIN md d ON m.hash = d.hash AND m.ksize = d.ksize)"""

_MERGED = with_ctes(CTE_INDEX, CTE_TAXONOMY, CTE_EXPORT, CTE_MERGE)

MERGE_DUPLICATED_HASHES_SQL = _MERGED + """
SELECT hash, dataset_names, taxonomy_list, lca_lineage, lca_rank, ksize, scaled, source FROM merged"""

DUPLICATE_HASH_KEYS_SQL = _EX + """
SELECT hash, ksize, count(*) AS rows, list_sort(list(source)) AS sources,
       count(DISTINCT scaled)::INTEGER AS scaled_values
FROM export GROUP BY hash, ksize HAVING count(*) >= 2"""

MERGE_COUNTS_SQL = _EX + """
SELECT ksize, sum(CASE WHEN n = 1 THEN 1 ELSE 0 END)::BIGINT AS unique_rows,
       sum(CASE WHEN n > 1 THEN n ELSE 0 END)::BIGINT AS duplicated_rows,
       sum(CASE WHEN n > 1 THEN 1 ELSE 0 END)::BIGINT AS merged_keys,
       (sum(CASE WHEN n = 1 THEN 1 ELSE 0 END) + sum(CASE WHEN n > 1 THEN 1 ELSE 0 END))::BIGINT AS output_rows
FROM (SELECT hash, ksize, count(*) AS n FROM export GROUP BY hash, ksize) GROUP BY ksize"""

MERGE_SOURCE_COMBINATIONS_SQL = _MERGED + """
SELECT ksize, source, count(*) AS hashes,
       sum(CASE WHEN coalesce(len(taxonomy_list), 0) > 0 THEN 1 ELSE 0 END)::BIGINT AS classified
FROM merged GROUP BY ksize, source"""

CTE_MERGED_BUCKETS = f"""
, kl AS (SELECT hash, ksize, flatten(list(taxonomy_list)) AS tl,
              array_to_string(list_sort(list(DISTINCT source)), ';') AS sources FROM export GROUP BY hash, ksize),
kp AS (SELECT hash, ksize, d, array_to_string(parts[1:d], ';') AS prefix
       FROM (SELECT hash, ksize, parts, unnest(range(1, len(parts) + 1)) AS d
             FROM (SELECT hash, ksize, string_split(l, ';') AS parts FROM kl, unnest(tl) AS t(l)))),
kd AS (SELECT p.hash, p.ksize, max(p.d) AS depth
       FROM (SELECT hash, ksize, d, count(*) AS n, count(DISTINCT prefix) AS k FROM kp GROUP BY hash, ksize, d) p
       JOIN kl c ON c.hash = p.hash AND c.ksize = p.ksize
       WHERE p.n = len(c.tl) AND p.k = 1 GROUP BY p.hash, p.ksize),
kb AS (SELECT c.ksize, c.sources, CASE WHEN len(c.tl) = 0 THEN 'unclassified'
                            ELSE coalesce(CASE WHEN d.depth BETWEEN 1 AND 7 THEN {RANK_LIST}[d.depth] END, 'no_lca')
                       END AS lca_rank
       FROM kl c LEFT JOIN kd d ON c.hash = d.hash AND c.ksize = d.ksize)
"""

MERGED_LCA_SUMMARY_SQL = _EX + CTE_MERGED_BUCKETS + """
SELECT ksize, lca_rank, count(*) AS "count", count(*) / sum(count(*)) OVER (PARTITION BY ksize) * 100 AS percent
FROM kb GROUP BY ksize, lca_rank"""

MERGED_LCA_SUMMARY_BY_SOURCE_SET_SQL = _EX + CTE_MERGED_BUCKETS + """
SELECT ksize, sources, lca_rank, count(*) AS "count",
       count(*) / sum(count(*)) OVER (PARTITION BY ksize, sources) * 100 AS percent,
       count(*) / sum(count(*)) OVER (PARTITION BY ksize, lca_rank) * 100 AS rank_percent
FROM kb GROUP BY ksize, sources, lca_rank"""
