"""Searches over the datasets of indexes: containment, clade markers, taxonomy updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxhash.functions.lca import prefix_texts, rank_name
from taxhash.operators.export import PREFIX_COLUMNS, dataset_dimension, hash_buckets, prefix_names
from taxhash.plans.context import export_inputs
from taxhash.plans.datasets import PAIR_CHUNK, backed_postings
from taxhash.plans.merge import CTE_MERGED_BUCKETS
from taxhash.plans.sql_fragments import CTE_EXPORT, CTE_INDEX, CTE_TAXONOMY, RANK_LIST, with_ctes
from taxhash.sources.index import manifest_records, stamp_pairs
from taxhash.sources.tables import load_tables
from taxhash.sources.taxonomy import taxonomy_map

# A match holds at least one in this many hashes of the query.
CONTAINMENT_PARTS = 10


def shared_between_indexes(posts: DataFrame) -> DataFrame:
    """(q, m, shared): hashes that dataset q shares with dataset m of another index.

    ``posts``: (ksize, hash, dir_id, dataset_idx). Hashes with the same set of
    datasets are counted together before any pair is made, and the pairs of a
    large set are made in many tasks.
    """
    sets = (posts.groupBy("ksize", "hash").agg(F.array_sort(F.collect_set(F.struct("dir_id", "dataset_idx"))).alias("ids"))
            .where(F.get("ids", 0)["dir_id"] != F.element_at("ids", -1)["dir_id"])
            .groupBy("ksize", "ids").agg(F.count(F.lit(1)).alias("n")))
    dealt = sets.select("ids", "n", F.explode(F.sequence(F.lit(1), F.size("ids"), F.lit(PAIR_CHUNK))).alias("at")).repartition("ids", "at")
    left = dealt.select("ids", "n", F.explode(F.slice("ids", F.col("at"), F.lit(PAIR_CHUNK))).alias("q"))
    pairs = left.select("q", "n", F.explode("ids").alias("m")).where(F.col("q.dir_id") != F.col("m.dir_id"))
    return pairs.groupBy("q", "m").agg(F.sum("n").alias("shared"))


def dataset_containment_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Datasets of other indexes of equal ksize that hold a tenth or more of a dataset's hashes."""
    t = load_tables(spark, data_dir)
    records = manifest_records(t)
    ksizes = F.broadcast(stamp_pairs(records).select("dir_id", "ksize"))  # one row per index
    posts = backed_postings(t).select("dir_id", "dataset_idx", "hash")
    sizes = posts.groupBy("dir_id", "dataset_idx").agg(F.count(F.lit(1)).alias("query_hashes"))

    def named(side: str, key: str) -> DataFrame:
        return records.select(F.struct("dir_id", "dataset_idx").alias(key), F.col("source").alias(f"{side}_source"),
                              F.col("dataset_idx").alias(f"{side}_idx"), F.col("display_name").alias(f"{side}_name"))

    found = (shared_between_indexes(posts.join(ksizes, "dir_id"))
             .join(sizes.select(F.struct("dir_id", "dataset_idx").alias("q"), "query_hashes"), "q")
             .where(F.col("shared") * CONTAINMENT_PARTS >= F.col("query_hashes")))
    return (found.join(named("query", "q"), "q").join(named("match", "m"), "m")
            .select("query_source", "query_idx", "match_source", "match_idx", "query_name", "match_name",
                    "query_hashes", "shared", (F.col("shared") / F.col("query_hashes")).alias("containment")))


def clade_marker_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashes that most datasets of a clade hold, and no classified dataset outside it.

    The clade is the common ancestor of a hash, so all its classified holders
    are members; what is left is to count both.
    """
    inputs = export_inputs(spark, data_dir)
    clades = (inputs.datasets_with_ids.where(F.col("lineage").isNotNull())
              .select("source", F.explode(prefix_texts(F.col("lineage"))).alias("p"))
              .groupBy("source", "p").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
              .select("source", "members", F.col("p.depth").alias("depth"), F.col("p.prefix").alias("lca_lineage"),
                      F.xxhash64("p.prefix").alias("lca_id")))
    hashes = hash_buckets(inputs.raw_postings, inputs.datasets_with_ids, more={"holders": F.count("lineage")}, parts=inputs.parts,
                          sources=inputs.sources)
    return (hashes.join(clades, ["source", "depth", "lca_id"])
            .withColumn("lca_rank", rank_name(F.col("depth")))
            .where(F.col("lca_rank").isNotNull() & (F.col("holders") * 2 > F.col("members")))
            .select("source", "hash", "lca_lineage", "lca_rank", "holders", "members",
                    (F.col("holders") / F.col("members")).alias("prevalence")))


def taxonomy_update_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the hashes of each index move between LCA buckets by the newest taxonomy file."""
    inputs = export_inputs(spark, data_dir)
    lines = inputs.tables.taxonomy_lines
    newest = lines.agg(F.max("file_name")).first()[0]
    datasets = inputs.datasets_before_and_after(taxonomy_map(lines.where(F.col("file_name") < newest)))
    changed = ~F.col("lca_id_before").eqNullSafe(F.col("lca_id_after"))
    return (hash_buckets(inputs.raw_postings, datasets, versions=("_before", "_after"), parts=inputs.parts, sources=inputs.sources)
            .groupBy("source", "bucket_before", "bucket_after")
            .agg(F.count(F.lit(1)).alias("hashes"), F.count_if(changed).alias("lineage_changed")))


def unmatched_dataset_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """A lineage for each dataset without taxonomy, from the common ancestors of its hashes.

    Every hash votes for each prefix of the common ancestor of its classified
    holders, in all indexes of the ksize. The deepest prefix with more than half
    of the votes is the lineage; at most one can have that many at each depth.
    """
    inputs = export_inputs(spark, data_dir)
    stamps = F.broadcast(inputs.stamps.select("dir_id", "ksize"))  # one row per index
    posts = inputs.raw_postings.join(stamps, "dir_id").select("dir_id", "ksize", "hash", "dataset_idx")
    ancestors = (hash_buckets(posts, inputs.datasets_with_ids, keys=("hash", "ksize"),
                              more={"ids": F.array(*[F.min(p) for p in PREFIX_COLUMNS])}, parts=inputs.parts)
                 .where("depth > 0").select("hash", "ksize", F.slice("ids", F.lit(1), F.col("depth")).alias("ids")))
    dataset = ["dir_id", "dataset_idx"]
    own = posts.join(inputs.datasets.where("lineage is null").select(*dataset), dataset).distinct()
    # depth 0 counts the hashes themselves
    prefixes = F.concat(F.array(F.lit(0).cast("bigint")), F.coalesce("ids", F.array().cast("array<bigint>")))
    votes = (own.join(ancestors, ["hash", "ksize"], "left").select(*dataset, F.posexplode(prefixes).alias("depth", "id"))
             .groupBy(*dataset, "depth", "id").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("informative", F.coalesce(F.sum(F.when(F.col("depth") == 1, F.col("n"))).over(Window.partitionBy(*dataset)), F.lit(0))))
    most = (F.col("depth") > 0) & (F.col("n") * 2 > F.col("informative"))
    found = (votes.groupBy(*dataset, "informative")
             .agg(F.max(F.when(F.col("depth") == 0, F.col("n"))).alias("hashes"), F.max(F.when(most, F.struct("depth", "id", "n"))).alias("best"))
             .select(*dataset, "informative", "hashes", "best.*"))
    dimension = dataset_dimension(inputs.manifest, inputs.taxonomy)
    names = prefix_names(dimension).select("depth", F.col("lca_id").alias("id"), F.col("lca_lineage").alias("suggested"))
    return (dimension.where("lineage is null").join(found, dataset, "left").join(names, ["depth", "id"], "left")
            .select("source", "dataset_idx", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("hashes", "informative")],
                    F.col("suggested").alias("lineage"), rank_name(F.col("depth")).alias("lca_rank"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("support")))


# ---------------------------------------------------------------- reference SQL
UNMATCHED_DATASET_LINEAGE_SQL = with_ctes(CTE_INDEX, CTE_TAXONOMY, CTE_EXPORT) + CTE_MERGED_BUCKETS + f"""
, lca AS (SELECT DISTINCT kp.hash, kp.ksize, kp.d AS level, kp.prefix
          FROM kp JOIN kd ON kp.hash = kd.hash AND kp.ksize = kd.ksize AND kp.d <= kd.depth),
own AS (SELECT m.source, m.dataset_idx, p.hash, s.ksize
        FROM dim m JOIN decoded p USING (dir_id, dataset_idx) JOIN stamp s USING (dir_id) WHERE m.lineage IS NULL),
sizes AS (SELECT source, dataset_idx, count(*) AS hashes FROM own GROUP BY ALL),
votes AS (SELECT source, dataset_idx, level, prefix, count(*) AS n FROM own JOIN lca USING (hash, ksize) GROUP BY ALL),
told AS (SELECT source, dataset_idx, sum(n) AS informative FROM votes WHERE level = 1 GROUP BY ALL),
best AS (SELECT source, dataset_idx, max(level) AS deepest, arg_max(prefix, level) AS suggested, arg_max(n, level) AS support
         FROM votes JOIN told USING (source, dataset_idx) WHERE 2 * n > informative GROUP BY ALL)
SELECT m.source, m.dataset_idx, coalesce(hashes, 0) AS hashes, coalesce(informative, 0)::BIGINT AS informative,
       suggested AS lineage, CASE WHEN deepest BETWEEN 1 AND 7 THEN {RANK_LIST}[deepest] END AS lca_rank,
       coalesce(support, 0) AS support
FROM dim m LEFT JOIN sizes USING (source, dataset_idx) LEFT JOIN told USING (source, dataset_idx)
LEFT JOIN best USING (source, dataset_idx) WHERE m.lineage IS NULL"""

DATASET_CONTAINMENT_SEARCH_SQL = with_ctes(CTE_INDEX) + """
, p AS (SELECT d.source, d.dataset_idx, d.hash, s.ksize, m.display_name FROM decoded d
        JOIN manifest m USING (dir_id, dataset_idx) JOIN stamp s USING (dir_id)),
n AS (SELECT source, dataset_idx, count(*) AS hashes FROM p GROUP BY ALL),
pairs AS (SELECT a.source AS query_source, a.dataset_idx AS query_idx, b.source AS match_source, b.dataset_idx AS match_idx,
                 a.display_name AS query_name, b.display_name AS match_name, count(*) AS shared
          FROM p a JOIN p b ON a.hash = b.hash AND a.ksize = b.ksize AND a.source <> b.source GROUP BY ALL)
SELECT pairs.*, hashes AS query_hashes, shared / hashes AS containment
FROM pairs JOIN n ON query_source = source AND query_idx = dataset_idx WHERE shared * 10 >= hashes"""

CLADE_MARKER_HASHES_SQL = with_ctes(CTE_INDEX, CTE_TAXONOMY, CTE_EXPORT) + """
, clade AS (SELECT e.source, e.lca_lineage, count(*) AS members
            FROM (SELECT DISTINCT source, lca_lineage FROM export WHERE lca_rank IS NOT NULL) e
            JOIN dim d ON d.source = e.source AND starts_with(d.lineage || ';', e.lca_lineage || ';') GROUP BY ALL)
SELECT source, hash, lca_lineage, lca_rank, len(taxonomy_list) AS holders, members, len(taxonomy_list) / members AS prevalence
FROM export JOIN clade USING (source, lca_lineage)
WHERE lca_rank IS NOT NULL AND members > 1 AND 2 * len(taxonomy_list) > members"""

_EARLIER = CTE_TAXONOMY.replace("FROM taxonomy_lines)", "FROM taxonomy_lines WHERE file_name < (SELECT max(file_name) FROM taxonomy_lines))")

TAXONOMY_UPDATE_IMPACT_SQL = f"""
WITH b AS ({with_ctes(CTE_INDEX, _EARLIER, CTE_EXPORT)} SELECT source, hash, bucket, lca_lineage FROM export),
a AS ({with_ctes(CTE_INDEX, CTE_TAXONOMY, CTE_EXPORT)} SELECT source, hash, bucket, lca_lineage FROM export)
SELECT source, b.bucket AS bucket_before, a.bucket AS bucket_after, count(*) AS hashes,
       count(*) FILTER (WHERE a.lca_lineage <> b.lca_lineage) AS lineage_changed
FROM a JOIN b USING (source, hash) GROUP BY ALL"""
