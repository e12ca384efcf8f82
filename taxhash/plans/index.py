"""Index scan jobs: decode, key forms, inverted sets, scan statistics, checks."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxhash.functions.hashes import (TWO_64, decode_keys, hash_to_hex, hash_to_unsigned,
                                      key_is_valid)
from taxhash.operators.joins import sized_broadcast
from taxhash.operators.validation import dir_validation, require_manifests
from taxhash.sources.index import (decoded_postings, index_sources, index_stamps,
                                   manifest_records, valid_postings)
from taxhash.plans.sql_fragments import CTE_INDEX, SIGNED, with_ctes
from taxhash.sources.tables import load_tables


def index_scan_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (source, hash, dataset_idx) of all indexes; bad keys and values dropped."""
    t = load_tables(spark, data_dir)
    return valid_postings(t).select("source", "hash", "dataset_idx").distinct()


def hash_key_unsigned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid key as unsigned decimal, signed bigint and hex."""
    t = load_tables(spark, data_dir)
    valid = (t.index_postings.where(key_is_valid(F.col("hash_key")))
             .join(F.broadcast(index_sources(t)), "dir_id"))
    keys = decode_keys(valid).select("source", "hash").distinct()
    return keys.select("source", hash_to_unsigned(F.col("hash")).alias("hash_unsigned"),
                       "hash", hash_to_hex(F.col("hash")).alias("hash_hex"))


def dataset_sets(postings: DataFrame) -> DataFrame:
    """Inverted form: sorted distinct dataset positions per (source, hash)."""
    return (postings.groupBy("source", "hash")
            .agg(F.array_sort(F.collect_set("dataset_idx")).alias("dataset_ids"))
            .select("source", "hash", "dataset_ids", F.size("dataset_ids").cast("int").alias("n_datasets")))


def index_build_dataset_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (source, hash) the sorted set of dataset positions holding it."""
    t = load_tables(spark, data_dir)
    return dataset_sets(decoded_postings(t))


def index_scan_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per index: raw entries, dropped kinds, valid entries, distinct keys and postings."""
    t = load_tables(spark, data_dir)
    src = F.broadcast(index_sources(t))
    raw = t.index_postings.join(src, "dir_id")
    good_key = key_is_valid(F.col("hash_key"))
    counts = raw.groupBy("source", "dir_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum(F.when(good_key, 0).otherwise(1)).cast("bigint").alias("bad_keys"),
        F.sum(F.when(good_key & F.col("dataset_idx").isNull(), 1).otherwise(0)).cast("bigint").alias("undecodable"))
    posts = decoded_postings(t)
    backed = sized_broadcast(manifest_records(t).select("dir_id", "dataset_idx", F.lit(True).alias("backed")))
    per_post = posts.join(backed, ["dir_id", "dataset_idx"], "left")
    distinct_stats = per_post.groupBy("dir_id").agg(
        F.count(F.lit(1)).alias("postings"),
        F.sum(F.when(F.col("backed").isNull(), 1).otherwise(0)).cast("bigint").alias("dangling"))
    keys = posts.select("dir_id", "hash").distinct().groupBy("dir_id").agg(F.count(F.lit(1)).alias("keys"))
    counts = src.join(counts.drop("source"), "dir_id", "left").fillna(0, ["entries", "bad_keys", "undecodable"])
    return (counts.join(distinct_stats, "dir_id", "left").join(keys, "dir_id", "left")
            .select("source", "entries", "bad_keys", "undecodable",
                    (F.col("entries") - F.col("bad_keys") - F.col("undecodable")).alias("valid"),
                    F.coalesce("keys", F.lit(0)).cast("bigint").alias("keys"),
                    F.coalesce("postings", F.lit(0)).cast("bigint").alias("postings"),
                    F.coalesce("dangling", F.lit(0)).cast("bigint").alias("dangling")))


def index_dir_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate directory with its problem, if any."""
    return dir_validation(load_tables(spark, data_dir))


def manifest_first_record_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """ksize/scaled of each index (lowest position) and whether the manifest is uniform.

    Fails on an index without manifest records.
    """
    tables = load_tables(spark, data_dir)
    require_manifests(tables)
    return index_stamps(tables).select(
        "source", "ksize", "scaled", F.col("datasets").cast("bigint").alias("datasets"),
        "uniform", "odd_records")


def dataset_display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display name of each dataset: name, or filename when name is ''."""
    return manifest_records(load_tables(spark, data_dir)).select("source", "dataset_idx", "display_name")


def dataset_accessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """First token of the display name and the accession (token without version)."""
    return manifest_records(load_tables(spark, data_dir)).select("source", "dataset_idx", "token", "accession")


def postings_manifest_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded postings with their manifest record; dangling positions left out."""
    t = load_tables(spark, data_dir)
    m = sized_broadcast(manifest_records(t).select("dir_id", "dataset_idx", "display_name",
                                                   "accession", "ksize", "scaled"))
    return (decoded_postings(t).join(m, ["dir_id", "dataset_idx"])
            .select("source", "hash", "dataset_idx", "display_name", "accession", "ksize", "scaled"))


def dangling_dataset_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions posted to without a manifest record, with their distinct hash count."""
    t = load_tables(spark, data_dir)
    m = sized_broadcast(manifest_records(t).select("dir_id", "dataset_idx"))
    return (decoded_postings(t).join(m, ["dir_id", "dataset_idx"], "left_anti")
            .groupBy("source", "dataset_idx").agg(F.countDistinct("hash").alias("hashes")))



def hash_scaled_bound_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per index: distinct hashes at or above the FracMinHash bound 2^64 / scaled.

    A sketch with scaled factor s keeps only hashes below 2^64 / s, so a hash
    at or above the bound of its index's stamped ``scaled`` points to a wrong
    scaled value or a corrupt key. The test ``hash * scaled >= 2^64`` is
    exact in decimal arithmetic. One aggregation over the distinct keys.
    """
    t = load_tables(spark, data_dir)
    stamps = F.broadcast(index_stamps(t).select("dir_id", "scaled"))  # one row per index
    keys = valid_postings(t).select("source", "dir_id", "hash").distinct().join(stamps, "dir_id")
    unsigned = hash_to_unsigned(F.col("hash"))
    over = unsigned * F.col("scaled").cast("decimal(20,0)") >= F.lit(Decimal(TWO_64)).cast("decimal(21,0)")
    return (keys.groupBy("source", "scaled")
            .agg(F.count(F.lit(1)).alias("keys"),
                 F.sum(F.when(over, 1).otherwise(0)).cast("bigint").alias("above_bound"),
                 F.max(unsigned).alias("max_hash"))
            .select("source", "scaled",
                    F.floor(F.lit(Decimal(TWO_64)).cast("decimal(21,0)") / F.col("scaled"))
                    .cast("decimal(20,0)").alias("bound"),
                    "keys", "above_bound", F.col("max_hash").cast("decimal(20,0)").alias("max_hash")))

# ---------------------------------------------------------------- reference SQL

INDEX_SCAN_DECODE_SQL = with_ctes(CTE_INDEX) + "SELECT DISTINCT source, hash, dataset_idx FROM decoded"

HASH_KEY_UNSIGNED_SQL = with_ctes(CTE_INDEX, f"""
allkeys AS (SELECT DISTINCT s.source, u FROM (
    SELECT dir_id, ('0x' || {" || ".join(f"substr(hex(hash_key), {i}, 2)" for i in range(15, 0, -2))})::UBIGINT AS u
    FROM index_postings WHERE octet_length(hash_key) = 8) k JOIN src s USING (dir_id))""") + f"""
SELECT source, u::DECIMAL(20,0) AS hash_unsigned, {SIGNED} AS hash, lower(printf('%016x', u)) AS hash_hex
FROM allkeys"""

INDEX_BUILD_DATASET_SETS_SQL = with_ctes(CTE_INDEX) + """
SELECT source, hash, list_sort(list(DISTINCT dataset_idx)) AS dataset_ids,
       count(DISTINCT dataset_idx)::INTEGER AS n_datasets
FROM decoded GROUP BY source, hash"""

INDEX_SCAN_STATS_SQL = with_ctes(CTE_INDEX) + """
SELECT s.source, count(p.hash_key) AS entries,
       sum(CASE WHEN octet_length(p.hash_key) <> 8 THEN 1 ELSE 0 END)::BIGINT AS bad_keys,
       sum(CASE WHEN octet_length(p.hash_key) = 8 AND p.dataset_idx IS NULL THEN 1 ELSE 0 END)::BIGINT AS undecodable,
       sum(CASE WHEN octet_length(p.hash_key) = 8 AND p.dataset_idx IS NOT NULL THEN 1 ELSE 0 END)::BIGINT AS valid,
       coalesce(any_value(k.keys), 0)::BIGINT AS keys, coalesce(any_value(k.postings), 0)::BIGINT AS postings,
       coalesce(any_value(k.dangling), 0)::BIGINT AS dangling
FROM src s LEFT JOIN index_postings p USING (dir_id)
LEFT JOIN (SELECT d.dir_id, count(DISTINCT d.hash) AS keys, count(*) AS postings,
                  sum(CASE WHEN m.dataset_idx IS NULL THEN 1 ELSE 0 END) AS dangling
           FROM decoded d LEFT JOIN manifest m ON d.dir_id = m.dir_id AND d.dataset_idx = m.dataset_idx
           GROUP BY d.dir_id) k ON k.dir_id = s.dir_id
GROUP BY s.source"""

INDEX_DIR_VALIDATION_SQL = """
WITH d AS (SELECT dir_id, path, has_current, string_split(path, '/')[-1] AS source FROM index_dirs),
m AS (SELECT dir_id, count(*) AS n FROM index_manifest GROUP BY dir_id),
p AS (SELECT dir_id, count(*) AS n FROM index_postings GROUP BY dir_id),
dup AS (SELECT source FROM d WHERE has_current GROUP BY source HAVING count(*) > 1),
v AS (SELECT d.dir_id, d.path, d.source, coalesce(m.n, 0)::BIGINT AS manifest_rows,
             coalesce(p.n, 0)::BIGINT AS posting_rows,
             CASE WHEN NOT d.has_current THEN 'not_an_index'
                  WHEN coalesce(m.n, 0) = 0 THEN 'no_manifest_records'
                  WHEN d.source IN (SELECT source FROM dup) THEN 'duplicate_source' END AS problem
      FROM d LEFT JOIN m USING (dir_id) LEFT JOIN p USING (dir_id))
SELECT *, problem IS NULL AS ok FROM v"""

MANIFEST_FIRST_RECORD_STAMP_SQL = with_ctes(CTE_INDEX) + """
SELECT s.source, s.ksize, s.scaled, s.datasets::BIGINT AS datasets,
       bool_and(m.ksize = s.ksize AND m.scaled = s.scaled) AS uniform,
       sum(CASE WHEN m.ksize = s.ksize AND m.scaled = s.scaled THEN 0 ELSE 1 END)::BIGINT AS odd_records
FROM stamp s JOIN manifest m USING (dir_id)
GROUP BY s.source, s.ksize, s.scaled, s.datasets"""

DATASET_DISPLAY_NAMES_SQL = with_ctes(CTE_INDEX) + "SELECT source, dataset_idx, display_name FROM manifest"

DATASET_ACCESSIONS_SQL = with_ctes(CTE_INDEX) + "SELECT source, dataset_idx, token, accession FROM mani"

POSTINGS_MANIFEST_JOIN_SQL = with_ctes(CTE_INDEX) + """
SELECT d.source, d.hash, d.dataset_idx, m.display_name, m.accession, m.ksize, m.scaled
FROM decoded d JOIN mani m ON d.dir_id = m.dir_id AND d.dataset_idx = m.dataset_idx"""

DANGLING_DATASET_IDS_SQL = with_ctes(CTE_INDEX) + """
SELECT d.source, d.dataset_idx, count(DISTINCT d.hash) AS hashes
FROM decoded d LEFT JOIN manifest m ON d.dir_id = m.dir_id AND d.dataset_idx = m.dataset_idx
WHERE m.dataset_idx IS NULL GROUP BY d.source, d.dataset_idx"""

HASH_SCALED_BOUND_CHECK_SQL = with_ctes(CTE_INDEX) + """
, ks AS (SELECT DISTINCT v.source, v.dir_id,
                CASE WHEN v.hash < 0 THEN v.hash::HUGEINT + 18446744073709551616 ELSE v.hash::HUGEINT END AS u
         FROM valid v)
SELECT k.source, s.scaled, (18446744073709551616 // s.scaled)::DECIMAL(20,0) AS bound, count(*) AS keys,
       sum(CASE WHEN k.u * s.scaled >= 18446744073709551616 THEN 1 ELSE 0 END)::BIGINT AS above_bound,
       max(k.u)::DECIMAL(20,0) AS max_hash
FROM ks k JOIN stamp s USING (dir_id) GROUP BY k.source, s.scaled"""
