"""How an index grows, and how to split its export into even parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxhash.operators.joins import DATASET, sized_broadcast
from taxhash.plans.sql_fragments import CTE_INDEX, with_ctes
from taxhash.sources.index import decoded_postings, manifest_records
from taxhash.sources.tables import load_tables

PARTS = 16
# Rank error of the sampled splitters, as a share of all postings: 1 / ACCURACY.
ACCURACY = 10_000


def index_split_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash ranges of about equal posting counts, 16 per index, with their exact counts.

    Splitters are quantiles over the postings. Where one hash fills whole parts,
    quantiles over the distinct hashes make up for the splitters that coincide.
    """
    postings = decoded_postings(load_tables(spark, data_dir))
    hashes = postings.groupBy("source", "hash").agg(F.count(F.lit(1)).alias("n"))
    shares = F.array(*[F.lit(k / PARTS) for k in range(1, PARTS)])
    even = postings.groupBy("source").agg(F.percentile_approx("hash", shares, ACCURACY).alias("even"))
    spare = hashes.groupBy("source").agg(F.percentile_approx("hash", shares, ACCURACY).alias("spare"), F.max("hash").alias("top"))
    chosen = F.slice(F.filter(F.array_distinct(F.concat("even", "spare")), lambda h: h < F.col("top")), 1, PARTS - 1)
    splitters = even.join(spare, "source").select("source", chosen.alias("splitters"))
    part = F.size(F.filter("splitters", lambda s: s < F.col("hash"))) + 1
    return (hashes.join(F.broadcast(splitters), "source")    # one row per index
            .groupBy("source", part.alias("part"))
            .agg(F.min("hash").alias("first_hash"), F.max("hash").alias("last_hash"), F.count(F.lit(1)).alias("hashes"), F.sum("n").alias("postings")))


def index_saturation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """New hashes that each dataset brought to its index, in the order in which datasets were added."""
    tables = load_tables(spark, data_dir)
    order = Window.partitionBy("source", "dir_id").orderBy("added_at", "dataset_idx")
    placed = manifest_records(tables).select("source", *DATASET, F.row_number().over(order).cast("long").alias("position"))
    first = (decoded_postings(tables).join(sized_broadcast(placed.drop("source")), DATASET)
             .groupBy("dir_id", "hash").agg(F.min("position").alias("position")))
    new = first.groupBy("dir_id", "position").agg(F.count(F.lit(1)).alias("new_hashes"))
    held = decoded_postings(tables).groupBy(*DATASET).agg(F.count(F.lit(1)).alias("hashes"))
    so_far = Window.partitionBy("source").orderBy("position")    # one row per dataset
    zero = F.lit(0).cast("long")
    return (placed.join(held, DATASET, "left").join(new, ["dir_id", "position"], "left")
            .select("source", "dataset_idx", "position", F.coalesce("hashes", zero).alias("hashes"), F.coalesce("new_hashes", zero).alias("new_hashes"))
            .withColumn("total_hashes", F.sum("new_hashes").over(so_far)))


# ---------------------------------------------------------------- reference SQL

INDEX_SATURATION_CURVE_SQL = with_ctes(CTE_INDEX, """
placed AS (SELECT source, dir_id, dataset_idx, row_number() OVER (PARTITION BY dir_id ORDER BY added_at, dataset_idx) AS position FROM manifest),
held AS (SELECT d.dir_id, d.hash, p.position FROM decoded d JOIN placed p ON d.dir_id = p.dir_id AND d.dataset_idx = p.dataset_idx),
hashes AS (SELECT dir_id, position, count(*) AS n FROM held GROUP BY dir_id, position),
fresh AS (SELECT dir_id, position, count(*) AS n FROM (SELECT dir_id, hash, min(position) AS position FROM held GROUP BY dir_id, hash)
          GROUP BY dir_id, position)""") + """
SELECT p.source, p.dataset_idx, p.position, coalesce(h.n, 0) AS hashes, coalesce(f.n, 0) AS new_hashes,
       sum(coalesce(f.n, 0)) OVER (PARTITION BY p.source ORDER BY p.position)::BIGINT AS total_hashes
FROM placed p LEFT JOIN hashes h ON h.dir_id = p.dir_id AND h.position = p.position
LEFT JOIN fresh f ON f.dir_id = p.dir_id AND f.position = p.position"""
