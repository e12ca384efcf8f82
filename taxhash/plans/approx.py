"""Approximate jobs: sketch-based counts, quantiles and a sampled LCA preview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxhash.operators.summary import percent_of
from taxhash.plans.context import export_inputs
from taxhash.plans.datasets import datasets_per_hash
from taxhash.plans.summary import buckets_per_hash
from taxhash.sources.index import manifest_records, stamp_pairs, valid_postings
from taxhash.sources.tables import load_tables

# log2 of the HLL sketch's register count: 2^16 registers give a relative
# standard error of about 0.4 %, so the 2 % bound holds at five standard errors.
HLL_LG_K = 16

# percentile_approx accuracy: rank error at most 1/accuracy of the row count.
QUANTILE_ACCURACY = 10_000

SAMPLE_RATE = 100


def approx_distinct_hashes_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct hashes per index and per ksize over its indexes.

    One pass over the entries builds a mergeable HLL sketch per index
    (repeats do not change a sketch, so no distinct is needed); the per-ksize
    rows union those few sketches instead of reading the entries again. Both
    outputs derive from the same aggregate, whose shuffle Spark reuses.
    """
    t = load_tables(spark, data_dir)
    stamps = F.broadcast(stamp_pairs(manifest_records(t)).select("dir_id", "ksize"))  # one row per index
    sketches = (valid_postings(t).select("source", "dir_id", "hash").join(stamps, "dir_id", "left")
                .groupBy("source").agg(F.first("ksize", ignorenulls=True).alias("ksize"),
                                       F.hll_sketch_agg("hash", HLL_LG_K).alias("sketch")))
    per_source = sketches.select("source", "ksize",
                                 F.hll_sketch_estimate("sketch").cast("double").alias("distinct_hashes"))
    per_k = (sketches.where(F.col("ksize").isNotNull()).groupBy("ksize")
             .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("distinct_hashes"))
             .select(F.concat(F.lit("all_k"), F.col("ksize").cast("string")).alias("source"), "ksize",
                     "distinct_hashes"))
    return per_source.unionByName(per_k)


def approx_datasets_per_hash_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of datasets per hash for each index."""
    d = datasets_per_hash(load_tables(spark, data_dir))
    q = F.percentile_approx("n_datasets", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (d.groupBy("source").agg(q.alias("q"))
            .select("source", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]))


def sample_hashes(postings: DataFrame, rate: int = SAMPLE_RATE, seed: int = 42) -> DataFrame:
    """Postings of a pseudo-random 1/rate of the (source, hash) keys, all of their rows.

    The draw is a hash of (seed, source, hash), so it does not follow the
    order of hash values and keeps every posting of a drawn key. Being a
    plain filter it runs before any join or shuffle.
    """
    return postings.where(F.pmod(F.xxhash64(F.lit(seed), "source", "hash"), F.lit(rate)) == 0)


def approx_lca_summary_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-index LCA summary from a 1 % sample of hashes, counts scaled back."""
    inputs = export_inputs(spark, data_dir)
    sampled = sample_hashes(inputs.raw_postings)
    counts = buckets_per_hash(inputs, sampled).groupBy("source", "bucket").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("source"))
    return counts.select("source", F.col("bucket").alias("lca_rank"),
                         (F.col("n") * F.lit(float(SAMPLE_RATE))).alias("count"),
                         percent_of(F.col("n"), total).alias("percent"))
