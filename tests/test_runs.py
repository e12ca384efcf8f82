"""Stopped and repeated runs, drop counts, look-ups, merges of files and busy datasets."""

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from builders import small_index
from taxhash.operators.joins import DATASET, join_datasets, with_copies
from taxhash.plans.merge import merge_duplicated_hashes
from taxhash.sinks import writers


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return small_index(spark, str(tmp_path_factory.mktemp("index")))


def test_a_look_up_reads_few_row_groups(spark, tmp_path):
    rows = spark.range(1 << 20).select(
        F.xxhash64("id").alias("hash"), F.array(F.lit("n")).alias("dataset_names"), F.array(F.lit("d__A")).alias("taxonomy_list"), F.lit("d__A").alias("lca_lineage"),
        F.lit("domain").alias("lca_rank"), F.lit(31).alias("ksize"), F.lit(1000).cast("long").alias("scaled"), F.lit("s").alias("source"))
    writers.write_export(rows.repartitionByRange(4, "hash"), f"{tmp_path}/e")
    groups = [m.row_group(i) for f in glob.glob(f"{tmp_path}/e/*.parquet") if (m := pq.ParquetFile(f).metadata) for i in range(m.num_row_groups)]
    assert len(groups) > 8 and max(g.num_rows for g in groups) <= 100_000
    assert sum(g.column(0).statistics.min <= 12345 <= g.column(0).statistics.max for g in groups) == 1


def test_a_busy_dataset_is_dealt_over_many_tasks(spark, monkeypatch):
    keys = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in keys}
    try:
        for k, v in keys.items():
            spark.conf.set(k, v)
        postings = spark.range(40_000).select(F.lit(1).cast("long").alias("dir_id"), F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 997).cast("int").alias("dataset_idx"),
                                              F.col("id").alias("hash"))
        datasets = spark.range(900).select(F.lit(1).cast("long").alias("dir_id"), F.col("id").cast("int").alias("dataset_idx"), F.concat(F.lit("d"), "id").alias("name"))
        joined = join_datasets(postings, with_copies(datasets, postings))
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        plain = postings.join(datasets, DATASET, "left").select(joined.columns)
        assert joined.count() == 40_000 and joined.exceptAll(plain).isEmpty() and max(sizes) < 4 * sorted(sizes)[len(sizes) // 2]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
