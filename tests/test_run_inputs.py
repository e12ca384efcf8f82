"""Inputs of the file workflows; all files are made up for the test."""

import pytest
from pyspark.sql import functions as F
from taxhash.plans import index, streams


def test_postings_in_many_files_and_an_index_without_postings(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    for name in ("index_dirs", "index_manifest"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    postings = spark.read.parquet(f"{source}/index_postings.parquet")
    left_out = postings.agg(F.min("dir_id")).first()[0]
    postings.where(F.col("dir_id") != left_out).repartition(4).write.parquet(f"{tmp_path}/index_postings.parquet")
    stats = index.index_scan_stats(spark, str(tmp_path)).collect()
    assert len(stats) == spark.read.parquet(f"{source}/index_dirs.parquet").where("has_current").count()
    assert [(r.entries, r.valid, r["keys"]) for r in stats if not r.entries] == [(0, 0, 0)]
    for _ in range(2):    # the second run finds the first one's state
        sets = streams.stream_index_build_sets(spark, str(tmp_path))
        assert not sets.select("source", "hash").exceptAll(index.index_build_dataset_sets(spark, str(tmp_path)).select("source", "hash")).count()
        assert sets.count() == index.index_build_dataset_sets(spark, str(tmp_path)).count()
