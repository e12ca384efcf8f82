"""Rows are dealt out by what they will hold, not by the bytes of their ids."""

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from builders import small_index
from taxhash.operators.summary import console_report
from taxhash.plans import  merge, search
from taxhash.plans.context import export_inputs
from taxhash.sinks.writers import write_export
from taxhash.sources.index import index_sources
from taxhash.sources.tables import load_tables
from taxhash.streaming.postings import postings_stream, stream_hash_buckets, stream_index_sets


@pytest.mark.parametrize("query", [
    merge.merge_duplicated_hashes,
    search.clade_marker_hashes])
def test_small_ids_do_not_merge_the_tasks_that_make_wide_rows(spark, tmp_path, query):
    folder = small_index(spark, str(tmp_path / "idx"))
    assert query(spark, folder).rdd.getNumPartitions() == load_tables(spark, folder).parts > 1


def test_streams_keep_no_state_besides_their_log(spark, tmp_path):
    folder = small_index(spark, str(tmp_path / "idx"))
    stream = lambda: postings_stream(spark, f"{folder}/index_postings.parquet")
    stream_hash_buckets(stream(), export_inputs(spark, folder), f"{tmp_path}/a", f"{tmp_path}/a-checkpoint")
    stream_index_sets(stream(), index_sources(load_tables(spark, folder)), f"{tmp_path}/b", f"{tmp_path}/b-checkpoint")
    assert glob.glob(f"{tmp_path}/*-checkpoint/commits/0") and not glob.glob(f"{tmp_path}/*-checkpoint/state/*")


def test_a_report_reads_the_counts_once(spark, tmp_path):
    rows = [("a", 31, 1000, "genus", 3, 75.0), ("a", 31, 1000, "unclassified", 1, 25.0)]
    spark.createDataFrame(rows, "source string, ksize int, scaled long, lca_rank string, count long, percent double").write.parquet(f"{tmp_path}/counts")
    report = console_report(spark.read.parquet(f"{tmp_path}/counts"), spark.createDataFrame([("a",), ("b",)], "source string"))
    assert report._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1
    assert [tuple(r) for r in report.orderBy("source", "position").collect()] == [
        ("a", 1, "genus", 3, "75.0"), ("a", 2, "unclassified", 1, "25.0"), ("a", 3, "total", 4, "100.0"), ("b", 1, "total", 0, None)]


@pytest.mark.parametrize("write", [lambda rows, path: write_export(rows, path)
                                   ])
def test_a_table_of_many_datasets_stores_each_name_once(spark, tmp_path, write):
    name = F.sha2(F.pmod(F.hash("id"), F.lit(18_000)).cast("string"), 256)    # made up: 18,000 names of 64 characters
    rows = spark.range(0, 100_000, 1, 1).select(
        F.col("id").alias("hash"), F.array(name).alias("dataset_names"), F.array(F.lit("d__B")).alias("taxonomy_list"), F.lit("d__B").alias("lca_lineage"),
        F.lit("domain").alias("lca_rank"), F.lit(31).alias("ksize"), F.lit(1000).cast("long").alias("scaled"), F.lit("a").alias("source"))
    write(rows, f"{tmp_path}/table")
    groups = [m.row_group(g) for f in glob.glob(f"{tmp_path}/table/**/*.parquet", recursive=True) for m in [pq.read_metadata(f)] for g in range(m.num_row_groups)]
    names = [g.column(c) for g in groups for c in range(g.num_columns) if g.column(c).path_in_schema.startswith("dataset_names")]
    assert sum(c.num_values for c in names) == 100_000
    assert sum(c.total_uncompressed_size for c in names) < 2 * 18_000 * 64


@pytest.mark.parametrize("query", [
    
    search.taxonomy_update_impact, search.unmatched_dataset_lineage])
def test_repeated_postings_are_dropped_as_numbers(spark, tmp_path, query):
    plan = query(spark, small_index(spark, str(tmp_path / "idx")))._jdf.queryExecution().optimizedPlan().toString()
    keys = [line.split("Aggregate [")[1].split("]")[0] for line in plan.splitlines() if "Aggregate [" in line]
    dropped = [k for k in keys if "hash#" in k and "dataset_idx#" in k]
    assert dropped and not any("source#" in k for k in dropped)
