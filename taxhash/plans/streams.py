"""Streaming jobs over the postings table of a data folder, run to completion."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from taxhash.plans.context import export_inputs
from taxhash.session import work_dir
from taxhash.sinks.commit import read_table
from taxhash.sources.index import index_sources
from taxhash.sources.tables import load_tables
from taxhash.streaming.postings import (index_sets_table, postings_stream, stream_hash_buckets,
                                        stream_hourly_entries, stream_index_sets, summary_from_buckets)


def _places(spark: SparkSession, kind: str, data_dir: str) -> tuple[str, str]:
    tag = hashlib.sha1(f"{kind}:{data_dir}".encode()).hexdigest()[:12]
    base = f"{work_dir(spark)}/{kind}-{tag}"
    return f"{base}/table", f"{base}/checkpoint"


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    path = load_tables(spark, data_dir).postings_path()
    if any("/index_postings.parquet/" in f for f in spark.read.parquet(path).inputFiles()):
        return postings_stream(spark, path)  # a folder of part files
    return postings_stream(spark, data_dir.rstrip("/"), glob="index_postings.parquet")


def stream_index_build_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverted index built incrementally from the stream of entries."""
    location, checkpoint = _places(spark, "dataset-sets", data_dir)
    stream_index_sets(_stream(spark, data_dir), index_sources(load_tables(spark, data_dir)),
                      location, checkpoint)
    return index_sets_table(spark, location)


def stream_postings_lca_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-index LCA summary maintained while entries arrive."""
    inputs = export_inputs(spark, data_dir)
    location, checkpoint = _places(spark, "hash-ancestors", data_dir)
    stream_hash_buckets(_stream(spark, data_dir), inputs, location, checkpoint)
    return summary_from_buckets(spark, inputs, location)


def stream_entries_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries per index and UTC hour from the stream, late rows counted."""
    location, checkpoint = _places(spark, "stream-hourly", data_dir)
    stream_hourly_entries(_stream(spark, data_dir), index_sources(load_tables(spark, data_dir)),
                          location, checkpoint)
    return read_table(spark, location)
