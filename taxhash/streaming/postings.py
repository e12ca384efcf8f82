"""Continuous jobs over a stream of raw index entries.

Entries are read with ``readStream`` from Parquet files of the postings
schema; index directories, manifests and taxonomy are static inputs joined to
the stream. Every micro-batch appends what its entries say of their keys to a
log published through the commit log (``taxhash.sinks.commit``); merged by key,
the log is the table. The checkpoint knows which entries each batch had, and
a batch that is replayed after a restart replaces its first copy, so the result
is exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxhash.functions.hashes import decode_keys, key_is_valid
from taxhash.functions.lca import bucket_from_aggs, lca_depth_from_aggs, lca_partial_aggs
from taxhash.functions.ranks import UNCLASSIFIED
from taxhash.operators.export import PREFIX_COLUMNS, hash_buckets
from taxhash.operators.summary import summary_per_source
from taxhash.plans.context import ExportInputs
from taxhash.plans.index import dataset_sets
from taxhash.sinks.commit import commit_batch, commit_table, merge_log, read_log

HASH_KEYS = ["source", "dir_id", "hash"]


def postings_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                    max_files_per_trigger: int | None = None, schema=None) -> DataFrame:
    """Raw postings files of ``folder`` matching ``glob`` as a stream, in file order."""
    reader = spark.readStream.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if schema is None:
        schema = spark.read.option("pathGlobFilter", glob).parquet(folder).schema
    return reader.schema(schema).parquet(folder)


def decode_stream(stream: DataFrame, sources: DataFrame) -> DataFrame:
    """Valid entries of indexes: (source, dir_id, hash, dataset_idx, added_at)."""
    kept = (stream.where(key_is_valid(F.col("hash_key")) & F.col("dataset_idx").isNotNull())
            .join(F.broadcast(sources), "dir_id"))  # one row per index
    return decode_keys(kept).select("source", "dir_id", "hash", "dataset_idx", "added_at")


# Micro-batches between merges of a log.
COMPACT_EVERY = 20


def _log_sink(location: str, rows_of: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame], DataFrame],
              compact_every: int = COMPACT_EVERY):
    """Append what each batch says of its keys to a log; merge the log now and then.

    A batch costs its own size, not the table's, and keeps no state: the merge of
    all rows of a key is its current value.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        commit_batch(rows_of(batch), location, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            merge_log(batch.sparkSession, location, merge, batch_id)
    return write


def _replace_sink(location: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        commit_table(batch, location, note=f"batch {batch_id}")
    return write


def _run(query_writer, checkpoint: str, available_now: bool = True):
    w = query_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def _merged_sets(sets: DataFrame) -> DataFrame:
    return dataset_sets(sets.select("source", "hash", F.explode("dataset_ids").alias("dataset_idx")))


def stream_index_sets(stream: DataFrame, sources: DataFrame, location: str, checkpoint: str,
                      available_now: bool = True):
    """Maintain (source, hash, dataset_ids, n_datasets) as entries arrive.

    Each batch adds the dataset sets of its own entries; sets of one key are merged.
    """
    writer = decode_stream(stream, sources).writeStream.foreachBatch(_log_sink(location, dataset_sets, _merged_sets))
    return _run(writer, checkpoint, available_now)


def hash_ancestors(postings: DataFrame, inputs: ExportInputs) -> DataFrame:
    """The common ancestor of every (index, hash), as the prefix ids of a lineage.

    Ancestors combine like lineages: that of all entries is that of the ancestors
    of any parts of them. ``lineage`` is null when no dataset has one.
    """
    if inputs.taxonomy is None:
        nothing = [F.lit(None).cast("bigint").alias(p) for p in PREFIX_COLUMNS]
        return postings.select(*HASH_KEYS).distinct().select(*HASH_KEYS, F.lit(None).cast("string").alias("lineage"), *nothing)
    found = hash_buckets(postings, inputs.datasets_with_ids, more={p: F.min(p) for p in PREFIX_COLUMNS}, parts=inputs.parts)
    shared = [F.when(F.col("depth") >= d, F.col(p)).alias(p) for d, p in enumerate(PREFIX_COLUMNS, 1)]
    return found.select(*HASH_KEYS, F.when(F.col("bucket") != UNCLASSIFIED, "").alias("lineage"), *shared)


def _merged_ancestors(ancestors: DataFrame, parts: int) -> DataFrame:
    """The aggregates of the common ancestor per (index, hash), made after the shuffle as in ``hash_buckets``."""
    return ancestors.repartition(parts, *HASH_KEYS).groupBy(*HASH_KEYS).agg(*lca_partial_aggs())


def stream_hash_buckets(stream: DataFrame, inputs: ExportInputs, location: str, checkpoint: str,
                        available_now: bool = True):
    """Maintain the common ancestor of every (index, hash), and so its LCA bucket, as entries arrive.

    Each batch adds the ancestors of its own entries (``hash_ancestors``), so a
    repeated or re-written entry changes nothing and late entries are merged
    like any other: no watermark, no row dropped.
    """
    def merge(ancestors: DataFrame) -> DataFrame:
        shared = [F.when(lca_depth_from_aggs() >= d, F.col(f"mn{d}")).alias(p) for d, p in enumerate(PREFIX_COLUMNS, 1)]
        return _merged_ancestors(ancestors, inputs.parts).select(*HASH_KEYS, F.when(F.col("has_lin"), "").alias("lineage"), *shared)

    writer = decode_stream(stream, inputs.sources).writeStream.foreachBatch(
        _log_sink(location, lambda batch: hash_ancestors(batch, inputs), merge))
    return _run(writer, checkpoint, available_now)


def summary_from_buckets(spark: SparkSession, inputs: ExportInputs, location: str) -> DataFrame:
    """Per-index LCA summary of the table maintained by ``stream_hash_buckets``."""
    buckets = _merged_ancestors(read_log(spark, location), inputs.parts).select("source", bucket_from_aggs().alias("bucket"))
    return summary_per_source(buckets, inputs.stamps)


def index_sets_table(spark: SparkSession, location: str) -> DataFrame:
    """The inverted index maintained by ``stream_index_sets``."""
    return _merged_sets(read_log(spark, location))


def stream_hourly_entries(stream: DataFrame, sources: DataFrame, location: str, checkpoint: str,
                          available_now: bool = True):
    """Entries per index and one-hour window of ``added_at``, late rows included.

    No watermark is set, so no late row is dropped; the state holds one
    counter per (index, hour), which grows with the time span, not the data.
    Each batch publishes the complete table of counters.
    """
    counts = (decode_stream(stream, sources).where(F.col("added_at").isNotNull())
              .groupBy("source", F.window("added_at", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("entries"))
              .select("source", F.col("w.start").alias("window_start"), "entries"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(_replace_sink(location))
    return _run(writer, checkpoint, available_now)
