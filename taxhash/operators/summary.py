"""LCA rank summaries: per index, combined over indexes, CSV text, console lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxhash.functions.ranks import NO_LCA, RANKS, REPORT_ORDER, UNCLASSIFIED
from taxhash.functions.text import fixed_decimals

SUMMARY_COLUMNS = ["source", "ksize", "scaled", "lca_rank", "count", "percent"]


def rank_ordinal(bucket: F.Column) -> F.Column:
    """Position of a bucket in report order (ranks, no_lca, unclassified)."""
    order = F.array(*[F.lit(r) for r in REPORT_ORDER])
    pos = F.array_position(order, bucket)
    return F.when(pos == 0, F.lit(len(REPORT_ORDER) + 1)).otherwise(pos).cast("int")


def percent_of(count: F.Column, total: F.Column) -> F.Column:
    """count / total * 100, evaluated in that order."""
    return count / total * F.lit(100)


def summary_per_source(buckets: DataFrame, stamps: DataFrame) -> DataFrame:
    """Export rows per (index, bucket) with percent of the index total.

    ``buckets``: one row per export row with source and bucket.
    """
    counts = buckets.groupBy("source", "bucket").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy("source"))
    return (counts.join(F.broadcast(stamps.select("source", "ksize", "scaled")), "source", "left")
            .select("source", "ksize", "scaled", F.col("bucket").alias("lca_rank"), "count",
                    percent_of(F.col("count"), total).alias("percent")))


def combined_label(ksize: F.Column, scaled: F.Column) -> F.Column:
    return F.concat(F.lit("combined_k"), ksize.cast("string"), F.lit("_sc"), scaled.cast("string"))


def summary_combined(per_source: DataFrame, stamps: DataFrame) -> DataFrame:
    """Counts added over indexes sharing (ksize, scaled), for groups of two or more.

    Group membership comes from the stamps, so an index without hashes still
    counts toward "two or more".
    """
    groups = (stamps.groupBy("ksize", "scaled").agg(F.countDistinct("source").alias("n"))
              .where(F.col("n") >= 2).select("ksize", "scaled"))
    summed = (per_source.join(F.broadcast(groups), ["ksize", "scaled"])
              .groupBy("ksize", "scaled", "lca_rank").agg(F.sum("count").alias("count"))
              .where(F.col("count") > 0))
    total = F.sum("count").over(Window.partitionBy("ksize", "scaled"))
    return summed.select(combined_label(F.col("ksize"), F.col("scaled")).alias("source"),
                         "ksize", "scaled", "lca_rank", F.col("count").cast("bigint").alias("count"),
                         percent_of(F.col("count"), total).alias("percent"))


def summary_csv_rows(per_source: DataFrame, combined: DataFrame) -> DataFrame:
    """Rows of the summary CSV with ``percent_text`` (two decimals) and sort keys.

    Sort by (combined, ksize, scaled, source, rank order) for the file.
    """
    rows = (per_source.withColumn("is_combined", F.lit(False))
            .unionByName(combined.withColumn("is_combined", F.lit(True))))
    return rows.select("source", "ksize", "scaled", "lca_rank", "count",
                       fixed_decimals(F.col("percent"), 2).alias("percent_text"),
                       "is_combined", rank_ordinal(F.col("lca_rank")).alias("rank_ord"))


CSV_ORDER = ["is_combined", "ksize", "scaled", "source", "rank_ord"]


LINES = "array<struct<ord: int, label: string, count: bigint, percent: double>>"


def console_report(per_source: DataFrame, sources: DataFrame) -> DataFrame:
    """Report lines per index: ranks in order, no_lca, unclassified, then total.

    ``sources``: every index to report, so an index without hashes still gets
    its total line (count 0, no percent). The counts, which may come from all
    postings, are read once.
    """
    line = F.struct(rank_ordinal(F.col("lca_rank")).alias("ord"), F.col("lca_rank").alias("label"), "count", "percent")
    found = per_source.where(F.col("count") > 0).groupBy("source").agg(    # one line per rank at most
        F.collect_list(line).alias("lines"), F.sum("count").alias("n"))
    n = F.coalesce("n", F.lit(0)).cast("bigint")
    total = F.struct(F.lit(len(REPORT_ORDER) + 2).alias("ord"), F.lit("total").alias("label"), n.alias("count"),
                     F.when(n > 0, F.lit(100.0)).alias("percent"))
    lines = F.array_sort(F.concat(F.coalesce("lines", F.array().cast(LINES)), F.array(total)))
    return (sources.select("source").distinct().join(found, "source", "left")
            .select("source", F.posexplode(lines).alias("position", "line"))
            .select("source", (F.col("position") + 1).cast("int").alias("position"), "line.label", "line.count",
                    fixed_decimals(F.col("line.percent"), 1).alias("percent_text")))


def full_report(per_source: DataFrame, stamps: DataFrame, sources: DataFrame) -> DataFrame:
    """The report of every index, then of every (ksize, scaled) that two or more indexes share.

    ``is_combined`` tells the second kind; print by (is_combined, source, position).
    """
    groups = (stamps.groupBy("ksize", "scaled").agg(F.countDistinct("source").alias("n")).where("n > 1")
              .select(combined_label(F.col("ksize"), F.col("scaled")).alias("source")))
    return (console_report(per_source, sources).withColumn("is_combined", F.lit(False))
            .unionByName(console_report(summary_combined(per_source, stamps), groups).withColumn("is_combined", F.lit(True))))


__all__ = ["full_report", "summary_per_source", "summary_combined", "summary_csv_rows", "console_report",
           "rank_ordinal", "SUMMARY_COLUMNS", "CSV_ORDER", "RANKS", "NO_LCA", "UNCLASSIFIED"]
