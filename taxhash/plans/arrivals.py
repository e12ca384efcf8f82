"""Reports on the order in which index entries arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxhash.plans.datasets import utc_day
from taxhash.sources.index import index_sources
from taxhash.sources.tables import load_tables

# About how many entries of an index are put in order by one task.
STRETCH = 200_000


def lateness(entries: DataFrame) -> DataFrame:
    """Add ``late``: microseconds by which an earlier arrival was written later, else null.

    ``entries``: (source, arrival_no, micros). The log of an index is cut into
    stretches of arrival numbers; each is put in order on its own and told the
    latest time of the stretches before it.
    """
    spans = entries.groupBy("source").agg(F.min("arrival_no").alias("low"), F.max("arrival_no").alias("high"),
                                          F.ceil(F.count(F.lit(1)) / STRETCH).alias("parts"))
    part = F.floor((F.col("arrival_no") - F.col("low")) / (F.col("high") - F.col("low") + 1) * F.col("parts"))
    cut = entries.join(F.broadcast(spans), "source").withColumn("part", part).drop("low", "high", "parts")
    tops = cut.groupBy("source", "part").agg(F.max("micros").alias("top"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    tops = tops.select("source", "part", F.max("top").over(earlier).alias("before"))
    within = Window.partitionBy("source", "part").orderBy("arrival_no").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.greatest(F.max("micros").over(within), "before")
    return (cut.join(tops, ["source", "part"]).withColumn("latest", latest)
            .withColumn("late", F.when(F.col("latest") > F.col("micros"), F.col("latest") - F.col("micros"))))


def late_entry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per index and day: entries that arrived after one written later, and how late they were."""
    t = load_tables(spark, data_dir)
    entries = (t.index_arrivals.where(F.col("added_at").isNotNull()).join(F.broadcast(index_sources(t)), "dir_id")
               .select("source", "arrival_no", utc_day(F.col("added_at")).alias("day"),
                       F.unix_micros("added_at").alias("micros")))
    return (lateness(entries).groupBy("source", "day")
            .agg(F.count(F.lit(1)).alias("entries"), F.count("late").alias("late_entries"),
                 (F.max("late") / 1e6).alias("max_late_seconds"), (F.avg("late") / 1e6).alias("mean_late_seconds"),
                 F.min(F.when(F.col("late").isNotNull(), F.col("arrival_no"))).alias("first_late_arrival")))


LATE_ENTRY_REPORT_SQL = """
WITH e AS (SELECT string_split(path, '/')[-1] AS source, arrival_no, epoch_us(added_at) AS us
           FROM index_arrivals JOIN index_dirs USING (dir_id) WHERE has_current AND added_at IS NOT NULL),
w AS (SELECT *, max(us) OVER (PARTITION BY source ORDER BY arrival_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - us AS late FROM e)
SELECT source, DATE '1970-01-01' + floor(us / 86400000000)::INTEGER AS day, count(*) AS entries,
       count(*) FILTER (WHERE late > 0) AS late_entries, max(late) FILTER (WHERE late > 0) / 1e6 AS max_late_seconds,
       avg(late) FILTER (WHERE late > 0) / 1e6 AS mean_late_seconds, min(arrival_no) FILTER (WHERE late > 0) AS first_late_arrival
FROM w GROUP BY source, day"""
