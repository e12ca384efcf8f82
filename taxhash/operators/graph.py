"""Connected components of an edge DataFrame, by passing on the least label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxhash.session import scratch_path
from taxhash.sinks.writers import discard, stored


def busy_keys(rows: DataFrame, keys: list[str], total: int) -> DataFrame:
    """The keys that would fill more than one shuffle partition's fair share of ``total`` rows.

    There are fewer of them than shuffle partitions.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") * parts > total).select(*keys)


def look_up(rows: DataFrame, table: DataFrame, keys: list[str], busy: DataFrame) -> DataFrame:
    """Inner join with a table that has one row per key; rows of busy keys stay where they are."""
    few = table.join(F.broadcast(busy), keys, "left_semi")    # fewer rows than shuffle partitions
    rest = rows.join(F.broadcast(busy), keys, "left_anti").join(table, keys)
    return rest.unionByName(rows.join(F.broadcast(few), keys))


def connected_components(nodes: DataFrame, edges: DataFrame, group: str = "source",
                         node: str = "node") -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes``: (group, node), all ends of ``edges``: (group, a, b), undirected. In each
    round a node takes the least of its own label, its neighbours' labels, the
    label of the node that its label names, and the labels to which nodes went
    over that had been labelled with it. Long chains so shrink by half a round.
    Rounds stop when no label changes. Neither a node with very many neighbours
    nor a label of very many nodes is a shuffle key. Each round's labels are
    written to the work folder (``taxhash.session.work_dir``) and those of the
    round before removed. Returns (group, node, component).
    """
    spark = nodes.sparkSession
    both = stored(edges.select(group, F.col("a").alias("u"), F.col("b").alias("v"))
                  .unionByName(edges.select(group, F.col("b").alias("u"), F.col("a").alias("v"))).distinct(), "edges")
    hubs = stored(busy_keys(both, [group, "v"], both.count()), "hubs")
    path = scratch_path(spark, "labels")
    nodes.select(group, F.col(node).alias("u"), F.col(node).alias("old"), F.col(node).alias("label")).distinct().write.parquet(path)
    labels = spark.read.parquet(path)
    total = labels.count()
    while True:
        pointing = labels.where("label != u").select(group, "u", F.col("label").alias("v"))
        known = labels.select(group, F.col("u").alias("v"), "label")
        heard = (look_up(both, known, [group, "v"], hubs)
                 .unionByName(look_up(pointing, known, [group, "v"], busy_keys(pointing, [group, "v"], total))).select(group, "u", "label")
                 .unionByName(labels.where("label < old").select(group, F.col("old").alias("u"), "label")))
        own = labels.select(group, "u", "label", F.col("label").alias("own"))
        before, path = path, scratch_path(spark, "labels")
        (own.unionByName(heard, allowMissingColumns=True).groupBy(group, "u")
         .agg(F.max("own").alias("old"), F.min("label").alias("label")).write.parquet(path))
        discard(spark, before)
        labels = spark.read.parquet(path)
        if labels.where("label != old").isEmpty():
            return labels.select(group, F.col("u").alias(node), F.col("label").alias("component"))
