"""Join helpers with a checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest dimension that is sent to every executor, in rows and in estimated
# bytes. Dataset names may be thousands of characters long, so rows alone do
# not bound the size. Above either limit the join is left to the planner
# (sort-merge with AQE skew splitting, or AQE's own runtime broadcast when the
# shuffled side turns out small).
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 128 * 1024 * 1024

# Per-row bookkeeping of Spark's row format (null bits and offsets), a
# rough allowance on top of the payload.
_ROW_OVERHEAD = 16
_FIXED_BYTES = 8


def _field_bytes(field: T.StructField) -> F.Column:
    """An estimate of the bytes of one column of one row."""
    c = F.col(f"`{field.name}`")
    t = field.dataType
    if isinstance(t, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(c), F.lit(0)) + F.lit(_FIXED_BYTES)
    if isinstance(t, (T.ArrayType, T.MapType, T.StructType)):
        # nested values: their JSON text is a fair upper estimate
        return F.coalesce(F.octet_length(F.to_json(c if not isinstance(t, T.ArrayType)
                                                   else F.struct(c.alias("v")))), F.lit(0))
    return F.lit(_FIXED_BYTES)


def size_of(df: DataFrame) -> tuple[int, int]:
    """(rows, estimated bytes) of ``df``, in one aggregate job."""
    per_row = F.lit(_ROW_OVERHEAD)
    for field in df.schema.fields:
        per_row = per_row + _field_bytes(field)
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(per_row).alias("b")).first()
    return int(row["n"]), int(row["b"] or 0)


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                   max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when ``df`` is within both broadcast limits (one aggregate job)."""
    rows, size = size_of(df)
    return rows <= max_rows and size <= max_bytes


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                    max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``broadcast(df)`` when it is within both limits, else ``df`` unchanged.

    Meant for dimensions (manifests, taxonomy maps, per-index stamps); the
    check is one aggregate job over the dimension.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows, max_bytes) else df


# ---------------------------------------------------------------- datasets too many to broadcast

DATASET = ["dir_id", "dataset_idx"]

# Copies of a dataset per shuffle partition that its postings would fill; with
# several, chance spreads them evenly.
COPIES_PER_PART = 8


def with_copies(datasets: DataFrame, postings: DataFrame) -> DataFrame:
    """Add ``copies``: over how many tasks the postings of each dataset are to be dealt out.

    Most datasets have one copy. Several go to those that fill a good part of a
    shuffle partition, a few per partition at most.
    """
    parts = COPIES_PER_PART * int(datasets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = postings.groupBy(*DATASET).agg(F.count(F.lit(1)).alias("n"))
    total = max(1, counts.agg(F.sum("n")).first()[0] or 0)
    busy = counts.where(F.col("n") * parts > total).select(*DATASET, F.ceil(F.col("n") * parts / total).cast("int").alias("copies"))
    return datasets.join(F.broadcast(busy), DATASET, "left").withColumn("copies", F.coalesce("copies", F.lit(1)))


def join_datasets(rows: DataFrame, datasets: DataFrame) -> DataFrame:
    """Left join of rows (dir_id, dataset_idx, hash, ...) with the dataset dimension.

    A dimension with ``copies`` (``with_copies``) is too large to broadcast. Its
    busy datasets are repeated under as many numbers, and their rows are dealt
    out over these by hash, so that no task gets all rows of one dataset. Works
    on streams too.
    """
    if "copies" not in datasets.columns:
        return rows.join(datasets, DATASET, "left")
    busy = datasets.where("copies > 1").select(*DATASET, "copies")
    dealt = (rows.join(F.broadcast(busy), DATASET, "left")    # a few rows per shuffle partition
             .withColumn("copy", F.pmod(F.xxhash64("hash"), F.coalesce("copies", F.lit(1))).cast("int")).drop("copies"))
    repeated = datasets.withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))).drop("copies")
    return dealt.join(repeated, [*DATASET, "copy"], "left").drop("copy")


def dataset_columns(datasets: DataFrame, *columns: str | F.Column) -> DataFrame:
    """Keys and the given columns of a dataset dimension, ready for ``join_datasets``."""
    return datasets.select(*DATASET, *columns, *(["copies"] if "copies" in datasets.columns else []))
