"""Export and summary writers."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from taxhash.operators.export import EXPORT_COLUMNS
from taxhash.operators.summary import CSV_ORDER

from taxhash.session import scratch_path

# Dataset names and lineages recur all over a table. Each is stored once per row group as long as
# the dictionary has room for those of half a million postings; the default of 1 MB ends with
# some 20,000 datasets, and every posting would then repeat its names in full.
DICTIONARY_BYTES = 32 * 1024 * 1024

PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "PARQUET_2_0", "parquet.dictionary.page.size": str(DICTIONARY_BYTES)}

# Small row groups let a look-up in a table sorted by hash skip nearly all of it.
ROW_GROUP_ROWS = 100_000
EXPORT_OPTIONS = PARQUET_OPTIONS | {"parquet.block.row.count.limit": str(ROW_GROUP_ROWS)}

# Names the run that wrote a folder; readers of tables and CSV files skip it.
RUN_RECORD = "_run.json"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write the rows once to the work folder and read them from there."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.options(**PARQUET_OPTIONS).parquet(path)
    return rows.sparkSession.read.parquet(path)


def hadoop_path(spark: SparkSession, path: str):
    """The file system of a path and the path as it knows it."""
    held = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return held.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), held


def discard(spark: SparkSession, path: str) -> None:
    """Remove an intermediate table that the caller wrote itself and no longer reads."""
    files, held = hadoop_path(spark, path)
    files.delete(held, True)


def run_record(spark: SparkSession, path: str) -> dict | None:
    """What the run that wrote ``path`` told about itself; None for other folders."""
    files, record = hadoop_path(spark, f"{path.rstrip('/')}/{RUN_RECORD}")
    if not files.exists(record):
        return None
    held = files.open(record)
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(held, "UTF-8")
    held.close()
    return json.loads(text)


def write_whole(writer: DataFrameWriter, kind: str, path: str, run: str | None = None, told: Callable[[], dict] = dict) -> dict:
    """Write to a new folder beside ``path`` and rename it to ``path`` when it is complete.

    A write that stops leaves nothing at ``path``, so the same call can be made
    again. ``run`` names the call: when the same run has already written
    ``path``, it stays as it is. Anything else at ``path`` raises
    ``FileExistsError``. Returns what ``told`` gave after the write, which is
    kept in the folder.
    """
    spark = writer._spark
    files, final = hadoop_path(spark, path)
    if files.exists(final):
        record = run_record(spark, path)
        if run is None or record is None or record["run"] != run:
            raise FileExistsError(path)
        return record["told"]
    _, partial = hadoop_path(spark, f"{path.rstrip('/')}.{uuid.uuid4().hex}.partial")
    writer.format(kind).save(partial.toString())
    found = told()
    if run is not None:
        out = files.create(hadoop_path(spark, f"{partial.toString()}/{RUN_RECORD}")[1])
        out.write(json.dumps({"run": run, "told": found}).encode())
        out.close()
    if files.exists(final) or not files.rename(partial, final):
        raise FileExistsError(path)
    return found


def export_frame(df: DataFrame) -> DataFrame:
    """Exactly the 8 export columns, taxonomy_list never null."""
    return df.withColumn("taxonomy_list", F.coalesce("taxonomy_list", F.array().cast("array<string>"))) \
        .select(*EXPORT_COLUMNS)


def write_export(df: DataFrame, path: str, run: str | None = None, told: Callable[[], dict] = dict) -> dict:
    """Write the export table as zstd Parquet (a directory of part files), each file sorted by hash.

    Rows dealt out by ranges of ``hash`` (``export_table(ranges=True)``) make a
    table in which one hash lies in one file and few row groups. ``run`` and
    ``told`` as in ``write_whole``.
    """
    rows = export_frame(df).sortWithinPartitions("hash", "source")
    return write_whole(rows.write.options(**EXPORT_OPTIONS), "parquet", path, run, told)


def write_merged(df: DataFrame, path: str) -> None:
    """Write merged rows like an export; an empty taxonomy_list stays null."""
    write_whole(df.select(*EXPORT_COLUMNS).write.options(**PARQUET_OPTIONS), "parquet", path)


def write_summary_csv(rows: DataFrame, path: str, run: str | None = None) -> None:
    """One CSV file with header: source,ksize,scaled,lca_rank,count,percent.

    ``rows`` come from ``summary_csv_rows``; the file is ordered by
    (ksize, scaled) blocks, all per-index rows before the combined ones. The summary
    has a handful of rows per index, so one output task is enough.
    """
    ordered = (rows.repartition(1).sortWithinPartitions(*CSV_ORDER)
               .select("source", "ksize", "scaled", "lca_rank", "count", F.col("percent_text").alias("percent")))
    write_whole(ordered.write.option("header", True), "csv", path, run)
