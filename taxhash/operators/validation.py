"""Checks that run before an export writes anything."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxhash.sources.index import all_dirs
from taxhash.sources.tables import IndexTables


class IndexValidationError(ValueError):
    """An index directory that would fail the export."""


def dir_validation(tables: IndexTables, with_posting_counts: bool = True) -> DataFrame:
    """One row per candidate directory with the problem that fails a run.

    problem: 'not_an_index' (no current file), else 'no_manifest_records',
    else 'duplicate_source' (another index has the same label), else null.
    """
    dirs = all_dirs(tables)
    manifest_rows = tables.index_manifest.groupBy("dir_id").agg(F.count(F.lit(1)).alias("manifest_rows"))
    dup = (dirs.where(F.col("has_current")).groupBy("source")
           .agg((F.count(F.lit(1)) > 1).alias("dup_source")))
    out = (dirs.join(F.broadcast(manifest_rows), "dir_id", "left")
           .join(F.broadcast(dup), "source", "left"))
    if with_posting_counts:
        posting_rows = tables.index_postings.groupBy("dir_id").agg(F.count(F.lit(1)).alias("posting_rows"))
        out = out.join(F.broadcast(posting_rows), "dir_id", "left")
    else:
        out = out.withColumn("posting_rows", F.lit(None).cast("bigint"))
    m = F.coalesce(F.col("manifest_rows"), F.lit(0))
    problem = (F.when(~F.col("has_current"), F.lit("not_an_index"))
               .when(m == 0, F.lit("no_manifest_records"))
               .when(F.coalesce(F.col("dup_source"), F.lit(False)), F.lit("duplicate_source")))
    return out.select("dir_id", "path", "source", m.cast("bigint").alias("manifest_rows"),
                      F.coalesce(F.col("posting_rows"), F.lit(0)).cast("bigint").alias("posting_rows"),
                      problem.alias("problem"), problem.isNull().alias("ok"))


def require_manifests(tables: IndexTables) -> None:
    """Raise ``IndexValidationError`` naming every index without a manifest record."""
    empty = (all_dirs(tables).where("has_current").join(tables.index_manifest.select("dir_id").distinct(), "dir_id", "left_anti")
             .select("path").orderBy("path").collect())
    if empty:
        raise IndexValidationError(f"No records in manifest: {', '.join(r.path for r in empty)}")


def require_valid_indexes(tables: IndexTables, paths: list[str] | None = None) -> None:
    """Raise ``IndexValidationError`` with path and problem of every bad index.

    ``paths``: the directories given to the export; by default every
    directory that is an index (has a current file).
    """
    checks = dir_validation(tables, with_posting_counts=False)
    if paths is None:
        checks = checks.where(F.col("problem").isNull() | (F.col("problem") != "not_an_index"))
    else:
        checks = checks.where(F.col("path").isin(list(paths)))
        unknown = set(paths) - {r.path for r in checks.select("path").collect()}
        if unknown:
            raise IndexValidationError(f"unknown index directories: {', '.join(sorted(unknown))}")
    bad = checks.where(~F.col("ok")).select("path", "problem").orderBy("path").collect()
    if bad:
        text = {"no_manifest_records": "no_manifest_records (No records in manifest)"}
        detail = "; ".join(f"{r.path}: {text.get(r.problem, r.problem)}" for r in bad)
        raise IndexValidationError(f"invalid index directories: {detail}")
