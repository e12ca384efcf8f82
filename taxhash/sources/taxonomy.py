"""Taxonomy CSV files, kept as raw lines, parsed with DataFrame expressions.

Each file's first line is its header. Columns are matched by name, exact and
case-sensitive: ``ident`` (aliases ``identifier``, ``accession``), ``domain``
(alias ``superkingdom``), ``phylum``, ``class``, ``order``, ``family``,
``genus``, ``species``; other columns are ignored. Each data line gets a
status: ``ok``, ``bad_fields`` (field count differs from the header's) or
``no_rank`` (all seven ranks empty). A line break inside quotes belongs to its
field; such a record has the number of its first line. Where the header names no identifier
column, or one column twice through aliases, no row has an identifier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxhash.functions.names import strip_version
from taxhash.functions.ranks import RANKS
from taxhash.functions.text import csv_fields, strip_cr, unquote
from taxhash.sources.records import csv_records

# Accepted header names of each parsed column, in order of preference.
COLUMN_ALIASES = {
    "ident": ["ident", "identifier", "accession"],
    "domain": ["domain", "superkingdom"],
    "phylum": ["phylum"],
    "class": ["class"],
    "order": ["order"],
    "family": ["family"],
    "genus": ["genus"],
    "species": ["species"],
}

PARSED_COLUMNS = ["ident"] + RANKS


class TaxonomyError(ValueError):
    """A taxonomy file that an export cannot use."""


def _fields(text: F.Column) -> F.Column:
    return F.transform(csv_fields(text), unquote)


def _headers(lines: DataFrame) -> DataFrame:
    """Per file: header field count and the 1-based position of each column."""
    head = lines.where(F.col("line_no") == 1).select(
        "file_name", F.transform(csv_fields(strip_cr(F.col("line"))),
                                 lambda f: F.coalesce(unquote(f), F.lit(""))).alias("hf"))
    cols = [F.col("file_name"), F.size("hf").alias("n_header")]
    ambiguous = F.lit(False)
    for name, aliases in COLUMN_ALIASES.items():
        found = [F.array_position(F.col("hf"), a) for a in aliases]
        present = sum((F.when(p > 0, 1).otherwise(0) for p in found[1:]),
                      F.when(found[0] > 0, 1).otherwise(0))
        ambiguous = ambiguous | (present > 1)
        pos = F.greatest(*found) if len(found) > 1 else found[0]
        cols.append(pos.cast("int").alias(f"pos_{name}"))
    cols.append(ambiguous.alias("ambiguous"))
    return head.select(*cols)


def parse_taxonomy_lines(lines: DataFrame) -> DataFrame:
    """One row per data record: file_name, line_no, ident, seven ranks, status."""
    lines = csv_records(lines)
    headers = F.broadcast(_headers(lines))  # one row per taxonomy file
    data = (lines.where(F.col("line_no") > 1)
            .select("file_name", "line_no", _fields(strip_cr(F.col("line"))).alias("f"))
            .join(headers, "file_name"))
    picked = data.select(
        "file_name", "line_no",
        (F.col("ambiguous") | (F.col("pos_ident") == 0)).alias("bad_header"),
        (F.size("f") != F.col("n_header")).alias("bad_count"),
        *[F.get(F.col("f"), F.col(f"pos_{c}") - 1).alias(c) for c in PARSED_COLUMNS])
    ranks_empty = F.lit(True)
    for r in RANKS:
        ranks_empty = ranks_empty & F.col(r).isNull()
    status = (F.when(F.col("bad_count"), F.lit("bad_fields"))
              .when(ranks_empty, F.lit("no_rank"))
              .otherwise(F.lit("ok")))
    # without a single identifier column no row of the file has an identifier
    values = [F.when(~F.col("bad_count") & (~F.col("bad_header") if c == "ident" else F.lit(True)), F.col(c)).alias(c)
              for c in PARSED_COLUMNS]
    return picked.select("file_name", "line_no", *values, status.alias("status"))


def taxonomy_lineages(parsed: DataFrame) -> DataFrame:
    """Usable rows as accession and ';'-joined lineage (missing ranks skipped)."""
    depth = sum((F.when(F.col(r).isNotNull(), 1).otherwise(0) for r in RANKS[1:]),
                F.when(F.col(RANKS[0]).isNotNull(), 1).otherwise(0))
    return (parsed.where(F.col("status") == "ok")
            .select("file_name", "line_no", "ident",
                    strip_version(F.col("ident")).alias("accession"),
                    F.concat_ws(";", *[F.col(r) for r in RANKS]).alias("lineage"),
                    depth.cast("int").alias("depth")))


def last_wins(lineages: DataFrame) -> DataFrame:
    """accession -> lineage, the last row winning: files by name, rows by line."""
    order = F.struct("file_name", "line_no")
    won = F.max_by(F.struct("lineage", "file_name", "line_no", "ident"), order)
    return (lineages.where(F.col("accession").isNotNull())
            .groupBy("accession").agg(won.alias("w"))
            .select("accession", F.col("w.lineage").alias("lineage"),
                    F.col("w.file_name").alias("file_name"),
                    F.col("w.line_no").alias("line_no"), F.col("w.ident").alias("ident")))


def load_stats(parsed: DataFrame) -> DataFrame:
    """Per file: data rows, failed rows, distinct accessions, usable flag."""
    ok = F.col("status") == "ok"
    return (parsed.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum(F.when(ok, 0).otherwise(1)).cast("bigint").alias("failed"),
                 F.countDistinct(F.when(ok, strip_version(F.col("ident")))).alias("entries"))
            .withColumn("usable", F.col("entries") > 0))


def load_stats_all_files(lines: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """``load_stats`` with a row also for files that hold only a header.

    ``parsed``: ``parse_taxonomy_lines(lines)`` when already at hand.
    """
    files = lines.select("file_name").distinct()
    stats = load_stats(parse_taxonomy_lines(lines) if parsed is None else parsed)
    return (files.join(stats, "file_name", "left")
            .select("file_name",
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"),
                    F.coalesce("entries", F.lit(0)).cast("bigint").alias("entries"),
                    F.coalesce("usable", F.lit(False)).alias("usable")))


def dropped_rows(parsed: DataFrame) -> DataFrame:
    """(origin, warning, count) per file: rows that failed to parse or have no rank."""
    warning = F.when(F.col("status") == "bad_fields", "parse_failed").otherwise("no_taxonomy")
    return (parsed.where("status <> 'ok'").groupBy(F.col("file_name").alias("origin"), warning.alias("warning"))
            .agg(F.count(F.lit(1)).alias("count")))


def require_usable(lines: DataFrame, parsed: DataFrame | None = None) -> None:
    """Raise ``TaxonomyError`` naming every file that has no usable row."""
    parsed = parse_taxonomy_lines(lines) if parsed is None else parsed
    usable = parsed.where((F.col("status") == "ok") & F.col("ident").isNotNull()).select("file_name").distinct()
    bad = sorted(lines.select("file_name").distinct().join(F.broadcast(usable), "file_name", "left_anti").collect())    # one row per file
    if bad:
        names = ", ".join(r.file_name for r in bad)
        raise TaxonomyError(f"no usable taxonomy row in: {names}")


def taxonomy_map(lines: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """The accession -> lineage map used by exports."""
    return last_wins(taxonomy_lineages(parse_taxonomy_lines(lines) if parsed is None else parsed))
