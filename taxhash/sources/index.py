"""Index directories, decoded postings and dataset records.

An index is an ``index_dirs`` row with ``has_current`` true; its label
("source") is the text of its path after the last '/'. Postings are decoded
from raw key bytes; entries with a key of another length or an undecodable
value (null ``dataset_idx``) are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxhash.functions.hashes import decode_keys, key_is_valid
from taxhash.functions.names import accession_of, display_name, first_token
from taxhash.sources.tables import IndexTables


def source_label(path: F.Column) -> F.Column:
    """Index label: text after the last '/'."""
    return F.substring_index(path, "/", -1)


def all_dirs(tables: IndexTables) -> DataFrame:
    """Every candidate directory with its label."""
    return tables.index_dirs.select("dir_id", "path", "has_current",
                                    source_label(F.col("path")).alias("source"))


def index_sources(tables: IndexTables) -> DataFrame:
    """(dir_id, source) of the directories that are indexes.

    One row per index directory of the run, a list given by the user, so it
    is always small enough to broadcast.
    """
    return all_dirs(tables).where(F.col("has_current")).select("dir_id", "source")


def valid_postings(tables: IndexTables, postings: DataFrame | None = None) -> DataFrame:
    """Raw entries of indexes with an 8-byte key and a decoded value.

    Columns: source, dir_id, hash, dataset_idx, added_at. Repeats are kept.
    """
    raw = tables.index_postings if postings is None else postings
    kept = (raw.where(key_is_valid(F.col("hash_key")) & F.col("dataset_idx").isNotNull())
            .join(F.broadcast(index_sources(tables)), "dir_id"))
    return decode_keys(kept).select("source", "dir_id", "hash", "dataset_idx", "added_at")


def decoded_postings(tables: IndexTables, postings: DataFrame | None = None) -> DataFrame:
    """One row per distinct (dir_id, hash, dataset_idx): the index scan.

    Columns: source, dir_id, hash, dataset_idx. Repeats collapse map-side
    before the shuffle of the distinct.
    """
    return (valid_postings(tables, postings)
            .select("source", "dir_id", "hash", "dataset_idx").distinct())


def manifest_records(tables: IndexTables) -> DataFrame:
    """Manifest rows of indexes with display name and accession.

    Columns: source, dir_id, dataset_idx, name, filename, display_name,
    token, accession, ksize, scaled, added_at. Rows repeated for one
    (dir_id, dataset_idx) are copies, so exact repeats are dropped.
    """
    m = tables.index_manifest.distinct()
    shown = display_name(F.col("name"), F.col("filename"))
    return (m.join(F.broadcast(index_sources(tables)), "dir_id")
            .select("source", "dir_id", "dataset_idx", "name", "filename",
                    shown.alias("display_name"),
                    first_token(shown).alias("token"),
                    accession_of(shown).alias("accession"),
                    "ksize", "scaled", "added_at"))


def stamp_pairs(manifest: DataFrame) -> DataFrame:
    """(source, dir_id, ksize, scaled, datasets): the stamp of each index."""
    return (manifest.groupBy("source", "dir_id")
            .agg(F.min_by(F.struct("ksize", "scaled"), F.col("dataset_idx")).alias("st"),
                 F.count(F.lit(1)).alias("datasets"))
            .select("source", "dir_id", F.col("st.ksize").alias("ksize"),
                    F.col("st.scaled").alias("scaled"), "datasets"))


def index_stamps(tables: IndexTables) -> DataFrame:
    """ksize and scaled stamped on an index: those of its lowest dataset_idx.

    Columns: source, dir_id, ksize, scaled, datasets, uniform, odd_records.
    One row per index with at least one manifest row.
    """
    m = manifest_records(tables)
    first = stamp_pairs(m)
    odd = (m.join(F.broadcast(first.select("dir_id", F.col("ksize").alias("k0"),
                                           F.col("scaled").alias("s0"))), "dir_id")
           .groupBy("dir_id")
           .agg(F.sum(F.when((F.col("ksize") != F.col("k0")) | (F.col("scaled") != F.col("s0")), 1)
                      .otherwise(0)).alias("odd_records")))
    return (first.join(odd, "dir_id")
            .select("source", "dir_id", "ksize", "scaled", "datasets",
                    (F.col("odd_records") == 0).alias("uniform"),
                    F.col("odd_records").cast("bigint").alias("odd_records")))
