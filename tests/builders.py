"""Small index tables built by tests, written as a data folder of Parquet.

All names, lineages and hashes here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import struct

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 1, tzinfo=UTC)

DIRS = "dir_id long, path string, has_current boolean, created_at timestamp"
MANIFEST = ("dir_id long, dataset_idx int, md5 string, name string, filename string, ksize int, "
            "scaled long, moltype string, added_at timestamp")
POSTINGS = "dir_id long, hash_key binary, dataset_idx int, added_at timestamp"
LINES = "line_id long, file_name string, line_no int, line string"


def key(h: int) -> bytearray:
    return bytearray(struct.pack("<Q", h % 2**64))


def write_folder(spark, folder, dirs, manifest, postings, taxonomy_files, reports=None):
    spark.createDataFrame(dirs, DIRS).write.parquet(f"{folder}/index_dirs.parquet")
    spark.createDataFrame(manifest, MANIFEST).write.parquet(f"{folder}/index_manifest.parquet")
    spark.createDataFrame(postings, POSTINGS).write.parquet(f"{folder}/index_postings.parquet")
    spark.createDataFrame(_lines(taxonomy_files), LINES).write.parquet(f"{folder}/taxonomy_lines.parquet")
    spark.createDataFrame(_lines(reports or {}), LINES).write.parquet(f"{folder}/lca_report_lines.parquet")
    return folder


def _lines(files):
    rows, i = [], 0
    for name, lines in files.items():
        for n, text in enumerate(lines, start=1):
            rows.append((i, name, n, text))
            i += 1
    return rows


def mrow(dir_id, idx, name, ksize=31, scaled=1000, added=T0):
    return (dir_id, idx, f"md5-{dir_id}-{idx}", name, f"sketches/{dir_id}-{idx}.sig", ksize, scaled, "DNA", added)


def prow(dir_id, h, idx, added=T0):
    return (dir_id, key(h), idx, added)


TAX = {
    "tax/a.csv": [
        "ident,domain,phylum,class,order,family,genus,species",
        "GX_1.1,d__B,p__P,c__C,o__O,f__F,g__G,s__G one",
        "GX_2.1,d__B,p__P,c__C,o__O,f__F,g__G,s__G two",
        "GX_3.1,d__B,p__Q,c__D,o__E,f__H,g__J,s__J three",
        "GX_4.1,d__A,p__R,c__K,o__L,f__M,g__N,s__N four",
    ],
}


def small_index(spark, folder):
    """Two k31 indexes sharing scaled, one k21 index and a non-index directory.

    Index 1 (src-a): hash 10 in datasets 0,1 (same genus), hash 11 in 0,2
    (same phylum), hash 12 in 3 only (no taxonomy), hash 13 in dataset 0
    plus position 9 (no manifest row), repeated entries, a bad key and an
    undecodable entry. Index 2 (src-b): hash 10 in its dataset 0 (GX_4),
    hash 14 in 0; its name has U+00A0 after the accession. Index 3 (src-c, k21): hash 10 in its dataset 0.
    """
    dirs = [(1, "/x/src-a", True, T0), (2, "/x/src-b", True, T0), (3, "/y/src-c", True, T0),
            (4, "/z/stage/src-d", False, T0)]
    manifest = [mrow(1, 0, "GX_1.1 G one"), mrow(1, 1, "GX_2.2 G two"), mrow(1, 2, "GX_3.1 J three"),
                mrow(1, 3, "", added=T0 + dt.timedelta(days=1)),
                mrow(2, 0, "GX_4.1\u00a0N four"),
                mrow(3, 0, "GX_1.1 G one", ksize=21)]
    postings = [prow(1, 10, 0), prow(1, 10, 1), prow(1, 11, 0), prow(1, 11, 2), prow(1, 12, 3),
                prow(1, 13, 0), prow(1, 13, 9), prow(1, 10, 0), prow(1, 10, 1, T0 + dt.timedelta(hours=5)),
                (1, bytearray(b"\x01\x02\x03"), 0, T0), (1, key(15), None, T0),
                prow(2, 10, 0), prow(2, 14, 0, None), prow(3, 10, 0)]
    return write_folder(spark, folder, dirs, manifest, postings, TAX)
