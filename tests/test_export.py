"""Export, summaries, merge and distribution on a small hand-checked index folder."""

import glob
import os

import pyarrow.parquet as pq
import pytest

from builders import small_index
from taxhash.plans import  merge

L0 = "d__B;p__P;c__C;o__O;f__F;g__G;s__G one"
L1 = "d__B;p__P;c__C;o__O;f__F;g__G;s__G two"
L2 = "d__B;p__Q;c__D;o__E;f__H;g__J;s__J three"
L4 = "d__A;p__R;c__K;o__L;f__M;g__N;s__N four"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return small_index(spark, str(tmp_path_factory.mktemp("idx")))


def test_merge(spark, folder):
    rows = {(r.hash, r.ksize): r for r in merge.merge_duplicated_hashes(spark, folder).collect()}
    assert len(rows) == 6
    m = rows[(10, 31)]
    assert m.dataset_names == ["GX_1.1 G one", "GX_2.2 G two", "GX_4.1\u00a0N four"]
    assert m.taxonomy_list == [L0, L1, L4]
    assert (m.lca_lineage, m.lca_rank, m.scaled, m.source) == (None, None, 1000, "src-a;src-b")
    assert rows[(10, 21)].lca_rank == "species" and rows[(10, 21)].source == "src-c"
    counts = {r.ksize: r for r in merge.merge_counts(spark, folder).collect()}
    assert (counts[31].unique_rows, counts[31].duplicated_rows, counts[31].merged_keys,
            counts[31].output_rows) == (4, 2, 1, 5)
    ms = {(r.ksize, r.lca_rank): r["count"] for r in merge.merged_lca_summary(spark, folder).collect()}
    assert ms == {(31, "no_lca"): 1, (31, "domain"): 1, (31, "unclassified"): 1, (31, "species"): 2,
                  (21, "species"): 1}
