"""LCA forms against a plain-Python statement of the rules."""

import random

from pyspark.sql import functions as F

from taxhash.functions.lca import (lca_depth, lca_lineage, lca_lineage_code, lca_rank, lca_rank_code)
from taxhash.functions.ranks import RANKS
from taxhash.operators.export import dataset_dimension, hash_buckets

SCHEMA = "id int, tl array<string>"


def py_lca(tl):
    if not tl:
        return "", None, 0
    parts = [t.split(";") for t in tl]
    depth = 0
    for i in range(len(parts[0])):
        if all(len(p) > i and p[i] == parts[0][i] for p in parts):
            depth += 1
        else:
            break
    rank = RANKS[depth - 1] if 1 <= depth <= 7 else None
    return ";".join(parts[0][:depth]), rank, depth


def py_lca_code(tl):
    kept = [t for t in (tl or []) if t != ""]
    if not kept:
        return None, None
    parts = [t.split(";") for t in kept]
    depth = 0
    for i in range(min(len(p) for p in parts)):
        if len({p[i] for p in parts}) == 1:
            depth += 1
        else:
            break
    if depth == 0:
        return None, None
    last = parts[0][depth - 1]
    return ";".join(parts[0][:depth]), (last.split("__", 1)[0] if "__" in last else None)


def _run(spark, cases):
    df = spark.createDataFrame(list(enumerate(cases)), SCHEMA)
    out = df.select("id", lca_lineage(F.col("tl")).alias("l"), lca_rank(F.col("tl")).alias("r"),
                    lca_depth(F.col("tl")).alias("d"), lca_lineage_code(F.col("tl")).alias("lc"),
                    lca_rank_code(F.col("tl")).alias("rc"))
    return {r.id: r for r in out.collect()}


def test_fixed_cases(spark):
    full = "d__B;p__P;c__G;o__E;f__F;g__S;s__S b"
    cases = [
        [full, full],                                            # identical -> species
        [full, "d__B;p__P;c__G;o__E;f__F;g__X;s__X y"],          # differ at genus -> family
        ["d__Bacteria", "d__Archaea"],                           # nothing shared
        ["d__B;p__P;c__G"],                                      # single lineage -> class
        [],                                                      # empty list
    ]
    got = _run(spark, cases)
    assert (got[0].l, got[0].r) == (full, "species")
    assert (got[1].l, got[1].r) == ("d__B;p__P;c__G;o__E;f__F", "family")
    assert (got[2].l, got[2].r) == ("", None)
    assert (got[3].l, got[3].r) == ("d__B;p__P;c__G", "class")
    assert (got[4].l, got[4].r, got[4].d) == ("", None, 0)


def test_code_style_cases(spark):
    cases = [
        ["d__B;p__P;c__G;o__A", "d__B;p__P;c__G;o__B", "d__B;p__P;c__G;o__C;f__X"],
        ["d__B;p__P", "d__A;p__P"],
        ["", "d__B;p__P"],
        ["", ""],
        ["Bacteria;Proteo", "Bacteria;Other"],
    ]
    got = _run(spark, cases)
    assert (got[0].lc, got[0].rc) == ("d__B;p__P;c__G", "c")
    assert (got[1].lc, got[1].rc) == (None, None)
    assert (got[2].lc, got[2].rc) == ("d__B;p__P", "p")
    assert (got[3].lc, got[3].rc) == (None, None)
    assert (got[4].lc, got[4].rc) == ("Bacteria", None)


def _random_lineages(rng, n):
    out = []
    for _ in range(n):
        depth = rng.randint(1, 9)
        out.append(";".join(rng.choice("ab") + str(i) for i in range(depth)))
    return out


def test_random_lists_match_python(spark):
    rng = random.Random(7)
    cases = [_random_lineages(rng, rng.randint(0, 4)) for _ in range(400)]
    got = _run(spark, cases)
    for i, tl in enumerate(cases):
        assert (got[i].l, got[i].r, got[i].d) == py_lca(tl), tl
        assert (got[i].lc, got[i].rc) == py_lca_code(tl), tl


def test_aggregate_form_matches_list_form(spark):
    """Buckets from min/max prefix ids equal the buckets of the list LCA."""
    rng = random.Random(11)
    lineages = sorted({x for _ in range(60) for x in _random_lineages(rng, 1)})
    manifest = spark.createDataFrame(
        [("s", 1, i, f"ACC{i}", 31, 1000) for i in range(len(lineages))] + [("s", 1, 999, None, 31, 1000)],
        "source string, dir_id long, dataset_idx int, accession string, ksize int, scaled long"
    ).withColumn("display_name", F.col("accession"))
    tax = spark.createDataFrame([(f"ACC{i}", lin) for i, lin in enumerate(lineages)], "accession string, lineage string")
    dim = dataset_dimension(manifest, tax, prefix_ids=True)
    posts, expected = [], {}
    for h in range(300):
        ds = rng.sample(range(len(lineages)), rng.randint(1, 4))
        if rng.random() < 0.1:
            ds = [999]                          # only a dataset without lineage
        for d in ds + ds[:1]:                   # one repeated posting per hash
            posts.append(("s", 1, h, d))
        tl = [lineages[d] for d in sorted(ds) if d != 999]
        _, rank, _ = py_lca(tl)
        expected[h] = "unclassified" if not tl else (rank or "no_lca")
    pdf = spark.createDataFrame(posts, "source string, dir_id long, hash long, dataset_idx int")
    got = {r.hash: r.bucket for r in hash_buckets(pdf, dim).collect()}
    assert got == expected
