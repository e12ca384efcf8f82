"""Connected components against union-find; approximate jobs within their bounds."""

import random

import pytest

from taxhash.operators.graph import connected_components
from taxhash.plans import approx


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_components_match_union_find(spark):
    rng = random.Random(2)
    nodes = list(range(120))
    edges = [(rng.randrange(120), rng.randrange(120)) for _ in range(90)]
    edges += [(i, i + 1) for i in range(60, 80)]                    # a long path
    edges = [(a, b) for a, b in edges if a != b]
    ndf = spark.createDataFrame([("s", n) for n in nodes], "source string, node int")
    edf = spark.createDataFrame([("s", a, b) for a, b in edges], "source string, a int, b int")
    got = {r.node: r.component for r in connected_components(ndf, edf).collect()}
    expected = union_find(nodes, edges)
    assert got == {n: min(m for m in nodes if expected[m] == expected[n]) for n in nodes}


def test_hubs_long_paths_and_several_groups(spark):
    rng = random.Random(5)
    names = rng.sample(range(10_000), 900)
    edges = [("star", names[0], n) for n in names[1:400]]                                # one node with most edges
    edges += [("path", a, b) for a, b in zip(names[400:], names[401:], strict=False)]    # in no order
    edges += [("path", 20_000 + i, 20_001 + i) for i in range(200)] + [("star", 7, 7)]
    nodes = {(g, n) for g, a, b in edges for n in (a, b)} | {("alone", 3)}
    got = {(r.source, r.node): r.component for r in connected_components(
        spark.createDataFrame(sorted(nodes), "source string, node int"),
        spark.createDataFrame(edges, "source string, a int, b int")).collect()}
    for group in ("star", "path", "alone"):
        mine = [n for g, n in nodes if g == group]
        found = union_find(mine, [(a, b) for g, a, b in edges if g == group])
        least = {}
        for n in sorted(mine):
            least.setdefault(found[n], n)
        assert {n: got[group, n] for n in mine} == {n: least[found[n]] for n in mine}


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"
