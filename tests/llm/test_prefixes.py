"""The prefix trie against a plain one; all chat turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from taxhash.llm import ordering, prefixes

SCHEMA = "conv_id long, turn long, role string, text string, depth string, at int"


def plain(turns, more=()):
    talks = defaultdict(list)
    for conv, turn, role, text in turns:
        talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: [t[2:] for t in sorted(ts)] for c, ts in talks.items()} | {c: [] for c in more if c not in talks}
    members, children = defaultdict(list), defaultdict(list)
    for conv in sorted(talks, key=lambda c: (c is not None, c)):
        for depth in range(len(talks[conv]) + 1):
            members[tuple(talks[conv][:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        ends = ",".join("" if c is None else str(c) for c in members[node] if len(talks[c]) == len(node))
        out.append((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]), len(children[node]),
                    leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("block", [8, 1 << 20])
def test_trie_equals_a_plain_one(spark, monkeypatch, block):
    """With small blocks most links are left to pointer jumping."""
    monkeypatch.setattr(prefixes, "BLOCK_ARCS", block)
    rng = random.Random(8)
    turns = [(conv * 7 % 101, turn, "user" if turn % 2 == 0 else "assistant", rng.choice(["hi", "ça va", "a b", ""]))
             for conv in range(70) for turn in range(rng.randrange(1, 6))]
    turns += [(200, None, None, None), (200, 3, "user", "hi"), (201, 0, "user", None), (202, 5, "a", "bc"), (203, 5, "ab", "c"),
              (None, 0, "user", "hi"), (204, 1, "user", "long " * 60_000)]
    rows = spark.createDataFrame([(*t, "d", 1) for t in turns], SCHEMA).repartition(5)
    more = [900, 901, 200]
    got = prefixes.prefix_trie(rows, spark.createDataFrame([(c,) for c in more], "conv_id long"))
    assert sorted(map(tuple, got.collect()), key=repr) == plain(turns, more)


def test_repeated_turns_and_empty_tables(spark):
    twice = [(1, 0, "user", "hi"), (1, 0, "user", "hi"), (2, 0, "user", "hi")]
    assert sorted(map(tuple, prefixes.prefix_trie(spark.createDataFrame([(*t, "", 0) for t in twice], SCHEMA)).collect()), key=repr) == plain(twice)
    assert prefixes.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_running_totals_of_a_group_that_spans_parts(spark):
    rows = spark.range(1000).select(F.when(F.col("id") < 900, 1).otherwise(F.col("id")).alias("g"), "id")
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        dealt = ordering.in_order(rows, [F.col("g"), F.col("id")], "test")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
    assert dealt.where("g = 1").select(F.shiftright("at", 33)).distinct().count() > 1
    got = ordering.running(dealt, ["g"], sums={"n": F.lit(1)}, xors={"x": F.col("id")}).collect()
    xors = np.bitwise_xor.accumulate(np.arange(900))
    assert all((r.n, r.x) == ((r.id + 1, xors[r.id]) if r.id < 900 else (1, r.id)) for r in got) and len(got) == 1000
