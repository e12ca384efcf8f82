"""The draw by hashed n-grams against a plain count; all texts are made up here."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from taxhash.llm.resampling import Resampling, resample

SCHEMA = "doc_id long, text string, score long, rank string, id int, packed string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def features(text, how):
    words = WORD.findall((text or "").translate(LOWER))
    runs = [" ".join(words[i:i + n]) for n in range(1, how.longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [crc32(r.encode()) % how.buckets for r in runs]


def plain(documents, target, how):
    docs = [(i, *features(t, how)) for i, t in documents]
    own, wanted = Counter(b for *_, f in docs for b in f), Counter(b for t in target for b in features(t, how)[1])
    s_all, t_all = float(own.total()), float(wanted.total())
    rows = []
    for i, words, found in docs:
        gains = [math.floor(1000 * math.log((wanted[b] + 1.0) * (s_all + how.buckets) / ((own[b] + 1.0) * (t_all + how.buckets)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{how.seed}:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    drawn = sorted((r for r in rows if r[1] >= how.least_words), key=lambda r: (-r[4], r[0]))
    for place, row in enumerate(drawn[:how.percent * len(drawn) // 100]):
        row[5] = place + 1
    return sorted(map(tuple, rows))


@pytest.mark.parametrize("how", [Resampling(), Resampling(longest=3, buckets=97, least_words=2, percent=50, seed="x")])
def test_draw_equals_a_plain_count(spark, how):
    rng = random.Random(3)
    text = lambda n: "".join(rng.choice(["Apfel", "pear", "ÉTÉ", "x9", "été"]) + rng.choice([" ", "  ", "-", "\n\t", "_", " \x7f"]) for _ in range(n))
    documents = [(i * 3, text(rng.randrange(60))) for i in range(80)]
    documents += [(500, None), (501, ""), (502, " .,! "), (503, "one"), (504, "long " * 60_000), (505, documents[4][1])]
    target = [text(40), None, "", "pear x9 pear"]
    got = resample(spark.createDataFrame([(i, t, 7, "r", 1, None) for i, t in documents], SCHEMA).repartition(3),
                   spark.createDataFrame([(t,) for t in target], "text string"), how)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == plain(documents, target, how)


def test_empty_tables_and_rows_without_an_id(spark):
    none, texts = spark.createDataFrame([], SCHEMA), spark.createDataFrame([("a b",)], "text string")
    assert resample(none, texts).count() == 0
    rows = spark.createDataFrame([(None, "word " * 30, 0, "", 0, ""), (None, "word " * 30, 0, "", 0, "")], SCHEMA)
    got = resample(rows, none, Resampling(percent=50)).collect()
    assert [(r.doc_id, r.n_words) for r in got] == [(None, 30)] * 2 and {r["rank"] for r in got} == {1, None}
