"""Texts that are hard to scan: very long words and patterns made to collide. All are made up here."""

import random
import re
import time

from taxhash.llm.benchmarks import find_contamination
from taxhash.llm.passages import remove_repeated_passages
from taxhash.llm.surrogates import find_emails, find_entities


def alternating(length, first):
    """A word whose letters follow the parity of ones in their binary place; it and its mirror defeat rolling hashes."""
    return "".join("ab"[(i.bit_count() + first) % 2] for i in range(length))


def test_words_that_differ_only_in_a_regular_pattern(spark):
    words = [f"w{i}" for i in range(30)]
    texts = [" ".join([*words[:10], alternating(1024, first), *words[10:19]]) for first in (0, 1)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.n_removed for r in remove_repeated_passages(documents).collect()] == [0, 0]
    found = find_contamination(documents, spark.createDataFrame([("x", texts[0])], "item_id string, text string"))
    assert {r.doc_id: r.n_hit for r in found.collect()} == {0: 20, 1: 0}


def test_addresses_in_long_runs_of_letters():
    rng = random.Random(1)
    run = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=1 << 20))
    begun = time.perf_counter()
    assert [s[2:] for s in find_entities(f"{run} jo@example.org")][-1:] == [("email", "jo@example.org")]
    assert time.perf_counter() - begun < 1


def test_addresses_equal_those_of_one_pattern():
    rng = random.Random(2)
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}")
    for _ in range(20_000):
        text = "".join(rng.choices(["a", "b.co", "@", ".", "-", " ", "é", "7", "xy"], k=rng.randrange(12)))
        assert [s[:2] for s in find_emails(text)] == [m.span() for m in pattern.finditer(text)], text
