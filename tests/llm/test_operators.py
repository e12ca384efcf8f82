"""Each operator against a plain version of it, on small rows made up here."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from taxhash.llm import benchmarks, bpe, fingerprints, language, neardup, quality, sharding, surrogates, suffixes
from taxhash.llm.passages import remove_repeated_passages
from taxhash.session import scratch_path

# Extra columns carry names that the operators use inside.
SCHEMA = "doc_id long, text string, lang string, sig long, row string, moved int"


def made_up_text(rng, words, vocabulary=400):
    return " ".join(f"{'wor' if rng.random() < 0.5 else 'ça'}{rng.randrange(vocabulary)}" for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Invented texts with copies, shared passages and odd cases."""
    rng = random.Random(5)
    passage = made_up_text(rng, 90)
    texts = [made_up_text(rng, rng.randrange(30, 150)) for _ in range(25)]
    texts += [f"{made_up_text(rng, 12)} {passage} {made_up_text(rng, 9)}" for _ in range(6)]
    texts += [texts[0], texts[3].replace("wor1 ", "other "), passage + "\n" + passage, "same " * 300, "a" * 900, "", None, " \t\n", "one", "two words"]
    found = [(i * 7, t, "en", 1, "r", 2) for i, t in enumerate(texts)]
    return [*found, found[2], (None, texts[1], None, None, None, None)]    # a repeated row, and one without an id


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_place(rows):
    """Texts in the order of their ids, a missing id first."""
    return sorted(((-1 if r[0] is None else r[0], (r[1] or "").encode()) for r in rows))


def test_repeated_passages_equal_a_scan_in_order(documents, nothing, rows):
    got = {(-1 if r.doc_id is None else r.doc_id): r for r in remove_repeated_passages(documents).collect()}
    seen = set()
    for doc, text in sorted(set(by_place(rows))):
        words = re.findall(rb"[^\x20\x09-\x0D]+", text)
        gone = set()
        for s in range(len(words) - 19):
            window = tuple(words[s:s + 20])
            if window in seen:
                gone.update(range(s, s + 20))
            seen.add(window)
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        assert (got[doc].n_units, got[doc].n_removed, bytes(got[doc].kept)) == (len(words), len(gone), kept)
    assert remove_repeated_passages(nothing).count() == 0


def test_repeated_strings_equal_a_count_of_all_strings(documents, nothing, rows):
    texts = by_place(rows)
    counts = Counter(t[s:s + 400] for _, t in texts for s in range(len(t) - 399))
    expected = Counter()
    for doc, text in texts:
        gone = bytearray(len(text))
        for s in range(len(text) - 399):
            if counts[text[s:s + 400]] > 1:
                gone[s:s + 400] = b"\1" * 400
        expected[doc, len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(c for c, g in zip(text, gone) if not g)] += 1
    got = Counter((-1 if r.doc_id is None else r.doc_id, r.n_units, r.n_removed, r.n_spans, bytes(r.kept))
                  for r in suffixes.remove_repeated_strings(documents).collect())
    assert got == expected
    assert suffixes.remove_repeated_strings(nothing).count() == 0


def test_multikey_sort_orders_rows():
    words = np.random.default_rng(1).integers(0, 3, (500, 4)).astype(np.uint64)
    order, group = suffixes.multikey_sort(words)
    assert words[order].tolist() == sorted(words.tolist())
    assert len(np.unique(words, axis=0)) == group[-1] + 1


def test_contamination_equals_a_search_for_every_window(spark, documents, nothing, rows):
    rng = random.Random(2)
    passage = rows[25][1].split(" ")
    items = [(1, " ".join(passage[20:50]).upper().replace("ÇA", "ça")), (2, "one!"), (3, made_up_text(rng, 40)), (4, None), (5, "..."),
             (None, " ".join(passage[60:75])), (12, " ".join(passage[20:33]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    def words(text):
        lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
        return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    windows = [(i, w[s:s + 13]) for i, t in items for w in [words(t)] if w for s in range(max(1, len(w) - 12))]
    got = {(r.doc_id, r.n_words): r for r in benchmarks.find_contamination(documents, benchmark).collect()}
    for doc, text, *_ in rows:
        own, hit, found = words(text), set(), set()
        for item, window in windows:
            for s in range(len(own) - len(window) + 1):
                if own[s:s + len(window)] == window:
                    hit.update(range(s, s + len(window)))
                    found |= {str(item)} - {"None"}
        r = got[doc, len(own)]
        assert (r.n_hit, r["items"], r.contaminated) == (len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own))
    kept = benchmarks.drop_contaminated(documents, benchmark)
    assert kept.columns == documents.columns
    assert kept.count() == sum(not got[r[0], len(words(r[1]))].contaminated for r in rows)
    assert benchmarks.find_contamination(nothing, benchmark).count() == 0
    assert not benchmarks.find_contamination(documents, nothing.selectExpr("doc_id as item_id", "text")).where("n_hit > 0").count()


def test_near_duplicate_classes_equal_exact_similarity(documents, nothing, rows):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else {text or ""}
    sets = {r[0]: shingles(r[1]) for r in rows if r[0] is not None}
    label = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {d: new if c == old else c for d, c in label.items()}
    got = neardup.near_duplicate_classes(documents).collect()
    assert {r.doc_id: r.class_id for r in got if r.doc_id is not None} == label
    kept = neardup.keep_one_of_each_class(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(label.values()))
    assert neardup.near_duplicate_classes(nothing).count() == 0


def test_texts_that_share_or_lack_an_id_have_classes_of_their_own(spark):
    rng = random.Random(6)
    a, b, c, d = (made_up_text(rng, 80) for _ in range(4))
    rows = [(1, a), (1, b), (1, b), (2, b + " end"), (None, a + " end"), (None, c), (None, c), (None, c + " end"), (3, d), (None, None), (None, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [r.text or "" for r in neardup.keep_one_of_each_class(documents).collect()]
    assert sorted(next((i for i, t in enumerate((a, b, c, d)) if k.startswith(t)), 4) for k in kept) == [0, 1, 2, 3, 4]
    classes = neardup.near_duplicate_classes(documents).collect()
    assert len(classes) == 8 and len({r.class_id for r in classes}) == 5 and None not in {r.class_id for r in classes}


def test_large_groups_keep_the_links_between_their_blocks(spark, monkeypatch):
    """Chains of edits of one text: many links join texts of different blocks only."""
    monkeypatch.setattr(neardup, "BLOCK", 8)
    monkeypatch.setattr(neardup, "ANCHORS", 1)
    rng = random.Random(11)
    start = made_up_text(rng, 120).split()
    texts = []
    for _ in range(6):
        words = list(start)
        for _ in range(14):
            at = rng.randrange(len(words) - 6)
            words[at:at + 5] = made_up_text(rng, 5).split()
            texts.append(" ".join(words))
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (t.split() for t in texts)]
    least = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if len(a & b) >= 0.8 * len(a | b) and least[i] != least[j]:
                old, new = max(least[i], least[j]), min(least[i], least[j])
                least = [new if x == old else x for x in least]
    assert len(set(least)) > 1
    got = neardup.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert dict(got.collect()) == dict(enumerate(least))


def test_dart_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(4)
    elements = rng.integers(0, 1 << 63, (20, 600)).astype(np.uint64)
    a, b = rng.uniform(0.2, 3, 600), rng.uniform(0.2, 3, 600)
    agree = []
    for own in elements:
        made = neardup.dart_signatures(np.tile(own, 2), np.repeat([0, 1], 600), 2, np.concatenate((a, b)))
        agree.append((made[0] == made[1]).mean())
    assert abs(np.mean(agree) - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03


def test_encoding_equals_the_reference_library_and_decodes(documents, nothing, tokenizer_dir):
    import tiktoken
    ranks = bpe.read_ranks(f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken")
    known = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    odd = ["aaaaaaaaaaaaa  b\x1c c\x85d　e​", "I'll  we've\r\n\r\n 12³½ ٣", "👩‍👩‍👧 नमस्ते", "<|endoftext|>", "x" * 5000]
    more = documents.sparkSession.createDataFrame([(1000 + i, t) for i, t in enumerate(odd)], "doc_id long, text string")
    got = bpe.decode_documents(bpe.encode_documents(documents.select("doc_id", "text").union(more), ranks), ranks).collect()
    assert len(got) == documents.count() + len(odd)
    assert sorted(map(repr, got)) == sorted(map(repr, bpe.encode_and_decode(documents.select("doc_id", "text").union(more), ranks).collect()))
    for r in got:
        text = bytes(r.decoded).decode()
        assert np.frombuffer(bytes(r.ids), "<u4").tolist() == known.encode_ordinary(text)
        assert r.doc_id is None or r.doc_id < 1000 or text == odd[r.doc_id - 1000]
    assert bpe.encode_documents(nothing, ranks).count() == 0


def test_shards_are_gapless_and_only_the_new_one_gains(documents, nothing, rows):
    tree = sharding.even_tree()
    got = sharding.place_documents(documents, tree, sharding.with_own_region(tree)).collect()
    assert len(got) == len(rows)
    for shard in {r.shard for r in got}:
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.grown_shard in (r.shard, 24) for r in got)
    assert {r.size for r in got if r.doc_id == 7 * 36} == {8}
    assert sharding.place_documents(nothing, tree).count() == 0


def test_a_weight_moves_documents_only_into_its_subtree(spark):
    tree = sharding.even_tree()
    heavier = {r: {k: {s: w * (3 if s == 5 else 1) for s, w in shards.items()} for k, shards in racks.items()} for r, racks in tree.items()}
    keys = spark.range(20000)
    moved = keys.select(sharding.shard_of(keys["id"], tree).alias("a"), sharding.shard_of(keys["id"], heavier).alias("b")).where("a != b").collect()
    assert moved and all(r.b < 8 for r in moved)
    assert all(r.b == 5 for r in moved if r.a // 4 == 1)


def test_each_document_meets_the_next_one_over_many_ranges_of_far_ids(spark):
    """Made-up texts whose ids lie far apart, so that each is a group of its own."""
    texts = {n * 70_001 - 900_000: f"text number {n} " * (n % 7) for n in range(60)}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        made = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
        got = {r.doc_id: r.edited for r in fingerprints.compare_with_edits(made, scratch_path(spark, "heads")).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    ids = sorted(texts)
    assert got == {a: fingerprints.half_replaced(texts[a], texts[b]) for a, b in zip(ids, ids[1:] + ids[:1], strict=True)}


def test_fingerprints_of_edits_are_nearer_than_those_of_others(spark, documents, nothing, rows):
    got = fingerprints.compare_with_edits(documents, scratch_path(spark, "heads")).collect()
    texts = sorted((r for r in rows if r[0] is not None), key=lambda r: r[0])
    after = {a[0]: b[1] or "" for a, b in zip(texts, texts[1:]) if a[0] != b[0]}
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id in after and r.doc_id != 14:
            own = next(t[1] or "" for t in texts if t[0] == r.doc_id)
            assert r.edited == fingerprints.half_replaced(own, after[r.doc_id])
            assert r.edited_sha256 == hashlib.sha256(r.edited.encode()).hexdigest()
        codes = [fingerprints.codes_of(f) for f in (r.fingerprint, r.edited_fingerprint)]
        assert fingerprints.likeness(*codes) == pytest.approx(r.near_edited)
    assert sum(r.near_edited for r in got) > sum(r.near_next for r in got)
    assert fingerprints.compare_with_edits(nothing, scratch_path(spark, "heads")).count() == 0


def test_language_and_quality_are_learned(spark, nothing):
    rng = random.Random(8)
    sounds = {"xx": ["ka", "ro", "mi", "tu"], "yy": ["sch", "elt", "ung", "ber"]}
    rows = [(i, " ".join("".join(rng.choices(sounds[lang], k=3)) + ("%%" if i % 3 == 0 else "") for _ in range(60)), lang, int(i % 3 > 0))
            for i in range(300) for lang in [("xx", "yy")[i % 2]]]
    rows += [(900, None, None, None), (901, "12 34", "xx", None), (902, "", None, 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, good int")
    train, test = documents.where("doc_id % 4 != 0"), documents.where("doc_id % 4 = 0 or doc_id >= 900")
    truth = {r[0]: r for r in rows}
    predicted = language.predict_language(test, language.train_language_model(train)).collect()
    assert all(r.lang_pred == (truth[r.doc_id][2] if r.doc_id < 900 else "und") and 0 <= r.score <= 1 for r in predicted)
    model = quality.train_quality_model(train, train.selectExpr("doc_id", "good as label"))
    scores = quality.score_quality(test, model).collect()
    assert len(scores) == test.count()
    assert all((r.score >= 0.5) == bool(truth[r.doc_id][3]) for r in scores if r.doc_id < 900)
    assert quality.keep_good_documents(test, model).columns == test.columns
    assert language.train_language_model(nothing) is None and quality.train_quality_model(nothing, nothing.selectExpr("doc_id", "sig as label")) is None
    assert {r.lang_pred for r in language.predict_language(test, None).collect()} == {"und"}


# Invented people and numbers.
PRIVATE = ('Mr. Smith and Mary Jones (m.jones7@mail1.example.com) at 10.1.2.3 pay by 4111-1111-1111-1111, call +1 (017) 555-7713. '
           'token = "b44e15e09fd311c3cf3163b66d5a9875b883d8ce"')


def test_surrogates_keep_form_and_references(spark, nothing):
    rows = [(1, PRIVATE, 5), (2, "Mary Jones again: M.JONES7@MAIL1.EXAMPLE.COM", 5), (3, "Version 3.0 of 2024.", 5), (4, None, 5), (5, "", 5)]
    got = {r.row.doc_id: r for r in surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string, n_replaced int"), b"key").collect()}
    for secret in ("Smith", "Mary", "Jones", "m.jones7", "10.1.2.3", "4111-1111-1111-1111", "555-7713", "b44e15e"):
        assert secret not in got[1].text
    assert (got[3].text, got[4].text, got[5].text) == ("Version 3.0 of 2024.", None, "")
    card = re.search(r"\d{4}-\d{4}-\d{4}-\d{4}", got[1].text)
    assert surrogates.luhn(card.group().replace("-", ""))
    given, family = re.search(r"and (\S+) (\S+) \(", got[1].text).groups()
    assert surrogates.KIND_OF_GIVEN[given] == ("latin", "female") and got[2].text.startswith(f"{given} {family} again")
    assert re.search(r"\((\S+)\)", got[1].text).group(1).upper() == got[2].text.rpartition(" ")[2]
    assert surrogates.replace_personal_data(nothing, b"key").count() == 0


def test_surrogates_of_many_names_stay_distinct(spark):
    names = [f"N{a}{b}" for a in "aeiou" for b in ("berg", "dal", "feld", "gard", "holm", "lund", "mark", "strom", "thal", "vik", "wald")]
    documents = spark.createDataFrame([(i, f"Mr. {n}.") for i, n in enumerate(names)], "doc_id long, text string")
    got = [r.text for r in surrogates.replace_personal_data(documents, b"key").collect()]
    assert len(set(got)) == len(names) and not set(got) & {f"Mr. {n}." for n in names}


def test_all_words_of_a_name_after_a_title_are_replaced():
    # Invented people.
    for text, names in [("Ask Dr. Mary Baker.", ["Mary", "Baker"]), ("Mr. John Smith left", ["John", "Smith"]),
                        ("Prof. Dr. Anna-Lena von der Heide-Klum", ["Anna", "Lena", "Heide-Klum"]), ("Mrs. J. R. O'Neil McDonald", ["O'Neil", "McDonald"])]:
        assert [text[s[0]:s[1]] for s in surrogates.find_entities(text)] == names


def test_lone_words_of_a_name_are_replaced_like_the_name(spark):
    # Invented people.
    text = "Baker called. John Smith met Mary Baker; later Baker's friend Mary and Smith left the baker. Bakersfield, McSmith."
    got = surrogates.replace_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string"), b"key").first()
    john, smith, mary, baker = re.search(r"called\. (\S+) (\S+) met (\S+) (\S+);", got.text).groups()
    assert not {john, smith, mary, baker} & {"John", "Smith", "Mary", "Baker"}
    assert got.text == (f"{baker} called. {john} {smith} met {mary} {baker}; later {baker}'s friend {mary} and {smith} left the baker. "
                        "Bakersfield, McSmith.")
    assert got.n_replaced == 8


def test_common_words_and_places_are_no_mentions_of_names():
    for text, names in [("Mary Baker And The Sea. The ship and Baker sank. And then?", ["Mary", "Baker", "And", "The", "Sea", "Baker"]),
                        ("San Francisco Bay, St. John Church", [])]:
        assert [text[s[0]:s[1]] for s in surrogates.find_entities(text)] == names


def test_given_names_are_listed_once():
    names = [n for listed in surrogates.GIVEN_NAMES.values() for n in listed]
    assert len(names) == len(set(names)) and not set(names) & {n for listed in surrogates.FAMILY_NAMES.values() for n in listed}
