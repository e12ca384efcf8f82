"""Web archives written and read back; all pages are made up for the test."""

import base64
import gzip
import hashlib
import io

import pytest

from taxhash.llm import warc

SCHEMA = "page_id long, url string, html string, payload string, key int, refers_to string"


def sha1(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_equal_pages_are_stored_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "CHUNK_BYTES", 1 << 12)
    pages = [(5, "http://a/", "<p>été"), (2, "http://a/ b\n", "<p>été"), (9, None, "<p>été"), (3, "u", None), (4, "u", ""), (7, "u", "x" * 3_000_000),
             (8, "u", "WARC/1.1\r\n\r\n"), (8, "u", "WARC/1.1\r\n\r\n"), (None, "u", "alone"), (None, "u", "<p>été")]
    warc.write_pages(spark.createDataFrame([(*p, "", 1, "r") for p in pages], SCHEMA).repartition(3), f"file:{tmp_path}/w")
    first = {text: min((i for i, _, t in pages if (t or "") == text and i is not None), default=None) for text in {t or "" for *_, t in pages}}
    expected = [(i, len((t or "").encode()), sha1(t), *(("response", None) if first[t or ""] in (i, None) else ("revisit", first[t or ""])), True)
                for i, _, t in pages]
    assert sorted(map(tuple, warc.read_pages(spark, f"{tmp_path}/w").collect()), key=repr) == sorted(expected, key=repr)
    whole = spark.read.format("warc").load(f"{tmp_path}/w")
    texts = {(r.record_id, bytes(r.payload).decode()) for r in whole.where("record_type = 'response'").collect()}
    assert texts == {(f"urn:page:{'' if i is None else i}", t or "") for i, _, t in pages if first[t or ""] in (i, None)}
    assert {r.target_uri for r in whole.collect()} == {"http://a/", "http://a/%20b%0A", None, "u"}


def test_small_payloads_are_never_revisits(spark, tmp_path):
    warc.write_pages(spark.createDataFrame([(i, "u", t, "", 1, "") for i, t in enumerate(["ab", "ab", "abc", "abc"])], SCHEMA), f"{tmp_path}/w", least_bytes=3)
    assert {r.page_id: r.refers_to for r in warc.read_pages(spark, f"{tmp_path}/w").collect()} == {0: None, 1: None, 2: None, 3: 2}


def test_no_pages_and_archives_of_lost_tasks(spark, tmp_path):
    warc.write_pages(spark.createDataFrame([], SCHEMA), f"{tmp_path}/w")
    (tmp_path / "w" / "lost.warc.gz").write_bytes(b"half a file")
    assert warc.read_pages(spark, f"{tmp_path}/w").count() == 0


def test_damaged_archives():
    """The records are damaged on purpose."""
    good = warc.record(1, "u", b"payload", None, "2026-01-01T00:00:00Z")
    assert [r["intact"] for r in warc.records(io.BytesIO(good + good))] == [True, True]
    changed = gzip.compress(gzip.decompress(good).replace(b"payload\r\n", b"PAYLOAD\r\n"))
    assert [r["intact"] for r in warc.records(io.BytesIO(changed))] == [False]
    foreign = gzip.compress(b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 3\r\n\r\na:b\r\n\r\n")
    assert [(r["record_type"], r["payload"], r["intact"]) for r in warc.records(io.BytesIO(foreign))] == [("warcinfo", b"a:b", True)]
    for bad in (good[:-9], good[:40], gzip.compress(b"not a record\r\n\r\n"), gzip.compress(gzip.decompress(good).replace(b"payload", b"longer payload"))):
        with pytest.raises(ValueError):
            list(warc.records(io.BytesIO(bad)))
