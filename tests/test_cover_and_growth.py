"""Covers, lineage profiles, split plans and growth against plain loops over the small tables."""

from collections import Counter, defaultdict

import pytest

from builders import T0, TAX, mrow, prow, write_folder
from taxhash.plans import growth
from taxhash.plans.index import index_scan_decode, manifest_first_record_stamp, postings_manifest_join
from taxhash.sources.index import manifest_records
from taxhash.sources.tables import load_tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def check_split(rows, postings):
    for source in {s for s, *_ in postings}:
        weight = Counter(h for s, h, _ in postings if s == source)
        parts = sorted((r for r in rows if r.source == source), key=lambda r: r.part)
        total, most = weight.total(), max(weight.values())
        assert [r.part for r in parts] == list(range(1, min(growth.PARTS, len(weight)) + 1))
        assert all(a.last_hash < b.first_hash for a, b in zip(parts, parts[1:], strict=False)) and sum(r.postings for r in parts) == total
        for r in parts:
            inside = [n for h, n in weight.items() if r.first_hash <= h <= r.last_hash]
            assert (r.hashes, r.postings) == (len(inside), sum(inside))
            assert len(weight) < growth.PARTS or abs(r.postings - total / growth.PARTS) <= total / 160 + most


def test_split_plan(spark, folder):
    check_split(growth.index_split_plan(spark, folder).collect(), [tuple(r) for r in index_scan_decode(spark, folder).collect()])


def test_split_plan_with_few_or_very_common_hashes(spark, tmp_path):
    dirs = [(d, f"/i/{d}", True, T0) for d in (1, 2, 3)]
    postings = [prow(1, h, 0) for h in range(5)] + [prow(2, h, 0) for h in range(40)] + [prow(2, h, i) for h in (20, 39) for i in range(300)]
    postings += [prow(3, h, 0) for h in range(16)] + [prow(3, 15, i) for i in range(200)]
    made = write_folder(spark, str(tmp_path), dirs, [mrow(d, 0, "GX_1.1") for d in (1, 2, 3)], postings, TAX)
    check_split(growth.index_split_plan(spark, made).collect(), [tuple(r) for r in index_scan_decode(spark, made).collect()])


def test_saturation_curve(spark, folder):
    held = defaultdict(set)
    for r in postings_manifest_join(spark, folder).collect():
        held[r.source, r.dataset_idx].add(r.hash)
    expected, seen, place = set(), defaultdict(set), Counter()
    for r in sorted(manifest_records(load_tables(spark, folder)).collect(), key=lambda r: (r.added_at, r.dataset_idx)):
        new = held[r.source, r.dataset_idx] - seen[r.source]
        seen[r.source] |= new
        place[r.source] += 1
        expected.add((r.source, r.dataset_idx, place[r.source], len(held[r.source, r.dataset_idx]), len(new), len(seen[r.source])))
    assert set(map(tuple, growth.index_saturation_curve(spark, folder).collect())) == expected
