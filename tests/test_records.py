"""CSV records over several lines, against Python's csv module; all files are made up for the test."""

import csv
import io
import random

import pytest
from taxhash.sources import records
from taxhash.sources.taxonomy import parse_taxonomy_lines


@pytest.mark.parametrize("block", [2, 3, 1 << 16])
def test_records_equal_a_csv_reader(spark, monkeypatch, block):
    """Small blocks make open quotes cross from one block to the next."""
    monkeypatch.setattr(records, "BLOCK_LINES", block)
    rng = random.Random(4)
    rows, expected = [], set()
    for name in "abcd":
        out = io.StringIO()
        table = [["".join(rng.choice(['x', '"', ",", "\n", "y z", ""]) for _ in range(rng.randrange(6))) for _ in range(3)] for _ in range(12)]
        csv.writer(out, lineterminator="\n").writerows(table if name != "d" else [["plain", "a", "b"]] * 5)
        lines = out.getvalue().split("\n")[:-1]
        rows += [(name, i + 1, line) for i, line in enumerate(lines)]
        reader, start = csv.reader(io.StringIO(out.getvalue())), 0
        for _ in reader:
            expected.add((name, start + 1, "\n".join(lines[start:reader.line_num])))
            start = reader.line_num
    got = records.csv_records(spark.createDataFrame(rows, "file_name string, line_no int, line string").repartition(3))
    assert {tuple(r) for r in got.collect()} == expected and got.count() == len(expected)


def test_a_quote_never_closed_takes_the_rest_of_its_file(spark):
    lines = [("f", 1, "ident,domain"), ("f", 2, "G_1.1,d__A"), ("f", 3, 'G_2.1,"d__B'), ("f", 4, "G_3.1,d__C"), ("g", 1, "ident,domain"), ("g", 2, "G_4.1,d__D")]
    got = parse_taxonomy_lines(spark.createDataFrame(lines, "file_name string, line_no int, line string")).collect()
    assert {(r.file_name, r.line_no, r.ident, r.status) for r in got} == {
        ("f", 2, "G_1.1", "ok"), ("f", 3, None, "bad_fields"), ("g", 2, "G_4.1", "ok")}
