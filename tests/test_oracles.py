"""Every job with reference SQL equals that SQL (run in DuckDB) on the test tables."""

import pytest

from compare import diff, duck, duck_rows, spark_rows
from taxhash.cli import JOBS
from taxhash.plans.oracles import ORACLE_SQL

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def connections(data_root):
    return {f: duck(f"{data_root}/{f}") for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, data_root, connections, folder, name):
    cols, got = spark_rows(JOBS[name](spark, f"{data_root}/{folder}"))
    expected = duck_rows(connections[folder], ORACLE_SQL[name], cols)
    assert got == expected, diff(got, expected)
