"""Taxonomy CSV parsing from raw lines; the identifiers and lineages are made up."""

import pytest

from taxhash.sources.taxonomy import (TaxonomyError, last_wins, load_stats_all_files,
                                      parse_taxonomy_lines, require_usable, taxonomy_lineages)
from builders import LINES, _lines


def lines_df(spark, files):
    return spark.createDataFrame(_lines(files), LINES)


def test_parse_rules(spark):
    files = {
        "a.csv": ["ident,domain,phylum,class,order,family,genus,species,extra",
                  'A_1.1,d__X,p__Y,,o__Z,f__F,g__G,"s__G sp., clade ""4""",x',
                  "A_2.1,d__X,p__Y",
                  "A_3.1,,,,,,,,x",
                  " A_4.1,d__X,p__Y,c__C,o__Z,f__F,g__G,s__G,x",
                  ""],
        "b.csv": ["accession,superkingdom,phylum,class,order,family,genus,species,taxid\r",
                  "B_1.2,X,Y,C,Z,F,G,G b,12\r"],
        "c.csv": ["identifier,species,genus,family,order,class,phylum,domain",
                  "C_1.1,s__S,g__G,f__F,o__O,c__C,p__P,d__D"],
    }
    rows = {(r.file_name, r.line_no): r for r in parse_taxonomy_lines(lines_df(spark, files)).collect()}
    r = rows[("a.csv", 2)]
    assert (r.status, r.ident, r["class"], r.species) == ("ok", "A_1.1", None, 's__G sp., clade "4"')
    assert rows[("a.csv", 3)].status == "bad_fields" and rows[("a.csv", 3)].ident is None
    assert rows[("a.csv", 4)].status == "no_rank"
    assert rows[("a.csv", 5)].ident == " A_4.1"
    assert rows[("a.csv", 6)].status == "bad_fields"
    b = rows[("b.csv", 2)]
    assert (b.status, b.ident, b.domain, b.species) == ("ok", "B_1.2", "X", "G b")
    c = rows[("c.csv", 2)]
    assert (c.domain, c.phylum, c.species) == ("d__D", "p__P", "s__S")
    lin = {(x.file_name, x.line_no): x for x in taxonomy_lineages(parse_taxonomy_lines(lines_df(spark, files))).collect()}
    assert lin[("a.csv", 2)].lineage == 'd__X;p__Y;o__Z;f__F;g__G;s__G sp., clade "4"'
    assert lin[("a.csv", 2)].depth == 6
    assert lin[("a.csv", 5)].accession == " A_4"


def test_last_wins_across_and_within_files(spark):
    files = {
        "1.csv": ["ident,domain,phylum", "G_1.1,d__A,p__A", "G_1.2,d__A,", "G_2.1,d__B,p__B"],
        "2.csv": ["ident,domain,phylum", "G_2.3,d__C,"],
    }
    m = {r.accession: r for r in last_wins(taxonomy_lineages(parse_taxonomy_lines(lines_df(spark, files)))).collect()}
    assert m["G_1"].lineage == "d__A" and m["G_1"].line_no == 3
    assert m["G_2"].lineage == "d__C" and m["G_2"].file_name == "2.csv"


def test_unusable_files_fail(spark):
    files = {
        "ok.csv": ["ident,domain", "G_1.1,d__A"],
        "sketch.csv": ["accession,name", "G_1.1,some name"],       # no rank column
        "header_only.csv": ["ident,domain"],
        "twice.csv": ["ident,accession,domain", "G_1.1,G_1.1,d__A"],  # two identifier aliases
    }
    stats = {r.file_name: r for r in load_stats_all_files(lines_df(spark, files)).collect()}
    assert stats["ok.csv"].usable and stats["ok.csv"].entries == 1
    assert not stats["sketch.csv"].usable and stats["sketch.csv"].failed == 1
    assert not stats["header_only.csv"].usable and stats["header_only.csv"].rows == 0
    assert not stats["twice.csv"].usable
    with pytest.raises(TaxonomyError, match="sketch.csv"):
        require_usable(lines_df(spark, files))


def test_empty_first_field_long_field_and_carriage_returns(spark):
    long_name = "s" * 100_000
    files = {"a.csv": ["domain,ident,species", ",A_1.1,s__X", f'd__D,A_2.1,"{long_name}, sp."', "d__D,A_3.1,s__Y\r\r"]}
    rows = {r.line_no: r for r in parse_taxonomy_lines(lines_df(spark, files)).collect()}
    assert (rows[2].status, rows[2].domain, rows[2].ident, rows[2].species) == ("ok", None, "A_1.1", "s__X")
    assert rows[3].species == f"{long_name}, sp."
    assert rows[4].species == "s__Y\r"
