"""The commands over files; the taxonomy file is made up for the test."""

import pytest
from pyspark.sql import functions as F

from taxhash.cli import main
from taxhash.operators.export import hash_buckets
from taxhash.plans.context import export_inputs
from taxhash.sinks.writers import write_whole


def test_export_merge_and_distribution(spark, data_root, tmp_path, capsys):
    source = f"{data_root}/sf0.001"
    index = spark.read.parquet(f"{source}/index_dirs.parquet").where("has_current").orderBy("path").first().path
    (tmp_path / "taxonomy.csv").write_text("ident,domain\nG_1.1,d__A\n")
    table, merged = f"{tmp_path}/table.parquet", f"{tmp_path}/merged.parquet"
    main(["export", source, table, "--index", index, "--taxonomy", f"{tmp_path}/taxonomy.csv", "--summary", f"{tmp_path}/summary"])
    hashes = spark.read.parquet(table).count()
    assert f"{index.split('/')[-1]}\ttotal\t{hashes}" in capsys.readouterr().out
    assert spark.read.option("header", True).csv(f"{tmp_path}/summary").agg(F.sum("count")).first()[0] == hashes
    main(["merge", table, merged])
    assert spark.read.parquet(merged).count() == hashes    # one index shares nothing
    main(["distribution", merged])
    assert capsys.readouterr().out.startswith("ksize\t")


def test_a_stopped_write_can_be_repeated(spark, tmp_path):
    path = f"{tmp_path}/table"
    with pytest.raises(Exception, match="stopped"):
        write_whole(spark.range(1).select(F.raise_error(F.lit("stopped")).cast("string").alias("x")).write, "parquet", path)
    write_whole(spark.range(3).write, "parquet", path)
    assert spark.read.parquet(path).count() == 3
    with pytest.raises(FileExistsError):
        write_whole(spark.range(4).write, "parquet", path)


def test_buckets_do_not_depend_on_the_kind_of_join(spark, data_root):
    found = []
    for fits in (True, False):
        inputs = export_inputs(spark, f"{data_root}/sf0.001")
        inputs.datasets_with_ids_fit = fits
        buckets = hash_buckets(inputs.raw_postings, inputs.datasets_with_ids)
        found.append(sorted(buckets.groupBy("source", "bucket").count().collect()))
    assert found[0] and found[0] == found[1]
