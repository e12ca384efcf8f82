"""The pipeline over the smallest and the odd tables."""

import glob

import pytest

import corpus_pipeline
from taxhash.session import work_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_keep_columns_and_clean_documents(spark, data_root, folder, tmp_path):
    sf_dir = f"{data_root}/{folder}"
    docs = documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == documents.columns
    assert 0.5 * documents.count() < docs.count() < documents.count()
    assert docs.where("not lossless").count() == 0


def test_run_keeps_only_the_last_intermediate_table(spark, data_root):
    def stages():
        return set(glob.glob(f"{work_dir(spark)}/stage-*"))

    before = stages()
    encoded = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    kept = stages() - before
    assert len(kept) == 1
    assert encoded.count() == spark.read.parquet(kept.pop()).count() > 0
