"""Prepare a document corpus for language model training, stage by stage.

The stages keep good documents, one of each group of near duplicates, without
benchmark passages and personal data, and encode what is left. Every stage but
the last returns the columns of ``documents``; null or empty texts pass through
unless a stage's decision removes them, and empty tables stay empty.

    python corpus_pipeline.py DATA_DIR OUTPUT
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxhash.llm.benchmarks import drop_contaminated
from taxhash.llm.bpe import encode_and_decode
from taxhash.llm.neardup import keep_one_of_each_class
from taxhash.llm.quality import keep_good_documents
from taxhash.llm.queries import quality_model, surrogate_key, table, tokenizer_ranks
from taxhash.llm.surrogates import replace_personal_data
from taxhash.session import build_session, scratch_path
from taxhash.sinks.writers import discard


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier scores below 0.5."""
    return keep_good_documents(docs, quality_model(docs, table(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each near-duplicate class."""
    return keep_one_of_each_class(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def replace_private_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by surrogates; ``n_chars`` follows the new text."""
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return replace_personal_data(docs, surrogate_key(spark)).select(row.alias("row")).select("row.*")


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, n_tokens, ids, lossless): ids as little-endian unsigned 32-bit
    integers; ``lossless`` tells that they decode to the text."""
    return encode_and_decode(docs, tokenizer_ranks()).select(
        "doc_id", "n_tokens", "ids", (F.crc32("decoded") == F.col("checksum")).alias("lossless"))


STAGES = [
    ("quality classifier", keep_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_documents),
    ("personal data surrogates", replace_private_text),
    ("byte-level encoding", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result but the last is written and read again.

    A stage's input is removed once its result is written; ``documents`` stays.
    """
    docs, path = table(spark, sf_dir, "documents"), None
    for _, stage in STAGES[:-1]:
        before, path = path, scratch_path(spark, "stage")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            discard(spark, before)
    return STAGES[-1][1](spark, docs, sf_dir)


if __name__ == "__main__":
    run(build_session(app_name="corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
