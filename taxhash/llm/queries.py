"""Jobs over a folder of Parquet tables: ``documents``, ``labels`` and ``benchmark``.

Each job takes (spark, data_dir), applies one operator to all documents and
returns one row per document.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxhash.llm.benchmarks import find_contamination
from taxhash.llm.bpe import encode_and_decode, read_ranks
from taxhash.llm.fingerprints import compare_with_edits
from taxhash.llm.language import predict_language, train_language_model
from taxhash.llm.neardup import near_duplicate_classes
from taxhash.llm.passages import remove_repeated_passages
from taxhash.llm.quality import QualityModel, score_quality, train_quality_model
from taxhash.llm.resampling import resample
from taxhash.llm.sharding import even_tree, place_documents, with_own_region
from taxhash.llm.suffixes import remove_repeated_strings
from taxhash.llm.surrogates import replace_personal_data
from taxhash.llm.warc import read_pages, write_pages
from taxhash.session import scratch_path

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def held_out(parts: int, part: int) -> Column:
    """Rows kept from training: the checksum of doc_id leaves this remainder."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel | None:
    return train_quality_model(documents, labels.where(~held_out(3, 1)).select("doc_id", F.col("quality").alias("label")))


def surrogate_key(spark: SparkSession) -> bytes:
    """The session's ``spark.taxhash.surrogateKey``, or a new random key."""
    return spark.conf.get("spark.taxhash.surrogateKey", "").encode() or secrets.token_bytes(32)


def tokenizer_ranks(folder: str | None = None) -> dict[bytes, int]:
    return read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, learning from two thirds of the quality labels."""
    documents = table(spark, data_dir, "documents")
    model = quality_model(documents, table(spark, data_dir, "labels"))
    return score_quality(documents, model).select("doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and checksums of the ids and the decoded bytes of every document."""
    return encode_and_decode(table(spark, data_dir, "documents"), tokenizer_ranks()).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without its repeated 400-byte strings."""
    return remove_repeated_strings(table(spark, data_dir, "documents")).select(
        "doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", "kept_sha256")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all documents in 24 shards, and in 25 to see what would move."""
    tree = even_tree(regions=3, racks=2, shards=4)
    return place_documents(table(spark, data_dir, "documents"), tree, with_own_region(tree)).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, learning from three quarters of them."""
    documents = table(spark, data_dir, "documents")
    model = train_language_model(documents.where(~held_out(4, 2)))
    return predict_language(documents, model).select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(table(spark, data_dir, "documents"))


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that occur earlier."""
    return remove_repeated_passages(table(spark, data_dir, "documents")).select(
        "doc_id", F.col("n_units").alias("n_words"), "n_removed", "kept_sha256")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and compare it with an edited copy and the next document."""
    return compare_with_edits(table(spark, data_dir, "documents"), scratch_path(spark, "heads")).drop("edited")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in benchmark passages."""
    found = find_contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def document_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates."""
    replaced = replace_personal_data(table(spark, data_dir, "documents"), surrogate_key(spark))
    return replaced.select("row.doc_id", "text", "n_replaced")


def document_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the documents, those like the benchmark with the best chances."""
    return resample(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, equal payloads once, and read the archives back."""
    folder = scratch_path(spark, "archives")
    write_pages(table(spark, data_dir, "pages"), folder)
    return read_pages(spark, folder)
