"""The operators applied to a folder of Parquet tables, and digests of their results.

Every function takes a session and a folder, reads whole tables, and returns one
DataFrame.  Token output reads its tokenizer from the folder named by the
environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm import (licenses, mixing, packing, passages, quality, rules, search, sharding,
                           simhash, tokenfiles, vectors)
from churnwise.sources.staging import work_folder

TOKENIZER = "byte_bpe_50k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_definition(name: str = TOKENIZER) -> str:
    """The tokenizer's JSON text, sent to the tasks with the job."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1024 tokens."""
    return packing.pack(table(spark, folder, "documents"), tokenizer_definition())


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of near-equal bytes."""
    found = sharding.shard(table(spark, folder, "documents"), 8, work_folder(spark, "slot-map"))
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                        "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of all documents, written and read back."""
    target = work_folder(spark, "token-files")
    manifest = tokenfiles.write_token_files(table(spark, folder, "documents"),
                                            tokenizer_definition(), target)
    return tokenfiles.read_token_files(manifest, target)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices found in the documents."""
    return licenses.find_licenses(table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.98 or more."""
    return vectors.near_vectors(table(spark, folder, "embeddings"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in three bits or fewer."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                        "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps when passages of earlier documents are cut out."""
    found = passages.remove_repeats(table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans",
                        F.sha2("kept", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Trained quality scores of all documents."""
    return quality.quality_scores(table(spark, folder, "documents"),
                                  table(spark, folder, "labels"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics and verdicts of all documents."""
    return rules.judge(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from each document by a mix of sources with weights 1, 2, 3."""
    return mixing.mix(table(spark, folder, "documents")).drop("row_key")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.best_documents(table(spark, folder, "documents"),
                                 table(spark, folder, "benchmark"))
