"""Prepare a corpus for training: filter, deduplicate, mix and pack.

Each stage takes (spark, docs, folder) and returns a DataFrame that is written as
Parquet and read again as the next stage's documents.  All stages but the last keep
the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm import mixing, packing, passages, quality, simhash
from churnwise.llm.queries import table, tokenizer_definition
from churnwise.sources.staging import discard_staged, stage, staged_folders


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents the trained classifier accepts.

    Rows that share an id go together if one of them is rejected; rows without an id stay.
    """
    found = quality.quality_scores(docs, table(spark, folder, "labels"))
    return docs.join(found.where("predicted = 0").select("doc_id").distinct(), "doc_id",
                     "left_anti")


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_first(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that earlier ones hold."""
    return passages.cut_repeats(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    return mixing.apply_mix(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces with their place in training sequences."""
    return packing.pack(docs, tokenizer_definition(), with_ids=True)


STAGES = [
    ("quality classifier", good_quality),
    ("near duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; only the result stays on disk."""
    docs, begin = table(spark, folder, "documents"), staged_folders()
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, folder), name.replace(" ", "-"))
        discard_staged(spark, begin)
    return docs
