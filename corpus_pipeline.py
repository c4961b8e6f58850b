"""From raw documents to packed training sequences.

The stages run in order; each works on what the one before kept, and all but the
last return the columns of the documents. Between stages the documents are
written to the shared folder, so a stage that fails or loses executors starts
again from there and not from the raw table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from streamlens.llm import language, line_quality, mixing, near_duplicates, packing
from streamlens.session import scratch_path
from streamlens.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language that can be told."""
    return language.keep_languages(docs, language.train_languages(docs))


def enough_content(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are short, repetitive or mostly boilerplate."""
    return line_quality.keep_content(docs, line_quality.train_lines(docs, read_table(spark, folder, "labels")))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_distinct(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample and repeat documents so that sources have their share of words."""
    return mixing.take_mix(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place all documents in sequences of 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language identification", known_language),
    ("quality rules", enough_content),
    ("near-duplicate removal", without_copies),
    ("source mixing", mixed_sources),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    root = scratch_path(spark, "pipeline")
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
