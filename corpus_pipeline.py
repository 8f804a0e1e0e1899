"""Prepares the table ``documents`` for language-model training, stage by stage.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the tables ``labels`` and
``benchmark``, and returns the documents that go on, with their own columns. The last one
returns token ids in place of texts. Every stage's result is written as Parquet and read
again for the next, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lacuna.llm.byte_pairs import encode_texts
from lacuna.llm.corpus import read_table, tokenizer_path
from lacuna.llm.decontamination import drop_contaminated
from lacuna.llm.exact_duplicates import drop_copies
from lacuna.llm.near_duplicates import keep_one_of_each
from lacuna.llm.quality import keep_fluent
from lacuna.session import materialize


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text is unlike trusted text."""
    return keep_fluent(docs, read_table(spark, folder, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts keep the document with the largest id."""
    return drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates keep the document with the smallest id."""
    return keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's id and token ids."""
    return encode_texts(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_quality),
    ("exact deduplication", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), "stage")
    return docs
