"""Prepare a training corpus: filter, deduplicate, decontaminate and mix the documents.

Each stage takes (spark, docs, folder) and returns documents with the same columns. `folder` holds
the other tables, such as `benchmark`. Stage results are written as Parquet and read again, so a
stage never recomputes an earlier one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shopflow.llm import decontamination, line_dedup, mixing, quality_rules, simhash
from shopflow.llm.common import shared_folder


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves, or come from a host of such texts."""
    return quality_rules.keep_good(docs)


def lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that an earlier document has in the same or almost the same words.

    A document that is too short without them goes, as it would have in the stage before.
    """
    return line_dedup.drop_similar_lines(docs, min_words=quality_rules.MIN_WORDS)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of test items out of the texts."""
    return decontamination.cut_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out documents until the sources have their target weights."""
    return mixing.mix(docs)


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near-copy dedup", near_copies),
    ("benchmark decontamination", benchmark),
    ("source mixing", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the `documents` table of `folder`."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = f"{shared_folder(spark)}/{name.replace(' ', '-')}-{uuid.uuid4()}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
