"""Preparing a document corpus for training, stage by stage.

Each stage takes the documents that the one before kept.  ``run`` stores every stage's
result in the cluster's shared folder, so that a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from chargeline.llm import curriculum, decontamination, language_id, ngram_join, sharding
from chargeline.llm.tables import read, stored


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language is not recognised."""
    return language_id.identified_documents(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return ngram_join.distinct_documents(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return decontamination.clean_documents(docs, read(spark, folder, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring the sources to their target weights, in reading order."""
    return curriculum.mixed_documents(docs)


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deal the documents into shards of bounded size, each in reading order.

    The mix before is stored in reading order: its part files are numbered by it, and so
    are the rows of each."""
    file = F.col("_metadata.file_name")
    return sharding.sharded_documents(docs, order=[F.length(file), file, F.col("_metadata.row_index")])


STAGES = [
    ("language identification", known_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("source mix", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a corpus folder."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
