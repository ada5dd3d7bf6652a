"""Exact deduplication that keeps very common texts out of the shuffle.

Texts are compared by the SHA-256 digest of their white-space-normalised form.  A
Misra-Gries pass names digests that may be frequent.  Their exact counts decide
which of them are broadcast, so that their copies are settled where they are read.
All other digests meet in an ordinary shuffle, in groups of bounded share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from chargeline.llm import heavy_hitters
from chargeline.llm.tables import column, read, stored

#: Share of all rows from which a digest counts as frequent; at most 1 / share digests are broadcast.
FREQUENT_SHARE = 0.001

#: A run of white space that is not just one space.
UNEVEN_SPACE = r"[\t-\r][ \t-\r]*| [ \t-\r]+"


def normalised(text: Column) -> Column:
    """Every run of white space as one space; null as empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), UNEVEN_SPACE, " ")


def duplicate_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     frequent_share: float = FREQUENT_SHARE) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id`` (smallest id with an equal text),
    ``group_size``, ``kept`` and ``text_sha256``.

    Null and empty texts are equal.  Of rows that repeat an id and a text, one is
    kept.  Null ids rank last.  An empty table gives an empty result; other columns
    are ignored.
    """
    digests = stored(documents.select(
        column(id_column).alias("doc_id"),
        F.monotonically_increasing_id().alias("row"),
        F.unhex(F.sha2(normalised(column(text_column)), 256)).alias("digest"),
    ).withColumn("short", F.xxhash64("digest")), "digests")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row"))

    total = digests.count()
    candidates = heavy_hitters.frequent_values(digests, "short", frequent_share, total)
    frequent = stored(
        digests.join(F.broadcast(candidates.select(F.col("value").alias("short"))), "short")
        .groupBy("digest").agg(F.count("*").alias("group_size"), first.alias("first"))
        .filter(F.col("group_size") >= F.lit(frequent_share * total)), "frequent-digests")

    settled = digests.join(F.broadcast(frequent), "digest")
    others = digests.join(F.broadcast(frequent.select("digest")), "digest", "left_anti")
    same = Window.partitionBy("digest")
    others = others.withColumns({"group_size": F.count("*").over(same), "first": first.over(same)})
    return settled.unionByName(others).select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents of a corpus repeat an earlier text, to train on each text once."""
    return duplicate_groups(read(spark, folder, "documents"))
