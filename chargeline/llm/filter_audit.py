"""How filters interact: what each one removes in every order of applying them.

Only the number of rows per combination of failed filters is taken from the data.  The
orders are paths through the lattice of filter subsets, from no filter to all of them.
An edge adds one filter to a subset and removes the rows that fail it and nothing in
the subset.  Counting the paths that reach and leave each subset tells how many orders
use an edge, which gives the filter's Shapley value without walking the orders.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from chargeline.llm.tables import WORD, column, read, stored


def path_counts(filters: int) -> tuple[list[int], list[int]]:
    """Per subset (a bit mask): the orders of its filters, and those of all others."""
    subsets = 1 << filters
    reaching, leaving = [1] + [0] * (subsets - 1), [0] * (subsets - 1) + [1]
    for subset in range(subsets):
        for bit in (1 << i for i in range(filters) if not subset >> i & 1):
            reaching[subset | bit] += reaching[subset]
    for subset in reversed(range(subsets)):
        for bit in (1 << i for i in range(filters) if not subset >> i & 1):
            leaving[subset] += leaving[subset | bit]
    return reaching, leaving


def edges(filters: int) -> list[tuple[int, int, int]]:
    """Every (subset, added filter's bit, orders that take this step)."""
    reaching, leaving = path_counts(filters)
    return [(subset, 1 << i, reaching[subset] * leaving[subset | 1 << i])
            for subset in range(1 << filters) for i in range(filters) if not subset >> i & 1]


def order_steps(filters: Sequence[str]) -> list[tuple[str, int, int, int]]:
    """Every order of the filters, step by step: order, step, subset before, filter's bit."""
    steps = []
    for order in permutations(range(len(filters))):
        before = 0
        for step, i in enumerate(order, 1):
            steps.append(("".join(filters[j] for j in order), step, before, 1 << i))
            before |= 1 << i
    return steps


def interactions(counts: DataFrame, filters: Sequence[str]) -> DataFrame:
    """Audit counted rows: ``part``, ``failed`` (bit mask, first filter lowest), ``rows``,
    ``good`` and ``toxic`` (how many of the rows are).

    Returns per part, order and step: ``kept`` after the step, ``removed`` by it,
    ``redundant`` (fail the filter but are gone already), ``unique_fails`` (fail only this
    filter), ``good_lost``, ``toxic_lost`` and ``shapley`` (rows the filter removes, summed
    over all orders).  Parts need no row per combination.  Steps that remove nothing are
    listed with zeros.  Meant for a handful of filters: the result has a row for each step
    of each of their orders.
    """
    lattice = F.array(*[F.struct(F.lit(before).alias("before"), F.lit(bit).alias("filter"), F.lit(orders).cast("long").alias("orders"))
                        for before, bit, orders in edges(len(filters))])
    steps = counts.sparkSession.createDataFrame(order_steps(filters), "filter_order string, step int, before int, filter int")
    failed, before, added = F.col("failed"), F.col("before"), F.col("filter")
    fails, gone = failed.bitwiseAND(added) != 0, failed.bitwiseAND(before) != 0
    count = lambda rows, held: F.sum(F.when(held, F.col(rows)).otherwise(0)).cast("long")

    combined = counts.groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in ("rows", "good", "toxic")])
    by_edge = (combined.select("*", F.inline(lattice)).groupBy("part", "before", "filter", "orders").agg(
        count("rows", ~fails & ~gone).alias("kept"),
        count("rows", fails & ~gone).alias("removed"),
        count("rows", fails & gone).alias("redundant"),
        count("rows", failed == added).alias("unique_fails"),
        count("good", fails & ~gone).alias("good_lost"),
        count("toxic", fails & ~gone).alias("toxic_lost")))
    shapley = by_edge.groupBy("part", "filter").agg(F.sum(F.col("removed") * F.col("orders")).alias("shapley"))
    return (by_edge.join(shapley, ["part", "filter"]).join(F.broadcast(steps), ["before", "filter"])
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
                    "toxic_lost", "shapley"))


def text_failures(text: Column) -> dict[str, Column]:
    """Failure conditions on one text by filter letter."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failure_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per language and combination of failed filters, for ``interactions``.

    Filters A to D judge a text by itself: short, repetitive, shouting, with symbols.
    Filter E rejects copies.  Texts meet by digest, and only the first document of each
    digest is looked for.  All documents count as copies, then the first ones are taken
    out of these counts again, so that no group of copies ever meets in one task.

    Null texts count as empty and null languages as ''.  Of rows that repeat a document,
    one passes filter E.  A document is good or toxic when any of its labels says so."""
    text = F.coalesce(column("text"), F.lit(""))
    mask = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_failures(F.col("text")).values())), F.lit(0))
    copy = 1 << 4
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("long")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    rows = stored(documents.select("doc_id", text.alias("text"), F.coalesce(column("lang"), F.lit("")).alias("part"))
                  .select("doc_id", "part", mask.alias("failed"), F.unhex(F.sha2("text", 256)).alias("digest"))
                  .join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]), "failed-filters")
    sums = [F.count("*").alias("rows"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")]
    every = rows.groupBy("part", "failed").agg(*sums)
    first = (rows.groupBy("digest").agg(F.min(F.struct("doc_id", "part", "failed", "good", "toxic")).alias("row"))
             .select("row.*").groupBy("part", "failed").agg(*sums))
    negative = first.select("part", (F.col("failed") + copy).alias("failed"), *[(-F.col(c)).alias(c) for c in ("rows", "good", "toxic")])
    return every.withColumn("failed", F.col("failed") + copy).unionByName(negative).unionByName(first)


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Which filters of a corpus do the same work, and what each costs in good documents."""
    return interactions(failure_counts(read(spark, folder, "documents"), read(spark, folder, "labels")), "ABCDE")
