"""Suggesting the district that a console user most likely meant.

A name within k edits of another leaves at least one of k + 1 pieces of it unchanged and
moves that piece by at most k letters.  Names are therefore joined on equal pieces, and
only names that share one are compared letter by letter.

Spark takes the pieces for as small as the names they come from and would send all of them
through the driver to every executor, so it is asked to merge sorted partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .serving import console_lookup

MAX_EDITS = 2


def _piece_start(size: Column, number: Column, max_edits: int) -> Column:
    return F.floor(size * number / (max_edits + 1)).cast("int")


def with_pieces(names: DataFrame, name: str, max_edits: int) -> DataFrame:
    """The pieces of each name: ``size`` of the name, ``number`` and text of the piece."""
    start = lambda number: _piece_start(F.col("size"), number, max_edits)
    return (names.withColumn("size", F.length(name))
            .withColumn("number", F.explode(F.sequence(F.lit(0), F.lit(max_edits))))
            .withColumn("piece", F.substring(F.col(name), start(F.col("number")) + 1, start(F.col("number") + 1) - start(F.col("number")))))


def with_possible_pieces(names: DataFrame, name: str, max_edits: int) -> DataFrame:
    """Every text that a piece of a name within ``max_edits`` edits can have."""
    own = F.length(name)
    start = lambda number: _piece_start(F.col("size"), number, max_edits)
    return (names.withColumn("size", F.explode(F.sequence(F.greatest(own - max_edits, F.lit(0)), own + max_edits)))
            .withColumn("number", F.explode(F.sequence(F.lit(0), F.lit(max_edits))))
            .withColumn("length", start(F.col("number") + 1) - start(F.col("number")))
            .withColumn("start", F.explode(F.sequence(start(F.col("number")) - max_edits, start(F.col("number")) + max_edits)))
            .filter((F.col("start") >= 0) & (F.col("start") + F.col("length") <= own))
            .withColumn("piece", F.substring(F.col(name), F.col("start") + 1, F.col("length")))
            .drop("length", "start").distinct())


def lookup_suggestions(requests: DataFrame, scorecard: DataFrame, districts: DataFrame,
                       max_edits: int = MAX_EDITS) -> DataFrame:
    """Per state and district looked up in vain, the number of requests and the nearest
    listed district of that state, null when none is within ``max_edits`` edits."""
    labels = (requests.filter((F.col("action") == "lookup") & F.col("district_label").isNotNull())
              .groupBy("action", "state_label", "district_label")
              .agg(F.count(F.lit(1)).alias("requests"), F.min("request_id").alias("request_id")))
    missed = labels.join(console_lookup(labels, scorecard).filter(~F.col("found")).select("request_id"), "request_id")
    asked = missed.select("request_id", F.upper("state_label").alias("state"), F.upper("district_label").alias("asked"))
    listed = districts.select(F.col("state_label").alias("state"), F.col("district_label").alias("suggestion")).distinct()
    nearest = (with_possible_pieces(asked, "asked", max_edits)
               .join(with_pieces(listed, "suggestion", max_edits).hint("merge"), ["state", "size", "number", "piece"])
               .withColumn("edits", F.levenshtein("asked", "suggestion")).filter(F.col("edits") <= max_edits)
               .groupBy("request_id").agg(F.min(F.struct("edits", "suggestion")).alias("nearest")))
    return (missed.join(nearest, "request_id", "left")
            .select("state_label", "district_label", "requests", "nearest.suggestion", "nearest.edits"))
