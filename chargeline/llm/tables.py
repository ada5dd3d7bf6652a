"""Reading corpus tables and storing intermediate results that several steps share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from chargeline.session import job_location
from chargeline.sources.sinks import write_by_key

WORD = r"[^ \t-\r]+"


def column(name: str) -> Column:
    """A column by its exact name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a result that later steps read more than once to the cluster's shared
    folder and read it back.  A lost executor then costs no recomputation, and
    Spark knows the table's size when it plans joins."""
    spark = frame.sparkSession
    path = job_location(spark, "corpus", name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def stored_by_key(frame: DataFrame, key: str, name: str) -> DataFrame:
    """``stored``, with the rows of a key kept together, so that later joins on it move
    only the other side."""
    return write_by_key(frame, job_location(frame.sparkSession, "corpus", name), [key])


def packed(frame: DataFrame, **derived: Column) -> DataFrame:
    """The whole input row as one struct column ``row`` beside derived columns, so
    that no derived name can clash with a column of the input."""
    return frame.select(F.struct(*[column(c) for c in frame.columns]).alias("row"),
                        *[value.alias(name) for name, value in derived.items()])
