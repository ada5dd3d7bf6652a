"""Workbooks with different fuel columns as parts of one table.

Every workbook becomes a Parquet part of its own whose ``fuels`` struct has exactly its
fuel headers as fields.  Reading all parts merges these structs by field name, so a
column that a workbook lacks is null in its rows, while a blank cell is 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleaning import fuel_headers
from ..operators.rollups import null_safe_join
from ..sources import sinks

#: Workbooks that one task writes, each to a file of its own.
WORKBOOKS_PER_TASK = 128
#: A part has a few kilobytes and a folder of its own.  Spark would give each folder a task to
#: list it, and count each file as 4 MB when it deals files out to tasks.
SMALL_PARTS = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "200",
               "spark.sql.files.openCostInBytes": "64k"}


def exact_names(spark: SparkSession) -> SparkSession:
    """A session beside ``spark`` in which column names that differ in case are different, and
    many small parts are read by few tasks."""
    session = spark.newSession()
    for name, value in SMALL_PARTS.items():
        session.conf.set(name, value)
    session.conf.set("spark.sql.caseSensitive", "true")
    session.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    return session


def with_headers(files: DataFrame) -> DataFrame:
    """The distinct fuel headers of each workbook in byte order."""
    return files.select("file_id", "data_year", F.array_sort(F.array_distinct(fuel_headers(F.col("header")))).alias("headers"))


def write_parts(registrations: DataFrame, files: DataFrame, path: str) -> str | None:
    """Store cleaned registrations as one part per workbook below ``path``.

    The rows are cleaned once and set down by header layout.  Each layout is then one
    distributed write of all its workbooks, however many there are.  Returns the folder
    of the parts, or None without any rows."""
    spark = registrations.sparkSession
    layouts = with_headers(files).withColumn("layout", F.sha2(F.to_json("headers"), 256))
    staged = f"{path}/by_layout"
    sinks.write_partitioned(registrations.join(layouts.select("file_id", "layout"), "file_id"), staged, ["layout"])
    written = False
    for row in layouts.groupBy("layout", "headers").agg(F.count(F.lit(1)).alias("workbooks")).collect():
        rows = sinks.read_dataset(spark, staged, registrations.schema.add("layout", "string")).filter(F.col("layout") == row["layout"])
        if rows.isEmpty():
            continue
        counts = [F.try_element_at("fuel_counts", F.lit(h)).alias(h) for h in row["headers"]]
        part = rows.select("*", *([F.struct(*counts).alias("fuels")] if counts else [])).drop("layout", "fuel_counts")
        part.repartition(-(-row["workbooks"] // WORKBOOKS_PER_TASK), "file_id").write.mode("errorifexists").partitionBy("file_id").parquet(
            f"{path}/parts/layout={row['layout']}")
        written = True
    return f"{path}/parts" if written else None


def fuel_column_gaps(files: DataFrame, merged: DataFrame | None) -> DataFrame:
    """Per year and fuel header, the workbooks without that column and the rows it leaves empty."""
    headers = with_headers(files)
    known = sorted(r["h"] for r in headers.select(F.explode("headers").alias("h")).distinct().collect())
    having = headers.select("data_year", F.explode("headers").alias("header")).groupBy("data_year", "header").agg(
        F.count(F.lit(1)).alias("having"))
    every = (headers.groupBy("data_year").agg(F.count(F.lit(1)).alias("workbooks"))
             .select("*", F.explode(F.lit(known).cast("array<string>")).alias("header")))
    gaps = null_safe_join(every, having, ["data_year", "header"], "left")
    zero = F.lit(0).cast("bigint")
    if merged is None:
        counted = gaps.withColumns({"null_rows": zero, "registrations": zero})
    else:
        stored = set(merged.schema["fuels"].dataType.names) if "fuels" in merged.columns else set()
        field = lambda h: F.col("fuels").getField(h) if h in stored else F.lit(None).cast("bigint")
        sums = merged.groupBy("data_year").agg(F.array(*[
            F.struct(F.lit(h).alias("header"), (F.count(F.lit(1)) - F.count(field(h))).alias("null_rows"),
                     F.sum(field(h)).cast("bigint").alias("registrations")) for h in known]).alias("columns"))
        counted = null_safe_join(gaps, sums.select("data_year", F.inline("columns")), ["data_year", "header"], "left")
    return counted.select("data_year", "header", "workbooks",
                          (F.col("workbooks") - F.coalesce("having", zero)).alias("lacking"),
                          F.coalesce("null_rows", zero).alias("null_rows"),
                          F.coalesce("registrations", zero).alias("registrations"))
