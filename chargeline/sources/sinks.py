"""Writing, reading back and publishing layered datasets.

Writes go to fresh locations only (mode ``errorifexists``) and raise on
failure; nothing here deletes or overwrites earlier output.  A dataset is
replaced by writing a new version and publishing it: publishing points a catalog
view at the written files, so the data is never copied a second time and readers
switch to the new version whole.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_snapshot(df: DataFrame, path: str) -> None:
    """Write a dataset to a new location."""
    df.write.mode("errorifexists").parquet(path)


def write_partitioned(df: DataFrame, path: str, by) -> None:
    """Write a dataset partitioned by ``by`` to a new location; null keys get
    their own folder.

    Rows are dealt out by partition first, so that a folder gets few files of even size
    instead of one from every task; large partitions still go to several tasks."""
    df.hint("rebalance", *by).write.mode("errorifexists").partitionBy(*by).parquet(path)


def write_by_key(df: DataFrame, path: str, keys) -> DataFrame:
    """Write a dataset to a new location with the rows of a key together, and read it back.
    Later joins and aggregates on the keys then move none of its rows.

    Spark keeps this layout for catalog tables alone, so the dataset is entered in the
    catalog until it is resolved."""
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"by_key_{uuid.uuid4().hex}"
    df.repartition(parts, *keys).write.bucketBy(parts, *keys).sortBy(*keys).option("path", path).saveAsTable(table)
    resolved = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return resolved


def read_dataset(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.option("basePath", path).parquet(path)


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet parts written with different columns (for example wide
    registration tables of files with different fuel headers); a column that
    a part lacks reads as null."""
    return spark.read.option("mergeSchema", "true").option("basePath", path).parquet(path)


def union_by_name(frames) -> DataFrame:
    """Bag union of frames by column name; columns missing from a frame are null."""
    frames = list(frames)
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def read_partitioned(spark: SparkSession, path: str, schema: str, columns=None) -> DataFrame:
    """Read a partitioned dataset with partition columns typed by ``schema``."""
    df = read_dataset(spark, path, schema)
    return df.select(*columns) if columns else df


#: What Spark reports for a path that does not exist, or holds no finished file yet.
ABSENT = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as error:
        if error.getCondition() in ABSENT:
            return False
        raise


def publish_table(spark: SparkSession, name: str, path: str) -> None:
    """Point catalog entry ``name`` at the Parquet files under ``path``.

    The entry is a view, which the catalog replaces in one step: readers find the old
    data or the new data, whole, at any moment.  A table of that name is not touched and
    has to be dropped first."""
    quoted = path.replace("`", "``")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{quoted}`")


def wide_by_header(registrations: DataFrame, headers: list[str]) -> DataFrame:
    """One column per fuel header (null where a file lacks it) instead of the map."""
    fuel = [F.try_element_at(F.col("fuel_counts"), F.lit(h)).alias(h) for h in headers]
    return registrations.select("file_id", "sheet_row", "serial", "district", *fuel,
                                "total_sales", "state", "data_year", "source_file")
