"""Ranking and running totals inside groups without a single hot task.

Window functions put every row of a partition key into one task, so a state
holding a third of all rows would be sorted by one task.  These helpers split
each group first:

* ``top_k_per_group`` ranks inside (group, salt) sub-groups, keeps k per
  sub-group, then ranks the k x salts survivors of each group.  Exact, since
  the global top k is contained in the union of the local top k.
* ``bucketed_running_sums`` cuts the value range into quantile buckets
  (boundaries from ``approxQuantile``, so at most ``buckets`` numbers reach the
  driver), totals each (group, bucket), turns the small totals table into
  offsets, and finishes with a running sum inside each (group, bucket).  The
  result is exact; the quantiles only balance the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols, order: list[Column], k: int, salt: Column,
                    salts: int = 16, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k per group by ``order`` (which must be a total order)."""
    local = Window.partitionBy(*group_cols, "__salt").orderBy(*order)
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn("__salt", F.pmod(salt, F.lit(salts)))
            .withColumn("__local", F.row_number().over(local))
            .filter(F.col("__local") <= k)
            .withColumn(rank_col, F.row_number().over(final))
            .filter(F.col(rank_col) <= k)
            .drop("__salt", "__local"))


def _bucket_of(value: Column, bounds: list[float]) -> Column:
    return sum(((value > float(b)).cast("int") for b in bounds), F.lit(0))


def bucketed_running_sums(df: DataFrame, group_cols, value_col: str, weight_cols, descending: bool = True,
                          buckets: int = 64, relative_error: float = 0.001) -> DataFrame:
    """Adds ``running_<w>``: the sum of ``w`` over rows of the same group whose
    value is at or above (``descending``) / at or below this row's value.

    Rows with a null value are dropped."""
    data = df.filter(F.col(value_col).isNotNull())
    probabilities = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(data.approxQuantile(value_col, probabilities, relative_error)))
    keyed = data.withColumn("__bucket", _bucket_of(F.col(value_col), bounds))
    groups = list(group_cols)
    totals = keyed.groupBy(*groups, "__bucket").agg(*[F.sum(w).alias(f"__total_{w}") for w in weight_cols])
    bucket_order = F.col("__bucket").desc() if descending else F.col("__bucket").asc()
    before = Window.partitionBy(*groups).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*groups, "__bucket", *[
        F.coalesce(F.sum(f"__total_{w}").over(before), F.lit(0)).alias(f"__offset_{w}") for w in weight_cols])
    value_order = F.col(value_col).desc() if descending else F.col(value_col).asc()
    upto = (Window.partitionBy(*groups, "__bucket").orderBy(value_order)
            .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    out = keyed.join(offsets, [*groups, "__bucket"])
    for w in weight_cols:
        out = out.withColumn(f"running_{w}", F.col(f"__offset_{w}") + F.sum(w).over(upto))
    return out.drop("__bucket", *[f"__offset_{w}" for w in weight_cols])


def dense_rank_desc(df: DataFrame, group_cols, value_col: str, rank_col: str = "dense_rank") -> DataFrame:
    """Dense rank of ``value_col`` descending within each group; nulls rank last."""
    groups = list(group_cols)
    values = df.select(*groups, value_col).filter(F.col(value_col).isNotNull()).distinct().withColumn("__one", F.lit(1))
    ranked = bucketed_running_sums(values, groups, value_col, ["__one"], descending=True)
    ranks = ranked.select(*groups, value_col, F.col("running___one").cast("int").alias(rank_col))
    distinct_per_group = values.groupBy(*groups).agg(F.count(F.lit(1)).alias("__distinct"))
    joined = (df.join(ranks, [*groups, value_col], "left")
              .join(distinct_per_group, groups, "left"))
    null_rank = (F.coalesce(F.col("__distinct"), F.lit(0)) + 1).cast("int")
    return (joined.withColumn(rank_col, F.coalesce(F.col(rank_col), null_rank))
            .drop("__distinct"))
