"""Salted top-k and bucketed running sums against plain window functions."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from chargeline.operators import ranking


def sample(spark, n=400, seed=3):
    rng = random.Random(seed)
    rows = [(rng.choice(["hot", "hot", "hot", "a", "b"]), i, float(rng.randint(0, 40)), rng.randint(0, 3))
            for i in range(n)]
    return spark.createDataFrame(rows, "g string, id bigint, v double, w bigint")


def test_top_k_equals_window(spark):
    df = sample(spark)
    order = [F.col("v").desc(), F.col("id").asc()]
    fast = ranking.top_k_per_group(df, ["g"], order, 7, salt=F.xxhash64("id"), salts=5)
    slow = (df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
            .filter("rank <= 7"))
    assert fast.exceptAll(slow).count() == 0 and slow.exceptAll(fast).count() == 0


def test_dense_rank_equals_window(spark):
    df = sample(spark).withColumn("v", F.when(F.col("id") % 17 == 0, None).otherwise(F.col("v")))
    fast = ranking.dense_rank_desc(df, ["g"], "v", "r").select("id", "r")
    slow = df.select("id", F.dense_rank().over(Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last()))
                     .cast("int").alias("r"))
    assert fast.exceptAll(slow).count() == 0 and slow.exceptAll(fast).count() == 0


def test_running_sums_equal_brute_force(spark):
    df = sample(spark).groupBy("g", "v").agg(F.sum("w").alias("w"))
    fast = {(r.g, r.v): r.running_w for r in ranking.bucketed_running_sums(df, ["g"], "v", ["w"], buckets=8).collect()}
    rows = df.collect()
    for r in rows:
        expected = sum(x.w for x in rows if x.g == r.g and x.v >= r.v)
        assert fast[(r.g, r.v)] == expected
