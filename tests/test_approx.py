"""Approximate answers stay inside their stated error bounds."""

from pyspark.sql import functions as F

from chargeline.plans import jobs
from chargeline.plans.datasets import Datasets


def test_distinct_locations_within_five_percent(spark, odd_root):
    got = {r.state: r for r in jobs.approx_distinct_locations(spark, odd_root).collect()}
    chargers = Datasets(spark, odd_root).chargers.filter(F.col("state").isNotNull())
    exact = (chargers.groupBy("state").agg(
        F.countDistinct(F.when(~((F.col("lat") == 0.0) & (F.col("long") == 0.0)), F.struct("lat", "long"))).alias("n"),
        F.count(F.lit(1)).alias("rows")).collect())
    assert len(got) == len(exact)
    for r in exact:
        assert abs(got[r.state].approx_locations - r.n) <= 0.05 * r.n
        assert got[r.state].exact_rows == r.rows


def test_ratio_quartiles_are_values_with_close_ranks(spark, odd_root):
    got = {r.state: r for r in jobs.charger_ratio_quantiles(spark, odd_root).collect()}
    values = {}
    for r in Datasets(spark, odd_root).inference.select("state", "charger_to_market_ratio").collect():
        values.setdefault(r.state, []).append(r.charger_to_market_ratio)
    for state, xs in values.items():
        xs.sort()
        n = len(xs)
        assert got[state].rows == n
        for q, v in ((0.25, got[state].q25), (0.5, got[state].q50), (0.75, got[state].q75)):
            assert v in xs
            ranks = [i for i, x in enumerate(xs) if x == v]
            target = q * n
            assert min(abs(i - target) for i in range(ranks[0], ranks[-1] + 2)) <= max(1.0, 0.01 * n)
