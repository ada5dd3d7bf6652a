"""Property tests on random inputs (hypothesis): exact operators equal their
brute-force definitions whatever the data looks like."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from chargeline.operators import matching, ranking
from chargeline.plans.datasets import Datasets

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
text = st.one_of(st.none(), st.text(alphabet="ab .", max_size=6))


@SETTINGS
@given(offices=st.lists(st.tuples(text, text), max_size=12),
       groups=st.lists(st.tuples(text, text, st.integers(0, 9)), max_size=12))
def test_containment_equals_nested_loop(spark, offices, groups):
    office_df = spark.createDataFrame(offices, "state string, office_key string").distinct()
    group_df = spark.createDataFrame([(s, d, n, 2 * n) for s, d, n in groups],
                                     "charger_state string, charger_district string, stations int, points int")
    fast = matching.containment_matches(office_df, group_df)
    slow = (office_df.crossJoin(group_df)
            .filter(F.col("state").contains(F.col("charger_state"))
                    & F.col("office_key").contains(F.col("charger_district")))
            .select(*fast.columns))
    assert fast.exceptAll(slow).count() == 0 and slow.exceptAll(fast).count() == 0


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["g", "h", "hot"]), st.integers(-5, 5), st.integers(0, 3)),
                     min_size=1, max_size=40))
def test_bucketed_running_sums_and_dense_rank(spark, rows):
    df = spark.createDataFrame([(g, float(v), w) for g, v, w in rows], "g string, v double, w bigint")
    per_value = df.groupBy("g", "v").agg(F.sum("w").alias("w"))
    got = {(r.g, r.v): r.running_w for r in
           ranking.bucketed_running_sums(per_value, ["g"], "v", ["w"], buckets=4).collect()}
    values = per_value.collect()
    for r in values:
        assert got[(r.g, r.v)] == sum(x.w for x in values if x.g == r.g and x.v >= r.v)
    with_id = df.withColumn("id", F.monotonically_increasing_id())
    fast = ranking.dense_rank_desc(with_id, ["g"], "v", "r").select("id", "r")
    slow = with_id.select("id", F.dense_rank().over(Window.partitionBy("g").orderBy(F.col("v").desc()))
                          .cast("int").alias("r"))
    assert fast.exceptAll(slow).count() == 0


def test_inference_keeps_every_anchor_row(spark, odd_root):
    d = Datasets(spark, odd_root)
    keys = ["file_id", "sheet_row"]
    anchor = d.anchor_features.select(*keys)
    inference = d.inference
    assert anchor.exceptAll(inference.select(*keys).distinct()).count() == 0
    unmatched = inference.filter(F.col("charger_district").isNull())
    assert unmatched.groupBy(*keys).count().filter("count > 1").count() == 0
    assert unmatched.filter("total_operational_charging_points != 0").count() == 0
