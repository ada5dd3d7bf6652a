"""Containment matching: exploded equi-join against the brute-force nested loop."""

import random

from pyspark.sql import functions as F

from chargeline.operators import matching
from tests.compare import joins_of_exploded_rows


def brute_force(offices, groups):
    cond = (F.col("state").contains(F.col("charger_state"))
            & F.col("office_key").contains(F.col("charger_district")))
    return offices.crossJoin(groups).filter(cond).select(
        "state", "office_key", "charger_state", "charger_district", "stations", "points")


def test_fixture_case_two_matches(spark):
    offices = spark.createDataFrame([("north land", "northvale")], "state string, office_key string")
    groups = spark.createDataFrame([("north land", "north", 1, 2), ("north land", "vale", 3, 4),
                                    ("north land", "north vale", 5, 6)],
                                   "charger_state string, charger_district string, stations bigint, points bigint")
    got = sorted(r.charger_district for r in matching.containment_matches(offices, groups).collect())
    assert got == ["north", "vale"]
    best = matching.longest_matches(matching.containment_matches(offices, groups)).collect()
    assert [r.charger_district for r in best] == ["north"]


def test_random_keys_equal_brute_force(spark):
    rng = random.Random(7)
    alphabet = "ab c"

    def word(n):
        return "".join(rng.choice(alphabet) for _ in range(rng.randint(0, n)))

    office_rows = [(rng.choice(["ab", "abc", "c", None]), rng.choice([word(6), None])) for _ in range(60)]
    group_rows = [(rng.choice(["a", "ab", "", "bc", None]), rng.choice([word(3), "", None]), i, 2 * i)
                  for i in range(40)]
    offices = spark.createDataFrame(office_rows, "state string, office_key string").distinct()
    groups = spark.createDataFrame(group_rows, "charger_state string, charger_district string, stations bigint, points bigint")
    fast = matching.containment_matches(offices, groups)
    slow = brute_force(offices, groups)
    assert fast.exceptAll(slow).count() == 0 and slow.exceptAll(fast).count() == 0
    assert fast.count() > 0


def test_substrings_are_merged_and_not_broadcast(spark):
    """They are many more than the offices, whose size Spark goes by."""
    offices = spark.sql("SELECT * FROM VALUES ('north land', 'northvale') AS t(state, office_key)")
    groups = spark.range(2000).selectExpr("if(id % 2 = 0, 'north land', 'south land') AS charger_state",
                                          "concat('district ', id) AS charger_district", "1L AS stations", "2L AS points")
    joins = joins_of_exploded_rows(matching.containment_matches(offices, groups))
    assert len(joins) == 2 and all("SortMergeJoin" in join for join in joins)


def test_office_match_quality_equals_brute_force(spark, odd_root):
    from collections import defaultdict

    from chargeline.plans import jobs
    from chargeline.plans.datasets import Datasets

    d = Datasets(spark, odd_root)
    matches = d.matches.collect()
    claim = defaultdict(set)
    for m in matches:
        claim[(m.charger_state, m.charger_district)].add((m.state, m.office_key))
    per_key = defaultdict(lambda: [0, 0, 0, 0])
    for m in matches:
        shared = len(claim[(m.charger_state, m.charger_district)]) > 1
        acc = per_key[(m.state, m.office_key)]
        acc[0] += 1
        acc[1] += shared
        acc[2] += m.points
        acc[3] += 0 if shared else m.points
    for r in jobs.office_match_quality(spark, odd_root).collect():
        expected = per_key.get((r.state, r.office_key), [0, 0, 0, 0])
        assert [r.matched_groups, r.shared_groups, r.points_claimed, r.exclusive_points] == expected
