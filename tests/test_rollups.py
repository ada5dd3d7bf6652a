"""Charger roll-ups: conservation laws and hand-worked cases."""

import pytest
from pyspark.sql import functions as F

from chargeline.operators import rollups
from chargeline.plans.datasets import Datasets

CHARGER_SCHEMA = ("state string, district_v1 string, city_village string, lat double, long double, "
                  "total_connector int")


def test_rollups_conserve_totals(spark, odd_root):
    d = Datasets(spark, odd_root)
    base = d.chargers.agg(F.count(F.lit(1)), F.sum("total_connector")).first()
    city = d.city_rollup.agg(F.sum("total_charging_stations_built"), F.sum("sum_total_conn")).first()
    district = d.district_rollup.agg(F.sum("total_charging_stations_built_district_level"),
                                     F.sum("sum_total_conn_d_level")).first()
    assert tuple(base) == tuple(city) == tuple(district)


def test_city_shares_sum_to_100_or_0(spark, odd_root):
    d = Datasets(spark, odd_root)
    joined = rollups.null_safe_join(d.city_rollup, d.district_rollup, list(rollups.DISTRICT_KEYS))
    share = F.when(F.col("sum_total_conn_d_level") > 0,
                   F.col("sum_total_conn") / F.col("sum_total_conn_d_level") * 100).otherwise(0.0)
    sums = joined.groupBy("state", "district_v1").agg(F.sum(share).alias("s")).collect()
    assert all(r.s == pytest.approx(100.0) or r.s == 0.0 for r in sums)


def test_station_rows_are_counted_not_locations(spark):
    rows = [("s", "d", "c", 1.0, 2.0, 2), ("s", "d", "c", 1.0, 2.0, 3)]
    got = rollups.city_rollup(spark.createDataFrame(rows, CHARGER_SCHEMA)).first()
    assert (got.total_charging_stations_built, got.sum_total_conn) == (2, 5)


def test_city_allocation_shares(spark):
    rows = [("s", "d", "a", 0.0, 0.0, 1), ("s", "d", "b", 0.0, 0.0, 2),
            ("s", "e", "x", 0.0, 0.0, 0), ("s", "e", "y", 0.0, 0.0, 0), (None, None, None, 0.0, 0.0, 4)]
    city = rollups.city_rollup(spark.createDataFrame(rows, CHARGER_SCHEMA))
    got = {r.city: r.city_infra_share_pct for r in rollups.city_allocation(city).collect()}
    assert got == {"a": 33.33, "b": 66.67, "x": 0.0, "y": 0.0, None: 100.0}
