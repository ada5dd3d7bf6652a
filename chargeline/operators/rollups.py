"""Charger register roll-ups and profiles.

All are grouped aggregates, so Spark combines partial results map-side before
shuffling; a dominant operator or state does not concentrate raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.metrics import round2, share_pct

CITY_KEYS = ("state", "district_v1", "city_village")
DISTRICT_KEYS = ("state", "district_v1")
STATION_COLUMNS = ("operators", "govt_private", "state", "district_v1", "district_v2", "district_code",
                   "city_village", "lat", "long", "chargers_type", "charger_rating", "conn_rating",
                   "total_connector")


def null_safe_join(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Join on ``keys`` where nulls match nulls; the right key columns are dropped."""
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


def city_rollup(chargers: DataFrame) -> DataFrame:
    """Station rows and connectors per state, district and city (nulls group)."""
    return chargers.groupBy(*CITY_KEYS).agg(
        F.count(F.lit(1)).alias("total_charging_stations_built"),
        F.sum("total_connector").cast("bigint").alias("sum_total_conn"))


def district_rollup(city: DataFrame) -> DataFrame:
    """The city roll-up summed per state and charger district."""
    return city.groupBy(*DISTRICT_KEYS).agg(
        F.sum("total_charging_stations_built").cast("bigint").alias("total_charging_stations_built_district_level"),
        F.sum("sum_total_conn").cast("bigint").alias("sum_total_conn_d_level"))


def city_allocation(city: DataFrame, district: DataFrame | None = None) -> DataFrame:
    """Each city's connectors and its rounded share of its district's connectors."""
    district = district if district is not None else district_rollup(city)
    joined = null_safe_join(city, district.select(*DISTRICT_KEYS, "sum_total_conn_d_level"), DISTRICT_KEYS)
    return joined.select(
        F.col("state"), F.col("district_v1").alias("district"), F.col("city_village").alias("city"),
        F.col("sum_total_conn").alias("city_total_charging_points"),
        round2(share_pct(F.col("sum_total_conn"), F.col("sum_total_conn_d_level"))).alias("city_infra_share_pct"))


def distinct_station_rollup(chargers: DataFrame) -> DataFrame:
    """City roll-up counting a station repeated across exports once."""
    distinct = chargers.groupBy(*STATION_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return distinct.groupBy(*CITY_KEYS).agg(
        F.count(F.lit(1)).alias("stations"),
        F.sum("total_connector").cast("bigint").alias("connectors"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("repeated_rows"))


def operator_footprint(chargers: DataFrame) -> DataFrame:
    """Per operator: rows, connectors, states, districts and its main state.

    Two-level aggregation: first per (operator, state, district), then per
    operator, so distinct counts work on the small intermediate table."""
    per_place = chargers.groupBy("operators", "state", "district_v1").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("total_connector").alias("conn"))
    per_state = (per_place.filter(F.col("state").isNotNull())
                 .groupBy("operators", "state").agg(F.sum("rows").alias("state_rows"))
                 .groupBy("operators")
                 .agg(F.min_by("state", F.struct(-F.col("state_rows"), F.col("state"))).alias("top_state")))
    totals = per_place.groupBy("operators").agg(
        F.sum("rows").cast("bigint").alias("stations"),
        F.sum("conn").cast("bigint").alias("connectors"),
        F.countDistinct("state").alias("states"),
        F.count_if(F.col("state").isNotNull() & F.col("district_v1").isNotNull()).alias("districts"))
    return null_safe_join(totals, per_state, ["operators"], "left").select(
        "operators", "stations", "connectors", "states", "districts", "top_state")


def charger_type_mix(chargers: DataFrame) -> DataFrame:
    """Per state and charger type: rows, connectors and share of the state's rows."""
    per_type = chargers.groupBy("state", "chargers_type").agg(
        F.count(F.lit(1)).alias("stations"), F.sum("total_connector").cast("bigint").alias("connectors"))
    per_state = per_type.groupBy("state").agg(F.sum("stations").alias("state_rows"))
    return (null_safe_join(per_type, per_state, ["state"])
            .select("state", "chargers_type", "stations", "connectors",
                    (F.col("stations") / F.col("state_rows") * 100).alias("stations_share_pct")))


def approx_distinct_locations(chargers: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct (lat, long) per state, 0/0 left out."""
    located = F.when(~((F.col("lat") == 0.0) & (F.col("long") == 0.0)), F.struct("lat", "long"))
    return (chargers.filter(F.col("state").isNotNull())
            .groupBy("state")
            .agg(F.approx_count_distinct(located, relative_sd).cast("double").alias("approx_locations"),
                 F.count(F.lit(1)).alias("exact_rows")))
