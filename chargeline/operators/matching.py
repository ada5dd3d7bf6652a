"""Matching registration offices to charger districts by containment.

An office matches a charger group when the office's state contains the
charger state and the office key contains the charger district, both as
substrings.  Comparing every office with every group is a nested-loop join;
instead each side is exploded into the substrings that could match and the
match becomes two exact equi-joins:

1. distinct office states x their substrings  =  distinct charger states
2. distinct office keys x their substrings    =  charger districts of those states

Substrings are only generated in the lengths that charger values have, so the
work is bounded by key length times the number of these lengths, and no pair is
ever enumerated that does not match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.metrics import safe_ratio
from ..functions.text import office_key, substrings_of_lengths

GROUP_MEASURES = ("stations", "points")


def charger_groups(district: DataFrame) -> DataFrame:
    """District roll-up renamed as match candidates."""
    return district.select(
        F.col("state").alias("charger_state"), F.col("district_v1").alias("charger_district"),
        F.col("total_charging_stations_built_district_level").alias("stations"),
        F.col("sum_total_conn_d_level").alias("points"))


def normalized_groups(groups: DataFrame) -> DataFrame:
    """Charger districts turned into office-style keys; null or empty keys
    dropped, groups with equal (state, key) summed."""
    keyed = groups.withColumn("charger_district", office_key(F.col("charger_district")))
    return (keyed.filter(F.col("charger_district").isNotNull() & (F.col("charger_district") != ""))
            .groupBy("charger_state", "charger_district")
            .agg(F.sum("stations").cast("bigint").alias("stations"),
                 F.sum("points").cast("bigint").alias("points")))


def _lengths(groups: DataFrame, column: str) -> list[int]:
    """The different lengths of a column's values, in ascending order."""
    rows = groups.select(F.length(column).alias("n")).filter("n is not null").distinct().collect()
    return sorted(r["n"] for r in rows)


def _exploded(rows: DataFrame, text: str, name: str, lengths: list[int]) -> DataFrame:
    """``rows`` repeated for every substring of ``text`` that has one of ``lengths``, as column
    ``name``.  Spark takes the result for as small as ``rows`` and would send all of it
    through the driver to every executor, so it is asked to merge sorted partitions."""
    return rows.select("*", F.explode(substrings_of_lengths(F.col(text), lengths)).alias(name)).hint("merge")


def matching_states(states: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of ``groups`` repeated for every state that contains their charger state
    as a substring (a null one never, an empty one always)."""
    charger_states = groups.select("charger_state").filter(F.col("charger_state").isNotNull()).distinct()
    pairs = (_exploded(states.select("state"), "state", "charger_state", _lengths(groups, "charger_state"))
             .join(charger_states, "charger_state"))
    return groups.join(pairs, "charger_state")


def containment_matches(offices: DataFrame, groups: DataFrame) -> DataFrame:
    """Every (office state, office_key) x charger group pair that matches.

    ``offices`` has columns state, office_key; ``groups`` has charger_state,
    charger_district and measures.  Null values never match; an empty charger
    district matches every office of a matching state."""
    candidates = matching_states(offices.select("state").distinct(), groups)
    keys = _exploded(offices.select("state", "office_key").filter(F.col("office_key").isNotNull()).distinct(),
                     "office_key", "charger_district", _lengths(groups, "charger_district"))
    return keys.join(candidates, ["state", "charger_district"]).select(
        "state", "office_key", "charger_state", "charger_district", *GROUP_MEASURES)


def longest_matches(matches: DataFrame) -> DataFrame:
    """One group per office key: longest charger district, then the smallest
    district, then the smallest state."""
    rank_key = F.struct(-F.length("charger_district"), F.col("charger_district"), F.col("charger_state"))
    best = F.min_by(F.struct("charger_state", "charger_district", *GROUP_MEASURES), rank_key)
    return (matches.groupBy("state", "office_key").agg(best.alias("m"))
            .select("state", "office_key", "m.*"))


def with_office_key(rows: DataFrame) -> DataFrame:
    return rows.withColumn("office_key", office_key(F.col("district")))


def office_keys(rows: DataFrame) -> DataFrame:
    return with_office_key(rows).select("state", "office_key").distinct()


def attach_chargers(rows: DataFrame, matches: DataFrame) -> DataFrame:
    """Left join of anchor-year rows to their matches; unmatched rows keep
    null charger keys and zero counts; adds the charger-to-market ratio."""
    joined = with_office_key(rows).join(matches, ["state", "office_key"], "left")
    points = F.coalesce(F.col("points"), F.lit(0)).cast("bigint")
    return (joined
            .withColumn("total_charging_stations_built_district_level",
                        F.coalesce(F.col("stations"), F.lit(0)).cast("bigint"))
            .withColumn("total_operational_charging_points", points)
            .withColumn("charger_to_market_ratio", safe_ratio(points, F.col("total_sales")))
            .drop("stations", "points"))


def office_match_quality(offices: DataFrame, matches: DataFrame) -> DataFrame:
    """Per office: charger groups matched, how many of them other offices also
    claim, and connectors claimed in total versus claimed alone.

    ``offices`` has state, district and office_key.  A group claimed by several
    office keys is counted by each of them in state totals; the exclusive
    points show what remains without that double counting."""
    claimants = matches.groupBy("charger_state", "charger_district").agg(
        F.countDistinct("state", "office_key").alias("claimants"))
    shared = F.col("claimants") > 1
    per_key = (matches.join(claimants, ["charger_state", "charger_district"])
               .groupBy("state", "office_key")
               .agg(F.count(F.lit(1)).alias("matched_groups"),
                    F.count_if(shared).alias("shared_groups"),
                    F.sum("points").cast("bigint").alias("points_claimed"),
                    F.sum(F.when(~shared, F.col("points")).otherwise(F.lit(0))).cast("bigint").alias("exclusive_points")))
    zero = F.lit(0).cast("bigint")
    return (offices.join(per_key, ["state", "office_key"], "left")
            .select("state", "district", "office_key",
                    *[F.coalesce(F.col(c), zero).alias(c)
                      for c in ("matched_groups", "shared_groups", "points_claimed", "exclusive_points")]))
