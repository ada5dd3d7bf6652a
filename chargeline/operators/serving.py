"""Scorecard and console answers computed for every district in one job.

The console's per-selection queries (state figures, one district's row, the
verdict) are re-expressed as columns over the whole predictions table, so one
distributed job answers every district and the console only filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.display import grouped_count, percent_text, title_case
from .rollups import null_safe_join

HIGH_ZONE, NORMAL_ZONE = "high adoption", "normal growth"
INSUFFICIENT = "insufficient data"
BELOW_AVERAGE, SUFFICIENT = "below average", "sufficient"
RATIO_DECIMALS = 12


def serving_preference() -> Column:
    """Ordering key (smallest first) that picks one serving row per district:
    most connectors, then highest predicted share, then lowest ratio, then the
    row's own key so the choice is deterministic."""
    pred = F.col("predicted_ev_share_pct")
    return F.struct(-F.col("total_operational_charging_points"), pred.isNull(), -pred,
                    F.col("charger_to_market_ratio"), F.col("file_id"), F.col("sheet_row"),
                    F.col("charger_state"), F.col("charger_district"))


def state_figures(predictions: DataFrame) -> DataFrame:
    """Per state over all its rows: mean charger ratio, connector sum, rows."""
    return predictions.groupBy("state").agg(
        F.avg("charger_to_market_ratio").alias("state_mean_ratio"),
        F.sum("total_operational_charging_points").cast("bigint").alias("state_total_points"),
        F.count(F.lit(1)).alias("rows"))


def pick_serving_rows(predictions: DataFrame, keys=("state", "district")) -> DataFrame:
    """One row per key, chosen by ``serving_preference`` (a min_by aggregate,
    so partial aggregation keeps hot districts cheap)."""
    cols = [c for c in predictions.columns if c not in keys]
    picked = predictions.groupBy(*keys).agg(F.min_by(F.struct(*cols), serving_preference()).alias("r"))
    return picked.select(*keys, "r.*")


def charger_gap(ratio: Column, state_mean: Column) -> Column:
    """Null when both are 0; else ratio < state mean at 12 decimals (a tie is sufficient)."""
    return (F.when((ratio == 0) & (state_mean == 0), F.lit(None).cast("boolean"))
            .otherwise(F.round(ratio, RATIO_DECIMALS) < F.round(state_mean, RATIO_DECIMALS)))


def zone_label(flag: Column) -> Column:
    return F.when(flag == 1, F.lit(HIGH_ZONE)).otherwise(F.lit(NORMAL_ZONE))


def charger_verdict(gap: Column, flag: Column) -> Column:
    adoption = F.when(flag == 1, F.lit(", high adoption")).otherwise(F.lit(", not high adoption"))
    return (F.when(gap.isNull(), F.lit(INSUFFICIENT))
            .otherwise(F.concat(F.when(gap, F.lit(BELOW_AVERAGE)).otherwise(F.lit(SUFFICIENT)), adoption)))


def district_scorecard(predictions: DataFrame) -> DataFrame:
    """One verdict row per (state, district); state figures are computed over
    all rows before one row per district is picked."""
    states = state_figures(predictions).drop("rows")
    picked = null_safe_join(pick_serving_rows(predictions), states, ["state"], "left")
    gap = charger_gap(F.col("charger_to_market_ratio"), F.col("state_mean_ratio"))
    return (picked.withColumn("needs_more_chargers", gap)
            .select("state", "district", "predicted_ev_share_pct",
                    zone_label(F.col("predicted_high_adoption")).alias("zone"),
                    F.col("total_operational_charging_points").alias("district_points"),
                    "charger_to_market_ratio", "state_mean_ratio", "state_total_points",
                    "needs_more_chargers",
                    charger_verdict(F.col("needs_more_chargers"), F.col("predicted_high_adoption")).alias("verdict")))


def scorecard_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Every district of the later scorecard and how its verdict differs from the earlier one."""
    figures = lambda card, name: card.select("state", "district", F.col("district_points").alias(f"{name}_points"),
                                             F.col("verdict").alias(f"{name}_verdict"))
    both = null_safe_join(figures(later, "new"), figures(earlier, "old").withColumn("known", F.lit(True)),
                          ["state", "district"], "left")
    change = (F.when(F.col("known").isNull(), "added")
              .when(F.col("old_verdict") != F.col("new_verdict"), "verdict changed").otherwise("same"))
    return both.select("state", "district", change.alias("change"), "old_points", "new_points", "old_verdict", "new_verdict")


def display_scorecard(scorecard: DataFrame) -> DataFrame:
    return scorecard.select(
        "state", "district",
        F.upper("state").alias("state_text"),
        title_case(F.col("district")).alias("district_text"),
        percent_text(F.col("predicted_ev_share_pct")).alias("share_text"),
        grouped_count(F.col("district_points")).alias("district_points_text"),
        grouped_count(F.col("state_total_points")).alias("state_points_text"),
        "verdict")


def state_verdict_summary(scorecard: DataFrame) -> DataFrame:
    return scorecard.groupBy("state", "verdict").agg(
        F.count(F.lit(1)).alias("districts"),
        F.count_if(F.col("zone") == HIGH_ZONE).alias("high_adoption"))


def state_list(scored: DataFrame) -> DataFrame:
    """Distinct upper-cased states in ascending byte order, numbered from 1.

    The window sees one row per distinct state only."""
    labels = scored.select(F.upper("state").alias("state_label")).filter(F.col("state_label").isNotNull()).distinct()
    return labels.withColumn("list_order", F.row_number().over(Window.orderBy("state_label")))


#: Leading letters of a district that share one part of its state's list.
LIST_PREFIX = 3


def district_list(scored: DataFrame, state: str | None = None) -> DataFrame:
    """Distinct upper-cased districts per state, numbered within the state.

    Districts are numbered among those with the same first letters; the counts of all
    earlier letters are added, so that no task needs a whole state."""
    rows = scored.filter(F.col("district").isNotNull())
    if state is not None:
        rows = rows.filter(F.col("state") == F.lower(F.lit(state)))
    labels = (rows.select(F.upper("state").alias("state_label"), F.upper("district").alias("district_label")).distinct()
              .withColumn("letters", F.substring("district_label", 1, LIST_PREFIX)))
    earlier = Window.partitionBy("state_label").orderBy("letters").rowsBetween(Window.unboundedPreceding, -1)
    before = (labels.groupBy("state_label", "letters").agg(F.count(F.lit(1)).alias("n"))
              .select("state_label", "letters", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    order = Window.partitionBy("state_label", "letters").orderBy("district_label")
    return (labels.withColumn("place", F.row_number().over(order)).join(before, ["state_label", "letters"])
            .select("state_label", "district_label", (F.col("before") + F.col("place")).cast("int").alias("list_order")))


def district_lookup(predictions: DataFrame, state: str, district: str) -> DataFrame:
    """The single serving row of one district; no match gives no row."""
    rows = predictions.filter((F.col("state") == F.lower(F.lit(state)))
                              & (F.col("district") == F.lower(F.lit(district))))
    picked = rows.groupBy().agg(F.min_by(F.struct(
        "predicted_ev_share_pct", "predicted_high_adoption", "total_operational_charging_points",
        "charger_to_market_ratio"), serving_preference()).alias("r"))
    return picked.filter(F.col("r").isNotNull()).select("r.*")


def charger_baseline(scored: DataFrame, column: str = "total_operational_charging_points") -> DataFrame:
    """System-wide mean of a charger column; 0.0 when nothing to average."""
    if column not in scored.columns:
        raise ValueError(f"column {column!r} is not in the scored table")
    return scored.agg(F.coalesce(F.avg(column).cast("double"), F.lit(0.0)).alias("baseline"),
                      F.count(column).alias("rows"))


def state_mean_ratio(scored: DataFrame) -> DataFrame:
    return state_figures(scored).select("state", "state_mean_ratio", "rows")


def state_total_points(scored: DataFrame) -> DataFrame:
    return state_figures(scored).select("state", "state_total_points")


def ratio_quantiles(scored: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of the charger ratio per state (values that occur)."""
    q = F.percentile_approx("charger_to_market_ratio", [0.25, 0.5, 0.75], accuracy)
    return (scored.groupBy("state").agg(q.alias("q"), F.count(F.lit(1)).alias("rows"))
            .select("state", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                    F.col("q")[2].alias("q75"), "rows"))


def console_lookup(requests: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Answers each logged lookup with its district's scorecard row."""
    lookups = (requests.filter(F.col("action") == "lookup")
               .select("request_id", F.lower("state_label").alias("state"),
                       F.lower("district_label").alias("district")))
    card = scorecard.select("state", "district", "predicted_ev_share_pct", "zone", "district_points",
                            "state_total_points", "verdict", F.lit(True).alias("found"))
    return (lookups.join(card, ["state", "district"], "left")
            .select("request_id", F.coalesce(F.col("found"), F.lit(False)).alias("found"),
                    "predicted_ev_share_pct", "zone", "district_points", "state_total_points", "verdict"))


def district_counts(districts: DataFrame) -> DataFrame:
    return districts.groupBy("state_label").agg(F.count(F.lit(1)).alias("district_count"))


def answer_requests(requests: DataFrame, scorecard: DataFrame, counts: DataFrame) -> DataFrame:
    """Answers lookups and district listings alike (used by the request stream)."""
    looked = console_lookup(requests, scorecard).select("request_id", "found", "verdict")
    lookups = (requests.filter(F.col("action") == "lookup").select("request_id", "action")
               .join(looked, "request_id")
               .select("request_id", "action", "found", F.lit(None).cast("bigint").alias("district_count"),
                       "verdict"))
    listings = (requests.filter(F.col("action") == "list_districts")
                .select("request_id", "action", "state_label")
                .join(counts, "state_label", "left")
                .select("request_id", "action",
                        (F.coalesce(F.col("district_count"), F.lit(0)) > 0).alias("found"),
                        F.coalesce(F.col("district_count"), F.lit(0)).cast("bigint").alias("district_count"),
                        F.lit(None).cast("string").alias("verdict")))
    return lookups.unionByName(listings)
