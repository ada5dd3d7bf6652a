"""How far share forecasts can be trusted, and which features forecast best."""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import persisted
from .features import ANCHOR_YEAR, anchor_rows, history_rows
from .model import FEATURE_SOURCES, HIGH_SHARE_TARGET, LABEL, fit_share_model, score, scoreable
from .ranking import bucketed_running_sums

COVERAGE = 0.9

#: Features to choose from, by public name, with their unrounded columns.
CANDIDATES = {"data_year": "data_year", "total_sales": "total_sales"} | FEATURE_SOURCES
SELECTION_ANCHORS = (2023, 2024, 2025)


def margins(errors: DataFrame, coverage: float) -> DataFrame:
    """Per state the k-th smallest ``error`` of n, with k the least whole number not below
    coverage * (n + 1); states with fewer than k errors are left out.

    Errors are counted per value and summed up in ranges, so no task sorts a whole state."""
    values = errors.groupBy("state", "error").agg(F.count(F.lit(1)).alias("n"))
    rank = F.ceil(F.lit(Decimal(str(coverage))) * (F.col("all") + 1))
    totals = errors.groupBy("state").agg(F.count(F.lit(1)).alias("all")).withColumn("rank", rank)
    running = bucketed_running_sums(values, ["state"], "error", ["n"], descending=False)
    return running.join(totals, "state").filter(F.col("running_n") >= F.col("rank")).groupBy("state").agg(F.min("error").alias("margin"))


def forecast_ranges(features: DataFrame, features_for: Callable[[int], DataFrame], coverage: float = COVERAGE,
                    anchor_year: int = ANCHOR_YEAR, target: float = HIGH_SHARE_TARGET) -> DataFrame:
    """Each forecast of the anchor year with the range that ``coverage`` of last year's
    forecasts of its state would have needed, and whether the range settles the target.

    States with too few forecasts last year take the errors of all states."""
    if not 0 < coverage < 1:
        raise ValueError("coverage must lie between 0 and 1")
    holdout = anchor_year - 1
    forecasts = score(anchor_rows(features, anchor_year), fit_share_model(history_rows(features, anchor_year)))
    with persisted(features_for(holdout - 1)) as (earlier,):
        model = fit_share_model(history_rows(earlier, holdout))
        errors = (score(scoreable(anchor_rows(earlier, holdout)), model)
                  .select("state", F.abs(F.col("predicted_ev_share_pct") - F.col(LABEL)).alias("error"))
                  .filter(F.col("error").isNotNull()))
        own = {r["state"]: r["margin"] for r in margins(errors, coverage).collect()}
        together = margins(errors.withColumn("state", F.lit("all states")), coverage).first()
    spark = features.sparkSession
    by_state = spark.createDataFrame(list(own.items()), "state string, own_margin double")
    predicted, margin = F.col("predicted_ev_share_pct"), F.col("margin_pct")
    limited = lambda value: F.when(value.isNotNull(), F.least(F.greatest(value, F.lit(0.0)), F.lit(100.0)))
    outlook = (F.when(F.col("low_pct") >= target, "reaches target").when(F.col("high_pct") < target, "misses target")
               .when(F.col("low_pct").isNotNull(), "open"))
    return (forecasts.join(by_state, "state", "left")
            .withColumn("margin_pct", F.coalesce("own_margin", F.lit(together and together["margin"]).cast("double")))
            .withColumns({"low_pct": limited(predicted - margin), "high_pct": limited(predicted + margin)})
            .select("file_id", "sheet_row", "state", "district", "predicted_ev_share_pct", "margin_pct",
                    "low_pct", "high_pct", outlook.alias("outlook")))


def _least_squares(moments: dict, names: tuple[str, ...]) -> Column:
    """The prediction of the least-squares fit on ``names`` from means and covariances."""
    covariance = lambda a, b: moments[f"{min(a, b)} {max(a, b)}"]
    scale = np.array([covariance(n, n) ** 0.5 or 1.0 for n in names])
    square = np.array([[covariance(a, b) for b in names] for a in names]) / np.outer(scale, scale)
    slopes = np.linalg.pinv(square, rcond=1e-12, hermitian=True) @ (np.array([covariance(n, LABEL) for n in names]) / scale) / scale
    return sum((F.lit(float(slope)) * (F.col(CANDIDATES[n]) - F.lit(float(moments[n]))) for n, slope in zip(names, slopes)),
               F.lit(float(moments[LABEL])))


def share_model_selection(features_for: Callable[[int], DataFrame], spark: SparkSession, anchors=SELECTION_ANCHORS) -> DataFrame:
    """Error of the share model for every combination of features, over years it has not seen.

    One pass over the years before an anchor gathers means and covariances, from which all
    combinations are fitted; one more pass scores them all."""
    subsets = [tuple(sorted(s)) for k in range(1, len(CANDIDATES) + 1) for s in combinations(CANDIDATES, k)]
    columns = CANDIDATES | {LABEL: LABEL}
    pairs = [(a, b) for a in sorted(columns) for b in sorted(columns) if a <= b]
    scored, absolute, squared = 0, np.zeros(len(subsets)), np.zeros(len(subsets))
    for anchor in anchors:
        known = (F.col("total_sales") > 0)
        for column in columns.values():
            known = known & F.col(column).isNotNull()
        with persisted(features_for(anchor - 1).filter(known).select(
                *[F.col(c).cast("double").alias(c) for c in columns.values()])) as (rows,):
            moments = history_rows(rows, anchor).agg(
                *[F.avg(c).alias(n) for n, c in columns.items()],
                *[F.covar_pop(columns[a], columns[b]).alias(f"{a} {b}") for a, b in pairs]).first().asDict()
            if moments[LABEL] is None:
                continue
            errors = [_least_squares(moments, names) - F.col(LABEL) for names in subsets]
            sums = anchor_rows(rows, anchor).agg(
                F.count(F.lit(1)), *[F.sum(F.abs(e)) for e in errors], *[F.sum(e * e) for e in errors]).first()
        if sums[0]:
            scored += sums[0]
            absolute += np.array(sums[1:len(subsets) + 1])
            squared += np.array(sums[len(subsets) + 1:])
    found = [(",".join(names), scored, float(a / scored) if scored else None, float((s / scored) ** 0.5) if scored else None)
             for names, a, s in zip(subsets, absolute, squared)]
    best = min(found, key=lambda r: (round(r[2], 9) if scored else 0.0, r[0].count(","), r[0]))
    return spark.createDataFrame([(*r, r is best) for r in found],
                                 "features string, scored_rows bigint, mae double, rmse double, chosen boolean")
