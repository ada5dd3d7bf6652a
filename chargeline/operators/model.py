"""EV-share regression: fit, score, calibrate a decision threshold, backtest.

The fit is Spark MLlib's least-squares linear regression (normal equations,
no penalty): one distributed pass builds the small Gram matrix and only the
coefficients come back to the driver.  Scoring is a native column expression
built from those coefficients, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import persisted
from .ranking import bucketed_running_sums

# Public feature name -> unrounded feature column.  Same-year EV sales, EV
# growth and share are never features: they give the target away.
FEATURE_SOURCES = {
    "district_encoded": "district_encoded",
    "state_ev_avg_pct": "state_ev_avg_pct",
    "total_sales_yoy_growth_pct": "total_growth_raw",
}
DEFAULT_FEATURES = tuple(FEATURE_SOURCES)
LABEL = "ev_share_raw"
HIGH_SHARE_TARGET = 10.0
FALLBACK_THRESHOLD = 4.46


def _sources(feature_names) -> list[str]:
    return [FEATURE_SOURCES[name] for name in feature_names]


def features_present(feature_names=DEFAULT_FEATURES) -> Column:
    cond = F.lit(True)
    for c in _sources(feature_names):
        cond = cond & F.col(c).isNotNull()
    return cond


def scoreable(features: DataFrame, feature_names=DEFAULT_FEATURES) -> DataFrame:
    """Rows with positive total sales and every feature present."""
    return features.filter((F.col("total_sales") > 0) & features_present(feature_names))


def training_rows(features: DataFrame, feature_names=DEFAULT_FEATURES) -> DataFrame:
    """Scoreable rows whose target is known."""
    return scoreable(features, feature_names).filter(F.col(LABEL).isNotNull())


@dataclass(frozen=True)
class ShareModel:
    feature_names: tuple
    intercept: float | None
    coefficients: tuple
    rows: int
    pipeline: PipelineModel | None

    def prediction(self) -> Column:
        """intercept + sum(coefficient x feature); null when a feature is null or when
        there was nothing to fit on."""
        expr = F.lit(self.intercept).cast("double")
        for source, coef in zip(_sources(self.feature_names), self.coefficients):
            expr = expr + F.lit(coef) * F.col(source)
        return expr

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        terms = [("intercept", float("nan") if self.intercept is None else self.intercept), *zip(self.feature_names, self.coefficients),
                 ("rows", float(self.rows))]
        return spark.createDataFrame([(t, float(c)) for t, c in terms], "term string, coefficient double")


def fit_share_model(history: DataFrame, feature_names=DEFAULT_FEATURES) -> ShareModel:
    """Least-squares fit of the unrounded EV share on ``feature_names``.

    Without any training row the model has no intercept and predicts null."""
    names = tuple(feature_names)
    rows = training_rows(history, names).select(*_sources(names), LABEL).persist()
    try:
        if rows.isEmpty():
            return ShareModel(names, None, (0.0,) * len(names), 0, None)
        assembler = VectorAssembler(inputCols=_sources(names), outputCol="features")
        regression = LinearRegression(featuresCol="features", labelCol=LABEL, solver="normal",
                                      regParam=0.0, elasticNetParam=0.0, standardization=False,
                                      fitIntercept=True)
        pipeline = Pipeline(stages=[assembler, regression]).fit(rows)
        fitted = pipeline.stages[-1]
        count = int(fitted.summary.numInstances)
        return ShareModel(names, float(fitted.intercept), tuple(float(c) for c in fitted.coefficients),
                          count, pipeline)
    finally:
        rows.unpersist()


def score(features: DataFrame, model: ShareModel, column: str = "predicted_ev_share_pct") -> DataFrame:
    return features.withColumn(column, model.prediction())


def threshold_candidates(scored: DataFrame, prediction: str, label: str) -> DataFrame:
    """Per distinct prediction p: true and false positives of (prediction >= p).

    Counts per distinct value are aggregated first; running sums from the top
    value down then give the confusion counts at every candidate cut."""
    per_value = scored.groupBy(prediction).agg(
        F.sum(F.col(label).cast("long")).alias("pos"),
        F.sum((~F.col(label)).cast("long")).alias("neg"))
    running = bucketed_running_sums(per_value, [], prediction, ["pos", "neg"], descending=True)
    return running.select(F.col(prediction).alias("threshold"),
                          F.col("running_pos").alias("tp"), F.col("running_neg").alias("fp"))


def calibrate_threshold(features_for: Callable[[int], DataFrame], spark: SparkSession,
                        holdout_year: int, target: float = HIGH_SHARE_TARGET,
                        fallback: float = FALLBACK_THRESHOLD, feature_names=DEFAULT_FEATURES) -> DataFrame:
    """Cut on predicted share with the best F1 for "share >= target" on a holdout year.

    Features are rebuilt as if ``holdout_year`` were the anchor (state means
    over earlier years only), the model is fitted on earlier years and scores
    the holdout rows.  Ties go to the lowest cut; without any positive label the
    fallback threshold is returned with F1 = 0."""
    schema = "threshold double, f1 double, positives bigint, holdout_rows bigint"
    with persisted(features_for(holdout_year - 1)) as (features,):
        model = fit_share_model(features.filter(F.col("data_year") < holdout_year), feature_names)
        holdout = (scoreable(features.filter(F.col("data_year") == holdout_year), feature_names)
                   .select(model.prediction().alias("prediction"),
                           F.coalesce(F.col(LABEL) >= target, F.lit(False)).alias("label")))
        with persisted(holdout):
            totals = holdout.agg(F.count(F.lit(1)).alias("n"), F.count_if("label").alias("p")).first()
            rows, positives = int(totals["n"]), int(totals["p"])
            if positives == 0:
                return spark.createDataFrame([(float(fallback), 0.0, 0, rows)], schema)
            cuts = threshold_candidates(holdout, "prediction", "label")
            f1 = 2 * F.col("tp") / (2 * F.col("tp") + F.col("fp") + (F.lit(positives) - F.col("tp")))
            best = cuts.withColumn("f1", f1).orderBy(F.col("f1").desc(), F.col("threshold").asc()).first()
            if best is None:  # the holdout year has no earlier years to fit on
                return spark.createDataFrame([(float(fallback), 0.0, positives, rows)], schema)
    return spark.createDataFrame([(float(best["threshold"]), float(best["f1"]), positives, rows)], schema)


def classify(scored: DataFrame, threshold: float, prediction: str = "predicted_ev_share_pct") -> DataFrame:
    """1 when the prediction reaches the threshold, else 0 (also when null)."""
    flag = F.when(F.col(prediction) >= F.lit(threshold), F.lit(1)).otherwise(F.lit(0))
    return scored.withColumn("predicted_high_adoption", flag)


BACKTEST_ANCHORS = (2023, 2024, 2025, 2026)


def backtest(features_for: Callable[[int], DataFrame], spark: SparkSession, anchors=BACKTEST_ANCHORS,
             feature_names=DEFAULT_FEATURES) -> DataFrame:
    """Refit for each anchor year on earlier years and measure error on it."""
    results = []
    for anchor in anchors:
        with persisted(features_for(anchor - 1)) as (features,):
            model = fit_share_model(features.filter(F.col("data_year") < anchor), feature_names)
            rows = scoreable(features.filter(F.col("data_year") == anchor), feature_names)
            err = model.prediction() - F.col(LABEL)
            results.append(rows.agg(
                F.lit(anchor).alias("anchor_year"),
                F.count(F.lit(1)).alias("rows"),
                F.avg(F.abs(err)).alias("mae"),
                F.sqrt(F.avg(err * err)).alias("rmse"),
                F.avg(F.abs(F.col("district_encoded") - F.col(LABEL))).alias("baseline_mae")).first())
    return spark.createDataFrame([tuple(r) for r in results],
                                 "anchor_year int, rows bigint, mae double, rmse double, baseline_mae double")
