"""The share model against numpy least squares and a brute-force F1 search."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from chargeline.operators import features, model
from chargeline.plans import jobs
from chargeline.plans.datasets import Datasets


@pytest.fixture(scope="module")
def odd(spark, odd_root):
    return Datasets(spark, odd_root)


def test_fit_equals_numpy_least_squares(odd):
    history = features.history_rows(odd.features)
    fitted = model.fit_share_model(history)
    rows = model.training_rows(history).select(*[model.FEATURE_SOURCES[f] for f in model.DEFAULT_FEATURES],
                                               model.LABEL).collect()
    x = np.array([[1.0, *r[:-1]] for r in rows])
    y = np.array([r[-1] for r in rows])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    assert fitted.rows == len(rows)
    assert fitted.intercept == pytest.approx(beta[0], rel=1e-6, abs=1e-8)
    assert list(fitted.coefficients) == pytest.approx(list(beta[1:]), rel=1e-6, abs=1e-8)


def test_calibrated_threshold_is_the_best_f1(spark, odd):
    got = model.calibrate_threshold(odd.features_for, spark, 2025).first()
    feats = odd.features_for(2024)
    fitted = model.fit_share_model(feats.filter(F.col("data_year") < 2025))
    holdout = model.scoreable(feats.filter(F.col("data_year") == 2025)).select(
        fitted.prediction().alias("p"), F.coalesce(F.col(model.LABEL) >= 10.0, F.lit(False)).alias("y")).collect()
    positives = sum(r.y for r in holdout)
    assert got.positives == positives and got.holdout_rows == len(holdout)
    best = None
    for cut in sorted({r.p for r in holdout}):
        tp = sum(1 for r in holdout if r.p >= cut and r.y)
        fp = sum(1 for r in holdout if r.p >= cut and not r.y)
        f1 = 2 * tp / (2 * tp + fp + (positives - tp))
        if best is None or f1 > best[1]:
            best = (cut, f1)
    assert got.threshold == pytest.approx(best[0], rel=1e-9) and got.f1 == pytest.approx(best[1])


def test_model_beats_the_encoding_baseline(spark, odd_root):
    scored = jobs.prediction_run(spark, odd_root)
    inf = Datasets(spark, odd_root).inference.select("file_id", "sheet_row", "charger_state", "charger_district",
                                                    "total_sales", model.LABEL, "district_encoded")
    keys = ["file_id", "sheet_row", "charger_state", "charger_district"]
    joined = scored.join(inf, [scored[k].eqNullSafe(inf[k]) for k in keys]).filter(
        (F.col("total_sales") > 0) & F.col("predicted_ev_share_pct").isNotNull() & F.col(model.LABEL).isNotNull())
    m = joined.agg(F.avg(F.abs(F.col("predicted_ev_share_pct") - F.col(model.LABEL))).alias("mae"),
                   F.avg(F.abs(F.col("district_encoded") - F.col(model.LABEL))).alias("base")).first()
    assert m.mae <= m.base


def test_backtest_rows_and_errors(spark, odd):
    rows = {r.anchor_year: r for r in model.backtest(odd.features_for, spark).collect()}
    assert sorted(rows) == [2023, 2024, 2025, 2026]
    assert all(r.rows > 0 and r.rmse >= r.mae >= 0 for r in rows.values())
