"""Forecast ranges and the choice of features, against plain Python and numpy."""

import math
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from chargeline.operators import forecasts
from chargeline.plans import jobs
from chargeline.plans.datasets import Datasets


@pytest.mark.parametrize("coverage", [0.5, 0.7, 0.9])
def test_margins_are_the_kth_smallest_errors(spark, coverage):
    errors = [("a", 1.0)] * 3 + [("a", float(i)) for i in range(2, 18)] + [("b", 5.0), ("b", 4.0)] + [("c", 0.0)] * 9
    got = {r.state: r.margin for r in forecasts.margins(spark.createDataFrame(errors, "state string, error double"), coverage).collect()}
    expected = {}
    for state in "abc":
        own = sorted(e for s, e in errors if s == state)
        k = math.ceil(Fraction(str(coverage)) * (len(own) + 1))
        if k <= len(own):
            expected[state] = own[k - 1]
    assert got == expected


def test_ranges_cover_the_forecast(spark, small_root):
    rows = jobs.forecast_ranges(spark, small_root).collect()
    assert len(rows) == Datasets(spark, small_root).anchor_features.count()
    for r in rows:
        if r.predicted_ev_share_pct is None or r.margin_pct is None:
            assert r.low_pct is r.high_pct is r.outlook is None
        else:
            limit = lambda x: min(max(x, 0.0), 100.0)
            assert r.low_pct == limit(r.predicted_ev_share_pct - r.margin_pct)
            assert r.high_pct == limit(r.predicted_ev_share_pct + r.margin_pct)
            assert r.outlook == ("reaches target" if r.low_pct >= 10 else "misses target" if r.high_pct < 10 else "open")


def test_ranges_need_a_coverage_between_0_and_1(spark, small_root):
    with pytest.raises(ValueError):
        jobs.forecast_ranges(spark, small_root, coverage=1.0)


def test_selection_equals_single_fits(spark, small_root):
    d = Datasets(spark, small_root)
    columns = [*forecasts.CANDIDATES.values(), forecasts.LABEL]
    errors = {}
    for anchor in forecasts.SELECTION_ANCHORS:
        rows = d.features_for(anchor - 1).select(*columns).toPandas().astype(float).dropna()
        rows = rows[rows.total_sales > 0]
        before, year = rows[rows.data_year < anchor], rows[rows.data_year == anchor]
        for size in range(1, len(forecasts.CANDIDATES) + 1):
            for names in combinations(sorted(forecasts.CANDIDATES), size):
                own = [forecasts.CANDIDATES[n] for n in names]
                mean, spread = before[own].mean(), before[own].std().replace(0, 1)
                table = lambda part: np.column_stack([np.ones(len(part)), (part[own] - mean) / spread])
                fit = np.linalg.lstsq(table(before), before[forecasts.LABEL], rcond=None)[0]
                errors.setdefault(",".join(names), []).extend(table(year) @ fit - year[forecasts.LABEL])
    rows = jobs.share_model_selection(spark, small_root).collect()
    assert {r.features for r in rows} == set(errors) and len(rows) == 31
    for r in rows:
        own = np.array(errors[r.features])
        assert r.scored_rows == len(own)
        assert (r.mae, r.rmse) == pytest.approx((np.abs(own).mean(), (own ** 2).mean() ** 0.5), rel=1e-6)
    assert [r.features for r in rows if r.chosen] == [min(rows, key=lambda r: (round(r.mae, 9), r.features.count(","), r.features)).features]
