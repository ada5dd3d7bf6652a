"""The feature panel on a hand-worked history with a year gap, a zero total and the fallback."""

import pytest

from chargeline.operators import features


def test_feature_panel_hand_worked(spark):
    rows = [(1, 1, "s", "a", 2021, 2, 100, "f21"), (2, 1, "s", "a", 2023, 12, 200, "f23"),
            (3, 1, "s", "a", 2026, 15, 100, "f26"), (4, 1, "s", "b", 2025, 0, 0, "f25"),
            (3, 2, "s", "b", 2026, 5, 50, "f26")]
    panel = spark.createDataFrame(rows, "file_id bigint, sheet_row int, state string, district string, "
                                        "data_year int, ev_sales bigint, total_sales bigint, source_file string")
    got = {(r.district, r.data_year): r for r in features.feature_panel(features.panel_features(panel)).collect()}
    expected = {
        ("a", 2021): (0.0, 0.0, 2.0, 8 / 3),
        ("a", 2023): (100.0, 500.0, 6.0, 2.0),
        ("a", 2026): (-50.0, 25.0, 15.0, 4.0),
        ("b", 2025): (0.0, 0.0, 0.0, 8 / 3),
        ("b", 2026): (0.0, 0.0, 10.0, 0.0),
    }
    for key, (tg, eg, share, enc) in expected.items():
        r = got[key]
        assert (r.total_sales_yoy_growth_pct, r.ev_sales_yoy_growth_pct, r.ev_share_pct) == (tg, eg, share)
        assert r.district_encoded == pytest.approx(enc)
        assert r.state_ev_avg_pct == pytest.approx(8 / 3)
    assert got[("a", 2026)].is_high_adoption == 1 and got[("b", 2026)].is_high_adoption == 1
    assert got[("a", 2023)].is_high_adoption == 1 and got[("a", 2021)].is_high_adoption == 1


def test_features_do_not_depend_on_partitioning(spark, odd_root):
    from chargeline.plans.datasets import Datasets
    d = Datasets(spark, odd_root)
    from pyspark.sql import functions as F

    def stable(df):
        # Means of doubles depend on summation order, so compare them at 9 places.
        return (features.feature_panel(features.panel_features(df))
                .withColumn("district_encoded", F.round("district_encoded", 9))
                .withColumn("state_ev_avg_pct", F.round("state_ev_avg_pct", 9)))

    one = stable(d.ev_panel.coalesce(1))
    many = stable(d.ev_panel.repartition(13))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_panel_from_rows_equals_panel_from_fuel_maps(spark, odd_root):
    from chargeline.plans.datasets import Datasets
    d = Datasets(spark, odd_root)
    fast = d.ev_panel
    slow = features.ev_sales_panel(d.registrations)
    assert fast.exceptAll(slow).count() == 0 and slow.exceptAll(fast).count() == 0
