"""The scorecard and console answers against a brute-force reading of their rules."""

from collections import defaultdict

from chargeline.operators import serving

PREDICTION_SCHEMA = ("file_id bigint, sheet_row int, charger_state string, charger_district string, state string, "
                     "district string, unique_district string, predicted_ev_share_pct double, "
                     "predicted_high_adoption int, total_operational_charging_points bigint, "
                     "charger_to_market_ratio double")

# Made-up scored rows: ties on connectors, a null prediction, zero ratios, a null district.
ROWS = [
    (1, 1, "s", "a", "s", "a", "s_a", 5.0, 0, 3, 0.001),
    (1, 2, "s", "b", "s", "a", "s_a", 7.0, 1, 3, 0.002),
    (1, 3, None, None, "s", "b", "s_b", None, 0, 0, 0.0),
    (2, 1, "s", "c", "s", "b", "s_b", 1.0, 0, 0, 0.0),
    (2, 2, None, None, "t", "x", "t_x", 2.0, 0, 0, 0.0),
    (2, 3, "t", "y", "t", "y", "t_y", 12.0, 1, 4, 0.004),
    (3, 1, None, None, "t", None, "t", 3.0, 0, 0, 0.0),
]


def brute_force_scorecard(rows):
    by_state = defaultdict(list)
    for r in rows:
        by_state[r[4]].append(r)
    out = {}
    for state, rs in by_state.items():
        mean = sum(r[10] for r in rs) / len(rs)
        total = sum(r[9] for r in rs)
        by_district = defaultdict(list)
        for r in rs:
            by_district[r[5]].append(r)
        for district, ds in by_district.items():
            best = sorted(ds, key=lambda r: (-r[9], r[7] is None, -(r[7] or 0.0), r[10]))[0]
            ratio = best[10]
            gap = None if ratio == 0 and mean == 0 else round(ratio, 12) < round(mean, 12)
            adoption = ", high adoption" if best[8] == 1 else ", not high adoption"
            verdict = "insufficient data" if gap is None else ("below average" if gap else "sufficient") + adoption
            zone = "high adoption" if best[8] == 1 else "normal growth"
            out[(state, district)] = (best[7], zone, best[9], ratio, total, gap, verdict)
    return out


def test_scorecard_follows_its_rules(spark):
    card = serving.district_scorecard(spark.createDataFrame(ROWS, PREDICTION_SCHEMA))
    got = {(r.state, r.district): (r.predicted_ev_share_pct, r.zone, r.district_points, r.charger_to_market_ratio,
                                   r.state_total_points, r.needs_more_chargers, r.verdict) for r in card.collect()}
    assert got == brute_force_scorecard(ROWS)


def test_console_answers_lookups_and_listings(spark):
    card = serving.district_scorecard(spark.createDataFrame(ROWS, PREDICTION_SCHEMA))
    districts = serving.district_list(spark.createDataFrame(ROWS, PREDICTION_SCHEMA))
    requests = spark.createDataFrame(
        [(1, None, "lookup", "S", "A"), (2, None, "lookup", "S", "ZZ"), (3, None, "list_districts", "T", None),
         (4, None, "list_districts", "Q", None), (5, None, "lookup", "S", "A")],
        "request_id bigint, requested_at timestamp, action string, state_label string, district_label string")
    got = {r.request_id: (r.found, r.district_count, r.verdict)
           for r in serving.answer_requests(requests, card, serving.district_counts(districts)).collect()}
    expected_a = brute_force_scorecard(ROWS)[("s", "a")][6]
    assert got == {1: (True, None, expected_a), 2: (False, None, None), 3: (True, 2, None),
                   4: (False, 0, None), 5: (True, None, expected_a)}


def test_lookup_without_match_gives_no_row(spark):
    predictions = spark.createDataFrame(ROWS, PREDICTION_SCHEMA)
    assert serving.district_lookup(predictions, "S", "nowhere").count() == 0
    row = serving.district_lookup(predictions, "S", "A").first()
    assert (row.total_operational_charging_points, row.predicted_ev_share_pct) == (3, 7.0)


def test_district_list_for_one_state(spark):
    predictions = spark.createDataFrame(ROWS, PREDICTION_SCHEMA)
    got = [(r.state_label, r.district_label, r.list_order)
           for r in serving.district_list(predictions, "T").orderBy("list_order").collect()]
    assert got == [("T", "X", 1), ("T", "Y", 2)]


def test_baseline_rejects_unknown_column(spark):
    import pytest

    predictions = spark.createDataFrame(ROWS, PREDICTION_SCHEMA)
    with pytest.raises(ValueError):
        serving.charger_baseline(predictions, "chargers")
    empty = spark.createDataFrame([], PREDICTION_SCHEMA)
    assert tuple(serving.charger_baseline(empty).first()) == (0.0, 0)


def test_inventory_can_keep_only_workbooks(spark):
    from chargeline.sources.inventory import landing_inventory
    from tests.test_workbooks import landing_with_bad_files

    files = landing_with_bad_files(spark).files
    everything = landing_inventory(files)
    workbooks = landing_inventory(files, only_workbooks=True)
    assert workbooks.count() == everything.filter("is_workbook").count() == everything.count() - 1
