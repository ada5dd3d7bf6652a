"""Hand-worked cases for forecasts, build-out plans, control totals and distances.

All workbooks, stations and offices here are made up for the tests."""

import datetime as dt
import math
import random

import pytest

from chargeline.operators import  spatial
from chargeline.plans import jobs, workbook_parts
from chargeline.plans.datasets import Datasets
from chargeline.sources import sinks
from tests.compare import joins_of_exploded_rows
from tests.landing import FUELS, file_record, make_landing, registration_header, registration_row, registration_sheet

LATEST = "state string, district string, data_year int, ev_sales bigint, total_sales bigint"


STATION = ("file_id bigint, sheet_row int, operators string, govt_private string, state string, district_v1 string, "
           "district_v2 string, district_code int, city_village string, lat double, long double, chargers_type string, "
           "charger_rating int, conn_rating int, total_connector int")


INFERENCE = ("state string, district string, total_sales bigint, charger_state string, charger_district string, "
             "total_operational_charging_points bigint, charger_to_market_ratio double")


def workbooks(spark):
    other = ["PURE EV ", "pure ev", *FUELS[2:]]
    files = [file_record(1, "States/S/a_2024.xlsx"), file_record(2, "States/S/b_2024.xlsx"), file_record(3, "States/S/c.xlsx")]
    row = registration_row
    rows = (registration_sheet(1, registration_header(), [
                row("1", "x", {"PURE EV": "1,0", "FUEL 3": "5"}, "15"), row("2", "x", {"PURE EV": "7"}, "7"), row(None, "Total", {"PURE EV": "9"}, "1"),
                row(None, " TOTAL ", {"PURE EV": "17", "FUEL 3": "5"}, "22")])
            + registration_sheet(2, registration_header(other), [
                row("1", "x", {"PURE EV ": "3", "pure ev": "-"}, None, other), row(None, "total", {"PURE EV ": "4"}, "0", other)])
            + registration_sheet(3, registration_header(), [row("1", "x", {}, "4")]))
    return make_landing(spark, files, rows)


def test_fuel_columns_match_by_exact_name(spark, scratch):
    session = workbook_parts.exact_names(spark)
    d = Datasets(session, landing=workbooks(session))
    merged = sinks.read_merged(session, workbook_parts.write_parts(d.registrations, d.registration_files, scratch))
    gaps = {(r.data_year, r.header): tuple(r)[2:] for r in workbook_parts.fuel_column_gaps(d.registration_files, merged).collect()}
    assert gaps[2024, "PURE EV"] == (2, 1, 2, 43) and gaps[2024, "PURE EV "] == (2, 1, 4, 7)
    assert gaps[2024, "pure ev"] == (2, 1, 4, 0) and gaps[2024, "FUEL 3"] == (2, 0, 0, 10)
    assert gaps[None, "PURE EV"] == (1, 0, 0, 0) and gaps[None, "pure ev"] == (1, 1, 1, 0)
    assert len(gaps) == 2 * (len(FUELS) + 2)


def test_small_parts_share_tasks(spark, scratch):
    session = workbook_parts.exact_names(spark)
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    session.range(0, 40, 1, 40).write.parquet(f"{scratch}/parts")
    assert sinks.read_merged(session, f"{scratch}/parts").rdd.getNumPartitions() < 40


def distance_km(a, b):
    (lat, lng), (other_lat, other_lng) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lat - other_lat) / 2) ** 2 + math.cos(lat) * math.cos(other_lat) * math.sin((lng - other_lng) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1.0, math.sqrt(h)))


@pytest.mark.parametrize("places", [
    [(10.0, 179.9999), (10.0, -179.9999), (10.01, 179.9), (-0.0, 5.0), (0.0, 5.0), (0.0, 6.0), (90.0, 0.0), (89.9, 120.0),
     (-33.0, 151.0), (12.5, 77.1), (12.50001, 77.1), (12.50001, 77.1)],
    [(0.0, 0.0), (0.0, 180.0)], [(5.0, 5.0), (5.0, 5.0)], []])
def test_nearest_location_equals_brute_force(spark, places):
    stations = spark.createDataFrame(places, "lat double, long double")
    distinct = {(a + 0.0, b) for a, b in places}
    rows = spatial.nearest_locations(spatial.locations(stations)).collect()
    assert {(r.lat, r.long) for r in rows} == distinct and len(rows) == len(distinct)
    assert sum(r.station_rows for r in rows) == len(places)
    for r in rows:
        here = (r.lat, r.long)
        others = [distance_km(here, p) for p in distinct if p != here]
        if others:
            assert r.nearest_km == pytest.approx(min(others), abs=1e-6, rel=1e-9)
            assert distance_km(here, (r.nearest_lat, r.nearest_long)) == pytest.approx(r.nearest_km, abs=1e-6)
        else:
            assert r.nearest_km is r.nearest_lat is r.nearest_long is None


def test_isolation_of_all_stations(spark, small_root):
    rows = jobs.station_isolation(spark, small_root).collect()
    places = [(r.lat, r.long) for r in rows]
    for r in rows[::7]:
        assert r.nearest_km == pytest.approx(min(distance_km((r.lat, r.long), p) for p in places if p != (r.lat, r.long)), abs=1e-6)
    bad = jobs.charger_coordinate_quarantine(spark, small_root).count()
    assert sum(r.station_rows for r in rows) == jobs.clean_chargers(spark, small_root).count() - bad


def hubs_by_hand(places, reach):
    left, hubs = set(places), {}
    while left:
        first = min(left)
        hub, new = {first}, {first}
        while new:
            new = {p for p in left - hub if any(distance_km(p, q) <= reach for q in new)}
            hub |= new
        left -= hub
        hubs[first] = len(hub)
    return hubs


@pytest.mark.parametrize("reach", [0.3, 0.5, 40.0, 30_000.0])
def test_hubs_equal_brute_force(spark, reach):
    chain = [(12.0 + i * 0.004, 77.0 + (i * 7 % 5) * 0.0001) for i in range(40)]
    places = chain + [(10.0, 179.9999), (10.0, -179.9999), (0.0, 5.0), (12.3, 77.0), (12.3001, 77.0001), (90.0, 0.0), (89.9999, 120.0)]
    station = lambda i, place, operator: (1, i, operator, None, "s", "d", None, 1, "c", *place, "t", 1, 1, 2)
    rows = [station(i, p, "o") for i, p in enumerate(places)]
    rows += [station(900, places[0], "o"), station(901, places[0], None), station(902, (-0.0, 5.0), "o"), station(903, (0.0, 5.0), "other")]
    got = spatial.charging_hubs(spark.createDataFrame(rows, STATION), reach).collect()
    assert {(r.hub_lat, r.hub_long): r.locations for r in got} == hubs_by_hand(places, reach)
    assert sum(r.stations for r in got) == len(places) + 2 and sum(r.connectors for r in got) == 2 * (len(places) + 2)
    assert max(r.operators for r in got) == 2


def test_hubs_without_stations(spark):
    assert spatial.charging_hubs(spark.createDataFrame([], STATION)).collect() == []


def test_rows_written_by_key_are_not_moved_again(spark, scratch):
    rows = spark.createDataFrame([("s", None, 1), ("s", "x", 2), ("s", "x", 2), (None, "x", 3)], "state string, district string, n int")
    kept = sinks.write_by_key(rows, f"{scratch}/kept", ["state", "district"])
    count = kept.groupBy("state", "district").count()
    assert "Exchange" not in count._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in count.collect()} == {("s", None, 1), ("s", "x", 2), (None, "x", 1)}


def test_seekers_in_several_cells_are_merged_and_not_broadcast(spark):
    places = spatial.with_unit_vector(spark.range(20).selectExpr("id / 100 AS lat", "id / 50 AS long"))
    joins = joins_of_exploded_rows(spatial.pairs_within(places, places, 0.001))
    assert joins and all("SortMergeJoin" in join for join in joins)


def test_near_cells_equal_brute_force(spark):
    rng = random.Random(3)
    cells = sorted({tuple(rng.randint(-12, 12) for _ in range(3)) for _ in range(600)})
    nodes = spark.createDataFrame([(*c, i) for i, c in enumerate(cells)], "cell_x bigint, cell_y bigint, cell_z bigint, node int")
    near = spatial.near_cells(nodes)
    expected = [(i, j) for i, a in enumerate(cells) for j, b in enumerate(cells)
                if i < j and all(abs(p - q) <= 2 for p, q in zip(a, b))]
    assert sorted((r.a, r.b) for r in near.collect()) == expected
    assert all("SortMergeJoin" in join for join in joins_of_exploded_rows(near))
