"""Suggested districts against a comparison with every district of the state.

All names and requests are made up for the test."""

import random

import pytest

from chargeline.operators.suggestions import lookup_suggestions
from tests.compare import joins_of_exploded_rows


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_suggestion_is_the_nearest_district(spark, max_edits):
    draw = random.Random(5)
    listed = {(state, "".join(draw.choices("ABÉ ", k=draw.randint(1, 9)))) for state in ("NORTH", "SOUTH") for _ in range(40)}
    asked = [("north", "".join(draw.choices("abé ", k=draw.randint(0, 10)))) for _ in range(60)]
    asked += asked[:7] + [("North", "ab"), ("nowhere", "ab"), ("north", None)]
    requests = spark.createDataFrame([(i, "lookup", *a) for i, a in enumerate(asked)] + [(999, "list_districts", "north", "ab")],
                                     "request_id long, action string, state_label string, district_label string")
    card = spark.createDataFrame([("north", "ab", 1.0, "z", 1, 1, "v")], "state string, district string, predicted_ev_share_pct double, "
                                 "zone string, district_points long, state_total_points long, verdict string")
    districts = spark.createDataFrame(sorted(listed), "state_label string, district_label string")
    rows = lookup_suggestions(requests, card, districts, max_edits).collect()
    missed = [a for a in asked if a[1] is not None and (a[0].lower(), a[1]) != ("north", "ab")]
    assert {(r.state_label, r.district_label): r.requests for r in rows} == {a: missed.count(a) for a in missed}
    assert len(rows) == len(set(missed))
    for r in rows:
        near = [(edits(r.district_label.upper(), name), name.encode(), name) for state, name in listed if state == r.state_label.upper()]
        best = min(near, default=(99,))
        assert (r.edits, r.suggestion) == ((best[0], best[2]) if best[0] <= max_edits else (None, None))


def test_pieces_are_merged_and_not_broadcast(spark):
    """They are more than the names, whose size Spark goes by."""
    requests = spark.sql("SELECT 1L AS request_id, 'lookup' AS action, 'north' AS state_label, 'ab' AS district_label")
    card = spark.sql("SELECT 'north' AS state, 'abc' AS district, 1D AS predicted_ev_share_pct, 'z' AS zone, 1L AS district_points, "
                     "1L AS state_total_points, 'v' AS verdict")
    districts = spark.sql("SELECT 'NORTH' AS state_label, concat('ABC', id) AS district_label FROM range(2000)")
    joins = joins_of_exploded_rows(lookup_suggestions(requests, card, districts))
    assert joins and all("SortMergeJoin" in join for join in joins)
