"""Hand-worked cases for the column helpers."""

import pytest
from pyspark.sql import functions as F

from chargeline.functions import display, metrics, numbers, text
from chargeline.operators import serving
from chargeline.sources.inventory import year_from_name


def values(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("v")).collect()]


def test_count_cell_removes_commas_and_truncates(spark):
    got = values(spark, [("1,23,456",), ("12.9",), ("-12.9",), ("NA",), (None,), (" 7 ",), ("1e3",), ("-",), ("NaN",), ("7d",)],
                 "s string", numbers.count_cell(F.col("s")))
    assert got == [123456, 12, -12, 0, 0, 7, 1000, 0, 0, 0]


def test_total_cell_keeps_null(spark):
    got = values(spark, [("NA",), ("1,000",), (None,)], "s string", numbers.count_cell(F.col("s"), default=None))
    assert got == [None, 1000, None]


def test_charger_numbers_keep_commas(spark):
    cell = numbers.truncated(text.trim_spaces(F.col("s")), "int", 0)
    assert values(spark, [("7.4",), ("1,200",), ("50 kW",), (" 2.0 ",), (None,)], "s string", cell) == [7, 0, 0, 2, 0]


@pytest.mark.parametrize("name,year", [
    ("a_2021", 2021), ("a_24", 2024), ("a_2021_2022", 2022), ("a_2020_v23", 2023), ("a_2027", None),
    ("a_2020-21", 2021), ("a_2021-22", 2021), ("regn_report_FY26.xlsx", 2026), ("latest.xlsx", None)])
def test_year_from_name_prefers_token_order(spark, name, year):
    assert values(spark, [(name,)], "s string", year_from_name(F.col("s"))) == [year]


@pytest.mark.parametrize("office,key", [
    ("North Vale RTO", "northvale"), ("St. Ann, UO", "stann"), ("Porto", "porto"), ("x_rto", "x_rto"),
    ("a arto", "aarto"), ("rto rto uo x", "x"), ("Rta-Kemi", "-kemi"), ("a b rto", "a b"), (None, None)])
def test_office_key(spark, office, key):
    assert values(spark, [(office,)], "s string", text.office_key(F.col("s"))) == [key]


def test_lower_trim_strips_only_spaces(spark):
    got = values(spark, [("  Ab C  ",), ("\tX ",), (None,)], "s string", text.lower_trim(F.col("s")))
    assert got == ["ab c", "\tx", None]


def test_substrings_include_empty_and_respect_bound(spark):
    got = values(spark, [("abc",)], "s string", F.array_sort(text.substrings(F.col("s"), 2)))
    assert got == [sorted(["", "a", "b", "c", "ab", "bc"])]


def test_adoption_label_schedule(spark):
    rows = [(2021, 2.0), (2024, 7.999), (2027, 50.0), (2025, None), (2026, 10.0)]
    got = values(spark, rows, "y int, s double", metrics.adoption_label(F.col("y"), F.col("s")))
    assert got == [1, 0, 0, 0, 1]


def test_growth_share_and_ratio(spark):
    rows = [(150, 100), (5, 0), (5, None), (None, 4)]
    schema = "cur bigint, prev bigint"
    assert values(spark, rows, schema, metrics.growth_pct(F.col("cur"), F.col("prev"))) == [50.0, 0.0, 0.0, None]
    assert values(spark, rows, schema, metrics.share_pct(F.col("cur"), F.col("prev"))) == [150.0, 0.0, 0.0, None]
    assert values(spark, rows, schema, metrics.safe_ratio(F.col("cur"), F.col("prev"))) == [1.5, 0.0, 0.0, None]


def test_round_half_up_on_shortest_form(spark):
    assert values(spark, [(1.005,), (2.675,), (-0.001,)], "x double", metrics.round2(F.col("x"))) == [1.01, 2.68, -0.0]


def test_display_helpers(spark):
    assert values(spark, [(1.005,), (None,), (-0.001,)], "x double", display.percent_text(F.col("x"))) == \
        ["1.01%", None, "0.00%"]
    assert values(spark, [(1234567,), (0,)], "x bigint", display.grouped_count(F.col("x"))) == ["1,234,567", "0"]
    assert values(spark, [("st. ann-x uo",)], "s string", display.title_case(F.col("s"))) == ["St. Ann-x Uo"]


def test_charger_gap_and_verdicts(spark):
    rows = [(0.0, 0.0, 1), (0.0, 0.1, 0), (0.1, 0.1, 1), (0.2, 0.1, 0)]
    df = spark.createDataFrame(rows, "ratio double, mean double, flag int")
    gap = serving.charger_gap(F.col("ratio"), F.col("mean"))
    got = df.select(gap.alias("g"), serving.charger_verdict(gap, F.col("flag")).alias("v")).collect()
    assert [tuple(r) for r in got] == [
        (None, "insufficient data"), (True, "below average, not high adoption"),
        (False, "sufficient, high adoption"), (False, "sufficient, not high adoption")]
