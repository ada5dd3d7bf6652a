"""Physical plans keep the properties that matter at scale."""

import contextlib
import io
import re

import pytest

from chargeline.plans import jobs


def explained(df, mode: str) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def plan(df) -> str:
    return explained(df, "simple")


def formatted(df) -> str:
    return explained(df, "formatted")


@pytest.mark.parametrize("name", ["inference_table", "charger_district_matches", "charger_match_longest",
                                  "charger_match_normalized", "unmatched_charger_districts"])
def test_containment_match_has_no_nested_loop_or_cartesian_join(spark, small_root, name):
    text = plan(getattr(jobs, name)(spark, small_root))
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def test_lineage_scan_reads_only_the_path_columns(spark, small_root):
    text = formatted(jobs.file_lineage(spark, small_root))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    assert schemas == ["struct<file_id:bigint,path:string>"]


def test_sheet_row_filters_reach_the_parquet_scan(spark, small_root):
    text = formatted(jobs.clean_registrations(spark, small_root))
    assert "EqualTo(sheet_index,0)" in text
    assert "GreaterThan(sheet_row,4)" in text and "EqualTo(sheet_row,4)" in text


def test_feature_windows_share_one_partitioning(spark, small_root):
    text = plan(jobs.feature_panel(spark, small_root))
    assert len(re.findall(r"Exchange hashpartitioning\(unique_district", text)) == 1
    assert "Window" in text


def test_state_prior_is_an_aggregate_not_a_state_window(spark, small_root):
    text = plan(jobs.feature_panel(spark, small_root))
    assert not re.search(r"windowspecdefinition\(state#\d+,", text)
    assert "partial_avg" in text


def test_panel_rows_meet_positions_and_not_headers(spark, small_root):
    lines = plan(jobs.ev_sales_panel(spark, small_root)).splitlines()
    join = next(i for i, line in enumerate(lines) if "Join [file_id" in line)
    assert not any("header#" in line for line in lines[:join])
    assert any("header#" in line for line in lines[join:])
