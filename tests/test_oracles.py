"""Every job that SQL can state is compared with its DuckDB reference SQL on
the small tables with nulls, repeated rows and repeated keys."""

import pytest

from chargeline.plans import jobs, reference_sql
from tests import compare


@pytest.mark.parametrize("name", sorted(reference_sql.ORACLES))
def test_job_matches_reference_sql(spark, odd_root, name):
    df = getattr(jobs, name)(spark, odd_root)
    cols, rows = compare.duckdb_rows(odd_root, reference_sql.ORACLES[name])
    problems = compare.diff(df.collect(), df.columns, rows, cols)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", ["clean_registrations", "feature_panel", "inference_table", "city_allocation"])
def test_core_jobs_match_reference_sql_on_smallest_scale(spark, small_root, name):
    df = getattr(jobs, name)(spark, small_root)
    cols, rows = compare.duckdb_rows(small_root, reference_sql.ORACLES[name])
    problems = compare.diff(df.collect(), df.columns, rows, cols)
    assert not problems, "\n".join(problems)
