"""Refresh stages: stored datasets, restart after a stop, catalog tables."""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from chargeline.operators import model
from chargeline.plans import jobs, stages
from chargeline.plans.datasets import Datasets
from chargeline.sources import sinks


def rounded(df):
    return df.select(*[F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])


def test_restart_after_a_stop_leaves_a_clean_result(spark, small_root, scratch):
    clean = jobs.end_to_end_refresh(spark, small_root, store=os.path.join(scratch, "clean"))
    base = os.path.join(scratch, "stopped")
    silver = jobs.silver_refresh(spark, small_root, store=base)
    assert {r.dataset for r in silver.collect()} == {"ingest_report", "registrations", "chargers", "city_chargers"}
    store = stages.open_store(spark, Datasets(spark, small_root).landing, base)
    # A stop in the middle of the gold stage: one dataset written, no commit.
    store.write(stages.GOLD, "training", spark.range(3).toDF("file_id"))
    assert not store.committed(stages.GOLD)
    resumed = jobs.end_to_end_refresh(spark, small_root, store=base)
    assert rounded(resumed).exceptAll(rounded(clean)).count() == 0
    assert rounded(clean).exceptAll(rounded(resumed)).count() == 0
    assert store.committed(stages.SCORECARD)
    assert spark.table("chargeline_scorecard_scorecard").count() == clean.count()


def test_resume_publishes_committed_stages_and_follows_a_new_run(spark, small_root, scratch):
    clean = jobs.end_to_end_refresh(spark, small_root, store=scratch)
    store = stages.open_store(spark, Datasets(spark, small_root).landing, scratch)
    gold = store.latest_run(stages.GOLD)
    # A stop between the commit of a stage and its publication leaves no catalog table.
    spark.sql("DROP VIEW chargeline_scorecard_scorecard")
    jobs.end_to_end_refresh(spark, small_root, store=scratch)
    assert store.latest_run(stages.GOLD) == gold
    assert spark.table("chargeline_scorecard_scorecard").count() == clean.count()
    # A stop after a second silver run: everything behind it is made again.
    jobs.silver_refresh(spark, small_root, store=scratch)
    jobs.end_to_end_refresh(spark, small_root, store=scratch)
    assert store.latest_run(stages.GOLD) != gold
    assert all(store.current(stage) for stage in stages.PUBLISHED)


def test_gold_counts_equal_jobs(spark, small_root, scratch):
    counts = {r.dataset: r.row_count for r in jobs.gold_refresh(spark, small_root, store=scratch).collect()}
    assert counts == {"training": jobs.training_table(spark, small_root).count(),
                      "inference": jobs.inference_table(spark, small_root).count(),
                      "city_allocation": jobs.city_allocation(spark, small_root).count()}


def test_partition_roundtrip_and_year_filter(spark, small_root, scratch):
    regs = Datasets(spark, small_root).registrations
    path = os.path.join(scratch, "by_year")
    sinks.write_partitioned(regs, path, ["data_year"])
    back = sinks.read_partitioned(spark, path, jobs.REGISTRATIONS_SCHEMA, regs.columns)

    def comparable(df):
        return df.withColumn("fuel_counts", F.array_sort(F.map_entries("fuel_counts")))

    assert back.columns == regs.columns and back.dtypes == regs.dtypes
    assert comparable(back).exceptAll(comparable(regs)).count() == 0
    assert comparable(regs).exceptAll(comparable(back)).count() == 0
    assert back.filter("data_year = 2024").count() == regs.filter("data_year = 2024").count()
    assert back.filter(F.col("data_year").isNull()).count() == regs.filter(F.col("data_year").isNull()).count()


def test_silver_registrations_have_one_column_per_header(spark, small_root, scratch):
    jobs.silver_refresh(spark, small_root, store=scratch)
    stored = spark.table("chargeline_silver_registrations")
    headers = {r.header for r in jobs.header_catalog(spark, small_root).collect()}
    assert headers <= set(stored.columns)


def test_merged_schema_reads_absent_columns_as_null(spark, scratch):
    first = spark.createDataFrame([(1, 5)], "file_id bigint, `PURE EV` bigint")
    second = spark.createDataFrame([(2, 7)], "file_id bigint, `ELECTRIC(BOV)` bigint")
    first.write.parquet(os.path.join(scratch, "wide", "part=a"))
    second.write.parquet(os.path.join(scratch, "wide", "part=b"))
    rows = {r.file_id: r for r in sinks.read_merged(spark, os.path.join(scratch, "wide")).collect()}
    assert rows[1]["PURE EV"] == 5 and rows[1]["ELECTRIC(BOV)"] is None
    assert rows[2]["PURE EV"] is None and rows[2]["ELECTRIC(BOV)"] == 7
    union = sinks.union_by_name([first, second])
    assert union.count() == 2 and set(union.columns) == {"file_id", "PURE EV", "ELECTRIC(BOV)"}


def test_wide_registrations_equal_fuel_map_lookups(spark, odd_root):
    from chargeline.operators import cleaning

    d = Datasets(spark, odd_root)
    headers = cleaning.distinct_fuel_headers(d.registration_files)
    wide = cleaning.wide_registrations(d.registration_files, d.registration_body, headers)
    from_maps = sinks.wide_by_header(d.registrations, headers)
    assert wide.exceptAll(from_maps).count() == 0 and from_maps.exceptAll(wide).count() == 0


def test_views_answer_sql(spark, small_root):
    from chargeline.plans.views import register_views

    names = register_views(spark, small_root, prefix="v_")
    assert "v_inference" in names
    got = spark.sql("SELECT state, count(*) AS n FROM v_inference GROUP BY state").collect()
    assert sum(r.n for r in got) == jobs.inference_table(spark, small_root).count()


def test_lookups_read_one_stored_release(spark, small_root, monkeypatch):
    card = jobs.state_verdict_summary(spark, small_root).collect()
    fits = []
    monkeypatch.setattr(model, "fit_share_model", lambda *args, **kwargs: fits.append(args))
    monkeypatch.setattr(sinks, "publish_table", lambda *args, **kwargs: fits.append(args))
    assert sorted(jobs.state_verdict_summary(spark, small_root).collect()) == sorted(card)
    known = jobs.display_scorecard(spark, small_root).filter("district is not null").first()
    assert jobs.district_lookup(spark, small_root, known.state, known.district).count() == 1
    assert jobs.console_lookup(spark, small_root).count() > 0
    assert not fits


def test_release_changes_follow_the_cutoff(spark, small_root):
    later = {(r.state, r.district): r for r in jobs.district_scorecard(spark, small_root).collect()}
    for cutoff, changes in (("2030-01-01T00:00:00Z", {"same"}), ("2000-01-01T00:00:00Z", {"added"})):
        rows = jobs.scorecard_release_changes(spark, small_root, cutoff).collect()
        assert {(r.state, r.district) for r in rows} == set(later) and len(rows) == len(later)
        assert {r.change for r in rows} == changes
        assert all((r.new_points, r.new_verdict) == (later[r.state, r.district].district_points, later[r.state, r.district].verdict)
                   for r in rows)
    assert spark.table("chargeline_scorecard").count() == len(later)


def test_readers_always_find_a_published_dataset(spark, scratch):
    for i in range(3):
        spark.range(i + 1).write.parquet(f"{scratch}/v{i}")
    sinks.publish_table(spark, "gapless", f"{scratch}/v0")
    statements = []
    run = spark.sql
    try:
        spark.sql = lambda text: statements.append(text) or run(text)
        for i in (1, 2):
            sinks.publish_table(spark, "gapless", f"{scratch}/v{i}")
            assert spark.table("gapless").count() == i + 1
    finally:
        spark.sql = run
    assert len(statements) == 2
    with pytest.raises(AnalysisException):
        sinks.publish_table(spark, "gapless", f"{scratch}/missing")
    assert spark.table("gapless").count() == 3
