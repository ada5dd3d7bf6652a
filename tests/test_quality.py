"""Copies, re-issues and revisions of registration workbooks."""

from collections import defaultdict

from pyspark.sql import functions as F
from chargeline.plans import jobs
from chargeline.plans.datasets import Datasets
from chargeline.sources import workbooks as wb


def test_duplicate_workbooks_equal_brute_force(spark, odd_root):
    d = Datasets(spark, odd_root)
    files = {r.file_id: r for r in d.registration_files.select("file_id", "path", "modified_at").collect()}
    sheets = defaultdict(set)
    for r in wb.first_sheet(d.landing.registration_rows).collect():
        if r.file_id in files:
            sheets[r.file_id].add((r.sheet_row, tuple(r.cells)))
    groups = defaultdict(list)
    for fid, content in sheets.items():
        groups[frozenset(content)].append(fid)
    expected = {}
    for members in groups.values():
        if len(members) > 1:
            original = min(members, key=lambda f: (files[f].modified_at, files[f].path))
            expected.update({f: original for f in members if f != original})
    got = {r.file_id: r.original_file_id for r in jobs.duplicate_workbooks(spark, odd_root).collect()}
    assert got == expected


def test_revision_changes_flags_real_differences(spark, odd_root):
    changes = jobs.revision_changes(spark, odd_root)
    bad = changes.filter((F.col("min_total") != F.col("max_total")) & ~F.col("changed")).count()
    assert bad == 0
    assert changes.filter("files < 2").count() == 0
