"""Source mixing and sharding keep their promises on small and odd tables."""

import re

import pytest
from pyspark.sql import functions as F

from chargeline.llm.curriculum import areas, measured, mix, mixed_documents, time_of
from chargeline.llm.sharding import assign, sharded_documents
from tests.llm.corpus import documents


def brute_force_targets(sizes, weights, repeats=3):
    """Share all words by weight; sources at their limit leave the excess to the others."""
    targets, open_sources, left = {}, set(sizes), sum(sizes.values())
    while open_sources:
        level = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if level * weights[s] > repeats * sizes[s]}
        for source in full or open_sources:
            targets[source] = repeats * sizes[source] if full else level * weights[source]
        left -= sum(targets[s] for s in full)
        open_sources = open_sources - full if full else set()
    return targets


def test_sources_reach_their_targets(spark):
    docs = documents(spark).union(documents(spark).limit(1).withColumn("source", F.lit("tiny")))
    sizes = {}
    for row in docs.collect():
        sizes[row.source] = sizes.get(row.source, 0) + len(re.findall(r"[^ \t-\r]+", row.text or ""))
    names = sorted(s for s in sizes if s is not None) + [None]
    expected = brute_force_targets(sizes, {s: i % 3 + 1 for i, s in enumerate(names)})
    rows = mix(measured(docs)).select("row.source", "row.doc_id", "size", "target", "taken", "positions").collect()
    assert len(rows) == docs.count()
    for source in names:
        own = [r for r in rows if r.source == source]
        assert own[0].target == pytest.approx(expected[source])
        assert sum(r.taken for r in own) == pytest.approx(expected[source], abs=1)
    for row in rows:
        assert row.taken <= 3 * row.size
        assert len(row.positions) == (-(-row.taken // row.size) if row.size else 0)
        assert all(0 <= p <= 1 for p in row.positions)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(len(r.positions) for r in rows)
    assert mix(measured(docs.limit(0))).count() == 0


def test_time_inverts_the_area_under_a_schedule(spark):
    phases = "cast(array((0, 0), (0.5, 2), (0.75, 2), (1, 0)) as array<struct<time: double, weight: double>>)"
    rows = spark.range(101).select((F.col("id") / 100 * 1.25).alias("demand"), areas(F.expr(phases)).alias("pieces"))
    for row in rows.withColumn("time", time_of(F.col("pieces"), F.col("demand"))).collect():
        t = row.time
        area = 2 * t * t if t <= 0.5 else 0.5 + 2 * (t - 0.5) if t <= 0.75 else 1.25 - 4 * (1 - t) ** 2
        assert area == pytest.approx(row.demand, abs=1e-9)


@pytest.mark.parametrize("limit", [3_000, 20_000, 10 ** 9])
def test_shards_fit_their_limit(spark, limit):
    docs = documents(spark).unionAll(documents(spark).filter("doc_id = 9").crossJoin(spark.range(30)).drop("id"))
    rows = assign(docs, limit).select("row.doc_id", "bytes", "shard", "shard_bytes").collect()
    assert len(rows) == docs.count()
    shards = {}
    for row in rows:
        shards.setdefault(row.shard, []).append(row)
    for own in shards.values():
        assert sum(r.bytes for r in own) == own[0].shard_bytes
        assert own[0].shard_bytes <= limit or len(own) == 1
    names = sorted(shards)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]) if max(r.bytes for r in shards[b]) <= limit)
    if limit == 10 ** 9:
        assert names == [""]
    assert sharded_documents(docs, limit).columns == [*docs.columns, "shard"]
    assert assign(docs.limit(0), limit).count() == 0
