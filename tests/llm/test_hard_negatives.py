"""Hard-negative mining against plain inner products."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chargeline.llm import hard_negatives as mining

KIND = "vec_id long, embedding array<float>, label int, id string, rank int"


def vectors(n, size, seed=0):
    draw = random.Random(seed)
    rows = [(i, [draw.choice([-1.5, -0.5, 0.0, 0.25, 0.501, 1.0, 3.0]) for _ in range(size)], draw.randrange(3), "x", 1)
            for i in range(n)]
    rows += [(n, None, 1, "x", 1), (n + 1, [1.0, None] + [1.0] * (size - 2), 1, "x", 1), (n + 2, [math.nan] * size, 1, "x", 1),
             (n + 3, [math.inf] * size, 1, "x", 1), (n + 4, [1.0] * size, None, "x", 1), (n + 5, [], 2, "x", 1),
             (n + 6, [1.0] * (size // 2), 0, "x", 1), (n + 7, rows[0][1], rows[0][2], "x", 1)]
    return rows


def expected(rows, every):
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows
              if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    result = set()
    for anchor, own, label in usable:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(own, v)), i, other) for i, v, other in usable if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score]
            result |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fits[:10], 1)}
    return result


@pytest.mark.parametrize("size, per_pass", [(20, 4096), (8, 5)])
def test_negatives_equal_brute_force(spark, monkeypatch, size, per_pass):
    monkeypatch.setattr(mining, "ANCHORS_PER_PASS", per_pass)
    rows = vectors(300, size)
    frame = spark.createDataFrame(rows, KIND).repartition(5)
    got = mining.hard_negatives(frame, F.col("vec_id") % 20 == 0).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == expected(rows, 20)


def test_tables_and_planes_give_inner_products():
    draw = np.random.default_rng(1)
    a, b = draw.integers(-2 ** 20, 2 ** 20, (7, 19)), draw.integers(-2 ** 20, 2 ** 20, (11, 19))
    assert (mining.scores(mining.bit_planes(b), mining.subset_sums(a)) == b @ a.T).all()
    zero = np.zeros((2, 19), np.int64)
    assert (mining.scores(mining.bit_planes(zero), mining.subset_sums(a)) == 0).all()


def test_empty_and_repeated_rows(spark):
    frame = spark.createDataFrame(vectors(30, 8), KIND)
    assert mining.hard_negatives(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert mining.hard_negatives(frame, F.lit(False)).count() == 0
    twice = mining.hard_negatives(frame.union(frame), F.col("vec_id") % 10 == 0).collect()
    assert {r.anchor_id for r in twice} <= {0, 10, 20, 30} and all(r.anchor_id != r.positive_id for r in twice)
