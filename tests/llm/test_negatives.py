"""Hard negatives against a comparison of all rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cumulus.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute(rows, chosen):
    """Every anchor's result from the scores of all rows, in plain integers."""
    usable = [(i, [math.floor(256 * float(np.float32(x))) for x in v], y) for i, v, y in rows if None not in (i, v, y) and all(x is not None and math.isfinite(x) for x in v)]
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = set()
    for a, vector, label in (r for r in usable if chosen(r[0])):
        scored = sorted((-dot(vector, v), i, y) for i, v, y in usable if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            out |= {(a, positive, rank, n, -p, -s) for rank, (s, n, _) in enumerate(fits, 1)}
    return out


def found(df):
    rows = df.collect()
    assert len(rows) == len(set(rows))
    return set(map(tuple, rows))


def clustered(rng, count, size):
    centres = [[rng.gauss(0, 1) for _ in range(size)] for _ in range(6)]
    return [(i, [x + rng.gauss(0, 0.3) for x in rng.choice(centres)], rng.randrange(4)) for i in range(count)]


def test_result_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(negatives, "LEAF", 8)
    monkeypatch.setattr(negatives, "FAN", 3)
    monkeypatch.setattr(negatives, "BLOCK", 7)
    rng = random.Random(5)
    rows = clustered(rng, 500, 6)
    # Equal vectors give ties, and one of them is given very often.
    rows += [(1000 + i, rows[0][1], i % 4) for i in range(150)] + [(2000 + i, rows[i][1], rows[i][2]) for i in range(40)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("tile", F.lit("clash"))
    got = negatives.hard_negatives(docs, F.col("vec_id") % 10 == 0)
    want = brute(rows, lambda i: i % 10 == 0)
    assert len(want) > 500 and found(got) == want


def test_odd_rows_take_no_part_and_large_components_stay_exact(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [float(i % 5), 1.0 + i % 3, -0.5], i % 2) for i in range(30)]
    rows += [(None, [1.0, 1.0, 1.0], 1), (40, None, 1), (50, [1.0, 2.0, 3.0], None), (60, [nan, 9.0, 9.0], 0), (70, [inf, 9.0, 9.0], 1), (80, [None, 9.0, 9.0], 0), (90, [2.0], 1), (100, [], 0)]
    rows += [(110, [3e6, 1e6, 1.0], 0), (111, [3e6, 1e6, 2.0], 0), (112, [3e6, 1e6, 1.5], 1), (113, [2.7e6, 1e6, 1.5], 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    every = F.lit(True)
    assert found(negatives.hard_negatives(docs, every)) == brute(rows, lambda i: True)
    assert negatives.hard_negatives(docs.limit(0), every).count() == 0
    assert negatives.hard_negatives(docs, F.col("vec_id") < 0).count() == 0


@pytest.mark.parametrize("count", [0, 1, 9, 100, 1000])
def test_packing_covers_every_row_once(count):
    points = np.random.default_rng(1).integers(0, 9, (count, 4))
    leaves = negatives.packed_order(points, 10, [2, 0, 1])
    assert sorted(np.concatenate([*leaves, []]).astype(int).tolist()) == list(range(count))
    assert all(0 < len(leaf) <= 10 for leaf in leaves)


def test_boxes_out_of_reach_are_not_opened():
    rng = np.random.default_rng(2)
    vectors = np.concatenate([rng.integers(0, 5, (500, 3)), rng.integers(95, 100, (500, 3))]).astype(np.float64)
    ids, labels = np.arange(1000), np.zeros(1000, np.int64)
    opened = []

    class Watched(np.ndarray):
        @property
        def T(self):
            opened.append(len(self))
            return np.asarray(self).T

    leaves = [(ids[r], labels[r], vectors[r].view(Watched)) for r in negatives.packed_order(vectors, 10, [0, 1, 2])]
    one = lambda v: np.array([v])
    anchor = negatives.Anchors(one(-1), one(0), one([1.0, 1.0, 1.0]), np.array([0, 1]), one(-(1 << 62)), one(1 << 62))
    negatives.search(negatives.tree(leaves), anchor, 5, same_label=True)
    assert 0 < sum(opened) <= 500
