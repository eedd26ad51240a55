import random
from collections import Counter

from pyspark.sql import functions as F

from cumulus.llm.mixing import mix


def targets(sizes, weights, repeats):
    """Share all words by weight, refilling from sources that are full."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, left = {}, sum(sizes.values())
    open_ = set(sizes)
    while open_:
        pace = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if weight[s] * pace > repeats * sizes[s]}
        if not over:
            return full | {s: weight[s] * pace for s in open_}
        for s in over:
            full[s] = repeats * sizes[s]
            left -= full[s]
        open_ -= over
    return full


def test_sources_reach_their_targets(spark):
    rng = random.Random(2)
    names = ["b", "a", None, "é", "Z", "tiny"]
    rows = [(i, rng.choices(names, [30, 10, 8, 5, 5, 0.3])[0], rng.randint(0, 60)) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long").withColumn("part", F.lit("clash"))
    got = mix(docs, [1, 2, 3]).collect()
    sizes = Counter()
    for _, source, size in rows:
        sizes[source] += size
    want = targets(sizes, [1, 2, 3], 3)
    taken = Counter()
    for r in got:
        assert 0 <= r.copies <= 3 and r.source_size == sizes[r.source]
        assert abs(r.target - want[r.source]) < 1e-6 * want[r.source] + 1e-6
        taken[r.source] += r.copies * r.size
    assert all(abs(taken[s] - want[s]) <= 120 for s in sizes)
    assert sum(taken.values()) <= sum(sizes.values())
    again = mix(docs.repartition(5), [1, 2, 3]).collect()
    assert sorted(got, key=str) == sorted(again, key=str)


def test_odd_rows(spark):
    schema = "doc_id long, source string, size long"
    assert mix(spark.createDataFrame([], schema), [1, 2]).count() == 0
    rows = [(1, "a", 0), (None, None, None), (2, "b", 5), (2, "b", 5)]
    got = mix(spark.createDataFrame(rows, schema), [1, 2]).collect()
    assert sorted(r.size for r in got) == [0, 0, 5, 5]
    assert sum(r.size * r.copies for r in got) == 10
