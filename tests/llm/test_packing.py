import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cumulus.llm.packing import pack_shards


def check(got, shards, spread):
    slots, sizes, places = defaultdict(list), Counter(), defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += len((r.text or "").encode()) + 1
        places[r.text or ""].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(slots) <= set(range(shards))
    mean = sum(sizes.values()) / shards
    assert max(abs(sizes[s] - mean) for s in range(shards)) <= spread * mean
    return places


def test_shards_are_balanced_and_copies_stay_together(spark):
    rng = random.Random(3)
    texts = ["é " * rng.randint(0, 300) + str(i) for i in range(3000)]
    texts += [texts[0]] * 50 + [None, "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("shard", F.lit("old"))
    places = check(pack_shards(docs, 8).collect(), 8, 0.01)
    assert all(len(p) == 1 for p in places.values())


def test_a_group_larger_than_a_shard_is_divided(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "IF(id % 2 = 0, 'the same text', concat('text ', id)) AS text")
    places = check(pack_shards(docs, 8).collect(), 8, 0.02)
    assert len(places.pop("the same text")) > 1
    assert all(len(p) == 1 for p in places.values())


@pytest.mark.parametrize("text, copies", [("", 390), ("long text " * 580, 20)], ids=["many rows", "many bytes"])
def test_bytes_stay_equal_beside_a_lopsided_group(spark, text, copies):
    # The copies hold about 0.9 of a shard's rows or bytes, and little else.
    texts = [f"{i} " + "word " * 60 for i in range(3000)] + [text] * copies
    places = check(pack_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 8).collect(), 8, 0.02)
    assert all(len(p) == 1 for p in places.values())


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    assert pack_shards(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, None), (None, "a"), (1, "a"), (1, "a"), (1, "b")]
    got = pack_shards(spark.createDataFrame(rows, schema), 2).collect()
    assert sorted(((r.doc_id, r.text) for r in got), key=str) == sorted(rows, key=str)
    check(got, 2, 1)
