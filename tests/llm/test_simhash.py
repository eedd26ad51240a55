import itertools
import random
import re

import xxhash
from pyspark.sql import functions as F

from cumulus.llm import simhash
from cumulus.llm.components import connected_components


def brute_fingerprint(text, size):
    words = (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", words) if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints, radius):
    """Smallest id reachable, by flooding over all pairs."""
    comp = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= radius and comp[a] != comp[b]:
                comp[a] = comp[b] = min(comp[a], comp[b])
                changed = True
    return comp


def test_masks_hide_every_difference_within_the_radius():
    rng = random.Random(1)
    for turn in (0, 1):
        masks = simhash.covering_masks(4, turn)
        assert len(masks) == 31
        for _ in range(3000):
            diff = sum(1 << i for i in rng.sample(range(64), 4))
            assert any(diff & m == 0 for m in masks)


def test_groups_match_brute_force(spark):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(300)] + ["É", "Ünder", "the one"]
    texts = []
    for _ in range(40):
        base = [rng.choice(words) for _ in range(rng.randint(0, 200))]
        for _ in range(rng.randint(1, 4)):
            copy = list(base)
            if copy and rng.random() < 0.7:
                copy[rng.randrange(len(copy))] = rng.choice(words).upper()
            texts.append(rng.choice([" ", "\n", " \t"]).join(copy))
    texts += [None, "", "  \n", "one two", "ONE  two", texts[3]]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("clash"))
    got = {r.doc_id: (r[1], r.component_id) for r in simhash.near_duplicates(docs, "doc_id", "text").collect()}
    prints = {i: brute_fingerprint(t, 4) for i, t in rows}
    assert {i: v[0] % (1 << 64) for i, v in got.items()} == prints
    assert {i: v[1] for i, v in got.items()} == brute_components(prints, 4)


def test_crowded_entries_are_divided_without_losing_links(monkeypatch):
    import numpy as np

    rng = random.Random(3)
    seeds = [rng.getrandbits(64) for _ in range(20)]
    values = sorted({s ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))) for s in seeds for _ in range(15)})
    prints = dict(enumerate(values))
    monkeypatch.setattr(simhash, "CROWDED", 10)
    links = simhash.spanning_links(np.array(values, np.uint64), np.arange(len(values)), 4)
    root = {i: i for i in prints}

    def find(x):
        return x if root[x] == x else find(root[x])

    for a, b in links:
        assert (prints[a] ^ prints[b]).bit_count() <= 4
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    assert {i: find(i) for i in prints} == brute_components(prints, 4)


def test_empty_table_and_rows_without_id(spark):
    docs = spark.createDataFrame([(None, "a b"), (5, "a b"), (5, "a b"), (None, "z")], "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs, "doc_id", "text").collect()), key=str)
    assert got == [(5, 5), (5, 5), (None, 5), (None, None)]
    assert simhash.near_duplicates(docs.limit(0), "doc_id", "text").count() == 0


def test_long_chains_are_one_component(spark):
    chain = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (7, 7), (None, 3)]
    random.Random(2).shuffle(chain)
    got = dict(connected_components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert got == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100}


def test_rows_without_id_connect_others(spark):
    # Made-up fingerprints: the middle one alone is near both others.
    prints = {1: 0, None: 0b1111, 7: 0b11111111}
    rows = spark.createDataFrame([(i, p) for i, p in prints.items()], "doc_id long, text long")
    given = simhash.fingerprint
    simhash.fingerprint = lambda text, shingle: text
    try:
        got = simhash.near_duplicates(rows, "doc_id", "text").collect()
    finally:
        simhash.fingerprint = given
    assert {r.doc_id: r.component_id for r in got} == {1: 1, None: 1, 7: 1}


def test_crowded_entries_are_never_gathered_whole(spark, monkeypatch):
    rng = random.Random(11)
    seeds = [rng.getrandbits(62) for _ in range(15)]
    values = sorted({s ^ sum(1 << b for b in rng.sample(range(62), rng.randint(0, 6))) for s in seeds for _ in range(20)})
    monkeypatch.setattr(simhash, "CROWDED", 12)
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = {r.node: r.component for r in connected_components(simhash.fingerprint_links(prints, 4)).collect()}
    want = brute_components(dict(zip(values, values)), 4)
    assert {v: found.get(v, v) for v in values} == want
