import random
from collections import Counter

from pyspark.sql import functions as F

from cumulus.llm import repeats


def brute(texts, span):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + span] for d in data for i in range(len(d) - span + 1))
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - span + 1):
            if seen[d[i : i + span]] > 1:
                gone[i : i + span] = [True] * span
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g)


def compare(spark, texts, span):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("tail", F.lit("clash"))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(docs, span).collect()}
    want = dict(enumerate(brute(texts, span)))
    assert got == want


def corpus(seed):
    rng = random.Random(seed)
    make = lambda n, letters="abcdeé \n": "".join(rng.choice(letters) for _ in range(n))
    passages = [make(rng.randint(30, 200)) for _ in range(12)]
    texts = []
    for _ in range(80):
        parts = [make(rng.randint(0, 120))]
        for _ in range(rng.randint(0, 3)):
            p = rng.choice(passages)
            i, j = sorted((rng.randint(0, 20), len(p) - rng.randint(0, 20)))
            parts += [p[i:j], make(rng.randint(0, 60))]
        texts.append("".join(parts))
    texts += [texts[0], texts[0], texts[1][5:], None, "", "a" * 300, "ab" * 200, "abc" * 100 + make(40) + "abc" * 60]
    return texts


def test_removed_bytes_match_brute_force(spark):
    for seed, span in ((1, 50), (2, 64)):
        compare(spark, corpus(seed), span)


def test_groups_dealt_to_several_tasks_lose_nothing(spark, monkeypatch):
    monkeypatch.setattr(repeats, "PART", 3)
    compare(spark, corpus(4), 50)


def test_large_groups_are_compared_in_parts(spark):
    import pyarrow as pa

    span = 50
    tail = "t" * 60
    rng = random.Random(6)
    # Phrases with one tail, some of whose strings meet only across parts.
    bodies = [("".join(rng.choice("ab") for _ in range(6)) + tail).encode() for _ in range(40)]
    bodies = sorted(set(bodies))
    rows = [pa.array([7] * len(bodies)), pa.array(range(len(bodies))), pa.array([0] * len(bodies), pa.int32()), pa.array([1] * len(bodies)), pa.array(bodies), pa.array([1] * len(bodies), pa.int32())]
    batch = pa.RecordBatch.from_arrays(rows, repeats.PHRASE_TEXT)

    def starts(part):
        held = repeats.PART
        repeats.PART = part
        try:
            found = [r for b in repeats._compare_phrases(iter([batch.slice(0, 13), batch.slice(13)]), span) for r in b.to_pylist()]
        finally:
            repeats.PART = held
        strings = Counter(r["string"] for r in found if r["string"] is not None)
        sure = [r for r in found if r["string"] is None or (r["text"] is not None and strings[r["string"]] > 1)]
        return {(r["text"], s) for r in sure for s in range(r["first"], r["last"] + 1)}

    assert starts(5) == starts(1000) and len(starts(5)) > 40


def test_long_texts_are_parsed_in_parts(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK", 256)
    import numpy as np
    import pyarrow as pa

    texts = [t or "" for t in corpus(3)]
    rows = pa.array([t.encode() for t in texts], pa.binary())
    starts = Counter()
    for data, edges, row in repeats._pieces(rows, 50):
        first, last, *_ = repeats.parse(data, edges, 50)
        at = np.searchsorted(edges, first, "right") - 1
        for i, j, k in zip(first, last, at):
            start = i - edges[k]
            for s in range(start, start + j - i + 1):
                starts[row + int(k), int(s)] += 1
    assert starts == {(i, s): 1 for i, t in enumerate(texts) for s in range(len(t.encode()) - 49)}


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
