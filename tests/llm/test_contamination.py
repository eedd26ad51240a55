import random
import re

from pyspark.sql import functions as F

from cumulus.llm.contamination import contamination


def words(text):
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())


def brute(text, items, window):
    w, hit, found = words(text), set(), set()
    for item, t in items:
        v = words(t)
        n = min(len(v), window)
        for j in range(len(v) - n + 1 if v else 0):
            for i in range(len(w) - n + 1):
                if w[i : i + n] == v[j : j + n]:
                    hit |= set(range(i, i + n))
                    found.add(str(item))
    return len(w), len(hit), sorted(found)


def test_hits_match_brute_force(spark):
    rng = random.Random(5)
    vocab = [f"w{i}" for i in range(60)] + ["été", "ß", "x", "9"]
    text = lambda n: [rng.choice(vocab) for _ in range(n)]
    items = [(i, " ".join(text(rng.choice([1, 2, 4, 6, 9, 12, 13, 14, 30])))) for i in range(25)]
    items += [(30, None), (31, "..."), (32, " ".join(["same"] * 20)), (2, items[2][1])]
    rows = []
    for i in range(60):
        body = text(rng.randint(0, 120))
        for _ in range(rng.randint(0, 2)):
            piece = (rng.choice(items)[1] or "").split()
            cut = rng.randint(0, 2)
            at = rng.randint(0, len(body))
            body[at:at] = piece[cut:]
        joined = "".join(w.upper() + rng.choice([" ", ", ", "\n", "--"]) for w in body)
        rows.append((i, joined))
    rows += [(100, None), (101, ""), (102, "same " * 40), (103, "same " * 12), (103, "same " * 12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("item_id", F.lit(1)).withColumn("row", F.lit(2))
    got = contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    got = sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got.collect())
    assert got == sorted((i, *brute(t, items, 13)) for i, t in rows)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    tests = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert contamination(docs.limit(0), tests).count() == 0
    assert contamination(docs, tests.limit(0)).collect() == [(1, 2, 0, [])]


def test_windows_that_many_items_share_meet_each_document_once(spark):
    # A made-up instruction opens every item and every document.
    opening = " ".join(f"o{i}" for i in range(13))
    items = [(i, f"{opening} q{i} " + " ".join(f"i{i}x{k}" for k in range(13))) for i in range(2000)]
    rows = [(i, f"{opening} d{i}") for i in range(2000)] + [(5000, items[3][1])]
    got = contamination(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    every = sorted(str(i) for i in range(2000))
    assert got.where("n_hit < 13").count() == 0
    first = got.where("doc_id IN (7, 5000)").orderBy("doc_id").collect()
    assert [(r.n_hit, r["items"]) for r in first] == [(13, every), (27, every)]
