"""Collocations against counts of every phrase in plain Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cumulus.llm import phrases


def brute(rows, longest=5, least=100, first=2000):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for k in range(1, longest + 1):
                counts[lang].update(tuple(found[i : i + k]) for i in range(len(found) - k + 1))
    out = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = lambda p, q: len(p) < len(q) and any(q[i : i + len(p)] == p for i in range(len(q)))
        kept = []
        for p, a in candidates.items():
            if any(b >= a and inside(p, q) for q, b in candidates.items()):
                continue
            score, _, l, r = min((1000 * a * words[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:first], 1):
            out.add((lang, rank, phrase.decode(), -a, l, r, words[lang], -score))
    return out


def corpus(seed, count=250):
    rng = random.Random(seed)
    common = ["the", "The", "of", "new", "york", "é", "𝒳x", "a-b", "\x0bq", "a\x00"]
    rows = []
    for _ in range(count):
        parts = []
        for _ in range(rng.randint(0, 60)):
            parts.append(rng.choice([rng.choice(common), f"w{rng.randint(0, 400)}", "New York City Hall", "once upon a time there"]))
            parts.append(rng.choice([" ", " ", " ", "\t ", ", ", ".", "\n"]))
        rows.append(("".join(parts), rng.choice(["en", "en", "de", None, "und"])))
    return rows + [(None, "en"), ("", None), ("the of", "fr"), rows[0], rows[0]]


def found(spark, rows, **options):
    docs = spark.createDataFrame(rows, "text string, lang string").withColumn("n", F.lit("clash"))
    got = phrases.collocations(docs, **options).collect()
    assert len(got) == len(set(got))
    return set(map(tuple, got))


def test_result_equals_brute_force(spark):
    rows = corpus(1)
    want = brute(rows, least=12)
    assert len({w[0] for w in want}) == 3 and any(w[2].count(" ") == 4 for w in want)
    assert found(spark, rows, least=12) == want
    assert found(spark, rows, least=5, first=7, longest=3) == brute(rows, least=5, first=7, longest=3)


def test_small_blocks_full_filters_and_hashed_words_change_nothing(spark, monkeypatch):
    rows = corpus(2)
    rows.append((" ".join(t or "" for t, _ in rows), "en"))
    want = brute(rows, least=9)
    monkeypatch.setattr(phrases, "BLOCK", 300)
    monkeypatch.setattr(phrases, "FILTER", 200)
    assert found(spark, rows, least=9) == want
    monkeypatch.setattr(phrases, "LISTED", 0)
    assert found(spark, rows, least=9) == want


@pytest.mark.parametrize("size,width,quotient", [(2, 1, 2), (2, 13, 12), (3, 20, 12), (5, 25, 12), (5, 32, 14), (4, 63, 12)])
def test_filters_lose_nothing(size, width, quotient):
    rng = np.random.default_rng(size * width)
    layout = phrases.Layout(size, width, quotient)
    words = rng.integers(0, 1 << width, (size, 3000)).astype(np.uint64)
    words[:, 1000:] = words[:, rng.integers(0, 500, 2000)]
    assert (phrases.permute(phrases.permute(words, width), width, undo=True) == words).all()
    keys, counts = phrases.total(phrases.pack(words, layout), np.ones(3000, np.int64))
    runs = phrases.filter_runs(keys, counts, layout)
    assert runs.num_rows <= 1 << quotient
    back, n = phrases.read_runs(runs, layout)
    back = phrases.permute(phrases.unpack(back, layout), width, undo=True)
    assert dict(zip(map(tuple, back.T.tolist()), n.tolist())) == Counter(map(tuple, words.T.tolist()))


def test_scores_are_exact_beyond_64_bits(spark):
    big = 30_000_000_000_000_000
    table = spark.createDataFrame([([0], big), ([1], big - 1), ([0, 1], big - 7)], "words array<long>, n long")
    vocabulary = spark.createDataFrame([(0, "en", "a"), (1, "en", "b")], "id long, lang string, word string")
    totals = spark.createDataFrame([("en", 3 * big)], "lang string, all long")
    row = phrases._ranked(table, vocabulary, totals, 5).first()
    assert row.score == 1000 * (big - 7) * 3 * big // (big * (big - 1))


def test_empty_table(spark):
    assert found(spark, [(None, None)]) == set()
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
