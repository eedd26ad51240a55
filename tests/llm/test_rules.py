import random
import re
from collections import Counter

from pyspark.sql import functions as F

from cumulus.llm import rules


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_capitals": sum(c.isupper() for c in text),
        "n_repeat_words": len(repeated),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
    }


def test_measures_match_brute_force(spark):
    rng = random.Random(1)
    vocab = ["a", "B", "né", "🙂x", "c|d", "#", "Ünder"]
    texts = ["".join(rng.choice(vocab) + rng.choice([" ", "\n", "\t ", "\x0b", " "]) for _ in range(rng.randint(0, 80))) for _ in range(60)]
    texts += [None, "", " \n ", "a", "a b", "a b c", "a a a a", "x y z\nx y z\r\nx y z", "w " * 30_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.m.asDict() for r in docs.select("doc_id", rules.measures(F.col("text")).alias("m")).collect()}
    assert got == {i: brute(t) for i, t in enumerate(texts)}


def labelled(spark, rows):
    """Made-up measures: words, symbols, capitals per document and the label."""
    fields = "n_words long, word_chars long, n_symbols long, n_capitals long, n_repeat_words long, n_lines long, n_dup_lines long"
    data = [((100, 500, s, c, 0, 10, 0), low, i % 3 == 0) for i, (s, c, low) in enumerate(rows)]
    return spark.createDataFrame(data, f"m struct<{fields}>, low boolean, part boolean").withColumn("part", F.col("part").cast("int"))


def test_rules_separate_what_thresholds_can(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(900):
        symbols, capitals = rng.randint(0, 100), rng.randint(0, 400)
        rows.append((symbols, capitals, symbols > 70 or (capitals > 300 and symbols > 40)))
    train = labelled(spark, rows)
    found = rules.learn_rules(train)
    assert found
    kept = train.select("low", rules.verdict(found, F.col("m")).alias("kept")).collect()
    wrong = sum(r.kept == r.low for r in kept)
    assert wrong < 0.05 * len(kept)


def test_noise_teaches_nothing(spark):
    rng = random.Random(5)
    rows = [(rng.randint(0, 100), rng.randint(0, 400), rng.random() < 0.2) for _ in range(600)]
    assert rules.learn_rules(labelled(spark, rows)) == []
    assert rules.learn_rules(labelled(spark, rows).limit(0)) == []
