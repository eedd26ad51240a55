"""URL rules and the character models behind them."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cumulus.llm import urls

RULES = [("allow", "org/"), ("block", "good.org/es/"), ("allow", "good.org/es/ok"), ("block", "bad.com/")]


def test_parts_and_longest_rule(spark):
    # Made-up addresses.
    want = {
        "http://A.Good.ORG/Es/x?q=/es/": ("a.good.org", "/Es/x", "org/", "allow"),
        "http://a.good.org/es/x#y": ("a.good.org", "/es/x", "good.org/es/", "block"),
        "x://good.org/es/okay": ("good.org", "/es/okay", "good.org/es/ok", "allow"),
        "http://notbad.com/a": ("notbad.com", "/a", None, "allow"),
        "http://bad.com?x": ("bad.com", "", None, "allow"),
        "http://É.bad.com/\n#": ("É.bad.com", "/\n", "bad.com/", "block"),
        "http://org/://b.org/": ("org", "/://b.org/", "org/", "allow"),
        "no scheme.org/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(want)], "page_id long, url string, row string")
    # Too few urls to learn from; all without a rule are empty or look allowed.
    got = {r.page_id: (r.host, r.path, r.rule) for r in urls.judge_urls(pages, RULES).collect()}
    assert got == {i: v[:3] for i, v in enumerate(want.values())}
    verdicts = {r.page_id: r.verdict for r in urls.judge_urls(pages, RULES).where("rule IS NOT NULL").collect()}
    assert verdicts == {i: v[3] for i, v in enumerate(want.values()) if v[2]}


def test_log_ratios_follow_the_smoothed_counts(spark, monkeypatch):
    monkeypatch.setattr(urls, "SYMBOLS", "^ab?")
    monkeypatch.setattr(urls, "ORDER", 2)
    rng = random.Random(4)
    texts = [("".join(rng.choice("aab?") for _ in range(rng.randint(0, 12))), rng.random() < 0.5) for _ in range(30)]
    rows = spark.createDataFrame(texts, "text string, accepted boolean").select("accepted", F.explode(urls.url_grams(F.col("text"))).alias("gram"))
    got = {r.gram: r.ratio for r in urls.log_ratios(rows).collect()}

    def model(accepted):
        grams = [("^^" + t)[i : i + 3] for t, a in texts if a == accepted for i in range(len(t))]
        seen = [Counter(g[-k:] for g in grams) for k in (1, 2, 3)]
        before = [Counter(g[-k:-1] for g in grams) for k in (1, 2, 3)]

        def probability(gram):
            p = 1 / 4
            for k in range(3):
                p = (seen[k][gram[-k - 1 :]] + urls.SMOOTHING * p) / (before[k][gram[-k - 1 : -1]] + urls.SMOOTHING)
            return p

        return probability

    good, bad = model(True), model(False)
    assert len(got) == 64
    for number, ratio in got.items():
        gram = "".join("^ab?"[number // 4**k % 4] for k in (2, 1, 0))
        assert ratio == pytest.approx(math.log(good(gram) / bad(gram)))


def test_urls_without_a_rule_are_told_apart(spark):
    rng = random.Random(3)
    # Made-up sites of two kinds, each under a rule's host and under another.
    name = lambda kind: "".join(rng.choice(("ba", "no", "li") if kind else ("xq", "zz", "kv")) for _ in range(4))
    rows = [(i, f"http://{'good.org' if i % 2 else 'bad.com'}/{name(i % 2)}/{rng.randint(0, 99)}") for i in range(400)]
    rows += [(1000 + i, f"http://other.net/{name(i % 2)}/{rng.randint(0, 99)}") for i in range(200)]
    judged = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), RULES).where("page_id >= 1000").collect()
    right = sum((r.verdict == "allow") == bool(r.page_id % 2) for r in judged)
    assert right >= 190


def test_one_kind_of_rule_and_empty_tables_allow(spark):
    pages = spark.createDataFrame([(1, "http://a.org/x"), (2, "http://b.net/x"), (2, "http://b.net/x"), (None, None)], "page_id long, url string")
    assert [r.verdict for r in urls.judge_urls(pages, RULES).collect()] == ["allow"] * 4
    assert urls.judge_urls(pages.limit(0), RULES).count() == 0
