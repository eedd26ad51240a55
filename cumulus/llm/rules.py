"""Quality rules learned as a decision list of readable threshold conditions.

Rules are found by sequential covering: a rule that rejects low-quality
documents is grown one condition at a time on part of the labelled rows, cut
back on the rest, and the rows it covers are set aside before the next one.
The search reads only small histograms that Spark computes, and the result is
a chain of ordinary conditional expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.sources.storage import materialize

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
#: Words in the windows whose repetition is counted.
WINDOW = 3

#: What conditions may look at, from the struct that :func:`measures` gives.
FEATURES: dict[str, Callable[[Column], Column]] = {
    "symbols_per_word": lambda m: m["n_symbols"] / m["n_words"],
    "capitals_per_char": lambda m: m["n_capitals"] / m["word_chars"],
    "chars_per_word": lambda m: m["word_chars"] / m["n_words"],
    "repeated_words": lambda m: m["n_repeat_words"] / m["n_words"],
    "repeated_lines": lambda m: m["n_dup_lines"] / m["n_lines"],
}


@dataclass(frozen=True)
class Condition:
    """``feature > cut``, or ``feature <= cut`` when ``above`` is false."""

    feature: str
    cut: float
    above: bool

    def __call__(self, m: Column) -> Column:
        value = FEATURES[self.feature](m)
        return value > self.cut if self.above else value <= self.cut


Rule = tuple[Condition, ...]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def measures(text: Column) -> Column:
    """A struct of counts over a whole text; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return _let(F.array_remove(F.split(text, SPACE), ""), lambda words: _counts(text, words))


def _counts(text: Column, words: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    line_counts = _let(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct")))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_repeat_words": _repeated_words(words),
    }
    plain = F.struct(*[c.cast("long").alias(k) for k, c in counts.items()])
    return _let(
        F.struct(plain.alias("c"), line_counts.alias("l")),
        lambda x: F.struct(
            *[x["c"][k].alias(k) for k in counts],
            x["l"]["all"].cast("long").alias("n_lines"),
            (x["l"]["all"] - x["l"]["distinct"]).cast("long").alias("n_dup_lines"),
        ),
    )


def _repeated_words(words: Column) -> Column:
    """Words inside windows that occur more than once in the text.

    Windows are compared by a 64-bit hash.  Sorting them with their positions
    puts equal ones side by side, so the work stays near linear in the text.
    """
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, *[F.get(words, i + k) for k in range(1, WINDOW)]).alias("h"), i.alias("i")),
    )

    def repeated(s: Column) -> Column:
        again = F.filter(s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"]))
        return F.sort_array(F.transform(again, lambda x: x["i"]))

    def add(done: Column, i: Column) -> Column:
        return F.struct((done["n"] + i + WINDOW - F.greatest(done["end"], i)).alias("n"), (i + WINDOW).alias("end"))

    starts = _let(F.sort_array(windows), repeated)
    return F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), add, lambda done: done["n"])


def base_failed(m: Column) -> Column:
    """Too short to judge, or more than half made of repeated windows."""
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def verdict(rules: list[Rule], m: Column) -> Column:
    """Whether a document stays: false at the first rule that matches."""
    kept = F.when(base_failed(m), False)
    for rule in rules:
        kept = kept.when(_all(rule, m), False)
    return kept.otherwise(True)


def passes(rules: list[Rule], text: Column) -> Column:
    """:func:`verdict` straight from a text, measuring it once."""
    return _let(measures(text), lambda m: verdict(rules, m))


def _all(rule: Rule, m: Column) -> Column:
    matched = F.lit(True)
    for condition in rule:
        matched = matched & F.coalesce(condition(m), F.lit(False))
    return matched


def learn_rules(
    labelled: DataFrame, max_rules: int = 8, max_conditions: int = 3, cuts: int = 32, precision: float = 0.95, least: int = 20
) -> list[Rule]:
    """A decision list from ``labelled(m, low, part)``.

    ``m`` is the struct of :func:`measures`, ``low`` marks low quality and
    ``part`` is 0 for the two thirds of rows on which rules grow and 1 for
    those on which they are cut back.  A rule is accepted when, on the rows
    held back, it covers a low-quality row and at least ``precision`` of what
    it covers is of low quality; so good documents are left alone when labels
    are few or no rule separates them.  Growing needs ``least`` covered rows.
    All rows are counted, but only ``cuts`` counts a feature reach the driver.
    """
    m = F.col("m")
    names = list(FEATURES)
    levels = [i / cuts for i in range(1, cuts)]
    found = labelled.agg(*[F.percentile_approx(FEATURES[f](m), levels, 10_000).alias(f) for f in names]).first()
    edges = {f: sorted(set(found[f] or [])) for f in names}
    rules: list[Rule] = []
    left = labelled
    while len(rules) < max_rules:
        rule: Rule = ()
        while len(rule) < max_conditions:
            grown = _best_condition(left.where("part = 0").where(_all(rule, m)), edges, least)
            if grown is None:
                break
            rule = (*rule, grown)
        rule = _cut_back(left.where("part = 1"), rule, precision)
        if not rule:
            break
        rules.append(rule)
        left = left.where(~_all(rule, m))
    return rules


def _best_condition(rows: DataFrame, edges: dict[str, list[float]], least: int) -> Condition | None:
    """The condition with the highest information gain over the rows that a
    rule covers so far, if any improves it."""
    m = F.col("m")
    places = []
    for feature, cuts in edges.items():
        value = FEATURES[feature](m)
        above = sum(((value > c).cast("int") for c in cuts), F.lit(0))
        places.append(F.struct(F.lit(feature).alias("feature"), above.alias("above")))
    counts = rows.select("low", F.explode(F.array(*places)).alias("p")).groupBy("p.feature", "p.above", "low").count().collect()
    best, best_gain = None, 1e-9
    for feature, cuts in edges.items():
        own = [r for r in counts if r.feature == feature and r.above is not None]
        low, good = (sum(r["count"] for r in own if r.low == x) for x in (True, False))
        if not low or not good:
            continue
        for k, cut in enumerate(cuts):
            for above in (True, False):
                inside = [r for r in own if (r.above > k) == above]
                p, n = (sum(r["count"] for r in inside if r.low == x) for x in (True, False))
                if p and p + n >= least:
                    gain = p * (math.log2(p / (p + n)) - math.log2(low / (low + good)))
                    if gain > best_gain:
                        best, best_gain = Condition(feature, cut, above), gain
    return best


def _cut_back(rows: DataFrame, rule: Rule, precision: float) -> Rule:
    """The beginning of the rule that errs least on rows held back, or nothing
    when none is precise enough; of equals, the shortest."""
    prefixes = [rule[: i + 1] for i in range(len(rule))]
    if not prefixes:
        return ()
    m = F.col("m")
    counts = rows.agg(*[F.count_if(_all(p, m) & (F.col("low") == x)) for p in prefixes for x in (True, False)]).first()
    scored = []
    for i, prefix in enumerate(prefixes):
        low, good = counts[2 * i], counts[2 * i + 1]
        if low and low >= precision * (low + good):
            scored.append((low - good / (1 - precision), -len(prefix), prefix))
    return max(scored, key=lambda s: s[:2])[2] if scored else ()


def training_rows(measured: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality") -> DataFrame:
    """Rows for :func:`learn_rules` from ``measured(id_col, m)`` and labels
    that are 0 for low quality, save those that fail the base rules anyway.
    Of several labels the lowest counts; documents without one are left out."""
    known = labels.where(F.col(label_col).isNotNull()).groupBy(id_col).agg((F.min(label_col) == 0).alias("low"))
    part = (F.pmod(F.xxhash64(id_col), F.lit(3)) == 0).cast("int").alias("part")
    rows = measured.select(id_col, "m").where(~base_failed(F.col("m"))).join(known, id_col)
    return materialize(rows.select("m", "low", part))
