"""URL filters: a list of rules, and a language model for all other urls.

Rules name a host and the beginning of a path.  Urls that a rule allows and
urls that one blocks each train a Markov model of their characters.  Its order
varies: every character is predicted from the three before it, smoothed by the
prediction from two, one and none, so that contexts seldom seen fall back on
shorter ones.  A url without a rule is judged by the mean difference of its
characters' log-probabilities under the two models.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.sources.storage import materialize

#: Characters told apart; the first stands for the start of a url, 0 for any
#: digit and ? for every other character.
SYMBOLS = "^abcdefghijklmnopqrstuvwxyz0./-?"
#: Characters before the one predicted, at most.
ORDER = 3
#: Weight of the shorter context's prediction, in characters seen.
SMOOTHING = 4.0
#: Scores count up to this distance from 0, and in this many steps for each unit.
REACH, STEPS = 8, 100

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both are empty for null and for
    text without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """``(verdict, rule)`` of the longest rule that fits, else null.

    A rule is a verdict and text such as ``example.org/en/``: it fits that host
    and its subdomains where the path starts with the rest, slash included.
    """
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def url_grams(text: Column) -> Column:
    """Every character with the ``ORDER`` before it, as a number in base
    ``len(SYMBOLS)``."""
    plain = F.translate(F.translate(text, _UPPER, _LOWER), "123456789^", "000000000?")
    place = lambda c: F.instr(F.lit(SYMBOLS), c)
    codes = F.transform(F.filter(F.split(plain, ""), lambda c: c != ""), lambda c: F.when(place(c) > 0, place(c) - 1).otherwise(len(SYMBOLS) - 1))

    def add(grams: Column, code: Column) -> Column:
        before = F.pmod(F.coalesce(F.get(grams, F.size(grams) - 1), F.lit(0)), F.lit(len(SYMBOLS) ** ORDER))
        return F.array_append(grams, before * len(SYMBOLS) + code)

    return F.aggregate(codes, F.array().cast("array<int>"), add)


def log_ratios(grams: DataFrame) -> DataFrame:
    """``(gram, ratio)``: the log-probability of a gram's last character after
    the others in accepted urls less that in rejected ones, learned from
    ``grams(gram, accepted)``.

    There are ``len(SYMBOLS) ** (ORDER + 1)`` rows however many urls there are.
    """
    size = len(SYMBOLS)
    totals = {"a": F.count_if("accepted"), "r": F.count_if(~F.col("accepted"))}
    counts = materialize(grams.groupBy("gram").agg(*[c.alias(n) for n, c in totals.items()]))
    table = grams.sparkSession.range(size ** (ORDER + 1)).select(F.col("id").cast("int").alias("gram"), *[F.lit(1 / size).alias(f"p{n}") for n in totals])
    for order in range(ORDER + 1):
        whole = F.pmod("gram", F.lit(size ** (order + 1)))
        keys = {"whole": whole, "context": (whole / size).cast("int")}
        seen = counts.groupBy(keys["whole"].alias("whole")).agg(*[F.sum(n).alias(n) for n in totals])
        before = counts.groupBy(keys["context"].alias("context")).agg(*[F.sum(n).alias(f"all_{n}") for n in totals])
        table = table.withColumns(keys).join(seen, "whole", "left").join(before, "context", "left").fillna(0)
        smoothed = [((F.col(n) + SMOOTHING * F.col(f"p{n}")) / (F.col(f"all_{n}") + SMOOTHING)).alias(f"p{n}") for n in totals]
        table = table.select("gram", *smoothed)
    return table.select("gram", (F.log("pa") - F.log("pr")).alias("ratio"))


def best_cut(scored: DataFrame) -> float:
    """The score that tells ``scored(score, accepted)`` apart with the smallest
    share of accepted urls below it plus rejected ones above, halfway between
    the urls beside it; without urls of both kinds the lowest score there is."""
    step = F.round(F.greatest(F.least("score", F.lit(REACH)), F.lit(-REACH)) * STEPS).cast("int").alias("step")
    counts = scored.groupBy(step).agg(F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected"))
    # One row per step, so a window over all of them is small.
    so_far, every = Window.orderBy("step"), Window.partitionBy()
    share = lambda n: F.try_divide(F.sum(n).over(so_far), F.sum(n).over(every))
    gain = share("rejected") - share("accepted")
    after = F.coalesce(F.lead("step").over(so_far), F.col("step") + 1)
    best = counts.select(((F.col("step") + after) / 2 / STEPS).alias("cut"), gain.alias("gain")).where("gain > 0").orderBy(F.desc("gain"), "cut").first()
    return best.cut if best else float("-inf")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``(id_col, host, path, rule, verdict, score)`` for every row.

    ``rules`` are pairs of ``allow`` or ``block`` and a host with the beginning
    of a path; the longest that fits decides.  The other urls are allowed if
    their score reaches the cut that best tells allowed from blocked urls among
    those with a rule: three quarters of these train the models, the rest set
    the cut.  Urls count as written, so a site with many pages weighs more.

    Null urls and text without ``://`` have neither host nor path and score 0.
    Where the rules allow all urls they fit, or block them all, there is nothing
    to compare and the others are allowed.
    Repeated rows are judged alike, and other columns are ignored.
    """
    host, path = url_parts(F.col(url_col))
    parts = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    grams = url_grams(F.concat("host", "path")).alias("grams")
    read = materialize(parts.select("*", F.monotonically_increasing_id().alias("row"), matching_rule(F.col("host"), F.col("path"), rules).alias("found"), grams))
    # Null where no rule fits.
    accepted = (F.col("found.verdict") == "allow").alias("accepted")
    held_out = (F.pmod(F.xxhash64("host", "path"), F.lit(4)) == 0).alias("held_out")
    each = read.select("row", accepted, held_out, F.explode("grams").alias("gram"))
    ratios = materialize(log_ratios(each.where("accepted IS NOT NULL AND NOT held_out")))
    scored = materialize(each.join(F.broadcast(ratios), "gram").groupBy("row", "accepted", "held_out").agg(F.avg("ratio").alias("score")))
    cut = best_cut(scored.where("accepted IS NOT NULL AND held_out"))
    judged = read.join(scored.select("row", "score"), "row", "left").withColumn("score", F.coalesce("score", F.lit(0.0)))
    own = F.when(F.col("score") >= cut, "allow").otherwise("block")
    return judged.select(id_col, "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", own).alias("verdict"), "score")
