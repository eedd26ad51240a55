"""Ordered sequences per key: running totals, stretches and streaks.

A window partitioned by the key alone would put each key's whole history in
one task, and a key (a team, a busy player) may hold a large share of rows.
Running totals are therefore computed in two levels: a window over per
(key, coarse) subtotals, where ``coarse`` is a leading order column such as
the date (one row per key and date), plus a window inside each (key, coarse)
group.  Both windows stay small however many rows a key has.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    coarse: str,
    fine: Sequence[str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add one column per entry of ``values``: the sum of that value over the
    key's rows up to and including this one, ordered by (coarse, *fine),
    which must be unique; a NULL value adds nothing.  All sums share one pass
    of each window."""
    keys = list(keys)
    names = list(values)
    rows = df.select("*", *[F.coalesce(v.cast("long"), F.lit(0)).alias(f"_v_{n}") for n, v in values.items()])
    per = rows.groupBy(*keys, coarse).agg(*[F.sum(f"_v_{n}").alias(f"_sub_{n}") for n in names])
    before = Window.partitionBy(*keys).orderBy(coarse).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per.select(
        *keys, coarse, *[F.coalesce(F.sum(f"_sub_{n}").over(before), F.lit(0)).alias(f"_off_{n}") for n in names]
    )
    inside = Window.partitionBy(*keys, coarse).orderBy(*fine).rowsBetween(Window.unboundedPreceding, 0)
    within = rows.select("*", *[F.sum(f"_v_{n}").over(inside).alias(f"_in_{n}") for n in names])
    joined = within.join(offsets, [*keys, coarse])
    return joined.select(
        *df.columns, *[(F.col(f"_off_{n}") + F.col(f"_in_{n}")).alias(n) for n in names]
    )


def best_stretch(
    df: DataFrame,
    keys: Sequence[str],
    coarse: str,
    fine: Sequence[str],
    value: Column,
    n: int,
    out: str,
) -> DataFrame:
    """Per key, the largest sum of ``value`` over any ``n`` consecutive rows
    (all rows when the key has fewer).

    With positions p and running sums S(p), the stretch ending at p sums
    S(p) - S(p - n); S(p - n) is found by an equi-join on (key, p), which is
    distributed by (key, p) rather than by key alone.
    """
    keys = list(keys)
    r = running_total(df, keys, coarse, fine, {"_cum": value, "_pos": F.lit(1)}).select(*keys, "_pos", "_cum")
    ahead = r.select(*keys, (F.col("_pos") + n).alias("_pos"), F.col("_cum").alias("_cum_before"))
    j = r.join(ahead, [*keys, "_pos"], "left")
    stretch = F.col("_cum") - F.coalesce(F.col("_cum_before"), F.lit(0))
    return j.groupBy(*keys).agg(F.max(stretch).cast("int").alias(out))


def longest_streak(
    df: DataFrame,
    keys: Sequence[str],
    coarse: str,
    fine: Sequence[str],
    predicate: Column,
    out: str,
) -> DataFrame:
    """Per key, the longest run of consecutive rows where ``predicate`` holds
    (NULL breaks a run); 0 when it never holds.

    Counting the breaks so far labels each run: rows of one run share the
    count of breaks before them.
    """
    keys = list(keys)
    flagged = df.withColumn("_ok", F.coalesce(predicate, F.lit(False)))
    r = running_total(flagged, keys, coarse, fine, {"_breaks": (~F.col("_ok")).cast("int")})
    runs = r.groupBy(*keys, "_breaks").agg(F.count_if("_ok").alias("_len"))
    return runs.groupBy(*keys).agg(F.max("_len").cast("int").alias(out))
