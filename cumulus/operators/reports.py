"""Report operators: leaders, grouping sets, funnels and rolling windows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.functions.dates import utc_date


def leaders(df: DataFrame, measure: str, places: int = 1, by: Sequence[str] = (), place: str | None = None) -> DataFrame:
    """Rows whose ``measure`` is among the ``places`` largest (per ``by`` group).

    A row's place is 1 plus the number of rows with a larger value, so ties
    share a place and are all kept; NULLs take none.  ``place`` names a column
    for it.  Spark keeps only candidate rows of each task before the shuffle,
    so a large group doesn't gather in one place.
    """
    rank = F.rank().over(Window.partitionBy(*by).orderBy(F.col(measure).desc()))
    found = df.where(F.col(measure).isNotNull()).withColumn("_place", rank).where(F.col("_place") <= places)
    return found.withColumnRenamed("_place", place) if place else found.drop("_place")


def grouping_report(
    df: DataFrame,
    levels: Mapping[str, Sequence[str]],
    columns: Sequence[str],
    aggs: Sequence[Column],
    level_col: str = "aggregation_level",
) -> DataFrame:
    """Several grains in one pass with ``GROUPING SETS``.

    ``levels`` maps a level label to its grouping columns.  The label is read
    from ``grouping_id`` rather than from NULLs, so a NULL in the data is never
    mistaken for a rolled-up column.
    """
    columns = list(columns)
    n = len(columns)
    label = None
    for name, cols in levels.items():
        gid = sum(1 << (n - 1 - i) for i, c in enumerate(columns) if c not in cols)
        cond = F.grouping_id() == gid
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    sets = [[F.col(c) for c in cols] for cols in levels.values()]
    return df.groupingSets(sets, *columns).agg(label.alias(level_col), *aggs)


def funnel(
    events: DataFrame, key: str, ts: str, step: str, goal: str, min_count: int
) -> DataFrame:
    """Per step, the share of distinct (key, ts, step) hits followed strictly
    later on the same UTC day by the same key's ``goal`` hit.

    Only hits with some later hit that day count.  Instead of the quadratic
    self-join, each (key, day) gets its last hit time and last goal time from
    one aggregate, joined back on (key, day): a hit counts when it is before
    the last hit and converts when it is before the last goal hit.  Repeated
    hits don't change those times, so they are taken from the log as it is.
    """
    hits = events.where(F.col(key).isNotNull()).select(key, ts, step, utc_date(ts).alias("_day"))
    triples = hits.distinct()
    per_day = hits.groupBy(key, "_day").agg(
        F.max(ts).alias("_last"), F.max(F.when(F.col(step) == goal, F.col(ts))).alias("_last_goal")
    )
    j = triples.join(per_day, [key, "_day"])
    out = j.groupBy(step).agg(
        F.count_if(F.col(ts) < F.col("_last")).alias("num_hits"),
        F.count_if(F.col(ts) < F.col("_last_goal")).alias("_conv"),
    )
    rate = F.try_divide(F.col("_conv").cast("double"), F.col("num_hits"))
    return out.select(step, "num_hits", rate.alias("conversion_rate")).where(
        (F.col("conversion_rate") > 0) & (F.col("num_hits") > min_count)
    )


def classify_patterns(col: str, rules: Sequence[tuple[Sequence[str], str]]) -> Column:
    """First rule whose substring occurs (case-sensitive) names the value;
    otherwise the value is kept unchanged."""
    c = F.col(col)
    expr = None
    for needles, label in rules:
        cond = None
        for s in needles:
            hit = c.contains(s)
            cond = hit if cond is None else cond | hit
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(c) if expr is not None else c


def rolling_metrics(
    daily: DataFrame,
    keys: Sequence[str],
    date: str,
    value: str,
    window_rows: int = 7,
    previous: tuple[int, int] = (-13, -6),
) -> DataFrame:
    """Rolling and share columns over daily rows (one row per key and day).

    ``weekly_rolling_count`` sums this and the ``window_rows - 1`` preceding
    rows; ``previous_weekly_rolling_count`` sums the rows in ``previous``
    (NULL when the frame is empty); the shares divide by the key's total in
    the calendar month and overall.  Windows are per key over pre-aggregated
    days, so each holds at most one row per day.
    """
    keys = list(keys)
    ordered = Window.partitionBy(*keys).orderBy(date)
    whole = Window.partitionBy(*keys)
    month = Window.partitionBy(*keys, F.trunc(F.col(date), "month"))
    v = F.col(value)
    return daily.select(
        *keys,
        date,
        value,
        F.sum(v).over(ordered.rowsBetween(-(window_rows - 1), 0)).alias("weekly_rolling_count"),
        F.sum(v).over(ordered.rowsBetween(*previous)).alias("previous_weekly_rolling_count"),
        (v / F.sum(v).over(month)).alias("pct_of_month"),
        (v / F.sum(v).over(whole)).alias("pct_of_total"),
        F.sum(v).over(whole).alias("_total"),
    )


def running_totals(daily: DataFrame, keys: Sequence[str], date: str, value: str) -> DataFrame:
    """``daily`` with ``month_total``, ``running_total`` (up to and including the
    row's date) and ``overall_total`` of ``value`` per key.

    ``daily`` has one row per key and date, so a window holds a row a day.
    """
    whole = Window.partitionBy(*keys)
    return daily.withColumns(
        {
            "month_total": F.sum(value).over(Window.partitionBy(*keys, F.trunc(date, "month"))),
            "running_total": F.sum(value).over(whole.orderBy(date).rowsBetween(Window.unboundedPreceding, 0)),
            "overall_total": F.sum(value).over(whole),
        }
    )
