"""Daily activity: who was active on which UTC date."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.functions.dates import utc_date


def instant_range(start: _dt.date, end: _dt.date):
    """Literal instants bounding [start 00:00 UTC, end + 1 day 00:00 UTC)."""
    lo = _dt.datetime.combine(start, _dt.time(), tzinfo=_dt.timezone.utc)
    hi = _dt.datetime.combine(end + _dt.timedelta(days=1), _dt.time(), tzinfo=_dt.timezone.utc)
    return F.lit(lo), F.lit(hi)


def between_days(events: DataFrame, ts: str, start: _dt.date, end: _dt.date) -> DataFrame:
    """Rows whose instant falls on a UTC date in [start, end].

    The bound is on the raw timestamp, so Parquet statistics can skip data.
    """
    lo, hi = instant_range(start, end)
    return events.where((F.col(ts) >= lo) & (F.col(ts) < hi))


def active_days(
    events: DataFrame,
    keys: Sequence[str],
    ts: str,
    start: _dt.date,
    end: _dt.date,
    date_col: str = "date",
    distinct: bool = True,
) -> DataFrame:
    """(keys..., date) for rows with non-NULL keys in [start, end].

    With ``distinct`` the rows are made unique by a hash aggregate with a
    map-side partial stage, so a key holding a large share of rows collapses
    to one row per day before any shuffle.  Without it the rows are left for
    a consumer that deduplicates anyway (``collect_set``), saving a shuffle.
    """
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    rows = between_days(events, ts, start, end)
    if cond is not None:
        rows = rows.where(cond)
    out = rows.select(*keys, utc_date(ts).alias(date_col))
    return out.distinct() if distinct else out


def daily_counts(
    events: DataFrame,
    keys: Sequence[str],
    ts: str,
    start: _dt.date,
    end: _dt.date,
    measures: dict | None = None,
    date_col: str = "date",
) -> DataFrame:
    """Per (keys..., date) aggregates; default is the row count ``num_hits``."""
    aggs = measures or {"num_hits": F.count(F.lit(1))}
    rows = between_days(events, ts, start, end).withColumn(date_col, utc_date(ts))
    return rows.groupBy(*keys, date_col).agg(*[v.alias(k) for k, v in aggs.items()])


def daily_levels(changes: DataFrame, keys: Sequence[str], measures: Sequence[str], end: _dt.date, date_col: str = "date") -> DataFrame:
    """Levels on every day through ``end`` from the ``changes`` that make them.

    A stretch of days over which something counts is given as two rows: it adds
    to ``measures`` on its first day and takes the same off on the day after its
    last.  So the work grows with the stretches, not with their days; changes are
    added up before they are shuffled, which leaves a row per key and day.  Each
    key gets rows from its first change on.
    """
    sums = changes.where(F.col(date_col) <= F.lit(end)).groupBy(*keys, date_col).agg(*[F.sum(m).alias(m) for m in measures])
    by_day = Window.partitionBy(*keys).orderBy(date_col)
    until = F.coalesce(F.date_sub(F.lead(date_col).over(by_day), 1), F.lit(end))
    levels = sums.select(*keys, F.sequence(date_col, until).alias("_days"), *[F.sum(m).over(by_day).alias(m) for m in measures])
    return levels.select(*keys, F.explode("_days").alias(date_col), *measures)


def after_each(days: Column, end: _dt.date, use) -> Column:
    """``use(day, next, gap)`` for every date in a sorted list: ``next`` is the
    date that follows, or the day after ``end``, and ``gap`` the days since the
    one before, null for the first."""
    past = F.lit(end + _dt.timedelta(days=1))
    return F.transform(days, lambda d, i: use(d, F.coalesce(F.get(days, i + 1), past), F.datediff(d, F.get(days, i - 1))))
