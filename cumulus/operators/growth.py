"""Growth accounting: each user's lifecycle state per day.

States follow the usual growth-accounting definitions.  Let ``g`` be the days
between a date and the user's latest active date strictly before it.

* daily: first active date ``New``; active with g = 1 ``Retained``, g > 1
  ``Resurrected``; idle with g = 1 ``Churned``, g > 1 ``Stale``.
* weekly: first active date ``New``; g <= 7 ``Retained``; active with g >= 8
  ``Resurrected``; idle with g = 8 ``Churned``, g > 8 ``Stale``.

The daily rule is not the weekly rule with a one-day horizon, so the two are
separate expressions.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.operators.activity import after_each, daily_levels

GROWTH_COLUMNS = [
    "first_active_date",
    "last_active_date",
    "daily_active_state",
    "weekly_active_state",
    "dates_active",
    "date",
]

ACTIVE_STATES = ("New", "Retained", "Resurrected")


def _daily_state(is_first: Column, active: Column, gap: Column) -> Column:
    return (
        F.when(is_first, "New")
        .when(active & (gap == 1), "Retained")
        .when(active, "Resurrected")
        .when(gap == 1, "Churned")
        .otherwise("Stale")
    )


def _weekly_state(is_first: Column, active: Column, gap: Column) -> Column:
    return (
        F.when(is_first, "New")
        .when(gap <= 7, "Retained")
        .when(active, "Resurrected")
        .when(gap == 8, "Churned")
        .otherwise("Stale")
    )


def growth_backfill(activity: DataFrame, key: str, end: _dt.date, date_col: str = "date") -> DataFrame:
    """Every daily snapshot from each user's first active date through ``end``.

    ``activity`` holds (key, date) rows, repeats allowed.  One shuffle
    groups each user's distinct active dates; the set is built map-side, so a
    user with a huge share of rows sends at most one entry per calendar day
    from each task, and the list is bounded by the date range.  Each snapshot
    is then an ``explode(sequence)`` with array filters evaluated in the JVM.
    """
    per_user = activity.groupBy(key).agg(
        F.sort_array(F.collect_set(date_col)).alias("_all"),
        F.min(date_col).alias("first_active_date"),
    )
    snap = per_user.select(
        key,
        "first_active_date",
        "_all",
        F.explode(F.sequence(F.col("first_active_date"), F.lit(end))).alias("date"),
    )
    d = F.col("date")
    so_far = F.filter("_all", lambda x: x <= d)
    before = F.array_max(F.filter("_all", lambda x: x < d))
    active = F.array_contains("_all", d)
    gap = F.datediff(d, before)
    is_first = d == F.col("first_active_date")
    return snap.select(
        key,
        "first_active_date",
        F.array_max(so_far).alias("last_active_date"),
        _daily_state(is_first, active, gap).alias("daily_active_state"),
        _weekly_state(is_first, active, gap).alias("weekly_active_state"),
        so_far.alias("dates_active"),
        d.alias("date"),
    )


def growth_step(prev: DataFrame, today: DataFrame, key: str, ds: _dt.date) -> DataFrame:
    """Next day's snapshot from the previous day's snapshot and today's actives.

    ``prev`` is the snapshot of ``ds - 1`` (growth columns); ``today`` holds the
    distinct keys active on ``ds``.  One full outer join on the key.
    """
    p = prev.select(key, *[F.col(c).alias(f"_p_{c}") for c in GROWTH_COLUMNS if c != "date"])
    t = today.select(key).distinct().withColumn("_active", F.lit(True))
    j = p.join(t, key, "full")
    day = F.lit(ds)
    active = F.coalesce(F.col("_active"), F.lit(False))
    seen = F.col("_p_first_active_date").isNotNull()
    gap = F.datediff(day, F.col("_p_last_active_date"))
    is_first = ~seen
    return j.select(
        key,
        F.coalesce(F.col("_p_first_active_date"), day).alias("first_active_date"),
        F.when(active, day).otherwise(F.col("_p_last_active_date")).alias("last_active_date"),
        _daily_state(is_first, active, gap).alias("daily_active_state"),
        _weekly_state(is_first, active, gap).alias("weekly_active_state"),
        F.when(
            active,
            F.concat(F.coalesce(F.col("_p_dates_active"), F.array().cast("array<date>")), F.array(day)),
        )
        .otherwise(F.col("_p_dates_active"))
        .alias("dates_active"),
        day.alias("date"),
    )


def state_counts(activity: DataFrame, key: str, end: _dt.date, weekly: bool = False, date_col: str = "date") -> DataFrame:
    """Users per (date, state) present, from (key, date) rows, repeats allowed.

    The same counts as over :func:`growth_backfill`, without a row per user and
    day: between two active dates a user passes through at most four stretches
    of equal state, and each counts by its first day and the day after its last.
    """
    state = "weekly_active_state" if weekly else "daily_active_state"
    # Idle days on which a user still counts as retained.
    grace = 7 if weekly else 0
    days = activity.groupBy(key).agg(F.sort_array(F.collect_set(date_col)).alias("_days"))

    def stretches(day: Column, after: Column, gap: Column) -> Column:
        came = F.when(gap.isNull(), "New").when(gap <= max(grace, 1), "Retained").otherwise("Resurrected")
        bounds = [day, *[F.least(F.date_add(day, n), after) for n in (1, grace + 1, grace + 2)], after]
        names = [came, F.lit("Retained"), F.lit("Churned"), F.lit("Stale")]
        change = lambda at, name, n: F.struct(at.alias(date_col), name.alias(state), F.lit(n).alias("num_users"))
        return F.flatten(F.array(*[
            F.when(a < b, F.array(change(a, name, 1), change(b, name, -1))).otherwise(F.array().cast(f"array<struct<{date_col}:date,{state}:string,num_users:int>>"))
            for a, b, name in zip(bounds, bounds[1:], names)
        ]))

    changes = days.select(F.explode(F.flatten(after_each(F.col("_days"), end, stretches))).alias("_c")).select("_c.*")
    return daily_levels(changes, [state], ["num_users"], end, date_col).where("num_users > 0").select(date_col, state, "num_users")


def retention_curve(growth: DataFrame) -> DataFrame:
    """Share of rows in an active state by days since first activity."""
    days = F.datediff("date", "first_active_date").alias("days_since_first_active")
    active = F.col("daily_active_state").isin(*ACTIVE_STATES)
    return (
        growth.groupBy(days)
        .agg(F.count_if(active).alias("_active"), F.count(F.lit(1)).alias("num_rows"))
        .select(
            "days_since_first_active",
            (F.col("_active") / F.col("num_rows")).alias("pct_active"),
            "num_rows",
        )
    )
