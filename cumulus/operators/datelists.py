"""Cumulative date lists and the bitmaps and metrics derived from them."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.functions.bits import (
    AS_OF_DAY_MASK,
    LAST_7_DAYS_MASK,
    PREVIOUS_7_DAYS_MASK,
    WINDOW_DAYS,
    bit_count_masked,
    datelist_bits,
)


def _empty_dates():
    return F.array().cast("array<date>")


def datelist_step(
    prev: DataFrame,
    today: DataFrame,
    keys: Sequence[str],
    ds: _dt.date,
    list_col: str = "dates_active",
    date_col: str = "date",
    newest_first: bool = False,
) -> DataFrame:
    """Snapshot of ``ds`` from the snapshot of ``ds - 1`` and today's actives.

    Active keys get ``ds`` appended (lists stay ascending and distinct because
    each day is added once), or prepended with ``newest_first``; the others
    are carried forward unchanged.
    """
    keys = list(keys)
    p = prev.select(*keys, F.col(list_col).alias("_prev"))
    t = today.select(*keys).distinct().withColumn("_active", F.lit(True))
    day = F.lit(ds)
    return p.join(t, keys, "full").select(
        *keys,
        F.when(
            F.col("_active"),
            F.concat(F.array(day), F.coalesce(F.col("_prev"), _empty_dates()))
            if newest_first
            else F.concat(F.coalesce(F.col("_prev"), _empty_dates()), F.array(day)),
        )
        .otherwise(F.col("_prev"))
        .alias(list_col),
        day.alias(date_col),
    )


def datelist_snapshot(
    activity: DataFrame,
    keys: Sequence[str],
    as_of: _dt.date,
    list_col: str = "dates_active",
    date_col: str = "date",
    activity_date: str = "date",
) -> DataFrame:
    """The snapshot of ``as_of`` in one pass: every key's active dates so far.

    ``activity`` holds (keys, date) rows, repeats allowed: the set is built
    map-side, so each list is bounded by the number of calendar days.
    """
    rows = activity.where(F.col(activity_date) <= F.lit(as_of))
    return rows.groupBy(*keys).agg(
        F.sort_array(F.collect_set(activity_date)).alias(list_col)
    ).withColumn(date_col, F.lit(as_of))


def datelist_backfill(
    activity: DataFrame,
    keys: Sequence[str],
    end: _dt.date,
    list_col: str = "dates_active",
    date_col: str = "date",
) -> DataFrame:
    """All daily snapshots from each key's first active date through ``end``."""
    per_key = activity.groupBy(*keys).agg(
        F.sort_array(F.collect_set("date")).alias("_all"), F.min("date").alias("_first")
    )
    snap = per_key.select(
        *keys, "_all", F.explode(F.sequence(F.col("_first"), F.lit(end))).alias(date_col)
    )
    d = F.col(date_col)
    return snap.select(*keys, F.filter("_all", lambda x: x <= d).alias(list_col), d)


def datelist_to_bits(
    df: DataFrame,
    list_col: str,
    as_of: _dt.date,
    bits_col: str = "datelist_int",
    width: int = 32,
) -> DataFrame:
    """Replace a date list with its ``width``-day bitmap as of ``as_of``."""
    return df.withColumn(bits_col, datelist_bits(list_col, F.lit(as_of), width))


def activity_metrics(df: DataFrame, bits_col: str = "datelist_int") -> DataFrame:
    """Monthly, weekly, previous-week and daily flags and counts of a bitmap."""
    bits = F.col(bits_col)
    l32 = F.bit_count(bits).cast("int")
    l7 = bit_count_masked(bits_col, LAST_7_DAYS_MASK)
    prev_week = bits.bitwiseAND(F.lit(PREVIOUS_7_DAYS_MASK).cast("long")) != 0
    today = bits.bitwiseAND(F.lit(AS_OF_DAY_MASK).cast("long")) != 0
    return df.select(
        *[c for c in df.columns],
        (l32 > 0).alias("monthly_active"),
        l32.alias("l32"),
        (l7 > 0).alias("weekly_active"),
        l7.alias("l7"),
        prev_week.alias("weekly_active_previous_week"),
        today.alias("daily_active"),
    )


def datelists_as_map(df: DataFrame, key: str, map_key: str, list_col: str = "dates_active", out: str = "dates_by") -> DataFrame:
    """Per ``key``, one map from ``map_key`` (a browser, say) to its date list.

    The rows of one key are bounded by the distinct values of ``map_key``.
    """
    return df.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct(map_key, list_col))).alias(out))


def merge_datelist_maps(a: str, b: str) -> Column:
    """Union two ``map<k, array<date>>`` columns key by key, sorted and distinct."""
    return F.map_zip_with(
        a, b, lambda k, x, y: F.array_sort(F.array_distinct(F.concat(F.coalesce(x, _empty_dates()), F.coalesce(y, _empty_dates()))))
    )


def datelist_map_step(
    prev: DataFrame, today: DataFrame, key: str, map_key: str, ds: _dt.date, dates: str, bits: str, date_col: str = "date"
) -> DataFrame:
    """Snapshot of ``ds`` with one row per ``key``: maps from ``map_key`` to the
    active dates so far and to their 32-day bitmap.

    ``prev`` is the snapshot of ``ds - 1`` and ``today`` holds the (key, map_key)
    pairs active on ``ds``, repeats allowed.  Entries are merged inside the maps,
    which no entry ever leaves.  Stored lists are only added to and bitmaps moved
    on by a day, so a day's work doesn't grow with the days already listed.
    """
    new = today.groupBy(key).agg(F.collect_set(map_key).alias("_new"))
    both = prev.select(key, F.col(dates).alias("_dates"), F.col(bits).alias("_bits")).join(new, key, "full")
    came, added = F.col("_new"), F.array_except("_new", F.map_keys("_dates"))
    entries = lambda keys, value: F.map_from_entries(F.transform(keys, lambda k: F.struct(k, value)))
    day, top = F.array(F.lit(ds)), F.lit(1 << (WINDOW_DAYS - 1)).cast("long")

    def step(old: str, first: Column, carried, again) -> Column:
        known = F.transform_values(old, lambda k, v: F.when(F.array_contains(came, k), again(v)).otherwise(carried(v)))
        idle = F.transform_values(old, lambda _, v: carried(v))
        return F.when(came.isNull(), idle).when(F.col(old).isNull(), entries(came, first)).otherwise(F.map_concat(known, entries(added, first)))

    moved = lambda b: F.shiftright(b, 1)
    return both.select(
        key,
        step("_dates", day, lambda v: v, lambda v: F.concat(v, day)).alias(dates),
        step("_bits", top, moved, lambda b: moved(b).bitwiseOR(top)).alias(bits),
        F.lit(ds).alias(date_col),
    )


def datelist_map_bits(dates: str, as_of: _dt.date) -> Column:
    """The 32-day bitmap of every date list in a map, under the same keys."""
    return F.transform_values(dates, lambda _, days: datelist_bits(days, F.lit(as_of)))
