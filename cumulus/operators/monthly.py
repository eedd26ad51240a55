"""Reduced monthly facts: one row per key and month, one array slot per day."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.functions.dates import days_in_month, month_start


def hit_array_step(
    prev: DataFrame,
    today: DataFrame,
    key: str,
    ds: _dt.date,
    count_col: str = "num_hits",
) -> DataFrame:
    """Month-to-date hit array of ``ds`` from the snapshot of ``ds - 1``.

    ``prev`` must be empty on the first of a month.  Element k (1-based) is
    the count on day k, NULL on idle days; the array always has one element
    per day from the first of the month to ``ds``, so a rerun of a day gives
    the same row.  ``first_found_date`` is the first active date in the month.
    """
    dom = ds.day
    p = prev.select(key, F.col("hit_array").alias("_arr"), F.col("first_found_date").alias("_first"))
    t = today.select(key, F.col(count_col).alias("_n"))
    head = F.coalesce(F.col("_arr"), F.array_repeat(F.lit(None).cast("bigint"), dom - 1))
    day = F.lit(ds)
    return p.join(t, key, "full").select(
        key,
        F.concat(head, F.array(F.col("_n").cast("bigint"))).alias("hit_array"),
        F.lit(ds.replace(day=1)).alias("month_start"),
        F.coalesce(F.col("_first"), day).alias("first_found_date"),
        day.alias("date_partition"),
    )


def hit_array_snapshots(
    daily: DataFrame, key: str, snapshot_dates: Sequence[_dt.date], count_col: str = "num_hits"
) -> DataFrame:
    """Month-to-date hit array snapshots of several dates in one pass.

    ``daily`` holds per (key, date) counts.  Each day's row meets the
    requested snapshot dates of its month (a broadcast table of those dates)
    and is kept for those on or after it; each (key, snapshot) then gathers at
    most 31 day-to-count entries, read back by slot.
    """
    spark = daily.sparkSession
    cal = spark.createDataFrame(
        [(d, d.replace(day=1)) for d in snapshot_dates], "date_partition date, month_start date"
    )
    rows = daily.withColumn("month_start", month_start("date")).join(F.broadcast(cal), "month_start").where(
        F.col("date") <= F.col("date_partition")
    )
    per_key = rows.groupBy(key, "date_partition", "month_start").agg(
        F.map_from_entries(F.collect_list(F.struct(F.dayofmonth("date"), F.col(count_col).cast("bigint")))).alias("_m"),
        F.min("date").alias("first_found_date"),
    )
    slots = F.sequence(F.lit(1), F.dayofmonth("date_partition"))
    return per_key.select(
        key,
        F.transform(slots, lambda k: F.try_element_at("_m", k)).alias("hit_array"),
        "month_start",
        "first_found_date",
        "date_partition",
    )


def hit_array_snapshot(daily: DataFrame, key: str, ds: _dt.date, count_col: str = "num_hits") -> DataFrame:
    """The month-to-date hit array snapshot of ``ds`` in one pass."""
    return hit_array_snapshots(daily, key, [ds], count_col)


def set_day_slots(
    current: DataFrame,
    today: DataFrame,
    keys: Sequence[str],
    ds: _dt.date,
    arrays: Mapping[str, str],
    element_type: str,
    fill=0,
) -> DataFrame:
    """Upsert one day into full-month arrays.

    ``current`` holds the stored rows of ``ds``'s month (``keys``,
    ``month_start`` and the array columns); ``today`` holds ``keys`` and one
    value column per array (``arrays`` maps array column to value column).
    Slot ``day - 1`` is set, never appended, so rerunning a day changes
    nothing; arrays of new keys start as ``fill`` for every day of the month;
    keys absent today keep their row unchanged.
    """
    keys = list(keys)
    ms = ds.replace(day=1)
    n_days = (ms.replace(year=ms.year + (ms.month == 12), month=ms.month % 12 + 1) - ms).days
    slot = ds.day - 1
    cur = current.select(*keys, *[F.col(a).alias(f"_cur_{a}") for a in arrays])
    t = today.select(*keys, *[F.col(v).alias(f"_new_{a}") for a, v in arrays.items()]).withColumn(
        "_today", F.lit(True)
    )
    j = cur.join(t, keys, "full")
    out = [*keys, F.lit(ms).alias("month_start")]
    for a in arrays:
        base = F.coalesce(
            F.col(f"_cur_{a}"), F.array_repeat(F.lit(fill).cast(element_type), n_days)
        )
        new = F.col(f"_new_{a}").cast(element_type)
        out.append(
            F.when(
                F.col("_today"),
                F.transform(base, lambda x, i: F.when(i == slot, new).otherwise(x)),
            )
            .otherwise(base)
            .alias(a)
        )
    return j.select(*out)


def month_arrays(
    daily: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, str],
    element_type: str,
    fill=0,
) -> DataFrame:
    """Final full-month arrays in one pass from per (keys, date) values.

    ``values`` maps output array column to the daily value column.  Each
    (key, month) gathers at most 31 entries, read back by slot with ``fill``
    on idle days.
    """
    keys = list(keys)
    rows = daily.withColumn("_ms", month_start("date")).withColumn("_day", F.dayofmonth("date"))
    aggs = [
        F.map_from_entries(F.collect_list(F.struct("_day", F.col(v).cast(element_type)))).alias(f"_m_{a}")
        for a, v in values.items()
    ]
    per = rows.groupBy(*keys, "_ms").agg(*aggs)
    days = F.sequence(F.lit(1), days_in_month("_ms"))
    return per.select(
        *keys,
        F.col("_ms").alias("month_start"),
        *[
            F.transform(days, _slot_reader(f"_m_{a}", fill, element_type)).alias(a)
            for a in values
        ],
    )


def _slot_reader(map_col: str, fill, element_type: str):
    return lambda k: F.coalesce(F.try_element_at(map_col, k), F.lit(fill).cast(element_type))


def sum_arrays_to_days(
    df: DataFrame, by: Sequence[str], array_col: str, month_col: str = "month_start"
) -> DataFrame:
    """Element-wise sums across rows, one dated row per array position.

    ``posexplode`` multiplies rows by the month length, but the sum is
    combined map-side, so only (groups x positions) rows are shuffled.
    """
    exploded = df.select(*by, month_col, F.posexplode(array_col).alias("_pos", "_v"))
    return exploded.groupBy(*by, month_col, "_pos").agg(F.sum("_v").alias("_sum")).select(
        *by,
        F.date_add(F.col(month_col), F.col("_pos")).alias("date"),
        F.col("_sum").cast("double").alias("value"),
    )


def sum_array_positions(
    df: DataFrame, by: Sequence[str], array_col: str, positions: Mapping[str, int]
) -> DataFrame:
    """Totals of chosen 0-based slots per group; missing or NULL slots add 0."""
    return df.groupBy(*by).agg(
        *[
            F.sum(F.coalesce(F.get(F.col(array_col), pos), F.lit(0))).cast("bigint").alias(name)
            for name, pos in positions.items()
        ]
    )


def array_length_profile(df: DataFrame, array_col: str) -> DataFrame:
    """Rows per array length."""
    return df.groupBy(F.array_size(array_col).alias("array_length")).agg(
        F.count(F.lit(1)).alias("row_count")
    )
