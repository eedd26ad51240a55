"""Web activity tables from the event log.

The event log (``web_events``) is loaded for 2023-01-01 through 2023-03-31.
Incremental loads build one partition per day from the previous day's
partition and that day's hits; one-pass backfills compute the same rows
without the loop; reports read either.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulus.functions.dates import utc_date
from cumulus.operators.activity import active_days, after_each, between_days, daily_counts, daily_levels
from cumulus.operators.datelists import (
    activity_metrics,
    datelist_map_step,
    datelist_snapshot,
    datelist_step,
    datelist_to_bits,
)
from cumulus.operators.enrich import join_dimension
from cumulus.operators.growth import (
    GROWTH_COLUMNS,
    growth_backfill,
    growth_step,
    retention_curve as _retention_curve,
    state_counts,
)
from cumulus.operators.monthly import (
    array_length_profile as _array_length_profile,
    hit_array_snapshots,
    hit_array_step,
    month_arrays,
    set_day_slots,
    sum_array_positions,
    sum_arrays_to_days,
)
from cumulus.plans.periodic import day_range, load_periods, stage_by_period, stored_periods
from cumulus.sources.storage import empty, new_run_dir, read_partition, read_stored, write_and_read, write_partitions
from cumulus.sources.tables import read_table

# Load window of the event log.
START = _dt.date(2023, 1, 1)
END = _dt.date(2023, 3, 31)
ONE_DAY = _dt.timedelta(days=1)
# Snapshot dates read by the first-days report: the last day of each month.
MONTH_END_SNAPSHOTS = (_dt.date(2023, 1, 31), _dt.date(2023, 2, 28), _dt.date(2023, 3, 31))
SITE_HITS = "site_hits"


def _events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "web_events")


def _prev_day(d: _dt.date) -> _dt.date:
    return d - ONE_DAY


def _prev_day_in_month(d: _dt.date) -> _dt.date | None:
    return None if d.day == 1 else d - ONE_DAY


def user_activity(
    spark: SparkSession, base: str, start: _dt.date = START, end: _dt.date = END, distinct: bool = True
) -> DataFrame:
    """(user_id, date) with a hit, distinct unless asked otherwise; NULL users ignored."""
    return active_days(_events(spark, base), ["user_id"], "event_time", start, end, distinct=distinct)


def browser_activity(spark: SparkSession, base: str, start: _dt.date = START, end: _dt.date = END) -> DataFrame:
    """Distinct (user_id, browser_type, date): each hit takes the browser of
    every devices row with its device_id; a NULL browser is 'unknown'."""
    days = active_days(_events(spark, base), ["user_id", "device_id"], "event_time", start, end)
    dev = read_table(spark, base, "devices").select(
        "device_id", F.coalesce("browser_type", F.lit("unknown")).alias("browser_type")
    ).distinct()
    return join_dimension(days, dev, "device_id").select("user_id", "browser_type", "date").distinct()


# ---------------------------------------------------------------- growth

GROWTH_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("first_active_date", T.DateType()),
        T.StructField("last_active_date", T.DateType()),
        T.StructField("daily_active_state", T.StringType()),
        T.StructField("weekly_active_state", T.StringType()),
        T.StructField("dates_active", T.ArrayType(T.DateType())),
        T.StructField("date", T.DateType()),
    ]
)


def growth_snapshots(spark: SparkSession, base: str, start: _dt.date = START, end: _dt.date = END) -> DataFrame:
    """All daily growth-accounting rows, lazily, in one pass."""
    return growth_backfill(user_activity(spark, base, start, end, distinct=False), "user_id", end).select("user_id", *GROWTH_COLUMNS)


def users_growth_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Every daily growth-accounting snapshot, written partitioned by date."""
    run = new_run_dir(spark, "users_growth_backfill")
    return write_and_read(growth_snapshots(spark, base), f"{run}/users_growth_accounting", "date")


def users_growth_accounting_load(
    spark: SparkSession,
    base: str,
    start: _dt.date = START,
    end: _dt.date = END,
    target: str | None = None,
) -> DataFrame:
    """The growth-accounting table loaded one day at a time.

    ``target`` names an existing table to load into (a new one by default);
    rerunning its days reads the stored day before ``start`` and replaces only
    the days it loads.
    """
    run = new_run_dir(spark, "users_growth_accounting_load")
    staged = stage_by_period(user_activity(spark, base, start, end), f"{run}/active_users")
    return load_periods(
        spark,
        target or f"{run}/users_growth_accounting",
        GROWTH_SCHEMA,
        "date",
        day_range(start, end),
        _prev_day,
        lambda prev, d: growth_step(prev, staged.where(F.col("date") == F.lit(d)), "user_id", d),
    )


def daily_growth_state_counts(spark: SparkSession, base: str) -> DataFrame:
    """Users per day in each daily lifecycle state."""
    return state_counts(user_activity(spark, base, distinct=False), "user_id", END)


def weekly_growth_state_counts(spark: SparkSession, base: str) -> DataFrame:
    """Users per day in each weekly lifecycle state."""
    return state_counts(user_activity(spark, base, distinct=False), "user_id", END, weekly=True)


def retention_curve(spark: SparkSession, base: str) -> DataFrame:
    """Share of active growth rows by days since first activity."""
    return _retention_curve(growth_snapshots(spark, base))


# ------------------------------------------------------------ date lists

def _datelist_schema(keys: list[tuple[str, T.DataType]], list_col: str = "dates_active") -> T.StructType:
    return T.StructType(
        [T.StructField(k, t) for k, t in keys]
        + [T.StructField(list_col, T.ArrayType(T.DateType())), T.StructField("date", T.DateType())]
    )


def _datelist_load(spark, activity: DataFrame, job: str, keys, list_col: str = "dates_active",
                   start: _dt.date = START, end: _dt.date = END, target: str | None = None) -> DataFrame:
    run = new_run_dir(spark, job)
    staged = stage_by_period(activity, f"{run}/activity")
    names = [k for k, _ in keys]
    return load_periods(
        spark,
        target or f"{run}/{job}",
        _datelist_schema(keys, list_col),
        "date",
        day_range(start, end),
        _prev_day,
        lambda prev, d: datelist_step(prev, staged.where(F.col("date") == F.lit(d)), names, d, list_col),
    )


def users_cumulated_load(
    spark: SparkSession, base: str, start: _dt.date = START, end: _dt.date = END,
    target: str | None = None,
) -> DataFrame:
    """Daily users_cumulated: each user's active dates so far.

    ``target`` names an existing table to load into.
    """
    return _datelist_load(
        spark, user_activity(spark, base, start, end), "users_cumulated", [("user_id", T.LongType())],
        start=start, end=end, target=target,
    )


def host_activity(spark: SparkSession, base: str, start: _dt.date = START, end: _dt.date = END) -> DataFrame:
    """Distinct (host, date) with a hit, whoever the user."""
    return active_days(_events(spark, base), ["host"], "event_time", start, end)


def hosts_cumulated_load(
    spark: SparkSession, base: str, start: _dt.date = START, end: _dt.date = END,
    target: str | None = None,
) -> DataFrame:
    """Daily hosts_cumulated: each host's active dates so far."""
    return _datelist_load(
        spark, host_activity(spark, base, start, end), "hosts_cumulated", [("host", T.StringType())],
        "host_activity_datelist", start, end, target,
    )


def user_browser_cumulated_load(
    spark: SparkSession, base: str, start: _dt.date = START, end: _dt.date = END,
    target: str | None = None,
) -> DataFrame:
    """Daily user_devices_cumulated: active dates per user and browser type."""
    return _datelist_load(
        spark,
        browser_activity(spark, base, start, end),
        "user_devices_cumulated",
        [("user_id", T.LongType()), ("browser_type", T.StringType())],
        start=start,
        end=end,
        target=target,
    )


DEVICE_MAP_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("device_activity_datelist", T.MapType(T.StringType(), T.ArrayType(T.DateType()))),
        T.StructField("datelist_int", T.MapType(T.StringType(), T.LongType())),
        T.StructField("date", T.DateType()),
    ]
)


def user_devices_map_load(
    spark: SparkSession, base: str, start: _dt.date = START, end: _dt.date = END,
    target: str | None = None,
) -> DataFrame:
    """One row per user and day with maps from browser type to the user's active
    dates so far and to their 32-day bitmap.

    ``target`` names an existing table to load into.
    """
    run = new_run_dir(spark, "user_devices_map_load")
    staged = stage_by_period(browser_activity(spark, base, start, end), f"{run}/activity")
    maps = ("device_activity_datelist", "datelist_int")
    return load_periods(
        spark, target or f"{run}/user_devices_map", DEVICE_MAP_SCHEMA, "date", day_range(start, end), _prev_day,
        lambda prev, d: datelist_map_step(prev, staged.where(F.col("date") == F.lit(d)), "user_id", "browser_type", d, *maps),
    )


def user_datelist_int(spark: SparkSession, base: str) -> DataFrame:
    """32-day activity bitmap per user as of the last loaded day."""
    snap = datelist_snapshot(user_activity(spark, base, distinct=False), ["user_id"], END)
    return datelist_to_bits(snap, "dates_active", END).select("user_id", "datelist_int", "date")


def user_browser_datelist_int(spark: SparkSession, base: str) -> DataFrame:
    """32-day activity bitmap per user and browser type as of the last loaded day."""
    snap = datelist_snapshot(browser_activity(spark, base), ["user_id", "browser_type"], END)
    return datelist_to_bits(snap, "dates_active", END).select("user_id", "browser_type", "datelist_int", "date")


def host_datelist_int(spark: SparkSession, base: str) -> DataFrame:
    """32-day activity bitmap per host as of the last loaded day."""
    snap = datelist_snapshot(host_activity(spark, base), ["host"], END, "host_activity_datelist")
    return datelist_to_bits(snap, "host_activity_datelist", END).select("host", "datelist_int", "date")


def host_activity_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Monthly, weekly, previous-week and daily activity per host."""
    return activity_metrics(host_datelist_int(spark, base).drop("date"))


def user_activity_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Monthly, weekly, previous-week and daily activity from the bitmap."""
    return activity_metrics(user_datelist_int(spark, base).drop("date"))


def user_browser_activity_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Monthly, weekly, previous-week and daily activity per user and browser."""
    return activity_metrics(user_browser_datelist_int(spark, base).drop("date"))


# ------------------------------------------------------- monthly arrays

def user_daily_hits(spark: SparkSession, base: str, start: _dt.date = START, end: _dt.date = END) -> DataFrame:
    """Hits per (user_id, date), repeated rows counted; NULL users ignored."""
    ev = _events(spark, base).where(F.col("user_id").isNotNull())
    return daily_counts(ev, ["user_id"], "event_time", start, end)


HIT_ARRAY_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("hit_array", T.ArrayType(T.LongType())),
        T.StructField("month_start", T.DateType()),
        T.StructField("first_found_date", T.DateType()),
        T.StructField("date_partition", T.DateType()),
    ]
)


def monthly_user_site_hits_load(
    spark: SparkSession, base: str, start: _dt.date = START, end: _dt.date = END,
    target: str | None = None,
) -> DataFrame:
    """Daily snapshots of each user's month-to-date hit array.

    ``start`` must be the first day of a month, or follow a day stored in
    ``target``.
    """
    run = new_run_dir(spark, "monthly_user_site_hits_load")
    staged = stage_by_period(user_daily_hits(spark, base, start, end), f"{run}/daily_hits")
    return load_periods(
        spark,
        target or f"{run}/monthly_user_site_hits",
        HIT_ARRAY_SCHEMA,
        "date_partition",
        day_range(start, end),
        _prev_day_in_month,
        lambda prev, d: hit_array_step(prev, staged.where(F.col("date") == F.lit(d)), "user_id", d),
        since=lambda d: d.replace(day=1),
    )


def monthly_hits_first_days(spark: SparkSession, base: str) -> DataFrame:
    """First three days' hits of each month, from month-end snapshots."""
    snaps = hit_array_snapshots(user_daily_hits(spark, base), "user_id", MONTH_END_SNAPSHOTS)
    return sum_array_positions(
        snaps,
        ["date_partition", "month_start"],
        "hit_array",
        {"num_hits_first_day": 0, "num_hits_second_day": 1, "num_hits_third_day": 2},
    )


ARRAY_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("month_start", T.DateType()),
        T.StructField("metric_name", T.StringType()),
        T.StructField("metric_array", T.ArrayType(T.FloatType())),
    ]
)


def _upsert_month_load(spark, job: str, staged: DataFrame, schema: T.StructType, keys, arrays, element_type,
                       start: _dt.date = START, end: _dt.date = END, target: str | None = None):
    """Daily upsert into a table partitioned by month_start.

    Each day's new month partition is first written to a staging folder, then
    copied over the stored partition, so the stored table is never read and
    replaced by the same job.
    """
    run = new_run_dir(spark, job)
    target, staging = target or f"{run}/{job}", f"{run}/staging"
    write_partitions(spark.createDataFrame([], schema), target, "month_start")
    for d in day_range(start, end):
        month = d.replace(day=1)
        current = read_partition(spark, target, schema, "month_start", month)
        if current is None:
            if d == start > month and any(m < month for m in stored_periods(spark, target, schema, "month_start")):
                raise ValueError(f"{target} holds earlier months but not {month}; load that month from its first day")
            current = empty(spark, schema)
        today = staged.where(F.col("date") == F.lit(d))
        new = set_day_slots(current, today, keys, d, arrays, element_type).select(*schema.fieldNames())
        new.write.mode("overwrite").parquet(staging)
        write_partitions(read_stored(spark, staging, schema), target, "month_start")
    return read_stored(spark, target, schema)


def array_metrics_load(
    spark: SparkSession, base: str, start: _dt.date = START, end: _dt.date = END, target: str | None = None
) -> DataFrame:
    """Monthly array_metrics of daily site hits, upserted day by day (into
    ``target`` when given, where a rerun day changes nothing)."""
    run = new_run_dir(spark, "array_metrics_input")
    staged = stage_by_period(
        user_daily_hits(spark, base, start, end).withColumn("metric_name", F.lit(SITE_HITS)), f"{run}/daily_hits"
    )
    return _upsert_month_load(
        spark, "array_metrics", staged, ARRAY_METRICS_SCHEMA, ["user_id", "metric_name"],
        {"metric_array": "num_hits"}, "float", start, end, target,
    )


def array_metrics_final(spark: SparkSession, base: str, start: _dt.date = START, end: _dt.date = END) -> DataFrame:
    """The fully loaded array_metrics rows, computed in one pass."""
    daily = user_daily_hits(spark, base, start, end).withColumn("metric_name", F.lit(SITE_HITS))
    return month_arrays(daily, ["user_id", "metric_name"], {"metric_array": "num_hits"}, "float").select(
        *ARRAY_METRICS_SCHEMA.fieldNames()
    )


def array_metrics_daily_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Daily totals across users from the monthly metric arrays."""
    return sum_arrays_to_days(array_metrics_final(spark, base), ["metric_name"], "metric_array")


def array_length_profile(spark: SparkSession, base: str) -> DataFrame:
    """array_metrics rows by array length."""
    return _array_length_profile(array_metrics_final(spark, base), "metric_array")


HOST_REDUCED_SCHEMA = T.StructType(
    [
        T.StructField("host", T.StringType()),
        T.StructField("month_start", T.DateType()),
        T.StructField("hit_array", T.ArrayType(T.LongType())),
        T.StructField("unique_visitors", T.ArrayType(T.LongType())),
    ]
)


def host_daily_stats(spark: SparkSession, base: str, start: _dt.date = START, end: _dt.date = END) -> DataFrame:
    """Hits (all rows) and distinct non-NULL users per (host, date)."""
    return daily_counts(
        _events(spark, base),
        ["host"],
        "event_time",
        start,
        end,
        {"num_hits": F.count(F.lit(1)), "num_visitors": F.count_distinct("user_id")},
    )


def host_activity_reduced_load(
    spark: SparkSession, base: str, start: _dt.date = START, end: _dt.date = END, target: str | None = None
) -> DataFrame:
    """Monthly reduced fact per host with daily hits and unique visitors."""
    run = new_run_dir(spark, "host_activity_input")
    staged = stage_by_period(host_daily_stats(spark, base, start, end), f"{run}/host_daily")
    return _upsert_month_load(
        spark, "host_activity_reduced", staged, HOST_REDUCED_SCHEMA, ["host"],
        {"hit_array": "num_hits", "unique_visitors": "num_visitors"}, "bigint", start, end, target,
    )


# Days over which a visitor counts once, the last one included.
VISITOR_WINDOWS = {"daily_visitors": 1, "weekly_visitors": 7, "monthly_visitors": 32}


def host_rolling_visitors(
    spark: SparkSession, base: str, start: _dt.date = START, end: _dt.date = END, target: str | None = None
) -> DataFrame:
    """Unique visitors per host in the day, week and month up to every date.

    Each day's visitors are stored per host (in ``target``, a new table by
    default), where a rerun day replaces only its own; all counts come from that
    table.  Daily counts can't be added up, so a visit counts from its day until
    the window has passed or the visitor's next visit takes over.
    """
    target = target or f"{new_run_dir(spark, 'host_rolling_visitors')}/host_visitors"
    events = between_days(_events(spark, base), "event_time", start, end)
    visits = events.select("host", "user_id", utc_date("event_time").alias("date")).distinct()
    stored = stage_by_period(visits, target)
    return rolling_visitors(stored.where(F.col("date") <= F.lit(end)), end)


def rolling_visitors(visits: DataFrame, end: _dt.date, windows: Mapping[str, int] = VISITOR_WINDOWS) -> DataFrame:
    """``(host, date, ...)`` with the distinct visitors in each window, from
    distinct ``visits(host, user_id, date)``; null users only show that a host
    had hits."""
    known = visits.where("user_id IS NOT NULL").groupBy("host", "user_id").agg(F.sort_array(F.collect_list("date")).alias("days"))

    def changes(day, after, gap):
        step = lambda at, name, n: F.struct(at.alias("date"), *[F.lit(n if m == name else 0).alias(m) for m in windows])
        return F.array(*[s for name, days in windows.items() for s in (step(day, name, 1), step(F.least(F.date_add(day, days), after), name, -1))])

    each = known.select("host", F.explode(F.flatten(after_each(F.col("days"), end, changes))).alias("c")).select("host", "c.*")
    hosts = visits.groupBy("host").agg(F.min("date").alias("date")).select("*", *[F.lit(0).alias(m) for m in windows])
    return daily_levels(each.unionByName(hosts), ["host"], list(windows), end)
