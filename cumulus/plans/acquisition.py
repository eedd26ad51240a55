"""How users arrive and whether they come back: touchpoints, channels,
weekly cohorts, the monthly report and growth by experiment setting."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.functions.dates import days_in_month, utc_date
from cumulus.operators.activity import between_days
from cumulus.operators.growth import ACTIVE_STATES
from cumulus.operators.reports import classify_patterns, running_totals
from cumulus.plans.web_activity import END, START, growth_snapshots, user_activity
from cumulus.plans.web_analytics import REFERRER_RULES, experiment_assignment
from cumulus.sources.changes import ChangeTable
from cumulus.sources.storage import new_run_dir, write_and_read
from cumulus.sources.tables import read_table

FIRST_COLUMNS = ["first_seen_at", "first_url", "first_referrer"]
LAST_COLUMNS = ["last_seen_at", "last_url", "last_host"]
# Page settings of the button-color experiment: what each cell gives, and the
# defaults for what it doesn't.
CELL_SETTINGS = {
    "green": {"button_color": "green"},
    "red": {"button_color": "red", "tasks": "even"},
    "orange": {"button_color": "orange", "tasks": "even"},
}
DEFAULT_SETTINGS = {"button_color": "blue", "tasks": "odd"}
#: Rows that a task sorts, on average at most.
TASK_ROWS = 1 << 19


def _deal_out(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """``rows``, at most ``count`` of them, dealt out by ``keys``.

    Texts can only be compared in sorted rows.  More rows make more tasks, not
    larger ones, so the memory for sorting doesn't grow with the table.
    """
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-count // TASK_ROWS))
    return rows.repartition(tasks, *keys)


def _logged_in_hits(spark: SparkSession, base: str, start: _dt.date, end: _dt.date) -> DataFrame:
    return between_days(read_table(spark, base, "web_events"), "event_time", start, end).where("user_id IS NOT NULL")


def _touchpoints(hits: DataFrame, count: int) -> DataFrame:
    """First and last of ``count`` hits per user and day; of simultaneous hits
    the smallest and largest by url, host and referrer, NULL first."""
    hit = F.struct("event_time", "url", "host", "referrer")
    hits = _deal_out(hits.withColumn("date", utc_date("event_time")), count, "user_id", "date")
    ends = hits.groupBy("user_id", "date").agg(F.min(hit).alias("a"), F.max(hit).alias("z"))
    fields = ["a.event_time", "a.url", "a.referrer", "z.event_time", "z.url", "z.host"]
    return ends.select("user_id", "date", *[F.col(f).alias(n) for f, n in zip(fields, FIRST_COLUMNS + LAST_COLUMNS)])


def user_touchpoints(spark: SparkSession, base: str, start: _dt.date = START, end: _dt.date = END) -> DataFrame:
    """How each user first arrived and where they were last seen, in one pass."""
    hits = _logged_in_hits(spark, base, start, end)
    count = hits.count()
    return _first_and_last(_touchpoints(hits, count), count)


def user_touchpoints_load(
    spark: SparkSession, base: str, start: _dt.date = START, end: _dt.date = END, target: str | None = None
) -> DataFrame:
    """The touchpoint table, upserted day by day.

    Each day adds one row for every user it saw; first and last touches are
    found when the table is read, so first touches never change, users without
    a hit are left untouched, and loading a day again changes nothing.
    ``target`` is an existing table to carry on from.
    """
    merge = lambda touches: _first_and_last(touches, touches.count())
    table = ChangeTable(target or f"{new_run_dir(spark, 'user_touchpoints_load')}/user_touchpoints", merge)
    hits = _logged_in_hits(spark, base, start, end)
    table.write(_touchpoints(hits, hits.count()), start, end)
    return table.read(spark)


def _first_and_last(touches: DataFrame, count: int) -> DataFrame:
    """One row per user from at most ``count`` touchpoints of several stretches of time."""
    ends = _deal_out(touches, count, "user_id").groupBy("user_id").agg(F.min(F.struct(*FIRST_COLUMNS)).alias("a"), F.max(F.struct(*LAST_COLUMNS)).alias("z"))
    return ends.select("user_id", "a.*", "z.*")


def acquisition_channel_trend(spark: SparkSession, base: str) -> DataFrame:
    """New users per referrer channel and day, with month, running and overall totals."""
    channel = F.coalesce(classify_patterns("first_referrer", REFERRER_RULES), F.lit("unknown"))
    users = user_touchpoints(spark, base).select(channel.alias("channel"), utc_date("first_seen_at").alias("date"))
    daily = users.groupBy("channel", "date").agg(F.count("*").alias("new_users"))
    totals = running_totals(daily, ["channel"], "date", "new_users")
    return totals.select("channel", "date", "new_users", "month_total", "running_total", "overall_total")


def weekly_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Share of each first-week cohort that comes back in every later week."""
    week = F.trunc("date", "week").alias("week")
    weeks = user_activity(spark, base, distinct=False).groupBy("user_id").agg(F.sort_array(F.collect_set(week)).alias("weeks"))
    weeks = weeks.select(F.col("weeks")[0].alias("cohort_week"), "weeks")
    since = lambda w: (F.datediff(w, "cohort_week") / 7).cast("int")
    last = F.trunc(F.lit(END), "week")
    offsets = F.sequence(F.lit(0), since(last))
    came = weeks.select("cohort_week", F.explode("weeks").alias("week")).groupBy("cohort_week", since(F.col("week")).alias("weeks_since_first"))
    cohorts = weeks.groupBy("cohort_week").agg(F.count("*").alias("cohort_users"))
    every = cohorts.withColumn("weeks_since_first", F.explode(offsets))
    found = every.join(came.agg(F.count("*").alias("active_users")), ["cohort_week", "weeks_since_first"], "left").fillna(0, ["active_users"])
    return found.select("cohort_week", "weeks_since_first", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention_rate"))


def monthly_growth_report(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Active, new, retained, resurrected and churned users per month, and how
    often users come; written to ``target`` (a new table by default)."""
    days = user_activity(spark, base, distinct=False).groupBy("user_id").agg(F.collect_set("date").alias("days"))
    months = F.array_distinct(F.transform("days", lambda d: F.trunc(d, "month")))
    users = days.select("days", months.alias("months"))
    calendar = F.sequence(F.trunc(F.lit(START), "month"), F.lit(END), F.expr("INTERVAL 1 MONTH"))
    at = F.col("month_start")
    rows = users.withColumn("month_start", F.explode(calendar)).select(
        at,
        F.array_contains("months", at).alias("now"),
        F.array_contains("months", F.add_months(at, -1)).alias("before"),
        F.exists("months", lambda m: m < at).alias("ever"),
        F.size(F.filter("days", lambda d: F.trunc(d, "month") == at)).alias("days"),
    )
    counts = rows.groupBy("month_start").agg(
        F.count_if("now").alias("active_users"),
        F.count_if(F.expr("now AND NOT ever")).alias("new_users"),
        F.count_if(F.expr("now AND before")).alias("retained_users"),
        F.count_if(F.expr("now AND ever AND NOT before")).alias("resurrected_users"),
        F.count_if(F.expr("before AND NOT now")).alias("churned_users"),
        F.sum("days").alias("days"),
    )
    every = spark.range(1).select(F.explode(calendar).alias("month_start")).join(counts, "month_start", "left").fillna(0)
    report = every.withColumn("avg_daily_active_users", F.col("days") / days_in_month("month_start")).drop("days")
    report = report.withColumn("stickiness", F.try_divide("avg_daily_active_users", "active_users"))
    return write_and_read(report, target or f"{new_run_dir(spark, 'monthly_growth_report')}/monthly_growth_report")


def assigned_settings(
    assignment: DataFrame, cells: Mapping[str, Mapping[str, str]] = CELL_SETTINGS, defaults: Mapping[str, str] = DEFAULT_SETTINGS
) -> DataFrame:
    """``assignment(user_id, cell)`` with a column per setting: what the user's
    cell gives, else the default."""
    resolved = {}
    for name, default in defaults.items():
        value = F.lit(default)
        for cell, given in cells.items():
            value = F.when(F.col("cell") == cell, given[name]).otherwise(value) if name in given else value
        resolved[name] = value
    return assignment.select("user_id", "cell", *[v.alias(k) for k, v in resolved.items()])


def experiment_daily_growth(
    spark: SparkSession,
    base: str,
    cells: Mapping[str, Mapping[str, str]] = CELL_SETTINGS,
    defaults: Mapping[str, str] = DEFAULT_SETTINGS,
) -> DataFrame:
    """Daily growth counts of the experiment's users by page setting.

    Every user's cell and settings are written as a table first.  Growth rows
    are counted per combination of settings before they are split by setting.
    """
    run = new_run_dir(spark, "experiment_daily_growth")
    users = write_and_read(assigned_settings(experiment_assignment(spark, base), cells, defaults), f"{run}/user_settings")
    state = F.col("daily_active_state")
    rows = growth_snapshots(spark, base).select("user_id", "date", "daily_active_state").join(users, "user_id")
    counts = {
        "num_users": F.count("*"),
        "new_users": F.count_if(state == "New"),
        "active_users": F.count_if(state.isin(*ACTIVE_STATES)),
        "churned_users": F.count_if(state == "Churned"),
    }
    combined = rows.groupBy("date", *defaults).agg(*[c.alias(n) for n, c in counts.items()])
    settings = F.explode(F.array(*[F.struct(F.lit(n).alias("setting"), F.col(n).alias("value")) for n in defaults]))
    return combined.withColumn("s", settings).groupBy("date", "s.setting", "s.value").agg(*[F.sum(n).alias(n) for n in counts])
