"""Product analytics over the event log: enrichment, device rollups,
funnels, dashboards, referrer trends and the button-color experiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.functions.dates import utc_date
from cumulus.operators.enrich import join_dimension
from cumulus.operators.experiments import assign_cell, experiment_readout as _readout
from cumulus.operators.reports import classify_patterns, funnel, grouping_report, rolling_metrics
from cumulus.sources.storage import new_run_dir, write_and_read
from cumulus.sources.tables import read_table

# The signup goal page of the funnel.
SIGNUP_GOAL_URL = "/api/v1/user"
FUNNEL_MIN_HITS = 100
# Referrer channels: the first rule whose text occurs in the referrer wins.
REFERRER_RULES = [
    (["workfolk"], "Workfolk"),
    (["chrp"], "Chirp"),
    (["findwell"], "Findwell"),
    (["wkfk"], "Workfolk"),
    (["bramblecourse", "tallowfen"], "On Site"),
]
ROLLING_MIN_TOTAL = 500
# The button-color experiment: salt, cells with their shares, control cell,
# and the conversion page.
EXPERIMENT = "button_color_v3"
EXPERIMENT_CELLS = [("blue", 0.25), ("green", 0.25), ("red", 0.25), ("orange", 0.25)]
CONTROL_CELL = "blue"
CONVERSION_URL = "/signup"
DASHBOARD_LEVELS = {
    "os_type__device_type__browser": ["os_type", "device_type", "browser_type"],
    "browser_type": ["browser_type"],
    "device_type": ["device_type"],
    "os_type": ["os_type"],
}
OVERALL = "(overall)"
UNKNOWN = "unknown"


def _events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "web_events")


def _devices(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "devices").select("device_id", "browser_type", "device_type", "os_type")


def web_events_device_enrich(spark: SparkSession, base: str) -> DataFrame:
    """Logged-in hits paired with every device row of their device_id."""
    hits = _events(spark, base).where(F.col("user_id").isNotNull() & F.col("device_id").isNotNull())
    out = join_dimension(hits, _devices(spark, base), "device_id")
    return out.select("user_id", "device_id", "url", "referrer", "host", "event_time",
                      "browser_type", "device_type", "os_type")


def _user_device_hits(events: DataFrame) -> DataFrame:
    hits = events.where(F.col("user_id").isNotNull() & F.col("device_id").isNotNull())
    per_host = hits.groupBy("user_id", "device_id", "host").agg(F.count(F.lit(1)).alias("_n"))
    return per_host.groupBy("user_id", "device_id").agg(
        F.sum("_n").alias("num_hits"), F.sort_array(F.collect_list("host")).alias("hosts")
    )


def user_device_hits(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Hits and distinct hosts per (user, device), written for reuse (to
    ``target`` if given).

    Rows are first reduced per (user, device, host), so a crawler with a large
    share of hits contributes one row per host to the list.
    """
    target = target or f"{new_run_dir(spark, 'user_device_hits')}/user_device_hits"
    return write_and_read(_user_device_hits(_events(spark, base)), target)


def _lists(pairs: DataFrame, by: str, other: str, max_name: str, list_name: str) -> DataFrame:
    return pairs.groupBy(by).agg(
        F.sum("num_hits").alias("total_hits"),
        F.max("num_hits").alias(max_name),
        F.sort_array(F.collect_list(other)).alias(list_name),
    )


def user_device_lists(spark: SparkSession, base: str, pairs: DataFrame | None = None) -> DataFrame:
    """Per user: total and largest per-device hits and the devices used.

    Reads ``pairs``, a stored result of :func:`user_device_hits`, which is
    written first by default; pass the same one to both lists to share it.
    """
    return _lists(pairs or user_device_hits(spark, base), "user_id", "device_id", "max_device_hits", "device_ids")


def device_user_lists(spark: SparkSession, base: str, pairs: DataFrame | None = None) -> DataFrame:
    """Per device: total and largest per-user hits and its users, from the same
    kind of table as :func:`user_device_lists`."""
    return _lists(pairs or user_device_hits(spark, base), "device_id", "user_id", "max_user_hits", "user_ids")


def signup_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Per page, the share of hits followed later that day by a signup hit."""
    return funnel(_events(spark, base), "user_id", "event_time", "url", SIGNUP_GOAL_URL, FUNNEL_MIN_HITS)


def device_hits_dashboard(spark: SparkSession, base: str) -> DataFrame:
    """Hits by browser, device and OS together and each alone, written."""
    hits = _events(spark, base).groupBy("device_id").agg(F.count("*").alias("hits"))
    dev = _devices(spark, base).select(
        "device_id", *[F.coalesce(c, F.lit(UNKNOWN)).alias(c) for c in ("browser_type", "device_type", "os_type")]
    )
    paired = join_dimension(hits, dev, "device_id")
    rep = grouping_report(
        paired, DASHBOARD_LEVELS, ["os_type", "device_type", "browser_type"],
        [F.sum("hits").alias("number_of_hits")],
    )
    out = rep.select(
        "aggregation_level",
        *[F.coalesce(F.col(c), F.lit(OVERALL)).alias(c) for c in ("os_type", "device_type", "browser_type")],
        "number_of_hits",
    )
    run = new_run_dir(spark, "device_hits_dashboard")
    return write_and_read(out, f"{run}/device_hits_dashboard")


def referrer_rolling_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Daily hits per referrer channel and page with rolling weekly sums."""
    ev = _events(spark, base).where(F.col("referrer").isNotNull())
    daily = ev.groupBy(
        classify_patterns("referrer", REFERRER_RULES).alias("referrer"), "url", utc_date("event_time").alias("event_date")
    ).agg(F.count(F.lit(1)).alias("num_hits"))
    out = rolling_metrics(daily, ["referrer", "url"], "event_date", "num_hits")
    return out.where(F.col("_total") > ROLLING_MIN_TOTAL).drop("_total")


def experiment_assignment(spark: SparkSession, base: str) -> DataFrame:
    """A stable button-color cell for every logged-in user."""
    users = _events(spark, base).where(F.col("user_id").isNotNull()).select("user_id").distinct()
    bucket, cell = assign_cell("user_id", EXPERIMENT, EXPERIMENT_CELLS)
    return users.select("user_id", F.lit(EXPERIMENT).alias("experiment"), bucket.alias("bucket"), cell.alias("cell"))


def experiment_readout(spark: SparkSession, base: str) -> DataFrame:
    """Signup conversion and hits per user by cell, against control.

    The cell is a pure function of the user id, so it is computed on the
    per-user rows directly; no join to the assignment table is needed.
    """
    per_user = _events(spark, base).where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("hits"),
        F.max(F.coalesce(F.col("url") == CONVERSION_URL, F.lit(False))).alias("converted"),
    )
    _, cell = assign_cell("user_id", EXPERIMENT, EXPERIMENT_CELLS)
    return _readout(per_user.withColumn("cell", cell), "cell", "converted", "hits", CONTROL_CELL)
