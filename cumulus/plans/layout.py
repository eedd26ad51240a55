"""Event-log table layout and stored-file statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cumulus.functions.dates import utc_date
from cumulus.operators.layout import file_stats
from cumulus.operators.layout import write_clustered
from cumulus.sources.storage import new_run_dir
from cumulus.sources.tables import read_table

# The project's own input tables, as stored.
STORED_TABLES = (
    "web_events", "devices", "hit_log", "ip_ranges", "player_seasons", "games", "game_details",
    "teams", "actor_films", "matches", "match_details", "medals_matches_players",
)


def web_events_layout_write(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """The event log partitioned by UTC event date, sorted by host in files.

    Dates already in ``target`` are replaced; without one a new table is made.
    """
    events = read_table(spark, base, "web_events").withColumn("event_date", utc_date("event_time"))
    target = target or f"{new_run_dir(spark, 'web_events_layout')}/web_events"
    return write_clustered(events, target, "event_date", ["host"])


def table_file_stats(spark: SparkSession, base: str) -> DataFrame:
    """Data files and bytes per stored input table."""
    return file_stats({name: read_table(spark, base, name) for name in STORED_TABLES})
