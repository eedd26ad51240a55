"""Cumulative players table, its type 2 history and season reports.

``player_seasons`` holds one row per (player_name, season).  The cumulative
table carries each player's season history from the first season in the table
(1996) through 2022; names compare exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulus.functions.tiers import SCORING_DEFAULT, SCORING_TIERS, tier
from cumulus.operators.cumulative import LATEST, cumulate_backfill, cumulate_step, history_ratio, unnest_history
from cumulus.operators.reports import leaders
from cumulus.operators.scd import scd2_backfill, scd2_step, state_changes
from cumulus.plans.periodic import load_periods, stage_by_period
from cumulus.sources.storage import new_run_dir, read_stored, write_and_read, write_partitions
from cumulus.sources.tables import read_table

FIRST_SEASON = 1996
LAST_SEASON = 2022
STATICS = {c: LATEST for c in ("height", "college", "country", "draft_year", "draft_round", "draft_number")}

SEASON_STRUCT = T.StructType(
    [
        T.StructField("season", T.IntegerType()),
        T.StructField("pts", T.FloatType()),
        T.StructField("ast", T.FloatType()),
        T.StructField("reb", T.FloatType()),
        T.StructField("weight", T.IntegerType()),
    ]
)
PLAYERS_SCHEMA = T.StructType(
    [T.StructField("player_name", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in STATICS]
    + [
        T.StructField("seasons", T.ArrayType(SEASON_STRUCT)),
        T.StructField("scoring_class", T.StringType()),
        T.StructField("years_since_last_active", T.IntegerType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("current_season", T.IntegerType()),
    ]
)
PLAYERS_SCD_COLUMNS = ["player_name", "scoring_class", "is_active", "start_season", "end_season", "current_season"]


def scoring_class(pts):
    return tier(pts, SCORING_TIERS, SCORING_DEFAULT)


def season_facts(spark: SparkSession, base: str, statics=STATICS) -> DataFrame:
    """One row per (player_name, season) with the season as a history item."""
    ps = read_table(spark, base, "player_seasons").where(
        F.col("season").between(FIRST_SEASON, LAST_SEASON)
    )
    item = F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SEASON_STRUCT.fields])
    return ps.select("player_name", "season", F.array(item).alias("items"), *statics, F.col("pts").alias("value"))


def _backfill(facts: DataFrame, end: int, as_of: int | None = None, statics=STATICS) -> DataFrame:
    out = cumulate_backfill(
        facts, "player_name", "season", end, "seasons", "items", statics, "value",
        scoring_class, "scoring_class", "current_season",
        since_col="years_since_last_active", as_of=as_of,
    )
    return out.select(*[c for c in PLAYERS_SCHEMA.fieldNames() if c in out.columns])


def players_snapshots(spark: SparkSession, base: str, end: int = LAST_SEASON, statics=STATICS) -> DataFrame:
    """Every players snapshot from 1996 through ``end``, lazily.

    Reports that do not read the static attributes pass ``statics={}``: the
    attributes travel inside the gathered history structs, where the
    optimizer cannot prune them from the scan.
    """
    return _backfill(season_facts(spark, base, statics), end, statics=statics)


def players_snapshot(spark: SparkSession, base: str, season: int, statics=STATICS) -> DataFrame:
    """The single players snapshot of ``season``."""
    return _backfill(season_facts(spark, base, statics), season, as_of=season, statics=statics)


def players_cumulative_backfill(spark: SparkSession, base: str) -> DataFrame:
    """All players snapshots in one pass, written partitioned by season."""
    run = new_run_dir(spark, "players_cumulative_backfill")
    return write_and_read(players_snapshots(spark, base), f"{run}/players", "current_season")


def players_cumulative_load(
    spark: SparkSession, base: str, first: int = FIRST_SEASON, last: int = LAST_SEASON, target: str | None = None
) -> DataFrame:
    """The players table loaded one season at a time.

    ``target`` names an existing table to load into; only the partitions of
    the seasons ``first`` to ``last`` are replaced.
    """
    run = new_run_dir(spark, "players_cumulative_load")
    facts = season_facts(spark, base).where(F.col("season").between(first, last))
    facts = stage_by_period(facts, f"{run}/seasons", "season")

    def build(prev: DataFrame, season: int) -> DataFrame:
        return cumulate_step(
            prev, facts.where(F.col("season") == season), "player_name", "current_season", season,
            "seasons", "items", STATICS, "value", scoring_class, "scoring_class",
            since_col="years_since_last_active",
        )

    return load_periods(
        spark, target or f"{run}/players", PLAYERS_SCHEMA, "current_season", range(first, last + 1), lambda s: s - 1, build
    )


def players_unnest_seasons(spark: SparkSession, base: str) -> DataFrame:
    """The last snapshot's season histories as one row per player and season."""
    return unnest_history(players_snapshot(spark, base, LAST_SEASON, statics={}), ["player_name"], "seasons")


def players_improvement_ratio(spark: SparkSession, base: str) -> DataFrame:
    """Latest-season points over first-season points per player."""
    snap = players_snapshot(spark, base, LAST_SEASON, statics={})
    return snap.select("player_name", history_ratio(snap, "seasons", "pts").alias("ratio_most_recent_to_first"))


def _players_history(snapshots: DataFrame, as_of: int) -> DataFrame:
    return scd2_backfill(
        snapshots, ["player_name"], "current_season", ["scoring_class", "is_active"], "start_season", "end_season"
    ).withColumn("current_season", F.lit(as_of)).select(*PLAYERS_SCD_COLUMNS)


def players_scd_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Type 2 history of scoring_class and is_active as of 2021."""
    run = new_run_dir(spark, "players_scd_backfill")
    hist = _players_history(players_snapshots(spark, base, LAST_SEASON - 1, statics={}), LAST_SEASON - 1)
    return write_and_read(hist, f"{run}/players_scd", "current_season")


def players_scd_incremental(spark: SparkSession, base: str) -> DataFrame:
    """Advance the 2021 history to 2022 with the 2022 snapshot only."""
    run = new_run_dir(spark, "players_scd_incremental")
    target = f"{run}/players_scd"
    prior = write_and_read(
        _players_history(players_snapshots(spark, base, LAST_SEASON - 1, statics={}), LAST_SEASON - 1),
        target,
        "current_season",
    )
    snap = players_snapshot(spark, base, LAST_SEASON, statics={})
    advanced = scd2_step(
        prior, snap, ["player_name"], ["scoring_class", "is_active"], "start_season", "end_season", LAST_SEASON
    ).withColumn("current_season", F.lit(LAST_SEASON)).select(*PLAYERS_SCD_COLUMNS)
    write_partitions(advanced, target, "current_season")
    stored = read_stored(spark, target, prior.schema)
    return stored.where(F.col("current_season") == LAST_SEASON)


def players_state_changes(spark: SparkSession, base: str) -> DataFrame:
    """League status of every player in every season since their first."""
    snap = players_snapshots(spark, base, statics={})
    played = F.transform("seasons", lambda s: s["season"])
    cur = F.col("current_season")
    return snap.select(
        "player_name",
        cur.alias("season"),
        state_changes(
            F.col("is_active"),
            F.array_contains(played, cur - 1),
            F.element_at(played, 1) == cur,
        ).alias("player_state"),
    )


def players_scoring_class_scd(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Runs of equal scoring_class per player, overwriting the history table
    ``target`` (a new one by default)."""
    runs = scd2_backfill(
        players_snapshots(spark, base, statics={}), ["player_name"], "current_season", ["scoring_class"], "start_date", "end_date"
    ).select(
        "player_name", "scoring_class", F.col("start_date").cast("bigint"), F.col("end_date").cast("bigint")
    )
    target = target or f"{new_run_dir(spark, 'players_scoring_class_scd')}/players_scoring_class_scd"
    return write_and_read(runs, target)


def season_stat_leaders(spark: SparkSession, base: str) -> DataFrame:
    """The ten leading players of every season in points, rebounds and assists;
    players level with the tenth are listed too."""
    seasons = read_table(spark, base, "player_seasons")
    stats = F.array(*[F.struct(F.lit(c).alias("statistic"), F.col(c).alias("value")) for c in ("pts", "reb", "ast")])
    values = seasons.select("season", "player_name", F.explode(stats).alias("s")).select("season", "s.statistic", "player_name", "s.value")
    found = leaders(values.where(~F.isnan("value")), "value", 10, by=["season", "statistic"], place="place")
    return found.select("season", "statistic", "player_name", "place", "value")
