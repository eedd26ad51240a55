"""Basketball box scores: the game-details fact table and its reports.

``game_details`` has one row per player per game but is loaded with repeats;
``games`` has one row per game, with identical repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.functions.text import parse_minutes
from cumulus.operators.facts import check_contract, contains_flag, deduplicate, find_duplicates, flag_rates
from cumulus.operators.reports import grouping_report, leaders
from cumulus.operators.sequences import best_stretch, longest_streak
from cumulus.sources.storage import materialize, new_run_dir, write_and_read
from cumulus.sources.tables import read_table

BOX_KEY = ["game_id", "team_id", "player_id"]
# Box-score stats copied into the fact table as rounded integers, with their fact names.
FACT_MEASURES = [
    ("fgm", "m_fgm"), ("fga", "m_fga"), ("fg3m", "m_fg3m"), ("fg3a", "m_fg3a"), ("ftm", "m_ftm"),
    ("fta", "m_fta"), ("oreb", "m_oreb"), ("dreb", "m_dreb"), ("reb", "m_reb"), ("ast", "m_ast"),
    ("stl", "m_stl"), ("blk", "m_blk"), ("to", "m_turnovers"), ("pf", "m_pf"), ("pts", "m_pts"),
    ("plus_minus", "m_plus_minus"),
]
# Allowed game status texts.
GAME_STATUSES = ("Final", "Final/OT", "PPD")


def games_once(spark: SparkSession, base: str) -> DataFrame:
    """One row per game (repeated game rows are identical)."""
    return deduplicate(read_table(spark, base, "games"), ["game_id"])


def box_scores(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "game_details")


def game_details_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Box-score keys loaded more than once, with their row counts."""
    return find_duplicates(box_scores(spark, base), BOX_KEY)


def game_details_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Box scores reduced to one whole row per (game, team, player), written."""
    run = new_run_dir(spark, "game_details_dedup")
    return write_and_read(deduplicate(box_scores(spark, base), BOX_KEY), f"{run}/game_details")


def build_game_fact(details: DataFrame, games: DataFrame) -> DataFrame:
    """One fact row per (game, team, player) with dim_ and m_ columns."""
    g = games.select("game_id", "game_date_est", "season", "home_team_id")
    d = deduplicate(details, BOX_KEY).join(g, "game_id")
    return d.select(
        F.col("game_id").alias("dim_game_id"),
        F.col("game_date_est").alias("dim_game_date"),
        F.col("season").alias("dim_season"),
        F.col("team_id").alias("dim_team_id"),
        F.col("player_id").alias("dim_player_id"),
        F.col("player_name").alias("dim_player_name"),
        F.col("start_position").alias("dim_start_position"),
        F.coalesce(F.col("team_id") == F.col("home_team_id"), F.lit(False)).alias("dim_is_playing_at_home"),
        contains_flag("comment", "DNP").alias("dim_did_not_play"),
        contains_flag("comment", "DND").alias("dim_did_not_dress"),
        contains_flag("comment", "NWT").alias("dim_not_with_team"),
        parse_minutes("min").alias("m_minutes"),
        *[F.round(F.col(src), 0).cast("int").alias(dst) for src, dst in FACT_MEASURES],
    )


def fct_game_details_load(spark: SparkSession, base: str) -> DataFrame:
    """The box-score fact table, written."""
    run = new_run_dir(spark, "fct_game_details")
    fact = build_game_fact(box_scores(spark, base), games_once(spark, base))
    return write_and_read(fact, f"{run}/fct_game_details")


def not_with_team_rate(spark: SparkSession, base: str) -> DataFrame:
    """Games, points and not-with-team share per player name and home flag."""
    fact = build_game_fact(box_scores(spark, base), games_once(spark, base))
    return flag_rates(
        fact, ["dim_player_name", "dim_is_playing_at_home"], "dim_not_with_team", "m_pts",
        {"rows": "num_games", "total": "total_points", "flagged": "bailed_num", "share": "bail_pct"},
    )


def games_contract_check(spark: SparkSession, base: str) -> DataFrame:
    """Key, not-null, domain and consistency violations of the games table."""
    return check_contract(
        read_table(spark, base, "games"),
        key="game_id",
        not_null=["game_id", "game_date_est", "season", "home_team_id", "visitor_team_id"],
        domains={"game_status_text": (GAME_STATUSES, True), "home_team_wins": ((0, 1), False)},
        consistency={"team_id_home": F.col("team_id_home") == F.col("home_team_id")},
    )


def _won(team: str = "team_id") -> F.Column:
    home_win = (F.col(team) == F.col("home_team_id")) & (F.col("home_team_wins") == 1)
    away_win = (F.col(team) == F.col("visitor_team_id")) & (F.col("home_team_wins") == 0)
    return F.coalesce(home_win | away_win, F.lit(False))


GROUPING_LEVELS = {
    "player__team": ["player_id", "team_id"],
    "player__season": ["player_id", "season"],
    "team": ["team_id"],
}


def game_details_grouping_sets(spark: SparkSession, base: str) -> DataFrame:
    """Points by (player, team) and (player, season), games won by team."""
    g = games_once(spark, base).select("game_id", "season", "home_team_id", "visitor_team_id", "home_team_wins")
    d = deduplicate(box_scores(spark, base), BOX_KEY).join(g, "game_id").withColumn("_won", _won())
    rep = grouping_report(
        d,
        GROUPING_LEVELS,
        ["player_id", "team_id", "season"],
        [
            F.sum("pts").cast("double").alias("total_points"),
            F.count_distinct(F.when(F.col("_won"), F.col("game_id"))).alias("_games_won"),
        ],
    )
    return rep.select(
        "aggregation_level", "player_id", "team_id", "season", "total_points",
        F.when(F.col("aggregation_level") == "team", F.col("_games_won")).cast("bigint").alias("games_won"),
    )


def grouping_set_leaders(spark: SparkSession, base: str) -> DataFrame:
    """The top row(s) of each grouping level; ties kept."""
    gs = game_details_grouping_sets(spark, base)
    measure = F.when(F.col("aggregation_level") == "team", F.col("games_won")).otherwise(F.col("total_points"))
    ranked = gs.withColumn("_measure", measure.cast("double"))
    return leaders(ranked, "_measure", by=["aggregation_level"]).drop("_measure")


def team_best_90_game_stretch(spark: SparkSession, base: str) -> DataFrame:
    """Most wins in any 90 consecutive games of each team."""
    g = games_once(spark, base)
    sides = F.explode(
        F.array(
            F.struct(F.col("home_team_id").alias("team_id"),
                     F.coalesce(F.col("home_team_wins") == 1, F.lit(False)).alias("_won")),
            F.struct(F.col("visitor_team_id").alias("team_id"),
                     F.coalesce(F.col("home_team_wins") == 0, F.lit(False)).alias("_won")),
        )
    )
    played = g.select("game_date_est", "game_id", sides.alias("_s")).select(
        "_s.team_id", "game_date_est", "game_id", "_s._won"
    )
    # The two-level running total reads its input twice; compute it once.
    return best_stretch(materialize(played), ["team_id"], "game_date_est", ["game_id"], F.col("_won").cast("int"), 90, "max_wins_90")


def player_longest_scoring_streak(spark: SparkSession, base: str) -> DataFrame:
    """Longest run of consecutive games with more than 10 points per player."""
    d = deduplicate(box_scores(spark, base).select("game_id", "player_id", "pts"), ["game_id", "player_id"])
    games = materialize(d.join(games_once(spark, base).select("game_id", "game_date_est"), "game_id"))
    return longest_streak(games, ["player_id"], "game_date_est", ["game_id"], F.col("pts") > 10, "longest_streak")
