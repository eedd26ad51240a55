"""The basketball property graph: game, player and team vertices and the
plays_in, shares_team and plays_against edges, plus reports over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators.graph import cooccurrence_pairs, edges, json_properties, vertex_counts, vertices
from cumulus.plans.games import box_scores, games_once
from cumulus.sources.storage import materialize
from cumulus.sources.tables import read_table

TEAM_PROPERTIES = ("abbreviation", "nickname", "city", "arena", "year_founded")


def game_vertices(spark: SparkSession, base: str) -> DataFrame:
    """One vertex per game with both scores and the winning team."""
    g = games_once(spark, base)
    winner = F.when(F.col("home_team_wins") == 1, F.col("home_team_id")).otherwise(F.col("visitor_team_id"))
    return vertices(
        g, F.col("game_id").cast("string"), "game",
        json_properties(F.col("pts_home"), F.col("pts_away"), winner.alias("winning_team")),
    )


def player_vertices(spark: SparkSession, base: str) -> DataFrame:
    """One vertex per player aggregated over all box-score rows as given."""
    per = box_scores(spark, base).groupBy("player_id").agg(
        F.max("player_name").alias("player_name"),
        F.count(F.lit(1)).alias("number_of_games"),
        F.sum("pts").alias("total_points"),
        F.sort_array(F.collect_set("team_id")).alias("teams"),
    )
    return vertices(
        per, F.col("player_id").cast("string"), "player",
        json_properties(F.col("player_name"), F.col("number_of_games"), F.col("total_points"), F.col("teams")),
    )


def team_vertices(spark: SparkSession, base: str) -> DataFrame:
    """One vertex per team from its latest load, properties as a text map."""
    t = read_table(spark, base, "teams")
    latest = t.groupBy("team_id").agg(
        F.max_by(F.struct(*TEAM_PROPERTIES), F.col("updated_at")).alias("_t")
    )
    props = F.create_map(*[x for p in TEAM_PROPERTIES for x in (F.lit(p), F.col(f"_t.{p}").cast("string"))])
    return latest.select(F.col("team_id").alias("identifier"), F.lit("team").alias("type"), props.alias("properties"))


def appearances(spark: SparkSession, base: str) -> DataFrame:
    """One box-score row per (player_id, game_id): the highest-scoring one
    when a pair's rows differ, so edge points agree with the best game."""
    rank = F.coalesce(F.col("pts"), F.lit(float("-inf")))
    cols = ("start_position", "pts", "team_id", "team_abbreviation")
    per = box_scores(spark, base).groupBy("player_id", "game_id").agg(
        F.max_by(F.struct(*cols), rank).alias("_r")
    )
    return per.select("player_id", "game_id", *[F.col(f"_r.{c}").alias(c) for c in cols])


def player_game_edges(spark: SparkSession, base: str) -> DataFrame:
    """plays_in edges from players to the games they appear in."""
    a = appearances(spark, base)
    props = json_properties(F.col("start_position"), F.col("pts"), F.col("team_id"), F.col("team_abbreviation"))
    return edges(
        a, F.col("player_id").cast("string"), "player", F.col("game_id").cast("string"), "game", "plays_in",
        props.alias("properties"),
    )


def player_player_edges(spark: SparkSession, base: str) -> DataFrame:
    """Teammate and opponent edges between players sharing a game."""
    pairs = cooccurrence_pairs(materialize(appearances(spark, base)), "game_id", "player_id", "team_abbreviation", "pts")
    etype = F.when(F.col("same_group"), "shares_team").otherwise("plays_against")
    return edges(
        pairs, F.col("subject").cast("string"), "player", F.col("object").cast("string"), "player", etype,
        F.col("num_contexts").alias("num_games"),
        F.col("subject_measure").cast("double").alias("subject_points"),
        F.col("object_measure").cast("double").alias("object_points"),
    )


def vertex_type_counts(spark: SparkSession, base: str) -> DataFrame:
    """Vertices per type over the game, player and team vertex sets."""
    return vertex_counts([game_vertices(spark, base), player_vertices(spark, base), team_vertices(spark, base)])


def best_game_by_player(spark: SparkSession, base: str) -> DataFrame:
    """Best single-game points per player name, from vertices and plays_in edges."""
    v = player_vertices(spark, base).select(
        F.col("identifier").alias("subject_identifier"),
        F.get_json_object("properties", "$.player_name").alias("player_name"),
    )
    e = player_game_edges(spark, base).select(
        "subject_identifier", F.get_json_object("properties", "$.pts").try_cast("double").alias("_pts")
    )
    return v.join(e, "subject_identifier").groupBy("player_name").agg(
        F.round(F.max("_pts"), 0).cast("int").alias("max_points")
    )


def player_game_neighbors(spark: SparkSession, base: str) -> DataFrame:
    """Each player-player edge beside its subject's games-per-point ratio."""
    v = player_vertices(spark, base).select(
        F.col("identifier").alias("subject_identifier"),
        F.get_json_object("properties", "$.player_name").alias("player_name"),
        F.get_json_object("properties", "$.number_of_games").try_cast("double").alias("_games"),
        F.get_json_object("properties", "$.total_points").try_cast("double").alias("_points"),
    )
    e = player_player_edges(spark, base)
    ratio = F.col("_games") / F.when(F.col("_points") == 0, F.lit(1.0)).otherwise(F.col("_points"))
    return e.join(v, "subject_identifier").select(
        "subject_identifier", "object_identifier", "edge_type", "player_name",
        ratio.alias("games_per_point"), "subject_points", "num_games",
    )
