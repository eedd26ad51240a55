"""Tables joined and checked across the warehouse."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators.facts import deduplicate
from cumulus.operators.layout import write_bucketed
from cumulus.plans.games import BOX_KEY, box_scores, games_once
from cumulus.plans.players import players_scd_backfill
from cumulus.sources.storage import new_run_dir, read_stored, write_and_read, write_partitions
from cumulus.sources.tables import read_table

BUCKETS = 16
# (child table, columns, parent table, the parent's columns)
LINKS = [
    ("web_events", ["device_id"], "devices", ["device_id"]),
    ("game_details", ["game_id"], "games", ["game_id"]),
    ("game_details", ["team_id"], "teams", ["team_id"]),
    ("games", ["home_team_id"], "teams", ["team_id"]),
    ("games", ["visitor_team_id"], "teams", ["team_id"]),
    ("match_details", ["match_id"], "matches", ["match_id"]),
    ("medals_matches_players", ["match_id"], "matches", ["match_id"]),
    ("medals_matches_players", ["match_id", "player_gamertag"], "match_details", ["match_id", "player_gamertag"]),
]
TOTALS = {"steals": "stl", "blocks": "blk", "turnovers": "to", "fouls": "pf"}


def game_log(games: DataFrame, details: DataFrame, teams: DataFrame) -> DataFrame:
    """Two rows per game, one for each team, with result and box-score totals.

    Box scores are summed by player, then by team, and gathered per game into
    a map that each side's row reads, so every step is on ``game_id`` alone:
    nothing is moved when ``games`` and ``details`` are bucketed on it.
    """
    players = details.groupBy("game_id", "team_id", "player_id").agg(*[F.max(c).cast("double").alias(n) for n, c in TOTALS.items()])
    sides = players.groupBy("game_id", "team_id").agg(F.count("player_id").alias("num_players"), *[F.sum(n).alias(n) for n in TOTALS])
    sides = sides.where("team_id IS NOT NULL")
    totals = F.map_from_entries(F.collect_list(F.struct("team_id", F.struct("num_players", *TOTALS))))
    boxes = sides.groupBy("game_id").agg(totals.alias("boxes"))

    def side(home: bool) -> F.Column:
        own, other, points = ("home_team_id", "visitor_team_id", "pts_home") if home else ("visitor_team_id", "home_team_id", "pts_away")
        return F.struct(
            F.lit(home).alias("is_home"),
            F.col(own).alias("team_id"),
            F.col(other).alias("opponent_id"),
            F.col(points).cast("double").alias("points"),
            (F.col("home_team_wins") == int(home)).alias("won"),
        )

    log = games.join(boxes.hint("merge"), "game_id", "left").withColumn("s", F.explode(F.array(side(True), side(False))))
    box = F.try_element_at("boxes", F.col("s.team_id"))
    log = log.select("game_id", "s.*", "season", F.col("game_date_est").alias("game_date"), F.year("game_date_est").alias("game_year"), box.alias("box"))
    latest = deduplicate(teams, ["team_id"], [-F.unix_micros("updated_at"), F.col("nickname")])
    for key, name in (("team_id", "team_name"), ("opponent_id", "opponent_name")):
        log = log.join(latest.select(F.col("team_id").alias(key), F.col("nickname").alias(name)), key, "left")
    return log.select(
        "game_id", "is_home", "team_id", "team_name", "opponent_id", "opponent_name", "season", "game_date", "game_year", "points", "won",
        F.coalesce("box.num_players", F.lit(0).cast("long")).alias("num_players"), *[f"box.{n}" for n in TOTALS],
    )


def team_game_log(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Every team's game log, written partitioned by calendar year; years
    already in ``target`` are replaced."""
    run, tag = new_run_dir(spark, "team_game_log"), uuid.uuid4().hex[:8]
    inputs = {"games": games_once(spark, base), "game_details": read_table(spark, base, "game_details")}
    games, details = (write_bucketed(df, f"{name}_by_game_{tag}", f"{run}/{name}", "game_id", BUCKETS) for name, df in inputs.items())
    log = game_log(games, details, read_table(spark, base, "teams"))
    target = target or f"{run}/team_game_log"
    write_partitions(log, target, "game_year", cluster=True)
    return read_stored(spark, target, log.schema)


def warehouse_orphan_check(spark: SparkSession, base: str) -> DataFrame:
    """Rows of each link between tables whose parent row is missing.

    The missing values of every link are written to a side table with their
    row counts, from which the report is read.
    """
    run = new_run_dir(spark, "warehouse_orphan_check")
    values, names = None, ["child_table", "child_column", "parent_table"]
    for child, columns, parent, keys in LINKS:
        counts = read_table(spark, base, child).dropna(subset=columns).groupBy(*columns).agg(F.count("*").alias("child_rows"))
        parents = read_table(spark, base, parent).select(*[F.col(k).alias(c) for k, c in zip(keys, columns)]).distinct()
        found = counts.join(parents.withColumn("known", F.lit(True)), columns, "left")
        value = F.to_json(F.struct(*columns))
        # Values that have a parent are only counted, in one row.
        missing = F.col("known").isNull()
        link = [F.lit(v).alias(n) for v, n in zip((child, ",".join(columns), parent), names)]
        rows = found.groupBy(F.when(missing, value).alias("orphan")).agg(F.sum("child_rows").alias("child_rows")).select(*link, "orphan", "child_rows")
        values = rows if values is None else values.unionByName(rows)
    stored = write_and_read(values, f"{run}/orphans")
    links = spark.createDataFrame([(c, ",".join(cols), p) for c, cols, p, _ in LINKS], ", ".join(f"{n} string" for n in names))
    is_orphan = F.col("orphan").isNotNull()
    report = stored.groupBy(*names).agg(
        F.sum("child_rows").alias("rows_checked"),
        F.sum(F.when(is_orphan, F.col("child_rows")).otherwise(0)).alias("orphan_rows"),
        F.count("orphan").alias("orphan_keys"),
    )
    return links.join(report, names, "left").fillna(0)


def box_scores_with_scoring_class(spark: SparkSession, base: str) -> DataFrame:
    """Every box score with the scoring class its player brought into the season,
    from the players' type 2 history; NULL in a player's first season."""
    games = games_once(spark, base).select("game_id", "season")
    points = F.max(F.when(~F.isnan("pts"), F.col("pts"))).alias("pts")
    scores = box_scores(spark, base).groupBy(*BOX_KEY).agg(F.min(F.trim("player_name")).alias("player_name"), points).join(games, "game_id")
    history = players_scd_backfill(spark, base).select(F.col("player_name").alias("_name"), "scoring_class", F.col("is_active").alias("was_active"), "start_season", "end_season")
    at = (F.col("player_name") == F.col("_name")) & (F.col("season") - 1).between(F.col("start_season"), F.col("end_season"))
    return scores.join(history, at, "left").select(*BOX_KEY, "player_name", "season", "pts", "scoring_class", "was_active")
