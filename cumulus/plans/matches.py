"""Shooter-game match reports and the bucketed match fact table.

``matches`` has one row per match; ``match_details`` one row per player in a
match (with some repeats); ``medals_matches_players`` one row per (match,
player, medal).  Medals fan out per player, so they are summed per player and
match before they meet the player's row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulus.functions.dates import month_start, utc_date
from cumulus.functions.text import duration_seconds
from cumulus.operators.facts import deduplicate
from cumulus.operators.layout import file_stats, interleave, range_rank, share_opened, write_bucketed
from cumulus.operators.reports import leaders
from cumulus.sources.storage import materialize, new_run_dir, write_and_read
from cumulus.sources.tables import read_table

KILLING_SPREE = "Killing Spree"
MATCH_BUCKETS = 16
MATCH_KEY = "match_id"
# Candidate in-file sort orders compared by stored size.
LAYOUT_CANDIDATES = {
    "unsorted": [],
    "playlist_id": ["playlist_id"],
    "mapid": ["mapid"],
    "mapid,playlist_id": ["mapid", "playlist_id"],
    "playlist_id,mapid": ["playlist_id", "mapid"],
}


def _player_matches(md: DataFrame) -> DataFrame:
    return deduplicate(md, [MATCH_KEY, "player_gamertag"])


def top_kills_per_game_player(spark: SparkSession, base: str) -> DataFrame:
    """The player(s) with the highest mean kills per match."""
    md = _player_matches(read_table(spark, base, "match_details"))
    per = md.groupBy("player_gamertag").agg(
        F.avg(F.col("player_total_kills").cast("double")).alias("avg_kills"),
        F.count("player_total_kills").alias("num_matches"),
    ).where(F.col("num_matches") > 0)
    return leaders(per, "avg_kills")


def top_playlist(spark: SparkSession, base: str) -> DataFrame:
    """The playlist(s) played in the most matches."""
    per = read_table(spark, base, "matches").groupBy("playlist_id").agg(
        F.count_distinct(MATCH_KEY).alias("num_matches")
    )
    return leaders(per, "num_matches")


def top_map(spark: SparkSession, base: str) -> DataFrame:
    """The map(s) played in the most matches."""
    per = read_table(spark, base, "matches").groupBy("mapid").agg(
        F.max("map_name").alias("map_name"), F.count_distinct(MATCH_KEY).alias("num_matches")
    )
    return leaders(per, "num_matches")


def top_killing_spree_map(spark: SparkSession, base: str) -> DataFrame:
    """The map(s) where players earn the most Killing Spree medals."""
    medals = read_table(spark, base, "medals_matches_players").where(F.col("medal_name") == KILLING_SPREE)
    maps = read_table(spark, base, "matches").select(MATCH_KEY, "mapid")
    per = medals.join(maps, MATCH_KEY).groupBy("mapid").agg(
        F.sum("count").cast("bigint").alias("killing_spree_medals")
    )
    return leaders(per, "killing_spree_medals")


def player_match_facts(md: DataFrame, matches: DataFrame, medals: DataFrame) -> DataFrame:
    """One row per kept (match, player) with match attributes and medal sums.

    Every step groups or joins on ``match_id`` alone: medals are summed per
    (match, player) and gathered per match into a player-to-sums map, which
    the player's row then reads.  On inputs bucketed by ``match_id`` nothing
    is shuffled, and no per-match pairs of players and medal rows are formed.
    """
    per_player = medals.groupBy(MATCH_KEY, "player_gamertag").agg(
        F.sum("count").cast("bigint").alias("medal_count"),
        F.sum(F.when(F.col("medal_name") == KILLING_SPREE, F.col("count")).otherwise(0)).cast("bigint").alias("killing_sprees"),
    )
    per_match = per_player.groupBy(MATCH_KEY).agg(
        F.map_from_entries(
            F.collect_list(F.struct("player_gamertag", F.struct("medal_count", "killing_sprees")))
        ).alias("_medals")
    )
    players = _player_matches(md).select(MATCH_KEY, "player_gamertag", "player_total_kills", "player_total_deaths")
    attrs = matches.select(MATCH_KEY, "mapid", "playlist_id", "is_team_game")
    j = players.join(attrs.hint("merge"), MATCH_KEY).join(per_match.hint("merge"), MATCH_KEY, "left")
    mine = F.try_element_at(F.col("_medals"), F.col("player_gamertag"))
    return j.select(
        MATCH_KEY, "player_gamertag", "mapid", "playlist_id", "is_team_game",
        "player_total_kills", "player_total_deaths",
        F.coalesce(mine["medal_count"], F.lit(0).cast("bigint")).alias("medal_count"),
        F.coalesce(mine["killing_sprees"], F.lit(0).cast("bigint")).alias("killing_sprees"),
    )


def bucketed_match_tables(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three match tables saved bucketed on match_id (16 buckets)."""
    run = new_run_dir(spark, "match_tables_bucketed")
    tag = uuid.uuid4().hex[:8]
    out = []
    for name in ("match_details", "matches", "medals_matches_players"):
        out.append(
            write_bucketed(read_table(spark, base, name), f"{name}_bucketed_{tag}", f"{run}/{name}", MATCH_KEY, MATCH_BUCKETS)
        )
    return tuple(out)


def match_player_facts_bucketed(spark: SparkSession, base: str) -> DataFrame:
    """Per-player match facts joined through the bucketed tables."""
    md, mt, me = bucketed_match_tables(spark, base)
    return player_match_facts(md, mt, me)


def match_layout_compare(spark: SparkSession, base: str) -> DataFrame:
    """Write the match facts under several in-file sort orders, ranked by size.

    Every candidate keeps the same partitioning (the match buckets), so only
    the order of rows inside each file differs.
    """
    facts = materialize(match_player_facts_bucketed(spark, base))
    run = new_run_dir(spark, "match_layout_compare")
    written = {}
    for label, order in LAYOUT_CANDIDATES.items():
        laid = facts.sortWithinPartitions(*order) if order else facts
        path = f"{run}/{label.replace(',', '__')}"
        laid.write.mode("overwrite").parquet(path)
        written[label] = spark.read.parquet(path)
    stats = file_stats(written).withColumnRenamed("table_name", "sort_order")
    # One row per candidate, so ranking them in a single window is cheap.
    return stats.withColumn("size_rank", F.rank().over(Window.orderBy("total_bytes", "sort_order")))


# Columns by which match facts are filtered, and the files each layout is cut into.
FILTERED = ["playlist_id", "mapid"]
LAYOUT_FILES, RANK_BITS = 16, 6


def match_layout_pruning(spark: SparkSession, base: str) -> DataFrame:
    """Write the match facts sorted across files in several orders, and compare
    their size and the share of files that a filter on one playlist, or on one
    map, must open.

    A sort by columns in turn serves the first one only; interleaving the bits of
    their ranks serves both.  Best layouts come first in ``open_rank``.
    """
    facts = materialize(player_match_facts(*[read_table(spark, base, t) for t in ("match_details", "matches", "medals_matches_players")]))
    ranks = {c: range_rank(facts, c, RANK_BITS) for c in FILTERED}
    orders = {name: [F.col(c) for c in columns] for name, columns in LAYOUT_CANDIDATES.items() if columns}
    orders["interleaved"] = [interleave(list(ranks.values()), RANK_BITS)]
    run = new_run_dir(spark, "match_layout_pruning")
    written, opened = {}, []
    for name, order in orders.items():
        # The match breaks ties, so that files come out equal in size.
        laid = facts.repartitionByRange(LAYOUT_FILES, *order, MATCH_KEY).sortWithinPartitions(*order, MATCH_KEY)
        path = f"{run}/{name.replace(',', '__')}"
        laid.write.mode("overwrite").parquet(path)
        written[name] = spark.read.schema(facts.schema).parquet(path)
        opened.append((name, *[share_opened(written[name], rank) for rank in ranks.values()]))
    shares = spark.createDataFrame(opened, "sort_order string, " + ", ".join(f"opened_by_{c} double" for c in FILTERED))
    table = file_stats(written).withColumnRenamed("table_name", "sort_order").join(shares, "sort_order")
    both = sum((F.col(f"opened_by_{c}") for c in FILTERED[1:]), F.col(f"opened_by_{FILTERED[0]}"))
    # One row per layout, so ranking them in a single window is cheap.
    return table.withColumn("open_rank", F.rank().over(Window.orderBy(both, "sort_order")))


def match_exploration_dashboard(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Monthly matches, appearances, kills, deaths, medals and playing time by
    mode, playlist and map; written to ``target`` (a new table by default).

    All measures add up, so a dashboard may filter and sum the rows freely.
    """
    largest = lambda c: F.coalesce(F.max(c), F.lit(0))
    players = read_table(spark, base, "match_details").groupBy(MATCH_KEY, "player_gamertag")
    players = players.agg(largest("player_total_kills").alias("kills"), largest("player_total_deaths").alias("deaths")).groupBy(MATCH_KEY)
    players = players.agg(F.count("*").alias("appearances"), F.sum("kills").alias("kills"), F.sum("deaths").alias("deaths"))
    medals = read_table(spark, base, "medals_matches_players").groupBy(MATCH_KEY).agg(F.sum("count").alias("medals"))
    matches = read_table(spark, base, "matches")
    names = matches.groupBy("mapid").agg(F.min("map_name").alias("map_name"))
    by = ["month_start", "game_mode", "playlist_id", "mapid"]
    rows = matches.drop("map_name").join(players, MATCH_KEY, "left").join(medals, MATCH_KEY, "left")
    rows = rows.withColumns({"month_start": month_start(utc_date("completion_date")), "play_seconds": duration_seconds("match_duration")})
    measures = ["appearances", "kills", "deaths", "medals"]
    table = rows.groupBy(*by).agg(
        F.count("*").alias("matches"), *[F.coalesce(F.sum(m), F.lit(0)).cast("long").alias(m) for m in measures], F.sum("play_seconds").alias("play_seconds")
    )
    table = table.join(names, "mapid").select(*by, "map_name", "matches", *measures, "play_seconds")
    return write_and_read(table, target or f"{new_run_dir(spark, 'match_exploration_dashboard')}/match_exploration_dashboard")
