"""Cumulative actors table and its type 2 history.

``actor_films`` holds one row per (actorid, filmid).  Each yearly snapshot
lists an actor's films so far (by year, then film id), a quality class from
the mean rating of the latest year with films, and whether the actor has a
film that year.  Years run from 1970 through 2021.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulus.functions.tiers import QUALITY_DEFAULT, QUALITY_TIERS, tier
from cumulus.operators.cumulative import GREATEST, cumulate_backfill, cumulate_step
from cumulus.operators.scd import scd2_backfill, scd2_step
from cumulus.plans.periodic import load_periods, stage_by_period
from cumulus.sources.storage import new_run_dir, read_stored, write_and_read, write_partitions
from cumulus.sources.tables import read_table

FIRST_YEAR = 1970
LAST_YEAR = 2021
STATICS = {"actor": GREATEST}

FILM_STRUCT = T.StructType(
    [
        T.StructField("film", T.StringType()),
        T.StructField("votes", T.IntegerType()),
        T.StructField("rating", T.FloatType()),
        T.StructField("filmid", T.StringType()),
        T.StructField("year", T.IntegerType()),
    ]
)
ACTORS_SCHEMA = T.StructType(
    [
        T.StructField("actorid", T.StringType()),
        T.StructField("actor", T.StringType()),
        T.StructField("films", T.ArrayType(FILM_STRUCT)),
        T.StructField("quality_class", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("current_year", T.IntegerType()),
    ]
)
HISTORY_COLUMNS = ["actorid", "actor", "quality_class", "is_active", "start_year", "end_year", "current_year"]


def quality_class(mean_rating):
    return tier(mean_rating, QUALITY_TIERS, QUALITY_DEFAULT)


def year_facts(spark: SparkSession, base: str) -> DataFrame:
    """One row per (actorid, year): that year's films ordered by film id, the
    mean rating (NULLs skipped) and the greatest actor text."""
    af = read_table(spark, base, "actor_films").where(F.col("year").between(FIRST_YEAR, LAST_YEAR))
    per_year = af.groupBy("actorid", "year").agg(
        F.sort_array(F.collect_list(F.struct("filmid", "film", "votes", "rating", "year"))).alias("_films"),
        F.avg(F.col("rating").cast("double")).alias("value"),
        F.max("actor").alias("actor"),
    )
    items = F.transform("_films", lambda f: F.struct(*[f[n].alias(n) for n in FILM_STRUCT.fieldNames()]))
    return per_year.select("actorid", "year", items.alias("items"), "actor", "value")


def _backfill(facts: DataFrame, end: int, as_of: int | None = None) -> DataFrame:
    return cumulate_backfill(
        facts, "actorid", "year", end, "films", "items", STATICS, "value",
        quality_class, "quality_class", "current_year", as_of=as_of,
    ).select(*ACTORS_SCHEMA.fieldNames())


def actors_snapshots(spark: SparkSession, base: str, end: int = LAST_YEAR) -> DataFrame:
    return _backfill(year_facts(spark, base), end)


def actors_snapshot(spark: SparkSession, base: str, year: int) -> DataFrame:
    return _backfill(year_facts(spark, base), year, as_of=year)


def actors_cumulative_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Every actors snapshot in one pass, written partitioned by year."""
    run = new_run_dir(spark, "actors_cumulative_backfill")
    return write_and_read(actors_snapshots(spark, base), f"{run}/actors", "current_year")


def actors_cumulative_load(
    spark: SparkSession, base: str, first: int = FIRST_YEAR, last: int = LAST_YEAR, target: str | None = None
) -> DataFrame:
    """The actors table loaded one year at a time.

    ``target`` names an existing table to load into; only the partitions of
    the years ``first`` to ``last`` are replaced.
    """
    run = new_run_dir(spark, "actors_cumulative_load")
    facts = year_facts(spark, base).where(F.col("year").between(first, last))
    facts = stage_by_period(facts, f"{run}/years", "year")

    def build(prev: DataFrame, year: int) -> DataFrame:
        return cumulate_step(
            prev, facts.where(F.col("year") == year), "actorid", "current_year", year,
            "films", "items", STATICS, "value", quality_class, "quality_class",
        )

    return load_periods(
        spark, target or f"{run}/actors", ACTORS_SCHEMA, "current_year", range(first, last + 1), lambda y: y - 1, build
    )


def _history(snapshots: DataFrame, as_of: int) -> DataFrame:
    return scd2_backfill(
        snapshots, ["actorid"], "current_year", ["quality_class", "is_active"], "start_year", "end_year", last=["actor"]
    ).withColumn("current_year", F.lit(as_of)).select(*HISTORY_COLUMNS)


def actors_history_scd_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Type 2 history of quality_class and is_active as of 2021, in one query."""
    run = new_run_dir(spark, "actors_history_scd_backfill")
    return write_and_read(_history(actors_snapshots(spark, base), LAST_YEAR), f"{run}/actors_history_scd", "current_year")


def actors_history_scd_incremental(spark: SparkSession, base: str) -> DataFrame:
    """Advance the 2020 history to 2021 with the 2021 snapshot only."""
    run = new_run_dir(spark, "actors_history_scd_incremental")
    target = f"{run}/actors_history_scd"
    prior = write_and_read(_history(actors_snapshots(spark, base, LAST_YEAR - 1), LAST_YEAR - 1), target, "current_year")
    snap = actors_snapshot(spark, base, LAST_YEAR)
    advanced = scd2_step(
        prior, snap, ["actorid"], ["quality_class", "is_active"], "start_year", "end_year", LAST_YEAR, last=["actor"]
    ).withColumn("current_year", F.lit(LAST_YEAR)).select(*HISTORY_COLUMNS)
    write_partitions(advanced, target, "current_year")
    return read_stored(spark, target, prior.schema).where(F.col("current_year") == LAST_YEAR)
