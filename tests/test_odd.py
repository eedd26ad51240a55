"""Every job over the small table copy with nulls, repeated rows and keys."""

import datetime as dt
import inspect

import pytest
from pyspark.sql import functions as F

from cumulus.plans import  games, layout, matches, web_activity, web_analytics
WINDOWED = {
    "users_cumulated_load", "hosts_cumulated_load", "user_browser_cumulated_load", "users_growth_accounting_load",
    "monthly_user_site_hits_load", "array_metrics_load", "host_activity_reduced_load", "user_devices_map_load",
    "user_touchpoints_load",
}


def test_dedup_keeps_one_whole_input_row_per_key(spark, odd):
    out = games.game_details_dedup(spark, odd)
    src = spark.read.parquet(f"{odd}/game_details.parquet")
    assert out.groupBy(*games.BOX_KEY).count().where("count > 1").count() == 0
    assert out.count() == src.select(*games.BOX_KEY).distinct().count()
    assert out.exceptAll(src).count() == 0


def test_layout_write_keeps_every_row(spark, odd):
    out = layout.web_events_layout_write(spark, odd)
    src = spark.read.parquet(f"{odd}/web_events.parquet")
    assert out.drop("event_date").exceptAll(src).count() == 0
    assert src.exceptAll(out.drop("event_date")).count() == 0


def test_dashboard_levels_sum_to_the_same_total(spark, odd):
    out = web_analytics.device_hits_dashboard(spark, odd)
    totals = {r.aggregation_level: r.t for r in out.groupBy("aggregation_level").agg(F.sum("number_of_hits").alias("t")).collect()}
    assert len(set(totals.values())) == 1 and len(totals) == 4


def test_rollup_values_equal_daily_logged_in_hits(spark, odd):
    roll = {r.date: r.value for r in web_activity.array_metrics_daily_rollup(spark, odd).collect()}
    ev = spark.read.parquet(f"{odd}/web_events.parquet").where("user_id is not null")
    from cumulus.functions.dates import utc_date

    daily = {r.d: r.n for r in ev.groupBy(utc_date("event_time").alias("d")).count().withColumnRenamed("count", "n").collect()}
    assert all(roll.get(d, 0.0) == float(n) for d, n in daily.items())


def test_experiment_cells_are_stable(spark, odd):
    a = {r.user_id: r.cell for r in web_analytics.experiment_assignment(spark, odd).collect()}
    b = {r.user_id: r.cell for r in web_analytics.experiment_assignment(spark, odd).collect()}
    assert a == b and set(a.values()) <= {"blue", "green", "red", "orange"}


def test_file_stats_match_the_filesystem(spark, tiny):
    import glob
    import os

    got = {r.table_name: (r.file_count, r.total_bytes) for r in layout.table_file_stats(spark, tiny).collect()}
    for name in layout.STORED_TABLES:
        path = f"{tiny}/{name}.parquet"
        files = [path] if os.path.isfile(path) else [
            f for f in glob.glob(f"{path}/**/*.parquet", recursive=True) if not os.path.basename(f).startswith((".", "_"))
        ]
        assert got[name] == (len(files), sum(os.path.getsize(f) for f in files)), name


def test_layout_candidates_hold_every_row_and_rank_by_size(spark, tiny):
    out = matches.match_layout_compare(spark, tiny).collect()
    facts = matches.match_player_facts_bucketed(spark, tiny).count()
    assert {r.sort_order for r in out} == set(matches.LAYOUT_CANDIDATES)
    ranked = sorted(out, key=lambda r: r.size_rank)
    assert [r.total_bytes for r in ranked] == sorted(r.total_bytes for r in out)
    run_dirs = sorted(glob_runs(spark, "match_layout_compare"))
    latest = run_dirs[-1]
    for label in matches.LAYOUT_CANDIDATES:
        assert spark.read.parquet(f"{latest}/{label.replace(',', '__')}").count() == facts


def glob_runs(spark, job):
    import glob

    from cumulus.sources.storage import storage_root

    root = storage_root(spark).removeprefix("file:")
    return glob.glob(f"{root}/cumulus/{job}/*")
