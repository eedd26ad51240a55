"""Day-by-day and season-by-season loads equal their one-pass backfills,
and rerunning a period changes nothing."""

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from cumulus.operators.datelists import datelist_backfill, datelist_snapshot, datelist_to_bits
from cumulus.operators.monthly import hit_array_snapshot, month_arrays
from cumulus.plans import actors, players
from cumulus.plans import web_activity as W
from cumulus.plans.periodic import day_range
from cumulus.sources.storage import write_and_read

# A short window across a month boundary keeps the loops quick.
START, END = dt.date(2023, 1, 29), dt.date(2023, 2, 3)


def same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_growth_load_equals_backfill(spark, tiny):
    same(W.users_growth_accounting_load(spark, tiny, START, END), W.growth_snapshots(spark, tiny, START, END))


def test_users_cumulated_load_equals_backfill(spark, tiny):
    load = W.users_cumulated_load(spark, tiny, START, END)
    back = datelist_backfill(W.user_activity(spark, tiny, START, END), ["user_id"], END)
    same(load, back.select(*load.columns))


def test_hosts_cumulated_load_equals_backfill(spark, tiny):
    load = W.hosts_cumulated_load(spark, tiny, START, END)
    back = datelist_backfill(W.host_activity(spark, tiny, START, END), ["host"], END, "host_activity_datelist")
    same(load, back.select(*load.columns))


def test_user_browser_load_equals_backfill(spark, tiny):
    load = W.user_browser_cumulated_load(spark, tiny, START, END)
    back = datelist_backfill(W.browser_activity(spark, tiny, START, END), ["user_id", "browser_type"], END)
    same(load, back.select(*load.columns))


def test_monthly_hit_arrays_load_equals_snapshots(spark, tiny):
    start = dt.date(2023, 2, 1)
    load = W.monthly_user_site_hits_load(spark, tiny, start, END)
    daily = W.user_daily_hits(spark, tiny, start, END)
    snaps = None
    for d in day_range(start, END):
        s = hit_array_snapshot(daily, "user_id", d)
        snaps = s if snaps is None else snaps.unionByName(s)
    same(load, snaps.select(*load.columns))


def test_array_metrics_upsert_equals_one_pass(spark, tiny):
    load = W.array_metrics_load(spark, tiny, START, END)
    same(load, W.array_metrics_final(spark, tiny, START, END))


def test_host_reduced_upsert_equals_one_pass(spark, tiny):
    load = W.host_activity_reduced_load(spark, tiny, START, END)
    back = month_arrays(
        W.host_daily_stats(spark, tiny, START, END), ["host"],
        {"hit_array": "num_hits", "unique_visitors": "num_visitors"}, "bigint",
    )
    same(load, back.select(*load.columns))


def test_rerunning_a_day_replaces_only_its_partition(spark, tiny):
    from cumulus.operators.datelists import datelist_step
    from cumulus.plans.periodic import load_periods
    from cumulus.sources.storage import new_run_dir

    run = new_run_dir(spark, "rerun_check")
    act = W.user_activity(spark, tiny, START, END)
    schema = W._datelist_schema([("user_id", W.T.LongType())])

    def build(prev, d):
        return datelist_step(prev, act.where(F.col("date") == d), ["user_id"], d)

    first = load_periods(spark, f"{run}/t", schema, "date", day_range(START, END), W._prev_day, build)
    before = sorted(map(tuple, first.collect()))
    again = load_periods(spark, f"{run}/t", schema, "date", [END - dt.timedelta(days=1)], W._prev_day, build)
    assert sorted(map(tuple, again.collect())) == before


def test_players_load_equals_backfill(spark, tiny):
    same(players.players_cumulative_load(spark, tiny), players.players_snapshots(spark, tiny))


def test_players_history_step_equals_backfill(spark, tiny):
    full = players._players_history(players.players_snapshots(spark, tiny), players.LAST_SEASON)
    same(players.players_scd_incremental(spark, tiny), full)


def test_actors_load_and_history_step_equal_backfills(spark, tiny):
    same(actors.actors_cumulative_load(spark, tiny), actors.actors_snapshots(spark, tiny))
    same(actors.actors_history_scd_incremental(spark, tiny), actors.actors_history_scd_backfill(spark, tiny))


def test_scd_runs_never_overlap_and_cover_every_period(spark, tiny):
    hist = actors.actors_history_scd_backfill(spark, tiny)
    rows = sorted((r.actorid, r.start_year, r.end_year) for r in hist.collect())
    by = {}
    for a, s, e in rows:
        by.setdefault(a, []).append((s, e))
    for runs in by.values():
        for (s1, e1), (s2, _) in zip(runs, runs[1:]):
            assert s2 == e1 + 1
        assert runs[-1][1] == actors.LAST_YEAR


def test_resumed_load_skips_stored_periods_and_finishes(spark, tiny):
    from cumulus.operators.datelists import datelist_step
    from cumulus.plans.periodic import load_periods
    from cumulus.sources.storage import new_run_dir

    run = new_run_dir(spark, "resume_check")
    act = W.user_activity(spark, tiny, START, END)
    schema = W._datelist_schema([("user_id", W.T.LongType())])
    built = []

    def build(prev, d):
        built.append(d)
        return datelist_step(prev, act.where(F.col("date") == d), ["user_id"], d)

    days = day_range(START, END)
    load_periods(spark, f"{run}/t", schema, "date", days[:3], W._prev_day, build)
    built.clear()
    out = load_periods(spark, f"{run}/t", schema, "date", days, W._prev_day, build, resume=True)
    assert built == days[3:]
    back = datelist_backfill(act, ["user_id"], END)
    same(out, back.select(*out.columns))


def test_rerunning_a_day_through_the_job_changes_nothing(spark, tiny):
    from cumulus.sources.storage import new_run_dir

    target = f"{new_run_dir(spark, 'job_rerun')}/users_growth_accounting"
    full = W.users_growth_accounting_load(spark, tiny, START, END, target=target)
    before = sorted(map(tuple, full.collect()))
    day = START + dt.timedelta(days=3)
    again = W.users_growth_accounting_load(spark, tiny, day, day, target=target)
    assert sorted(map(tuple, again.collect())) == before


def test_rerunning_an_upsert_day_changes_nothing(spark, tiny):
    from cumulus.sources.storage import new_run_dir

    target = f"{new_run_dir(spark, 'upsert_rerun')}/array_metrics"
    full = W.array_metrics_load(spark, tiny, START, END, target=target)
    before = sorted(map(tuple, full.collect()))
    day = START + dt.timedelta(days=4)
    again = W.array_metrics_load(spark, tiny, day, day, target=target)
    assert sorted(map(tuple, again.collect())) == before


def test_a_gap_before_a_day_stops_the_load(spark, tiny, scratch):
    day = lambda n: START + dt.timedelta(days=n)
    for load in (W.users_growth_accounting_load, W.users_cumulated_load):
        target = f"{scratch}/{load.__name__}"
        load(spark, tiny, START, day(1), target=target)
        with pytest.raises(ValueError, match="load that"):
            load(spark, tiny, day(3), day(3), target=target)
    target = f"{scratch}/monthly"
    W.monthly_user_site_hits_load(spark, tiny, dt.date(2023, 1, 1), dt.date(2023, 1, 1), target=target)
    W.monthly_user_site_hits_load(spark, tiny, dt.date(2023, 2, 1), dt.date(2023, 2, 1), target=target)
    with pytest.raises(ValueError, match="load that"):
        W.monthly_user_site_hits_load(spark, tiny, dt.date(2023, 2, 3), dt.date(2023, 2, 3), target=target)


def test_rerun_seasons_years_and_histories_replace_themselves(spark, tiny, scratch):
    for load, last in ((players.players_cumulative_load, 1999), (actors.actors_cumulative_load, 1973)):
        target = f"{scratch}/{load.__name__}"
        first = last - 3
        before = sorted(map(str, load(spark, tiny, first, last, target=target).collect()))
        assert sorted(map(str, load(spark, tiny, last - 1, last - 1, target=target).collect())) == before
    target = f"{scratch}/classes"
    before = players.players_scoring_class_scd(spark, tiny, target).count()
    assert players.players_scoring_class_scd(spark, tiny, target).count() == before


def test_busy_partition_values_are_written_by_several_tasks(spark, scratch):
    from cumulus.operators.layout import write_bucketed, write_clustered

    rows = spark.range(0, 60_000, 1, 12).selectExpr("id", "if(id % 10 = 0, 'b', 'a') AS day", "sha2(string(id), 256) AS host")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "256k")
    try:
        for _ in range(2):
            assert write_clustered(rows, f"{scratch}/days", "day", ["host"]).count() == 60_000
    finally:
        spark.conf.unset(size)
    assert len(glob.glob(f"{scratch}/days/day=a/*.parquet")) > 1
    for path in glob.glob(f"{scratch}/days/day=a/*.parquet"):
        hosts = [r.host for r in spark.read.parquet(path).collect()]
        assert hosts == sorted(hosts)
    write_bucketed(rows, "buckets_of_ids", f"{scratch}/buckets", "id", 16)
    assert len(glob.glob(f"{scratch}/buckets/*.parquet")) == 16


def test_device_lists_follow_their_input_and_share_a_table(spark, tiny, scratch):
    from cumulus.plans import web_analytics as A

    events = spark.read.parquet(f"{tiny}/web_events.parquet").where("user_id IS NOT NULL AND device_id IS NOT NULL")
    total = lambda df: df.agg(F.sum("total_hits")).first()[0]
    for n in (100, 70):
        events.limit(n).write.mode("overwrite").parquet(f"{scratch}/web_events.parquet")
        pairs = A.user_device_hits(spark, scratch)
        assert total(A.user_device_lists(spark, scratch)) == total(A.device_user_lists(spark, scratch, pairs)) == n


def test_touchpoints_upserted_by_day_equal_one_pass(spark, tiny, scratch):
    from cumulus.plans import acquisition as Q

    target = f"{scratch}/touchpoints"
    Q.user_touchpoints_load(spark, tiny, START, START + dt.timedelta(days=2), target=target)
    full = Q.user_touchpoints_load(spark, tiny, START + dt.timedelta(days=3), END, target=target)
    same(full, Q.user_touchpoints(spark, tiny, START, END))
    before = sorted(map(str, full.collect()))
    day = START + dt.timedelta(days=1)
    assert sorted(map(str, Q.user_touchpoints_load(spark, tiny, day, day, target=target).collect())) == before


def test_more_hits_make_more_tasks_not_larger_ones(spark, scratch, monkeypatch):
    from cumulus.plans import acquisition as Q

    user, time = (F.col("id") % 300).alias("user_id"), F.expr("TIMESTAMP '2023-01-29' + make_dt_interval(0, 0, 0, id)").alias("event_time")
    texts = [F.concat(F.lit(f"{name}-"), F.col("id") % 7).alias(name) for name in ("url", "host", "referrer")]
    spark.range(3000).select(user, time, *texts).write.parquet(f"{scratch}/web_events.parquet")
    few = Q.user_touchpoints(spark, scratch, START, END).collect()
    monkeypatch.setattr(Q, "TASK_ROWS", 30)
    many = Q.user_touchpoints(spark, scratch, START, END)
    assert sorted(many.collect()) == sorted(few) and len(few) == 300
    tasks = lambda rows: rows.select(F.spark_partition_id()).distinct().count()
    assert tasks(many) > 50
    assert tasks(Q.user_touchpoints_load(spark, scratch, START, END)) == 10


def test_touchpoint_states_are_merged_now_and_then(spark, tiny, scratch, monkeypatch):
    from cumulus.plans import acquisition as Q
    from cumulus.sources import changes

    monkeypatch.setattr(changes, "COMPACT_AFTER", 2)
    target = f"{scratch}/touchpoints"
    for day in day_range(START, END):
        Q.user_touchpoints_load(spark, tiny, day, day, target=target)
    same(Q.user_touchpoints_load(spark, tiny, START, START, target=target), Q.user_touchpoints(spark, tiny, START, END))
    assert len(glob.glob(f"{target}/states/until=*")) == 2
    # A day stores a row for each user it saw, not one for every user so far.
    seen = W.user_activity(spark, tiny, END, END).count()
    assert spark.read.parquet(f"{target}/changes/date={END}").count() == seen


def test_maps_hold_the_rows_of_the_browser_table(spark, tiny):
    maps = W.user_devices_map_load(spark, tiny, START, END)
    assert maps.groupBy("user_id", "date").count().where("count > 1").count() == 0
    rows = maps.select("user_id", F.explode("device_activity_datelist").alias("browser_type", "dates_active"), "date")
    activity = W.browser_activity(spark, tiny, START, END)
    same(rows, datelist_backfill(activity, ["user_id", "browser_type"], END).select(*rows.columns))
    bits = maps.where(F.col("date") == F.lit(END)).select("user_id", F.explode("datelist_int").alias("browser_type", "datelist_int"))
    snap = datelist_to_bits(datelist_snapshot(activity, ["user_id", "browser_type"], END), "dates_active", END)
    same(bits, snap.select(*bits.columns))


def test_states_counted_by_stretches_equal_one_row_per_user_and_day(spark, odd):
    growth = W.growth_snapshots(spark, odd)
    for state, job in (("daily_active_state", W.daily_growth_state_counts), ("weekly_active_state", W.weekly_growth_state_counts)):
        same(job(spark, odd), growth.groupBy("date", state).agg(F.count("*").alias("num_users")))


def test_rolling_visitors_equal_distinct_counts_and_reruns_replace_a_day(spark, odd, scratch):
    got = W.host_rolling_visitors(spark, odd, target=f"{scratch}/visitors")
    visits = spark.read.parquet(f"{scratch}/visitors")
    hosts = visits.groupBy("host").agg(F.min("date").alias("first")).select("host", F.explode(F.sequence("first", F.lit(W.END))).alias("day"))
    back = F.datediff("day", "date")
    distinct = [F.count_distinct(F.when(back < n, F.col("user_id"))).alias(m) for m, n in W.VISITOR_WINDOWS.items()]
    want = hosts.join(visits, "host").where(back.between(0, 31)).groupBy("host", "day").agg(*distinct)
    found = got.where("monthly_visitors > 0").withColumnRenamed("date", "day")
    same(found, want.where("monthly_visitors > 0").select(*found.columns))
    assert got.count() == hosts.count()
    day = dt.date(2023, 2, 27)
    same(W.host_rolling_visitors(spark, odd, day, day, f"{scratch}/visitors"), W.host_rolling_visitors(spark, odd, W.START, day))


def test_profit_loaded_by_day_equals_one_load(spark, tiny, scratch):
    from cumulus.plans import profit as P

    target = f"{scratch}/profit"
    for day in [*day_range(START, END), START + dt.timedelta(days=1)]:
        got = P.user_daily_profit_load(spark, tiny, day, day, target)
    same(got, P.user_daily_profit_load(spark, tiny, START, END))


def test_interleaved_files_serve_filters_on_either_column(spark, tiny):
    from cumulus.operators.layout import interleave
    from cumulus.plans import matches

    pairs = spark.range(64).select((F.col("id") % 8).alias("a"), (F.col("id") / 8).cast("int").alias("b"))
    order = {r.z: (r.a, r.b) for r in pairs.withColumn("z", interleave([F.col("a"), F.col("b")], 3)).collect()}
    assert sorted(order) == list(range(64)) and [order[i] for i in range(4)] == [(0, 0), (0, 1), (1, 0), (1, 1)]
    found = {r.sort_order: r for r in matches.match_layout_pruning(spark, tiny).collect()}
    one, both = found["playlist_id"], found["interleaved"]
    assert one.opened_by_playlist_id < both.opened_by_playlist_id < 0.9
    assert both.opened_by_mapid < one.opened_by_mapid
    assert both.open_rank == 1
