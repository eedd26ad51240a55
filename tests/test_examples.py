"""Hand-built cases for the operators, including the edge cases that the
definitions single out."""

import datetime as dt

from pyspark.sql import functions as F

from cumulus.functions.text import parse_minutes
from cumulus.functions.tiers import SCORING_DEFAULT, SCORING_TIERS, tier
from cumulus.operators.datelists import activity_metrics, datelist_to_bits
from cumulus.operators.graph import cooccurrence_pairs
from cumulus.operators.growth import growth_backfill, growth_step
from cumulus.operators.monthly import hit_array_step, month_arrays, set_day_slots, sum_array_positions
from cumulus.operators.reports import funnel, grouping_report
from cumulus.operators.scd import scd2_backfill, scd2_step
from cumulus.plans import players as P
from cumulus.streaming.windows import sessionize

D = dt.date


def test_scd_runs_extend_change_and_single_period(spark):
    levels = {"ana": "xxyyy", "bo": "y"}
    rows = [(name, 10 + i, level) for name, seen in levels.items() for i, level in enumerate(seen)]
    src = spark.createDataFrame(rows, "name string, period int, level string")
    out = scd2_backfill(src, ["name"], "period", ["level"], "since", "until")
    got = {(r.name, r.since, r.until, r.level) for r in out.selectExpr("name AS name", "since", "until", "level").collect()}
    assert got == {("ana", 10, 11, "x"), ("ana", 12, 14, "y"), ("bo", 10, 10, "y")}


def test_scd_nulls_compare_equal_and_a_b_a_gives_three_runs(spark):
    src = spark.createDataFrame(
        [("k", 1, "A"), ("k", 2, None), ("k", 3, None), ("k", 4, "A"), ("j", 1, "A"), ("j", 2, "B"), ("j", 3, "A")],
        "k string, p int, v string",
    )
    out = scd2_backfill(src, ["k"], "p", ["v"], "s", "e")
    assert sorted(((r.k, r.s, r.e, r.v) for r in out.collect())) == [
        ("j", 1, 1, "A"), ("j", 2, 2, "B"), ("j", 3, 3, "A"),
        ("k", 1, 1, "A"), ("k", 2, 3, None), ("k", 4, 4, "A"),
    ]


def test_scd_step_keeps_absent_key_and_opens_new(spark):
    hist = spark.createDataFrame(
        [("a", "x", 1, 2), ("a", "y", 3, 4), ("b", "x", 2, 4), ("c", "z", 1, 1)], "k string, v string, s int, e int"
    )
    snap = spark.createDataFrame([("a", "y"), ("b", "w"), ("d", "q")], "k string, v string")
    out = scd2_step(hist, snap, ["k"], ["v"], "s", "e", 5)
    assert sorted(tuple(r) for r in out.select("k", "v", "s", "e").collect()) == [
        ("a", "x", 1, 2), ("a", "y", 3, 5), ("b", "w", 5, 5), ("b", "x", 2, 4), ("c", "z", 1, 1), ("d", "q", 5, 5)
    ]


def test_positional_sums_treat_missing_slots_as_zero(spark):
    src = spark.createDataFrame([("a", [5]), ("a", [None, 2, 4]), ("a", [1, 1]), ("b", []), ("c", None)], "k string, hits array<bigint>")
    out = sum_array_positions(src, ["k"], "hits", {"one": 0, "three": 2})
    assert {tuple(r) for r in out.select("k", "one", "three").collect()} == {("a", 6, 4), ("b", 0, 0), ("c", 0, 0)}


def test_team_vertex_keeps_latest_load(spark, scratch):
    from cumulus.plans import graph

    loads = [(7, "AB", "Larks", "Eastport", arena, 1950 + i, dt.datetime(2020, 1, day)) for i, (arena, day) in enumerate([("Old Hall", 3), ("New Hall", 9), ("First Hall", 1)])]
    schema = "team_id bigint, abbreviation string, nickname string, city string, arena string, year_founded int, updated_at timestamp"
    spark.createDataFrame(loads, schema).write.parquet(f"{scratch}/teams.parquet")
    (vertex,) = graph.team_vertices(spark, scratch).collect()
    assert (vertex.identifier, vertex.type) == (7, "team")
    assert (vertex.properties["arena"], vertex.properties["year_founded"]) == ("New Hall", "1951")


def test_scoring_tiers_are_strict(spark):
    df = spark.createDataFrame([(20.0,), (15.0,), (10.0,), (None,), (20.5,)], "v double")
    got = [r.t for r in df.select(tier("v", SCORING_TIERS, SCORING_DEFAULT).alias("t")).collect()]
    assert got == ["good", "average", "bad", "bad", "star"]


def test_cumulative_absent_season_keeps_history_and_counts_years(spark, scratch):
    rows = [("p", s, 20.5 + s - 2001) for s in (2001, 2003)]
    df = spark.createDataFrame(rows, "player_name string, season int, pts float")
    for c in ("age", "weight"):
        df = df.withColumn(c, F.lit(None).cast("int"))
    for c in ("height", "college", "country", "draft_year", "draft_round", "draft_number"):
        df = df.withColumn(c, F.lit("x"))
    df = df.withColumn("ast", F.lit(1.0).cast("float")).withColumn("reb", F.lit(1.0).cast("float"))
    df.write.parquet(f"{scratch}/player_seasons.parquet")
    snaps = {r.current_season: r for r in P.players_snapshots(spark, scratch).collect()}
    assert [len(snaps[y].seasons) for y in (2001, 2002, 2003)] == [1, 1, 2]
    assert [snaps[y].years_since_last_active for y in (2001, 2002, 2003)] == [0, 1, 0]
    assert [snaps[y].is_active for y in (2001, 2002, 2003)] == [True, False, True]


def test_bitmap_of_as_of_day_only(spark):
    df = spark.createDataFrame([(1, [D(2023, 3, 31)]), (2, [D(2023, 2, 27), D(2023, 2, 28)])], "u int, d array<date>")
    out = activity_metrics(datelist_to_bits(df, "d", D(2023, 3, 31)).drop("d")).orderBy("u").collect()
    assert out[0].datelist_int == 0x80000000 and out[0].daily_active and out[0].l7 == 1
    assert out[1].datelist_int == 1 and out[1].l32 == 1 and not out[1].weekly_active


def test_hit_array_first_seen_day_three_rerun_is_stable(spark):
    empty = spark.createDataFrame([], "user_id bigint, hit_array array<bigint>, month_start date, first_found_date date, date_partition date")
    today = spark.createDataFrame([(7, 2)], "user_id bigint, num_hits bigint")
    prev = hit_array_step(empty, spark.createDataFrame([], "user_id bigint, num_hits bigint"), "user_id", D(2023, 1, 2))
    once = hit_array_step(prev, today, "user_id", D(2023, 1, 3)).collect()
    twice = hit_array_step(prev, today, "user_id", D(2023, 1, 3)).collect()
    assert once == twice
    assert once[0].hit_array == [None, None, 2] and once[0].first_found_date == D(2023, 1, 3)


def test_metric_array_upsert_sets_slot_and_rerun_changes_nothing(spark):
    cur = spark.createDataFrame([], "user_id bigint, month_start date, metric_array array<float>")
    today = spark.createDataFrame([(7, 2)], "user_id bigint, n bigint")
    first = set_day_slots(cur, today, ["user_id"], D(2023, 2, 3), {"metric_array": "n"}, "float")
    again = set_day_slots(first, today, ["user_id"], D(2023, 2, 3), {"metric_array": "n"}, "float")
    row = again.collect()[0]
    assert row.metric_array == [0.0, 0.0, 2.0] + [0.0] * 25
    assert first.collect() == again.collect()


def test_month_arrays_fill_idle_days(spark):
    daily = spark.createDataFrame([(1, D(2023, 2, 3), 2)], "k int, date date, n bigint")
    row = month_arrays(daily, ["k"], {"a": "n"}, "bigint").collect()[0]
    assert len(row.a) == 28 and row.a[2] == 2 and sum(row.a) == 2


def test_growth_active_on_first_day_only(spark):
    act = spark.createDataFrame([(1, D(2023, 1, 1))], "user_id bigint, date date")
    rows = {r.date: r for r in growth_backfill(act, "user_id", D(2023, 1, 12)).collect()}
    daily = [rows[D(2023, 1, d)].daily_active_state for d in range(1, 5)]
    weekly = [rows[D(2023, 1, d)].weekly_active_state for d in range(1, 12)]
    assert daily == ["New", "Churned", "Stale", "Stale"]
    assert weekly == ["New"] + ["Retained"] * 7 + ["Churned", "Stale", "Stale"]


def test_growth_step_equals_backfill_over_gaps(spark):
    act = spark.createDataFrame(
        [(1, D(2023, 1, d)) for d in (1, 2, 5, 14)] + [(2, D(2023, 1, d)) for d in (3, 4)], "user_id bigint, date date"
    )
    end = D(2023, 1, 16)
    schema = "user_id bigint, first_active_date date, last_active_date date, daily_active_state string, weekly_active_state string, dates_active array<date>, date date"
    prev = spark.createDataFrame([], schema)
    out = []
    for i in range(16):
        d = D(2023, 1, 1) + dt.timedelta(days=i)
        prev = spark.createDataFrame(growth_step(prev, act.where(F.col("date") == d), "user_id", d).collect(), schema)
        out.extend(prev.collect())
    back = growth_backfill(act, "user_id", end).select(*prev.columns).collect()
    assert sorted(map(tuple, out)) == sorted(map(tuple, back))


def test_funnel_goal_at_same_instant_or_next_day_does_not_convert(spark):
    t = dt.datetime
    ev = spark.createDataFrame(
        [(1, t(2023, 1, 1, 10), "/a"), (1, t(2023, 1, 1, 10), "/api/v1/user"), (1, t(2023, 1, 1, 11), "/b"),
         (1, t(2023, 1, 2, 9), "/api/v1/user"), (2, t(2023, 1, 1, 8), "/a"), (2, t(2023, 1, 1, 9), "/api/v1/user"),
         (None, t(2023, 1, 1, 8), "/a")],
        "user_id bigint, event_time timestamp, url string",
    )
    out = {r.url: (r.num_hits, r.conversion_rate) for r in funnel(ev, "user_id", "event_time", "url", "/api/v1/user", 0).collect()}
    assert out == {"/a": (2, 0.5)}


def test_dashboard_unknown_stays_apart_from_overall(spark):
    df = spark.createDataFrame([("unknown", "x"), ("a", "x")], "os string, dev string")
    rep = grouping_report(df, {"both": ["os", "dev"], "os": ["os"]}, ["os", "dev"], [F.count(F.lit(1)).alias("n")])
    got = sorted((r.aggregation_level, r.os, r.dev, r.n) for r in rep.collect())
    assert got == [("both", "a", "x", 1), ("both", "unknown", "x", 1), ("os", "a", None, 1), ("os", "unknown", None, 1)]


def test_minutes_parse(spark):
    df = spark.createDataFrame([("12:30",), ("12",), (None,), ("12:30:00",), ("bad",)], "m string")
    assert [r.x for r in df.select(parse_minutes("m").alias("x")).collect()] == [12.5, 12.0, None, 12.5, None]


def test_pairs_in_a_game_with_a_repeated_row(spark):
    rows = spark.createDataFrame(
        [(1, 10, "A", 5.0), (1, 11, "A", 6.0), (1, 12, "B", 7.0)], "game_id int, player_id int, team string, pts double"
    )
    pairs = cooccurrence_pairs(rows.dropDuplicates(["game_id", "player_id"]), "game_id", "player_id", "team", "pts")
    got = sorted((r.subject, r.object, r.same_group, r.num_contexts) for r in pairs.collect())
    assert got == [(11, 10, True, 1), (12, 10, False, 1), (12, 11, False, 1)]


def test_sessions_split_only_beyond_the_gap(spark):
    t = dt.datetime
    df = spark.createDataFrame(
        [("ip", "h", t(2023, 1, 1, 0, 0, 0)), ("ip", "h", t(2023, 1, 1, 0, 5, 0)), ("ip", "h", t(2023, 1, 1, 0, 10, 1))],
        "ip string, host string, ts timestamp",
    )
    got = sorted((r.session_start, r.num_events) for r in sessionize(df, "ts", ["ip", "host"]).collect())
    assert [n for _, n in got] == [2, 1]


def test_pairs_of_a_context_are_complete(spark):
    import itertools
    import random

    rnd = random.Random(7)
    rows = [(g, p, rnd.choice("AB"), float(rnd.randint(0, 9))) for g in range(4) for p in range(g * 3, g * 3 + 12 + 20 * (g == 0))]
    df = spark.createDataFrame(rows, "game_id int, player_id int, team string, pts double")
    salted = cooccurrence_pairs(df, "game_id", "player_id", "team", "pts")
    brute = {}
    for g, members in itertools.groupby(sorted(rows), key=lambda r: r[0]):
        members = list(members)
        for x, y in itertools.permutations(members, 2):
            if x[1] > y[1]:
                k = (x[1], y[1], x[2] == y[2])
                n, sx, sy = brute.get(k, (0, 0.0, 0.0))
                brute[k] = (n + 1, sx + x[3], sy + y[3])
    got = {(r.subject, r.object, r.same_group): (r.num_contexts, r.subject_measure, r.object_measure) for r in salted.collect()}
    assert got == brute


def test_upsert_inserts_new_keys_and_overwrites_only_listed_columns(spark):
    from cumulus.operators.facts import upsert

    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "k int, name string, n int")
    updates = spark.createDataFrame([(2, "B", 99), (3, "c", 30)], "k int, name string, n int")
    got = sorted(tuple(r) for r in upsert(target, updates, ["k"], ["n"]).collect())
    assert got == [(1, "a", 10), (2, "b", 99), (3, "c", 30)]


def test_datelist_maps_merge_per_key(spark):
    from cumulus.operators.datelists import datelists_as_map, merge_datelist_maps

    df = spark.createDataFrame(
        [(1, "Chrome", [D(2023, 1, 1)]), (1, "Edge", [D(2023, 1, 2)])], "user_id int, browser_type string, dates_active array<date>"
    )
    m = datelists_as_map(df, "user_id", "browser_type").collect()[0].dates_by
    assert m == {"Chrome": [D(2023, 1, 1)], "Edge": [D(2023, 1, 2)]}
    two = spark.createDataFrame([({"x": [D(2023, 1, 2)]}, {"x": [D(2023, 1, 1), D(2023, 1, 2)], "y": [D(2023, 1, 3)]})],
                                "a map<string,array<date>>, b map<string,array<date>>")
    merged = two.select(merge_datelist_maps("a", "b").alias("m")).collect()[0].m
    assert merged == {"x": [D(2023, 1, 1), D(2023, 1, 2)], "y": [D(2023, 1, 3)]}


def test_bitmap_without_today_uses_the_day_before_as_top_bit(spark):
    from cumulus.functions.bits import datelist_bits

    as_of = D(2023, 3, 31)
    df = spark.createDataFrame([([as_of, D(2023, 3, 30), D(2023, 2, 27)],)], "d array<date>")
    row = df.select(
        datelist_bits("d", F.lit(as_of)).alias("a"), datelist_bits("d", F.lit(as_of), include_today=False).alias("b")
    ).first()
    assert row.a == 0x80000000 + 0x40000000
    assert row.b == 0x80000000 + 1


def test_datelist_step_can_keep_newest_first(spark):
    from cumulus.operators.datelists import datelist_step

    prev = spark.createDataFrame([(1, [D(2023, 1, 2), D(2023, 1, 1)], D(2023, 1, 2))], "k int, dates_active array<date>, date date")
    today = spark.createDataFrame([(1,)], "k int")
    row = datelist_step(prev, today, ["k"], D(2023, 1, 3), newest_first=True).first()
    assert row.dates_active == [D(2023, 1, 3), D(2023, 1, 2), D(2023, 1, 1)]


def test_dimension_join_defaults_and_upper_cases(spark):
    from cumulus.operators.enrich import join_dimension

    fact = spark.createDataFrame([(1, "/a"), (2, "/b"), (None, "/c")], "device_id int, url string")
    dim = spark.createDataFrame([(1, "chrome")], "device_id int, browser_type string")
    out = join_dimension(fact, dim, "device_id", "left", defaults={"browser_type": "unknown"}, upper=["browser_type"])
    assert sorted((r.url, r.browser_type) for r in out.collect()) == [("/a", "CHROME"), ("/b", "UNKNOWN"), ("/c", "UNKNOWN")]


def test_only_plain_numbers_count_as_minutes_and_addresses(spark):
    from cumulus.functions.text import ipv4_to_long

    texts = ["12:30", "12", "12:30:00", "NaN", "12d", "12:3f", "", ":30", "12:", None, "12.0:30"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.m for r in df.select("i", parse_minutes("t").alias("m")).orderBy("i").collect()]
    assert got == [12.5, 12.0, 12.5, None, None, None, None, None, None, None, 12.5]
    ips = spark.createDataFrame([("1.2.3.4",), ("1.2.3.4\n",), ("1.2.3.256",)], "ip string")
    assert [r.n for r in ips.select(ipv4_to_long("ip").alias("n")).collect()] == [16909060, None, None]


def test_leaders_keep_ties_and_skip_places(spark):
    from cumulus.operators.reports import leaders

    df = spark.createDataFrame([("a", 5, "x"), ("a", 5, "x"), ("a", 5, "y"), ("a", 3, "z"), ("a", None, "n"), ("b", 1, "w")], "g string, v int, name string")
    top = sorted((r.name, r.place) for r in leaders(df, "v", 3, by=["g"], place="place").collect())
    assert top == [("w", 1), ("x", 1), ("x", 1), ("y", 1)]
    assert len(leaders(df, "v").collect()) == 3 and len(leaders(df, "v", 4).collect()) == 4


def test_deduplication_keeps_the_first_row_in_a_stated_order(spark):
    from cumulus.operators.facts import deduplicate

    df = spark.createDataFrame([(1, 5, "late"), (1, 2, "b"), (1, 2, "a"), (None, 1, "n"), (None, 0, "m")], "k int, t int, v string")
    assert {tuple(r) for r in deduplicate(df, ["k"], [F.col("t"), F.col("v")]).collect()} == {(1, 2, "a"), (None, 0, "m")}
