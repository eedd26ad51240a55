"""Physical plan properties: no shuffle where the layout provides the
partitioning, no Python evaluation, pushed-down filters and pruned scans."""

import contextlib
import io


from cumulus.plans import games, graph, matches, web_activity, web_analytics


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_bucketed_match_join_moves_no_rows(spark, tiny):
    md, mt, me = matches.bucketed_match_tables(spark, tiny)
    text = plan(matches.player_match_facts(md, mt, me))
    assert "Exchange" not in text
    assert "BroadcastExchange" not in text
    assert "SortMergeJoin" in text


def test_jobs_stay_in_the_jvm(spark, tiny):
    for job in (
        web_activity.daily_growth_state_counts, web_activity.user_datelist_int, web_analytics.signup_funnel,
        web_analytics.experiment_readout, games.team_best_90_game_stretch, graph.player_player_edges,
    ):
        text = plan(job(spark, tiny))
        assert "EvalPython" not in text and "PythonUDF" not in text, job.__name__


def test_event_scans_prune_columns_and_push_filters(spark, tiny):
    text = plan(web_activity.daily_growth_state_counts(spark, tiny))
    assert "GreaterThanOrEqual(event_time," in text and "IsNotNull(user_id)" in text
    assert "ReadSchema: struct<user_id:bigint,event_time:timestamp>" in text


def test_funnel_has_one_join_and_no_pairwise_self_join(spark, tiny):
    text = plan(web_analytics.signup_funnel(spark, tiny))
    assert text.count("Join type:") == 1
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def test_bitmaps_need_no_shuffle_beyond_the_date_list(spark, tiny):
    text = plan(web_activity.user_datelist_int(spark, tiny))
    assert text.count("Exchange (") <= 1


def test_clustered_layout_sorts_rows_inside_each_file(spark, tiny):
    from cumulus.plans import layout

    out = layout.web_events_layout_write(spark, tiny)
    files = out.inputFiles()
    assert files
    for f in files[:5]:
        hosts = [r.host for r in spark.read.parquet(f).select("host").collect()]
        assert hosts == sorted(hosts)
    assert out.count() == spark.read.parquet(f"{tiny}/web_events.parquet").count()


def test_hits_are_dealt_out_before_their_texts_are_sorted(spark, tiny):
    from cumulus.plans import acquisition

    text = plan(acquisition.user_touchpoints(spark, tiny)).split("(1) Scan")[0]
    assert text.rindex("Exchange") > text.rindex("Sort (")


def test_channel_trend_deals_hits_out_before_sorting_them(spark, tiny):
    from cumulus.plans import acquisition

    text = plan(acquisition.acquisition_channel_trend(spark, tiny)).split("(1) Scan")[0]
    assert text.rindex("Exchange") > text.rindex("Sort (")


def test_stored_date_lists_are_not_sorted_again_each_day(spark):
    import datetime as dt

    from cumulus.operators.datelists import datelist_map_step

    day = dt.date(2023, 2, 1)
    prev = spark.createDataFrame(
        [(1, {"A": [day - dt.timedelta(32), day - dt.timedelta(1)], "B": [day - dt.timedelta(32)]}, {"A": (1 << 31) + 1, "B": 1}), (2, {"A": [day - dt.timedelta(1)]}, {"A": 1 << 31})],
        "user_id long, dates map<string,array<date>>, bits map<string,long>",
    )
    today = spark.createDataFrame([(1, "A"), (1, "C"), (3, "A"), (3, "A")], "user_id long, browser string")
    step = datelist_map_step(prev, today, "user_id", "browser", day, "dates", "bits")
    assert {r.user_id: r.bits for r in step.collect()} == {1: {"A": 3 << 30, "B": 0, "C": 1 << 31}, 2: {"A": 1 << 30}, 3: {"A": 1 << 31}}
    assert {r.user_id: {k: len(v) for k, v in r.dates.items()} for r in step.collect()} == {1: {"A": 3, "B": 1, "C": 1}, 2: {"A": 1}, 3: {"A": 1}}
    assert "array_sort" not in plan(step) and "array_distinct" not in plan(step)
