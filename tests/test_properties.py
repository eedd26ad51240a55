"""Operators against brute-force Python on random small inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cumulus.functions.bits import datelist_bits
from cumulus.operators.growth import growth_backfill
from cumulus.operators.scd import scd2_backfill
from cumulus.operators.sequences import best_stretch, longest_streak

D0 = dt.date(2023, 1, 1)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

activity = st.dictionaries(st.integers(1, 4), st.sets(st.integers(0, 20), min_size=1, max_size=8), min_size=1, max_size=4)


def brute_growth(days_by_user, end):
    out = {}
    for u, days in days_by_user.items():
        first = min(days)
        for d in range(first, end + 1):
            before = [x for x in days if x < d]
            g = d - max(before) if before else None
            active = d in days
            if d == first:
                daily = weekly = "New"
            else:
                daily = "Retained" if active and g == 1 else "Resurrected" if active else "Churned" if g == 1 else "Stale"
                weekly = "Retained" if g <= 7 else "Resurrected" if active else "Churned" if g == 8 else "Stale"
            out[(u, d)] = (daily, weekly, sorted(x for x in days if x <= d))
    return out


@SETTINGS
@given(activity)
def test_growth_states_match_brute_force(spark, days_by_user):
    end = 22
    rows = [(u, D0 + dt.timedelta(days=d)) for u, ds in days_by_user.items() for d in ds] * 2
    df = spark.createDataFrame(rows, "user_id int, date date")
    got = {
        (r.user_id, (r.date - D0).days): (r.daily_active_state, r.weekly_active_state, [(x - D0).days for x in r.dates_active])
        for r in growth_backfill(df, "user_id", D0 + dt.timedelta(days=end)).collect()
    }
    assert got == brute_growth(days_by_user, end)


values = st.lists(st.sampled_from(["A", "B", None]), min_size=1, max_size=12)


@SETTINGS
@given(st.lists(values, min_size=1, max_size=3))
def test_scd_runs_match_brute_force(spark, series):
    rows = [(k, p, v) for k, vs in enumerate(series) for p, v in enumerate(vs)]
    df = spark.createDataFrame(rows, "k int, p int, v string")
    got = sorted((r.k, r.s, r.e, r.v or "") for r in scd2_backfill(df, ["k"], "p", ["v"], "s", "e").collect())
    want = []
    for k, vs in enumerate(series):
        start = 0
        for p in range(1, len(vs) + 1):
            if p == len(vs) or vs[p] != vs[start]:
                want.append((k, start, p - 1, vs[start] or ""))
                start = p
    assert got == sorted(want)


@SETTINGS
@given(st.lists(st.integers(-5, 40), max_size=10))
def test_bitmap_matches_sum_of_powers(spark, offsets):
    as_of = dt.date(2023, 3, 31)
    dates = [as_of - dt.timedelta(days=o) for o in offsets]
    df = spark.createDataFrame([(dates,)], "d array<date>")
    got = df.select(datelist_bits("d", F.lit(as_of)).alias("b")).first().b
    assert got == sum(2 ** (31 - o) for o in set(offsets) if 0 <= o <= 31)


games = st.lists(st.tuples(st.integers(0, 6), st.one_of(st.none(), st.integers(0, 20))), min_size=1, max_size=25)


@SETTINGS
@given(st.lists(games, min_size=1, max_size=3))
def test_streaks_and_stretches_match_brute_force(spark, per_key):
    rows = []
    for k, gs in enumerate(per_key):
        for i, (day, pts) in enumerate(gs):
            rows.append((k, D0 + dt.timedelta(days=day), i, pts))
    df = spark.createDataFrame(rows, "k int, day date, gid int, pts int")
    streak = {r.k: r.s for r in longest_streak(df, ["k"], "day", ["gid"], F.col("pts") > 10, "s").collect()}
    stretch = {r.k: r.w for r in best_stretch(df, ["k"], "day", ["gid"], (F.col("pts") > 10).cast("int"), 3, "w").collect()}
    for k, gs in enumerate(per_key):
        ordered = [pts for _, _, pts in sorted((day, i, pts) for i, (day, pts) in enumerate(gs))]
        ok = [p is not None and p > 10 for p in ordered]
        best = run = 0
        for flag in ok:
            run = run + 1 if flag else 0
            best = max(best, run)
        assert streak[k] == best
        windows = [sum(ok[max(0, i - 2): i + 1]) for i in range(len(ok))]
        assert stretch[k] == max(windows)
