"""Type 2 slowly changing dimensions from periodic snapshots.

A run is a maximal stretch of consecutive periods of one key in which every
tracked column stays equal; NULLs compare equal, and A, B, A gives three runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _same(a_prefix: str, b_prefix: str, tracked: Sequence[str]) -> Column:
    cond = None
    for t in tracked:
        c = F.col(f"{a_prefix}{t}").eqNullSafe(F.col(f"{b_prefix}{t}"))
        cond = c if cond is None else cond & c
    return cond


def scd2_backfill(
    snapshots: DataFrame,
    keys: Sequence[str],
    period_col: str,
    tracked: Sequence[str],
    start_col: str,
    end_col: str,
    last: Sequence[str] = (),
    split_on_gap: bool = True,
) -> DataFrame:
    """Collapse snapshots into inclusive runs.

    A new run starts at a key's first period, when a tracked value changes
    (null-safely) and, with ``split_on_gap``, after a missing period.  Columns
    in ``last`` are taken from the run's last snapshot.  The window is per key,
    so it holds at most one row per period.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(period_col)
    prev_period = F.lag(period_col).over(w)
    change = prev_period.isNull()
    for t in tracked:
        change = change | ~F.col(t).eqNullSafe(F.lag(t).over(w))
    if split_on_gap:
        change = change | (F.col(period_col) - prev_period > 1)
    runs = snapshots.withColumn("_run", F.sum(change.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    aggs = [F.first(t).alias(t) for t in tracked]
    aggs += [F.max_by(c, period_col).alias(c) for c in last]
    return runs.groupBy(*keys, "_run").agg(
        *aggs,
        F.min(period_col).alias(start_col),
        F.max(period_col).alias(end_col),
    ).drop("_run")


def scd2_step(
    history: DataFrame,
    snapshot: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    start_col: str,
    end_col: str,
    period: int,
    last: Sequence[str] = (),
) -> DataFrame:
    """Advance a history by one period with that period's snapshot.

    Runs closed before the previous period are kept as they are.  Open runs
    (ending at ``period - 1``) are extended when the snapshot's tracked values
    equal theirs, and otherwise kept beside a new one-period run.  Keys absent
    from the snapshot keep their run; new keys open a run.
    """
    keys = list(keys)
    cols = [*tracked, *last]
    closed = history.where(F.col(end_col) < F.lit(period - 1)).select(*keys, *cols, start_col, end_col)
    open_ = history.where(F.col(end_col) == F.lit(period - 1)).select(
        *keys, *[F.col(c).alias(f"_o_{c}") for c in cols], F.col(start_col).alias("_o_start"), F.lit(True).alias("_o")
    )
    snap = snapshot.select(*keys, *[F.col(c).alias(f"_n_{c}") for c in cols], F.lit(True).alias("_n"))
    j = open_.join(snap, keys, "full")
    has_old, has_new = F.col("_o").isNotNull(), F.col("_n").isNotNull()
    extend = has_old & has_new & _same("_o_", "_n_", tracked)
    p = F.lit(period)

    def run(src: str, start: Column, end: Column) -> Column:
        return F.struct(
            *[F.col(f"{src}{c}").alias(c) for c in cols], start.alias(start_col), end.alias(end_col)
        )

    old_run = F.struct(
        *[F.col(f"_o_{t}").alias(t) for t in tracked],
        *[F.when(extend, F.col(f"_n_{c}")).otherwise(F.col(f"_o_{c}")).alias(c) for c in last],
        F.col("_o_start").alias(start_col),
        F.when(extend, p).otherwise(p - 1).alias(end_col),
    )
    new_run = run("_n_", p, p)
    rows = (
        F.when(~has_old, F.array(new_run))
        .when(~has_new | extend, F.array(old_run))
        .otherwise(F.array(old_run, new_run))
    )
    advanced = j.select(*keys, F.inline(rows))
    return closed.unionByName(advanced)


def state_changes(active_now: Column, active_before: Column, is_first: Column) -> Column:
    """League status from activity this period and the period before."""
    return (
        F.when(is_first, "New")
        .when(active_before & active_now, "Continued Playing")
        .when(active_before, "Retired")
        .when(active_now, "Returned from Retirement")
        .otherwise("Stayed Retired")
    )
