"""Cumulative dimensions: one row per (entity, period) carrying its history.

A snapshot row holds the entity's history array up to the period, its static
attributes, a tier computed from the latest active period, whether the entity
is active in the period and how many periods have passed since it was.

``cumulate_step`` builds period ``p`` from the stored snapshot of ``p - 1``
and period ``p``'s facts; ``cumulate_backfill`` builds every snapshot in one
pass.  Both give the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How a static attribute combines across periods: the latest non-NULL value,
# or the greatest value seen.
LATEST = "latest"
GREATEST = "greatest"


def cumulate_step(
    prev: DataFrame,
    cur: DataFrame,
    key: str,
    period_col: str,
    period: int,
    history_col: str,
    items_col: str,
    statics: Mapping[str, str],
    value_col: str,
    classify: Callable[[Column], Column],
    class_col: str,
    active_col: str = "is_active",
    since_col: str | None = None,
) -> DataFrame:
    """Snapshot of ``period`` from the previous snapshot and this period.

    ``cur`` has one row per key with ``items_col`` (this period's history
    elements, in order), the static columns and ``value_col`` (the value the
    tier is computed from).  Active keys append their items and get a fresh
    tier; absent keys are carried forward with their last tier.
    """
    p_cols = [history_col, class_col, *statics] + ([since_col] if since_col else [])
    p = prev.select(key, *[F.col(c).alias(f"_p_{c}") for c in p_cols])
    c = cur.select(
        key,
        F.col(items_col).alias("_items"),
        *[F.col(s).alias(f"_c_{s}") for s in statics],
        F.col(value_col).alias("_value"),
    ).withColumn("_active", F.lit(True))
    j = p.join(c, key, "full")
    active = F.coalesce(F.col("_active"), F.lit(False))
    out = [key]
    for s, how in statics.items():
        if how == GREATEST:
            out.append(F.greatest(F.col(f"_p_{s}"), F.col(f"_c_{s}")).alias(s))
        else:
            out.append(F.coalesce(F.col(f"_c_{s}"), F.col(f"_p_{s}")).alias(s))
    hist_type = prev.schema[history_col].dataType.simpleString()
    out.append(
        F.when(
            active,
            F.concat(F.coalesce(F.col(f"_p_{history_col}"), F.array().cast(hist_type)), F.col("_items")),
        )
        .otherwise(F.col(f"_p_{history_col}"))
        .alias(history_col)
    )
    out.append(F.when(active, classify(F.col("_value"))).otherwise(F.col(f"_p_{class_col}")).alias(class_col))
    if since_col:
        out.append(
            F.when(active, F.lit(0)).otherwise(F.col(f"_p_{since_col}") + 1).cast("int").alias(since_col)
        )
    out.append(active.alias(active_col))
    out.append(F.lit(period).cast("int").alias(period_col))
    return j.select(*out)


def cumulate_backfill(
    facts: DataFrame,
    key: str,
    period_col: str,
    end: int,
    history_col: str,
    items_col: str,
    statics: Mapping[str, str],
    value_col: str,
    classify: Callable[[Column], Column],
    class_col: str,
    out_period_col: str,
    active_col: str = "is_active",
    since_col: str | None = None,
    as_of: int | None = None,
) -> DataFrame:
    """Every snapshot from each key's first period through ``end`` in one pass.

    ``facts`` has one row per (key, period) with the same columns ``cur`` has
    in :func:`cumulate_step`.  One shuffle gathers each key's periods (bounded
    by the number of periods); snapshots come from ``explode(sequence)`` and
    array filters, with no theta join.  ``as_of`` builds that one snapshot.
    """
    fields = [period_col, items_col, *statics, value_col]
    facts = facts.where(F.col(period_col) <= F.lit(end if as_of is None else as_of))
    per_key = facts.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("_h"),
        F.min(period_col).alias("_first"),
    )
    if as_of is None:
        periods = F.explode(F.sequence(F.col("_first"), F.lit(end))).alias("_cur")
        snap = per_key.select(key, "_h", periods)
    else:
        snap = per_key.where(F.col("_first") <= F.lit(as_of)).select(key, "_h", F.lit(as_of).alias("_cur"))
    cur = F.col("_cur")
    so_far = F.filter("_h", lambda h: h[period_col] <= cur)
    latest = F.try_element_at(so_far, F.lit(-1))
    out = [key]
    for s, how in statics.items():
        values = F.transform(so_far, _field(s))
        if how == GREATEST:
            out.append(F.array_max(values).alias(s))
        else:
            out.append(F.try_element_at(F.filter(values, lambda x: x.isNotNull()), F.lit(-1)).alias(s))
    out.append(F.flatten(F.transform(so_far, lambda h: h[items_col])).alias(history_col))
    out.append(classify(latest[value_col]).alias(class_col))
    if since_col:
        out.append((cur - latest[period_col]).cast("int").alias(since_col))
    out.append((latest[period_col] == cur).alias(active_col))
    out.append(cur.cast("int").alias(out_period_col))
    return snap.select(*out)


def _field(name: str):
    return lambda h: h[name]


def unnest_history(df: DataFrame, keys: list[str], history_col: str) -> DataFrame:
    """History array back to one row per element."""
    return df.select(*keys, F.inline(history_col))


def history_ratio(df: DataFrame, history_col: str, field: str) -> Column:
    """Latest element's ``field`` over the first element's; a first value of 0
    divides by 1; NULL when either is NULL."""
    first = F.try_element_at(F.col(history_col), F.lit(1))[field].cast("double")
    last = F.try_element_at(F.col(history_col), F.lit(-1))[field].cast("double")
    return last / F.when(first == 0, F.lit(1.0)).otherwise(first)
