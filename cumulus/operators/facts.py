"""Fact-table building blocks: duplicates, deduplication, checks and rates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def find_duplicates(df: DataFrame, keys: Sequence[str], count_col: str = "row_count") -> DataFrame:
    """Keys occurring more than once, with their row counts."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)


def deduplicate(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] | None = None) -> DataFrame:
    """One whole input row per key.

    With ``order_by`` it is the row on which those expressions are smallest,
    compared in turn with NULL first; without it any one where they differ.
    Rows of a key are reduced in each task before the shuffle.
    """
    keys = list(keys)
    if order_by is None:
        return df.dropDuplicates(keys)
    first = F.min_by(F.struct(*df.columns), F.struct(*order_by))
    return df.groupBy(*[F.col(k).alias(f"_key_{k}") for k in keys]).agg(first.alias("_row")).select("_row.*")


def check_contract(
    df: DataFrame,
    key: str,
    not_null: Sequence[str],
    domains: Mapping[str, tuple[Sequence, bool]],
    consistency: Mapping[str, Column],
) -> DataFrame:
    """Violation counts, one row per (check_name, column_name).

    * ``primary_key``: distinct non-NULL key values held by two or more rows;
    * ``not_null``: rows with a NULL in each listed column;
    * ``domain``: rows whose value is outside the allowed values; the flag
      says whether NULL counts as a violation;
    * ``consistency``: rows where the given condition is not true.

    Two aggregation levels (per key, then overall) give every count in one
    pass without joins.
    """
    per_key_aggs = [F.count(F.lit(1)).alias("_rows")]
    names = []
    for c in not_null:
        per_key_aggs.append(F.count_if(F.col(c).isNull()).alias(f"not_null|{c}"))
        names.append(("not_null", c))
    for c, (values, null_counts) in domains.items():
        inside = F.col(c).isin(*values)
        bad = ~F.coalesce(inside, F.lit(not null_counts)) if null_counts else F.coalesce(~inside, F.lit(False))
        per_key_aggs.append(F.count_if(bad).alias(f"domain|{c}"))
        names.append(("domain", c))
    for c, cond in consistency.items():
        per_key_aggs.append(F.count_if(~F.coalesce(cond, F.lit(False))).alias(f"consistency|{c}"))
        names.append(("consistency", c))
    per_key = df.groupBy(key).agg(*per_key_aggs)
    totals = per_key.agg(
        F.count_if(F.col(key).isNotNull() & (F.col("_rows") > 1)).cast("bigint").alias(f"primary_key|{key}"),
        *[F.sum(F.col(f"`{a}|{b}`")).cast("bigint").alias(f"{a}|{b}") for a, b in names],
    )
    pairs = [("primary_key", key), *names]
    stacked = F.inline(
        F.array(
            *[
                F.struct(F.lit(a).alias("check_name"), F.lit(b).alias("column_name"),
                         F.coalesce(F.col(f"`{a}|{b}`"), F.lit(0).cast("bigint")).alias("violations"))
                for a, b in pairs
            ]
        )
    )
    return totals.select(stacked)


def flag_rates(
    df: DataFrame, by: Sequence[str], flag: str, measure: str, names: Mapping[str, str]
) -> DataFrame:
    """Rows, total of ``measure``, flagged rows and flagged share per group."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias(names["rows"]),
        F.sum(measure).cast("bigint").alias(names["total"]),
        F.count_if(F.col(flag)).alias(names["flagged"]),
    ).withColumn(names["share"], F.col(names["flagged"]) / F.col(names["rows"]))


def contains_flag(col: str, token: str) -> Column:
    """True when the text contains ``token`` (case-sensitive); NULL is false."""
    return F.coalesce(F.col(col).contains(token), F.lit(False))


def upsert(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], update_cols: Sequence[str], newest: Sequence[str] = ()
) -> DataFrame:
    """Insert rows with new keys; for existing keys overwrite only
    ``update_cols`` and keep the target's other columns.  With ``newest``, an
    existing row is overwritten only if the update is larger in those columns,
    compared in turn, so older updates that arrive again change nothing.

    A full outer join on the keys with presence flags; the caller writes the
    result to a staging location before replacing the stored rows, since a
    job must not overwrite files it is still reading.
    """
    keys = list(keys)
    others = [c for c in target.columns if c not in keys]
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in others], F.lit(True).alias("_in_t"))
    u = updates.select(*keys, *[F.col(c).alias(f"_u_{c}") for c in updates.columns if c not in keys], F.lit(True).alias("_in_u"))
    j = t.join(u, keys, "full")
    side = lambda s: F.struct(*[F.col(f"_{s}_{c}").alias(c) for c in newest])
    changed = F.col("_in_u").isNotNull()
    if newest:
        changed = changed & (F.col("_in_t").isNull() | (side("u") > side("t")))
    out = []
    for c in others:
        if c in update_cols:
            out.append(F.when(changed, F.col(f"_u_{c}")).otherwise(F.col(f"_t_{c}")).alias(c))
        elif c in updates.columns:
            out.append(F.when(F.col("_in_t").isNotNull(), F.col(f"_t_{c}")).otherwise(F.col(f"_u_{c}")).alias(c))
        else:
            out.append(F.col(f"_t_{c}").alias(c))
    return j.select(*keys, *out).select(*target.columns)
