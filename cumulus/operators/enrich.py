"""Attaching dimension attributes to facts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    defaults: dict | None = None,
    upper: Sequence[str] = (),
) -> DataFrame:
    """Join a fact to a dimension.

    Every dimension row with an equal key pairs with the fact row, so a key
    listed twice pairs twice; NULL keys never match.  ``defaults`` fills
    NULLs per column (also for fact rows a left join leaves unmatched) and
    ``upper`` upper-cases the named text columns.  Whether the dimension is
    broadcast is left to the planner, which knows its size in bytes.
    """
    keys = [on] if isinstance(on, str) else list(on)
    out = fact.join(dim.dropna(subset=keys), keys, how)
    for c, value in (defaults or {}).items():
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(value)))
    for c in upper:
        out = out.withColumn(c, F.upper(F.col(c)))
    return out
