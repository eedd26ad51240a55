"""Threshold classification (strictly greater-than tiers)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scoring tiers for points per game: above 20, above 15, above 10, else bad.
SCORING_TIERS = ((20, "star"), (15, "good"), (10, "average"))
SCORING_DEFAULT = "bad"

# Quality tiers for mean film rating: above 8, above 7, above 6, else bad.
QUALITY_TIERS = ((8, "star"), (7, "good"), (6, "average"))
QUALITY_DEFAULT = "bad"


def tier(value: Column | str, thresholds: Sequence[tuple[float, str]], default: str) -> Column:
    """First label whose threshold the value strictly exceeds; NULL gets ``default``."""
    col = F.col(value) if isinstance(value, str) else value
    expr = None
    for bound, label in thresholds:
        cond = col > F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)
