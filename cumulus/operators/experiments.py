"""Experiment assignment and readout.

Units are assigned to cells from a salted MD5 of their id, which is stable
across processes and machines (unlike a per-process hash), so assignment can
be recomputed anywhere, including in SQL engines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.functions.text import md5_bucket

BUCKET_SPACE = 1 << 32


def assign_cell(unit: str, salt: str, cells: Sequence[tuple[str, float]]) -> tuple[Column, Column]:
    """(bucket, cell) expressions: the bucket is the first 8 hex digits of
    md5(salt || unit) and the cell is the first whose cumulative weight range
    holds it.  Weights are shares of the bucket space and sum to 1."""
    bucket = md5_bucket(salt, unit)
    cell = None
    bound = 0.0
    for i, (name, weight) in enumerate(cells):
        bound += weight
        if i == len(cells) - 1:
            cell = F.lit(name) if cell is None else cell.otherwise(F.lit(name))
        else:
            cond = bucket < F.lit(int(round(bound * BUCKET_SPACE)))
            cell = F.when(cond, F.lit(name)) if cell is None else cell.when(cond, F.lit(name))
    return bucket, cell


def experiment_readout(units: DataFrame, cell: str, converted: str, metric: str, control: str) -> DataFrame:
    """Per cell: units, conversions, conversion rate, mean and sample variance
    of ``metric``; for other cells, the lift over control, a pooled
    two-proportion z statistic and Welch's t statistic for the metric.

    ``units`` has one row per unit.  The per-cell aggregate is one row per
    cell, so comparing with control is a window over a handful of rows.
    """
    per = units.groupBy(cell).agg(
        F.count(F.lit(1)).alias("units"),
        F.count_if(F.col(converted)).alias("converted_units"),
        F.avg(F.col(metric).cast("double")).alias("mean_hits"),
        F.var_samp(F.col(metric).cast("double")).alias("var_hits"),
    ).withColumn("conversion_rate", F.try_divide(F.col("converted_units").cast("double"), F.col("units")))
    every = Window.partitionBy(F.lit(1))

    def ctl(c: str) -> Column:
        return F.first(F.when(F.col(cell) == control, F.col(c)), ignorenulls=True).over(every)

    n, n0 = F.col("units").cast("double"), ctl("units").cast("double")
    x, x0 = F.col("converted_units").cast("double"), ctl("converted_units").cast("double")
    lift = F.col("conversion_rate") - ctl("conversion_rate")
    pooled = F.try_divide(x + x0, n + n0)
    z_den = F.sqrt(pooled * (F.lit(1.0) - pooled) * (F.try_divide(F.lit(1.0), n) + F.try_divide(F.lit(1.0), n0)))
    t_den = F.sqrt(F.try_divide(F.col("var_hits"), n) + F.try_divide(ctl("var_hits"), n0))
    is_ctl = F.col(cell) == control
    return per.select(
        cell,
        "units",
        "converted_units",
        "conversion_rate",
        F.when(~is_ctl, lift).alias("conversion_lift"),
        F.when(~is_ctl, F.try_divide(lift, z_den)).alias("z_score"),
        "mean_hits",
        "var_hits",
        F.when(~is_ctl, F.try_divide(F.col("mean_hits") - ctl("mean_hits"), t_den)).alias("welch_t"),
    )
