"""Period-by-period loads: each period's snapshot from the previous one.

Incremental tables are stored partitioned by their period column.  A load of
period ``p`` reads only partition ``p - 1`` and that period's input, and
replaces only partition ``p``, so rerunning a period is harmless and a failed
run resumes where it stopped.  Writing each period also cuts the lineage, so
plans stay small however many periods are loaded.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cumulus.sources.storage import empty, read_partition, read_stored, write_partitions


def day_range(start: _dt.date, end: _dt.date) -> list[_dt.date]:
    return [start + _dt.timedelta(days=i) for i in range((end - start).days + 1)]


def load_periods(
    spark: SparkSession,
    target: str,
    schema: StructType,
    column: str,
    periods: Iterable,
    previous: Callable,
    build: Callable[[DataFrame, object], DataFrame],
    since: Callable | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run ``build(prev_snapshot, period)`` for each period and store it.

    ``previous(p)`` names the period before ``p``, or None when ``p`` starts
    afresh (a new month, say).  The previous snapshot is empty only at the
    beginning of a table, or of the stretch that begins at ``since(p)``: if
    earlier periods are stored but the previous one is not, the load stops
    with an error instead of starting history anew.
    With ``resume``, periods already stored are skipped, so a load stopped by
    a failed job continues after the last period it wrote (each period's
    write replaces its partition atomically, so a stored one is complete).
    Returns the whole stored table.
    """
    done = stored_periods(spark, target, schema, column)
    for p in periods:
        if resume and p in done:
            continue
        before = previous(p)
        prev = None if before is None else read_partition(spark, target, schema, column, before)
        if prev is None:
            earlier = [d for d in done if d < p and (since is None or d >= since(p))]
            if before is not None and earlier:
                raise ValueError(f"{target} holds {column}={max(earlier)} but not {before}; load that before {p}")
            prev = empty(spark, schema)
        write_partitions(build(prev, p).select(*schema.fieldNames()), target, column)
    return read_stored(spark, target, schema)


def stage_by_period(df: DataFrame, path: str, column: str = "date") -> DataFrame:
    """Store an input partitioned by period, so each period's load reads its own
    partition instead of the whole input."""
    write_partitions(df, path, column, cluster=True)
    return read_stored(df.sparkSession, path, df.schema)


def stored_periods(spark: SparkSession, target: str, schema: StructType, column: str) -> set:
    """Period values already stored in ``target`` (one row per period, so the
    set is bounded by the calendar, not by the data)."""
    try:
        rows = read_stored(spark, target, schema)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()
    return {r[0] for r in rows.select(column).distinct().collect()}
