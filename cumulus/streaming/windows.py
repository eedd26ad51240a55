"""Event-time windows and sessions over parsed hits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_event_time(df: DataFrame, ts: str, delay: str = "15 seconds") -> DataFrame:
    """Bound disorder: state for windows older than the watermark is dropped
    and later rows for them are ignored."""
    return df.withWatermark(ts, delay)


def tumbling_counts(df: DataFrame, ts: str, keys: Sequence[str], size: str = "5 minutes") -> DataFrame:
    """Rows per aligned window and key; NULL keys form their own groups."""
    agg = df.groupBy(F.window(ts, size).alias("_w"), *keys).agg(F.count(F.lit(1)).alias("num_hits"))
    return agg.select(
        F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *keys, "num_hits"
    )


def sessionize(df: DataFrame, ts: str, keys: Sequence[str], gap: str = "5 minutes") -> DataFrame:
    """Sessions per key: a new session starts when the gap to the previous
    row exceeds ``gap`` (rows exactly ``gap`` apart share a session).
    ``session_end`` is the last row's time plus the gap."""
    agg = df.groupBy(*keys, F.session_window(ts, gap).alias("_s")).agg(F.count(F.lit(1)).alias("num_events"))
    return agg.select(
        *keys, F.col("_s.start").alias("session_start"), F.col("_s.end").alias("session_end"), "num_events"
    )


def merge_sessions(sessions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join a key's sessions that overlap or touch, adding up their rows."""
    ordered = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    reached = F.max("session_end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("session_start") > reached, F.lit(True)).cast("int")
    numbered = sessions.withColumn("_opens", opens).withColumn("_n", F.sum("_opens").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_n").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("num_events").alias("num_events")
    ).drop("_n")


def join_over_midnight(parts: DataFrame, keys: Sequence[str], day: str, gap: str = "5 minutes") -> DataFrame:
    """Whole sessions from ``parts`` that were cut at midnight, ``day`` by day.

    Only parts that end within ``gap`` of their day's end, or begin within it of
    its start, can belong to a longer session; all others pass as they are,
    without a shuffle.
    """
    midnight = F.to_timestamp_ltz(F.concat(F.col(day).cast("string"), F.lit(" 00:00:00+00:00")))
    edge = (F.col("session_start") <= midnight + F.expr(f"INTERVAL {gap}")) | (F.col("session_end") >= midnight + F.expr("INTERVAL 24 HOURS"))
    names = [*keys, "session_start", "session_end", "num_events"]
    return parts.where(~edge).select(*names).union(merge_sessions(parts.where(edge), keys).select(*names))


def session_stats(sessions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Session count and mean events per session per group."""
    return sessions.groupBy(*by).agg(
        F.count(F.lit(1)).alias("num_sessions"), F.avg(F.col("num_events").cast("double")).alias("avg_events_per_session")
    )
