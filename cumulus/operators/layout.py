"""Physical table layout: clustered, partitioned and bucketed writes, and the
file statistics used to compare layouts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.sources.storage import read_stored


def write_clustered(df: DataFrame, path: str, partition_by: str, sort_by: Sequence[str]) -> DataFrame:
    """Write partitioned by ``partition_by`` with rows sorted by
    (partition_by, *sort_by) inside every file, so runs of equal values
    compress well.

    Rows are gathered by partition value, and Spark splits values with many
    rows over several tasks; each task sorts only its own rows.  Existing
    partitions that the data covers are replaced, never appended to.
    """
    laid = df.hint("rebalance", partition_by).sortWithinPartitions(partition_by, *sort_by)
    (
        laid.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(path)
    )
    return read_stored(df.sparkSession, path, df.schema)


def write_bucketed(df: DataFrame, table: str, path: str, key: str, buckets: int = 16) -> DataFrame:
    """Save ``df`` as a catalog table hash-bucketed and sorted on ``key``.

    Joins and aggregations on ``key`` between tables bucketed the same way
    then need no shuffle.  Rows are dealt to the buckets before the write, so
    there is one file per bucket however many tasks read the input.
    """
    (
        df.repartition(buckets, key)
        .write.mode("overwrite")
        .bucketBy(buckets, key)
        .sortBy(key)
        .option("path", path)
        .saveAsTable(table)
    )
    return df.sparkSession.table(table)


def file_stats(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Data files holding rows of each table and their total size in bytes.

    File paths and sizes come from the scan's ``_metadata`` column; the
    distinct is combined map-side, so only one row per file is shuffled.
    """
    parts = []
    for name, df in tables.items():
        files = df.select(F.col("_metadata.file_path").alias("_p"), F.col("_metadata.file_size").alias("_s")).distinct()
        parts.append(
            files.agg(F.count(F.lit(1)).alias("file_count"), F.sum("_s").cast("bigint").alias("total_bytes"))
            .select(F.lit(name).alias("table_name"), "file_count", "total_bytes")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def range_rank(df: DataFrame, column: str, bits: int) -> Column:
    """The place of a value among up to ``2 ** bits`` ranges that hold about
    equally many rows of ``df``; NULL comes first."""
    ranges = df.select(column).repartitionByRange(1 << bits, column).groupBy(F.spark_partition_id()).agg(F.min(column).alias("low"))
    # One row per range, so collecting them is cheap.
    lows = sorted({r.low for r in ranges.collect() if r.low is not None})
    known = F.array(*[F.lit(low) for low in lows]) if lows else F.array()
    return F.when(F.col(column).isNull(), 0).otherwise(F.size(F.filter(known, lambda low: low <= F.col(column))))


def interleave(ranks: Sequence[Column], bits: int) -> Column:
    """One number from the bits of several ranks taken in turn, highest first.

    Rows close in this order are close in every rank, so files cut from it span
    a small range of each column, not of the first one only.
    """
    bit = lambda rank, b, at: F.shiftleft(F.shiftright(rank.cast("long"), b).bitwiseAND(F.lit(1).cast("long")), at)
    parts = [bit(rank, b, b * len(ranks) + len(ranks) - 1 - i) for b in range(bits + 1) for i, rank in enumerate(ranks)]
    return sum(parts[1:], parts[0])


def share_opened(stored: DataFrame, rank: Column) -> float:
    """The share of a table's files that a filter on one value must open on
    average, as the files' smallest and largest values tell."""
    files = stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.min(rank).alias("low"), F.max(rank).alias("high"))
    found = files.agg(F.avg(F.col("high") - F.col("low") + 1).alias("span"), F.min("low").alias("low"), F.max("high").alias("high")).first()
    return found.span / (found.high - found.low + 1) if found.span else 0.0
