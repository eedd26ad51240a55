"""Stored input tables: one Parquet file or folder per table under a base path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan a stored table lazily; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(base, name))
