"""A SparkSession for running the jobs locally or from a submitted script."""

from __future__ import annotations

from pyspark.sql import SparkSession


def get_session(master: str | None = None, app: str = "cumulus", shuffle_partitions: int | None = None) -> SparkSession:
    """Build (or reuse) a session with adaptive execution and UTC display.

    Jobs do not depend on the session time zone; UTC only makes printed
    timestamps read as stored.  On a cluster, leave ``master`` unset and let
    the submit command choose it.
    """
    b = (
        SparkSession.builder.appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if master:
        b = b.master(master)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()
