"""Tables kept as daily changes, which are merged when they are read."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.sources.storage import write_partitions

#: Days of changes that are merged into one stored state.
COMPACT_AFTER = 30


class ChangeTable:
    """A table to which every day adds the rows that it changes.

    A load writes in proportion to what its days touched, however large the
    table is, and loading a day again replaces that day's changes.  ``merge``
    makes the current rows from changes of any number of days, and must give the
    same whether it sees them at once or in several steps.

    Now and then the merged rows are stored as a state, from which reading goes
    on.  States that a reloaded day is part of are made anew.
    """

    def __init__(self, path: str, merge: Callable[[DataFrame], DataFrame]):
        self.path, self.merge = path.rstrip("/"), merge

    def write(self, changes: DataFrame, start: _dt.date, end: _dt.date) -> None:
        """Store the ``changes`` of the days from ``start`` to ``end``, told
        apart by their column ``date``."""
        spark = changes.sparkSession
        write_partitions(changes, f"{self.path}/changes", "date", cluster=True)
        states = self._states(spark)
        for day in [d for d in states if start <= d]:
            self._store(spark, day)
        since = states[-1] if states else spark.read.parquet(f"{self.path}/changes").agg(F.min("date")).first()[0]
        if since and (end - since).days >= COMPACT_AFTER:
            self._store(spark, end)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.merge(self._since_state(spark, _dt.date.max))

    def _store(self, spark: SparkSession, day: _dt.date) -> None:
        self.merge(self._since_state(spark, day)).write.mode("overwrite").parquet(f"{self.path}/states/until={day}")

    def _since_state(self, spark: SparkSession, day: _dt.date) -> DataFrame:
        """The last state before ``day`` and the changes from then to ``day``."""
        changes = spark.read.parquet(f"{self.path}/changes").where(F.col("date") <= F.lit(day))
        if not (earlier := [d for d in self._states(spark) if d < day]):
            return changes.drop("date")
        state = spark.read.parquet(f"{self.path}/states/until={max(earlier)}")
        return state.unionByName(changes.where(F.col("date") > F.lit(max(earlier))).drop("date"))

    def _states(self, spark: SparkSession) -> list[_dt.date]:
        """Days up to which a merged state is stored, in order."""
        try:
            found = spark.read.parquet(f"{self.path}/states").select("until").distinct().collect()
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return []
        return sorted(r.until for r in found)
