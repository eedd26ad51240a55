"""Results of an expensive function, kept so that no key is asked for twice."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulus.sources.storage import materialize

#: Folders that keys are spread over, so that few keys are found in few files.
BUCKETS = 64


class LookupTable:
    """A stored table ``(key, value)`` of text that a caller's function fills.

    The function runs in the tasks, once for every key that the table lacks; a
    call that fails or gives None stores ``default``.  Every micro-batch of a
    writer has a folder of its own, so a batch replayed after a failure asks
    again for its own keys only and overwrites them.  Writers must not add the
    same keys at the same time.
    """

    def __init__(self, path: str, key: str, value: str, default: str):
        self.path, self.key, self.value, self.default = path.rstrip("/"), key, value, default
        names = {key: T.StringType(), value: T.StringType(), "writer": T.StringType(), "batch_id": T.LongType(), "bucket": T.IntegerType()}
        self._schema = T.StructType([T.StructField(n, t) for n, t in names.items()])

    def _stored(self, spark: SparkSession) -> DataFrame:
        spark.createDataFrame([], self._schema).write.mode("append").partitionBy("writer", "batch_id", "bucket").parquet(self.path)
        return spark.read.schema(self._schema).parquet(self.path)

    def add(self, keys: DataFrame, lookup: Callable[[str], str | None], writer: str, batch_id: int = 0) -> None:
        """Look up the keys in the first column of ``keys`` that aren't stored;
        null keys are left out.  ``writer`` and ``batch_id`` name the batch."""
        spark, default = keys.sparkSession, self.default
        writer = hashlib.md5(writer.encode()).hexdigest()
        keys = keys.toDF(self.key).where(F.col(self.key).isNotNull()).distinct()
        keys = materialize(keys.withColumn("bucket", F.pmod(F.xxhash64(self.key), F.lit(BUCKETS)).cast("int")))
        buckets = [r.bucket for r in keys.select("bucket").distinct().collect()]
        known = self._stored(spark).where(F.col("bucket").isin(buckets))
        known = known.where(~((F.col("writer") == writer) & (F.col("batch_id") == batch_id)))

        def answer(key: str) -> str:
            try:
                found = lookup(key)
            except Exception:  # whatever a caller's function raises
                found = None
            return default if found is None else found

        def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = pa.array([answer(k) for k in batch.column(0).to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0), values, batch.column(1)], [self.key, self.value, "bucket"])

        new = keys.join(known.select(self.key), self.key, "left_anti").select(self.key, "bucket").repartition(self.key)
        found = new.mapInArrow(ask, f"`{self.key}` string, `{self.value}` string, bucket int")
        found.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/writer={writer}/batch_id={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        return self._stored(spark).select(self.key, self.value)

    def attach(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the stored value of their key column; ``default`` where
        the key is null or was never looked up."""
        found = rows.join(self.read(rows.sparkSession), self.key, "left")
        return found.select(*rows.columns, F.coalesce(self.value, F.lit(self.default)).alias(self.value))
