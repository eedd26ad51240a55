"""Where jobs keep their tables, and the write patterns they share.

Every job writes into a fresh folder under the cluster's shared checkpoint
folder (``spark.checkpoint.dir``), so written tables double as lineage cuts
that survive lost executors.  Only a local session without that setting gets a
private temporary folder.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHECKPOINT_KEY = "spark.checkpoint.dir"


def storage_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, or the one given
    to ``SparkContext.setCheckpointDir``.

    When neither is set and the session runs in local mode, a temporary
    folder is created and made the checkpoint folder, as tests do.  A cluster
    session without one is an error: a machine-local folder would be lost
    with its executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder before running jobs")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cumulus-"))
        root = sc.getCheckpointDir()
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path in any store that Spark reads is a file, not a folder."""
    context = spark.sparkContext
    where = context._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(context._jsc.hadoopConfiguration()).getFileStatus(where).isFile()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the storage root."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{storage_root(spark)}/cumulus/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def write_partitions(
    df: DataFrame, path: str, partition_by: str | list[str] | None = None, cluster: bool = False
) -> None:
    """Write ``df`` to ``path``, replacing only the partitions it holds.

    Dynamic partition overwrite makes a rerun of one period replace that
    period's partition and leave the others untouched.  With ``cluster``
    (for writes spanning many partitions) rows are first gathered by partition
    value, so each task writes files for few partitions; Spark splits values
    with many rows over several tasks.
    """
    cols = [] if not partition_by else ([partition_by] if isinstance(partition_by, str) else list(partition_by))
    if cols and cluster:
        df = df.hint("rebalance", *cols)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a written table back with its declared schema and column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_and_read(
    df: DataFrame, path: str, partition_by: str | list[str] | None = None
) -> DataFrame:
    """Write a table, then return it read back from storage (a lineage cut)."""
    schema = df.schema
    write_partitions(df, path, partition_by, cluster=True)
    return read_stored(df.sparkSession, path, schema)


def read_partition(spark: SparkSession, path: str, schema: StructType, column: str, value) -> DataFrame | None:
    """The rows of one stored partition, or None if there is no such partition.

    Only that partition's folder is listed, so the cost does not grow with
    the number of stored periods.
    """
    data = StructType([f for f in schema.fields if f.name != column])
    try:
        rows = spark.read.schema(data).parquet(f"{path}/{column}={value}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return rows.withColumn(column, F.lit(value).cast(schema[column].dataType)).select(*schema.fieldNames())


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its
    lineage, for inputs that a plan reads more than once."""
    storage_root(df.sparkSession)
    return df.checkpoint(eager=True)
