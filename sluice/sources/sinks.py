"""Idempotent table writers.

``publish`` adds a version that takes the place of a job's earlier output; the other
writers overwrite their own target. So a rerun never adds a second copy. Reading back
always uses the declared schema of the written rows.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

# Files of a partitioned table that a task keeps open. Without this setting it sorts all its rows first.
_OPEN_FILES = ("spark.sql.maxConcurrentOutputFileWriters", "8")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what a previous run wrote.

    The whole table is replaced, with ``partition_by`` too: partitions that the
    new rows no longer have are gone afterwards.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if not partition_by:
        writer.parquet(path)
        return
    name, files = _OPEN_FILES
    conf = df.sparkSession.conf
    before = conf.get(name)
    conf.set(name, files)
    try:
        writer.partitionBy(*partition_by).parquet(path)
    finally:
        conf.set(name, before)


def read_written(spark: SparkSession, path: str, like: DataFrame | None = None,
                 schema=None) -> DataFrame:
    """Read a table written by ``write_table`` with an explicit schema.

    The schema is taken from ``schema`` or from the DataFrame that was written,
    and columns come back in that order (partition columns included).
    """
    schema = schema if schema is not None else like.schema
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the new version of the table at ``path`` and return what was written.

    Every version has a folder of its own, so results of earlier runs stay readable, and a
    run that fails leaves the last complete version in place. Old versions are not removed.
    """
    version = f"{path}/version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    write_table(df, version, partition_by)
    return read_written(df.sparkSession, version, like=df)


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest complete version of a published table, None without one."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    found = [f.getPath().toString() for f in files.listStatus(folder)] if files.exists(folder) else []
    # Spark adds this file once all rows are written.
    return max((p for p in found if files.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{p}/_SUCCESS"))), default=None)


def append_batch(df: DataFrame, path: str, batch_id: str, column: str = "batch") -> None:
    """Append ``df`` to the table at ``path`` as batch ``batch_id``.

    Rows land in their own ``column=batch_id`` partition, which a rerun of the
    same batch replaces; batches written by other runs stay.
    """
    write_table(df, f"{path}/{column}={batch_id}")
