"""Streaming readers with declared schemas.

A table may be a folder of Parquet files (new files are new input) or a
single Parquet file; a single file is read as its folder filtered to that
file name.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sluice.sources import schemas
from sluice.sources.tables import table_path


def _is_file(spark: SparkSession, path: str) -> bool:
    """Asked of Hadoop's file system, so that it holds for any scheme."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = at.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(at) and fs.getFileStatus(at).isFile()


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files at ``path`` with a declared schema, in the
    order the files were added."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet") and _is_file(spark, path):
        folder, name = posixpath.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def log_stream(spark: SparkSession, base_dir: str, name: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one of the known logs from a folder of tables."""
    return read_stream(spark, table_path(base_dir, name), schemas.TABLES[name],
                       max_files_per_trigger)
