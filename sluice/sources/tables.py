"""Explicit-schema readers for the gate's logs.

Readers never infer: the declared schema is checked against the file footer
first, so a missing column or a changed type fails the job up front instead of
silently turning into nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sluice.sources import schemas


class SchemaMismatch(ValueError):
    """The stored table does not carry the declared columns and types."""


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise SchemaMismatch unless every declared column exists with its type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(f"{field.name} is {have[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


# Paths whose stored schema was already checked, with the modification time
# seen then; a rewritten table is checked again.
_CHECKED: dict[tuple[str, str], int] = {}


def _modified(spark: SparkSession, path: str) -> int:
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return int(fs.getFileStatus(hpath).getModificationTime())


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               validate: bool = True) -> DataFrame:
    """Read a Parquet table with a declared schema (no inference).

    The declared columns and types are checked against the stored footer
    once per table version.
    """
    if validate:
        key = (path, schema.json())
        stamp = _modified(spark, path)
        if _CHECKED.get(key) != stamp:
            check_schema(spark.read.parquet(path).schema, schema, path)
            _CHECKED[key] = stamp
    return spark.read.schema(schema).parquet(path)


def read_log(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the known logs (txn_log, flag_log, ...) from ``base_dir``."""
    return read_table(spark, table_path(base_dir, name), schemas.TABLES[name])


def txn_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_log(spark, base_dir, "txn_log")


def flag_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_log(spark, base_dir, "flag_log")


def store_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_log(spark, base_dir, "store_changelog")


def buffer_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_log(spark, base_dir, "buffer_log")


def commit_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_log(spark, base_dir, "commit_log")
