"""Steps the training-data operators share: reading tables, bounded Arrow
batches and intermediate tables in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.session import checkpoint_root

# Rows per Arrow batch sent to Python. Texts can hold 100,000s of characters,
# so batches are kept short to bound a worker's memory.
BATCH_ROWS = 256


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def short_batches(spark: SparkSession, rows: int = BATCH_ROWS) -> None:
    """Bound the rows per Arrow batch for every later Python step."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh table in the shared folder and read it back.

    Cuts the lineage: later steps, and retries after a lost executor, read the
    written rows instead of computing them again.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/llm-{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_of(column: str = "text"):
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))
