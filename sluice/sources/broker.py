"""Records in the message broker's column form.

Spark's broker connector delivers ``key``, ``value`` (bytes), ``partition``,
``offset`` and ``timestamp``, and takes ``key``, ``value`` and ``headers``. Text is
kept byte for byte in both directions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def transactions(records: DataFrame) -> DataFrame:
    """Broker records of the transaction log as typed rows."""
    return records.select(
        F.col("offset").cast("long").alias("seq"), F.col("partition").cast("int").alias("lane"),
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("ts"))


def flag_updates(records: DataFrame) -> DataFrame:
    """Broker records of the control log as typed rows."""
    return records.select(
        F.col("offset").cast("long").alias("seq"), F.col("key").cast("string").alias("flag_key"),
        F.col("value").cast("string").alias("flag"), F.col("timestamp").alias("ts"))


def outgoing(released: DataFrame) -> DataFrame:
    """Released rows for the broker. Delivery may repeat a record, so its lane and
    position travel along as headers, by which a reader drops copies."""
    def header(name: str):
        return F.struct(F.lit(name).alias("key"), F.col(name).cast("string").cast("binary").alias("value"))

    return released.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.array(header("lane"), header("seq")).alias("headers"),
        "lane", "seq", F.col("emit_pos").cast("long").alias("emit_pos"), "emit_ts")
