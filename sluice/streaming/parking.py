"""The buffering gate as one standing job: records pass while the gate is open, are parked
in a buffer table while it is closed, and are replayed from there once it reads INACTIVE."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.expressions import gate_open, stamp
from sluice.operators.routing import replay_rounds
from sluice.sources.sinks import write_table
from sluice.streaming.gate_stream import (
    LATENESS, WAITING_SCHEMA, GateBatches, last_batch, read_output)

LOGGED_SCHEMA = T.StructType([*WAITING_SCHEMA.fields, T.StructField("log_ts", T.TimestampType())])
BUFFER_SCHEMA = T.StructType([*WAITING_SCHEMA.fields, T.StructField("parked_ts", T.TimestampType()),
                              T.StructField("batch", T.LongType())])
ROUND_SCHEMA = T.StructType([T.StructField("through", T.TimestampType())])
PARKED_COLUMNS = ["seq", "lane", "key", "value", "ts", "emit_ts", "status"]


class ParkingBatches(GateBatches):
    """Passes, parks and replays records, batch by batch.

    Every update of the gate runs a replay round at its time, which empties the buffer of
    what was parked until then if the gate reads exactly INACTIVE. So one time tells what is
    left: that of the last such round (``state/rounds``). The buffer (``buffer``) only grows,
    and a batch reads it back only when the control log brought a new round that releases.
    """

    record = LOGGED_SCHEMA

    def __init__(self, root: str, lateness: timedelta = LATENESS):
        super().__init__(root, "drop", lateness)

    def _stateless(self, tagged: DataFrame, lanes: DataFrame, batch_id: int, updates: DataFrame) -> None:
        spark = tagged.sparkSession
        is_open = gate_open("flag", "contains")
        parked = tagged.where(~is_open).withColumn("parked_ts", F.greatest("ts", "log_ts"))
        write_table(parked.select(*BUFFER_SCHEMA.fieldNames()[:-1]), f"{self.root}/buffer/batch={batch_id}")

        before = self._read_state(spark, "rounds", ROUND_SCHEMA, batch_id - 1).agg(F.max("through")).first()[0]
        buffer = spark.read.schema(BUFFER_SCHEMA).parquet(f"{self.root}/buffer").where(F.col("batch") <= batch_id)
        # What earlier batches parked until the last round is gone; what is new may still be due for it.
        left = (F.col("batch") == batch_id) | F.coalesce(F.col("parked_ts") > F.lit(before).cast("timestamp"), F.lit(True))
        moments = updates.select(F.lit(0).cast("long").alias("seq"), "ts", F.lit("").alias("value")).distinct()
        through = replay_rounds(moments, updates).where("release_ts = ts").agg(F.max("ts").alias("through"))
        write_table(through, self._path("rounds", batch_id))
        through = self._read_state(spark, "rounds", ROUND_SCHEMA, batch_id).first()[0]
        if through == before:
            left = F.col("batch") == batch_id
        due = replay_rounds(buffer.where(left).withColumnsRenamed({"ts": "event_ts", "parked_ts": "ts"}), updates)
        replayed = due.where(F.col("release_ts").isNotNull()).select(
            "seq", "lane", "key", stamp("value", F.col("release_ts")).alias("value"), F.col("event_ts").alias("ts"),
            F.col("release_ts").alias("emit_ts"), F.lit("replayed").alias("status"))
        direct = tagged.where(is_open).select(
            "seq", "lane", "key", stamp("value", F.col("ts")).alias("value"), "ts", F.col("ts").alias("emit_ts"),
            F.lit("direct").alias("status"))
        write_table(direct.unionByName(replayed), f"{self.root}/out/batch={batch_id}")
        self._advance_lanes(tagged.withColumn("is_open", is_open), lanes, None, batch_id)


def parked_and_passed(spark: SparkSession, root: str) -> DataFrame:
    """All records a stopped job has judged: those sent on and those still parked."""
    last = last_batch(spark, root)
    through = spark.read.schema(ROUND_SCHEMA).parquet(f"{root}/state/rounds/batch={last}").first()[0]
    buffer = spark.read.schema(BUFFER_SCHEMA).parquet(f"{root}/buffer")
    parked = buffer.where(F.coalesce(F.col("parked_ts") > F.lit(through).cast("timestamp"), F.lit(True)))
    return read_output(spark, root).select(*PARKED_COLUMNS).unionByName(parked.select(
        "seq", "lane", "key", "value", "ts", F.lit(None).cast("timestamp").alias("emit_ts"),
        F.lit("parked").alias("status")))
