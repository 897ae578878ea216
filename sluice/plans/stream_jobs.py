"""Runnable standing queries over the logs.

Each job starts its stream on the folder of tables with an available-now
trigger (process what is there, then stop), waits for it, and returns what
the stream wrote. Its checkpoint and state live in a stable folder under the
shared checkpoint root, so running the job again resumes instead of starting
over, and adding files to the input folder feeds the next run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import gate as gate_ops
from sluice.operators import store as store_ops
from sluice.plans.common import output_dir
from sluice.plans.store_jobs import GATE_GROUP
from sluice.session import prepare
from sluice.sources import broker, schemas, tables
from sluice.sources.sinks import write_table
from sluice.streaming import gate_stream, parking
from sluice.streaming.operators import dedupe_stream, interval_join_stream
from sluice.streaming.sources import log_stream

# Tolerance of the interval join; its watermarks lag by the same, with no grace.
JOIN_TOLERANCE_SECONDS = 30

# How far apart in log time a redelivered copy may arrive.
REDELIVERY_HORIZON = "1 hour"


def _gate(spark: SparkSession, base_dir: str, job: str, mode: str) -> str:
    prepare(spark)
    root = output_dir(spark, job, base_dir)
    gate_stream.run_gate_stream(spark, base_dir, root, mode).awaitTermination()
    gate_stream.settle(spark, gate_stream.GateBatches(root, mode))
    return root


def _released(spark: SparkSession, root: str) -> DataFrame:
    out = gate_stream.read_output(spark, root)
    if out is None:
        return spark.createDataFrame([], schemas.RELEASED)
    return out.select(*gate_ops.OUTPUT_COLUMNS)


def stream_hold_release(spark: SparkSession, base_dir: str) -> DataFrame:
    """The level gate as a standing stream; returns every released row."""
    return _released(spark, _gate(spark, base_dir, "stream_hold_release", "level"))


def stream_hold_release_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-account gate as a standing stream; returns every released row."""
    return _released(spark, _gate(spark, base_dir, "stream_hold_release_per_key", "per_key"))


def stream_hold_release_edge(spark: SparkSession, base_dir: str) -> DataFrame:
    """The edge gate as a standing stream, keeping each lane's last state."""
    return _released(spark, _gate(spark, base_dir, "stream_hold_release_edge", "edge"))


def stream_hold_release_inline(spark: SparkSession, base_dir: str) -> DataFrame:
    """The level gate with in-account trigger order, as a standing stream."""
    return _released(spark, _gate(spark, base_dir, "stream_hold_release_inline", "level_inline"))


def stream_hold_release_deferred(spark: SparkSession, base_dir: str) -> DataFrame:
    """The deferred edge gate as a standing stream."""
    return _released(spark, _gate(spark, base_dir, "stream_hold_release_deferred", "edge_deferred"))


def stream_hold_release_restore(spark: SparkSession, base_dir: str, group: str = GATE_GROUP,
                                **options) -> DataFrame:
    """The level gate as a standing stream that takes over a stopped job's backlog
    and read positions; returns every released payload and record."""
    prepare(spark)
    root = output_dir(spark, "stream_hold_release_restore", base_dir)
    starts = store_ops.latest_commits(tables.commit_log(spark, base_dir)).where(F.col("group_id") == group)
    restored = store_ops.decode_lists(store_ops.store_snapshot(tables.store_changelog(spark, base_dir)))
    gate_stream.resume_gate_stream(spark, base_dir, root, starts, restored, **options).awaitTermination()
    gate_stream.settle(spark, gate_stream.ResumedGateBatches(root))
    columns = ["origin", "seq", "list_pos", "lane", "key", "value", "release_seq", "status"]
    new = _released(spark, root).withColumn("origin", F.lit("new")).withColumn(
        "list_pos", F.lit(None).cast("int")).select(*columns)
    old = gate_stream.read_output(spark, root, "restored")
    if old is None:
        return new
    return new.unionByName(old.withColumnRenamed("payload", "value").select(
        F.lit("restored").alias("origin"), F.lit(None).cast("long").alias("seq"), "list_pos", "lane", "key",
        "value", "release_seq", F.lit("replayed").alias("status")))


def stream_pending_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records held by the stopped level stream, read from its state.

    The stream is brought up to date first (a no-op when it already consumed
    the input); the held records are then read from the newest state version
    without running the stream. It has a checkpoint of its own, as two jobs
    cannot run on one.
    """
    root = _gate(spark, base_dir, "stream_pending_backlog", "level")
    held = gate_stream.current_held(spark, root, "lane")
    if held is None:
        return spark.createDataFrame([], gate_stream.HELD_SCHEMA).drop("is_open")
    return held.select("seq", "lane", "key", "value", "ts")


def stream_backlog_depth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (lane, key) the number of held records, as of the last batch."""
    root = _gate(spark, base_dir, "stream_backlog_depth", "level")
    view = gate_stream.latest_state(spark, root, "views/depth")
    if view is None:
        return spark.createDataFrame([], "lane INT, key STRING, depth BIGINT")
    return view.select("lane", "key", F.col("depth").cast("long").alias("depth"))


def stream_gate_drop(spark: SparkSession, base_dir: str) -> DataFrame:
    """The drop gate on the live stream; returns every passing row."""
    root = _gate(spark, base_dir, "stream_gate_drop", "drop")
    out = gate_stream.read_output(spark, root)
    if out is None:
        return spark.createDataFrame([], "seq BIGINT, lane INT, key STRING, ts TIMESTAMP, stamped STRING")
    return out.select("seq", "lane", "key", "ts", "stamped")


def stream_gate_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """The routing gate on the live stream: both sinks' rows together."""
    root = _gate(spark, base_dir, "stream_gate_route", "route")
    cols = ["seq", "lane", "key", "value", "ts", "route"]
    parts = [gate_stream.read_output(spark, root, name) for name in ("output", "buffer")]
    parts = [p.select(*cols) for p in parts if p is not None]
    if not parts:
        return spark.createDataFrame([], "seq BIGINT, lane INT, key STRING, value STRING, "
                                         "ts TIMESTAMP, route STRING")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stream_park_and_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """The buffering gate as a standing stream: every record, passed, replayed or still parked."""
    prepare(spark)
    root = output_dir(spark, "stream_park_and_replay", base_dir)
    batches = parking.ParkingBatches(root)
    gate_stream.run_gate_stream(spark, base_dir, root, batches=batches).awaitTermination()
    gate_stream.settle(spark, batches)
    return parking.parked_and_passed(spark, root)


def serve_broker(txn_records: DataFrame, flag_records: DataFrame, root: str,
                 send: Callable[[DataFrame, int], None], available_now: bool = False) -> tuple:
    """Run the level gate as a service between broker logs.

    ``txn_records`` and ``flag_records`` are streams in the broker's column form, from
    whatever source the caller has. ``send(rows, batch_id)`` gets each batch's released
    records in the broker's column form, with the lane and position by which a reader drops
    what is sent again after a failure. Returns the running query, and its batches, which
    ``gate_stream.settle`` takes once the control log is complete.
    """
    batches = gate_stream.GateBatches(root, send=lambda rows, batch_id: send(broker.outgoing(rows), batch_id))
    query = gate_stream.start_gate(broker.transactions(txn_records), broker.flag_updates(flag_records),
                                   batches, available_now)
    return query, batches


class LatestFlagBatches:
    """Per batch: upsert the control updates into the keyed latest-value
    table. Deletes are kept in state as null values, so a late, older update
    cannot bring a deleted key back; the view drops them."""

    def __init__(self, root: str):
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev_path = f"{self.root}/state/latest/batch={batch_id - 1}"
        cols = ["flag_key", "flag", "ts", "seq"]
        current = (spark.read.schema("flag_key STRING, flag STRING, ts TIMESTAMP, seq BIGINT")
                   .parquet(prev_path) if batch_id > 0 and gate_stream._exists(spark, prev_path)
                   else None)
        merged = batch.select(*cols) if current is None else current.unionByName(batch.select(*cols))
        latest = (merged.groupBy("flag_key")
                  .agg(F.max_by(F.struct("flag", "ts", "seq"), F.struct("ts", "seq")).alias("u"))
                  .select("flag_key", "u.flag", "u.ts", "u.seq"))
        write_table(latest, f"{self.root}/state/latest/batch={batch_id}")
        table = spark.read.parquet(f"{self.root}/state/latest/batch={batch_id}")
        write_table(table.where(F.col("flag").isNotNull()), f"{self.root}/table/batch={batch_id}")


def stream_latest_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """The live latest-value table of control flags."""
    prepare(spark)
    root = output_dir(spark, "stream_latest_flag", base_dir)
    (log_stream(spark, base_dir, "flag_log").writeStream
     .foreachBatch(LatestFlagBatches(root))
     .option("checkpointLocation", f"{root}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    table = gate_stream.latest_state(spark, root, "table")
    if table is None:
        return spark.createDataFrame([], "flag_key STRING, flag STRING, ts TIMESTAMP, seq BIGINT")
    return table.select("flag_key", "flag", "ts", "seq")


def stream_dedupe_redelivery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Redelivered copies dropped from the live stream.

    Copies share their log time, so the deduplication key includes it and the
    state is dropped once the log-time watermark passes.
    """
    prepare(spark)
    root = output_dir(spark, "stream_dedupe_redelivery", base_dir)
    (dedupe_stream(log_stream(spark, base_dir, "txn_log"), REDELIVERY_HORIZON)
     .writeStream.format("parquet").option("path", f"{root}/out")
     .option("checkpointLocation", f"{root}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(schemas.TXN_LOG).parquet(f"{root}/out")


class CounterBatches:
    """Per batch: counters of the rows read, appended per batch id; a position
    counts as new in the first batch that has it."""

    def __init__(self, root: str):
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        fresh = gate_stream.unseen(batch.select("seq", "log_ts"), self.root, batch_id)
        counts = batch.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("key").isNull()).alias("null_keys"),
            F.count_if(F.col("value").isNull()).alias("null_values"),
            F.count_if(F.col("value") == F.lit("")).alias("empty_values"))
        new_positions = fresh.agg(F.count(F.lit(1)).alias("distinct_seq"))
        write_table(counts.withColumn("__c", F.lit(1))
                    .join(new_positions.withColumn("__c", F.lit(1)), "__c").drop("__c"),
                    f"{self.root}/counters/batch={batch_id}")


def stream_observe_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative counters of the live transaction stream."""
    prepare(spark)
    root = output_dir(spark, "stream_observe_counts", base_dir)
    (log_stream(spark, base_dir, "txn_log").writeStream
     .foreachBatch(CounterBatches(root))
     .option("checkpointLocation", f"{root}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    per_batch = gate_stream.read_output(spark, root, "counters")
    if per_batch is None:
        return spark.createDataFrame(
            [(0, 0, 0, 0, 0)], "rows BIGINT, distinct_seq BIGINT, null_keys BIGINT, "
                               "null_values BIGINT, empty_values BIGINT")
    return per_batch.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
                           for c in ("rows", "distinct_seq", "null_keys", "null_values",
                                     "empty_values")])


def stream_interval_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming 30 s join of records with gate updates.

    Both sides carry a 30 s event-time watermark, so join state is dropped
    once no partner can arrive on time; pairs are appended once to a file sink.
    """
    prepare(spark)
    root = output_dir(spark, "stream_interval_join", base_dir)
    pairs = interval_join_stream(log_stream(spark, base_dir, "txn_log"),
                                 log_stream(spark, base_dir, "flag_log"), JOIN_TOLERANCE_SECONDS)
    (pairs.writeStream.format("parquet").option("path", f"{root}/out")
     .option("checkpointLocation", f"{root}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(pairs.schema).parquet(f"{root}/out")
