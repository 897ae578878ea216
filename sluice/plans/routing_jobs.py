"""Runnable stateless gate jobs and the buffer replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice import GATE_KEY
from sluice.functions.expressions import stamp
from sluice.operators import flags as flag_ops
from sluice.operators import routing as route_ops
from sluice.operators.records import dedupe_positions
from sluice.plans.common import output_dir, tagged_records
from sluice.session import prepare
from sluice.sources import schemas, tables
from sluice.sources.sinks import append_batch, publish


def _updates(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return flag_ops.gate_updates(tables.flag_log(spark, base_dir), GATE_KEY)


def gate_drop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop records while the flag reads exactly ACTIVE; stamp and write the rest."""
    rows = (route_ops.drop_gate(tagged_records(spark, base_dir))
            .select("seq", "lane", "key", "ts", "stamped"))
    out = output_dir(spark, "gate_drop", base_dir) + "/output"
    return publish(rows, out, ["lane"])


def gate_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open-time records to the output (stamped), closed-time records to the
    buffer (unchanged): one folder per route, buffer rows appended to the
    buffer table."""
    out = output_dir(spark, "gate_route", base_dir)
    rows = (route_ops.route(tagged_records(spark, base_dir))
            .select("seq", "lane", "key", "value", "ts", "route"))
    routed = publish(rows, out + "/routes", ["route"])
    buffer_rows = routed.where(F.col("route") == route_ops.ROUTE_BUFFER).select(
        *schemas.BUFFER_LOG.fieldNames())
    append_batch(buffer_rows, out + "/buffer_table", batch_id=out.rsplit("/", 1)[-1])
    return routed


def default_replay_time(updates: DataFrame):
    """The latest moment an update set the gate flag to exactly INACTIVE."""
    return updates.where(F.col("flag") == "INACTIVE").agg(F.max("ts")).first()[0]


def buffer_replay(spark: SparkSession, base_dir: str, replay_ts=None) -> DataFrame:
    """Replay the buffer at ``replay_ts`` (default: the last time the gate was
    set exactly INACTIVE): released rows go to the output stamped; the rest
    stay in the buffer table."""
    updates = _updates(spark, base_dir)
    replay_ts = replay_ts if replay_ts is not None else default_replay_time(updates)
    buffer = tables.buffer_log(spark, base_dir)
    out = output_dir(spark, "buffer_replay", base_dir)
    decided = route_ops.replay_at(buffer, updates, replay_ts).select(
        "seq", "lane", "key", "value", "ts", "released")
    decided = publish(decided, out + "/decided")
    publish(decided.where("released").drop("released"), out + "/output")
    released_seqs = decided.where("released").select("seq")
    publish(buffer.join(released_seqs, "seq", "left_anti"), out + "/buffer_table")
    return decided


def buffer_replay_rounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each parked record was released, replaying at every gate update."""
    return (route_ops.replay_rounds(tables.buffer_log(spark, base_dir), _updates(spark, base_dir))
            .select("seq", "lane", "key", "ts", "release_ts"))


def merge_outputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routed direct output plus records replayed from the buffer, appended
    to one output table without deduplication."""
    prepare(spark)
    direct = (route_ops.route(tagged_records(spark, base_dir))
              .where(F.col("route") == route_ops.ROUTE_OUTPUT)
              .select(F.lit("direct").alias("origin"), "seq", "key", "value"))
    replayed = (route_ops.replay_rounds(tables.buffer_log(spark, base_dir), _updates(spark, base_dir))
                .where(F.col("release_ts").isNotNull())
                .select(F.lit("replayed").alias("origin"), "seq", "key",
                        stamp("value", F.col("release_ts")).alias("value")))
    out = output_dir(spark, "merge_outputs", base_dir) + "/output"
    return publish(direct.unionByName(replayed), out, ["origin"])


def branch_first_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record in the first branch whose predicate holds: 0 null payload,
    1 gate open at ts, 2 always. Each branch is written to its own folder."""
    prepare(spark)
    rows = dedupe_positions(tables.txn_log(spark, base_dir).select("seq", "lane", "key", "value", "ts"))
    tagged = flag_ops.tag_open(rows, _updates(spark, base_dir))
    branched = route_ops.branch(tagged, [F.col("value").isNull(), F.col("is_open"), F.lit(True)])
    out = output_dir(spark, "branch_first_match", base_dir) + "/branches"
    rows = branched.select("seq", "lane", "key", "value", "ts", "branch")
    return publish(rows, out, ["branch"]).select("seq", "key", "branch")
