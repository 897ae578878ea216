"""Gate runs that take up where the run before them stopped.

A run keeps the records that are still held, and for every lane its last position, whether
that record found the gate open, and how many records the lane has sent. The next run reads
only what the log has gained since then, and decides it together with the held records.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators import flags as flag_ops
from sluice.operators import gate as gate_ops
from sluice.operators.blocks import DEFAULT_ROWS_PER_BLOCK, block_geometry, null_safe_join
from sluice.operators.records import gate_records
from sluice.session import prepare
from sluice.sources.sinks import current_version, publish

LANE_STATE = "lane int, last_seq long, last_open boolean, sent long, held_in string"
HELD_SCHEMA = "seq long, lane int, key string, value string, ts timestamp, is_open boolean"


def keep_state(decided: DataFrame, out: str, before: DataFrame | None = None) -> None:
    """Write what the next run needs of each lane, from the newest ``out/decisions`` (with
    ``is_open``) and the state ``before`` them."""
    steps = decided.select("lane", F.col("seq").alias("last_seq"), F.col("is_open").alias("last_open"),
                           F.col("release_seq").isNotNull().cast("long").alias("sent"))
    if before is not None:
        steps = steps.unionByName(before.drop("held_in"))
    publish(steps.groupBy("lane").agg(
        F.max("last_seq").alias("last_seq"), F.max_by("last_open", "last_seq").alias("last_open"),
        F.sum("sent").alias("sent"),
        F.lit(current_version(decided.sparkSession, f"{out}/decisions")).alias("held_in")), f"{out}/lane_state")


def decide_new(txns: DataFrame, updates: DataFrame, out: str, policy: str = "edge",
               rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Decide the records that ``txns`` has gained since the last run on ``out``.

    Returns one row for each new record and for each one held so far, also written as the
    new version of ``out/decisions``; the latest row of a position is its decision. A lane's
    new records must have higher positions than its earlier ones. ``updates`` are the gate's
    control updates; records decided earlier are not judged again when one comes late.

    ``out`` may also be the folder of a whole run with an edge policy
    (``gate_jobs.run_gate``). The state names the decisions that it belongs to and is written after them, so a run
    that fails in between is repeated from the state before it.
    """
    spark = prepare(txns.sparkSession)
    version = current_version(spark, f"{out}/lane_state")
    state = (spark.read.schema(LANE_STATE).parquet(version) if version
             else spark.createDataFrame([], LANE_STATE))
    row = state.select("held_in").first()

    # One row per lane.
    reached = F.broadcast(state.select("lane", "last_seq"))
    log = txns.where("value is not null").join(reached, "lane", "left").where("last_seq is null or seq > last_seq")
    log = flag_ops.tag_open(log, updates)
    scope = gate_ops.POLICIES[policy].scope
    geometry = block_geometry(log.select("seq"), "seq", rows_per_block).for_scope(log, scope)
    # The state of the run before shows whether a lane's first new record is an edge.
    records = gate_ops.assign_release(gate_records(log, geometry, scope, ("is_open",)), policy, geometry,
                                      outline=log, before=state).drop("__blk")
    single, rows = geometry.single, geometry.rows
    if row:
        held = (spark.read.schema(HELD_SCHEMA + ", status string").parquet(row["held_in"])
                .where("status = 'pending'").drop("status"))
        first = gate_ops.first_triggers(log, policy, geometry, state)
        records = records.unionByName(gate_ops.with_status(null_safe_join(held, first, [scope], "left")))
        # Held records count for the size of what is put in order.
        waiting = held.count()
        single, rows = single and waiting <= rows_per_block, rows + waiting
    decided = gate_ops.assign_emit_pos(records, policy, single, f"{out}/new/{uuid.uuid4().hex}", rows)
    decided = (decided.join(F.broadcast(state.select("lane", "sent")), "lane", "left")
               .withColumn("emit_pos", (F.col("emit_pos") + F.coalesce("sent", F.lit(0))).cast("int"))
               .select(*gate_ops.OUTPUT_COLUMNS, "is_open"))
    decided = publish(decided, f"{out}/decisions", ["status"])
    keep_state(decided, out, state)
    return decided.drop("is_open")
