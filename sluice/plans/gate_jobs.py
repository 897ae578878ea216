"""Runnable gate jobs: each takes a session and a folder of log tables.

The five gate jobs decide every record once, write the decisions to the shared
folder (which also cuts the lineage), and derive the released output and the
pending backlog from the written copy. The views below them recompute the
level gate in-plan and aggregate it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import backlog as views
from sluice.operators import flags as flag_ops
from sluice.operators import gate as gate_ops
from sluice.operators.blocks import DEFAULT_ROWS_PER_BLOCK, block_geometry
from sluice.operators.records import GATE_COLUMNS, dedupe_positions, gate_records
from sluice.plans.common import gate_result, output_dir, seq_geometry, tagged_records
from sluice.plans.continued import keep_state
from sluice.sources import tables
from sluice.sources.sinks import publish


def run_gate(spark: SparkSession, base_dir: str, policy: str, job: str,
             rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Decide every record, write the decisions and return them.

    Each record is written once, to ``decisions``, partitioned by status: the
    released output is its partitions ``direct`` and ``replayed``, the pending
    backlog its partition ``pending``, one row per record. Edge policies also keep
    the last open/closed state of each lane, from which ``continued.decide_new``
    goes on when the log has grown.
    """
    out = output_dir(spark, job, base_dir)
    decided = publish(gate_result(spark, base_dir, policy, keep_open=True, rows_per_block=rows_per_block),
                      f"{out}/decisions", ["status"])
    if gate_ops.POLICIES[policy].edge:
        keep_state(decided, out)
    return decided.drop("is_open")


def hold_release(spark: SparkSession, base_dir: str,
                 rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Level gate (the packaged job): an open record drains its lane's backlog
    and then passes; leftovers stay pending. ``rows_per_block`` bounds the
    rows any one window task sorts."""
    return run_gate(spark, base_dir, "level", "hold_release", rows_per_block)


def hold_release_inline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Level gate whose trigger is emitted among its own account's records."""
    return run_gate(spark, base_dir, "level_inline", "hold_release_inline")


def hold_release_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gate where an open record releases only its own account's backlog."""
    return run_gate(spark, base_dir, "per_key", "hold_release_per_key")


def hold_release_edge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edge gate: only a closed-to-open change in a lane drains it.

    The last open/closed state of each lane is written beside the output, so
    a following run can start from it.
    """
    return run_gate(spark, base_dir, "edge", "hold_release_edge")


def hold_release_deferred(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deferred edge gate: every record waits for a later edge of its lane."""
    return run_gate(spark, base_dir, "edge_deferred", "hold_release_deferred")


def _level(spark: SparkSession, base_dir: str, with_emit_pos: bool = False) -> DataFrame:
    return gate_result(spark, base_dir, "level", with_emit_pos=with_emit_pos)


def pending_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records still held at the end of the input (level gate), written as a table."""
    rows = views.pending(_level(spark, base_dir)).select("seq", "lane", "key", "value", "ts")
    out = output_dir(spark, "pending_backlog", base_dir)
    return publish(rows, f"{out}/pending", ["lane"])


def backlog_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account's pending payloads in arrival order, with their count."""
    return views.backlog_arrays(_level(spark, base_dir))


def backlog_depth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held count of the account right after each held record was added."""
    geometry = seq_geometry(spark, base_dir)
    decided = gate_ops.assign_release(tagged_records(spark, base_dir), "level", geometry)
    return views.held_depth(decided, geometry).select("seq", "lane", "key", "release_seq", "depth")


def release_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact emit order of each lane's released records."""
    decided = _level(spark, base_dir, with_emit_pos=True)
    return decided.where(F.col("status") != "pending").select("lane", "emit_pos", "seq")


def account_release_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: direct, replayed and pending counts and the longest hold."""
    return views.account_summary(_level(spark, base_dir))


def release_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per lane: input records = direct + replayed + pending, plus dropped rows."""
    positions = dedupe_positions(tables.txn_log(spark, base_dir).select("seq", "lane", "value"))
    return views.lane_reconcile(_level(spark, base_dir), positions)


def drain_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records and accounts released by each draining trigger."""
    return views.drain_sizes(_level(spark, base_dir))


def backlog_peak(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest number of records each lane held at once."""
    return views.lane_peaks(_level(spark, base_dir))


def hold_duration_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily count, mean and longest hold of replayed records."""
    return views.hold_by_day(_level(spark, base_dir))


def hold_latency_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate hold-time percentiles per lane."""
    return views.hold_quantiles(_level(spark, base_dir))


def top_held_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten accounts with the most held records."""
    return views.top_held(_level(spark, base_dir))


def held_accounts_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct accounts with held records per day."""
    return views.held_accounts_per_day(_level(spark, base_dir))


def gate_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records where a lane sees the gate change from closed to open."""
    geometry = seq_geometry(spark, base_dir)
    r = tagged_records(spark, base_dir).withColumn("__blk", geometry.column("seq"))
    return gate_ops.mark_edges(r).select("seq", "lane", "is_open", "is_edge")


def sink_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the level gate's rows to a folder partitioned by lane and read
    them back with the declared schema. The write replaces the lanes it
    writes, so a rerun leaves one copy."""
    rows = gate_result(spark, base_dir, "level")
    out = output_dir(spark, "sink_roundtrip", base_dir) + "/released"
    return publish(rows, out, ["lane"])


def account_gates(txns: DataFrame, updates: DataFrame, out: str,
                  rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """A gate of its own for every account, so that one blocked account holds up no other.

    ``updates (seq, flag_key, flag, ts)`` name the account they are for: any flag blocks it
    and a null lifts the block. An open record releases its account's held ones. The
    decisions are written to ``out``, partitioned by status, as in the other gate jobs.
    """
    geometry = block_geometry(txns.select("seq"), "seq", rows_per_block).for_scope(txns, "key")
    # Copies of a record get the same flag and are removed where the release needs the records.
    tagged = flag_ops.attach_own_flag(txns.where("value is not null").select(*GATE_COLUMNS), updates,
                                      rows_per_block=rows_per_block)
    records = gate_records(tagged.withColumn("is_open", F.col("flag").isNull()), geometry, "key", ("flag", "is_open"))
    decided = gate_ops.hold_and_release(records, "per_key", geometry=geometry, stage_path=f"{out}/release")
    rows = decided.select("seq", "lane", "key", "value", "ts", "flag", "release_seq", "emit_pos", "emit_ts", "status")
    return publish(rows, f"{out}/decisions", ["status"])
