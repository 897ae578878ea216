"""Runnable jobs over the stopped gate's store changelog and commits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.operators import store as store_ops
from sluice.plans.common import gate_result, output_dir
from sluice.session import prepare
from sluice.sources import tables
from sluice.sources.sinks import publish

# Consumer group of the gate job whose positions a restart resumes from.
GATE_GROUP = "gate-app"


def store_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the changelog into a keyed store table (null deletes) and
    return the store's contents."""
    prepare(spark)
    snap = store_ops.store_snapshot(tables.store_changelog(spark, base_dir))
    out = output_dir(spark, "store_snapshot", base_dir) + "/store"
    return publish(snap, out)


def backlog_restore(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decode the held payloads of each account's last stored list and write
    them as a table."""
    prepare(spark)
    restored = store_ops.decode_lists(store_ops.store_snapshot(tables.store_changelog(spark, base_dir)))
    out = output_dir(spark, "backlog_restore", base_dir) + "/restored"
    return publish(restored, out, ["lane"])


def restart_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each consumer group resumes each lane: its last commit."""
    prepare(spark)
    return store_ops.latest_commits(tables.commit_log(spark, base_dir))


def restart_resume(spark: SparkSession, base_dir: str, group: str = GATE_GROUP) -> DataFrame:
    """Restart the level gate after a stop.

    The restored backlog (decoded from the store changelog) sits in its lane
    before every new record; new records are those at or after the lane's
    last committed position (all records for a lane without a commit). The
    first open new record of a lane releases the restored backlog. Released
    rows and the new pending backlog are written, then the new positions are
    committed.
    """
    prepare(spark)
    log = tables.commit_log(spark, base_dir)
    commits = store_ops.latest_commits(log).where(F.col("group_id") == group).select("lane", "position")
    restored = store_ops.decode_lists(
        store_ops.store_snapshot(tables.store_changelog(spark, base_dir)))
    decided = gate_result(spark, base_dir, "level", with_emit_pos=False)
    # One committed position per lane: a table bounded by the lane count.
    new = (decided.join(F.broadcast(commits), "lane", "left")
           .where(F.col("position").isNull() | (F.col("seq") >= F.col("position")))
           .drop("position"))
    first_trigger = (new.where(F.col("status") == "direct").groupBy("lane")
                     .agg(F.min("seq").alias("release_seq")))
    restored_rows = (restored.join(first_trigger, "lane", "left")
                     .select(F.lit("restored").alias("origin"), F.lit(None).cast("long").alias("seq"),
                             "list_pos", "lane", "key", F.col("payload").alias("value"),
                             "release_seq",
                             F.when(F.col("release_seq").isNull(), F.lit("pending"))
                             .otherwise(F.lit("replayed")).alias("status")))
    new_rows = new.select(F.lit("new").alias("origin"), "seq", F.lit(None).cast("int").alias("list_pos"),
                          "lane", "key", "value", "release_seq", "status")
    result = restored_rows.unionByName(new_rows)
    out = output_dir(spark, "restart_resume", base_dir)
    # One table of decisions: the released rows are its partitions "direct" and
    # "replayed", the new pending backlog its partition "pending".
    written = publish(result, out + "/decisions", ["status"])
    # Every lane keeps a position, also one without new records, and the commits
    # continue the log's own numbering.
    reached = written.where("origin = 'new'").groupBy("lane").agg((F.max("seq") + 1).alias("reached"))
    last = log.agg(F.coalesce(F.max("commit_seq"), F.lit(0))).first()[0]
    resumed = (commits.join(reached, "lane", "full")
               .select((F.lit(last) + F.row_number().over(Window.orderBy("lane"))).alias("commit_seq"),
                       F.lit(group).alias("group_id"), "lane",
                       F.greatest("position", "reached").alias("position"),
                       F.current_timestamp().alias("commit_ts")))
    publish(resumed, out + "/commits")
    return written
