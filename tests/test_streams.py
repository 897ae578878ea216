"""Standing queries: the same rows as the batch jobs, however the input is
cut into batches and across a stop and restart."""

from __future__ import annotations

import datetime
import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sluice.operators import gate as gate_ops
from sluice.operators.blocks import block_geometry
from sluice.plans import store_jobs, stream_jobs
from sluice.plans.common import gate_result
from sluice.streaming import gate_stream


def _split_log(src: str, dst: str, pieces: int) -> list[str]:
    """Write the log as ``pieces`` files in position order; return their paths."""
    table = pq.read_table(src)
    table = table.take(pc.sort_indices(table, sort_keys=[("seq", "ascending")]))
    step = -(-table.num_rows // pieces)
    paths = []
    for i in range(pieces):
        p = os.path.join(dst, f"chunk-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), p)
        # The file source takes files in modification-time order; make that
        # the position order, as a log would deliver them.
        os.utime(p, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(p)
    return paths


@pytest.mark.parametrize("mode", ["level", "per_key", "edge"])
def test_stream_gate_equals_batch_across_restart(spark, sf_small, mode):
    work = tempfile.mkdtemp(prefix="sluice-stream-")
    staged, txn_dir, flag_dir = (os.path.join(work, d) for d in ("staged", "txn", "flags"))
    for d in (staged, txn_dir, flag_dir):
        os.makedirs(d)
    chunks = _split_log(os.path.join(sf_small, "txn_log.parquet"), staged, 4)
    pq.write_table(pq.read_table(os.path.join(sf_small, "flag_log.parquet")),
                   os.path.join(flag_dir, "flags.parquet"))
    root = os.path.join(work, "gate")

    def run():
        gate_stream.run_gate_stream(spark, sf_small, root, mode, max_files_per_trigger=1,
                                    txn_path=txn_dir, flag_path=flag_dir).awaitTermination()

    for c in chunks[:2]:
        os.link(c, os.path.join(txn_dir, os.path.basename(c)))
    run()  # two batches, then the query stops with records held
    for c in chunks[2:]:
        os.link(c, os.path.join(txn_dir, os.path.basename(c)))
    run()  # resumes from the checkpoint
    gate_stream.settle(spark, gate_stream.GateBatches(root, mode))

    streamed = gate_stream.read_output(spark, root).select(*gate_ops.OUTPUT_COLUMNS)
    batch = gate_result(spark, sf_small, mode).where(F.col("status") != "pending")
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0
    scope = gate_ops.POLICIES[mode].scope
    held = gate_stream.current_held(spark, root, scope).select("seq")
    pending = gate_result(spark, sf_small, mode).where(F.col("status") == "pending").select("seq")
    assert held.exceptAll(pending).count() == 0 and pending.exceptAll(held).count() == 0
    depth = gate_stream.latest_state(spark, root, "views/depth").select("lane", "key", "depth")
    want = (gate_result(spark, sf_small, mode).where(F.col("status") == "pending")
            .groupBy("lane", "key").agg(F.count(F.lit(1)).alias("depth")))
    assert sorted(map(tuple, depth.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_resumed_stream_equals_batch_restart_across_another_stop(spark, sf_small):
    work = tempfile.mkdtemp(prefix="sluice-resume-")
    staged, txn_dir = os.path.join(work, "staged"), os.path.join(work, "txn")
    os.makedirs(staged)
    os.makedirs(txn_dir)
    chunks = _split_log(os.path.join(sf_small, "txn_log.parquet"), staged, 4)
    # The first chunk lies wholly before the restart points.
    for part in (chunks[:2], chunks[2:]):
        for c in part:
            os.link(c, os.path.join(txn_dir, os.path.basename(c)))
        streamed = stream_jobs.stream_hold_release_restore(spark, sf_small, txn_path=txn_dir,
                                                           max_files_per_trigger=1)
    batch = store_jobs.restart_resume(spark, sf_small).where("status != 'pending'").select(*streamed.columns)
    assert {r.origin for r in batch.select("origin").distinct().collect()} == {"new", "restored"}
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_stream_interval_join_and_dedupe_over_batches(spark, sf_small):
    import pandas as pd

    from sluice.operators.joins import band_join
    from sluice.operators import flags as flag_ops
    from sluice.operators.records import dedupe_positions, gate_records
    from sluice.sources import schemas, tables
    from sluice.streaming.operators import dedupe_stream, interval_join_stream
    from sluice.streaming.sources import read_stream

    work = tempfile.mkdtemp(prefix="sluice-join-")
    txn_dir, flag_dir = os.path.join(work, "txn"), os.path.join(work, "flags")
    os.makedirs(txn_dir)
    os.makedirs(flag_dir)
    _split_log(os.path.join(sf_small, "txn_log.parquet"), txn_dir, 4)
    pq.write_table(pq.read_table(os.path.join(sf_small, "flag_log.parquet")),
                   os.path.join(flag_dir, "flags.parquet"))
    os.utime(os.path.join(flag_dir, "flags.parquet"), (1_600_000_000, 1_600_000_000))
    txns = read_stream(spark, txn_dir, schemas.TXN_LOG, 1)
    flags = read_stream(spark, flag_dir, schemas.FLAG_LOG, 1)

    pairs = interval_join_stream(txns, flags, 30)
    (pairs.writeStream.format("parquet").option("path", f"{work}/pairs")
     .option("checkpointLocation", f"{work}/ck-pairs").trigger(availableNow=True)
     .start().awaitTermination())
    got = {(r["seq"], r["flag_seq"]) for r in spark.read.parquet(f"{work}/pairs").collect()}

    records = gate_records(tables.txn_log(spark, sf_small))
    updates = (flag_ops.gate_updates(tables.flag_log(spark, sf_small)).where(F.col("flag").isNotNull())
               .select(F.col("seq").alias("flag_seq"), "flag", F.col("ts").alias("flag_ts")))
    expected = {(r["seq"], r["flag_seq"]) for r in band_join(records, updates, "ts", "flag_ts", 30).collect()}
    assert got <= expected
    # Pairs whose two sides are on time (no earlier than 30 s before the
    # newest time seen earlier on their own side) must all be there.
    rec = records.select("seq", "ts").toPandas().sort_values("seq")
    rec["late"] = rec["ts"] < rec["ts"].cummax().shift(1) - pd.Timedelta(seconds=30)
    late = set(rec.loc[rec["late"], "seq"])
    upd = updates.select("flag_seq", "flag_ts").toPandas().sort_values("flag_seq")
    upd["late"] = upd["flag_ts"] < upd["flag_ts"].cummax().shift(1) - pd.Timedelta(seconds=30)
    late_flags = set(upd.loc[upd["late"], "flag_seq"])
    assert {p for p in expected if p[0] not in late and p[1] not in late_flags} <= got

    deduped = dedupe_stream(txns, "1 hour")
    (deduped.writeStream.format("parquet").option("path", f"{work}/dedup")
     .option("checkpointLocation", f"{work}/ck-dedup").trigger(availableNow=True)
     .start().awaitTermination())
    out = spark.read.schema(schemas.TXN_LOG).parquet(f"{work}/dedup")
    batch = dedupe_positions(tables.txn_log(spark, sf_small))
    assert out.count() == batch.count() and out.exceptAll(batch).count() == 0


@pytest.mark.parametrize("mode", ["edge", "per_key"])
def test_copies_within_a_batch_are_removed_at_the_release(spark, tmp_path, mode):
    at = datetime.datetime(2025, 3, 3)
    # Made-up records, each delivered twice: the gate is closed for the first two.
    rows = [(seq, 0, "a", f"v{seq}", at + datetime.timedelta(seconds=seq)) for seq in (1, 2, 3, 4)] * 2
    txns = spark.createDataFrame(rows, "seq BIGINT, lane INT, key STRING, value STRING, ts TIMESTAMP").withColumn("log_ts", F.col("ts"))
    flags = spark.createDataFrame([(1, "standby_gate", "ACTIVE", at, at), (2, "standby_gate", "INACTIVE", rows[2][4], at)],
                                  gate_stream.FLAG_SCHEMA)
    batch = txns.unionByName(flags, allowMissingColumns=True)
    arrived = gate_stream.new_positions(txns, str(tmp_path), 0, copies=True)
    assert "Exchange" not in arrived._jdf.queryExecution().executedPlan().toString()
    gate_stream.GateBatches(str(tmp_path), mode)(batch, 0, complete=True)
    out = gate_stream.read_output(spark, str(tmp_path)).select("seq", "release_seq", "emit_pos").collect()
    # An open record that is no edge waits for the next one.
    later = [(4, 4, 4)] if mode == "per_key" else []
    assert sorted(map(tuple, out)) == [(1, 3, 1), (2, 3, 2), (3, 3, 3), *later]


@pytest.mark.parametrize("policy", ["per_key", "level"])
def test_a_large_batch_is_put_in_order_by_many_tasks(spark, tmp_path, monkeypatch, policy):
    # As if the batch had twenty million records; the session's own number of partitions is 8.
    monkeypatch.setattr(gate_stream, "block_geometry", lambda df, col: block_geometry(df, col, 50)._replace(rows=20 << 20))
    txns = spark.range(100).selectExpr("id AS seq", "0 AS lane", "'a' AS key", "'v' AS value", "timestamp_seconds(id) AS ts",
                                       "timestamp_seconds(id) AS log_ts")
    batch = txns.unionByName(spark.createDataFrame([], gate_stream.FLAG_SCHEMA), allowMissingColumns=True)
    gate_stream.GateBatches(str(tmp_path), policy)(batch, 0, complete=True)
    assert len(list(tmp_path.glob("decided/batch=0/part-*.parquet"))) > 8
    out = gate_stream.read_output(spark, str(tmp_path)).select("seq", "emit_pos").collect()
    assert sorted(map(tuple, out)) == [(i, i + 1) for i in range(100)]


def test_the_backlog_job_has_a_checkpoint_of_its_own(spark, tmp_path, monkeypatch):
    used = []
    monkeypatch.setattr(stream_jobs, "_gate", lambda spark, base_dir, job, mode: used.append(job) or f"{tmp_path}/{job}")
    stream_jobs.stream_hold_release(spark, str(tmp_path))
    stream_jobs.stream_pending_backlog(spark, str(tmp_path))
    assert len(set(used)) == 2
