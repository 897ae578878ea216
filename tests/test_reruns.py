"""Jobs run again on a log that has changed, and streams over folders named by
URI, cut into batches in any order."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sluice.operators import gate as gate_ops
from sluice.operators.flags import gate_updates
from sluice.plans import gate_jobs, record_jobs, routing_jobs, store_jobs, stream_jobs
from sluice.plans.common import gate_result, output_dir
from sluice.plans.continued import decide_new
from sluice.sources import tables
from sluice.sources.sinks import current_version, publish
from sluice.streaming import gate_stream


def _rows(df):
    return sorted(map(str, df.collect()))


def _copy(src: str) -> str:
    folder = tempfile.mkdtemp(prefix="sluice-rerun-")
    for name in os.listdir(src):
        if name.split("_")[-1] in ("log.parquet", "changelog.parquet"):
            shutil.copy(os.path.join(src, name), folder)
            os.chmod(os.path.join(folder, name), 0o644)
    return folder


def _drain(folder: str) -> None:
    """Append one late open record to every lane (made up for the test)."""
    path = os.path.join(folder, "txn_log.parquet")
    log = pq.read_table(path)
    opened = pc.max(pq.read_table(os.path.join(folder, "flag_log.parquet"))["ts"]).as_py()
    updates = os.path.join(folder, "flag_log.parquet")
    flags = pq.read_table(updates)
    top = flags.slice(0, 1).to_pylist()[0] | {"seq": pc.max(flags["seq"]).as_py() + 1, "ts": opened,
                                              "flag_key": "standby_gate", "flag": "INACTIVE"}
    pq.write_table(pa.concat_tables([flags, pa.Table.from_pylist([top], flags.schema)]), updates)
    last = log.slice(0, 1).to_pylist()[0]
    seq = pc.max(log["seq"]).as_py()
    more = [last | {"seq": seq + 1 + i, "lane": i, "key": "acct", "value": "{}", "ts": opened} for i in range(6)]
    pq.write_table(pa.concat_tables([log, pa.Table.from_pylist(more, log.schema)]), path)


def test_rerun_leaves_no_rows_of_the_earlier_run(spark, sf_small):
    folder = _copy(sf_small)
    jobs = [gate_jobs.pending_backlog, gate_jobs.sink_roundtrip, gate_jobs.hold_release,
            store_jobs.restart_resume, routing_jobs.gate_drop]
    before = gate_jobs.pending_backlog(spark, folder).count()
    for job in jobs:
        job(spark, folder)
    _drain(folder)
    expected = gate_result(spark, folder, "level", with_emit_pos=False).where("status = 'pending'")
    assert before > 0 and expected.count() == 0
    assert gate_jobs.pending_backlog(spark, folder).count() == 0
    for job in (gate_jobs.hold_release, gate_jobs.sink_roundtrip):
        assert job(spark, folder).where("status = 'pending'").count() == 0
    decisions = output_dir(spark, "hold_release", folder) + "/decisions"
    assert spark.read.parquet(current_version(spark, decisions)).where("status = 'pending'").count() == 0


def test_earlier_results_outlive_reruns_and_failed_runs(spark, sf_small, tmp_path):
    first = gate_jobs.hold_release(spark, sf_small)
    second = gate_jobs.hold_release(spark, sf_small)
    assert _rows(first) == _rows(second)
    path = f"{tmp_path}/table"
    publish(spark.range(3), path)
    with pytest.raises(Exception, match="made to fail"):
        publish(spark.range(9).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")), path)
    assert spark.read.parquet(current_version(spark, path)).count() == 3


def test_results_built_together_stay_readable(spark, sf_small):
    first = gate_result(spark, sf_small, "level", rows_per_block=500)
    second = gate_result(spark, sf_small, "level", rows_per_block=700)
    assert _rows(first) == _rows(second) == _rows(gate_result(spark, sf_small, "level"))


def test_restart_commits_continue_the_commit_log(spark, sf_small):
    store_jobs.restart_resume(spark, sf_small)
    new = spark.read.parquet(current_version(spark, output_dir(spark, "restart_resume", sf_small) + "/commits"))
    old = store_jobs.restart_positions(spark, sf_small).where("group_id = 'gate-app'")
    assert {r.lane for r in new.collect()} == set(range(6))
    joined = new.join(old.select("lane", F.col("position").alias("was"), F.col("commit_seq").alias("seq")), "lane")
    assert joined.where("position < was or commit_seq <= seq").count() == 0


def _pieces(src: str, dst: str, count: int, backwards: bool = False) -> None:
    """The log as files in position order, delivered forwards or backwards."""
    os.makedirs(dst)
    log = pq.read_table(src).sort_by("seq")
    step = -(-log.num_rows // count)
    for i in range(count):
        path = os.path.join(dst, f"part-{i}.parquet")
        pq.write_table(log.slice(i * step, step), path)
        at = 1_700_000_000 + (-i if backwards else i)
        os.utime(path, (at, at))


@pytest.mark.parametrize("mode", ["level", "edge_deferred"])
def test_records_wait_for_their_flags(spark, sf_small, mode):
    work = tempfile.mkdtemp(prefix="sluice-late-flags-")
    _pieces(f"{sf_small}/txn_log.parquet", f"{work}/txn", 2)
    _pieces(f"{sf_small}/flag_log.parquet", f"{work}/flags", 5)
    gate_stream.run_gate_stream(spark, work, f"{work}/gate", mode, 1, f"file://{work}/txn",
                                f"file://{work}/flags").awaitTermination()
    gate_stream.settle(spark, gate_stream.GateBatches(f"{work}/gate", mode))
    out = gate_stream.read_output(spark, f"{work}/gate").select(*gate_ops.OUTPUT_COLUMNS)
    assert _rows(out) == _rows(gate_result(spark, sf_small, mode).where("status != 'pending'"))


def test_stateless_streams_take_files_in_any_order(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="sluice-backwards-")
    _pieces(f"{sf_small}/txn_log.parquet", f"{folder}/txn_log.parquet", 3, backwards=True)
    _pieces(f"{sf_small}/flag_log.parquet", f"{folder}/flag_log.parquet", 2)
    root = f"{folder}/gate"
    gate_stream.run_gate_stream(spark, f"file://{folder}", root, "drop", 1).awaitTermination()
    gate_stream.settle(spark, gate_stream.GateBatches(root, "drop"))
    want = routing_jobs.gate_drop(spark, sf_small)
    assert _rows(gate_stream.read_output(spark, root).select(*want.columns)) == _rows(want)
    counted = stream_jobs.stream_observe_counts(spark, f"file://{folder}")
    assert _rows(counted) == _rows(record_jobs.observe_counts(spark, sf_small).select(*counted.columns))


def test_holding_gates_refuse_records_out_of_order(spark, sf_small):
    work = tempfile.mkdtemp(prefix="sluice-refuse-")
    _pieces(f"{sf_small}/txn_log.parquet", f"{work}/txn", 2, backwards=True)
    query = gate_stream.run_gate_stream(spark, sf_small, f"{work}/gate", "level", 1, f"{work}/txn")
    with pytest.raises(Exception, match="OutOfOrder"):
        query.awaitTermination()
        gate_stream.settle(spark, gate_stream.GateBatches(f"{work}/gate"))


@pytest.mark.parametrize("policy, rows_per_block", [("edge", 300), ("edge_deferred", 10 ** 6), ("per_key", 10 ** 6)])
def test_runs_that_continue_equal_one_run(spark, sf_small, tmp_path, policy, rows_per_block):
    log, updates = tables.txn_log(spark, sf_small), gate_updates(tables.flag_log(spark, sf_small))
    latest, sizes = {}, []
    # The third run finds nothing new, the last one ends the log.
    for end in (*log.approxQuantile("seq", [0.3, 0.6, 0.6], 0), 2.0 ** 62):
        rows = decide_new(log.where(F.col("seq") <= end), updates, f"{tmp_path}/gate", policy, rows_per_block).collect()
        sizes.append(len(rows))
        for row in rows:
            assert row.seq not in latest or latest[row.seq].status == "pending"
            latest[row.seq] = row
    assert sorted(map(str, latest.values())) == _rows(gate_result(spark, sf_small, policy))
    assert sizes[-1] < len(latest)


def test_the_edge_job_goes_on_from_its_last_state(spark, sf_small):
    folder = _copy(sf_small)
    log = pq.read_table(f"{sf_small}/txn_log.parquet").sort_by("seq")
    pq.write_table(log.slice(0, log.num_rows // 2), f"{folder}/txn_log.parquet")
    first = _rows(gate_jobs.hold_release_edge(spark, folder).where("status != 'pending'"))
    more = decide_new(tables.txn_log(spark, sf_small), gate_updates(tables.flag_log(spark, sf_small)),
                      output_dir(spark, "hold_release_edge", folder))
    assert sorted(first + _rows(more)) == _rows(gate_result(spark, sf_small, "edge"))
