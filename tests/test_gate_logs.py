"""The stream gates while both of their logs grow: whichever is ahead, the result is the batch one."""

from __future__ import annotations

import os
import tempfile
import time
from bisect import bisect_left, bisect_right

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sluice.operators import gate as gate_ops
from sluice.plans import routing_jobs, stream_jobs
from sluice.plans.common import gate_result
from sluice.streaming import gate_stream, parking

ALL_GATES = ["level", "level_inline", "per_key", "edge", "edge_deferred", "drop", "route"]


def rows(df):
    return sorted(map(str, df.collect()))


class Logs:
    """A folder with both logs, to which shares of the given ones are added in position order."""

    def __init__(self, source: str):
        self.folder = tempfile.mkdtemp(prefix="sluice-logs-")
        self.tables = {name: pq.read_table(f"{source}/{name}.parquet").sort_by("seq") for name in ("txn_log", "flag_log")}
        self.files = 0
        for name in self.tables:
            os.makedirs(f"{self.folder}/{name}.parquet")
            self.add(name, 0, 0)

    def add(self, name: str, start: float, stop: float) -> None:
        table = self.tables[name]
        first, last = int(start * len(table)), int(stop * len(table))
        self.files += 1
        path = f"{self.folder}/{name}.parquet"
        pq.write_table(table.slice(first, last - first), f"{path}/.part-{self.files}")
        os.utime(f"{path}/.part-{self.files}", (1_700_000_000 + self.files,) * 2)
        os.rename(f"{path}/.part-{self.files}", f"{path}/part-{self.files}.parquet")


def expected(spark, folder, mode):
    if mode == "drop":
        return routing_jobs.gate_drop(spark, folder)
    if mode == "route":
        return routing_jobs.gate_route(spark, folder)
    return gate_result(spark, folder, mode).where("status != 'pending'").select(*gate_ops.OUTPUT_COLUMNS)


def written(spark, root, mode):
    if mode != "route":
        return gate_stream.read_output(spark, root)
    return gate_stream.read_output(spark, root, "output").unionByName(gate_stream.read_output(spark, root, "buffer"))


@pytest.mark.parametrize("mode", ALL_GATES)
def test_control_log_that_arrives_in_halves(spark, sf_small, mode):
    logs = Logs(sf_small)
    root = f"{logs.folder}/gate"
    logs.add("txn_log", 0, 0.7)
    logs.add("flag_log", 0, 0.5)
    for last in (False, True):
        gate_stream.run_gate_stream(spark, logs.folder, root, mode).awaitTermination()
        gate_stream.settle(spark, gate_stream.GateBatches(root, mode))
        want = expected(spark, logs.folder, mode)
        assert rows(written(spark, root, mode).select(*want.columns)) == rows(want)
        if not last:
            logs.add("flag_log", 0.5, 1)
            logs.add("txn_log", 0.7, 1)


@pytest.mark.parametrize("mode", ["level", "drop"])
def test_logs_that_grow_while_the_gate_runs(spark, sf_small, mode):
    logs = Logs(sf_small)
    root = f"{logs.folder}/gate"
    query = gate_stream.run_gate_stream(spark, logs.folder, root, mode, available_now=False)
    try:
        for name, start, stop in [("txn_log", 0, 0.6), ("flag_log", 0, 0.3), ("flag_log", 0.3, 0.9),
                                  ("txn_log", 0.6, 1), ("flag_log", 0.9, 1)]:
            logs.add(name, start, stop)
            time.sleep(1)
            query.processAllAvailable()
        want = expected(spark, logs.folder, mode)
        told = logs.tables["flag_log"]["ts"].to_pylist()
        before = written(spark, root, mode).select(*want.columns)
        assert 0 < before.count() < want.count() and before.exceptAll(want).count() == 0

        # The control log stays quiet, but its writer says up to when it is complete.
        top = logs.tables["flag_log"].slice(0, 1).to_pylist()[0]
        end = max(logs.tables["txn_log"]["ts"].to_pylist() + told)
        mark = top | {"seq": 10 ** 9, "flag_key": gate_stream.PROGRESS_KEY, "flag": None, "ts": end}
        logs.tables["flag_log"] = type(logs.tables["flag_log"]).from_pylist([mark], logs.tables["flag_log"].schema)
        logs.add("flag_log", 0, 1)
        time.sleep(1)
        query.processAllAvailable()
        assert rows(written(spark, root, mode).select(*want.columns)) == rows(want)
    finally:
        query.stop()


def test_released_rows_are_sent_on_once_a_batch(spark, sf_small):
    logs, sent = Logs(sf_small), {}
    logs.add("flag_log", 0, 1)

    def send(released, batch_id):
        sent[batch_id] = [(r.lane, r.seq) for r in released.collect()]

    batches = gate_stream.GateBatches(f"{logs.folder}/gate", send=send)
    for start, stop in ((0, 0.4), (0.4, 1)):
        logs.add("txn_log", start, stop)
        gate_stream.run_gate_stream(spark, logs.folder, batches.root, batches=batches).awaitTermination()
    gate_stream.settle(spark, batches)
    want = expected(spark, sf_small, "level")
    assert len(sent) == 3
    assert sorted(sum(sent.values(), [])) == sorted((r.lane, r.seq) for r in want.collect())


def test_registered_stream_jobs_follow_a_control_log_that_arrives_late(spark, sf_small):
    logs = Logs(sf_small)
    logs.add("txn_log", 0, 1)
    for start, stop in ((0, 0.5), (0.5, 1)):
        logs.add("flag_log", start, stop)
        pending = gate_result(spark, logs.folder).where("status = 'pending'")
        found = stream_jobs.stream_pending_backlog(spark, logs.folder)
        assert rows(found.select("seq")) == rows(pending.select("seq"))
        depth = stream_jobs.stream_backlog_depth(spark, logs.folder)
        assert (depth.agg(F.sum("depth")).first()[0] or 0) == pending.count()


def parked_or_passed(txns: list[dict], updates: list[dict]) -> dict[int, tuple]:
    """When each record leaves, record by record."""
    flags = sorted((u["ts"], u["seq"], u["flag"]) for u in updates if u["flag_key"] == "standby_gate")

    def flag_at(ts):
        at = bisect_right(flags, ts, key=lambda f: f[0])
        return flags[at - 1][2] if at else None

    rounds = [ts for ts in sorted({f[0] for f in flags}) if flag_at(ts) == "INACTIVE"]
    found = {}
    for r in txns:
        if r["value"] is None:
            continue
        due = bisect_left(rounds, max(r["ts"], r["log_ts"]))
        if "INACTIVE" in (flag_at(r["ts"]) or "INACTIVE"):
            found[r["seq"]] = r["ts"], "direct"
        else:
            found[r["seq"]] = (rounds[due], "replayed") if due < len(rounds) else (None, "parked")
    return found


def test_parked_records_wait_for_a_round_in_any_batch(spark, sf_small):
    logs = Logs(sf_small)
    batches = parking.ParkingBatches(f"{logs.folder}/gate")
    for name, start, stop in [("txn_log", 0, 0.5), ("flag_log", 0, 0.4), ("flag_log", 0.4, 1), ("txn_log", 0.5, 1)]:
        logs.add(name, start, stop)
        gate_stream.run_gate_stream(spark, logs.folder, batches.root, batches=batches).awaitTermination()
    gate_stream.settle(spark, batches)
    found = parking.parked_and_passed(spark, batches.root).collect()
    want = parked_or_passed(*(logs.tables[name].to_pylist() for name in ("txn_log", "flag_log")))
    assert len(found) == len(want)
    utc = {seq: (ts and ts.replace(tzinfo=None), status) for seq, (ts, status) in want.items()}
    assert {r.seq: (r.emit_ts, r.status) for r in found} == utc
    assert {s for _, s in want.values()} >= {"direct", "replayed"}


@pytest.mark.parametrize("mode", ["per_key", "level"])
def test_merged_state_holds_what_is_held_and_no_more(spark, sf_small, monkeypatch, mode):
    monkeypatch.setattr(gate_stream, "MERGE_EVERY", 2)
    logs = Logs(sf_small)
    root, scope = f"{logs.folder}/gate", gate_ops.POLICIES[mode].scope
    logs.add("flag_log", 0, 1)
    for i in range(5):
        logs.add("txn_log", i / 5, (i + 1) / 5)
        gate_stream.run_gate_stream(spark, logs.folder, root, mode).awaitTermination()
    gate_stream.settle(spark, gate_stream.GateBatches(root, mode))
    want = expected(spark, sf_small, mode)
    assert rows(written(spark, root, mode).select(*want.columns)) == rows(want)
    pending = gate_result(spark, sf_small, mode).where("status = 'pending'").select("seq")
    assert rows(gate_stream.current_held(spark, root, scope).select("seq")) == rows(pending)
    # The last merge has no released record, and a batch does not look behind it.
    merged = spark.read.parquet(f"{root}/state/merged/batch=5")
    assert rows(merged.select("seq")) == rows(pending)
    assert gate_stream.held_rows(spark, root, 5).count() == merged.count()
