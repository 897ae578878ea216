"""The batch gate against a hand-worked trace and a sequential model."""

from __future__ import annotations

import datetime

import pytest

from sluice.operators import blocks
from sluice.operators import flags as flag_ops
from sluice.operators import gate as gate_ops
from sluice.operators.blocks import block_geometry
from sluice.operators.records import gate_records
from sluice.plans import common
from sluice.sources import schemas, tables
from tests.model import run_model

# Naive datetimes are read as UTC (the session and the process run in UTC).
T0 = datetime.datetime(2025, 3, 3)
POLICIES = sorted(gate_ops.POLICIES)

# An 11-record trace (made up for the test) on which all five policies differ.
# Flags: ACTIVE at 10 s, INACTIVE at 20 s, ACTIVE at 30 s, INACTIVE at 40 s.
TRACE = [(1, "account-1", 0), (2, "account-1", 0), (11, "account-2", 0), (12, "account-10", 0),
         (13, "account-2", 0), (14, "account-3", 1), (21, "account-1", 0), (22, "account-2", 0),
         (31, "account-1", 0), (32, "account-4", 1), (41, "account-3", 1)]
FLAGS = [(100, "ACTIVE", 10), (101, "INACTIVE", 20), (102, "ACTIVE", 30), (103, "INACTIVE", 40)]

EXPECTED_RELEASE = {
    "level":         {1: 1, 2: 2, 11: 21, 12: 21, 13: 21, 14: 41, 21: 21, 22: 22, 31: None, 32: 41, 41: 41},
    "level_inline":  {1: 1, 2: 2, 11: 21, 12: 21, 13: 21, 14: 41, 21: 21, 22: 22, 31: None, 32: 41, 41: 41},
    "per_key":       {1: 1, 2: 2, 11: 22, 12: None, 13: 22, 14: 41, 21: 21, 22: 22, 31: None, 32: None, 41: 41},
    "edge":          {1: 1, 2: 21, 11: 21, 12: 21, 13: 21, 14: 41, 21: 21, 22: None, 31: None, 32: 41, 41: 41},
    "edge_deferred": {1: 21, 2: 21, 11: 21, 12: 21, 13: 21, 14: 41, 21: None, 22: None, 31: None, 32: 41, 41: None},
}
EXPECTED_ORDER = {
    "level":         {0: [1, 2, 12, 11, 13, 21, 22], 1: [14, 32, 41]},
    "level_inline":  {0: [1, 2, 21, 12, 11, 13, 22], 1: [14, 41, 32]},
    "per_key":       {0: [1, 2, 21, 11, 13, 22], 1: [14, 41]},
    "edge":          {0: [1, 2, 12, 11, 13, 21], 1: [14, 32, 41]},
    "edge_deferred": {0: [1, 2, 12, 11, 13], 1: [14, 32]},
}


def _trace_frames(spark):
    txns = spark.createDataFrame(
        [(s, lane, k, f'{{"amount":"{s}.00"}}', T0 + datetime.timedelta(seconds=s))
         for s, k, lane in TRACE],
        "seq BIGINT, lane INT, key STRING, value STRING, ts TIMESTAMP")
    flags = spark.createDataFrame(
        [(s, "standby_gate", f, T0 + datetime.timedelta(seconds=t), None) for s, f, t in FLAGS],
        schemas.FLAG_LOG)
    return txns, flags


@pytest.mark.parametrize("policy", POLICIES)
@pytest.mark.parametrize("rows_per_block", [2, 1 << 20])
def test_trace(spark, policy, rows_per_block):
    txns, flags = _trace_frames(spark)
    tagged = flag_ops.tag_open(txns, flag_ops.gate_updates(flags))
    out = gate_ops.hold_and_release(tagged, policy, rows_per_block=rows_per_block).collect()
    got = {r["seq"]: r["release_seq"] for r in out}
    assert got == EXPECTED_RELEASE[policy]
    order = {}
    for r in sorted((r for r in out if r["emit_pos"] is not None), key=lambda r: (r["lane"], r["emit_pos"])):
        order.setdefault(r["lane"], []).append(r["seq"])
    assert order == EXPECTED_ORDER[policy]
    for r in out:
        if r["status"] == "replayed":
            assert r["emit_ts"] == T0 + datetime.timedelta(seconds=r["release_seq"])
        elif r["status"] == "direct":
            assert r["emit_ts"] == r["ts"]
        else:
            assert r["emit_ts"] is None and r["emit_pos"] is None


def _model_check(spark, base_dir, policy, rows_per_block):
    records = gate_records(tables.txn_log(spark, base_dir))
    tagged = flag_ops.tag_open(records, flag_ops.gate_updates(tables.flag_log(spark, base_dir)))
    tagged = tagged.select("seq", "lane", "key", "value", "ts", "is_open").cache()
    rows = [r.asDict() for r in tagged.collect()]
    geometry = block_geometry(tagged, "seq", rows_per_block)
    ours = {r["seq"]: r for r in gate_ops.hold_and_release(tagged, policy, geometry=geometry).collect()}
    expected = run_model(rows, policy)
    assert len(ours) == len(expected)
    bad = [(s, {k: ours[s][k] for k in e}, e) for s, e in expected.items()
           if any(ours[s][k] != v for k, v in e.items())]
    assert not bad, f"{len(bad)} records differ, first {bad[:2]}"
    tagged.unpersist()


@pytest.mark.parametrize("policy", POLICIES)
def test_matches_sequential_model_small(spark, sf_small, policy):
    _model_check(spark, sf_small, policy, rows_per_block=97)


@pytest.mark.parametrize("policy", POLICIES)
def test_matches_sequential_model_odd(spark, policy):
    from tests.conftest import data_root
    import os
    _model_check(spark, os.path.join(data_root(), "odd"), policy, rows_per_block=1000)


def test_no_flags_means_everything_direct(spark):
    txns, flags = _trace_frames(spark)
    tagged = flag_ops.tag_open(txns, flag_ops.gate_updates(flags.where("false")))
    out = gate_ops.hold_and_release(tagged, "level").collect()
    assert {r["status"] for r in out} == {"direct"}


def test_delete_reopens_and_other_keys_are_ignored(spark):
    txns, _ = _trace_frames(spark)
    flags = spark.createDataFrame(
        [(1, "standby_gate", "ACTIVE", T0, None),
         (2, "standby_gate", None, T0 + datetime.timedelta(seconds=20), None),
         (3, "STANDBY_GATE", "ACTIVE", T0 + datetime.timedelta(seconds=25), None),
         (4, " standby_gate", "ACTIVE", T0 + datetime.timedelta(seconds=25), None)],
        schemas.FLAG_LOG)
    tagged = flag_ops.tag_open(txns, flag_ops.gate_updates(flags)).collect()
    state = {r["seq"]: r["is_open"] for r in tagged}
    assert not state[11] and not state[14]
    assert state[21] and state[31] and state[41]


def test_tied_flags_highest_seq_wins_and_same_instant_applies(spark):
    txns = spark.createDataFrame([(1, 0, "a", "x", T0 + datetime.timedelta(seconds=5))],
                                 "seq BIGINT, lane INT, key STRING, value STRING, ts TIMESTAMP")
    at = T0 + datetime.timedelta(seconds=5)
    flags = spark.createDataFrame([(9, "standby_gate", "ACTIVE", at, None),
                                   (7, "standby_gate", "INACTIVE", at, None)], schemas.FLAG_LOG)
    row = flag_ops.tag_open(txns, flag_ops.gate_updates(flags)).first()
    assert row["flag"] == "ACTIVE" and row["is_open"] is False


def test_payloads_kept_whole(spark):
    # Made-up payloads with separators and empty text.
    vals = ["a::b", "a;;b", "", "", "ß"]
    txns = spark.createDataFrame(
        [(i + 1, 0, "k", v, T0 + datetime.timedelta(seconds=i + 1)) for i, v in enumerate(vals)]
        + [(10, 0, None, "open", T0 + datetime.timedelta(seconds=30))],
        "seq BIGINT, lane INT, key STRING, value STRING, ts TIMESTAMP")
    flags = spark.createDataFrame([(1, "standby_gate", "ACTIVE", T0, None),
                                   (2, "standby_gate", "INACTIVE", T0 + datetime.timedelta(seconds=20), None)],
                                  schemas.FLAG_LOG)
    out = gate_ops.hold_and_release(flag_ops.tag_open(txns, flag_ops.gate_updates(flags)), "level").collect()
    got = sorted((r["emit_pos"], r["value"]) for r in out)
    assert [v for _, v in got] == vals + ["open"]
    assert all(r["release_seq"] == 10 for r in out)


def test_block_split_matches_single_block(spark, sf_mid):
    records = gate_records(tables.txn_log(spark, sf_mid))
    tagged = flag_ops.tag_open(records, flag_ops.gate_updates(tables.flag_log(spark, sf_mid))).cache()
    for policy in ("level", "per_key", "edge_deferred"):
        one = gate_ops.hold_and_release(tagged, policy, rows_per_block=1 << 30)
        many = gate_ops.hold_and_release(tagged, policy, rows_per_block=300)
        assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
    tagged.unpersist()


@pytest.mark.parametrize("policy", ["level", "edge"])
def test_lanes_of_a_large_log_are_cut_to_the_share_of_a_task(spark, sf_small, monkeypatch, policy):
    whole = common.gate_result(spark, sf_small, policy)
    cut = []
    monkeypatch.setattr(blocks, "ROWS_PER_TASK", 50)
    monkeypatch.setattr(common, "gate_records", lambda *args: cut.append(gate_records(*args)) or cut[-1])
    found = common.gate_result(spark, sf_small, policy, rows_per_block=1000)
    assert max(r["count"] for r in cut[0].groupBy("lane", "__blk").count().collect()) <= 100
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == sorted(map(tuple, whole.collect()), key=lambda r: r[0])
