"""One gate per account, against the sequential model and a plain lookup of each account's updates."""

from __future__ import annotations

import random
import tempfile
from bisect import bisect_right
from datetime import datetime, timedelta

import pytest

from sluice.operators import flags as flag_ops
from sluice.plans import gate_jobs
from tests.model import run_model

START = datetime(2025, 3, 3)


def logs(dice: random.Random):
    """Records of a few accounts, half of them of one, and their own blocks (made up for the test)."""
    keys = ["hot", "a", "A", " a", "", None]
    txns, updates = [], []
    for seq in range(400):
        key = dice.choice(["hot", dice.choice(keys)])
        txns.append((seq, len(key or "") % 2, key, f"v{seq}", START + timedelta(seconds=seq // 2 - dice.choice([0, 0, 30]))))
    for seq in range(60):
        updates.append((seq, dice.choice(keys[:5] + ["b"]), dice.choice(["ACTIVE", "x", None]),
                        START + timedelta(seconds=dice.randrange(200))))
    return txns, updates


@pytest.mark.parametrize("rows_per_block", [1 << 20, 50])
def test_every_account_follows_its_own_updates(spark, rows_per_block):
    txns, updates = logs(random.Random(4))
    txn_log = spark.createDataFrame(txns + txns[:20], "seq long, lane int, key string, value string, ts timestamp")
    changes = spark.createDataFrame(updates + [(99, None, "ACTIVE", START)], "seq long, flag_key string, flag string, ts timestamp")
    found = gate_jobs.account_gates(txn_log, changes, tempfile.mkdtemp(prefix="sluice-accounts-"), rows_per_block)

    records = []
    for seq, lane, key, _, ts in txns:
        own = sorted((u[3], u[0], u[2]) for u in updates if u[1] == key)
        at = bisect_right([u[0] for u in own], ts)
        flag = own[at - 1][2] if at else None
        records.append({"seq": seq, "lane": lane, "key": key, "ts": ts, "flag": flag, "is_open": flag is None})
    model = run_model(records, "per_key")
    want = {r["seq"]: (r["flag"], *model[r["seq"]].values()) for r in records}
    assert {s for _, _, _, _, s in want.values()} == {"direct", "replayed", "pending"}
    assert {r.seq: (r.flag, r.release_seq, r.emit_pos, r.emit_ts, r.status) for r in found.collect()} == want


def test_records_without_any_update_are_open(spark):
    txns, _ = logs(random.Random(1))
    records = spark.createDataFrame(txns, "seq long, lane int, key string, value string, ts timestamp")
    none = spark.createDataFrame([], "seq long, flag_key string, flag string, ts timestamp")
    found = flag_ops.attach_own_flag(records, none)
    assert found.count() == len(txns) and found.where("flag is not null").count() == 0
