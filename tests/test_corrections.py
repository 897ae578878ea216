"""Decisions under late control updates, against a plain replay of every arrival."""

from __future__ import annotations

import os
import random
import tempfile
from datetime import datetime, timedelta

from sluice.operators.versions import decision_versions
from sluice.streaming import gate_stream
from sluice.streaming.corrections import CorrectionBatches

START = datetime(2025, 3, 3, 22)
RECORD = "seq long, ts timestamp, log_ts timestamp"
UPDATE = "seq long, flag string, ts timestamp, log_ts timestamp"


def logs(dice: random.Random):
    """Records early and late for their log, and updates that often arrive late (made up for the test)."""
    def at(minutes):
        return START + timedelta(minutes=minutes)

    records = [(seq, at(seq - dice.choice([0, 0, 0, 40, 2000, -30])), at(seq)) for seq in range(300)]
    updates = []
    for seq in range(80):
        minute = dice.randrange(300)
        updates.append((seq, dice.choice(["ACTIVE", "INACTIVE", "X_INACTIVE", None]), at(minute),
                        at(minute + dice.choice([0, 0, 15, 15, 50]))))
    return records, updates


def plain_versions(records, updates):
    for seq, ts, log_ts in records:
        version, last = 0, None
        for now in sorted({log_ts} | {u[3] for u in updates if u[3] > log_ts}):
            known = [(u[2], u[0], u[1]) for u in updates if u[3] <= now and u[2] <= ts]
            flag = max(known, key=lambda u: u[:2])[2] if known else None
            is_open = "INACTIVE" in (flag or "INACTIVE")
            if is_open != last:
                version, last = version + 1, is_open
                yield seq, version, now, flag, is_open


def test_versions_equal_judging_again_at_every_arrival(spark):
    records, updates = logs(random.Random(6))
    found = decision_versions(spark.createDataFrame(records, RECORD), spark.createDataFrame(updates, UPDATE))
    want = sorted(plain_versions(records, updates))
    assert max(row[1] for row in want) > 3
    assert sorted(map(tuple, found.collect())) == want


def test_each_version_is_written_once_in_whatever_batch(spark):
    records, updates = logs(random.Random(9))
    folder = tempfile.mkdtemp(prefix="sluice-corrections-")
    txns = spark.createDataFrame([(*r[:1], 0, "k", "v", *r[1:]) for r in records],
                                 "seq long, lane int, key string, value string, ts timestamp, log_ts timestamp")
    controls = spark.createDataFrame([(u[0], "standby_gate", *u[1:]) for u in sorted(updates, key=lambda u: u[3])],
                                     "seq long, flag_key string, flag string, ts timestamp, log_ts timestamp")
    batches, earlier = CorrectionBatches(f"{folder}/gate"), []
    half = START + timedelta(minutes=150)
    for name, rows in [("txns", txns.where(txns.log_ts < half)), ("controls", controls.where(controls.log_ts < half)),
                       ("controls", controls.where(controls.log_ts >= half)), ("txns", txns.where(txns.log_ts >= half))]:
        rows.coalesce(1).write.mode("append").parquet(f"{folder}/{name}")
        os.makedirs(f"{folder}/controls", exist_ok=True)
        gate_stream.start_gate(*(spark.readStream.schema(df.schema).parquet(f"{folder}/{part}")
                                 for part, df in (("txns", txns), ("controls", controls))),
                               batches, available_now=True).awaitTermination()
        written = sorted(map(tuple, gate_stream.read_output(spark, batches.root).collect()))
        assert set(earlier) <= set(written)
        earlier = written
    assert earlier
    gate_stream.settle(spark, batches)
    assert sorted(map(tuple, gate_stream.read_output(spark, batches.root).collect())) == sorted(
        plain_versions(records, updates))
