"""Jobs whose results SQL cannot state directly: stamped payloads (full
Unicode upper-casing) and approximate views (checked against exact values
within their allowed error)."""

from __future__ import annotations

import datetime
import math

import pytest

from sluice.plans import gate_jobs, record_jobs, routing_jobs
from sluice.plans.common import gate_result
from tests.compare import run_reference

EPOCH = datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)

RECS = """WITH recs AS (
  SELECT seq, any_value(lane) AS lane, any_value(key) AS key, any_value(value) AS value,
         any_value(ts) AS ts
  FROM txn_log WHERE value IS NOT NULL GROUP BY seq),
upd AS (SELECT seq, flag, ts FROM flag_log WHERE flag_key = 'standby_gate'),
upd1 AS (SELECT ts, flag FROM upd QUALIFY row_number() OVER (PARTITION BY ts ORDER BY seq DESC) = 1),
tagged AS (SELECT r.*, u.flag FROM recs r ASOF LEFT JOIN upd1 u ON r.ts >= u.ts)
"""


def _stamp(value: str, millis: int) -> str:
    return f"{value.upper()} | processed at {millis}"


def _millis(ts) -> int:
    d = ts - EPOCH
    return (d.days * 86_400_000_000 + d.seconds * 1_000_000 + d.microseconds) // 1000


def test_stamp_message(spark, sf_mid):
    _, rows = run_reference(RECS + "SELECT seq, value, ts FROM recs", sf_mid)
    want = {s: _stamp(v, _millis(t)) for s, v, t in rows}
    got = {r["seq"]: r["stamped"] for r in record_jobs.stamp_message(spark, sf_mid).collect()}
    assert got == want


def test_gate_drop(spark, sf_mid):
    _, rows = run_reference(RECS + "SELECT seq, value, ts FROM tagged WHERE flag IS DISTINCT FROM 'ACTIVE'",
                            sf_mid)
    want = {s: _stamp(v, _millis(t)) for s, v, t in rows}
    got = {r["seq"]: r["stamped"] for r in routing_jobs.gate_drop(spark, sf_mid).collect()}
    assert got == want


def test_gate_route(spark, sf_mid):
    _, rows = run_reference(RECS + """SELECT seq, value, ts,
        contains(coalesce(flag, 'INACTIVE'), 'INACTIVE') AS is_open FROM tagged""", sf_mid)
    want = {s: ((_stamp(v, _millis(t)), "output") if o else (v, "buffer")) for s, v, t, o in rows}
    got = {r["seq"]: (r["value"], r["route"]) for r in routing_jobs.gate_route(spark, sf_mid).collect()}
    assert got == want


def test_buffer_replay(spark, sf_mid):
    out = routing_jobs.buffer_replay(spark, sf_mid).collect()
    _, last = run_reference("SELECT max(ts) FROM flag_log WHERE flag_key = 'standby_gate' AND flag = 'INACTIVE'",
                            sf_mid)
    r_ts = last[0][0]
    _, rows = run_reference(f"""SELECT seq, value FROM buffer_log
        WHERE value IS NOT NULL AND ts <= TIMESTAMPTZ '{r_ts.isoformat()}'""", sf_mid)
    assert len(out) == len(rows)
    assert all(r["released"] for r in out)  # the flag then reads exactly INACTIVE
    want = {s: _stamp(v, _millis(r_ts)) for s, v in rows}
    assert {r["seq"]: r["value"] for r in out} == want


def test_heavy_accounts(spark, sf_mid):
    _, rows = run_reference("""WITH pos AS (SELECT seq, any_value(key) AS key FROM txn_log GROUP BY seq)
        SELECT key, count(*) FROM pos WHERE key IS NOT NULL GROUP BY key""", sf_mid)
    n = sum(c for _, c in rows)
    exact = dict(rows)
    got = {r["key"]: r["est_records"] for r in record_jobs.heavy_accounts_approx(spark, sf_mid).collect()}
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got
    for k, est in got.items():
        assert exact[k] >= 0.005 * n and abs(est - exact[k]) <= 0.005 * n


def test_held_accounts_within_five_percent(spark, sf_mid):
    exact = {}
    for r in gate_result(spark, sf_mid, "level", with_emit_pos=False).collect():
        if r["status"] in ("replayed", "pending"):
            exact.setdefault(r["ts"].date(), set()).add(r["key"])
    got = {r["day"]: r["est_accounts"] for r in gate_jobs.held_accounts_approx(spark, sf_mid).collect()}
    assert set(got) == set(exact)
    for day, keys in exact.items():
        assert abs(got[day] - len(keys)) <= 0.05 * len(keys)


@pytest.mark.parametrize("q", [0.5, 0.9, 0.99])
def test_hold_quantiles_within_rank_error(spark, sf_mid, q):
    holds = {}
    for r in gate_result(spark, sf_mid, "level", with_emit_pos=False).collect():
        if r["status"] == "replayed":
            d = r["emit_ts"] - r["ts"]
            ms = (d.days * 86_400_000_000 + d.seconds * 1_000_000 + d.microseconds) // 1000
            holds.setdefault(r["lane"], []).append(ms)
    col = {0.5: "p50_ms", 0.9: "p90_ms", 0.99: "p99_ms"}[q]
    for r in gate_jobs.hold_latency_quantiles(spark, sf_mid).collect():
        values = sorted(holds[r["lane"]])
        n = len(values)
        assert r["n"] == n
        target = math.ceil(q * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
