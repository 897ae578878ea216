"""Reports against the gate they describe."""

from __future__ import annotations

from collections import Counter

from sluice.plans import flag_jobs, gate_jobs, report_jobs


def test_policies_keep_their_laws(spark, sf_small):
    rows = report_jobs.policy_comparison(spark, sf_small).toPandas()
    sums = (rows.direct + rows.replayed + rows.pending).groupby([rows.lane, rows.policy]).sum().unstack()
    assert (sums.nunique(axis=1) == 1).all()
    by = rows.set_index(["policy", "lane"])
    assert (by.loc["edge_deferred"].direct == 0).all()
    assert by.loc["level"].direct.to_dict() == by.loc["per_key"].direct.to_dict()
    peaks = {r.lane: r.peak for r in gate_jobs.backlog_peak(spark, sf_small).collect()}
    assert by.loc["level"].peak.to_dict() == peaks


def test_lane_days_and_closures_add_up(spark, sf_small):
    gate = gate_jobs.hold_release(spark, sf_small).toPandas()
    days = report_jobs.lane_skew_report(spark, sf_small).toPandas()
    assert days.groupby("lane").records.sum().to_dict() == Counter(gate.lane)
    held = gate[gate.status != "direct"]
    assert days.held.sum() == len(held)
    closures = report_jobs.closure_report(spark, sf_small).toPandas()
    assert closures.held.sum() == len(held)
    assert len(closures) == flag_jobs.gate_closed_periods(spark, sf_small).count()
    for r in closures.itertuples():
        own = held[(held.ts >= r.start_ts) & ((held.ts < r.end_ts) if r.end_ts == r.end_ts else True)]
        assert (len(own), own.key.nunique(dropna=False)) == (r.held, r.accounts)
