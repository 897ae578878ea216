"""Every job with reference SQL returns exactly what the SQL states."""

from __future__ import annotations

import pytest

from sluice.plans import (flag_jobs, gate_jobs, record_jobs, report_jobs, routing_jobs,
                          store_jobs, stream_jobs)
from sluice.plans.reference_sql import load_all
from tests.compare import assert_same, run_reference

MODULES = (gate_jobs, flag_jobs, record_jobs, report_jobs, routing_jobs, store_jobs,
           stream_jobs)
REFERENCE = load_all()


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_job_matches_reference_sql(spark, sf_mid, name):
    ours = job(name)(spark, sf_mid)
    assert_same(ours, run_reference(REFERENCE[name], sf_mid))


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    """The same on a copy of the tables with nulls, repeated rows and keys."""
    ours = job(name)(spark, odd_dir)
    assert_same(ours, run_reference(REFERENCE[name], odd_dir))


def test_blocked_level_gate_matches_reference_sql(spark, sf_mid):
    """The block-split plan (with staged decisions) gives the same rows."""
    ours = gate_jobs.hold_release(spark, sf_mid, rows_per_block=700)
    assert_same(ours, run_reference(REFERENCE["hold_release"], sf_mid))
