"""Whole-job properties: standing forms equal batch forms, reruns replace
their output, merged output is the union of its parts, reconciliation holds."""

from __future__ import annotations

from pyspark.sql import functions as F

from sluice.plans import gate_jobs, routing_jobs, stream_jobs
from sluice.operators import routing as route_ops
from sluice.plans.common import tagged_records
from sluice.functions.expressions import stamp
from sluice.sources import tables
from sluice.operators import flags as flag_ops


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_gate_drop_equals_batch(spark, sf_small):
    _same(stream_jobs.stream_gate_drop(spark, sf_small), routing_jobs.gate_drop(spark, sf_small))


def test_stream_gate_route_equals_batch(spark, sf_small):
    _same(stream_jobs.stream_gate_route(spark, sf_small), routing_jobs.gate_route(spark, sf_small))


def test_sink_roundtrip_rerun_leaves_one_copy(spark, sf_small):
    first = gate_jobs.sink_roundtrip(spark, sf_small).collect()
    again = gate_jobs.sink_roundtrip(spark, sf_small)
    assert again.count() == len(first)
    assert again.select("seq").distinct().count() == len(first)


def test_merge_outputs_is_union_of_parts(spark, sf_small):
    merged = routing_jobs.merge_outputs(spark, sf_small)
    direct = (route_ops.route(tagged_records(spark, sf_small))
              .where(F.col("route") == "output").select("seq", "key", "value"))
    updates = flag_ops.gate_updates(tables.flag_log(spark, sf_small))
    replayed = (route_ops.replay_rounds(tables.buffer_log(spark, sf_small), updates)
                .where(F.col("release_ts").isNotNull())
                .select("seq", "key", stamp("value", F.col("release_ts")).alias("value")))
    for origin, part in (("direct", direct), ("replayed", replayed)):
        got = sorted(tuple(r) for r in merged.where(F.col("origin") == origin).drop("origin").collect())
        want = sorted(tuple(r) for r in part.collect())
        assert got == want


def test_reconcile_law(spark, sf_mid):
    for r in gate_jobs.release_reconcile(spark, sf_mid).collect():
        assert r["records"] == r["direct"] + r["replayed"] + r["pending"]


def test_pending_backlog_matches_backlog_by_key(spark, sf_mid):
    pend = gate_jobs.pending_backlog(spark, sf_mid)
    arrays = gate_jobs.backlog_by_key(spark, sf_mid)
    assert pend.count() == arrays.agg(F.sum("depth")).first()[0]
