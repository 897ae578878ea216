"""Plan checks: the batch plans stay in the JVM, use no nested-loop or
cartesian join, push filters and column pruning into the scans, and never
gather the transaction log into a single partition."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from sluice.operators import flags as flag_ops
from sluice.operators import gate as gate_ops
from sluice.operators.blocks import block_geometry
from sluice.operators.records import gate_records
from sluice.plans import flag_jobs, gate_jobs, record_jobs
from sluice.sources import tables
from sluice.sources.sinks import write_table

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def single_partition_inputs(plan: str) -> list[str]:
    """The subtrees below every exchange into a single partition."""
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            depth = len(line) - len(line.lstrip(" :+-"))
            sub = []
            for nxt in lines[i + 1:]:
                if len(nxt) - len(nxt.lstrip(" :+-")) <= depth:
                    break
                sub.append(nxt)
            found.append("\n".join(sub))
    return found


def check(df):
    plan = physical(df)
    for bad in FORBIDDEN:
        assert bad not in plan, f"{bad} in plan"
    for sub in single_partition_inputs(plan):
        assert "txn_log" not in sub and "buffer_log" not in sub, "a log is gathered into one task"
    return plan


@pytest.mark.parametrize("policy", sorted(gate_ops.POLICIES))
def test_gate_plans_split_into_blocks(spark, sf_mid, policy):
    records = gate_records(tables.txn_log(spark, sf_mid))
    tagged = flag_ops.tag_open(records, flag_ops.gate_updates(tables.flag_log(spark, sf_mid)))
    geometry = block_geometry(tables.txn_log(spark, sf_mid).select("seq"), "seq", 500)
    assert not geometry.single
    plan = check(gate_ops.hold_and_release(tagged, policy, geometry=geometry))
    # The flag lookup is a broadcast hash join, not a shuffle of the records.
    assert "BroadcastHashJoin" in plan


def test_flag_filter_and_projection_reach_the_scan(spark, sf_mid):
    plan = check(flag_jobs.flag_asof_join(spark, sf_mid))
    assert "PushedFilters: [IsNotNull(flag_key), EqualTo(flag_key,standby_gate)]" in plan
    assert "PushedFilters: [IsNotNull(value)]" in plan
    # Only the gate's columns are read from the transaction log.
    assert "ReadSchema: struct<seq:bigint,lane:int,key:string,value:string,ts:timestamp>" in plan


@pytest.mark.parametrize("job", [flag_jobs.interval_join, flag_jobs.lane_timeline, record_jobs.event_order,
                                 record_jobs.sequence_by_key, record_jobs.late_records,
                                 gate_jobs.account_release_summary, gate_jobs.drain_sizes])
def test_job_plans(spark, sf_mid, job):
    check(job(spark, sf_mid))


def release_plan(spark, sf_mid, policy):
    scope = gate_ops.POLICIES[policy].scope
    log = tables.txn_log(spark, sf_mid).where("value is not null")
    tagged = flag_ops.tag_open(log, flag_ops.gate_updates(tables.flag_log(spark, sf_mid)))
    geometry = block_geometry(log.select("seq"), "seq", 500).for_scope(log, scope)
    records = gate_records(tagged, geometry, scope, ("is_open",))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As with large inputs, Spark broadcasts only what it is told to.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return physical(gate_ops.hold_and_release(records, policy, geometry=geometry, with_emit_pos=False, outline=tagged))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


@pytest.mark.parametrize("policy", sorted(gate_ops.POLICIES))
def test_records_are_shuffled_once_for_their_release(spark, sf_mid, policy):
    plan = release_plan(spark, sf_mid, policy)
    assert "SortMergeJoin" not in plan
    assert plan.count("REPARTITION_BY_COL") == 1


@pytest.mark.parametrize("policy", sorted(gate_ops.POLICIES))
def test_records_are_sorted_once_for_their_release(spark, sf_mid, policy):
    sorts = [line for line in release_plan(spark, sf_mid, policy).splitlines() if " Sort [" in line]
    assert len([line for line in sorts if "__blk#" in line and "seq#" in line]) == 1


@pytest.mark.parametrize("policy", ["edge", "per_key"])
def test_block_edges_are_found_without_sorting_the_log(spark, sf_mid, policy):
    assert "SortAggregate" not in release_plan(spark, sf_mid, policy)


def test_a_tasks_share_of_a_large_log_stays_bounded(spark, sf_mid, tmp_path):
    log = tables.txn_log(spark, sf_mid).where("value is not null")
    tagged = flag_ops.tag_open(log, flag_ops.gate_updates(tables.flag_log(spark, sf_mid)))
    # As if the log had twenty blocks of records; the session's own number of partitions is 8.
    geometry = block_geometry(log.select("seq"), "seq", 5000)._replace(rows=20 << 20)
    records = gate_records(tagged, geometry, "lane", ("is_open",))
    assert "160), REPARTITION_BY_NUM" in physical(records)
    gate_ops.hold_and_release(records, "edge", geometry=geometry, outline=tagged, stage_path=f"{tmp_path}/order")
    assert len(list(tmp_path.glob("order/part-*.parquet"))) > 100


def test_partitioned_tables_are_written_without_sorting_them(spark, tmp_path, monkeypatch):
    name, found = "spark.sql.maxConcurrentOutputFileWriters", []
    write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *a, **b: (found.append(spark.conf.get(name)), write(self, *a, **b)))
    usual = spark.conf.get(name)
    spark.conf.set(name, "0")
    try:
        write_table(spark.range(10).selectExpr("id", "id % 3 AS part"), f"{tmp_path}/table", ["part"])
        assert (found, spark.conf.get(name)) == (["8"], "0")
    finally:
        spark.conf.set(name, usual)
    assert spark.read.parquet(f"{tmp_path}/table").count() == 10
