"""Shared steps of the runnable jobs: reading inputs and placing outputs."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from sluice import GATE_KEY, __version__
from sluice.operators import flags as flag_ops
from sluice.operators import gate as gate_ops
from sluice.operators.blocks import DEFAULT_ROWS_PER_BLOCK, Geometry, block_geometry
from sluice.operators.records import gate_records
from sluice.session import checkpoint_root, prepare
from sluice.sources import tables


def output_dir(spark: SparkSession, job: str, base_dir: str) -> str:
    """Stable output folder of ``job`` for the input folder ``base_dir``.

    It lies in the shared checkpoint folder; a rerun on the same input writes
    to the same place and replaces its earlier output.
    """
    tag = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/sluice-{__version__}/{job}/{tag}"


def seq_geometry(spark: SparkSession, base_dir: str,
                 rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> tuple[int, int]:
    """Block geometry of the transaction log's positions, from one pruned
    column of the raw log (copies counted, which only makes blocks smaller)."""
    return block_geometry(tables.txn_log(spark, base_dir).select("seq"), "seq", rows_per_block)


def tagged_records(spark: SparkSession, base_dir: str, mode: str = "contains",
                   gate_key: str = GATE_KEY, geometry: Geometry | None = None,
                   carry: tuple[str, ...] = ()) -> DataFrame:
    """Gate input with the flag in force at each record's ts and the open test.

    With the gate's block ``geometry`` the records come partitioned the way
    the gate's windows per lane need them (see ``gate_records``).
    """
    prepare(spark)
    records = gate_records(tables.txn_log(spark, base_dir), geometry, carry=carry)
    updates = flag_ops.gate_updates(tables.flag_log(spark, base_dir), gate_key)
    return flag_ops.tag_open(records, updates, mode=mode)


def gate_result(spark: SparkSession, base_dir: str, policy: str = "level",
                with_emit_pos: bool = True,
                rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                keep_open: bool = False) -> DataFrame:
    """The gate's decision for every record under ``policy`` (with the open
    test as ``is_open`` when ``keep_open``).

    With the emit order, the release decisions are staged in the shared
    folder (see ``hold_and_release``), in a folder of this run's own: a result
    may be read after other runs have staged theirs.
    """
    prepare(spark)
    scope = gate_ops.POLICIES[policy].scope
    log = tables.txn_log(spark, base_dir).where("value is not null")
    geometry = seq_geometry(spark, base_dir, rows_per_block)
    geometry = geometry.finer() if scope == "lane" else geometry.for_scope(log, scope)
    tagged = flag_ops.tag_open(log, flag_ops.gate_updates(tables.flag_log(spark, base_dir)))
    stage = f"{output_dir(spark, f'gate_stage_{policy}', base_dir)}/{uuid.uuid4().hex}" if with_emit_pos else None
    out = gate_ops.hold_and_release(gate_records(tagged, geometry, scope, ("is_open",)), policy, geometry=geometry,
                                    with_emit_pos=with_emit_pos, stage_path=stage, outline=tagged)
    return out.select(*gate_ops.OUTPUT_COLUMNS, *(["is_open"] if keep_open else []))
