"""The store-and-forward gate in batch form.

Input: records ``(seq, lane, key, value, ts, is_open)`` -- one row per log
position, with the open test of the flag in force at ``ts``. Output: the same
records with ``release_seq`` (the seq of the record that released them),
``status`` (direct / replayed / pending), ``emit_ts`` and ``emit_pos`` (the
position in the lane's output).

Policies differ in what triggers a release, what a trigger releases and in
which order a drain is emitted:

=============  =======  ==============================  =====================================
policy         scope    trigger                         emit order within a lane
=============  =======  ==============================  =====================================
level          lane     every open record               release_seq, trigger last, key, seq
level_inline   lane     every open record               release_seq, key, seq
per_key        account  every open record (own key)     release_seq, seq
edge           lane     closed->open change             release_seq, trigger last, key, seq
edge_deferred  lane     closed->open change, strictly   release_seq, key, seq
                        after the held record
=============  =======  ==============================  =====================================

A record's release_seq is the first trigger of its scope at or after it
(strictly after for ``edge_deferred``). The plan is built from bounded-block
windows (see ``sluice.operators.blocks``) and one sort of the released records,
so no lane, account or drain is ever sorted in a single task. Whole records are
shuffled twice: for the release and for the emit order.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.blocks import (
    DEFAULT_ROWS_PER_BLOCK, UNBOUNDED, Geometry, block_geometry, first_row, next_marked, null_safe_join, sort_tasks)
from sluice.session import checkpoint_root
from sluice.sources.sinks import read_written, write_table


@dataclass(frozen=True)
class Policy:
    scope: str          # "lane" or "key": whose backlog a trigger drains
    edge: bool          # triggers are closed->open edges rather than open records
    strict: bool        # a trigger releases only records strictly before it
    trigger_last: bool  # the trigger follows its drained backlog in the output


POLICIES = {
    "level": Policy("lane", edge=False, strict=False, trigger_last=True),
    "level_inline": Policy("lane", edge=False, strict=False, trigger_last=False),
    "per_key": Policy("key", edge=False, strict=False, trigger_last=False),
    "edge": Policy("lane", edge=True, strict=False, trigger_last=True),
    "edge_deferred": Policy("lane", edge=True, strict=True, trigger_last=False),
}

OUTPUT_COLUMNS = ["seq", "lane", "key", "value", "ts", "release_seq", "emit_pos",
                  "emit_ts", "status"]


def _block_entries(outline: DataFrame, before: DataFrame | None) -> DataFrame:
    """Per lane and block: whether the gate was open at the record before the block
    (``__entry``), and the block's first closed position."""
    entries = (outline.groupBy("lane", "__blk")
               .agg(F.max_by("is_open", "seq").alias("__last"), F.min(F.when(~F.col("is_open"), F.col("seq"))).alias("__closed"))
               .withColumn("__entry", F.lag("__last").over(Window.partitionBy("lane").orderBy("__blk"))).drop("__last"))
    if before is None:
        return entries
    return (entries.join(F.broadcast(before.select("lane", "last_open")), "lane", "left")
            .withColumn("__entry", F.coalesce("__entry", "last_open")).drop("last_open"))


def mark_edges(records: DataFrame, outline: DataFrame | None = None, before: DataFrame | None = None) -> DataFrame:
    """``is_edge``: an open record whose previous record in the lane (by seq)
    is closed; a lane's first record counts when it is open.

    Records carry their block as ``__blk``. ``before (lane, last_open)`` is the state that
    earlier records left behind. For ``outline`` see ``assign_release``.
    """
    entries = _block_entries(records if outline is None else outline, before).select("lane", "__blk", "__entry")
    # The same sort as for the release, which looks from the end.
    local = F.lead("is_open").over(Window.partitionBy("lane", "__blk").orderBy(F.desc("seq")))
    return (null_safe_join(records, F.broadcast(entries), ["lane", "__blk"])
            .withColumn("is_edge", F.col("is_open") & ~F.coalesce(local, F.col("__entry"), F.lit(False)))
            .drop("__entry"))


def possible_triggers(outline: DataFrame, policy: str, before: DataFrame | None = None) -> DataFrame:
    """``is_trigger``: marks whose first one in each block is the block's first trigger.

    For edges these are the open records after the block's first closed one, or all open
    ones where the gate was closed before; so nothing has to be put in order to find them.
    """
    if not POLICIES[policy].edge:
        return outline.withColumn("is_trigger", F.col("is_open"))
    entries = _block_entries(outline, before)
    after_closed = ~F.coalesce("__entry", F.lit(False)) | F.coalesce(F.col("seq") > F.col("__closed"), F.lit(False))
    return (null_safe_join(outline, F.broadcast(entries), ["lane", "__blk"])
            .withColumn("is_trigger", F.col("is_open") & after_closed).drop("__entry", "__closed"))


def with_status(records: DataFrame) -> DataFrame:
    """``release_seq``, ``status`` and ``emit_ts`` from ``__trigger (pos, ts)``."""
    release_seq = F.col("__trigger.pos")
    status = (F.when(release_seq.isNull(), F.lit("pending"))
              .when(release_seq == F.col("seq"), F.lit("direct"))
              .otherwise(F.lit("replayed")))
    return (records.withColumn("release_seq", release_seq)
            .withColumn("status", status)
            .withColumn("emit_ts", F.when(status == "direct", F.col("ts"))
                        .otherwise(F.col("__trigger.ts")))
            .drop("__trigger"))


def assign_release(records: DataFrame, policy: str = "level",
                   geometry: Geometry | None = None,
                   rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                   outline: DataFrame | None = None, before: DataFrame | None = None) -> DataFrame:
    """Add release_seq, status, emit_ts (and the block column ``__blk``).

    What crosses from one block to the next is found from ``outline``: the same records,
    copies allowed, as they are before any shuffle. Without it, ``records`` are shuffled
    once more for that. ``before (lane, last_open)`` is what a continuing edge gate
    knows of its lanes.
    """
    spec = POLICIES[policy]
    geo = (geometry or block_geometry(records, "seq", rows_per_block)).for_scope(records, spec.scope)
    r = records if "__blk" in records.columns else records.withColumn("__blk", geo.within(spec.scope))
    outline = r if outline is None else outline.withColumn("__blk", geo.within(spec.scope))
    if spec.scope == "key":
        # Of the accounts, only busy ones have blocks.
        outline = outline.where(geo.is_cut())
    if spec.edge:
        r = mark_edges(r, outline, before)
    r = r.withColumn("is_trigger", F.col("is_edge" if spec.edge else "is_open"))
    r = next_marked(r, [spec.scope], "seq", "is_trigger", "__blk", carry="ts", out="__trigger", strict=spec.strict,
                    single=geo.single, outline=None if geo.single else possible_triggers(outline, policy, before))
    return with_status(r).drop("is_trigger", "is_edge")


def first_triggers(new: DataFrame, policy: str, geometry: Geometry, before: DataFrame | None = None) -> DataFrame:
    """The first trigger, as ``__trigger (pos, ts)``, of each lane or account that has one
    among the ``new`` records. It releases all that was held there before them."""
    marked = possible_triggers(new.withColumn("__blk", geometry.column("seq")), policy, before).where("is_trigger")
    return marked.groupBy(POLICIES[policy].scope).agg(first_row("seq", "ts", "is_trigger").alias("__trigger"))


def assign_emit_pos(r: DataFrame, policy: str, single: bool, stage_path: str | None = None, rows: int = 0) -> DataFrame:
    """Number each lane's released records 1, 2, ... in the policy's emit order.

    When the whole input is a ``single`` block, a lane is within the per-task bound and one
    window numbers it. Otherwise all records are sorted and written to ``stage_path`` (by
    default a new folder under the shared checkpoint folder) with their place in the sort. A lane
    lies in some successive parts of the sorted table, and the sizes of these give each record's
    number, however large an account or a drain is. ``rows`` is about how many there are.
    """
    is_last = [F.col("seq") == F.col("release_seq")] if POLICIES[policy].trigger_last else []
    # Pending rows sort after every released row of the lane, so the
    # released rows are numbered 1..n; pending rows then get null.
    order = [F.col("release_seq").asc_nulls_last(), *is_last, F.col("key").asc_nulls_first(), F.col("seq")]
    released = F.col("release_seq").isNotNull()
    if single:
        pos = F.row_number().over(Window.partitionBy("lane").orderBy(*order))
        return r.withColumn("emit_pos", F.when(released, pos).cast("int"))
    spark = r.sparkSession
    stage_path = stage_path or f"{checkpoint_root(spark)}/emit-order/{uuid.uuid4().hex}"
    # The place counts up within a part, and the part's number stands above its lower 33 bits.
    tasks = sort_tasks(rows)
    in_order = (r.repartitionByRange(tasks, "lane", *order).sortWithinPartitions("lane", *order) if tasks
                else r.orderBy("lane", *order))
    placed = in_order.withColumn("__place", F.monotonically_increasing_id())
    write_table(placed, stage_path)
    placed = read_written(spark, stage_path, like=placed).withColumn("__part", F.shiftright("__place", 33))
    parts = placed.groupBy("lane", "__part").agg(F.min("__place").alias("__first"), F.count(F.lit(1)).alias("__n"))
    earlier = F.sum("__n").over(Window.partitionBy("lane").orderBy("__part").rowsBetween(UNBOUNDED, -1))
    parts = parts.withColumn("__start", F.coalesce(earlier, F.lit(0)) - F.col("__first") + 1).drop("__first", "__n")
    return (placed.join(F.broadcast(parts), ["lane", "__part"])
            .withColumn("emit_pos", F.when(released, F.col("__start") + F.col("__place")).cast("int"))
            .drop("__part", "__place", "__start"))


def hold_and_release(records: DataFrame, policy: str = "level",
                     geometry: Geometry | None = None,
                     rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                     with_emit_pos: bool = True, stage_path: str | None = None,
                     outline: DataFrame | None = None) -> DataFrame:
    """Run the gate over ``records`` under ``policy``.

    ``geometry`` is the block geometry of the positions; pass one computed on
    the raw log (a cheap scan of one column) to avoid an extra pass over the
    prepared records. Without ``with_emit_pos`` the emit order is skipped and
    ``emit_pos`` is null (cheaper when only release decisions are needed).
    ``stage_path`` is where inputs of several blocks are written in emit order (see
    ``assign_emit_pos``), and ``outline`` spares them a shuffle (see ``assign_release``).
    """
    if policy not in POLICIES:
        raise ValueError(f"unknown policy {policy!r}; expected one of {sorted(POLICIES)}")
    geometry = geometry or block_geometry(records, "seq", rows_per_block)
    r = assign_release(records, policy, geometry, outline=outline)
    extra = [c for c in records.columns if c not in OUTPUT_COLUMNS and c not in ("is_edge", "__blk")]
    r = r.select(*[c for c in OUTPUT_COLUMNS if c != "emit_pos"], *extra)
    if with_emit_pos:
        r = assign_emit_pos(r, policy, geometry.single, stage_path, geometry.rows)
    else:
        r = r.withColumn("emit_pos", F.lit(None).cast("int"))
    return r.select(*OUTPUT_COLUMNS, *extra)
