"""Control-log operators: the gate's update history and the flag in force.

The control log is small (operator actions, not traffic), so the history of
gate updates is handled as a small table: it is ordered in one window, turned
into validity intervals and broadcast to the transaction side after a checked
size. The transaction side is never shuffled to attach a flag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice import GATE_KEY, LANES
from sluice.functions.expressions import gate_open
from sluice.operators.blocks import DEFAULT_ROWS_PER_BLOCK, UNBOUNDED, block_geometry, null_safe_join
from sluice.operators.joins import range_lookup

# Width of the time buckets used as the equi-key of the as-of join.
DEFAULT_BUCKET_SECONDS = 86_400

# Largest number of (interval, bucket) rows that is broadcast. Above it the
# interval table is joined by a shuffle on the bucket instead.
BROADCAST_INTERVAL_ROWS = 2_000_000


def gate_updates(flags: DataFrame, gate_key: str = GATE_KEY) -> DataFrame:
    """Updates of the gate's control key only: (seq, flag, ts).

    Keys compare as bytes, so ``STANDBY_GATE`` or ``' standby_gate'`` are
    other keys. Null flags (deletes) are kept.
    """
    return flags.where(F.col("flag_key") == F.lit(gate_key)).select("seq", "flag", "ts")


def latest_by_key(flags: DataFrame) -> DataFrame:
    """Latest-value table: per control key the update with the greatest
    (ts, seq); a key whose latest update is null (a delete) has no row."""
    latest = (flags.groupBy("flag_key")
              .agg(F.max_by(F.struct("flag", "ts", "seq"), F.struct("ts", "seq")).alias("u")))
    return (latest.where(F.col("u.flag").isNotNull())
            .select("flag_key", F.col("u.flag").alias("flag"),
                    F.col("u.ts").alias("ts"), F.col("u.seq").alias("seq")))


def flag_intervals(updates: DataFrame) -> DataFrame:
    """Validity intervals, one per update: [valid_from, valid_to).

    Updates are ordered by (ts, seq); valid_to is the next update's ts (null
    for the last). Updates tied on ts get empty intervals except the last.
    The window is over the control history only, which is small.
    """
    order = Window.orderBy("ts", "seq")
    return updates.select("seq", "flag", F.col("ts").alias("valid_from"),
                          F.lead("ts").over(order).alias("valid_to"))


def attach_flag(records: DataFrame, updates: DataFrame, ts_col: str = "ts",
                bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                broadcast_rows: int = BROADCAST_INTERVAL_ROWS,
                out: str = "flag") -> DataFrame:
    """As-of join: give each record the flag in force at its ``ts_col``.

    The flag in force at t is that of the update with ts at or before t and
    the greatest (ts, seq); null when there is none or it is a delete. The
    update history becomes non-empty validity intervals, looked up with a
    bucketed range join (see ``sluice.operators.joins.range_lookup``); the
    transactions are not shuffled when the interval table is broadcast.
    """
    iv = (flag_intervals(updates)
          .where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
          .select("valid_from", "valid_to", F.col("flag").alias(out)))
    return range_lookup(records, ts_col, iv, "valid_from", "valid_to",
                        lo_closed=True, hi_closed=False, bucket_seconds=bucket_seconds,
                        broadcast_rows=broadcast_rows)


def attach_own_flag(records: DataFrame, updates: DataFrame, key: str = "key",
                    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """As-of join by key and time: each record's ``flag`` comes from the updates whose
    ``flag_key`` equals its own ``key``, byte for byte.

    The update in force is the one at or before the record's ``ts`` with the greatest
    ``(ts, seq)``; without one, and for null keys, the flag is null. Records and updates are
    sorted together, per key, so neither side has to fit into memory. A key with many rows is
    cut into blocks of time and dealt over many tasks. What crosses from one block to the next
    is one update per such key and block.
    """
    own = updates.where(F.col("flag_key").isNotNull()).select(
        F.col("flag_key").alias(key), "ts", F.struct("ts", "seq", "flag").alias("__update"))
    both = records.withColumn("__update", F.lit(None).cast(own.schema["__update"].dataType)).unionByName(
        own, allowMissingColumns=True).withColumn("__at", F.unix_micros("ts"))
    keys = both.select(F.col(key).alias("key"))
    geometry = block_geometry(both.select("__at"), "__at", rows_per_block).for_scope(keys, "key")
    both = both.withColumn("__time", F.when(geometry.is_cut(key), geometry.column("__at")))
    # The greatest update so far: updates sort before the records of their instant.
    so_far = Window.orderBy("__at", F.col("__update").isNull()).rowsBetween(UNBOUNDED, 0)
    found = both.withColumn("__own", F.max("__update").over(so_far.partitionBy(key, "__time")))
    if not geometry.single:
        earlier = (both.where("__time is not null").groupBy(key, "__time").agg(F.max("__update").alias("__last"))
                   .withColumn("__before", F.max("__last").over(
                       Window.partitionBy(key).orderBy("__time").rowsBetween(UNBOUNDED, -1))).drop("__last"))
        found = null_safe_join(found, F.broadcast(earlier.where("__before is not null")), [key, "__time"], "left").withColumn(
            "__own", F.coalesce("__own", "__before"))
    return found.where(F.col("__update").isNull()).select(*records.columns, F.col("__own.flag").alias("flag"))


def tag_open(records: DataFrame, updates: DataFrame, mode: str = "contains",
             **kwargs) -> DataFrame:
    """Attach the flag in force at each record's ts and the open test."""
    return attach_flag(records, updates, **kwargs).withColumn("is_open", gate_open("flag", mode))


def lookup_snapshot(records: DataFrame, flags: DataFrame, gate_key: str = GATE_KEY) -> DataFrame:
    """Stream-table style lookup: every record sees the gate's current value
    (the latest-value table's row for the gate key), whatever its time."""
    snap = (latest_by_key(flags).where(F.col("flag_key") == F.lit(gate_key))
            .select(F.col("flag_key").alias("__fk"), F.col("flag").alias("__snap")))
    # Every record looks up the same constant control key; the latest-value
    # table has at most one row for it, so the lookup side is broadcast.
    return (records.withColumn("__fk", F.lit(gate_key))
            .join(F.broadcast(snap), "__fk", "left").drop("__fk")
            .withColumnRenamed("__snap", "flag")
            .withColumn("is_open", gate_open("flag")))


def fan_out(updates: DataFrame, lanes: int = LANES) -> DataFrame:
    """Copy each update to every lane 0..lanes-1, so per-lane state sees it."""
    return updates.select("seq", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"),
                          "flag", "ts")


def closed_periods(updates: DataFrame) -> DataFrame:
    """Maximal periods in which the gate reads closed.

    A period starts at the update that closes the gate and ends at the first
    later update (by (ts, seq)) that opens it; closing updates inside do not
    split it. end_ts is null while still closed after the last update.
    """
    iv = (flag_intervals(updates)
          .where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
          .withColumn("is_open", gate_open("flag")))
    order = Window.orderBy("valid_from", "seq")
    runs = (iv.withColumn("__start", (~F.col("is_open"))
                          & F.coalesce(F.lag("is_open").over(order), F.lit(True)))
            .withColumn("__run", F.sum(F.col("__start").cast("int")).over(
                order.rowsBetween(Window.unboundedPreceding, 0))))
    closed = runs.where(~F.col("is_open"))
    periods = closed.groupBy("__run").agg(
        F.min("valid_from").alias("start_ts"),
        F.max_by(F.col("valid_to"), F.col("valid_from")).alias("end_ts"))
    return periods.select(
        "start_ts", "end_ts",
        F.floor((F.unix_micros("end_ts") - F.unix_micros("start_ts")) / F.lit(1_000_000))
        .cast("long").alias("duration_s"))
