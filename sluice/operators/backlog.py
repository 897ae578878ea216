"""Views over the gate's decisions: backlogs, drains, holds and reconciliation.

Inputs are the gate's output rows (``seq, lane, key, value, ts, release_seq,
emit_pos, emit_ts, status``). All views are aggregates with map-side
combining or bounded-block windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.blocks import Geometry, exclusive_prefix_sum

HELD = ("replayed", "pending")


def hold_millis(floor: bool = True):
    """emit_ts minus ts in milliseconds; whole and rounded down by default."""
    diff = (F.unix_micros("emit_ts") - F.unix_micros("ts")) / F.lit(1000)
    return F.floor(diff).cast("long") if floor else diff


def pending(decided: DataFrame) -> DataFrame:
    """Records still held at the end of the input."""
    return decided.where(F.col("status") == "pending")


def backlog_arrays(decided: DataFrame) -> DataFrame:
    """Per (lane, key) the pending payloads in seq order and their number.

    Identical and empty payloads are all kept. The array is the view's
    output, so each account's pending backlog is gathered into one row.
    """
    return (pending(decided).groupBy("lane", "key")
            .agg(F.sort_array(F.collect_list(F.struct("seq", "value"))).alias("__items"))
            .select("lane", "key",
                    F.transform("__items", lambda x: x["value"]).alias("payloads"),
                    F.size("__items").cast("long").alias("depth")))


def held_depth(decided: DataFrame, geometry: Geometry) -> DataFrame:
    """``depth``: each held record's 1-based position among the held records
    with the same lane, key and release_seq (pending ones together), by seq.

    A hot account in a long closed period is counted in seq blocks.
    """
    held = (decided.where(F.col("status").isin(*HELD))
            .withColumn("__blk", geometry.column("seq"))
            .withColumn("__one", F.lit(1)))
    held = exclusive_prefix_sum(held, ["lane", "key", "release_seq"], "seq", "__one",
                                "__blk", "__before", geometry.single)
    return held.withColumn("depth", (F.col("__before") + 1).cast("long")).drop(
        "__blk", "__one", "__before")


def drain_sizes(decided: DataFrame) -> DataFrame:
    """Per trigger that released held records: how many, and how many
    accounts (a null key counts as one account)."""
    replayed = decided.where(F.col("status") == "replayed")
    return (replayed.groupBy("release_seq", "lane")
            .agg(F.first("emit_ts").alias("trigger_ts"),
                 F.count(F.lit(1)).alias("released"),
                 (F.count_distinct("key") + F.max(F.col("key").isNull().cast("int")))
                 .cast("long").alias("accounts"))
            .select(F.col("release_seq").alias("trigger_seq"), "lane", "trigger_ts",
                    "released", "accounts"))


def lane_peaks(decided: DataFrame) -> DataFrame:
    """Largest number of records a lane held at once under a lane-scoped gate.

    Under the lane policies a drain is a contiguous run of positions, so the
    count held right after a record is its position among the drain's held
    records; the peak of a drain is its number of held records, reached at the
    last of them. One aggregate per drain, then one per lane.
    """
    lanes = decided.select("lane").distinct()
    held = decided.where(F.col("status").isin(*HELD))
    drains = held.groupBy("lane", "release_seq").agg(
        F.count(F.lit(1)).alias("__held"), F.max("seq").alias("__at"))
    best = drains.groupBy("lane").agg(
        F.min_by(F.struct(F.col("__held"), F.col("__at")),
                 F.struct((-F.col("__held")).alias("h"), F.col("__at").alias("a"))).alias("__b"))
    return (lanes.join(best, "lane", "left")
            .select("lane", F.coalesce(F.col("__b.__held"), F.lit(0)).cast("long").alias("peak"),
                    F.col("__b.__at").alias("peak_seq")))


def account_summary(decided: DataFrame) -> DataFrame:
    """Per account: counts by status and the longest hold of a replayed record."""
    return decided.groupBy("key").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("status") == "direct").alias("direct"),
        F.count_if(F.col("status") == "replayed").alias("replayed"),
        F.count_if(F.col("status") == "pending").alias("pending"),
        F.max(F.when(F.col("status") == "replayed", hold_millis())).alias("max_hold_ms"))


def hold_by_day(decided: DataFrame) -> DataFrame:
    """Per UTC day of release: replayed count, mean and longest hold."""
    replayed = decided.where(F.col("status") == "replayed")
    return (replayed.groupBy(F.to_date("emit_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("replayed"),
                 F.avg(hold_millis(floor=False)).alias("avg_hold_ms"),
                 F.floor(F.max(hold_millis(floor=False))).cast("long").alias("max_hold_ms")))


def hold_quantiles(decided: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile hold per lane.

    ``percentile_approx`` keeps a bounded summary per lane and partition
    (relative rank error 1/accuracy), so a hot lane costs no more memory.
    """
    replayed = decided.where(F.col("status") == "replayed").withColumn("__h", hold_millis())
    q = (replayed.groupBy("lane")
         .agg(F.count(F.lit(1)).alias("n"),
              F.percentile_approx("__h", [0.5, 0.9, 0.99], accuracy).alias("__q")))
    return q.select("lane", "n", F.col("__q")[0].alias("p50_ms"),
                    F.col("__q")[1].alias("p90_ms"), F.col("__q")[2].alias("p99_ms"))


def top_held(decided: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the most held records (ties by key bytes).

    Counting combines map-side; the top-k is a bounded ``orderBy().limit()``
    that Spark runs as a per-partition top-k plus merge.
    """
    counts = (decided.where(F.col("status").isin(*HELD) & F.col("key").isNotNull())
              .groupBy("key").agg(F.count(F.lit(1)).alias("held")))
    top = counts.orderBy(F.desc("held"), F.asc("key")).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("held"), F.asc("key")))
                      .cast("int").alias("rank"), "key", "held")


def held_accounts_per_day(decided: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct accounts per UTC day with held records (HLL++;
    a null key counts as one account)."""
    held = decided.where(F.col("status").isin(*HELD))
    return (held.groupBy(F.to_date("ts").alias("day"))
            .agg((F.approx_count_distinct("key", rsd)
                  + F.max(F.col("key").isNull().cast("int"))).cast("double").alias("est_accounts")))


def lane_reconcile(decided: DataFrame, positions: DataFrame) -> DataFrame:
    """Per lane: input records, released and pending counts and dropped rows.

    ``positions`` is the log deduplicated by seq with nulls included.
    """
    inputs = positions.groupBy("lane").agg(
        F.count_if(F.col("value").isNotNull()).alias("records"),
        F.count_if(F.col("value").isNull()).alias("dropped"))
    outputs = decided.groupBy("lane").agg(
        F.count_if(F.col("status") == "direct").alias("direct"),
        F.count_if(F.col("status") == "replayed").alias("replayed"),
        F.count_if(F.col("status") == "pending").alias("pending"))
    return (inputs.join(outputs, "lane", "left")
            .select("lane", "records",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("direct", "replayed", "pending")],
                    "dropped"))
