"""Runnable control-log jobs: flag history, flag lookups and the timeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice import GATE_KEY, LANES
from sluice.functions.expressions import gate_open
from sluice.operators import flags as flag_ops
from sluice.operators.blocks import block_geometry, exclusive_prefix_sum
from sluice.operators.joins import band_join, tag_pairs
from sluice.operators.records import gate_records
from sluice.plans.common import tagged_records
from sluice.session import prepare
from sluice.sources import tables

# Tolerance of the transaction/flag interval join, in seconds (both bounds included).
JOIN_TOLERANCE_SECONDS = 30


def _updates(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return flag_ops.gate_updates(tables.flag_log(spark, base_dir), GATE_KEY)


def scan_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """The control log read with its declared schema, gate key only."""
    return _updates(spark, base_dir)


def latest_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current value per control key; a null update deletes the key."""
    prepare(spark)
    return flag_ops.latest_by_key(tables.flag_log(spark, base_dir))


def flag_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The gate's update history as validity intervals."""
    return flag_ops.flag_intervals(_updates(spark, base_dir))


def flag_asof_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record with the gate flag in force at its event time."""
    return tagged_records(spark, base_dir).select("seq", "lane", "key", "ts", "flag", "is_open")


def flag_lookup_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record with the gate's current value (latest-value snapshot)."""
    prepare(spark)
    records = gate_records(tables.txn_log(spark, base_dir))
    return (flag_ops.lookup_snapshot(records, tables.flag_log(spark, base_dir))
            .select("seq", "key", "flag", "is_open"))


def flag_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every gate update copied to every lane."""
    return flag_ops.fan_out(_updates(spark, base_dir), LANES)


def flag_as_of_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gate state at the start of every hour the transaction log covers."""
    prepare(spark)
    span = tables.txn_log(spark, base_dir).agg(F.min("log_ts").alias("lo"),
                                               F.max("log_ts").alias("hi"))
    hours = span.select(F.explode(F.sequence(F.date_trunc("hour", "lo"), F.date_trunc("hour", "hi"),
                                             F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    return (flag_ops.attach_flag(hours, _updates(spark, base_dir), ts_col="hour_start")
            .withColumn("is_open", gate_open("flag"))
            .select("hour_start", "flag", "is_open"))


def gate_closed_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods in which the gate was closed, with their lengths in seconds."""
    return flag_ops.closed_periods(_updates(spark, base_dir))


def gate_predicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each distinct flag spelling reads under the four gate predicates."""
    prepare(spark)
    spellings = tables.flag_log(spark, base_dir).select("flag").distinct()
    return spellings.select(
        "flag",
        gate_open("flag", "contains").alias("open_contains"),
        gate_open("flag", "exact_active").alias("open_exact_active"),
        gate_open("flag", "exact_inactive").alias("open_exact_inactive"),
        gate_open("flag", "ignore_case").alias("open_ignore_case"))


def lane_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each lane's records merged with the copied gate updates, in the order a
    per-lane processor consumes them: ts, then flags first, then seq.

    Positions are counted in blocks of event time plus per-block offsets.
    """
    prepare(spark)
    txns = (gate_records(tables.txn_log(spark, base_dir))
            .select("lane", F.lit("txn").alias("kind"), "seq", "ts"))
    flags = (flag_ops.fan_out(_updates(spark, base_dir), LANES)
             .select("lane", F.lit("flag").alias("kind"), "seq", "ts"))
    items = txns.unionByName(flags).withColumn("__us", F.unix_micros("ts"))
    geo = block_geometry(tables.txn_log(spark, base_dir)
                         .select(F.unix_micros("ts").alias("__us")), "__us")
    items = (items.withColumn("__blk", geo.column("__us"))
             .withColumn("__ord", F.struct("ts", (F.col("kind") == "txn").alias("t"), "seq"))
             .withColumn("__one", F.lit(1)))
    ranked = exclusive_prefix_sum(items, ["lane"], "__ord", "__one", "__blk", "__before",
                                  geo.single)
    return ranked.select("lane", (F.col("__before") + 1).cast("long").alias("pos"),
                         "kind", "seq", "ts")


def interval_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record paired with every gate update within 30 s of it."""
    prepare(spark)
    records = gate_records(tables.txn_log(spark, base_dir))
    updates = (_updates(spark, base_dir).where(F.col("flag").isNotNull())
               .select(F.col("seq").alias("flag_seq"), "flag", F.col("ts").alias("flag_ts")))
    pairs = band_join(records, updates, "ts", "flag_ts", JOIN_TOLERANCE_SECONDS)
    return tag_pairs(pairs).select("seq", "lane", "key", "ts", "flag_seq", "flag", "flag_ts",
                                   "tagged")
