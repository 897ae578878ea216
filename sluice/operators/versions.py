"""What a gate decided at any time, when control updates arrive after they take effect.

An update has the time ``ts`` from which it applies and the time ``log_ts`` at which it
arrived. A record is first judged when it arrives, by the updates there are by then, and
again whenever an update arrives that applies to its ``ts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.expressions import gate_open
from sluice.operators.flags import attach_flag
from sluice.operators.joins import time_bucket

DAY = 86_400
VERSION_COLUMNS = ["seq", "version", "decided_at", "flag", "is_open"]


def _days(start: str, stop: str):
    return F.explode(F.sequence(time_bucket(start, DAY), time_bucket(stop, DAY))).alias("__day")


def decision_versions(records: DataFrame, updates: DataFrame) -> DataFrame:
    """``(seq, version, decided_at, flag, is_open)``: every decision on each record that
    differs from the one before it.

    ``records`` has ``seq, ts, log_ts``, one row per record, and ``updates`` has ``seq,
    flag, ts, log_ts``. Updates that arrive at one instant count together. Few records meet
    an update that comes after them, and only those are joined with single updates.
    """
    span = records.select("seq", "ts", "log_ts", F.least("ts", "log_ts").alias("__from"))
    late = updates.select(F.col("ts").alias("__ts"), F.greatest("ts", "log_ts").alias("__to"), F.col("log_ts").alias("__at"))
    # Both span some days and meet on the first that they share.
    meet = span.select("*", _days("__from", "ts")).join(late.select("*", _days("__ts", "__to")), "__day").where(
        (F.col("__ts") <= F.col("ts")) & (F.col("__at") > F.col("log_ts"))
        & (F.col("__day") == F.greatest(time_bucket("__from", DAY), time_bucket("__ts", DAY))))
    first = meet.groupBy("seq").agg(F.min("__ts").alias("__first"))

    settled = attach_flag(span.join(first, "seq", "left_anti"), updates).select(
        "seq", F.lit(1).alias("version"), F.col("log_ts").alias("decided_at"), "flag", gate_open("flag").alias("is_open"))

    # What applied before the first late update was known throughout.
    touched = span.join(first, "seq").withColumn("__before", F.col("__first") - F.expr("INTERVAL 1 MICROSECOND"))
    known = attach_flag(touched, updates, ts_col="__before").select(
        "seq", F.col("log_ts").alias("decided_at"),
        F.struct(F.lit(None).cast("timestamp").alias("ts"), F.lit(None).cast("long").alias("seq"), "flag").alias("update"))
    own = updates.select(F.struct("ts", "seq", "flag").alias("update"), F.col("ts").alias("__ts"),
                         F.col("log_ts").alias("__at"), time_bucket("ts", DAY).alias("__day"))
    later = touched.select("*", _days("__first", "ts")).join(own, "__day").where(
        F.col("__ts").between(F.col("__first"), F.col("ts"))).select(
        "seq", F.greatest("log_ts", "__at").alias("decided_at"), "update")
    steps = known.unionByName(later).groupBy("seq", "decided_at").agg(F.max("update").alias("update"))
    by_time = Window.partitionBy("seq").orderBy("decided_at")
    steps = steps.withColumn("flag", F.max("update").over(by_time)["flag"]).withColumn("is_open", gate_open("flag"))
    changed = F.coalesce(F.lag("is_open").over(by_time) != F.col("is_open"), F.lit(True))
    changes = steps.withColumn("__changed", changed).where("__changed")
    return settled.unionByName(changes.select("seq", F.row_number().over(by_time).alias("version"),
                                              "decided_at", "flag", "is_open"))
