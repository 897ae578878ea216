"""Stateless gates and the buffer path: drop, route, replay and merge.

The older gate programs did not hold records in state. One dropped records
while the gate was closed; another parked them on a buffer log and replayed
the buffer later. These operators rebuild both on tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.expressions import gate_open, stamp
from sluice.operators.flags import attach_flag
from sluice.operators.joins import range_lookup

ROUTE_OUTPUT = "output"
ROUTE_BUFFER = "buffer"


def drop_gate(tagged: DataFrame) -> DataFrame:
    """Records whose flag is not exactly ACTIVE, stamped with their own ts.
    ``tagged`` carries the flag in force at each record's ts."""
    return (tagged.where(gate_open("flag", "exact_active"))
            .withColumn("stamped", stamp("value", F.col("ts"))))


def route(tagged: DataFrame) -> DataFrame:
    """Route each record: ``output`` (stamped) when open, ``buffer``
    (unchanged) when closed. ``tagged`` carries ``is_open``."""
    is_open = F.col("is_open")
    return (tagged.withColumn("route", F.when(is_open, F.lit(ROUTE_OUTPUT)).otherwise(F.lit(ROUTE_BUFFER)))
            .withColumn("value", F.when(is_open, stamp("value", F.col("ts"))).otherwise(F.col("value"))))


def branch(rows: DataFrame, predicates: list[Column], out: str = "branch") -> DataFrame:
    """Number of the first predicate each row satisfies (null if none)."""
    expr = None
    for i, p in enumerate(predicates):
        expr = F.when(p, F.lit(i)) if expr is None else expr.when(p, F.lit(i))
    return rows.withColumn(out, expr)


def replay_at(buffer: DataFrame, updates: DataFrame, replay_ts) -> DataFrame:
    """Replay the buffer at time ``replay_ts``.

    Rows with a payload parked at or before the replay time are eligible. If
    the gate flag in force then is exactly INACTIVE, all of them are released
    (stamped with the replay time); otherwise all stay (``released`` false).
    """
    clock = F.lit(replay_ts).cast("timestamp")
    moment = buffer.sparkSession.range(1).select(clock.alias("__r"))
    flag_then = attach_flag(moment, updates, ts_col="__r").select(
        F.lit(1).alias("__c"), gate_open("flag", "exact_inactive").alias("__go"))
    eligible = (buffer.where(F.col("value").isNotNull() & (F.col("ts") <= clock))
                .withColumn("__c", F.lit(1)))
    # One-row decision, looked up by a constant key.
    decided = eligible.join(F.broadcast(flag_then), "__c").drop("__c")
    released = F.col("__go")
    return (decided.withColumn("value", F.when(released, stamp("value", clock))
                               .otherwise(F.col("value")))
            .withColumn("released", released).drop("__go"))


def replay_rounds(buffer: DataFrame, updates: DataFrame) -> DataFrame:
    """Replay the buffer at every gate update and record when each parked
    row was released: the first round at or after its ts whose flag reads
    exactly INACTIVE (null when none).

    The releasing rounds form the intervals (previous releasing round, round];
    a range lookup of each row's ts in them gives its release time.
    """
    rounds = updates.select(F.col("ts").alias("__u")).distinct()
    states = (attach_flag(rounds, updates, ts_col="__u")
              .where(gate_open("flag", "exact_inactive")).select("__u"))
    intervals = states.select(F.lag("__u").over(Window.orderBy("__u")).alias("__prev"),
                              F.col("__u").alias("__hi"), F.col("__u").alias("release_ts"))
    rows = buffer.where(F.col("value").isNotNull())
    return range_lookup(rows, "ts", intervals, "__prev", "__hi",
                        lo_closed=False, hi_closed=True)
