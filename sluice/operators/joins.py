"""Time-range joins without a nested loop.

Spark plans a join whose condition is only a range as a nested loop. Both
joins here add a time bucket as an equi-key: the (small) interval side is
exploded over the buckets it touches, the large side computes its one bucket,
and the range test runs on the hash-join matches only. The interval side is
broadcast when its exploded size, counted first, is within a bound; otherwise
the two sides are shuffled on the bucket and adaptive execution splits skewed
buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.expressions import ENVELOPE_SEP

DEFAULT_BUCKET_SECONDS = 86_400
BROADCAST_ROWS = 2_000_000


def time_bucket(ts, seconds: int) -> Column:
    """Bucket number of a timestamp for buckets of ``seconds``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(seconds * 1_000_000)).cast("long")


def range_lookup(left: DataFrame, ts_col: str, intervals: DataFrame,
                 lo: str, hi: str, lo_closed: bool = True, hi_closed: bool = False,
                 bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                 broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Left join each row of ``left`` to the interval that holds its time.

    ``intervals`` has bound columns ``lo`` and ``hi`` (null = unbounded on that
    side) and payload columns; intervals must not overlap. Left rows outside
    every interval get nulls. Bound columns are dropped from the result.
    """
    b_lo, b_hi = time_bucket(F.col(lo), bucket_seconds), time_bucket(F.col(hi), bucket_seconds)
    # One pass over the (small) interval table gives its bucket range and the
    # number of (interval, bucket) rows that exploding it yields.
    both, lo_open, hi_open = (b_lo.isNotNull() & b_hi.isNotNull(), b_lo.isNull() & b_hi.isNotNull(),
                              b_lo.isNotNull() & b_hi.isNull())
    stats = intervals.agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.least(b_lo, b_hi)).alias("first_b"),
        F.max(F.greatest(b_lo, b_hi)).alias("last_b"),
        F.sum(F.when(both, b_hi - b_lo + 1)).alias("closed_rows"),
        F.sum(F.when(lo_open, b_hi + 1)).alias("lo_open_sum"), F.count_if(lo_open).alias("lo_open_n"),
        F.sum(F.when(hi_open, b_lo)).alias("hi_open_sum"), F.count_if(hi_open).alias("hi_open_n"),
        F.count_if(b_lo.isNull() & b_hi.isNull()).alias("unbounded_n")).first()
    payload = [c for c in intervals.columns if c not in (lo, hi)]
    if not stats["n"]:
        out = left
        for c in payload:
            out = out.withColumn(c, F.lit(None).cast(intervals.schema[c].dataType))
        return out
    first_b, last_b = int(stats["first_b"] or 0), int(stats["last_b"] or 0)
    start = F.coalesce(b_lo, F.lit(first_b))
    end = F.coalesce(b_hi, F.lit(last_b))
    exploded = intervals.select(F.explode(F.sequence(start, end)).alias("__b"),
                                F.col(lo).alias("__lo"), F.col(hi).alias("__hi"), *payload)
    size = ((stats["closed_rows"] or 0)
            + (stats["lo_open_sum"] or 0) - stats["lo_open_n"] * first_b
            + stats["hi_open_n"] * (last_b + 1) - (stats["hi_open_sum"] or 0)
            + stats["unbounded_n"] * (last_b - first_b + 1))
    if size <= broadcast_rows:
        exploded = F.broadcast(exploded)
    probe = left.withColumn("__pb", F.least(F.greatest(time_bucket(ts_col, bucket_seconds),
                                                       F.lit(first_b)), F.lit(last_b)))
    t = probe[ts_col]
    above = (t >= exploded["__lo"]) if lo_closed else (t > exploded["__lo"])
    below = (t <= exploded["__hi"]) if hi_closed else (t < exploded["__hi"])
    cond = ((probe["__pb"] == exploded["__b"])
            & (exploded["__lo"].isNull() | above)
            & (exploded["__hi"].isNull() | below))
    return probe.join(exploded, cond, "left").drop("__pb", "__b", "__lo", "__hi")


def band_join(left: DataFrame, right: DataFrame, left_ts: str, right_ts: str,
              tolerance_seconds: int, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Inner join of rows whose times differ by at most the tolerance (both
    bounds included): one row per matching pair.

    Buckets are one tolerance wide; each right row is copied to its bucket and
    the two neighbours, so every partner within the tolerance shares a bucket
    with exactly one copy.
    """
    width = max(1, int(tolerance_seconds))
    rb = time_bucket(right_ts, width)
    copies = right.withColumn("__b", F.explode(F.array(rb - 1, rb, rb + 1)))
    if copies.count() <= broadcast_rows:
        copies = F.broadcast(copies)
    probe = left.withColumn("__pb", time_bucket(left_ts, width))
    tol = F.expr(f"INTERVAL {int(tolerance_seconds)} SECONDS")
    cond = ((probe["__pb"] == copies["__b"])
            & (copies[right_ts] >= probe[left_ts] - tol)
            & (copies[right_ts] <= probe[left_ts] + tol))
    return probe.join(copies, cond, "inner").drop("__pb", "__b")


def tag_pairs(pairs: DataFrame, flag_col: str = "flag", value_col: str = "value") -> DataFrame:
    """``tagged`` = flag, separator, payload (the interval join's envelope)."""
    return pairs.withColumn("tagged", F.concat(F.col(flag_col), F.lit(ENVELOPE_SEP),
                                               F.col(value_col)))
