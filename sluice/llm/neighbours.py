"""Each row beside the next one in a total order, without ordering all rows in one task."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows one task orders, and the least number of tasks.
RANGE_ROWS = 20_000
LEAST_RANGES = 256


def _ranges(ids: DataFrame, id_col: str) -> list[int]:
    """Largest ids of consecutive ranges of about equal size, ascending."""
    count = max(LEAST_RANGES, -(-ids.count() // RANGE_ROWS))
    shares = [i / count for i in range(1, count + 1)]
    cuts = ids.agg(F.percentile_approx(id_col, shares, 4 * count).alias("cuts")).first()["cuts"] or []
    if not cuts:
        return []
    # Approximate cuts become ids that exist: the largest of each range.
    found = ids.groupBy(_range_of(F.col(id_col), sorted(set(cuts))).alias("range")).agg(
        F.max(id_col).alias("last")).collect()
    return sorted(row["last"] for row in found)


def _range_of(value: Column, bounds: list[int]) -> Column:
    """How many of the ascending ``bounds`` lie below ``value``, found in two steps."""
    step = max(1, math.isqrt(len(bounds)))
    parts = [bounds[i:i + step] for i in range(0, len(bounds), step)]
    tops = F.array(*[F.lit(part[-1]) for part in parts])
    nested = F.array(*[F.array(*[F.lit(b) for b in part]) for part in parts])
    part = F.size(F.filter(tops, lambda b: b < value))
    within = F.size(F.filter(F.get(nested, part), lambda b: b < value))
    return part * step + F.when(part < len(parts), within).otherwise(0)


def deal_in_order(rows: DataFrame, id_col: str) -> DataFrame:
    """``rows`` with ``range`` and ``guest``, for use with ``following``.

    Each row belongs to one range of ids. The largest id of a range is also sent,
    as a guest, to the range above it, whose last row it follows, and the largest
    of all to the lowest range. Ids are unique whole numbers; rows without one
    are left out.
    """
    rows = rows.where(F.col(id_col).isNotNull())
    bounds = _ranges(rows.select(id_col), id_col)
    if not bounds:
        return rows.select("*", F.lit(0).alias("range"), F.lit(False).alias("guest"))
    own = _range_of(F.col(id_col), bounds)
    last = F.array_contains(F.array(*[F.lit(b) for b in bounds]), F.col(id_col))
    above = F.when(last, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    return (rows.withColumn("up", F.explode(above))
            .withColumn("range", F.pmod(own + F.col("up"), F.lit(len(bounds))))
            .withColumn("guest", F.col("up") == 1).drop("up"))


def following(id_col: str, value_col: str) -> Column:
    """The ``value_col`` of the next row by descending id; the first row follows
    the last. It is right for rows that are not guests: drop guests afterwards."""
    return F.lead(value_col).over(Window.partitionBy("range").orderBy("guest", F.desc(id_col)))
