"""Order-dependent window work split into bounded blocks.

The gate's rules are sequential along a lane ("the next open record", "the
position in the lane's output"). Written as one window per lane, each lane is
a single task, and a lane or account holding a third of all rows would be a
third of the job in one task. Here every such window runs per
``(partition, block)``, where a block is a range of log positions holding a
bounded number of rows; a small per-block table (one row per partition and
block) carries what crosses block boundaries, and is joined back.

All helpers are plain DataFrame windows, aggregates and joins.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Target number of rows per block. Blocks bound the rows one window task sorts.
DEFAULT_ROWS_PER_BLOCK = 1 << 20

# Whole records that a task gets to sort in a log of several blocks. Left to the session's
# settings, a task's share grows with the log until its sorts spill.
ROWS_PER_TASK = 1 << 17
# Into more partitions than this, Spark sorts records already where it writes the shuffle.
UNSORTED_PARTITIONS = 200

UNBOUNDED = Window.unboundedPreceding


def sort_tasks(rows: int) -> int | None:
    """The partitions to shuffle so many whole records into before they are sorted; None
    where they are few enough for the session's own number."""
    if rows <= DEFAULT_ROWS_PER_BLOCK:
        return None
    return max(min(math.ceil(rows / ROWS_PER_TASK), UNSORTED_PARTITIONS), math.ceil(rows / DEFAULT_ROWS_PER_BLOCK))


class Geometry(NamedTuple):
    """How positions are cut into blocks: ``(pos - origin) div width``.

    ``blocks`` is the number of blocks the data spans. With a single block
    the whole input is within the per-task bound, and the helpers below use
    plain windows over the partition without the per-block tables. ``busy`` are
    the accounts that can have more records than a block; see ``for_scope``. ``rows``
    is the number of rows that were counted.
    """
    origin: int
    width: int
    blocks: int
    busy: tuple[str, ...] | None = None
    rows: int = 0

    @property
    def single(self) -> bool:
        return self.blocks <= 1

    def column(self, col) -> Column:
        return block_of(col, self.origin, self.width)

    def finer(self) -> Geometry:
        """Blocks of at most about ``ROWS_PER_TASK`` rows, for work per lane.

        Lanes are few. With larger blocks there are hardly more of them than tasks, and a
        task that gets several has to sort many times its share.
        """
        parts = 1 if self.single else math.ceil(self.rows / self.blocks / ROWS_PER_TASK)
        return self._replace(width=max(1, math.ceil(self.width / parts)), blocks=self.blocks * parts) if parts > 1 else self

    def for_scope(self, records: DataFrame, scope: str) -> Geometry:
        """The geometry for work per lane or per account (``scope``).

        Accounts are many and most are small. Only busy ones are cut into blocks, so
        that what crosses blocks stays a small table.
        """
        if scope == "lane" or self.single or self.busy is not None:
            return self
        # All accounts above this share are found, and at most a few per block in all.
        found = records.select("key").dropna().freqItems(["key"], max(1 / self.blocks, 1e-4)).first()[0]
        return self._replace(busy=tuple(found))

    def is_cut(self, key: str = "key") -> Column:
        """Whether an account is cut into blocks; records without a key count as a busy one."""
        return F.lit(False) if self.single else F.col(key).isNull() | F.col(key).isin(*self.busy)

    def within(self, scope: str) -> Column:
        """The block of a record in its lane or account; null in accounts that are not cut."""
        place = self.column("seq")
        return place if scope == "lane" else F.when(self.is_cut(), place)


def block_geometry(df: DataFrame, col: str = "seq",
                   rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> Geometry:
    """Cut the range of ``col`` into blocks of about ``rows_per_block`` rows.

    One aggregate over a single column (a pruned, cheap scan). The width is
    taken from the central 99.8% of the values (approximate quantiles), so a
    few extreme values (a record stamped years off) do not stretch every
    block: they land in blocks of their own, far from the others. Block
    numbers only need to be monotone in the value, not contiguous.
    """
    row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi"), F.count(col).alias("n")).first()
    if row is None or row["n"] == 0:
        return Geometry(0, 1, 1)
    n, lo, hi = int(row["n"]), int(row["lo"]), int(row["hi"])
    blocks = max(1, math.ceil(n / max(1, rows_per_block)))
    if blocks > 1:
        # Only inputs that need several blocks pay for the quantile pass.
        q = df.agg(F.percentile_approx(col, [0.001, 0.999], 1000).alias("q")).first()["q"]
        lo, hi = int(q[0]), int(q[1])
    width = max(1, (hi - lo) // blocks + 1)
    return Geometry(lo, width, blocks, rows=n)


def block_of(col, origin: int, width: int) -> Column:
    """Block number of a position (monotone in the position)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor((c - F.lit(origin)) / F.lit(width)).cast("long")


# Columns that may hold null join keys; all others are joined by plain equality
# so that the join's hash partitioning stays on the raw columns.
NULLABLE_KEYS = frozenset({"key", "release_seq"})


def null_safe_join(left: DataFrame, right: DataFrame, on: list[str],
                   how: str = "inner") -> DataFrame:
    """Join on ``on``; for nullable key columns null equals null."""
    renamed = right
    for c in on:
        renamed = renamed.withColumnRenamed(c, f"__r_{c}")
    cond = None
    for c in on:
        other = renamed[f"__r_{c}"]
        term = left[c].eqNullSafe(other) if c in NULLABLE_KEYS else left[c] == other
        cond = term if cond is None else cond & term
    out = left.join(renamed, cond, how)
    return out.drop(*[f"__r_{c}" for c in on])


def first_row(order: str, carry: str, mark: str) -> Column:
    """Aggregate: ``(pos, <carry>)`` of the first row by ``order`` with ``mark`` true, or null.

    Its parts are plain numbers and times, which Spark aggregates without sorting the rows.
    """
    marked = F.when(F.col(mark), F.col(order))
    return F.when(F.min(marked).isNotNull(), F.struct(F.min(marked).alias("pos"), F.min_by(carry, marked).alias(carry)))


def next_marked(df: DataFrame, part: list[str], order: str, mark: str,
                block: str, carry: str, out: str, strict: bool = False,
                single: bool = False, outline: DataFrame | None = None) -> DataFrame:
    """For each row, the first marked row of its partition at or after it.

    ``out`` is a struct ``(pos, <carry>)`` of the first row with ``mark`` true
    whose ``order`` value is at or after the row's own (strictly after when
    ``strict``), or null when there is none. The scan runs backwards as a
    running minimum inside each block; the first mark of every later block
    comes from a small per-block table, which is broadcast. It is made from
    ``outline``: the same rows, perhaps with copies, as they are before a shuffle.
    """
    target = F.when(F.col(mark), F.struct(F.col(order).alias("pos"),
                                          F.col(carry).alias(carry)))
    scope = part if single else [*part, block]
    local_frame = (Window.partitionBy(*scope).orderBy(F.desc(order))
                   .rowsBetween(UNBOUNDED, -1 if strict else 0))
    if single:
        return df.withColumn(out, F.min(target).over(local_frame))
    per_block = ((df if outline is None else outline).where(F.col(block).isNotNull())
                 .groupBy(*part, block).agg(first_row(order, carry, mark).alias("__first"))
                 .withColumn("__after", F.min("__first").over(
                     Window.partitionBy(*part).orderBy(F.desc(block))
                     .rowsBetween(UNBOUNDED, -1)))
                 .drop("__first"))
    joined = null_safe_join(df, F.broadcast(per_block), part + [block], "left")
    return (joined.withColumn(out, F.coalesce(F.min(target).over(local_frame),
                                              F.col("__after")))
            .drop("__after"))


def exclusive_prefix_sum(df: DataFrame, part: list[str], order: str, value: str,
                         block: str, out: str, single: bool = False) -> DataFrame:
    """Sum of ``value`` over the rows before each row (by ``order``) in its
    partition: a running sum inside the block plus the block's offset."""
    scope = part if single else [*part, block]
    before = Window.partitionBy(*scope).orderBy(order).rowsBetween(UNBOUNDED, -1)
    if single:
        return df.withColumn(out, F.coalesce(F.sum(value).over(before), F.lit(0)))
    offsets = (df.groupBy(*part, block).agg(F.sum(value).alias("__total"))
               .withColumn("__offset", F.coalesce(F.sum("__total").over(
                   Window.partitionBy(*part).orderBy(block).rowsBetween(UNBOUNDED, -1)),
                   F.lit(0)))
               .drop("__total"))
    joined = null_safe_join(df, offsets, part + [block])
    return (joined.withColumn(out, F.col("__offset")
                              + F.coalesce(F.sum(value).over(before), F.lit(0)))
            .drop("__offset"))
