"""Record-level operators on the transaction log.

Everything here is a projection, filter, aggregate or window built from
Spark's own functions. Windows are partitioned by a key or a lane and use the
bounded-block helpers where a partition can be arbitrarily large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from sluice.functions.expressions import demo_amount, hash_lane, stamp
from sluice.operators.blocks import (
    DEFAULT_ROWS_PER_BLOCK, UNBOUNDED, Geometry, block_geometry, exclusive_prefix_sum, sort_tasks)

GATE_COLUMNS = ["seq", "lane", "key", "value", "ts"]


def dedupe_positions(txns: DataFrame) -> DataFrame:
    """One row per log position: redelivered copies share a seq and are
    identical, so any copy stands for the position. Producer retries (same
    content at another seq) are different positions and all stay."""
    return txns.dropDuplicates(["seq"])


def gate_records(txns: DataFrame, geometry: Geometry | None = None,
                 scope: str = "lane", carry: tuple[str, ...] = ()) -> DataFrame:
    """The gate's input: rows with a payload, one per log position, and the further
    columns named by ``carry``.

    The null-payload filter runs before deduplication so it is pushed into
    the Parquet scan. With the gate's block ``geometry`` the rows are
    shuffled once, on the partitioning the gate's windows use (the lane or
    account given by ``scope``, with the seq block when there are several),
    and copies are removed inside it: copies are identical, so they share
    that partitioning and no second shuffle is needed. The rows are sorted for that
    as the gate's windows need them, latest position first.
    """
    rows = txns.where(F.col("value").isNotNull()).select(*GATE_COLUMNS, *carry)
    if geometry is None:
        return dedupe_positions(rows)
    by = [scope] if geometry.single else [scope, "__blk"]
    position = F.struct("seq", "lane")
    later = F.lag(position).over(Window.partitionBy(*by).orderBy(F.desc("seq"), "lane"))
    tasks = sort_tasks(geometry.rows)
    return (rows.withColumn("__blk", geometry.within(scope)).repartition(*([tasks] if tasks else []), *by)
            .withColumn("__copy", later.eqNullSafe(position)).where("not __copy").drop("__copy"))


def split_nulls(txns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): rows with a payload, and rows whose payload is null."""
    return txns.where(F.col("value").isNotNull()), txns.where(F.col("value").isNull())


def quarantine(txns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, invalid) rows; invalid ones carry a ``reason``: ``null_value``
    first, else ``null_key``. Odd payload text or key spelling is valid."""
    reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when(F.col("key").isNull(), F.lit("null_key")))
    tagged = txns.withColumn("reason", reason)
    return (tagged.where(F.col("reason").isNull()).drop("reason"),
            tagged.where(F.col("reason").isNotNull()))


def replace_values(txns: DataFrame, replacement=None) -> DataFrame:
    """Replace every payload by ``replacement`` (a Column; the empty text by
    default), keeping key and the other columns."""
    rep = F.lit("") if replacement is None else replacement
    return txns.withColumn("value", rep)


def observed(txns: DataFrame, name: str = "txn_counts") -> tuple[DataFrame, Observation]:
    """Attach counters to the rows as they flow (no extra pass, rows unchanged).

    Returns the observed DataFrame and the Observation whose ``get`` holds the
    counts once an action has run over it.
    """
    obs = Observation(name)
    out = txns.observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count_if(F.col("value") == F.lit("")).alias("empty_values"))
    return out, obs


def input_counts(txns: DataFrame) -> DataFrame:
    """The counters of the transaction input as one row."""
    return txns.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("seq").alias("distinct_seq"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count_if(F.col("value") == F.lit("")).alias("empty_values"))


def stamp_values(records: DataFrame, clock=None, out: str = "stamped") -> DataFrame:
    """Upper-case each payload and append the clock (the record's ts unless
    given) in epoch milliseconds."""
    clock = F.col("ts") if clock is None else clock
    return records.withColumn(out, stamp("value", clock))


def number_by_key(records: DataFrame, geometry: Geometry | None = None,
                  rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """``n``: 1-based rank of each record among its key's records by seq (all
    null keys form one key), and ``demo_value`` formatted from it.

    A hot key is split into seq blocks: the rank is the rows of the key in
    earlier blocks plus the row number inside the block.
    """
    geo = geometry or block_geometry(records, "seq", rows_per_block)
    r = records.withColumn("__blk", geo.column("seq")).withColumn("__one", F.lit(1))
    r = exclusive_prefix_sum(r, ["key"], "seq", "__one", "__blk", "__before", geo.single)
    return (r.withColumn("n", (F.col("__before") + 1).cast("long"))
            .withColumn("demo_value", demo_amount("n"))
            .drop("__blk", "__one", "__before"))


def assign_lanes(records: DataFrame, lanes: int, out: str = "new_lane") -> DataFrame:
    """Lane from the key's hash, for sources without partitions."""
    return records.withColumn(out, hash_lane("key", lanes))


def event_positions(records: DataFrame, geometry: Geometry | None = None,
                    ts_rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """``event_pos``: 1-based rank within the lane by (ts, seq).

    Blocks are ranges of event time, so a lane is ranked in bounded pieces
    plus per-block offsets.
    """
    micros = F.unix_micros("ts")
    r = records.withColumn("__us", micros)
    geo = geometry or block_geometry(r, "__us", ts_rows_per_block)
    r = (r.withColumn("__blk", geo.column("__us"))
         .withColumn("__ord", F.struct("ts", "seq")).withColumn("__one", F.lit(1)))
    r = exclusive_prefix_sum(r, ["lane"], "__ord", "__one", "__blk", "__before", geo.single)
    return (r.withColumn("event_pos", (F.col("__before") + 1).cast("long"))
            .drop("__us", "__blk", "__ord", "__one", "__before"))


def late_records(records: DataFrame, geometry: Geometry | None = None,
                 rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Records whose ts is earlier than that of a record appended before
    them in the same lane: ``max_prior_ts`` and ``lateness_ms``.

    The running maximum is computed inside seq blocks; the maximum of all
    earlier blocks comes from a per-block table.
    """
    geo = geometry or block_geometry(records, "seq", rows_per_block)
    r = records.withColumn("__blk", geo.column("seq"))
    inside = Window.partitionBy("lane", "__blk").orderBy("seq").rowsBetween(UNBOUNDED, -1)
    if geo.single:
        r = r.withColumn("max_prior_ts", F.max("ts").over(inside)).withColumn(
            "__prior_blocks", F.lit(None))
    else:
        per_block = (r.groupBy("lane", "__blk").agg(F.max("ts").alias("__bmax"))
                     .withColumn("__prior_blocks", F.max("__bmax").over(
                         Window.partitionBy("lane").orderBy("__blk").rowsBetween(UNBOUNDED, -1)))
                     .drop("__bmax"))
        r = (r.join(per_block, ["lane", "__blk"])
             .withColumn("max_prior_ts", F.greatest(F.max("ts").over(inside), F.col("__prior_blocks"))))
    return (r.where(F.col("ts") < F.col("max_prior_ts"))
            .withColumn("lateness_ms", F.floor(
                (F.unix_micros("max_prior_ts") - F.unix_micros("ts")) / F.lit(1000)).cast("long"))
            .select(*records.columns, "max_prior_ts", "lateness_ms"))


def retry_groups(records: DataFrame) -> DataFrame:
    """Records equal in key, value, ts and source (null equals null) at two or
    more positions: producer retries. One row per group with ``copies`` and
    ``first_seq``. Grouping treats nulls as equal, as SQL GROUP BY does."""
    return (records.groupBy("key", "value", "ts", "source")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("seq").alias("first_seq"))
            .where(F.col("copies") >= 2))


def heavy_keys(records: DataFrame, share: float = 0.01, error: float = 0.005) -> DataFrame:
    """Keys carrying at least ``share`` of the records (approximately).

    Exact per-key counts with map-side combining: the shuffle carries one
    partial count per key and partition, however skewed the keys are. The
    threshold is applied against the total from the same pass; keys below
    ``share`` are never reported, so the error bound is met with room.
    """
    keyed = records.where(F.col("key").isNotNull())
    counts = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("__n")).withColumn("__c", F.lit(1))
    # The total is a one-row aggregate, looked up by a constant key.
    total = keyed.agg(F.count(F.lit(1)).alias("__total")).withColumn("__c", F.lit(1))
    return (counts.join(F.broadcast(total), "__c")
            .where(F.col("__n") >= F.lit(share) * F.col("__total"))
            .select("key", F.col("__n").cast("double").alias("est_records")))
