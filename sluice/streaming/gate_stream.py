"""Standing-query forms of the gate jobs.

The transaction log and the control log are read as one stream, so that news on either
starts a micro-batch, which goes through ``foreachBatch`` with the same distributed
operators as the batch jobs. A record is judged only once the control log has been read
past its time; until then it waits, and in the holding gates all later records of its
lane wait with it. So it does not matter which log is ahead.

The control log counts as complete up to the time of the last ``PROGRESS_KEY`` update,
and up to ``lateness`` before that of any other update. While the control log is quiet,
its writer sends ``PROGRESS_KEY`` updates to keep records moving. ``settle`` shows what
the gate would do if no further update came.

What must survive between batches lives in small versioned state tables under the
query's folder, one version per batch id:

* ``state/flags``      the control updates seen so far (the as-of history);
* ``state/seen``       positions processed, by batch and day of the log time;
* ``state/waiting``    records that wait for the control log;
* ``state/held``       records held by each batch, append-only, with their open
                       test;
* ``state/merged``     every 20 batches all records still held, in segments by lane or
                       account, so that a batch reads no older ``held`` tables and, of
                       the merged ones, only the segments of what it releases;
* ``state/marks``      per lane (per account for the per-account gate): up to
                       which position its backlog is released, and since which
                       batch it may hold records;
* ``state/lanes``      per lane: records emitted so far, the last open/closed
                       state and the highest position processed;
* ``input``            each batch's records with their flag, written once so the
                       batch's later steps read them instead of the source.

Outputs are written per batch id and replaced when Spark replays a batch after
a failure, so each record lands exactly once. A batch reads only the state
version of the batch before it, so a replay sees exactly what the first
attempt saw. Redelivered copies are recognised by position and log time, in
whatever order the files arrive. The stateless gates take new records in any
order; the holding gates depend on position order per lane, as a log delivers
it, and fail when a new record lies below one that was already processed.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice import GATE_KEY
from sluice.functions.expressions import gate_open, stamp
from sluice.operators import flags as flag_ops
from sluice.operators import gate as gate_ops
from sluice.operators.blocks import DEFAULT_ROWS_PER_BLOCK, block_geometry, null_safe_join
from sluice.operators.records import gate_records
from sluice.sources import schemas
from sluice.sources.sinks import write_table
from sluice.streaming.sources import log_stream, read_stream

HELD_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("lane", T.IntegerType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("is_open", T.BooleanType()),
])

MERGED_SCHEMA = T.StructType([*HELD_SCHEMA.fields, T.StructField("segment", T.IntegerType())])

WAITING_SCHEMA = T.StructType(HELD_SCHEMA.fields[:5])

LANE_SCHEMA = T.StructType([
    T.StructField("lane", T.IntegerType()),
    T.StructField("emitted", T.LongType()),
    T.StructField("last_open", T.BooleanType()),
    T.StructField("max_seq", T.LongType()),
])

DEPTH_SCHEMA = T.StructType([
    T.StructField("lane", T.IntegerType()),
    T.StructField("key", T.StringType()),
    T.StructField("depth", T.LongType()),
])


def _mark_schema(scope: str) -> T.StructType:
    """Release mark per scope: records at or below ``through`` are released;
    ``since`` is the batch of the last release, before which the scope holds
    nothing."""
    key_type = T.IntegerType() if scope == "lane" else T.StringType()
    return T.StructType([T.StructField(scope, key_type), T.StructField("through", T.LongType()),
                         T.StructField("since", T.LongType())])


FLAG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("flag_key", T.StringType()),
    T.StructField("flag", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("log_ts", T.TimestampType()),
])

_TXN_COLS = ["seq", "lane", "key", "value", "ts"]

# Control updates with this key say that the control log is complete up to their time.
PROGRESS_KEY = "complete_to"
# How long after its own time any other control update may still arrive.
LATENESS = timedelta(hours=1)

# Batches after which the held records are merged, and the segments they are merged into.
MERGE_EVERY = 20
SEGMENTS = 64

STATELESS = ("drop", "route")
MODES = (*gate_ops.POLICIES, *STATELESS)


class OutOfOrder(ValueError):
    """A new record arrived below a position its lane had already processed."""


def new_positions(batch: DataFrame, root: str, batch_id: int, copies: bool = False) -> DataFrame:
    """The batch's rows at positions that no earlier batch had, one for each, with the
    ``day`` of their log time. With ``copies``, those within the batch stay, which spares
    the rows a shuffle.

    Copies of a record share their position and log time, so only the positions
    of the batch's own days are read. Positions count per lane where the rows have one.
    """
    spark = batch.sparkSession
    place = [c for c in ("lane", "seq") if c in batch.columns]
    rows = (batch if copies else batch.dropDuplicates(place)).withColumn("day", F.to_date("log_ts"))
    base = f"{root}/state/seen"
    if batch_id > 0 and _exists(spark, base):
        days = [r[0] for r in batch.select(F.to_date("log_ts")).distinct().collect()]
        seen = (spark.read.schema("lane INT, seq BIGINT, batch BIGINT, day DATE").parquet(base)
                .where((F.col("batch") < batch_id) & F.col("day").isin(days)))
        rows = rows.join(seen.select(*place, "day"), [*place, "day"], "left_anti")
    return rows


def remember(rows: DataFrame, root: str, batch_id: int) -> None:
    """Write the positions of a batch's new rows for the batches after it."""
    place = [c for c in ("lane", "seq") if c in rows.columns]
    write_table(rows.select(*place, "day"), f"{root}/state/seen/batch={batch_id}", ["day"])


def unseen(batch: DataFrame, root: str, batch_id: int) -> DataFrame:
    """The batch's rows at new positions, which are remembered."""
    rows = new_positions(batch, root, batch_id)
    remember(rows, root, batch_id)
    return rows.drop("day")


def segment(scope: str) -> Column:
    """The segment of the merged backlog that a lane or an account belongs to."""
    return F.pmod(F.xxhash64(scope), F.lit(SEGMENTS)).cast("int")


def merged_batch(batch_id: int) -> int:
    """The last batch up to ``batch_id`` that merged the held records; negative before the first."""
    return (batch_id + 1) // MERGE_EVERY * MERGE_EVERY - 1


def held_rows(spark: SparkSession, root: str, last: int, since: int = 0, segments: list[int] | None = None,
              merged: int | None = None) -> DataFrame:
    """What batches ``since`` to ``last`` held, released records among them: the batches
    after the last merge, and of the merged records the given segments."""
    merged = merged_batch(last) if merged is None else merged
    held = (spark.read.schema(T.StructType([*HELD_SCHEMA.fields, T.StructField("batch", T.LongType())]))
            .parquet(f"{root}/state/held")
            .where((F.col("batch") >= max(since, merged + 1)) & (F.col("batch") <= last)).drop("batch"))
    if merged < 0 or since > merged:
        return held
    kept = spark.read.schema(MERGED_SCHEMA).parquet(f"{root}/state/merged/batch={merged}")
    if segments is not None:
        kept = kept.where(F.col("segment").isin(segments))
    return held.unionByName(kept.drop("segment"))


def unreleased(held: DataFrame, marks: DataFrame, scope: str) -> DataFrame:
    """Held records that no mark says are released."""
    joined = null_safe_join(held, marks.select(scope, "through"), [scope], "left")
    return (joined.where(F.col("through").isNull() | (F.col("seq") > F.col("through")))
            .select(*HELD_SCHEMA.fieldNames()))


class GateBatches:
    """The per-batch work of a stream gate (``foreachBatch`` callable)."""

    # What is kept of a record until it is judged.
    record = WAITING_SCHEMA

    def __init__(self, root: str, mode: str = "level", lateness: timedelta = LATENESS,
                 send: Callable[[DataFrame, int], None] | None = None):
        if mode not in MODES:
            raise ValueError(f"unknown mode {mode!r}; expected one of {MODES}")
        self.root = root.rstrip("/")
        self.mode = mode
        self.lateness = lateness
        self.send = send

    # -- state tables -----------------------------------------------------
    def _path(self, name: str, batch_id: int) -> str:
        return f"{self.root}/state/{name}/batch={batch_id}"

    def _read_state(self, spark: SparkSession, name: str, schema: T.StructType,
                    batch_id: int) -> DataFrame:
        path = self._path(name, batch_id)
        if batch_id < 0 or not _exists(spark, path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(path)

    def _take_updates(self, batch: DataFrame, batch_id: int,
                      clock: str = "ts") -> tuple[DataFrame, datetime | None]:
        """The gate's history with the batch's control updates, and up to when it is
        complete, by the time at which updates apply or arrived (``clock``)."""
        write_table(batch.where(F.col("flag_key").isNotNull()).select(*FLAG_SCHEMA.fieldNames()),
                    self._path("flags", batch_id))
        known = (batch.sparkSession.read.schema(T.StructType([*FLAG_SCHEMA.fields, T.StructField("batch", T.LongType())]))
                 .parquet(f"{self.root}/state/flags").where(F.col("batch") <= batch_id))
        shown = F.when(F.col("flag_key") == PROGRESS_KEY, F.col("ts")).otherwise(F.col(clock) - F.lit(self.lateness))
        return known.where(F.col("flag_key") == GATE_KEY).select("seq", "flag", "ts", "log_ts"), known.agg(F.max(shown)).first()[0]

    def _new_records(self, batch: DataFrame) -> DataFrame:
        """The batch's transactions that the gate has to judge."""
        return batch.where(F.col("flag_key").isNull() & F.col("value").isNotNull())

    def _with_turn(self, records: DataFrame, complete_to: datetime | None) -> DataFrame:
        """``__now``: whether a record can be judged, or must wait for the control log."""
        known = F.coalesce(F.col("ts") <= F.lit(complete_to).cast("timestamp"), F.lit(False))
        if self.mode in STATELESS:
            return records.withColumn("__now", known)
        # One row per lane: a broadcast bounded by the lane count.
        stops = F.broadcast(records.where(~known).groupBy("lane").agg(F.min("seq").alias("__stop")))
        return (records.join(stops, "lane", "left")
                .withColumn("__now", F.col("__stop").isNull() | (F.col("seq") < F.col("__stop"))).drop("__stop"))

    # -- one micro-batch --------------------------------------------------
    def __call__(self, batch: DataFrame, batch_id: int, complete: bool = False) -> None:
        """Take in a batch of both logs; ``complete`` judges all records that wait, too."""
        spark = batch.sparkSession
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        updates, complete_to = self._take_updates(batch, batch_id)
        lanes = self._read_state(spark, "lanes", LANE_SCHEMA, batch_id - 1)
        waiting = self._read_state(spark, "waiting", self.record, batch_id - 1)
        # The holding gates remove copies where they shuffle the records for their release.
        arrived = new_positions(self._new_records(batch), self.root, batch_id, copies=self.mode not in STATELESS).select(
            *self.record.fieldNames(), "day")
        # The records, tagged with their flag, are written once; everything below
        # reads the written copy instead of re-scanning the source, and a lost
        # executor does not send the batch back to it.
        tagged = flag_ops.attach_flag(arrived.unionByName(waiting, allowMissingColumns=True), updates)
        write_table(tagged, f"{self.root}/input/batch={batch_id}")
        tagged = spark.read.schema(tagged.schema).parquet(f"{self.root}/input/batch={batch_id}")
        remember(tagged.where("day is not null"), self.root, batch_id)
        tagged = tagged.drop("day")
        tagged = tagged.withColumn("__now", F.lit(True)) if complete else self._with_turn(tagged, complete_to)
        write_table(tagged.where("not __now").select(*self.record.fieldNames()), self._path("waiting", batch_id))
        tagged = tagged.where("__now").drop("__now")
        if self.mode in STATELESS:
            self._stateless(tagged, lanes, batch_id, updates if complete else
                            updates.where(F.col("ts") <= F.lit(complete_to).cast("timestamp")))
        else:
            below = tagged.join(F.broadcast(lanes), "lane").where(F.col("seq") <= F.col("max_seq")).first()
            if below is not None:
                raise OutOfOrder(f"lane {below['lane']}: new record at {below['seq']}, but the lane "
                                 f"has been processed up to {below['max_seq']}")
            self._gate(tagged, lanes, batch_id)
        if self.send:
            passed = "output" if self.mode == "route" else "out"
            self.send(spark.read.parquet(f"{self.root}/{passed}/batch={batch_id}"), batch_id)

    def _stateless(self, tagged: DataFrame, lanes: DataFrame, batch_id: int, updates: DataFrame) -> None:
        """Judge records on their own; ``updates`` is the history as far as it is complete."""
        out = f"{self.root}/out/batch={batch_id}"
        if self.mode == "drop":
            rows = (tagged.where(gate_open("flag", "exact_active"))
                    .select("seq", "lane", "key", "ts", stamp("value", F.col("ts")).alias("stamped")))
            write_table(rows, out)
        else:
            is_open = gate_open("flag", "contains")
            routed = tagged.select(
                "seq", "lane", "key",
                F.when(is_open, stamp("value", F.col("ts"))).otherwise(F.col("value")).alias("value"),
                "ts", F.when(is_open, F.lit("output")).otherwise(F.lit("buffer")).alias("route"))
            write_table(routed.where(F.col("route") == "output"), f"{self.root}/output/batch={batch_id}")
            write_table(routed.where(F.col("route") == "buffer"), f"{self.root}/buffer/batch={batch_id}")
        self._advance_lanes(tagged.withColumn("is_open", gate_open("flag")), lanes, None, batch_id)

    def _gate(self, tagged: DataFrame, lanes: DataFrame, batch_id: int) -> None:
        """Gate one batch.

        Held records are kept append-only, per batch that held them, and a
        per-scope mark (lane, or account for the per-account policy) says up
        to which position the scope's backlog has been released and since
        which batch it may still hold records. Only scopes with a trigger in
        this batch read their backlog (every held record precedes the batch,
        so the first trigger releases all of it); the others are not touched.
        """
        spark = tagged.sparkSession
        scope = gate_ops.POLICIES[self.mode].scope
        new = tagged.withColumn("is_open", gate_open("flag")).drop("flag")
        geometry = block_geometry(new.select("seq"), "seq")
        geometry = geometry.finer() if scope == "lane" else geometry.for_scope(new, scope)
        # Edges need the lane's state before the batch, not a reset.
        records = (gate_ops.assign_release(gate_records(new, geometry, scope, ("is_open",)), self.mode, geometry,
                                           outline=new, before=lanes)
                   .drop("__blk").withColumn("from_backlog", F.lit(False)))
        marks = self._read_state(spark, "marks", _mark_schema(scope), batch_id - 1)
        backlog = self._backlog(gate_ops.first_triggers(new, self.mode, geometry, lanes), marks, scope, batch_id)
        single, rows = geometry.single, geometry.rows
        if backlog is not None:
            records = records.unionByName(backlog.withColumn("from_backlog", F.lit(True)))
            released = backlog.count()
            single, rows = single and released <= DEFAULT_ROWS_PER_BLOCK, rows + released
        path = f"{self.root}/decided/batch={batch_id}"
        placed = gate_ops.assign_emit_pos(records, self.mode, single, path, rows)
        if single:
            write_table(placed, path)
            placed = spark.read.schema(placed.schema).parquet(path)
        placed = (placed.where(F.col("status") != "pending")
                  .join(F.broadcast(lanes.select("lane", "emitted")), "lane", "left")
                  .withColumn("emit_pos", (F.col("emit_pos") + F.coalesce(F.col("emitted"), F.lit(0))).cast("int")))
        write_table(placed.select(*gate_ops.OUTPUT_COLUMNS), f"{self.root}/out/batch={batch_id}")
        done = spark.read.schema(records.schema).parquet(path)
        released_rows = done.where(F.col("status") != "pending")
        # Every backlog record read here is released, so what stays held is new.
        still = done.where(F.col("status") == "pending").select(*HELD_SCHEMA.fieldNames())
        write_table(still, self._path("held", batch_id))
        self._advance_marks(released_rows, marks, scope, batch_id)
        self._advance_depth(spark, still, released_rows, batch_id)
        released = released_rows.groupBy("lane").agg(F.count(F.lit(1)).alias("__released"))
        self._advance_lanes(new, lanes, released, batch_id)

    def _backlog(self, triggers: DataFrame, marks: DataFrame, scope: str, batch_id: int) -> DataFrame | None:
        """Held records of the scopes that have a trigger in this batch, released by the first one."""
        if batch_id == 0:
            return None
        wanted = null_safe_join(triggers, marks, [scope], "left")
        found = wanted.agg(F.min(F.coalesce(F.col("since"), F.lit(0))).alias("since"),
                           F.collect_set(segment(scope)).alias("segments")).first()
        if found["since"] is None:
            return None
        held = held_rows(triggers.sparkSession, self.root, batch_id - 1, found["since"], found["segments"])
        held = null_safe_join(held, wanted.select(scope, "through", "__trigger"), [scope])
        return gate_ops.with_status(held.where(F.col("through").isNull() | (F.col("seq") > F.col("through")))
                                    .select(*HELD_SCHEMA.fieldNames(), "__trigger"))

    def _advance_marks(self, released: DataFrame, marks: DataFrame, scope: str,
                       batch_id: int) -> None:
        """Release marks after the batch, and every ``MERGE_EVERY`` batches the held
        records merged into segments. These leave released records out, so accounts need
        no marks from before."""
        # In a lane or account, what is released comes before all that stays held.
        fresh = released.groupBy(scope).agg(F.max("seq").alias("through")).withColumn(
            "since", F.lit(batch_id).cast("long"))
        kept = null_safe_join(marks, fresh.select(scope), [scope], "left_anti").unionByName(fresh)
        write_table(kept, self._path("marks", batch_id))
        if merged_batch(batch_id) != batch_id:
            return
        spark = released.sparkSession
        marks = self._read_state(spark, "marks", _mark_schema(scope), batch_id)
        held = held_rows(spark, self.root, batch_id, merged=batch_id - MERGE_EVERY)
        write_table(unreleased(held, marks, scope).withColumn("segment", segment(scope)),
                    self._path("merged", batch_id), ["segment"])
        if scope == "key":
            write_table(marks.limit(0), self._path("marks", batch_id))

    def _advance_depth(self, spark: SparkSession, still: DataFrame, released: DataFrame,
                       batch_id: int) -> None:
        """Held count per (lane, key): the previous view, plus records newly
        held, minus backlog records released in this batch."""
        prev_path = f"{self.root}/views/depth/batch={batch_id - 1}"
        prev = (spark.read.schema(DEPTH_SCHEMA).parquet(prev_path)
                if batch_id > 0 and _exists(spark, prev_path)
                else spark.createDataFrame([], DEPTH_SCHEMA))
        added = still.groupBy("lane", "key").agg(F.count(F.lit(1)).alias("depth"))
        gone = (released.where(F.col("from_backlog")).groupBy("lane", "key")
                .agg((-F.count(F.lit(1))).alias("depth")))
        depth = (prev.unionByName(added).unionByName(gone).groupBy("lane", "key")
                 .agg(F.sum("depth").cast("long").alias("depth")).where(F.col("depth") > 0))
        write_table(depth, f"{self.root}/views/depth/batch={batch_id}")

    def _advance_lanes(self, new: DataFrame, lanes: DataFrame, released: DataFrame | None,
                       batch_id: int) -> None:
        """Lane state after the batch: emitted count, last open state, max seq."""
        seen = new.groupBy("lane").agg(F.max("seq").alias("__hi"),
                                       F.max_by("is_open", "seq").alias("__last"))
        nxt = lanes.join(seen, "lane", "full")
        if released is not None:
            nxt = nxt.join(released, "lane", "left")
        else:
            nxt = nxt.withColumn("__released", F.lit(None).cast("long"))
        nxt = nxt.select(
            "lane",
            (F.coalesce(F.col("emitted"), F.lit(0)) + F.coalesce(F.col("__released"), F.lit(0)))
            .cast("long").alias("emitted"),
            F.coalesce(F.col("__last"), F.col("last_open")).alias("last_open"),
            F.greatest(F.col("max_seq"), F.col("__hi")).alias("max_seq"))
        write_table(nxt, self._path("lanes", batch_id))


class ResumedGateBatches(GateBatches):
    """The level gate continued from what a stopped job left behind.

    Records before their lane's ``state/starts`` are skipped. The payloads in
    ``state/restored`` come before every new record, so the first trigger a lane
    ever has releases all of them; they are written to ``restored``.
    """

    def _new_records(self, batch: DataFrame) -> DataFrame:
        # One row per lane: a broadcast bounded by the lane count.
        starts = F.broadcast(batch.sparkSession.read.parquet(f"{self.root}/state/starts"))
        ahead = super()._new_records(batch).join(starts, "lane", "left").where(
            F.col("position").isNull() | (F.col("seq") >= F.col("position")))
        return ahead.select(*batch.columns)

    def __call__(self, batch: DataFrame, batch_id: int, complete: bool = False) -> None:
        super().__call__(batch, batch_id, complete)
        spark = batch.sparkSession
        earlier = self._read_state(spark, "marks", _mark_schema("lane"), batch_id - 1)
        first = (spark.read.parquet(f"{self.root}/decided/batch={batch_id}").where("status = 'direct'")
                 .groupBy("lane").agg(F.min("seq").alias("release_seq")).join(earlier, "lane", "left_anti"))
        restored = spark.read.parquet(f"{self.root}/state/restored")
        write_table(restored.join(F.broadcast(first), "lane"), f"{self.root}/restored/batch={batch_id}")


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through Hadoop's file system (any scheme)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def last_number(spark: SparkSession, path: str, prefix: str = "") -> int | None:
    """The largest number after ``prefix`` among the names in a folder; null without any."""
    if not _exists(spark, path):
        return None
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    names = [f.getPath().getName() for f in folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)]
    return max((int(n.removeprefix(prefix)) for n in names if n.removeprefix(prefix).isdigit()), default=None)


def start_gate(records: DataFrame, controls: DataFrame, batches: GateBatches, available_now: bool = False):
    """Start a gate over two streams from any source; return the StreamingQuery.

    ``records`` has the columns ``seq, lane, key, value, ts`` and, where a copy of a record
    may have another ``ts``, ``log_ts``; ``controls`` has ``seq, flag_key, flag, ts`` and, where
    the gate has to know when an update arrived, ``log_ts``.
    ``batches.send(rows, batch_id)``, if given, gets each batch's released rows. After a
    failure it gets a batch again, with the same rows. With ``available_now`` the query
    takes what is there and stops; on the next start it continues from its checkpoint.
    """
    if "log_ts" not in records.columns:
        records = records.withColumn("log_ts", F.col("ts"))
    known = [c for c in FLAG_SCHEMA.fieldNames() if c in controls.columns]
    both = records.select(*_TXN_COLS, "log_ts").unionByName(
        controls.where(F.col("flag_key").isNotNull()).select(*known), allowMissingColumns=True)
    writer = both.writeStream.foreachBatch(batches).option("checkpointLocation", f"{batches.root}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def settle(spark: SparkSession, batches: GateBatches) -> None:
    """Judge all records that still wait, as if the control log ended where it was read to.

    The query must have stopped. Its outputs and state then show the result over all that
    was read. This is written as the batch that comes next, so it is replaced when the
    query goes on, and no update that arrives later comes too late. Rows passed to
    ``batches.send`` cannot be replaced: with it, settle only a control log that is complete.
    """
    done = last_number(spark, f"{batches.root}/checkpoint/commits")
    nothing = spark.createDataFrame([], T.StructType(
        [*WAITING_SCHEMA.fields, T.StructField("log_ts", T.TimestampType()), *FLAG_SCHEMA.fields[1:3]]))
    batches(nothing, 0 if done is None else done + 1, complete=True)


def run_gate_stream(spark: SparkSession, base_dir: str, root: str, mode: str = "level",
                    max_files_per_trigger: int | None = None, txn_path: str | None = None,
                    flag_path: str | None = None, available_now: bool = True,
                    batches: GateBatches | None = None):
    """Start the stream gate over logs in Parquet files and return the StreamingQuery.

    See ``start_gate`` for ``available_now``. ``batches`` replaces the work of ``mode``.
    """
    txns = (read_stream(spark, txn_path, schemas.TXN_LOG, max_files_per_trigger) if txn_path
            else log_stream(spark, base_dir, "txn_log", max_files_per_trigger))
    flags = (read_stream(spark, flag_path, schemas.FLAG_LOG, max_files_per_trigger) if flag_path
             else log_stream(spark, base_dir, "flag_log", max_files_per_trigger))
    return start_gate(txns, flags, batches or GateBatches(root, mode), available_now)


def resume_gate_stream(spark: SparkSession, base_dir: str, root: str, starts: DataFrame,
                       restored: DataFrame, **options):
    """Start the level gate from ``starts (lane, position)`` and the payloads
    ``restored (lane, key, list_pos, payload)``; return the StreamingQuery.

    Both are taken over at the first start only: the checkpoint appears once they
    are written, and from then on the query continues from its own state.
    ``options`` are those of ``run_gate_stream``.
    """
    if not _exists(spark, f"{root}/checkpoint"):
        write_table(restored.select("lane", "key", "list_pos", "payload"), f"{root}/state/restored")
        write_table(starts.select("lane", "position"), f"{root}/state/starts")
    return run_gate_stream(spark, base_dir, root, batches=ResumedGateBatches(root), **options)


def read_output(spark: SparkSession, root: str, name: str = "out") -> DataFrame:
    """All rows the stream has written to one of its outputs."""
    path = f"{root}/{name}"
    if not _exists(spark, path):
        return None
    return spark.read.parquet(path).drop("batch")


def last_batch(spark: SparkSession, root: str) -> int | None:
    """The last batch id whose state was completed (lane state written last)."""
    return last_number(spark, f"{root}/state/lanes", "batch=")


def current_held(spark: SparkSession, root: str, scope: str = "lane") -> DataFrame | None:
    """Records the stopped stream still holds, read from its state without
    running it: every record held by a completed batch and not released by
    a later trigger of its lane (or account)."""
    last = last_batch(spark, root)
    if last is None:
        return None
    marks = spark.read.schema(_mark_schema(scope)).parquet(f"{root}/state/marks/batch={last}")
    return unreleased(held_rows(spark, root, last), marks, scope)


def latest_state(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The newest version of a state table or view, read without running the stream."""
    last = last_number(spark, f"{root}/{name}", "batch=")
    return None if last is None else spark.read.parquet(f"{root}/{name}/batch={last}")
