"""Reports on how the gate treats a log, and the gate over other record forms."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.expressions import gate_open, has_envelope, untag
from sluice.operators import flags as flag_ops
from sluice.operators import gate as gate_ops
from sluice.operators.backlog import HELD, hold_millis
from sluice.operators.blocks import block_geometry, exclusive_prefix_sum
from sluice.operators.records import dedupe_positions, gate_records, observed
from sluice.plans.common import gate_result, output_dir, seq_geometry, tagged_records
from sluice.session import checkpoint_root, prepare
from sluice.sources import broker, tables
from sluice.sources.sinks import publish, read_written, write_table

COMPARED = ["level", "per_key", "edge", "edge_deferred"]


def _held_peaks(decided: DataFrame, geometry) -> DataFrame:
    """``(lane, peak)``: the most records a lane held after any position."""
    held = decided.where(F.col("status").isin(*HELD))
    changes = held.select("lane", "seq", F.lit(1).alias("n")).unionByName(
        held.where(F.col("release_seq").isNotNull()).select("lane", F.col("release_seq").alias("seq"),
                                                            F.lit(-1).alias("n")))
    steps = changes.groupBy("lane", "seq").agg(F.sum("n").alias("n")).withColumn("__blk", geometry.column("seq"))
    before = exclusive_prefix_sum(steps, ["lane"], "seq", "n", "__blk", "before", geometry.single)
    return before.groupBy("lane").agg(F.max(F.col("before") + F.col("n")).alias("peak"))


def policy_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per release policy and lane: records by status, mean hold and largest backlog."""
    geometry = seq_geometry(spark, base_dir)
    out = f"{output_dir(spark, 'policy_comparison', base_dir)}/{uuid.uuid4().hex}"
    # All policies judge the same records, which are found and tagged once. No payload is needed.
    records = tagged_records(spark, base_dir, geometry=geometry).select(
        "seq", "lane", "key", F.lit(None).cast("string").alias("value"), "ts", "is_open")
    write_table(records, f"{out}/records")
    records = read_written(spark, f"{out}/records", like=records)
    parts = []
    for policy in COMPARED:
        path = f"{out}/{policy}"
        rows = gate_ops.hold_and_release(records, policy, geometry=geometry, with_emit_pos=False).select(
            "seq", "lane", "ts", "release_seq", "emit_ts", "status")
        write_table(rows, path)
        decided = read_written(spark, path, like=rows)
        counts = decided.groupBy("lane").agg(
            *[F.count_if(F.col("status") == s).alias(s) for s in ("direct", "replayed", "pending")],
            F.avg(F.when(F.col("status") == "replayed", hold_millis(floor=False))).alias("avg_hold_ms"))
        parts.append(counts.join(_held_peaks(decided, geometry), "lane", "left").select(
            F.lit(policy).alias("policy"), "lane", "direct", "replayed", "pending", "avg_hold_ms",
            F.coalesce("peak", F.lit(0)).cast("long").alias("peak")))
    return reduce(DataFrame.unionByName, parts)


def lane_skew_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per lane and day of arrival: load, held records and the hottest account."""
    geometry = seq_geometry(spark, base_dir)
    records = tagged_records(spark, base_dir, geometry=geometry, carry=("log_ts",))
    decided = gate_ops.hold_and_release(records, "level", geometry=geometry, with_emit_pos=False)
    accounts = (decided.groupBy("lane", F.to_date("log_ts").alias("day"), "key")
                .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("status").isin(*HELD)).alias("held")))
    hottest = F.min(F.struct((-F.col("n")).alias("less"), "key"))  # null sorts before every key
    days = accounts.groupBy("lane", "day").agg(F.sum("n").alias("records"), F.sum("held").alias("held"),
                                               hottest.alias("hot"))
    return days.select("lane", "day", "records", "held", F.col("hot.key").alias("hot_key"),
                       (-F.col("hot.less")).alias("hot_records"),
                       (-F.col("hot.less") / F.col("records")).alias("hot_share"))


def closure_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per closure of the gate: records and accounts it held up, and the last release."""
    prepare(spark)
    periods = flag_ops.closed_periods(flag_ops.gate_updates(tables.flag_log(spark, base_dir)))
    # Every held record lies in the last closure that began at or before its time.
    starts = periods.select(F.unix_micros("start_ts").alias("seq"), F.col("start_ts").alias("ts"),
                            F.unix_micros("start_ts").cast("string").alias("flag"))
    held = gate_result(spark, base_dir, "level", with_emit_pos=False).where(
        F.col("status").isin(*HELD)).select("seq", "key", "ts", "status", "emit_ts")
    found = flag_ops.attach_flag(held, starts).groupBy("flag").agg(
        F.count(F.lit(1)).alias("held"),
        (F.count_distinct("key") + F.max(F.col("key").isNull().cast("int"))).alias("accounts"),
        F.count_if(F.col("status") == "pending").alias("pending"),
        F.max(F.when(F.col("status") != "pending", F.col("emit_ts"))).alias("last_release_ts"))
    joined = periods.withColumn("flag", F.unix_micros("start_ts").cast("string")).join(found, "flag", "left")
    return joined.select("start_ts", "end_ts", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                                 for c in ("held", "accounts", "pending")], "last_release_ts")


def consumer_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per consumer group, lane and hour: the committed position at the hour's end,
    and how many records lay unread from there on.

    Log times rise with positions, so the records unread at an hour's end are the
    rest of the hour that holds the position, and all of the hours after it. Only
    the former are looked at one by one; hourly counts give the others.
    """
    prepare(spark)
    records = dedupe_positions(tables.txn_log(spark, base_dir).select("seq", "lane", "log_ts")).withColumn(
        "hour", F.date_trunc("hour", "log_ts"))
    hourly = records.groupBy("lane", "hour").agg(F.count(F.lit(1)).alias("n"), F.max("seq").alias("last_seq"))
    path = f"{output_dir(spark, 'consumer_lag', base_dir)}/{uuid.uuid4().hex}"
    write_table(hourly, path)
    hourly = read_written(spark, path, like=hourly)
    commits = tables.commit_log(spark, base_dir)
    groups = [row[0] for row in commits.select("group_id").distinct().collect()]

    # Every hour takes over the last commit before its end, of whatever hour that is.
    hours = (hourly.agg(F.collect_set("lane").alias("lanes"), F.sequence(
        F.min("hour"), F.max("hour"), F.expr("INTERVAL 1 HOUR")).alias("hours"))
        .select(F.explode("lanes").alias("lane"), "hours").select("lane", F.explode("hours").alias("hour"))
        .join(hourly.select("lane", "hour", "n"), ["lane", "hour"], "left")
        .withColumn("group_id", F.explode(F.array(*map(F.lit, groups)).cast("array<string>"))))
    last = F.max(F.struct("commit_seq", "position")).alias("last")
    moves = commits.groupBy("group_id", "lane", F.date_trunc("hour", "commit_ts").alias("hour")).agg(last)
    so_far = Window.partitionBy("group_id", "lane").orderBy("hour", "asked").rowsBetween(
        Window.unboundedPreceding, 0)
    asked = (hours.withColumn("asked", F.lit(True))
             .unionByName(moves.withColumn("asked", F.lit(False)), allowMissingColumns=True)
             .withColumn("position", F.max("last").over(so_far)["position"])
             .withColumn("logged", F.coalesce(F.sum("n").over(so_far), F.lit(0)))
             .where("asked").select("group_id", "lane", "hour", "position", "logged")
             # Without a commit a group starts before every position.
             .withColumn("start", F.coalesce("position", F.lit(-2 ** 63))))

    # The hour that holds a start: the first whose last position is not below it.
    by_hour = Window.partitionBy("lane").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    ends = hourly.withColumn("through", F.sum("n").over(by_hour)).select(
        "lane", F.col("last_seq").alias("start"), F.struct("hour", "through").alias("held_by"))
    starts = asked.select("lane", "start").distinct().withColumn("held_by", F.lit(None).cast(
        ends.schema["held_by"].dataType))
    from_above = Window.partitionBy("lane").orderBy(F.desc("start"), F.desc("is_end")).rowsBetween(
        Window.unboundedPreceding, 0)
    found = (ends.withColumn("is_end", F.lit(True)).unionByName(starts.withColumn("is_end", F.lit(False)))
             .withColumn("held_by", F.last("held_by", ignorenulls=True).over(from_above)).where("not is_end")
             .select("lane", "start", F.col("held_by.hour").alias("hour"), "held_by.through"))
    rest = (records.join(found, ["lane", "hour"]).where(F.col("seq") >= F.col("start"))
            .groupBy("lane", "start", F.col("hour").alias("from_hour"), "through")
            .agg(F.count(F.lit(1)).alias("rest"), F.min("log_ts").alias("oldest")))
    behind = F.col("hour") >= F.col("from_hour")
    return asked.join(rest, ["lane", "start"], "left").select(
        "group_id", "lane", F.col("hour").alias("hour_start"), "position",
        F.when(behind, F.col("logged") - F.col("through") + F.col("rest")).otherwise(0).alias("unread"),
        F.when(behind, F.col("oldest")).alias("oldest_unread_ts"))


def flag_arrival_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records that a gate going by the flag last arrived judges differently from
    one going by event time.

    Updates arrive in log order, each no earlier than those before it.
    """
    prepare(spark)
    updates = flag_ops.gate_updates(tables.flag_log(spark, base_dir))
    # The control log is small, so one window orders it.
    arrivals = updates.withColumn("ts", F.max("ts").over(Window.orderBy("seq")))
    records = tables.txn_log(spark, base_dir).where(F.col("value").isNotNull()).select(
        "seq", "lane", "key", "ts", "log_ts")
    judged = flag_ops.attach_flag(records, arrivals, ts_col="log_ts", out="arrived_flag")
    judged = flag_ops.attach_flag(judged, updates, out="event_flag")
    passed = gate_open("arrived_flag")
    # Copies are judged alike, so only the records found are cleared of them.
    return dedupe_positions(judged.where(passed != gate_open("event_flag"))).withColumn(
        "effect", F.when(passed, "passed while closed").otherwise("held while open"))


def tagged_gate(tagged: DataFrame, out: str) -> DataFrame:
    """The level gate over records whose values carry their flag (``flag::payload``).

    Values without a flag are malformed: they are set aside, never wait and
    release nothing. The decisions are written to ``out``, partitioned by status.
    """
    flag, payload = untag("value")
    good = tagged.where(has_envelope("value")).withColumn("flag", flag).withColumn("value", payload)
    geometry = block_geometry(good.select("seq"), "seq")
    decided = gate_ops.hold_and_release(good.withColumn("is_open", gate_open("flag")), "level",
                                        geometry=geometry, with_emit_pos=False)
    columns = ["seq", "lane", "key", "flag", F.col("value").alias("payload"), "release_seq", "status"]
    malformed = tagged.where(~has_envelope("value")).select(
        "seq", "lane", "key", F.lit(None).cast("string").alias("flag"), F.col("value").alias("payload"),
        F.lit(None).cast("long").alias("release_seq"), F.lit("malformed").alias("status"))
    rows = decided.select(*columns).unionByName(malformed)
    return publish(rows, f"{out}/decisions", ["status"])


def broker_gate(txn_records: DataFrame, flag_records: DataFrame, out: str) -> DataFrame:
    """The level gate over broker records; returns and writes outgoing records.

    The records read are counted as they pass; the counts are written to
    ``out/read_counts``.
    """
    spark = prepare(txn_records.sparkSession)
    txns, seen = observed(broker.transactions(txn_records))
    read = f"{checkpoint_root(spark)}/broker-{uuid.uuid4().hex}"
    write_table(txns, read)
    write_table(spark.createDataFrame([seen.get]), f"{out}/read_counts")
    txns = read_written(spark, read, like=txns)
    geometry = block_geometry(txns.select("seq"), "seq")
    updates = flag_ops.gate_updates(broker.flag_updates(flag_records))
    tagged = flag_ops.tag_open(txns.where("value is not null"), updates)
    decided = gate_ops.hold_and_release(gate_records(tagged, geometry, carry=("is_open",)), "level",
                                        geometry=geometry, stage_path=f"{read}-decided", outline=tagged)
    rows = broker.outgoing(decided.where(F.col("status") != "pending"))
    return publish(rows, f"{out}/outgoing")
