"""Runnable record-level jobs on the transaction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice import LANES
from sluice.functions.expressions import tag, untag
from sluice.operators import records as rec_ops
from sluice.plans.common import output_dir, seq_geometry, tagged_records
from sluice.session import prepare
from sluice.sources import tables
from sluice.sources.sinks import publish


def _txns(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return tables.txn_log(spark, base_dir)


def scan_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw transaction log with its declared schema; fails on a missing
    column or a changed type."""
    return _txns(spark, base_dir)


def dedupe_redelivery(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per log position, written as a table."""
    rows = rec_ops.dedupe_positions(_txns(spark, base_dir))
    out = output_dir(spark, "dedupe_redelivery", base_dir) + "/positions"
    return publish(rows, out, ["lane"])


def filter_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows with a payload; rows with a null payload go to a side output."""
    accepted, rejected = rec_ops.split_nulls(_txns(spark, base_dir))
    publish(rejected, output_dir(spark, "filter_nulls", base_dir) + "/rejected")
    return accepted


def quarantine_invalid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows the gate cannot process (null payload, else null key), with a
    reason, written to a quarantine table; valid rows pass on unchanged."""
    valid, invalid = rec_ops.quarantine(_txns(spark, base_dir))
    out = output_dir(spark, "quarantine_invalid", base_dir)
    invalid = invalid.select("seq", "lane", "key", "value", "ts", "reason")
    publish(valid, out + "/valid", ["lane"])
    return publish(invalid, out + "/quarantine")


def map_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every payload replaced by the empty text, keys kept (one row per seq)."""
    rows = rec_ops.dedupe_positions(_txns(spark, base_dir).select("seq", "lane", "key", "value"))
    return rec_ops.replace_values(rows)


def observe_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counters of the transaction input (rows, positions, nulls, empties)."""
    return rec_ops.input_counts(_txns(spark, base_dir))


def sequence_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-account record numbers 1, 2, 3 in log order and the demo payload."""
    rows = rec_ops.dedupe_positions(_txns(spark, base_dir).select("seq", "key"))
    return (rec_ops.number_by_key(rows, seq_geometry(spark, base_dir))
            .select("seq", "key", "n", "demo_value"))


def lane_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """A lane from the key's hash for sources without partitions."""
    rows = rec_ops.dedupe_positions(_txns(spark, base_dir).select("seq", "key"))
    return rec_ops.assign_lanes(rows, LANES)


def event_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event-time rank of each record within its lane."""
    rows = rec_ops.dedupe_positions(_txns(spark, base_dir).select("seq", "lane", "ts"))
    return rec_ops.event_positions(rows).select("seq", "lane", "event_pos")


def late_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records older than a record appended before them in the same lane."""
    rows = rec_ops.dedupe_positions(_txns(spark, base_dir).select("seq", "lane", "key", "ts"))
    return (rec_ops.late_records(rows, seq_geometry(spark, base_dir))
            .select("seq", "lane", "key", "ts", "max_prior_ts", "lateness_ms"))


def retry_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Producer retries: the same content appended at several positions."""
    rows = rec_ops.dedupe_positions(_txns(spark, base_dir).select("seq", "key", "value", "ts",
                                                                  "source"))
    return rec_ops.retry_groups(rows).select("key", "value", "ts", "source", "copies", "first_seq")


def heavy_accounts_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts carrying at least one percent of all records."""
    rows = rec_ops.dedupe_positions(_txns(spark, base_dir).select("seq", "key"))
    return rec_ops.heavy_keys(rows, share=0.01)


def stamp_message(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payloads upper-cased with the record's time appended in epoch ms."""
    rows = rec_ops.gate_records(_txns(spark, base_dir))
    return rec_ops.stamp_values(rows).select("seq", "stamped")


def envelope_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag each payload with its flag and split the envelope back."""
    tagged = tagged_records(spark, base_dir).withColumn("tagged", tag("flag", "value"))
    flag_part, payload_part = untag("tagged")
    return tagged.select("seq", "tagged", flag_part.alias("flag_part"),
                         payload_part.alias("payload_part"))
