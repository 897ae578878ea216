"""Declared schemas of the logs the gate reads and writes."""

from pyspark.sql import types as T

TXN_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("lane", T.IntegerType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("log_ts", T.TimestampType()),
    T.StructField("source", T.StringType()),
])

FLAG_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("flag_key", T.StringType()),
    T.StructField("flag", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("set_by", T.StringType()),
])

STORE_CHANGELOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("lane", T.IntegerType()),
    T.StructField("key", T.StringType()),
    T.StructField("stored", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

BUFFER_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("lane", T.IntegerType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

COMMIT_LOG = T.StructType([
    T.StructField("commit_seq", T.LongType()),
    T.StructField("group_id", T.StringType()),
    T.StructField("lane", T.IntegerType()),
    T.StructField("position", T.LongType()),
    T.StructField("commit_ts", T.TimestampType()),
])

# Output of the gate: the records with their release decision.
RELEASED = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("lane", T.IntegerType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("release_seq", T.LongType()),
    T.StructField("emit_pos", T.IntegerType()),
    T.StructField("emit_ts", T.TimestampType()),
    T.StructField("status", T.StringType()),
])

TABLES = {
    "txn_log": TXN_LOG,
    "flag_log": FLAG_LOG,
    "store_changelog": STORE_CHANGELOG,
    "buffer_log": BUFFER_LOG,
    "commit_log": COMMIT_LOG,
}
