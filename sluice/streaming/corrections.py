"""Decisions and their corrections as a standing job, for control updates that arrive late."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.operators.versions import VERSION_COLUMNS, decision_versions
from sluice.sources.sinks import write_table
from sluice.streaming.gate_stream import LATENESS, GateBatches, unseen

RECORD_SCHEMA = T.StructType([T.StructField("seq", T.LongType()), T.StructField("ts", T.TimestampType()),
                              T.StructField("log_ts", T.TimestampType()), T.StructField("batch", T.LongType()),
                              T.StructField("day", T.DateType())])
LIMIT_SCHEMA = T.StructType([T.StructField("complete_to", T.TimestampType())])
ALWAYS, NEVER = datetime(9999, 1, 1), datetime(1, 1, 2)


class CorrectionBatches(GateBatches):
    """Appends each decision once, in the batch in which the control log is known to be
    complete up to the time of that decision.

    ``controls`` must carry ``log_ts``, the time at which an update arrived; an update may
    follow in the log up to ``lateness`` after others that arrived later. Records are kept by
    the day of their time, and a batch reads again only the days that its updates apply to.
    """

    def __init__(self, root: str, lateness: timedelta = LATENESS):
        super().__init__(root, "drop", lateness)

    def __call__(self, batch: DataFrame, batch_id: int, complete: bool = False) -> None:
        spark = batch.sparkSession
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        updates, complete_to = self._take_updates(batch, batch_id, "log_ts")
        limit = ALWAYS if complete else complete_to or NEVER
        before = self._read_state(spark, "limit", LIMIT_SCHEMA, batch_id - 1).first()
        before = before[0] if before else NEVER
        write_table(spark.createDataFrame([(limit,)], LIMIT_SCHEMA), self._path("limit", batch_id))

        new = unseen(self._new_records(batch), self.root, batch_id).select("seq", "ts", "log_ts")
        write_table(new.withColumn("day", F.to_date("ts")), self._path("records", batch_id), ["day"])
        updates = updates.where(F.col("log_ts") <= F.lit(limit))
        # Earlier records count again if their turn comes now or a new update applies to them.
        since = updates.where(F.col("log_ts") > F.lit(before)).agg(F.min("ts")).first()[0] or ALWAYS
        is_new = F.col("batch") == batch_id
        records = (spark.read.schema(RECORD_SCHEMA).parquet(f"{self.root}/state/records")
                   .where((F.col("batch") <= batch_id) & (F.col("log_ts") <= F.lit(limit)))
                   .where(is_new | (F.col("log_ts") > F.lit(before))
                          | ((F.col("day") >= F.lit(since.date())) & (F.col("ts") >= F.lit(since)))))
        versions = decision_versions(records, updates).join(records.select("seq", is_new.alias("__new")), "seq")
        write_table(versions.where(F.col("__new") | (F.col("decided_at") > F.lit(before))).select(*VERSION_COLUMNS),
                    f"{self.root}/out/batch={batch_id}")
