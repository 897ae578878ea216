"""A tap on a running stream counts what the batch job counts."""

from __future__ import annotations

import time

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from sluice.plans import record_jobs
from sluice.sources import schemas
from sluice.streaming.operators import StreamTap
from sluice.streaming.sources import read_stream


def test_tapped_stream_passes_on_and_counts_every_row(spark, sf_small, tmp_path):
    log = pq.read_table(f"{sf_small}/txn_log.parquet")
    (tmp_path / "log").mkdir()
    for i in range(3):
        pq.write_table(log.slice(i * len(log) // 3, (i + 1) * len(log) // 3 - i * len(log) // 3), tmp_path / f"log/{i}.parquet")
    tap = StreamTap("passed", rows=F.count(F.lit(1)), null_keys=F.count_if(F.col("key").isNull()),
                    null_values=F.count_if(F.col("value").isNull()), empty_values=F.count_if(F.col("value") == ""))
    spark.streams.addListener(tap)
    try:
        stream = tap.watch(read_stream(spark, str(tmp_path / "log"), schemas.TXN_LOG, 1))
        (stream.writeStream.format("parquet").option("path", str(tmp_path / "out"))
         .option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start().awaitTermination())
        want = record_jobs.observe_counts(spark, sf_small).first().asDict()
        # Reports reach the listener a little after the batch.
        end = time.time() + 20
        while tap.totals()["rows"] < want["rows"] and time.time() < end:
            time.sleep(0.2)
        assert len(tap.batches) == 3
        assert tap.totals() == {name: want[name] for name in tap.metrics}
        assert spark.read.parquet(str(tmp_path / "out")).count() == want["rows"]
    finally:
        spark.streams.removeListener(tap)
