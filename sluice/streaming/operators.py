"""Stateful streaming operators with event-time bounded state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from sluice import GATE_KEY
from sluice.operators.joins import tag_pairs, time_bucket


def dedupe_stream(txns: DataFrame, horizon: str) -> DataFrame:
    """Drop redelivered copies from a transaction stream.

    Copies share their log time, so the key is (seq, log_ts) and each key's
    state is dropped once the log-time watermark (``horizon`` behind the
    newest log time) passes it.
    """
    return txns.withWatermark("log_ts", horizon).dropDuplicates(["seq", "log_ts"])


def interval_join_stream(txns: DataFrame, flags: DataFrame, tolerance_seconds: int,
                         gate_key: str = GATE_KEY) -> DataFrame:
    """Pairs of a record and a gate update at most ``tolerance_seconds`` apart
    (bounds included), from two streams.

    Both sides carry a watermark of the tolerance and no grace, so join state
    is dropped once no partner can still arrive on time; a side arriving later
    than that may miss its pairs. A time bucket one tolerance wide is the
    join's equality key (and the key its state is partitioned by): each update
    is copied to its bucket and both neighbours, so every partner within the
    tolerance meets exactly one copy. Redelivered records are dropped within
    the same watermark.
    """
    delay = f"{int(tolerance_seconds)} seconds"
    t = (txns.where(F.col("value").isNotNull())
         .withWatermark("ts", delay)
         .dropDuplicates(["seq", "ts"])
         .withColumn("__tb", time_bucket("ts", tolerance_seconds)))
    f = (flags.where((F.col("flag_key") == F.lit(gate_key)) & F.col("flag").isNotNull())
         .select(F.col("seq").alias("flag_seq"), "flag", F.col("ts").alias("flag_ts"))
         .withWatermark("flag_ts", delay))
    fb = time_bucket("flag_ts", tolerance_seconds)
    f = f.withColumn("__fb", F.explode(F.array(fb - 1, fb, fb + 1)))
    cond = F.expr(f"__tb = __fb AND flag_ts BETWEEN ts - INTERVAL {delay} AND ts + INTERVAL {delay}")
    return tag_pairs(t.join(f, cond, "inner")).select(
        "seq", "lane", "key", "ts", "flag_seq", "flag", "flag_ts", "tagged")


class StreamTap(StreamingQueryListener):
    """Counts what passes through a running stream, without changing or reading it again.

    ``tap.watch(stream)`` is the stream with the counters of ``metrics`` attached; register
    the tap with ``spark.streams.addListener``. Counts are kept per batch, so a batch that is
    repeated after a failure counts once. Queries that write with ``foreachBatch`` may run a
    batch several times and are not to be tapped.
    """

    def __init__(self, name: str, **metrics: Column):
        self.name = name
        self.metrics = metrics
        self.batches: dict[int, dict[str, int]] = {}

    def watch(self, stream: DataFrame) -> DataFrame:
        return stream.observe(self.name, *(count.alias(name) for name, count in self.metrics.items()))

    def totals(self) -> dict[str, int]:
        """The sums over all batches reported so far."""
        return {name: sum(batch[name] for batch in self.batches.values()) for name in self.metrics}

    def onQueryProgress(self, event) -> None:
        seen = event.progress.observedMetrics.get(self.name)
        if seen is not None:
            self.batches[event.progress.batchId] = seen.asDict()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass
