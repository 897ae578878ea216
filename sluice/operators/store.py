"""The backlog store's changelog and the consumer's committed positions.

A stopped gate leaves two things behind: a changelog of its per-account
backlog store (each write replaces the account's whole held list, encoded as
payloads joined by ``;;``; null deletes) and the read positions it committed
per lane. These operators compact and decode them and restart the gate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Separator of the legacy held-list encoding.
LIST_SEP = ";;"


def upsert_latest(current: DataFrame | None, changes: DataFrame, key: str, order: str,
                  deleted: str) -> DataFrame:
    """Keyed upsert: the newest row per ``key`` by ``order`` wins; a newest
    row whose ``deleted`` column is null removes the key."""
    rows = changes if current is None else current.unionByName(changes)
    cols = [c for c in rows.columns if c != key]
    latest = rows.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(order)).alias("__w"))
    return (latest.where(F.col(f"__w.{deleted}").isNotNull())
            .select(key, *[F.col(f"__w.{c}").alias(c) for c in cols]))


def store_snapshot(changelog: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """The store's contents: the last written list per account, deletes applied."""
    return upsert_latest(current, changelog, "key", "seq", "stored").select(
        "lane", "key", "stored", "seq", "ts")


def decode_lists(snapshot: DataFrame) -> DataFrame:
    """One row per held payload of the legacy ``;;`` list text.

    The text is split at each separator left to right; empty pieces between
    separators are kept and empty pieces at the end are dropped, as the legacy
    decoder did, so empty text (or ``;;`` alone) holds nothing. A payload that
    itself contained the separator comes back as two pieces.
    """
    parts = F.split(F.col("stored"), LIST_SEP, -1)
    last_kept = F.array_max(F.transform(parts, lambda x, i: F.when(x != "", i).otherwise(F.lit(-1))))
    kept = F.slice(parts, F.lit(1), last_kept + 1)
    decoded = snapshot.where(F.col("stored").isNotNull()).withColumn("__parts", F.when(
        last_kept >= 0, kept).otherwise(F.array().cast("array<string>")))
    return decoded.select("lane", "key", F.posexplode("__parts").alias("__pos", "payload"),
                          F.col("ts").alias("restored_at")).select(
        "lane", "key", (F.col("__pos") + 1).cast("int").alias("list_pos"), "payload",
        "restored_at")


def latest_commits(commits: DataFrame) -> DataFrame:
    """Per (group, lane) the commit with the largest commit_seq, even if it
    moved the position backwards."""
    latest = commits.groupBy("group_id", "lane").agg(
        F.max_by(F.struct("position", "commit_ts", "commit_seq"), F.col("commit_seq")).alias("__c"))
    return latest.select("group_id", "lane", F.col("__c.position").alias("position"),
                         F.col("__c.commit_ts").alias("commit_ts"),
                         F.col("__c.commit_seq").alias("commit_seq"))
