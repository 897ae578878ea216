"""Record, control-log, join and store operators on small hand-made rows."""

from __future__ import annotations

import datetime

import pytest
import xxhash
from pyspark.sql import functions as F

from sluice.functions.expressions import gate_open, hash_lane, stamp, tag, untag
from sluice.operators import flags as flag_ops
from sluice.operators import records as rec_ops
from sluice.operators import store as store_ops
from sluice.operators.blocks import block_geometry
from sluice.operators.joins import band_join
from sluice.sources import schemas, tables

# Naive datetimes are read as UTC (the session and the process run in UTC).
T0 = datetime.datetime(2025, 3, 3)


def test_reader_rejects_missing_column_and_wrong_type(spark, tmp_path):
    bad = spark.createDataFrame([(1, "x")], "seq STRING, lane STRING")
    bad.write.parquet(str(tmp_path / "txn_log.parquet"))
    with pytest.raises(tables.SchemaMismatch) as err:
        tables.txn_log(spark, str(tmp_path))
    assert "missing column key" in str(err.value) and "seq is string" in str(err.value)


def test_gate_predicates_table(spark):
    spellings = ["ACTIVE", "INACTIVE", "active", "inactive", "X_INACTIVE", "OTHER", "INACTIVE ", None]
    df = spark.createDataFrame([(s,) for s in spellings], "flag STRING")
    got = {r["flag"]: tuple(r[1:]) for r in df.select(
        "flag", *[gate_open("flag", m) for m in ("contains", "exact_active", "exact_inactive",
                                                 "ignore_case")]).collect()}
    assert got["ACTIVE"] == (False, False, False, False)
    assert got["INACTIVE"] == (True, True, True, True)
    assert got["active"] == (False, True, False, False)
    assert got["inactive"] == (False, True, False, True)
    assert got["X_INACTIVE"] == (True, True, False, True)
    assert got["OTHER"] == (False, True, False, True)
    assert got["INACTIVE "] == (True, True, False, True)
    assert got[None] == (True, True, False, None)


def test_stamp_uses_full_unicode_upper_case(spark):
    df = spark.createDataFrame([("straße é 1.00", T0)], "value STRING, ts TIMESTAMP")
    out = df.select(stamp("value", F.col("ts")).alias("s")).first()["s"]
    millis = int((T0 - datetime.datetime(1970, 1, 1)).total_seconds() * 1000)
    assert out == f"STRASSE É 1.00 | processed at {millis}"


def test_envelope_round_trip_keeps_separators(spark):
    # Made-up payloads containing the separator and empty text.
    vals = ["a::b::c", "", "::", "x"]
    df = spark.createDataFrame([(v, f) for v, f in zip(vals, ["ACTIVE", None, "INACTIVE", "OTHER"])],
                               "value STRING, flag STRING").withColumn("t", tag("flag", "value"))
    f_part, p_part = untag("t")
    rows = df.select("value", "flag", f_part.alias("f"), p_part.alias("p")).collect()
    for r in rows:
        assert r["p"] == r["value"]
        assert r["f"] == (r["flag"] or "INACTIVE")


def test_lane_hash_is_xxhash64_seed_42(spark):
    keys = ["acct-0000000001", " acct-0000000002", "ACCT-0000000003", "é€😀", None]
    rows = spark.createDataFrame([(k,) for k in keys], "key STRING").select(
        "key", hash_lane("key", 6).alias("lane")).collect()
    for r in rows:
        if r["key"] is None:
            assert r["lane"] == 42 % 6
        else:
            signed = xxhash.xxh64_intdigest(r["key"].encode(), seed=42)
            signed = signed - (1 << 64) if signed >= (1 << 63) else signed
            assert r["lane"] == signed % 6


def test_latest_by_key_delete_is_final(spark):
    flags = spark.createDataFrame([
        (1, "k", "ACTIVE", T0, None),
        (2, "k", None, T0 + datetime.timedelta(seconds=5), None),
        (3, "k", "INACTIVE", T0 + datetime.timedelta(seconds=1), None),  # late, older
        (4, "j", "A", T0, None), (5, "j", "B", T0, None)], schemas.FLAG_LOG)
    got = {r["flag_key"]: (r["flag"], r["seq"]) for r in flag_ops.latest_by_key(flags).collect()}
    assert got == {"j": ("B", 5)}


def test_band_join_includes_both_bounds(spark):
    txns = spark.createDataFrame([(1, T0)], "seq BIGINT, ts TIMESTAMP")
    offsets = [-31, -30, 0, 30, 31]
    flags = spark.createDataFrame([(i, T0 + datetime.timedelta(seconds=o)) for i, o in enumerate(offsets)],
                                  "flag_seq BIGINT, flag_ts TIMESTAMP")
    got = sorted(r["flag_seq"] for r in band_join(txns, flags, "ts", "flag_ts", 30).collect())
    assert got == [1, 2, 3]


def test_decode_legacy_lists(spark):
    # Made-up stored lists covering the legacy codec's corner cases.
    cases = {"a": "x;;y", "b": ";;", "c": "", "d": ";;x;;;;", "e": "x;;;y", "f": None, "g": " p ;;"}
    snap = spark.createDataFrame([(i, 0, k, v, T0) for i, (k, v) in enumerate(cases.items())],
                                 schemas.STORE_CHANGELOG)
    got = {}
    for r in store_ops.decode_lists(snap).collect():
        got.setdefault(r["key"], []).append((r["list_pos"], r["payload"]))
    assert got == {"a": [(1, "x"), (2, "y")], "d": [(1, ""), (2, "x")],
                   "e": [(1, "x"), (2, ";y")], "g": [(1, " p ")]}


def test_store_snapshot_applies_deletes(spark):
    log = spark.createDataFrame([(1, 0, "a", "x", T0), (2, 0, "a", None, T0), (3, 1, "b", "", T0),
                                 (4, 1, "b", "y", T0), (5, 2, "c", "", T0)], schemas.STORE_CHANGELOG)
    got = {r["key"]: r["stored"] for r in store_ops.store_snapshot(log).collect()}
    assert got == {"b": "y", "c": ""}


def test_number_by_key_splits_hot_key(spark):
    rows = spark.createDataFrame([(i, "hot" if i % 3 else None) for i in range(1, 200)],
                                 "seq BIGINT, key STRING")
    out = rec_ops.number_by_key(rows, rows_per_block=7).collect()
    by_key = {}
    for r in sorted(out, key=lambda r: r["seq"]):
        by_key.setdefault(r["key"], []).append(r["n"])
    assert all(v == list(range(1, len(v) + 1)) for v in by_key.values())
    assert out[0]["demo_value"].startswith('{"amount":"')


def test_block_split_record_operators_match_single_block(spark, sf_mid):
    from sluice.operators import backlog as views
    from sluice.operators import gate as gate_ops
    from sluice.operators.blocks import block_geometry

    rows = rec_ops.dedupe_positions(tables.txn_log(spark, sf_mid).select("seq", "lane", "key", "ts")).cache()

    def same(a, b):
        assert a.count() == b.count() and a.exceptAll(b).count() == 0

    same(rec_ops.event_positions(rows, ts_rows_per_block=1 << 30),
         rec_ops.event_positions(rows, ts_rows_per_block=900))
    same(rec_ops.late_records(rows, rows_per_block=1 << 30),
         rec_ops.late_records(rows, rows_per_block=900))
    records = rec_ops.gate_records(tables.txn_log(spark, sf_mid))
    tagged = flag_ops.tag_open(records, flag_ops.gate_updates(tables.flag_log(spark, sf_mid))).cache()
    one, many = block_geometry(tagged, "seq", 1 << 30), block_geometry(tagged, "seq", 900)
    d_one = gate_ops.assign_release(tagged, "level", one)
    d_many = gate_ops.assign_release(tagged, "level", many)
    cols = ["seq", "lane", "key", "release_seq", "depth"]
    same(views.held_depth(d_one, one).select(*cols), views.held_depth(d_many, many).select(*cols))
    rows.unpersist()
    tagged.unpersist()


@pytest.mark.parametrize("scope", ["lane", "key"])
@pytest.mark.parametrize("rows_per_block", [300, 1 << 20])
def test_copies_are_removed_inside_the_blocks(spark, sf_mid, scope, rows_per_block):
    log = tables.txn_log(spark, sf_mid)
    geometry = block_geometry(log.select("seq"), "seq", rows_per_block).for_scope(log, scope)
    found = rec_ops.gate_records(log, geometry, scope).drop("__blk")
    wanted = rec_ops.gate_records(log)
    assert found.count() == wanted.count() and found.exceptAll(wanted).count() == 0
