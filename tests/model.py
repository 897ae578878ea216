"""A sequential model of the gate: one record at a time, per lane, with an
explicit backlog -- the way a single-threaded stream processor runs it.
Used as the brute-force reference for the Spark operators."""

from __future__ import annotations

from collections import defaultdict


def _key_order(rec):
    # Keys compare as bytes (code points for str), a null key first.
    return (rec["key"] is not None, rec["key"] or "", rec["seq"])


def run_model(records: list[dict], policy: str) -> dict[int, dict]:
    """records: dicts with seq, lane, key, ts, is_open. Returns per seq:
    release_seq, emit_pos, emit_ts, status."""
    out = {r["seq"]: {"release_seq": None, "emit_pos": None, "emit_ts": None,
                      "status": "pending"} for r in records}
    by_lane = defaultdict(list)
    for r in sorted(records, key=lambda r: r["seq"]):
        by_lane[r["lane"]].append(r)

    def release(rec, trigger, pos):
        o = out[rec["seq"]]
        o["release_seq"] = trigger["seq"]
        o["status"] = "direct" if rec["seq"] == trigger["seq"] else "replayed"
        o["emit_ts"] = rec["ts"] if o["status"] == "direct" else trigger["ts"]
        o["emit_pos"] = pos

    if policy == "per_key":
        held = defaultdict(list)
        for r in sorted(records, key=lambda r: r["seq"]):
            if r["is_open"]:
                for h in held.pop(r["key"], []):
                    release(h, r, None)
                release(r, r, None)
            else:
                held[r["key"]].append(r)
        for lane, recs in by_lane.items():
            done = sorted((r for r in recs if out[r["seq"]]["release_seq"] is not None),
                          key=lambda r: (out[r["seq"]]["release_seq"], r["seq"]))
            for i, r in enumerate(done, 1):
                out[r["seq"]]["emit_pos"] = i
        return out

    for lane, recs in by_lane.items():
        held, pos, prev_open = [], 0, False
        for r in recs:
            edge = r["is_open"] and not prev_open
            prev_open = r["is_open"]
            trigger = edge if policy in ("edge", "edge_deferred") else r["is_open"]
            if not trigger:
                held.append(r)
                continue
            if policy == "level_inline":
                drain = sorted(held + [r], key=_key_order)
            elif policy == "edge_deferred":
                drain = sorted(held, key=_key_order)
            else:
                drain = sorted(held, key=_key_order) + [r]
            held = [r] if policy == "edge_deferred" else []
            for d in drain:
                pos += 1
                release(d, r, pos)
    return out
