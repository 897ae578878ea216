-- Deferred edge gate: records wait for an edge strictly after them.
WITH recs AS (
  SELECT seq, any_value(lane) AS lane, any_value(key) AS key, any_value(value) AS value,
         any_value(ts) AS ts
  FROM txn_log WHERE value IS NOT NULL GROUP BY seq),
upd AS (SELECT seq, flag, ts FROM flag_log WHERE flag_key = 'standby_gate'),
upd1 AS (
  SELECT ts, flag FROM upd
  QUALIFY row_number() OVER (PARTITION BY ts ORDER BY seq DESC) = 1),
tagged AS (
  SELECT r.*, u.flag, contains(coalesce(u.flag, 'INACTIVE'), 'INACTIVE') AS is_open
  FROM recs r ASOF LEFT JOIN upd1 u ON r.ts >= u.ts),
edged AS (
  SELECT *, is_open AND NOT coalesce(lag(is_open) OVER (PARTITION BY lane ORDER BY seq), false)
         AS is_edge
  FROM tagged),
rel AS (
  SELECT *, min(CASE WHEN is_edge THEN seq END) OVER (
      PARTITION BY lane ORDER BY seq DESC
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS release_seq
  FROM edged),
dec AS (
  SELECT r.seq, r.lane, r.key, r.value, r.ts, r.release_seq,
         CASE WHEN r.release_seq IS NULL THEN 'pending' ELSE 'replayed' END AS status,
         CASE WHEN r.release_seq = r.seq THEN r.ts ELSE t.ts END AS emit_ts
  FROM rel r LEFT JOIN recs t ON t.seq = r.release_seq)
SELECT seq, lane, key, value, ts, release_seq,
       CASE WHEN release_seq IS NOT NULL THEN CAST(row_number() OVER (
           PARTITION BY lane, release_seq IS NULL
           ORDER BY release_seq, key NULLS FIRST, seq) AS INTEGER) END AS emit_pos,
       emit_ts, status
FROM dec
