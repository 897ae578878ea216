-- Level gate, stated directly: one window per lane over the whole lane.
WITH recs AS (
  SELECT seq, any_value(lane) AS lane, any_value(key) AS key, any_value(value) AS value,
         any_value(ts) AS ts
  FROM txn_log WHERE value IS NOT NULL GROUP BY seq),
upd AS (
  SELECT ts, flag FROM flag_log WHERE flag_key = 'standby_gate'
  QUALIFY row_number() OVER (PARTITION BY ts ORDER BY seq DESC) = 1),
tagged AS (
  SELECT r.*, contains(coalesce(u.flag, 'INACTIVE'), 'INACTIVE') AS is_open
  FROM recs r ASOF LEFT JOIN upd u ON r.ts >= u.ts),
rel AS (
  SELECT *, min(CASE WHEN is_open THEN seq END) OVER (
      PARTITION BY lane ORDER BY seq DESC
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS release_seq
  FROM tagged),
dec AS (
  SELECT r.seq, r.lane, r.key, r.value, r.ts, r.release_seq,
         CASE WHEN r.release_seq IS NULL THEN 'pending'
              WHEN r.release_seq = r.seq THEN 'direct' ELSE 'replayed' END AS status,
         t.ts AS trigger_ts
  FROM rel r LEFT JOIN recs t ON t.seq = r.release_seq)
SELECT seq, lane, key, value, ts, release_seq,
       CASE WHEN release_seq IS NOT NULL THEN CAST(row_number() OVER (
           PARTITION BY lane, release_seq IS NULL
           ORDER BY release_seq, seq = release_seq, key NULLS FIRST, seq) AS INTEGER) END AS emit_pos,
       CASE status WHEN 'direct' THEN ts WHEN 'replayed' THEN trigger_ts END AS emit_ts,
       status
FROM dec
