-- Per account: counts by status and the longest hold in whole ms.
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
rel AS (
  SELECT *, min(CASE WHEN is_open THEN seq END) OVER (
      PARTITION BY lane ORDER BY seq DESC
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS release_seq
  FROM tagged),
dec AS (
  SELECT r.seq, r.lane, r.key, r.value, r.ts, r.release_seq,
         CASE WHEN r.release_seq IS NULL THEN 'pending'
              WHEN r.release_seq = r.seq THEN 'direct' ELSE 'replayed' END AS status,
         CASE WHEN r.release_seq = r.seq THEN r.ts ELSE t.ts END AS emit_ts
  FROM rel r LEFT JOIN recs t ON t.seq = r.release_seq)
SELECT key, count(*) AS records,
       count(*) FILTER (WHERE status = 'direct') AS direct,
       count(*) FILTER (WHERE status = 'replayed') AS replayed,
       count(*) FILTER (WHERE status = 'pending') AS pending,
       CAST(max(CASE WHEN status = 'replayed'
                THEN floor((epoch_us(emit_ts) - epoch_us(ts)) / 1000) END) AS BIGINT) AS max_hold_ms
FROM dec GROUP BY key
