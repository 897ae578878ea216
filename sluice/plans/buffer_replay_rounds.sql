-- First releasing replay round at or after each parked row.
WITH upd AS (SELECT seq, flag, ts FROM flag_log WHERE flag_key = 'standby_gate'),
upd1 AS (SELECT ts, flag FROM upd QUALIFY row_number() OVER (PARTITION BY ts ORDER BY seq DESC) = 1),
rounds AS (SELECT ts AS u FROM upd1 WHERE flag = 'INACTIVE')
SELECT b.seq, b.lane, b.key, b.ts, (SELECT min(u) FROM rounds WHERE u >= b.ts) AS release_ts
FROM buffer_log b WHERE b.value IS NOT NULL
