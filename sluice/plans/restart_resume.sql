-- Level gate resumed from committed positions with the restored backlog.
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
, last AS (
  SELECT lane, key, stored, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn FROM store_changelog)
  WHERE rn = 1 AND stored IS NOT NULL AND stored <> ''),
pieces AS (
  SELECT lane, key, ts, unnest(string_split(stored, ';;')) AS payload,
         unnest(range(1, len(string_split(stored, ';;')) + 1)) AS list_pos
  FROM last),
kept AS (
  SELECT *, max(CASE WHEN payload <> '' THEN list_pos END) OVER (PARTITION BY key) AS last_kept
  FROM pieces),
restored AS (SELECT lane, key, CAST(list_pos AS INTEGER) AS list_pos, payload FROM kept WHERE list_pos <= last_kept),
pos AS (
  SELECT lane, position FROM (
    SELECT *, row_number() OVER (PARTITION BY lane ORDER BY commit_seq DESC) AS rn
    FROM commit_log WHERE group_id = 'gate-app')
  WHERE rn = 1),
new AS (
  SELECT d.* FROM dec d LEFT JOIN pos p USING (lane)
  WHERE p.position IS NULL OR d.seq >= p.position),
first_trigger AS (SELECT lane, min(seq) AS release_seq FROM new WHERE status = 'direct' GROUP BY lane)
SELECT 'restored' AS origin, CAST(NULL AS BIGINT) AS seq, r.list_pos, r.lane, r.key, r.payload AS value,
       f.release_seq, CASE WHEN f.release_seq IS NULL THEN 'pending' ELSE 'replayed' END AS status
FROM restored r LEFT JOIN first_trigger f USING (lane)
UNION ALL
SELECT 'new', seq, CAST(NULL AS INTEGER), lane, key, value, release_seq, status FROM new
