-- Tag with the defaulted flag, then split at the first separator.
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
env AS (SELECT seq, coalesce(flag, 'INACTIVE') || '::' || value AS tagged FROM tagged)
SELECT seq, tagged, split_part(tagged, '::', 1) AS flag_part,
       substr(tagged, strpos(tagged, '::') + 2) AS payload_part
FROM env
