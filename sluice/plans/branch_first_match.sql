-- First matching branch: 0 null payload, 1 gate open, 2 always.
WITH pos AS (SELECT seq, any_value(key) AS key, any_value(value) AS value, any_value(ts) AS ts
             FROM txn_log GROUP BY seq),
upd AS (SELECT seq, flag, ts FROM flag_log WHERE flag_key = 'standby_gate'),
upd1 AS (
  SELECT ts, flag FROM upd
  QUALIFY row_number() OVER (PARTITION BY ts ORDER BY seq DESC) = 1),
tagged AS (SELECT p.*, contains(coalesce(u.flag, 'INACTIVE'), 'INACTIVE') AS is_open
           FROM pos p ASOF LEFT JOIN upd1 u ON p.ts >= u.ts)
SELECT seq, key, CAST(CASE WHEN value IS NULL THEN 0 WHEN is_open THEN 1 ELSE 2 END AS INTEGER) AS branch
FROM tagged
