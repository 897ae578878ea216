-- Current gate value attached to every record.
WITH recs AS (
  SELECT seq, any_value(lane) AS lane, any_value(key) AS key, any_value(value) AS value,
         any_value(ts) AS ts
  FROM txn_log WHERE value IS NOT NULL GROUP BY seq),
snap AS (
  SELECT flag FROM (
    SELECT *, row_number() OVER (PARTITION BY flag_key ORDER BY ts DESC, seq DESC) AS rn FROM flag_log)
  WHERE rn = 1 AND flag IS NOT NULL AND flag_key = 'standby_gate')
SELECT r.seq, r.key, s.flag, contains(coalesce(s.flag, 'INACTIVE'), 'INACTIVE') AS is_open
FROM recs r LEFT JOIN snap s ON true
