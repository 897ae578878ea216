-- Record / gate-update pairs within 30 s, bounds included.
WITH recs AS (
  SELECT seq, any_value(lane) AS lane, any_value(key) AS key, any_value(value) AS value,
         any_value(ts) AS ts
  FROM txn_log WHERE value IS NOT NULL GROUP BY seq)
SELECT r.seq, r.lane, r.key, r.ts, f.seq AS flag_seq, f.flag, f.ts AS flag_ts,
       f.flag || '::' || r.value AS tagged
FROM recs r JOIN flag_log f
  ON f.flag_key = 'standby_gate' AND f.flag IS NOT NULL
 AND f.ts BETWEEN r.ts - INTERVAL 30 SECOND AND r.ts + INTERVAL 30 SECOND
