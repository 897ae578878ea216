-- Records and copied gate updates per lane, in processing order.
WITH recs AS (
  SELECT seq, any_value(lane) AS lane, any_value(key) AS key, any_value(value) AS value,
         any_value(ts) AS ts
  FROM txn_log WHERE value IS NOT NULL GROUP BY seq),
items AS (
  SELECT lane, 'txn' AS kind, seq, ts FROM recs
  UNION ALL
  SELECT CAST(l.range AS INTEGER) AS lane, 'flag' AS kind, f.seq, f.ts
  FROM flag_log f CROSS JOIN range(6) l WHERE f.flag_key = 'standby_gate')
SELECT lane, row_number() OVER (PARTITION BY lane ORDER BY ts, kind = 'txn', seq) AS pos, kind, seq, ts
FROM items
