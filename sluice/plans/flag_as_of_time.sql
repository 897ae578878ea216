-- Gate state at the start of each hour of the log.
WITH upd AS (SELECT seq, flag, ts FROM flag_log WHERE flag_key = 'standby_gate'),
upd1 AS (
  SELECT ts, flag FROM upd
  QUALIFY row_number() OVER (PARTITION BY ts ORDER BY seq DESC) = 1),
hours AS (
  SELECT unnest(generate_series(date_trunc('hour', min(log_ts)), date_trunc('hour', max(log_ts)),
                                INTERVAL 1 HOUR)) AS hour_start
  FROM txn_log)
SELECT h.hour_start, u.flag, contains(coalesce(u.flag, 'INACTIVE'), 'INACTIVE') AS is_open
FROM hours h ASOF LEFT JOIN upd1 u ON h.hour_start >= u.ts
