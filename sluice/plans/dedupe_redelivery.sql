-- One row per log position.
SELECT seq, any_value(lane) AS lane, any_value(key) AS key, any_value(value) AS value,
       any_value(ts) AS ts, any_value(log_ts) AS log_ts, any_value(source) AS source
FROM txn_log GROUP BY seq
