-- Rows with a payload, copies included.
SELECT seq, lane, key, value, ts, log_ts, source FROM txn_log WHERE value IS NOT NULL
