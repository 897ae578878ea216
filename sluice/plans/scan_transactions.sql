-- The raw log as stored.
SELECT seq, lane, key, value, ts, log_ts, source FROM txn_log
