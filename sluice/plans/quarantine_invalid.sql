-- Rows the gate cannot process, with the reason.
SELECT seq, lane, key, value, ts,
       CASE WHEN value IS NULL THEN 'null_value' ELSE 'null_key' END AS reason
FROM txn_log WHERE value IS NULL OR key IS NULL
