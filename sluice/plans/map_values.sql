-- Payload replaced by the empty text, one row per position.
SELECT seq, any_value(lane) AS lane, any_value(key) AS key, '' AS value FROM txn_log GROUP BY seq
