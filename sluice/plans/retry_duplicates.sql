-- Same content appended at several positions.
WITH pos AS (SELECT seq, any_value(key) AS key, any_value(value) AS value, any_value(ts) AS ts,
                    any_value(source) AS source FROM txn_log GROUP BY seq)
SELECT key, value, ts, source, count(*) AS copies, min(seq) AS first_seq
FROM pos GROUP BY key, value, ts, source HAVING count(*) >= 2
