-- Per-account record number in log order and the demo payload.
WITH pos AS (SELECT seq, any_value(key) AS key FROM txn_log GROUP BY seq),
num AS (SELECT seq, key, row_number() OVER (PARTITION BY key ORDER BY seq) AS n FROM pos)
SELECT seq, key, n, '{"amount":"' || n || '.00"}' AS demo_value FROM num
