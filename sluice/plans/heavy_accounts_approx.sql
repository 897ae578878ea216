-- Accounts with at least 1% of the keyed records (exact counts).
WITH pos AS (SELECT seq, any_value(key) AS key FROM txn_log GROUP BY seq),
keyed AS (SELECT * FROM pos WHERE key IS NOT NULL),
c AS (SELECT key, count(*) AS n FROM keyed GROUP BY key)
SELECT key, CAST(n AS DOUBLE) AS est_records FROM c WHERE n >= 0.01 * (SELECT count(*) FROM keyed)
