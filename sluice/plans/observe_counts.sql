-- Counters over the whole input.
SELECT count(*) AS rows, count(DISTINCT seq) AS distinct_seq,
       count(*) FILTER (WHERE key IS NULL) AS null_keys,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE value = '') AS empty_values
FROM txn_log
