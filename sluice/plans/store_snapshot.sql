-- Last write per key, deletes applied.
SELECT lane, key, stored, seq, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn FROM store_changelog)
WHERE rn = 1 AND stored IS NOT NULL
