-- Latest update per control key; a null latest value deletes the key.
SELECT flag_key, flag, ts, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY flag_key ORDER BY ts DESC, seq DESC) AS rn FROM flag_log)
WHERE rn = 1 AND flag IS NOT NULL
