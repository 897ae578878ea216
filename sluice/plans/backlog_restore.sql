-- Held payloads decoded from each key's last stored list.
WITH last AS (
  SELECT lane, key, stored, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn FROM store_changelog)
  WHERE rn = 1 AND stored IS NOT NULL AND stored <> ''),
pieces AS (
  SELECT lane, key, ts, unnest(string_split(stored, ';;')) AS payload,
         unnest(range(1, len(string_split(stored, ';;')) + 1)) AS list_pos
  FROM last),
kept AS (
  SELECT *, max(CASE WHEN payload <> '' THEN list_pos END) OVER (PARTITION BY key) AS last_kept
  FROM pieces)
SELECT lane, key, CAST(list_pos AS INTEGER) AS list_pos, payload, ts AS restored_at
FROM kept WHERE list_pos <= last_kept
