-- Event-time rank within each lane.
WITH pos AS (SELECT seq, any_value(lane) AS lane, any_value(ts) AS ts FROM txn_log GROUP BY seq)
SELECT seq, lane, row_number() OVER (PARTITION BY lane ORDER BY ts, seq) AS event_pos FROM pos
