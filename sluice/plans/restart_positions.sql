-- Last commit per consumer group and lane.
SELECT group_id, lane, position, commit_ts, commit_seq FROM (
  SELECT *, row_number() OVER (PARTITION BY group_id, lane ORDER BY commit_seq DESC) AS rn
  FROM commit_log)
WHERE rn = 1
