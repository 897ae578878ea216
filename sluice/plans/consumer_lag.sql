-- Unread records per consumer group, lane and hour, at the hour's end.
WITH recs AS (
  SELECT seq, any_value(lane) AS lane, any_value(log_ts) AS log_ts FROM txn_log GROUP BY seq),
hours AS (
  SELECT unnest(generate_series(date_trunc('hour', min(log_ts)), date_trunc('hour', max(log_ts)),
                                INTERVAL 1 HOUR)) AS hour_start
  FROM txn_log),
grid AS (
  SELECT group_id, lane, hour_start
  FROM (SELECT DISTINCT group_id FROM commit_log), (SELECT DISTINCT lane FROM recs), hours),
placed AS (
  SELECT g.group_id, g.lane, g.hour_start, arg_max(c.position, c.commit_seq) AS position
  FROM grid g LEFT JOIN commit_log c ON c.group_id = g.group_id AND c.lane = g.lane
       AND c.commit_ts < g.hour_start + INTERVAL 1 HOUR
  GROUP BY ALL)
SELECT p.group_id, p.lane, p.hour_start, p.position, count(r.seq) AS unread,
       min(r.log_ts) AS oldest_unread_ts
FROM placed p LEFT JOIN recs r ON r.lane = p.lane AND r.log_ts < p.hour_start + INTERVAL 1 HOUR
     AND (p.position IS NULL OR r.seq >= p.position)
GROUP BY ALL
