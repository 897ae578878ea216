-- Records judged differently by the flag last arrived and by the flag in force.
WITH recs AS (
  SELECT seq, any_value(lane) AS lane, any_value(key) AS key, any_value(ts) AS ts,
         any_value(log_ts) AS log_ts
  FROM txn_log WHERE value IS NOT NULL GROUP BY seq),
upd AS (
  SELECT seq, flag, ts, max(ts) OVER (ORDER BY seq) AS arrived
  FROM flag_log WHERE flag_key = 'standby_gate'),
by_arrival AS (
  SELECT arrived, flag FROM upd QUALIFY row_number() OVER (PARTITION BY arrived ORDER BY seq DESC) = 1),
by_event AS (
  SELECT ts, flag FROM upd QUALIFY row_number() OVER (PARTITION BY ts ORDER BY seq DESC) = 1),
on_arrival AS (
  SELECT r.*, a.flag AS arrived_flag FROM recs r ASOF LEFT JOIN by_arrival a ON r.log_ts >= a.arrived),
judged AS (
  SELECT r.*, e.flag AS event_flag,
         contains(coalesce(r.arrived_flag, 'INACTIVE'), 'INACTIVE') AS passed,
         contains(coalesce(e.flag, 'INACTIVE'), 'INACTIVE') AS should_pass
  FROM on_arrival r ASOF LEFT JOIN by_event e ON r.ts >= e.ts)
SELECT seq, lane, key, ts, log_ts, arrived_flag, event_flag,
       CASE WHEN passed THEN 'passed while closed' ELSE 'held while open' END AS effect
FROM judged WHERE passed <> should_pass
