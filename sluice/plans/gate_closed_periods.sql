-- Maximal closed periods of the gate.
WITH upd AS (SELECT seq, flag, ts FROM flag_log WHERE flag_key = 'standby_gate'),
upd1 AS (
  SELECT ts, flag FROM upd
  QUALIFY row_number() OVER (PARTITION BY ts ORDER BY seq DESC) = 1),
st AS (
  SELECT ts, NOT contains(coalesce(flag, 'INACTIVE'), 'INACTIVE') AS closed,
         lead(ts) OVER (ORDER BY ts) AS next_ts
  FROM upd1),
marked AS (
  SELECT *, closed AND NOT coalesce(lag(closed) OVER (ORDER BY ts), false) AS starts
  FROM st),
runs AS (
  SELECT *, sum(CAST(starts AS INTEGER)) OVER (ORDER BY ts ROWS UNBOUNDED PRECEDING) AS run
  FROM marked)
SELECT min(ts) AS start_ts, arg_max(next_ts, ts) AS end_ts,
       CAST(floor((epoch_us(arg_max(next_ts, ts)) - epoch_us(min(ts))) / 1000000) AS BIGINT) AS duration_s
FROM runs WHERE closed GROUP BY run
