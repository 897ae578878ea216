-- Validity intervals of the gate's updates.
SELECT seq, flag, ts AS valid_from, lead(ts) OVER (ORDER BY ts, seq) AS valid_to
FROM flag_log WHERE flag_key = 'standby_gate'
