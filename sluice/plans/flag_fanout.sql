-- Every gate update copied to lanes 0..5.
SELECT f.seq, l.lane, f.flag, f.ts
FROM flag_log f CROSS JOIN (SELECT CAST(range AS INTEGER) AS lane FROM range(6)) l
WHERE f.flag_key = 'standby_gate'
