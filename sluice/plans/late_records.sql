-- Records older than a record appended before them in the lane.
WITH pos AS (SELECT seq, any_value(lane) AS lane, any_value(key) AS key, any_value(ts) AS ts
             FROM txn_log GROUP BY seq),
pri AS (SELECT *, max(ts) OVER (PARTITION BY lane ORDER BY seq
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior_ts
        FROM pos)
SELECT seq, lane, key, ts, max_prior_ts,
       CAST(floor((epoch_us(max_prior_ts) - epoch_us(ts)) / 1000) AS BIGINT) AS lateness_ms
FROM pri WHERE ts < max_prior_ts
