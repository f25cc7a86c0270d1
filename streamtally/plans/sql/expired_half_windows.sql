-- Per key, segments other than the last with an odd length, and their last values.
WITH g AS (
  SELECT key, seq, value, arrival_ts,
         CASE WHEN lag(arrival_ts) OVER w IS NULL
                OR epoch_us(arrival_ts) - epoch_us(lag(arrival_ts) OVER w) >= 50000000
              THEN 1 ELSE 0 END AS st
  FROM keyed_values WHERE value IS NOT NULL
  WINDOW w AS (PARTITION BY key ORDER BY arrival_ts, seq)),
s AS (SELECT *, sum(st) OVER (PARTITION BY key ORDER BY arrival_ts, seq ROWS UNBOUNDED PRECEDING) AS seg FROM g),
p AS (SELECT *, row_number() OVER (PARTITION BY key, seg ORDER BY arrival_ts, seq) AS rn,
             count(*) OVER (PARTITION BY key, seg) AS seg_len,
             max(seg) OVER (PARTITION BY key) AS last_seg FROM s)
SELECT key, count(*) AS expired, CAST(sum(value) AS BIGINT) AS dropped_value_sum
FROM p WHERE seg < last_seg AND seg_len % 2 = 1 AND rn = seg_len
GROUP BY key
