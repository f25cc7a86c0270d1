-- As pair_averages, but a gap of 50 s or more since the key's previous row
-- starts a new segment, and pairing restarts in each segment.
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
             max(seg) OVER (PARTITION BY key) AS last_seg FROM s),
pairs AS (SELECT key, seg, (rn + 1) // 2 AS pn, arg_max(seq, rn) AS last_seq,
                 CAST(trunc(sum(value) / 2.0) AS BIGINT) AS average
          FROM p GROUP BY key, seg, (rn + 1) // 2 HAVING count(*) = 2)
SELECT key, row_number() OVER (PARTITION BY key ORDER BY seg, pn) AS window_no, last_seq, average FROM pairs
