-- Per key, rows in arrival order paired 1-2, 3-4, ...; truncated mean per full pair.
WITH r AS (
  SELECT key, seq, value,
         row_number() OVER (PARTITION BY key ORDER BY arrival_ts, seq) AS rn
  FROM keyed_values WHERE value IS NOT NULL)
SELECT key, CAST((rn + 1) // 2 AS BIGINT) AS window_no, arg_max(seq, rn) AS last_seq,
       CAST(trunc(sum(value) / 2.0) AS BIGINT) AS average
FROM r GROUP BY key, (rn + 1) // 2 HAVING count(*) = 2
