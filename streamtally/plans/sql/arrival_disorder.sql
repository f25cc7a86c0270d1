-- Per key: rows, rows preceded in arrival order by a larger seq, and the largest
-- gap between such a row and the earliest arrival of any larger seq of its key.
WITH r AS (
  SELECT key, seq, epoch_us(arrival_ts) AS t,
         max(seq) OVER (PARTITION BY key ORDER BY arrival_ts, seq
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before,
         min(epoch_us(arrival_ts)) OVER (PARTITION BY key ORDER BY seq DESC
                        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS first_larger
  FROM keyed_values)
SELECT key, count(*) AS n_rows,
       CAST(count(*) FILTER (WHERE max_before > seq) AS BIGINT) AS n_out_of_order,
       CAST(coalesce(max(t - first_larger) FILTER (WHERE max_before > seq), 0) AS BIGINT) AS max_delay_us
FROM r GROUP BY key
