-- Per key with an odd number of non-null rows, its last row in arrival order.
WITH r AS (
  SELECT key, seq, value,
         row_number() OVER (PARTITION BY key ORDER BY arrival_ts, seq) AS rn
  FROM keyed_values WHERE value IS NOT NULL),
c AS (SELECT key, count(*) AS n, arg_max(seq, rn) AS pending_seq, arg_max(value, rn) AS pending_value FROM r GROUP BY key)
SELECT key, pending_seq, pending_value, CAST(1 AS BIGINT) AS pending_count FROM c WHERE n % 2 = 1
