WITH gaps AS (
    SELECT *, CASE WHEN epoch_us(arrival_ts) - epoch_us(lag(arrival_ts) OVER byTime) >= 50000000 THEN 1 ELSE 0 END AS starts
    FROM keyed_values WHERE value IS NOT NULL
    WINDOW byTime AS (PARTITION BY key ORDER BY arrival_ts)
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY key ORDER BY arrival_ts) AS session FROM gaps
)
SELECT key, min(arrival_ts) AS session_start, max(arrival_ts) AS session_end, count(*) AS n_values, sum(value)::BIGINT AS total
FROM numbered GROUP BY key, session
