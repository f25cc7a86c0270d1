WITH candidates(policy, delay_ms) AS (
    VALUES ('periodic', 0), ('periodic', 1000), ('periodic', 3000), ('periodic', 10000), ('periodic', 60000),
           ('periodic', 600000), ('punctuated', NULL)
), marks AS (
    SELECT ts_ms, epoch_us(ingest_ts) // 1000 AS ingest_ms, count(*) OVER earlier AS n,
           greatest(0, coalesce(max(ts_ms) OVER earlier, 0)) AS reached_before,
           greatest(0, coalesce(max(ts_ms) OVER upto, 0)) AS reached,
           max(ts_ms) FILTER (is_special) OVER earlier AS special_before, max(ts_ms) FILTER (is_special) OVER upto AS special
    FROM person_events
    WINDOW earlier AS (PARTITION BY split_id ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           upto AS (PARTITION BY split_id ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), judged AS (
    SELECT policy, delay_ms, ts_ms,
           CASE WHEN policy = 'punctuated' THEN special_before WHEN n > 0 THEN reached_before - delay_ms END AS mark_before,
           ingest_ms - CASE WHEN policy = 'punctuated' THEN special ELSE reached - delay_ms END AS hold
    FROM marks, candidates
)
SELECT policy, delay_ms, count(ts_ms) AS n_events, count(*) FILTER (ts_ms <= mark_before) AS n_late,
       quantile_disc(hold, 0.5) AS median_hold_ms
FROM judged GROUP BY policy, delay_ms
