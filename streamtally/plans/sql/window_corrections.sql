WITH before AS (
    SELECT *, max(ts_ms) OVER earlier AS reached, count(*) OVER earlier AS n
    FROM person_events
    WINDOW earlier AS (PARTITION BY split_id ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), judged AS (
    SELECT make_timestamptz((ts_ms - ((ts_ms % 5000) + 5000) % 5000) * 1000) AS window_start, name,
           n > 0 AND ts_ms <= greatest(0, coalesce(reached, 0)) - 3000 AS is_late
    FROM before WHERE ts_ms IS NOT NULL
)
SELECT window_start, name, count(*) FILTER (NOT is_late) AS published, count(*) FILTER (is_late) AS late,
       count(*) AS corrected
FROM judged GROUP BY window_start, name HAVING count(*) FILTER (is_late) > 0
