WITH marks AS (
    SELECT *, greatest(0, coalesce(max(ts_ms) OVER upto, 0)) - 3000 AS watermark,
           row_number() OVER upto > 1 AND ts_ms <= greatest(0, coalesce(max(ts_ms) OVER earlier, 0)) - 3000 AS is_late
    FROM person_events
    WINDOW upto AS (PARTITION BY split_id ORDER BY event_id ROWS UNBOUNDED PRECEDING),
           earlier AS (PARTITION BY split_id ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), rises AS (
    SELECT split_id, watermark, min(event_id) AS event_id FROM marks GROUP BY split_id, watermark
), kept AS (
    SELECT *, row_number() OVER (PARTITION BY split_id ORDER BY ts_ms, event_id) AS position
    FROM marks WHERE ts_ms IS NOT NULL AND NOT is_late
)
SELECT k.split_id, position, k.event_id, name, age, is_special, ts_ms, r.event_id AS released_by
FROM kept k ASOF LEFT JOIN rises r ON k.split_id = r.split_id AND k.ts_ms <= r.watermark
