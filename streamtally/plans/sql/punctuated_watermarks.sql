-- Per split in event_id order: largest ts_ms so far among special events, and rows
-- at or behind the previous row's value.
SELECT event_id, split_id, ts_ms,
       max(CASE WHEN coalesce(is_special, false) THEN ts_ms END) OVER upto AS punctuated_ms,
       coalesce(ts_ms <= max(CASE WHEN coalesce(is_special, false) THEN ts_ms END) OVER earlier, false) AS is_late
FROM person_events
WINDOW upto AS (PARTITION BY split_id ORDER BY event_id ROWS UNBOUNDED PRECEDING),
       earlier AS (PARTITION BY split_id ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
