-- Per split in event_id order: periodic watermark after each row and its late flag.
SELECT event_id, split_id,
       CAST(CASE WHEN coalesce(max(ts_ms) OVER upto, 0) > 0 THEN max(ts_ms) OVER upto ELSE 0 END - 3000 AS BIGINT) AS watermark_ms,
       coalesce(ts_ms IS NOT NULL AND row_number() OVER upto > 1
                AND ts_ms <= CASE WHEN coalesce(max(ts_ms) OVER earlier, 0) > 0 THEN max(ts_ms) OVER earlier ELSE 0 END - 3000,
                false) AS is_late
FROM person_events
WINDOW upto AS (PARTITION BY split_id ORDER BY event_id ROWS UNBOUNDED PRECEDING),
       earlier AS (PARTITION BY split_id ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
