-- Per exact name: events and late events under the periodic watermark.
WITH wm AS (
  SELECT *,
         CAST(CASE WHEN coalesce(max(ts_ms) OVER upto, 0) > 0 THEN max(ts_ms) OVER upto ELSE 0 END - 3000 AS BIGINT) AS periodic_ms,
         coalesce(ts_ms IS NOT NULL AND row_number() OVER upto > 1
                  AND ts_ms <= CASE WHEN coalesce(max(ts_ms) OVER earlier, 0) > 0 THEN max(ts_ms) OVER earlier ELSE 0 END - 3000,
                  false) AS is_late,
         max(CASE WHEN coalesce(is_special, false) THEN ts_ms END) OVER upto AS punctuated_ms
  FROM person_events
  WINDOW upto AS (PARTITION BY split_id ORDER BY event_id ROWS UNBOUNDED PRECEDING),
       earlier AS (PARTITION BY split_id ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT name, count(*) AS n_events, CAST(count(*) FILTER (WHERE is_late) AS BIGINT) AS n_late
FROM wm GROUP BY name
