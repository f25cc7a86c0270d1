WITH marks AS (
    SELECT split_id, event_id, ingest_ts,
           greatest(0, coalesce(max(ts_ms) OVER (PARTITION BY split_id ORDER BY event_id ROWS UNBOUNDED PRECEDING), 0)) - 3000 AS watermark
    FROM person_events
), rises AS (
    SELECT split_id, watermark, arg_min(ingest_ts, event_id) AS passed_at FROM marks GROUP BY split_id, watermark
), timed AS (
    SELECT ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS start, ingest_ts FROM person_events WHERE ts_ms IS NOT NULL
), asked AS (
    SELECT start, start + 4999 AS last_ms, split_id
    FROM (SELECT DISTINCT start FROM timed), (SELECT DISTINCT split_id FROM person_events)
), released AS (
    SELECT start, CASE WHEN count(*) = count(passed_at) THEN max(passed_at) END AS released_at,
           CASE WHEN count(*) = count(passed_at) THEN arg_max(a.split_id, (passed_at, -a.split_id)) END AS held_by
    FROM asked a ASOF LEFT JOIN rises r ON a.split_id = r.split_id AND a.last_ms <= r.watermark
    GROUP BY start
)
SELECT make_timestamptz(start * 1000) AS window_start, count(*) AS n_events, released_at, held_by,
       count(*) FILTER (ingest_ts > released_at) AS n_missed
FROM timed JOIN released USING (start) GROUP BY start, released_at, held_by
