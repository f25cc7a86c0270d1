-- The event table with each row's rank by (split_id, event_id).
SELECT row_number() OVER (ORDER BY split_id, event_id) AS position,
       event_id, split_id, name, age, is_special, ts_ms, ingest_ts
FROM person_events
