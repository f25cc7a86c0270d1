-- Events with a time, one row per event id.
SELECT DISTINCT event_id, split_id, name, age, is_special, ts_ms, ingest_ts FROM person_events WHERE ts_ms IS NOT NULL
