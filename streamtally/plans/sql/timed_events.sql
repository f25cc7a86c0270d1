-- Every event with its event time from ts_ms.
SELECT event_id, split_id, name, age, is_special, ts_ms, ingest_ts,
       to_timestamp(0) + to_microseconds(ts_ms * 1000) AS event_time
FROM person_events
