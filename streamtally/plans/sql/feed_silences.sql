WITH times AS (
    SELECT 'text_lines' AS stream, producer AS source, arrival_ts AS ts FROM text_lines
    UNION ALL SELECT 'int_records', source_task::VARCHAR, emit_ts FROM int_records
    UNION ALL SELECT 'person_events', split_id::VARCHAR, ingest_ts FROM person_events
), gaps AS (
    SELECT *, lag(ts) OVER (PARTITION BY stream, source ORDER BY ts) AS before FROM times
), longest AS (
    SELECT *, count(*) OVER feed AS n_records, min(ts) OVER feed AS first_ts, max(ts) OVER feed AS last_ts,
           coalesce(epoch_us(ts) - epoch_us(before), 0) AS silence_us
    FROM gaps WINDOW feed AS (PARTITION BY stream, source)
)
SELECT stream, source, n_records, first_ts, last_ts, silence_us, coalesce(before, ts) AS silence_start FROM longest
QUALIFY row_number() OVER (PARTITION BY stream, source ORDER BY silence_us DESC, coalesce(before, ts)) = 1
