WITH records AS (
    SELECT 'text_lines' AS stream, line_id AS id, line IS NULL AS missing FROM text_lines
    UNION ALL SELECT 'keyed_values', seq, value IS NULL FROM keyed_values
    UNION ALL SELECT 'person_events', event_id, ts_ms IS NULL FROM person_events
    UNION ALL SELECT 'int_records', seq, value IS NULL FROM int_records
), totals AS (
    SELECT stream, count(*) AS records, count(*) FILTER (missing) AS quarantined,
           count(DISTINCT id) FILTER (NOT missing) AS accepted FROM records GROUP BY stream
)
SELECT stream, unnest(['records', 'accepted', 'repeated', 'quarantined']) AS counter,
       unnest([records, accepted, records - accepted - quarantined, quarantined]) AS total FROM totals
