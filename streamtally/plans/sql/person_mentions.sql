WITH said AS (
    SELECT DISTINCT line_id, arrival_ts, unnest(string_split(line, ' ')) AS piece FROM text_lines
), people AS (
    SELECT DISTINCT event_id, name, ingest_ts FROM person_events
)
SELECT event_id, name, count(line_id) AS n_messages,
       arg_min(line_id, (abs(epoch_us(arrival_ts) - epoch_us(ingest_ts)), line_id)) AS closest_line_id
FROM people LEFT JOIN said ON piece = name AND name <> ''
     AND abs(epoch_us(arrival_ts) - epoch_us(ingest_ts)) <= 60000000
GROUP BY event_id, name
