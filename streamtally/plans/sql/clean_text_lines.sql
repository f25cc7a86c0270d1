-- Text records with a line, one row per line id.
SELECT DISTINCT line_id, producer, arrival_ts, line FROM text_lines WHERE line IS NOT NULL
