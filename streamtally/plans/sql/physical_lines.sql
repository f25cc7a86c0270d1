-- Every record followed by LF, cut at each CR LF, lone LF or lone CR; one row per line.
WITH t AS (SELECT regexp_split_to_array(line || chr(10), '\r\n|\r|\n') AS parts FROM text_lines WHERE line IS NOT NULL)
SELECT unnest(list_slice(parts, 1, len(parts) - 1)) AS value FROM t
