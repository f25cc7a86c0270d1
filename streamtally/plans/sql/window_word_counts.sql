-- Tokens per word and 5-second tumbling window of arrival time.
WITH tok AS (
  SELECT *, CASE WHEN line = '' THEN ['']
                 WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM text_lines WHERE line IS NOT NULL),
w AS (SELECT to_timestamp(0) + to_microseconds(epoch_us(arrival_ts) - (((epoch_us(arrival_ts) % 5000000) + 5000000) % 5000000)) AS window_start, unnest(toks) AS word FROM tok)
SELECT window_start, word, count(*) AS count FROM w GROUP BY window_start, word
