-- Tokens per producer and word.
WITH tok AS (
  SELECT *, CASE WHEN line = '' THEN ['']
                 WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM text_lines WHERE line IS NOT NULL),
w AS (SELECT producer, unnest(toks) AS word FROM tok)
SELECT producer, word, count(*) AS count FROM w GROUP BY producer, word
