-- Tokens per distinct word over all records, and the rendered '(word,count)' line.
WITH tok AS (
  SELECT *, CASE WHEN line = '' THEN ['']
                 WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM text_lines WHERE line IS NOT NULL),
w AS (SELECT unnest(toks) AS word FROM tok)
SELECT word, count(*) AS count, '(' || word || ',' || CAST(count(*) AS VARCHAR) || ')' AS line
FROM w GROUP BY word
