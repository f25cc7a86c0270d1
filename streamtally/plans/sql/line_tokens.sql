-- One row per token of every text record, with its 0-based position.
WITH tok AS (
  SELECT *, CASE WHEN line = '' THEN ['']
                 WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM text_lines WHERE line IS NOT NULL)
SELECT line_id, CAST(pos AS INTEGER) AS pos, word
FROM (SELECT line_id, unnest(toks) AS word, unnest(range(len(toks))) AS pos FROM tok)
