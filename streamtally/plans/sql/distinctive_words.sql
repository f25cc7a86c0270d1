-- Per producer, the ten words it uses most beyond their usual share.
WITH tok AS (
  SELECT producer, unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                               ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM text_lines WHERE line IS NOT NULL),
c AS (SELECT producer, word, count(*) AS n FROM tok GROUP BY producer, word),
t AS (SELECT *, sum(n) OVER (PARTITION BY word) AS of_word, sum(n) OVER (PARTITION BY producer) AS of_producer,
             sum(n) OVER () AS of_all FROM c),
r AS (SELECT *, row_number() OVER (PARTITION BY producer ORDER BY n * of_all - of_word * of_producer DESC, word) AS rank
      FROM t WHERE n * of_all > of_word * of_producer)
SELECT producer, rank, word, n AS count, of_word::DOUBLE * of_producer / of_all AS expected FROM r WHERE rank <= 10
