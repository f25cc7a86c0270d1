WITH lines AS (
    SELECT line, time_bucket(INTERVAL 5 SECOND, arrival_ts) AS window_start FROM text_lines
), words AS (
    SELECT window_start, unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []
                                ELSE string_split(rtrim(line, ' '), ' ') END) AS word
    FROM lines WHERE line IS NOT NULL
), counts AS (
    SELECT window_start, word, count(*) AS count FROM words
    WHERE window_start + INTERVAL 5 SECOND <= (SELECT max(arrival_ts) FROM text_lines)
    GROUP BY ALL
)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY count DESC, word) AS rank, word, count
FROM counts QUALIFY rank <= 10
