-- Rows and value sums of the main output and of each side output.
SELECT 'main' AS output, count(*) AS n_rows, CAST(coalesce(sum(value), 0) AS BIGINT) AS total FROM int_records
UNION ALL
SELECT 'high', count(*) FILTER (WHERE value > 0), CAST(coalesce(sum(value) FILTER (WHERE value > 0), 0) AS BIGINT) FROM int_records
UNION ALL
SELECT 'low', count(*) FILTER (WHERE value <= 0), CAST(coalesce(sum(value) FILTER (WHERE value <= 0), 0) AS BIGINT) FROM int_records
