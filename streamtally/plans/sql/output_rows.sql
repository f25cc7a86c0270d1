-- Every record once in main, and again in high (> 0) or low (<= 0).
SELECT 'main' AS output, seq, value FROM int_records
UNION ALL
SELECT CASE WHEN value > 0 THEN 'high' ELSE 'low' END, seq, value FROM int_records WHERE value IS NOT NULL
