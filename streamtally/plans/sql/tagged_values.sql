-- seq, value and tag of every integer record.
SELECT seq, value, CASE WHEN value > 0 THEN 'high' WHEN value <= 0 THEN 'low' END AS tag
FROM int_records
