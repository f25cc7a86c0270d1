-- Every integer record with its tag: high when positive, low when zero or negative.
SELECT seq, source_task, emit_ts, value,
       CASE WHEN value > 0 THEN 'high' WHEN value <= 0 THEN 'low' END AS tag
FROM int_records
