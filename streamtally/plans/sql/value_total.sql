-- Sum of all non-null integer values, 0 if none.
SELECT CAST(coalesce(sum(value), 0) AS BIGINT) AS total FROM int_records
