-- Every integer record's value as text, null as null.
SELECT coalesce(CAST(value AS VARCHAR), 'null') AS line FROM int_records
