-- All integer records.
SELECT count(*) AS records FROM int_records
