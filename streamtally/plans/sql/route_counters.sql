-- Records, high, low and untagged counts.
SELECT count(*) AS records, count(*) FILTER (WHERE value > 0) AS high,
       count(*) FILTER (WHERE value <= 0) AS low, count(*) FILTER (WHERE value IS NULL) AS untagged
FROM int_records
