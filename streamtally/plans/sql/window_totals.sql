-- Sum of values per 5-second window of emission time.
SELECT to_timestamp(0) + to_microseconds(epoch_us(emit_ts) - (((epoch_us(emit_ts) % 5000000) + 5000000) % 5000000)) AS window_start, CAST(coalesce(sum(value), 0) AS BIGINT) AS total
FROM int_records GROUP BY 1
