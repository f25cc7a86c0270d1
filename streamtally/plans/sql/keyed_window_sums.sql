-- Per key and 5-second window of arrival time: non-null values and their sum.
SELECT key, to_timestamp(0) + to_microseconds(epoch_us(arrival_ts) - (((epoch_us(arrival_ts) % 5000000) + 5000000) % 5000000)) AS window_start,
       count(value) AS n_values, CAST(coalesce(sum(value), 0) AS BIGINT) AS total
FROM keyed_values GROUP BY 1, 2
