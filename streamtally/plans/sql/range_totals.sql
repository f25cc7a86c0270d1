-- Per request, how many values lo..hi holds and their exact sum.
SELECT request_id,
       CAST(CASE WHEN hi >= lo THEN hi - lo + 1 ELSE 0 END AS BIGINT) AS n_values,
       CAST(CASE WHEN hi >= lo THEN (CAST(lo AS HUGEINT) + hi) * (CAST(hi AS HUGEINT) - lo + 1) // 2 ELSE 0 END AS DECIMAL(38,0)) AS total
FROM range_requests
