-- Every long from lo to hi, inclusive, per request.
SELECT request_id, unnest(range(lo, hi + 1)) AS value FROM range_requests WHERE hi >= lo
