-- Every value of every request with the run that reads it: the first run whose
-- stop point is at or above the value; one run to hi without stop points.
WITH r AS (SELECT request_id, lo, hi, stop_points FROM range_requests WHERE hi >= lo),
v AS (SELECT request_id, stop_points, unnest(range(lo, hi + 1)) AS value FROM r),
runs AS (
  SELECT request_id, value,
         CASE WHEN stop_points IS NULL OR len(stop_points) = 0 THEN 1
              ELSE list_position(list_transform(stop_points, lambda s: s >= value), true) END AS run_no
  FROM v)
SELECT request_id, value, CAST(run_no AS INTEGER) AS run_no FROM runs WHERE run_no IS NOT NULL
