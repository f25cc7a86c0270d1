-- Every seq present in two or more rows, with its key and row count.
SELECT seq, any_value(key) AS key, count(*) AS copies FROM keyed_values GROUP BY seq HAVING count(*) >= 2
