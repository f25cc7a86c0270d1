-- Pairs with a value, one row per seq.
SELECT DISTINCT seq, key, value, arrival_ts FROM keyed_values WHERE value IS NOT NULL
