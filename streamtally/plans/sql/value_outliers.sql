-- Values more than ten spreads from their key's median; a spread is the median distance from it.
WITH v AS (SELECT key, seq, value, arrival_ts FROM keyed_values WHERE value IS NOT NULL),
m AS (SELECT key, quantile_disc(value, 0.5) AS median FROM v GROUP BY key),
d AS (SELECT v.*, median, abs(value::HUGEINT - median::HUGEINT) AS distance FROM v JOIN m USING (key)),
s AS (SELECT key, quantile_disc(distance, 0.5) AS spread FROM d GROUP BY key)
SELECT key, seq, value, arrival_ts, median, spread FROM d JOIN s USING (key)
WHERE spread > 0 AND distance > 10 * spread
