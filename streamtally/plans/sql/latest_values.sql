SELECT key, value, seq, arrival_ts FROM keyed_values WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1
