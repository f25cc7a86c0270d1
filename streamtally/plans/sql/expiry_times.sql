-- Per expiry time: averages, lost and waiting values, and the most values held at one moment.
WITH ttls(ttl_s) AS (VALUES (5), (20), (50), (200), (1000), (3600)),
g AS (SELECT ttl_s, ttl_s::BIGINT * 1000000 AS ttl, key, epoch_us(arrival_ts) AS t, row_number() OVER w AS place,
             epoch_us(lag(arrival_ts) OVER w) AS before, epoch_us(lead(arrival_ts) OVER w) AS after
      FROM keyed_values, ttls WHERE value IS NOT NULL
      WINDOW w AS (PARTITION BY ttl_s, key ORDER BY arrival_ts, seq)),
s AS (SELECT *, count(*) FILTER (before IS NULL OR t - before >= ttl)
                  OVER (PARTITION BY ttl_s, key ORDER BY place ROWS UNBOUNDED PRECEDING) AS stretch FROM g),
p AS (SELECT *, row_number() OVER (PARTITION BY ttl_s, key, stretch ORDER BY place) % 2 = 1 AS waits FROM s),
changes AS (SELECT ttl_s, t, CASE WHEN waits THEN 1 ELSE -1 END AS change FROM p
            UNION ALL
            SELECT ttl_s, t + ttl, -1 FROM p WHERE waits AND (after IS NULL OR after - t >= ttl)),
held AS (SELECT ttl_s, sum(sum(change)) OVER (PARTITION BY ttl_s ORDER BY t) AS n FROM changes GROUP BY ttl_s, t)
SELECT ttl_s, count(*) FILTER (NOT waits) AS n_averages,
       count(*) FILTER (waits AND after - t >= ttl) AS n_lost,
       count(*) FILTER (waits AND after IS NULL) AS n_waiting,
       (SELECT max(n) FROM held WHERE held.ttl_s = p.ttl_s) AS peak_state
FROM p GROUP BY ttl_s
