-- One profile per name, whatever its case and the white space around it.
WITH e AS (
  SELECT DISTINCT *, lower(regexp_replace(name, '^[\s\x{0b}\x{85}\p{Z}]+|[\s\x{0b}\x{85}\p{Z}]+$', '', 'g')) AS person
  FROM person_events),
s AS (SELECT person, name, count(*) AS n FROM e GROUP BY person, name),
a AS (SELECT person, age, count(*) AS n FROM e WHERE age IS NOT NULL GROUP BY person, age)
SELECT person, (SELECT name FROM s WHERE s.person = e.person ORDER BY n DESC, name LIMIT 1) AS spelling,
       count(DISTINCT name) AS n_spellings, count(*) AS n_events, count(*) FILTER (is_special) AS n_special,
       (SELECT age FROM a WHERE a.person = e.person ORDER BY n DESC, age LIMIT 1) AS age,
       min(ingest_ts) AS first_seen, max(ingest_ts) AS last_seen
FROM e WHERE person <> '' GROUP BY person
