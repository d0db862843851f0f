-- Spellings of a label that differ only by case or surrounding white space.
WITH s AS (
  SELECT 'state' AS column_name, state AS value, count(*) AS n_rows FROM clean WHERE state IS NOT NULL GROUP BY state
  UNION ALL SELECT 'season', season, count(*) FROM clean WHERE season IS NOT NULL GROUP BY season
  UNION ALL SELECT 'month', month, count(*) FROM clean WHERE month IS NOT NULL GROUP BY month
),
n AS (SELECT column_name, lower(regexp_replace(value, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS normalised, value, n_rows FROM s)
SELECT column_name, normalised, value, n_rows FROM n
WHERE (column_name, normalised) IN (SELECT column_name, normalised FROM n GROUP BY ALL HAVING count(*) > 1)
