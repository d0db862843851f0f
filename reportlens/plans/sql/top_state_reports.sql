WITH top AS (
  SELECT state, count(*) AS n FROM clean WHERE state IS NOT NULL
  GROUP BY state ORDER BY n DESC, state ASC LIMIT 10
)
SELECT c.* FROM clean c WHERE c.state IN (SELECT state FROM top)
