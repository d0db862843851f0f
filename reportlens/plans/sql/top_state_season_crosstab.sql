-- Top ten states by season labels; null for seasons absent from the base.
WITH top AS (
  SELECT state, count(*) AS n FROM clean WHERE state IS NOT NULL
  GROUP BY state ORDER BY n DESC, state ASC LIMIT 10
),
base AS (SELECT c.state, c.season FROM clean c JOIN top USING (state) WHERE c.season IS NOT NULL),
labels AS (SELECT label AS season FROM label_orders WHERE domain = 'season'),
states AS (SELECT DISTINCT state FROM base),
cells AS (SELECT state, season, count(*) AS n FROM base GROUP BY ALL)
SELECT s.state, l.season,
       CASE WHEN l.season IN (SELECT season FROM base) THEN CAST(coalesce(x.n, 0) AS BIGINT) END AS n
FROM states s CROSS JOIN labels l
LEFT JOIN cells x ON x.state = s.state AND x.season = l.season
